"""Detect distributed attacks in which no single host reaches the burst threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lag, lit, when

from burstwatch.functions.addresses import normalize_host, extract_subnet
from burstwatch.functions.columns import coalesce_zero
from burstwatch.functions.times import saturating_elapsed
from burstwatch.limits import Limits
from burstwatch.operators.buckets import count_buckets, with_bucket
from burstwatch.operators.bursts import (
    count_by_timestamp,
    host_peaks,
    drop_null_event_times,
)
from burstwatch.operators.hot_keys import null_safe_join, skew_aware_join
from burstwatch.sources.folders import materialize


def detect_subnet_bursts(events: DataFrame, limits: Limits) -> DataFrame:
    """Return the buckets where a /24 subnet reaches the threshold but none of its hosts does."""
    return (
        count_buckets(events, limits)
        .withColumn("subnet", extract_subnet("ip"))
        .where(col("subnet").isNotNull())
        .groupBy("subnet", "window_start")
        .agg(
            F.sum("click_count").alias("events"),
            count("*").alias("hosts"),
            F.max("click_count").alias("top_host_events"),
        )
        .where(col("events") >= limits.min_events)
        .where(col("top_host_events") < limits.min_events)
    )


def detect_click_spikes(
    events: DataFrame, limits: Limits, min_hosts: int, min_growth: int
) -> DataFrame:
    """Return the buckets where the number of distinct hosts clicking a URL spikes.

    A spike needs at least ``min_hosts`` hosts and at least ``min_growth`` times the previous
    bucket's host count, which excludes consistently popular URLs.
    """
    clicks = events.where(col("event_type") == "click").dropna(subset=["ip", "url"])
    url_window = Window.partitionBy("url").orderBy("window_start")
    is_consecutive = (
        saturating_elapsed(lag("window_start").over(url_window), "window_start")
        <= limits.width_ms
    )
    return (
        with_bucket(clicks, limits)
        .groupBy("url", "window_start")
        .agg(count("*").alias("events"), count_distinct("ip").alias("hosts"))
        .withColumn(
            "previous_hosts",
            coalesce_zero(when(is_consecutive, lag("hosts").over(url_window))),
        )
        .where(
            col("hosts") >= greatest(lit(min_hosts), min_growth * col("previous_hosts"))
        )
    )


def find_host_aliases(events: DataFrame, limits: Limits) -> DataFrame:
    """Find addresses with multiple raw ``ip`` values, which the detectors treat as separate hosts.

    Returns the normalized ``host``, its alias count (``spellings``), its ``events`` count, the
    highest per-alias peak and the combined peak. ``hidden_burst`` is true if only the combined
    peak reaches the threshold.
    """
    ip_counts = (
        drop_null_event_times(events)
        .dropna(subset="ip")
        .groupBy("ip")
        .agg(count("*").alias("events"))
    )
    ip_counts = materialize(ip_counts.withColumn("host", normalize_host("ip")).dropna())
    aliased_hosts = ip_counts.groupBy("host").count().where(col("count") > 1)
    aliases = materialize(
        null_safe_join(ip_counts, aliased_hosts, ["host"], "left_semi")
    )
    timestamp_counts = materialize(
        count_by_timestamp(
            skew_aware_join(events, aliases, ["ip"], "left_semi", "events")
        )
    )
    alias_peaks = (
        host_peaks(timestamp_counts, limits.width_ms, ["copies"])
        .groupBy(normalize_host("ip").alias("host"))
        .agg(count("*").alias("spellings"), F.max("copies_peak").alias("single_peak"))
    )
    by_host_time = timestamp_counts.groupBy(
        normalize_host("ip").alias("ip"), "event_time"
    )
    combined_peaks = host_peaks(
        by_host_time.agg(F.sum("copies").alias("copies")), limits.width_ms, ["copies"]
    )
    is_burst = col("pooled_peak") >= limits.min_events
    return (
        alias_peaks.join(combined_peaks.toDF("host", "events", "pooled_peak"), "host")
        .select("host", "spellings", "events", "single_peak", "pooled_peak")
        .withColumn("hidden_burst", is_burst & (col("single_peak") < limits.min_events))
    )
