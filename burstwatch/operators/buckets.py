"""State table for the tumbling rule: event count and latest event time per host and window.

*Buckets* are rows of ``ip``, ``window_start``, ``click_count`` and ``last_click``. Each host has at
most one row per ``width_ms``, regardless of its event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, greatest, when

from burstwatch.functions.columns import coalesce_zero
from burstwatch.functions.times import saturating_elapsed, saturating_add, window_start
from burstwatch.limits import Limits
from burstwatch.operators.bursts import drop_null_event_times
from burstwatch.operators.hot_keys import null_safe_join

BUCKET_KEY = ("ip", "window_start")


def with_bucket(events: DataFrame, limits: Limits) -> DataFrame:
    """Drop null event times and add ``window_start``, the start of each event's bucket."""
    return drop_null_event_times(events).withColumn(
        "window_start", window_start("event_time", limits.width_ms)
    )


def count_buckets(events: DataFrame, limits: Limits) -> DataFrame:
    """Aggregate events into one row per non-empty bucket."""
    return (
        with_bucket(events, limits)
        .groupBy(*BUCKET_KEY)
        .agg(count("*").alias("click_count"), F.max("event_time").alias("last_click"))
    )


def buckets_from_states(states: DataFrame, limits: Limits) -> DataFrame:
    """Aggregate all event times in decoded sliding states into buckets."""
    event_times = states.select("ip", explode("recent_clicks").alias("event_time"))
    return count_buckets(event_times, limits)


def flag_buckets(buckets: DataFrame, limits: Limits) -> DataFrame:
    """Add ``is_bot`` and ``detection_time``, set to ``last_click`` if the threshold is reached."""
    return buckets.withColumns(
        {
            "is_bot": reaches_threshold(limits),
            "detection_time": when(reaches_threshold(limits), col("last_click")),
        }
    )


def advance_buckets(stored: DataFrame, events: DataFrame, limits: Limits) -> DataFrame:
    """Merge events into the stored counts and return only the new or updated buckets.

    ``newly_flagged`` marks the buckets that reach the threshold for the first time.
    """
    previous_buckets = stored.withColumnsRenamed(
        {"click_count": "stored_count", "last_click": "stored_last"}
    )
    stored_count = coalesce_zero("stored_count")
    return (
        null_safe_join(count_buckets(events, limits), previous_buckets, BUCKET_KEY)
        .withColumn("click_count", col("click_count") + stored_count)
        .withColumn("last_click", greatest("last_click", "stored_last"))
        .withColumn(
            "newly_flagged",
            reaches_threshold(limits) & (stored_count < limits.min_events),
        )
        .drop("stored_count", "stored_last")
    )


def host_verdicts(buckets: DataFrame, limits: Limits) -> DataFrame:
    """Return ``last_seen``, ``flagged_buckets``, ``is_bot`` and ``detection_time`` per host.

    A host is a bot while its latest flagged bucket is less than ``ban_ms`` behind ``last_seen``.
    """
    hosts = buckets.groupBy("ip").agg(
        F.max("last_click").alias("last_seen"),
        count_if(reaches_threshold(limits)).alias("flagged_buckets"),
        F.max(when(reaches_threshold(limits), col("last_click"))).alias("latest"),
    )
    active_detection = when(
        saturating_elapsed("latest", "last_seen") < limits.ban_ms, col("latest")
    )
    return hosts.withColumns(
        {"is_bot": active_detection.isNotNull(), "detection_time": active_detection}
    ).drop("latest")


def evict_expired_buckets(buckets: DataFrame, limits: Limits) -> DataFrame:
    """Keep the buckets that can still affect a verdict, each with its retention ``reason``.

    Idle hosts are evicted entirely. Other hosts retain the buckets that have an active ``ban``, are
    still ``open`` to late events, or contain the host's latest event time (``clock``).
    """
    max_event_time = buckets.agg(F.max("last_click")).scalar()
    with_latest_times = buckets.withColumns(
        {
            "last_seen": F.max("last_click").over(Window.partitionBy("ip")),
            "newest": max_event_time,
        }
    )
    watermark = saturating_add("newest", -limits.lateness_ms)
    reason = (
        when(saturating_elapsed("last_seen", watermark) > limits.idle_ms, None)
        .when(
            reaches_threshold(limits)
            & (saturating_elapsed("last_click", "last_seen") < limits.ban_ms),
            "ban",
        )
        .when(saturating_elapsed("window_start", watermark) < limits.width_ms, "open")
        .when(col("last_click") == col("last_seen"), "clock")
    )
    with_reason = with_latest_times.select(*buckets.columns, reason.alias("reason"))
    return with_reason.where(col("reason").isNotNull())


def reaches_threshold(limits: Limits) -> Column:
    """Check whether a bucket's ``click_count`` is at least ``min_events``."""
    return col("click_count") >= limits.min_events
