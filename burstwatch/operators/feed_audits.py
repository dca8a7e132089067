"""Data quality checks on decoded feeds: missing data, clock skew, duplicates and feed overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from burstwatch.functions.times import arrival_window, delay_ms, saturating_elapsed
from burstwatch.limits import Limits
from burstwatch.operators.batches import late_events
from burstwatch.operators.bursts import host_peaks, drop_null_event_times
from burstwatch.operators.hot_keys import null_safe_join, skew_aware_join, median
from burstwatch.sources.folders import materialize

# Payload columns. Rows that match on these columns are duplicates, regardless of their ids.
CONTENT_COLUMNS = ("event_type", "ip", "event_time", "url")


def quality_report(events: DataFrame, limits: Limits, window_ms: int) -> DataFrame:
    """Count duplicate rows, missing values, and late or future-dated events per arrival window."""

    def count_null_or_empty(column: str) -> Column:
        return count_if(col(column).isNull() | (col(column) == ""))

    return events.groupBy(arrival_window(window_ms).alias("window_start")).agg(
        count("*").alias("events"),
        (count("*") - count_distinct("id")).alias("repeated_rows"),
        count_null_or_empty("ip").alias("missing_ip"),
        count_null_or_empty("event_type").alias("missing_type"),
        count_null_or_empty("url").alias("missing_url"),
        count_if(col("event_time").isNull()).alias("missing_time"),
        count_if(delay_ms() >= limits.lateness_ms).alias("late_events"),
        count_if(delay_ms() < 0).alias("future_events"),
    )


def detect_clock_skew(
    events: DataFrame, tolerance_ms: int, min_events: int
) -> DataFrame:
    """Return the hosts whose median delay is outside the tolerance, ``behind`` or ``ahead``.

    Simple counts determine whether a median is outside the tolerance, so the median itself is
    computed only for the reported hosts.
    """
    delays = drop_null_event_times(events).select("ip", delay_ms().alias("delay"))
    delay = col("delay")
    is_behind = 2 * count_if(delay > tolerance_ms) > count("*")
    is_ahead = 2 * count_if(delay < -tolerance_ms) >= count("*")
    skewed_hosts = materialize(
        delays.groupBy("ip")
        .agg(
            count("*").alias("events"),
            F.min(delay).alias("min_delay_ms"),
            F.max(delay).alias("max_delay_ms"),
            when(is_behind, "behind").when(is_ahead, "ahead").alias("direction"),
        )
        .where((col("events") >= min_events) & col("direction").isNotNull())
    )
    medians = median(
        skew_aware_join(delays, skewed_hosts, ["ip"], "left_semi"), ["ip"], "delay"
    )
    return null_safe_join(medians, skewed_hosts, ["ip"], "inner").select(
        "ip",
        "events",
        "min_delay_ms",
        delay.alias("median_delay_ms"),
        "max_delay_ms",
        "direction",
    )


def future_timestamp_impact(batched: DataFrame, limits: Limits) -> DataFrame:
    """Return the hosts whose future timestamps caused the watermark to drop on-time events.

    An event is on time if it arrived less than ``lateness_ms`` after its event time. Each drop is
    attributed to the host that first sent the timestamp that advanced the watermark. Returns that
    ``ip``, how far ahead its clock was (``max_lead_ms``), and the counts of ``dropped_events`` and
    affected hosts (``hosts_hit``).
    """
    dropped_counts = (
        late_events(batched, limits)
        .where(delay_ms() < limits.lateness_ms)
        .groupBy(
            (col("watermark_ms") + limits.lateness_ms).alias("event_time"),
            struct("ip").alias("victim"),
        )
        .agg(count("*").alias("dropped"))
    )
    arrival = struct("arrived_at", "ip", delay_ms().alias("delay"))
    future_timestamps = (
        batched.where(delay_ms() < 0)
        .groupBy("event_time")
        .agg(F.min(arrival).alias("first"))
    )
    return (
        null_safe_join(dropped_counts, future_timestamps, ["event_time"], "inner")
        .groupBy("first.ip")
        .agg(
            saturating_elapsed(F.min("first.delay"), lit(0)).alias("max_lead_ms"),
            F.sum("dropped").alias("dropped_events"),
            count_distinct("victim").alias("hosts_hit"),
        )
    )


def duplicate_impact(events: DataFrame, limits: Limits) -> DataFrame:
    """Return the hosts that reach the threshold, with counts before and after deduplication.

    ``only_by_copies`` marks the hosts that fall below the threshold once deduplicated.
    """
    timestamp_counts = (
        drop_null_event_times(events)
        .groupBy(*CONTENT_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("ip", "event_time")
        .agg(F.sum("copies").alias("all"), count("*").alias("distinct"))
    )
    return (
        host_peaks(timestamp_counts, limits.width_ms, ["all", "distinct"])
        .where(col("all_peak") >= limits.min_events)
        .select(
            "ip",
            col("all_events").alias("events"),
            col("all_peak").alias("peak_events"),
            "distinct_events",
            "distinct_peak",
            (col("distinct_peak") < limits.min_events).alias("only_by_copies"),
        )
    )


def find_combined_feed_bursts(
    topic_events: DataFrame, recorded_events: DataFrame, limits: Limits
) -> DataFrame:
    """Return the hosts that reach the threshold in the union of both feeds.

    ``only_pooled`` marks the hosts that do not reach it in either feed alone.
    """
    combined_events = topic_events.select(
        "ip", "event_time", lit(True).alias("in_topic")
    ).unionByName(
        recorded_events.select("ip", "event_time", lit(False).alias("in_topic"))
    )
    timestamp_counts = (
        drop_null_event_times(combined_events)
        .groupBy("ip", "event_time")
        .agg(
            count_if("in_topic").alias("topic"),
            count_if(~col("in_topic")).alias("recorded"),
            count("*").alias("pooled"),
        )
    )
    return (
        host_peaks(timestamp_counts, limits.width_ms, ["topic", "recorded", "pooled"])
        .where(col("pooled_peak") >= limits.min_events)
        .select(
            "ip",
            col("pooled_events").alias("events"),
            "topic_peak",
            "recorded_peak",
            "pooled_peak",
            (greatest("topic_peak", "recorded_peak") < limits.min_events).alias(
                "only_pooled"
            ),
        )
    )


def missing_events(events: DataFrame, written_events: DataFrame) -> DataFrame:
    """Return the multiset difference by content: each written row cancels one matching event."""
    return (
        events.select(*CONTENT_COLUMNS, lit(1).alias("copies"))
        .unionByName(written_events.select(*CONTENT_COLUMNS, lit(-1).alias("copies")))
        .groupBy(*CONTENT_COLUMNS)
        .agg(F.sum("copies").alias("missing_copies"))
        .where(col("missing_copies") > 0)
    )
