"""Backtest alternative settings and detection rules on historical traffic.

A parameter sweep evaluates all its settings in a single pass, as separate columns, so events are
not duplicated per setting.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from burstwatch.functions.columns import is_true, coalesce_zero, sum_where
from burstwatch.functions.times import saturating_elapsed, bin_index, window_start
from burstwatch.limits import Limits
from burstwatch.operators.batches import (
    label_by_verdicts,
    sliding_verdicts,
    watermark,
    with_stream_clock,
)
from burstwatch.operators.bursts import (
    count_by_timestamp,
    find_bans,
    drop_null_event_times,
)
from burstwatch.operators.hot_keys import (
    null_safe_join,
    skew_aware_join,
    with_preceding_max,
)
from burstwatch.operators.labels import merge_bans_by_cell, label_causal
from burstwatch.rules import SlidingRule, TumblingRule
from burstwatch.sources.folders import materialize


def sweep_thresholds(
    events: DataFrame,
    limits: Limits,
    thresholds: Sequence[int],
    widths_ms: Sequence[int],
) -> DataFrame:
    """Count the events and hosts flagged by the sliding rule per threshold and window width."""
    rules = {
        f"flagged_{threshold}_in_{width}": SlidingRule(
            replace(limits, min_events=threshold, width_ms=width)
        )
        for threshold in thresholds
        for width in widths_ms
    }
    host_counts = (
        label_causal(events.select("ip", "event_time"), rules)
        .groupBy("ip")
        .agg(
            F.count("*").alias("events"),
            *(count_if(name).alias(name) for name in rules),
        )
    )
    return _aggregate_per_setting(
        host_counts,
        (
            struct(
                lit(rule.limits.min_events).alias("min_events"),
                lit(rule.limits.width_ms).cast("bigint").alias("width_ms"),
                coalesce_zero(F.sum("events")).alias("events"),
                coalesce_zero(F.sum(name)).alias("flagged_events"),
                count_if(col(name) > 0).alias("flagged_hosts"),
            )
            for name, rule in rules.items()
        ),
    )


def sweep_ban_lengths(
    events: DataFrame, limits: Limits, ban_lengths_ms: Sequence[int]
) -> DataFrame:
    """Count flagged events and ban starts for each ban length, with retention set to that length.

    A ban starts at a flagged timestamp if the host's previous timestamp is unflagged or absent.
    """
    rules = {
        f"ban_end_{ban_ms}": SlidingRule(
            replace(limits, ban_ms=ban_ms, retention_ms=ban_ms)
        )
        for ban_ms in ban_lengths_ms
    }
    bans = materialize(merge_bans_by_cell(events, rules)).withColumnRenamed(
        "ban_start", "event_time"
    )
    banned_host_events = skew_aware_join(
        drop_null_event_times(events), bans.select("ip").distinct(), ["ip"], "left_semi"
    )
    timeline = (
        banned_host_events.select("ip", "event_time", lit(1).alias("copies"))
        .unionByName(bans, allowMissingColumns=True)
        .groupBy("ip", "event_time")
        .agg(
            F.sum("copies").alias("copies"),
            *(F.max(name).alias(name) for name in rules),
        )
    )
    history = with_preceding_max(timeline, ["ip"], "event_time", ["event_time", *rules])

    def build_metrics(name: str) -> Column:
        is_flagged = is_true(col("event_time") <= greatest(name, f"earlier_{name}"))
        was_flagged = is_true(col("earlier_event_time") <= col(f"earlier_{name}"))
        return struct(
            lit(rules[name].limits.ban_ms).cast("bigint").alias("ban_ms"),
            sum_where(is_flagged, "copies").alias("flagged_events"),
            count_if(is_flagged & ~was_flagged).alias("bans"),
        )

    return _aggregate_per_setting(history, map(build_metrics, rules))


def sweep_lateness(
    batched_events: DataFrame, limits: Limits, lateness_ms: Sequence[int]
) -> DataFrame:
    """Count the events and full buckets kept or dropped by the watermark per allowed lateness."""
    on_time_counts = {
        lateness: count_if(col("event_time") > watermark(lateness))
        for lateness in lateness_ms
    }
    buckets = (
        with_stream_clock(batched_events)
        .groupBy("ip", bin_index("event_time", limits.width_ms))
        .agg(
            F.count("*").alias("events"),
            *(
                count.alias(f"admitted_{lateness}")
                for lateness, count in on_time_counts.items()
            ),
        )
    )

    def build_metrics(lateness: int) -> Column:
        event_count = col("events")
        on_time_count = col(f"admitted_{lateness}")
        meets_threshold = on_time_count >= limits.min_events
        return struct(
            lit(lateness).cast("bigint").alias("lateness_ms"),
            coalesce_zero(F.sum(on_time_count)).alias("admitted_events"),
            coalesce_zero(F.sum(event_count - on_time_count)).alias("dropped_events"),
            count_if(meets_threshold).alias("kept_buckets"),
            count_if((event_count >= limits.min_events) & ~meets_threshold).alias(
                "lost_buckets"
            ),
        )

    return _aggregate_per_setting(buckets, map(build_metrics, on_time_counts))


def compare_rules(events: DataFrame, limits: Limits) -> DataFrame:
    """Count events by outcome for each host on which the sliding and tumbling rules disagree."""
    rules = {"sliding": SlidingRule(limits), "tumbling": TumblingRule(limits)}
    sliding = col("sliding")
    tumbling = col("tumbling")
    return (
        label_causal(events.select("ip", "event_time"), rules)
        .groupBy("ip")
        .agg(
            count_if(sliding & tumbling).alias("both_rules"),
            count_if(sliding & ~tumbling).alias("sliding_only"),
            count_if(~sliding & tumbling).alias("tumbling_only"),
            count_if(~sliding & ~tumbling).alias("neither_rule"),
        )
        .where(col("sliding_only") + col("tumbling_only") > 0)
    )


def compare_stream_with_backfill(
    batched_events: DataFrame, limits: Limits, window_ms: int
) -> DataFrame:
    """Count the events the sliding rule flags in streaming and in a backfill, per arrival window.

    The stream also flags events that precede a burst in the same micro-batch, and misses bursts
    whose events arrive too far apart.
    """
    event_times = batched_events.select("ip", "event_time", "batch_start")
    backfilled = label_causal(event_times, {"in_hindsight": SlidingRule(limits)})
    stream_flagged = col("is_bot")
    backfill_flagged = col("in_hindsight")
    return (
        label_by_verdicts(backfilled, sliding_verdicts(event_times, limits))
        .groupBy(window_start("batch_start", window_ms).alias("window_start"))
        .agg(
            F.count("*").alias("events"),
            count_if(stream_flagged & backfill_flagged).alias("flagged_by_both"),
            count_if(stream_flagged & ~backfill_flagged).alias("stream_only"),
            count_if(~stream_flagged & backfill_flagged).alias("backfill_only"),
        )
    )


def detection_delays(batched_events: DataFrame, limits: Limits) -> DataFrame:
    """Compute the sliding detector's latency and pre-detection event count per host with a burst.

    ``burst_time`` is the end of the host's first burst in event time. ``flagged_at`` is the end of
    its first batch with a true verdict, or null if the burst's events arrived too far apart.
    """
    first_bursts = (
        find_bans(count_by_timestamp(batched_events), {"ban_end": SlidingRule(limits)})
        .groupBy("ip")
        .agg(F.min("ban_start").alias("burst_time"))
    )
    first_flagged_batch_start = F.min(when(col("is_bot"), col("batch_start")))
    has_been_flagged = bool_or("is_bot").over(
        Window.partitionBy("ip").orderBy("batch_start")
    )
    detections = (
        sliding_verdicts(batched_events, limits)
        .withColumn("flagged_yet", has_been_flagged)
        .groupBy("ip")
        .agg(
            (first_flagged_batch_start + limits.batch_ms).alias("flagged_at"),
            sum_where(~col("flagged_yet"), "events").alias("passed_events"),
        )
    )
    return (
        null_safe_join(detections, first_bursts, ["ip"], "inner")
        .withColumn("delay_ms", saturating_elapsed("burst_time", "flagged_at"))
        .select("ip", "burst_time", "flagged_at", "delay_ms", "passed_events")
    )


def _aggregate_per_setting(
    df: DataFrame, metric_structs: Iterable[Column]
) -> DataFrame:
    """Aggregate all rows into one struct per setting, then explode to one row per setting."""
    return df.agg(array(*metric_structs).alias("settings")).select(inline("settings"))
