"""Batch replay of a streaming run from stored events.

The streaming job evaluates each host once per micro-batch, using all of its events received so far,
and applies that verdict to all of its events in the batch. These operators compute the verdicts for
all batches at once. They require the ``batch_start`` column added by ``with_batch``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    reverse,
    size,
    sort_array,
    struct,
    try_subtract,
    when,
)

from burstwatch.functions.click_lists import collect_times, max_over_sliding_windows
from burstwatch.functions.columns import is_true, let
from burstwatch.functions.times import arrival_window, saturating_add, bin_index
from burstwatch.limits import DAY_MS, Limits
from burstwatch.operators.bursts import drop_null_event_times
from burstwatch.operators.hot_keys import (
    HOT_KEY_ROW_THRESHOLD,
    skew_aware_join,
    top_n_per_key,
    with_preceding_max,
)
from burstwatch.rules import SlidingRule
from burstwatch.sources.folders import materialize


def with_batch(events: DataFrame, limits: Limits) -> DataFrame:
    """Drop null event times and add ``batch_start``, the start of the ``arrived_at`` window."""
    return drop_null_event_times(events).withColumn(
        "batch_start", arrival_window(limits.batch_ms)
    )


def aggregate_host_batches(batched: DataFrame) -> DataFrame:
    """Return one row per host and batch, with its ``events`` count and ``click_times``."""
    return (
        batched.groupBy("ip", "batch_start", "event_time")
        .agg(count("*").alias("copies"))
        .groupBy("ip", "batch_start")
        .agg(F.sum("copies").alias("events"), collect_times().alias("click_times"))
    )


def with_stream_clock(batched: DataFrame) -> DataFrame:
    """Add ``stream_clock``, the maximum event time across all hosts in earlier batches, or null.

    The only unpartitioned window processes just one row per arrival day.
    """
    batch_stats = materialize(
        batched.groupBy("batch_start").agg(
            F.max("event_time").alias("newest"), count("*").alias("batch_events")
        )
    )
    stream_clocks = with_preceding_max(
        batch_stats, [], "batch_start", ["newest"], block=DAY_MS
    ).select("batch_start", "batch_events", col("earlier_newest").alias("stream_clock"))
    return skew_aware_join(
        batched, materialize(stream_clocks), ["batch_start"], "inner", "batch_events"
    )


def watermark(lateness_ms: int) -> Column:
    """Return the watermark for ``stream_clock``, at least 0. Events at or before it are late."""
    return greatest("stream_clock", lit(lateness_ms)) - lateness_ms


def late_events(batched: DataFrame, limits: Limits) -> DataFrame:
    """Return the events dropped by the watermark, with that watermark in ``watermark_ms``."""
    return (
        with_stream_clock(batched)
        .withColumn("watermark_ms", watermark(limits.lateness_ms))
        .where(col("event_time") <= col("watermark_ms"))
        .drop("stream_clock")
    )


def admitted_events(batched: DataFrame, limits: Limits) -> DataFrame:
    """Keep only the events whose event time is after the watermark."""
    is_on_time = col("event_time") > watermark(limits.lateness_ms)
    return with_stream_clock(batched).where(is_on_time).drop("stream_clock")


def sliding_verdicts(batched: DataFrame, limits: Limits) -> DataFrame:
    """Evaluate the sliding rule per host and batch, allowing out-of-order events.

    Returns ``ip``, ``batch_start``, ``events``, ``last_seen`` and ``is_bot``.

    A burst spans at most two adjacent buckets, so each bucket pair is replayed independently.
    """
    bucket_pairs = group_arrivals_by_bucket_pair(batched, limits)
    bans = bucket_pairs.select("ip", inline(_bans_by_batch(col("arrivals"), limits)))
    events = batched.select("ip", "batch_start", "event_time", lit(1).alias("events"))
    return _running_verdicts(events.unionByName(bans, allowMissingColumns=True))


def group_arrivals_by_bucket_pair(batched: DataFrame, limits: Limits) -> DataFrame:
    """Collect event times by batch for each host and bucket ``pair`` that could contain a burst.

    Timestamps that cannot affect a verdict are pruned. Per bucket and batch, only the latest
    ``min_events`` are needed, since they already form a burst. Among duplicates of one timestamp,
    only the first ``min_events`` are needed. Row size is therefore bounded by the limits, even if
    a host's clock is stuck for years.
    """
    bucket = bin_index("event_time", limits.width_ms)
    min_events = limits.min_events
    event_times = batched.select("ip", "batch_start", "event_time")
    latest_times = top_n_per_key(
        event_times, ["ip", "batch_start", bucket], [desc("event_time")], min_events
    )
    candidates = (
        latest_times.withColumn(
            "pair", explode(array(bucket, try_subtract(bucket, lit(1))))
        )
        .withColumn("in_pair", count("*").over(Window.partitionBy("ip", "pair")))
        .where(col("in_pair") >= min_events)
    )
    return (
        top_n_per_key(
            candidates, ["ip", "pair", "event_time"], ["batch_start"], min_events
        )
        .groupBy("ip", "pair", "batch_start")
        .agg(collect_list("event_time").alias("times"))
        .groupBy("ip", "pair")
        .agg(sort_array(collect_list(struct("batch_start", "times"))).alias("arrivals"))
    )


def tumbling_verdicts(on_time_events: DataFrame, limits: Limits) -> DataFrame:
    """Evaluate the tumbling rule per host and batch. The schema matches ``sliding_verdicts``."""
    running_window = Window.partitionBy("ip", "bucket").orderBy("batch_start")
    reaches_threshold = F.sum("events").over(running_window) >= limits.min_events
    return _running_verdicts(
        on_time_events.groupBy(
            "ip",
            "batch_start",
            bin_index("event_time", limits.width_ms).alias("bucket"),
        )
        .agg(count("*").alias("events"), F.max("event_time").alias("event_time"))
        .withColumn(
            "detection_time",
            when(reaches_threshold, F.max("event_time").over(running_window)),
        )
        .withColumn("ban_end", saturating_add("detection_time", limits.ban_ms - 1))
    )


def flagged_batches(verdicts: DataFrame) -> DataFrame:
    """Return the positive verdicts, the small subset that ``apply_verdicts`` needs."""
    return verdicts.where("is_bot").select("ip", "batch_start", "is_bot")


def apply_verdicts(events: DataFrame, flagged: DataFrame) -> DataFrame:
    """Add ``is_bot`` by joining on all other columns of ``flagged``, defaulting to false."""
    labelled = skew_aware_join(
        events.drop("is_bot"), flagged, flagged.drop("is_bot").columns
    )
    return labelled.withColumn("is_bot", is_true("is_bot"))


def label_by_verdicts(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Label stored events like ``apply_verdicts``, salting keys by the verdicts' event counts."""
    flagged_or_hot = verdicts.where(
        col("is_bot") | (col("events") >= HOT_KEY_ROW_THRESHOLD)
    ).drop("last_seen")
    join_keys = ["ip", "batch_start"]
    labelled = skew_aware_join(
        events.drop("is_bot"),
        materialize(flagged_or_hot),
        join_keys,
        row_count="events",
    )
    return labelled.withColumn("is_bot", is_true("is_bot"))


def label_sliding(batched: DataFrame, limits: Limits) -> DataFrame:
    """Label every event with the sliding detector's ``is_bot`` verdict."""
    return label_by_verdicts(batched, sliding_verdicts(batched, limits))


def label_tumbling(batched: DataFrame, limits: Limits) -> DataFrame:
    """Drop late events and label the rest with the tumbling detector's ``is_bot`` verdict."""
    on_time_events = admitted_events(batched, limits)
    return label_by_verdicts(on_time_events, tumbling_verdicts(on_time_events, limits))


def _bans_by_batch(arrivals: Column, limits: Limits) -> Column:
    """Replay the arrivals of two adjacent buckets, recording the latest ban after each batch.

    The latest burst always falls within the latest ``2 * min_events`` timestamps, so the
    accumulator retains only those.
    """
    ban_type = "struct<batch_start: bigint, ban_end: bigint>"
    state_type = f"struct<times: array<bigint>, bans: array<{ban_type}>>"

    def merge_arrival(state: Column, arrival: Column) -> Column:
        def update_state(times: Column) -> Column:
            ban_end = max_over_sliding_windows(
                times, limits.min_events, SlidingRule(limits).ban_end
            )
            ban = struct(
                arrival["batch_start"].alias("batch_start"), ban_end.alias("ban_end")
            )
            no_new_burst = (size(times) < limits.min_events) | (times == state["times"])
            bans = when(no_new_burst, state["bans"]).otherwise(
                concat(state["bans"], array(ban))
            )
            return struct(times.alias("times"), bans.alias("bans"))

        times_desc = sort_array(concat(state["times"], arrival["times"]), asc=False)
        return let(reverse(F.slice(times_desc, 1, 2 * limits.min_events)), update_state)

    initial_state = struct(array(), array()).cast(state_type)
    return aggregate(
        arrivals, initial_state, merge_arrival, lambda state: state["bans"]
    )


def _running_verdicts(updates: DataFrame) -> DataFrame:
    """Compute one verdict per host and batch from the running maximum event time and ban end."""
    running_window = Window.partitionBy("ip").orderBy("batch_start")
    return (
        updates.groupBy("ip", "batch_start")
        .agg(
            F.sum("events").alias("events"),
            F.max("event_time").alias("last_seen"),
            F.max("ban_end").alias("ban_end"),
        )
        .withColumns(
            {
                name: F.max(name).over(running_window)
                for name in ("last_seen", "ban_end")
            }
        )
        .withColumn("is_bot", is_true(col("last_seen") <= col("ban_end")))
        .drop("ban_end")
    )
