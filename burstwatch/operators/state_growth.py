"""Per-minute state size of the sliding detector, computed from stored events.

A host's timestamp list only changes in minutes when it sends events. Its history is modelled as
intervals of constant state, which avoids generating a row for every host in every minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    length,
    lit,
    row_number,
    sequence,
    struct,
    unix_millis,
    when,
)

from burstwatch.functions.columns import coalesce_zero
from burstwatch.functions.times import saturating_add, bin_index
from burstwatch.limits import MINUTE_MS, Limits
from burstwatch.operators.bursts import drop_null_event_times
from burstwatch.operators.hot_keys import skew_aware_join, with_preceding_max
from burstwatch.sources.folders import ScratchSpace, materialize

# Spans of 2**level minutes, up to this level, cover any range of timestamps.
_MAX_SPAN_LEVEL = 39
_RUNNING_TOTALS = ("known_hosts", "stored_times", "idle_hosts", "idle_times")


def state_size_by_minute(events: DataFrame, limits: Limits) -> DataFrame:
    """Count the hosts and timestamps in state at the end of each arrival minute that has events.

    A host is idle if its latest event time lags the global maximum by more than
    ``lateness_ms + idle_ms``. The unpartitioned windows only process one or two rows per minute.
    """
    intervals = _host_state_intervals(events, limits)
    max_event_time = F.max("clock").over(Window.orderBy("minute"))
    minute_stats = materialize(
        intervals.groupBy("minute")
        .agg(
            count("*").alias("sending_hosts"),
            count_if("is_first").alias("known_hosts"),
            F.sum("growth").alias("stored_times"),
            F.max("clock").alias("clock"),
        )
        .withColumn(
            "clock",
            saturating_add(max_event_time, -limits.lateness_ms - limits.idle_ms),
        )
    )
    end_minute = minute_stats.agg(F.max("minute") + 1).scalar()
    intervals = intervals.withColumn("end", coalesce("end", end_minute))
    running_window = Window.orderBy("minute")
    return (
        minute_stats.join(_idle_deltas(intervals, minute_stats), "minute", "full")
        .withColumns(
            {
                name: coalesce_zero(F.sum(name).over(running_window))
                for name in _RUNNING_TOTALS
            }
        )
        .join(_max_list_lengths(intervals, minute_stats), "minute")
        .select(
            (col("minute") * MINUTE_MS).alias("minute_start"),
            "known_hosts",
            "sending_hosts",
            "stored_times",
            "longest_list",
            "idle_hosts",
            "idle_times",
        )
    )


def _host_state_intervals(events: DataFrame, limits: Limits) -> DataFrame:
    """Return one state interval, ``[minute, end)``, per host and active minute.

    ``clock`` is the host's latest event time so far and ``length`` is its timestamp list's size.
    """
    minute = bin_index(unix_millis("arrived_at"), MINUTE_MS).alias("minute")
    event_times = drop_null_event_times(events).select("ip", minute, "event_time")
    host_window = Window.partitionBy("ip").orderBy("minute")
    with ScratchSpace() as scratch:
        host_clocks = scratch.store(
            event_times.groupBy("ip", "minute")
            .agg(count("*").alias("events"), F.max("event_time").alias("clock"))
            .withColumn("clock", F.max("clock").over(host_window))
            .withColumn("clock_before", lag("clock").over(host_window))
        )
        inserted_times = (
            skew_aware_join(
                event_times,
                host_clocks.drop("clock_before"),
                ["ip", "minute"],
                "inner",
                "events",
            )
            .where(col("event_time") >= saturating_add("clock", -limits.retention_ms))
            .groupBy("ip", "minute", "event_time")
            .agg(count("*").alias("copies"))
        )
        return materialize(
            _list_length_deltas(inserted_times, host_clocks, limits.retention_ms)
            .unionByName(
                host_clocks.select("ip", "minute", "clock"), allowMissingColumns=True
            )
            .groupBy("ip", "minute")
            .agg(
                coalesce_zero(F.sum("growth")).alias("growth"),
                F.max("clock").alias("clock"),
            )
            .select(
                "minute",
                "clock",
                "growth",
                F.sum("growth").over(host_window).alias("length"),
                lead("minute").over(host_window).alias("end"),
                (row_number().over(host_window) == 1).alias("is_first"),
            )
        )


def _list_length_deltas(
    inserted_times: DataFrame, host_clocks: DataFrame, retention_ms: int
) -> DataFrame:
    """Return list size deltas (``growth``) at the minutes each timestamp is inserted and evicted.

    Each advance of a host's clock evicts a range of timestamps. The list spans at most two bins of
    width ``retention_ms``. Within a bin sorted by event time, only the closest preceding eviction
    range can contain a given timestamp.
    """
    prev_cutoff = saturating_add("clock_before", -retention_ms)
    bins = array(
        bin_index(prev_cutoff, retention_ms), bin_index("clock_before", retention_ms)
    )
    evictions = host_clocks.where(col("clock") > col("clock_before")).select(
        "ip",
        prev_cutoff.alias("event_time"),
        struct(saturating_add("clock", -retention_ms).alias("until"), "minute").alias(
            "cut"
        ),
        explode(bins).alias("cell"),
    )
    bin_window = Window.partitionBy("ip", "cell").orderBy("event_time")
    eviction_minute = when(col("event_time") < col("cut.until"), col("cut.minute"))
    return (
        inserted_times.withColumn("cell", bin_index("event_time", retention_ms))
        .unionByName(evictions, allowMissingColumns=True)
        .withColumn("cut", F.max("cut").over(bin_window))
        .where(col("copies").isNotNull())
        .select(
            "ip", _interval_deltas(col("minute"), eviction_minute, growth=col("copies"))
        )
        .where(col("minute").isNotNull())
    )


def _idle_deltas(intervals: DataFrame, minute_stats: DataFrame) -> DataFrame:
    """Return the per-minute change in ``idle_hosts`` and ``idle_times``.

    In ``minute_stats``, ``clock`` is a non-decreasing cutoff: hosts with an older clock are idle.
    """
    clocks = (
        minute_stats.select("clock", "minute")
        .unionByName(intervals.select("clock"), allowMissingColumns=True)
        .groupBy("clock")
        .agg(F.max("minute").alias("minute"))
    )
    idle_starts = with_preceding_max(clocks, [], "clock", ["minute"]).select(
        "clock", (greatest("minute", "earlier_minute") + 1).alias("idle_from")
    )
    start = greatest("minute", "idle_from")
    return (
        skew_aware_join(intervals, materialize(idle_starts), ["clock"], "inner")
        .where(start < col("end"))
        .select(
            _interval_deltas(
                start, col("end"), idle_hosts=lit(1), idle_times=col("length")
            )
        )
        .groupBy("minute")
        .agg(
            F.sum("idle_hosts").alias("idle_hosts"),
            F.sum("idle_times").alias("idle_times"),
        )
    )


def _max_list_lengths(intervals: DataFrame, minute_stats: DataFrame) -> DataFrame:
    """Return the maximum list length across hosts for each minute, as ``longest_list``.

    Each interval is covered by dyadic spans: the first and last aligned span of each power-of-two
    size that fit inside it. Each minute is then joined to the span containing it at every level.
    """

    def explode_levels(max_level: Column) -> Column:
        return explode(sequence(lit(0), max_level))

    first = expr("shiftright(minute - 1, level) + 1")
    last = expr("shiftright(end, level) - 1")
    spans = (
        intervals.groupBy("minute", "end")
        .agg(F.max("length").alias("length"))
        .withColumn(
            "level", explode_levels(length(F.bin(col("end") - col("minute"))) - 1)
        )
        .where(first <= last)
        .withColumn("span", explode(array(first, last)))
        .groupBy("level", "span")
        .agg(F.max("length").alias("length"))
    )
    return (
        minute_stats.withColumn("level", explode_levels(lit(_MAX_SPAN_LEVEL)))
        .withColumn("span", expr("shiftright(minute, level)"))
        .join(spans, ["level", "span"])
        .groupBy("minute")
        .agg(F.max("length").alias("longest_list"))
    )


def _interval_deltas(start: Column, end: Column, **amounts: Column) -> Column:
    """Emit two delta rows: ``amounts`` at the start minute and their negation at the end minute."""

    def build_delta(minute: Column, sign: int) -> Column:
        signed_amounts = (
            (sign * amount).alias(name) for name, amount in amounts.items()
        )
        return struct(minute.alias("minute"), *signed_amounts)

    return inline(array(build_delta(start, 1), build_delta(end, -1)))
