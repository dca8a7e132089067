"""Label stored events by event time, independent of arrival order.

Burst detection reads only hosts and timestamps. The full event rows, with their long URLs, are
joined once against the bans, and are not shuffled at all if the bans can be broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lag,
    lit,
    sequence,
    when,
)

from burstwatch.functions.columns import is_true
from burstwatch.functions.times import saturating_elapsed, bin_index
from burstwatch.operators.bursts import (
    count_by_timestamp,
    find_bans,
    drop_null_event_times,
)
from burstwatch.operators.hot_keys import HOT_KEY_ROW_THRESHOLD, skew_aware_join
from burstwatch.rules import Rule
from burstwatch.sources.folders import materialize


def label_causal(
    events: DataFrame,
    rules: Mapping[str, Rule],
    host: str = "ip",
    time: str = "event_time",
) -> DataFrame:
    """Add one boolean column per rule, true if the host was banned at the time of the event.

    Args:
        rules: Rules keyed by output column name. All are evaluated in a single pass.
        host: The column that identifies the sender, of any type.
        time: The event time column, in epoch milliseconds. Rows where it is null are dropped.
    """
    bin_ms = min(rule.shortest_ban_ms for rule in rules.values())
    timestamp_counts = count_by_timestamp(
        events.select(col(host).alias("ip"), col(time).alias("event_time"))
    )
    ban_lookup = materialize(
        _build_ban_lookup(timestamp_counts, rules, bin_ms)
    ).withColumnRenamed("ip", host)

    event_time = col(time)
    binned_events = events.where(event_time.isNotNull()).withColumn(
        "_cell", bin_index(event_time, bin_ms)
    )
    labels = (
        is_true(
            (event_time <= col(f"_{name}_until")) | (event_time >= col(f"_{name}_from"))
        ).alias(name)
        for name in rules
    )
    passthrough_cols = (column for column in events.columns if column not in rules)
    return skew_aware_join(binned_events, ban_lookup, [host, "_cell"]).select(
        *passthrough_cols, *labels
    )


def label_snapshot(events: DataFrame, rule: Rule) -> DataFrame:
    """Add ``is_bot``, true if the event's host is banned as of that host's latest event."""
    is_banned = F.max("event_time") <= F.max("ban_end")
    banned_or_hot_hosts = (
        find_bans(count_by_timestamp(events), {"ban_end": rule})
        .unionByName(
            drop_null_event_times(events).select("ip", "event_time"),
            allowMissingColumns=True,
        )
        .groupBy("ip")
        .agg(is_banned.alias("_banned"), count("event_time").alias("_events"))
        .where(col("_banned") | (col("_events") >= HOT_KEY_ROW_THRESHOLD))
    )
    labelled = skew_aware_join(
        drop_null_event_times(events),
        materialize(banned_or_hot_hosts),
        ["ip"],
        row_count="_events",
    )
    return labelled.withColumn("is_bot", is_true("_banned")).drop("_banned")


def merge_bans_by_cell(events: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Merge the bans from ``find_bans`` that start in the same time bin.

    Bins are as wide as the shortest ban, so such bans overlap and merging is lossless. This keeps
    the row count per host low even during long bursts.
    """
    bin_ms = min(rule.shortest_ban_ms for rule in rules.values())
    return (
        find_bans(count_by_timestamp(events), rules)
        .groupBy("ip", bin_index("ban_start", bin_ms), *map(isnull, rules))
        .agg(
            F.min("ban_start").alias("ban_start"),
            *(F.max(name).alias(name) for name in rules),
        )
        .select("ip", "ban_start", *rules)
        .dropna(how="all", subset=list(rules))
    )


def ban_periods(events: DataFrame, rule: Rule) -> DataFrame:
    """Merge each host's overlapping or adjacent bans into periods and count its events in each.

    Returns ``ip``, ``ban_start`` and ``ban_end`` (both inclusive) and ``events``.
    """
    bin_ms = rule.shortest_ban_ms
    host_window = Window.partitionBy("ip").orderBy("ban_start")
    periods = (
        merge_bans_by_cell(events, {"ban_end": rule})
        .withColumn("previous_end", lag("ban_end").over(host_window))
        .withColumn(
            "period",
            count_if(saturating_elapsed("previous_end", "ban_start") > 1).over(
                host_window
            ),
        )
        .groupBy("ip", "period")
        .agg(F.min("ban_start").alias("ban_start"), F.max("ban_end").alias("ban_end"))
        .withColumn("_cell", _explode_cells(col("ban_start"), col("ban_end"), bin_ms))
    )
    binned_events = drop_null_event_times(events).select(
        "ip", "event_time", bin_index("event_time", bin_ms).alias("_cell")
    )
    return (
        skew_aware_join(binned_events, materialize(periods), ["ip", "_cell"], "inner")
        .where(col("event_time").between(col("ban_start"), col("ban_end")))
        .groupBy("ip", "ban_start", "ban_end")
        .agg(count("*").alias("events"))
    )


def _build_ban_lookup(
    timestamp_counts: DataFrame, rules: Mapping[str, Rule], bin_ms: int
) -> DataFrame:
    """Build a lookup table with one row per host and time bin (``_cell``) that overlaps a ban.

    No ban is shorter than a bin. Within a bin, a host is therefore banned ``until`` the bans from
    earlier bins end, and again ``from`` the bin's first burst to the end of the bin.
    """
    last_end = greatest(lit(None), *rules)
    exploded_bans = (
        find_bans(timestamp_counts, rules)
        .withColumn("_last_end", last_end)
        .withColumn("_cell", _explode_cells(col("ban_start"), col("_last_end"), bin_ms))
        .withColumn("_starts_here", col("_cell") == bin_index("ban_start", bin_ms))
    )
    starts_in_bin = col("_starts_here")
    bounds = []
    for name in rules:
        new_ban_start = when(starts_in_bin & col(name).isNotNull(), col("ban_start"))
        bounds.append(F.min(new_ban_start).alias(f"_{name}_from"))
        bounds.append(F.max(when(~starts_in_bin, col(name))).alias(f"_{name}_until"))
    return exploded_bans.groupBy("ip", "_cell").agg(*bounds)


def _explode_cells(start: Column, end: Column, bin_ms: int) -> Column:
    return explode(sequence(bin_index(start, bin_ms), bin_index(end, bin_ms)))
