"""Burst detection over each host's full event history.

Bots are hot keys by definition, so no step sorts all of a host's events in one task. Events are
first pre-aggregated into counts per host and millisecond. The counts are then split into time
partitions (the ``slab`` column), each overlapping its neighbour by one burst width. Every burst is
therefore fully contained in some partition, and a partition has at most one row per millisecond,
regardless of the host's event volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    lag,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    when,
)

from burstwatch.functions.times import bin_index
from burstwatch.limits import Limits
from burstwatch.operators.hot_keys import skew_aware_join, with_row_number
from burstwatch.rules import Rule
from burstwatch.sources.folders import materialize

_WIDTHS_PER_TIME_PARTITION = 16


def drop_null_event_times(events: DataFrame) -> DataFrame:
    """Drop events with a null ``event_time``."""
    return events.where(col("event_time").isNotNull())


def count_by_timestamp(events: DataFrame) -> DataFrame:
    """Return one row per ``ip`` and ``event_time``, with the event count in ``copies``."""
    return (
        drop_null_event_times(events)
        .groupBy("ip", "event_time")
        .agg(count("*").alias("copies"))
    )


def count_forward_frames(timestamp_counts: DataFrame, width_ms: int) -> DataFrame:
    """Count a host's events from each timestamp to ``width_ms`` later, both bounds inclusive.

    Returns ``ip``, ``anchor_time``, ``frame_events`` and ``frame_end``, the frame's latest time.
    """
    return (
        _with_time_partitions(timestamp_counts, width_ms)
        .select(
            "ip",
            "borrowed",
            col("event_time").alias("anchor_time"),
            _frame_total("copies", width_ms).alias("frame_events"),
            F.max("event_time").over(_cumulative_window(width_ms)).alias("frame_end"),
        )
        .where(~col("borrowed"))
        .drop("borrowed")
    )


def find_bursts(events: DataFrame, limits: Limits) -> DataFrame:
    """Return every frame that reaches the threshold, with its end as ``detection_time``."""
    return (
        count_forward_frames(count_by_timestamp(events), limits.width_ms)
        .where(col("frame_events") >= limits.min_events)
        .withColumnRenamed("frame_end", "detection_time")
    )


def latest_bursts(events: DataFrame, limits: Limits) -> DataFrame:
    """Return each host's most recent row from ``find_bursts``."""
    return (
        find_bursts(events, limits)
        .groupBy("ip")
        .agg(
            F.max("anchor_time").alias("anchor_time"),
            max_by("frame_events", "anchor_time").alias("frame_events"),
            F.max("detection_time").alias("detection_time"),
        )
    )


def latest_burst_events(
    events: DataFrame, limits: Limits, rows_per_task: int = 100_000
) -> DataFrame:
    """Return the events of each host's latest burst, numbered in ``seq`` by time and ``id``.

    Any number of events can share the burst's first millisecond. If a burst has more than
    ``rows_per_task`` events, row numbering is split across tasks.
    """
    bursts = materialize(latest_bursts(events, limits))
    burst_events = skew_aware_join(
        events, bursts.drop("frame_events"), ["ip"], "inner"
    ).where(col("event_time").between(col("anchor_time"), col("detection_time")))
    if not bursts.where(col("frame_events") > rows_per_task).isEmpty():
        return with_row_number(burst_events, ["ip"], ["event_time", "id"], "seq")
    host_window = Window.partitionBy("ip").orderBy("event_time", "id")
    return burst_events.withColumn("seq", row_number().over(host_window).cast("bigint"))


def host_peaks(
    timestamp_counts: DataFrame, width_ms: int, count_columns: Sequence[str]
) -> DataFrame:
    """Compute each count column's total and peak rolling sum over ``width_ms``, per host.

    Returns ``ip`` and, for each count column, ``<column>_events`` and ``<column>_peak``.
    """
    frames = _with_time_partitions(timestamp_counts, width_ms).withColumns(
        {f"{column}_frame": _frame_total(column, width_ms) for column in count_columns}
    )
    return (
        frames.where(~col("borrowed"))
        .groupBy("ip")
        .agg(
            *(F.sum(column).alias(f"{column}_events") for column in count_columns),
            *(
                F.max(f"{column}_frame").alias(f"{column}_peak")
                for column in count_columns
            ),
        )
    )


def find_bans(timestamp_counts: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Compute the ban triggered by each burst, evaluating all rules with a single sort.

    Returns ``ip``, ``ban_start`` (the burst's last event) and one column per rule name with the
    last banned millisecond, or null if that rule detects no burst there.
    """
    run_lengths = {rule.limits.min_events for rule in rules.values()}
    max_width_ms = max(rule.limits.width_ms for rule in rules.values())
    # Cap the duplicates per timestamp, since any more would only detect the same burst again.
    repeats = array_repeat(lit(0), least("copies", lit(max(run_lengths))).cast("int"))
    events = _with_time_partitions(
        timestamp_counts, max_width_ms, look_back=True
    ).withColumn("copy", explode(repeats))
    runs = events.withColumns(
        {
            f"first_of_{n}": lag("event_time", n - 1).over(_time_partition_window())
            for n in run_lengths
        }
    )
    ban_ends = (
        rule.ban_end(
            col(f"first_of_{rule.limits.min_events}"), col("event_time")
        ).alias(name)
        for name, rule in rules.items()
    )
    shortest_run_ms = col("event_time") - col(f"first_of_{min(run_lengths)}")
    return runs.where(~col("borrowed") & (shortest_run_ms <= max_width_ms)).select(
        "ip", col("event_time").alias("ban_start"), *ban_ends
    )


def _with_time_partitions(
    timestamp_counts: DataFrame, width_ms: int, look_back: bool = False
) -> DataFrame:
    """Add each row's time partition (``slab``) and its ``offset`` within that partition.

    Boundary rows are replicated into the adjacent partition, where they are marked ``borrowed``.
    """
    partition_ms = _WIDTHS_PER_TIME_PARTITION * width_ms
    offset = pmod("event_time", lit(partition_ms))
    in_overlap, step = (
        (offset >= partition_ms - width_ms, 1) if look_back else (offset < width_ms, -1)
    )
    steps = when(in_overlap, lit([0, step])).otherwise(lit([0]))
    return (
        timestamp_counts.withColumn("step", explode(steps))
        .withColumns(
            {
                "slab": bin_index("event_time", partition_ms) + col("step"),
                "offset": offset - col("step").cast("bigint") * partition_ms,
                "borrowed": col("step") != 0,
            }
        )
        .drop("step")
    )


def _time_partition_window() -> WindowSpec:
    return Window.partitionBy("ip", "slab").orderBy("offset")


def _cumulative_window(lookahead_ms: int) -> WindowSpec:
    return _time_partition_window().rangeBetween(
        Window.unboundedPreceding, lookahead_ms
    )


def _frame_total(column: str, width_ms: int) -> Column:
    # Subtract cumulative sums: Spark recomputes a sliding frame for every row, but extends an
    # expanding frame in constant time.
    return (
        F.sum(column).over(_cumulative_window(width_ms))
        - F.sum(column).over(_cumulative_window(0))
        + col(column)
    )
