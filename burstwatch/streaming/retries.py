"""Streaming deduplication of events that producers retry under new IDs.

Copies of an event form a *run* as long as each arrives within a given gap of the previous one.
Arrival time is bucketed into *cells* of that length, so only the first copy in a cell can start a
run, and whether it does depends only on the last copy in the previous cell. The job is therefore a
plain streaming aggregation over pairs of cells: copies are partially aggregated before the shuffle,
and the watermark evicts the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    expr,
    lit,
    pmod,
    struct,
    unix_micros,
    unix_millis,
    when,
    window,
)

from burstwatch.functions.columns import is_true
from burstwatch.operators.feed_audits import CONTENT_COLUMNS
from burstwatch.sources.sinks import Sink
from burstwatch.streaming.job import StreamJob, for_each_batch

# Both steps sort full event rows several times per task and hold all the sort buffers at once.
EVENTS_PER_TASK = 200_000


def retry_suppressor(
    events: DataFrame, event_sink: Sink, count_sink: Sink, gap_ms: int
) -> StreamJob:
    """Append the first row of each run to ``event_sink``, in the micro-batch in which it arrives.

    Whenever duplicates are suppressed, the running count for that ``cell`` is appended to
    ``count_sink``. Events must arrive in ``arrived_at`` order. Ties are broken by the lowest ID.
    """
    gap_interval = f"{gap_ms} milliseconds"
    cell_start = unix_millis("cells.end") - gap_ms
    in_cell = unix_millis("arrived_at") >= cell_start
    arrival_gap_us = unix_micros("first.arrived_at") - unix_micros("last_before")
    updates = (
        events.withWatermark("arrived_at", "0 seconds")
        # In a stream, current_timestamp() is the micro-batch timestamp and is stable on retry.
        .withColumn("trigger", current_timestamp())
        .withColumn(
            "cells", window("arrived_at", f"{2 * gap_ms} milliseconds", gap_interval)
        )
        .groupBy(*CONTENT_COLUMNS, "cells")
        .agg(
            F.min(when(in_cell, struct("trigger", "arrived_at", "id"))).alias("first"),
            count_if(in_cell).alias("copies"),
            F.max(when(~in_cell, col("arrived_at"))).alias("last_before"),
        )
        .where(col("copies") > 0)
        .withColumn("starts_run", ~is_true(arrival_gap_us <= 1000 * gap_ms))
        .select(
            # Spark fails to cache a micro-batch that it knows to be sorted by some of its columns.
            struct("first.id", *CONTENT_COLUMNS, "first.arrived_at").alias("row"),
            cell_start.alias("cell"),
            (col("copies") - col("starts_run").cast("int")).alias("suppressed"),
            expr("starts_run AND first.trigger = current_timestamp()").alias(
                "passes_now"
            ),
        )
    )

    def write_batch(batch: DataFrame, tag: str) -> None:
        rows = batch.select("row.*", "*")
        event_sink.append(
            rows.where("passes_now").select("id", *CONTENT_COLUMNS, "arrived_at"), tag
        )
        count_sink.append(
            rows.where("suppressed > 0").select(*CONTENT_COLUMNS, "cell", "suppressed"),
            tag,
        )

    return StreamJob(
        events.sparkSession, for_each_batch(updates, write_batch, "update")
    )


def with_suppressed_counts(
    deduplicated: DataFrame, retry_counts: DataFrame, gap_ms: int
) -> DataFrame:
    """Add to each deduplicated row the number of duplicates ``suppressed`` in its run so far.

    An event contributes at most two rows per cell, however often it is retried. Both tables are
    append-only, so the partition count scales with their row counts, which are computed eagerly.
    """
    min_partitions = int(
        deduplicated.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        min_partitions,
        (deduplicated.count() + retry_counts.count()) // EVENTS_PER_TASK + 1,
    )
    arrival_ms = unix_millis("arrived_at")
    run_starts = deduplicated.withColumn(
        "cell", arrival_ms - pmod(arrival_ms, lit(gap_ms))
    )
    by_cell = retry_counts.repartition(
        num_partitions, *CONTENT_COLUMNS, "cell"
    ).groupBy(*CONTENT_COLUMNS, "cell")
    cell_counts = by_cell.agg(F.max("suppressed").alias("suppressed"))
    running_window = Window.partitionBy(*CONTENT_COLUMNS).orderBy("cell")
    return (
        run_starts.withColumn("suppressed", lit(0))
        .unionByName(cell_counts, allowMissingColumns=True)
        .repartition(num_partitions, *CONTENT_COLUMNS)
        .withColumn("arrived_at", F.max("arrived_at").over(running_window))
        .groupBy(*CONTENT_COLUMNS, "arrived_at")
        .agg(F.max("id").alias("id"), F.sum("suppressed").alias("suppressed"))
        .select(*deduplicated.columns, "suppressed")
    )
