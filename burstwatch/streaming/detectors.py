"""Three streaming detectors that label each event and append it to a result table.

Each takes screened rows (see ``intake``). All of a host's events in a batch get the verdict
computed at the end of that batch, and labels are never updated afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from burstwatch.functions.times import LONG_MIN, as_timestamp
from burstwatch.limits import Limits
from burstwatch.operators.batches import (
    apply_verdicts,
    flagged_batches,
    sliding_verdicts,
    with_batch,
)
from burstwatch.sources.sinks import Sink
from burstwatch.sources.versioned import VersionedTable
from burstwatch.streaming.intake import get_accepted_events, get_rejected_rows
from burstwatch.streaming.job import StreamJob, cached, for_each_batch
from burstwatch.streaming.shards import MAX_SHARDS
from burstwatch.streaming.shared_state import states_of_senders, upsert_host_states
from burstwatch.streaming.verdicts import (
    sliding_verdict_stream,
    tumbling_verdict_stream,
)


@dataclass(frozen=True)
class Outputs:
    """A detector's sinks: one for labelled events and an optional one for rejected rows."""

    results: Sink
    quarantine: Sink | None = None

    def append(self, labelled: DataFrame, screened: DataFrame, tag: str) -> None:
        self.results.append(labelled, tag)
        if self.quarantine:
            self.quarantine.append(get_rejected_rows(screened), tag)


def sliding_detector(
    screened: DataFrame, outputs: Outputs, limits: Limits, num_shards: int = MAX_SHARDS
) -> StreamJob:
    """Build a sliding-window detector with checkpointed state. Late events are never dropped."""

    def write_batch(batch_df: DataFrame, verdicts: DataFrame, tag: str) -> None:
        labelled = apply_verdicts(
            with_batch(get_accepted_events(batch_df), limits), flagged_batches(verdicts)
        )
        outputs.append(labelled, batch_df, tag)

    verdict_stream = sliding_verdict_stream(
        with_batch(get_accepted_events(screened), limits), limits, num_shards
    )
    return StreamJob(
        screened.sparkSession,
        for_each_batch_with_verdicts(screened, verdict_stream, write_batch),
    )


def tumbling_detector(
    screened: DataFrame, outputs: Outputs, limits: Limits, num_shards: int = MAX_SHARDS
) -> StreamJob:
    """Build a tumbling-window detector with checkpointed state.

    Each micro-batch is evaluated as one batch. Events at or before the watermark are dropped, and
    state for idle hosts is evicted. The output ``event_time`` column is a timestamp.
    """

    def write_batch(batch_df: DataFrame, verdicts: DataFrame, tag: str) -> None:
        watermark = verdicts.agg(F.max("watermark_ms")).scalar()
        on_time_events = get_accepted_events(batch_df).where(
            col("event_time") > watermark
        )
        labelled = apply_verdicts(
            on_time_events, verdicts.where("is_bot").drop("watermark_ms")
        )
        outputs.append(
            labelled.withColumn("event_time", as_timestamp("event_time")), batch_df, tag
        )

    verdict_stream = tumbling_verdict_stream(
        get_accepted_events(screened), limits, num_shards
    )
    return StreamJob(
        screened.sparkSession,
        for_each_batch_with_verdicts(screened, verdict_stream, write_batch),
    )


def table_state_detector(
    screened: DataFrame, outputs: Outputs, limits: Limits, state_table: VersionedTable
) -> StreamJob:
    """Build a sliding-window detector backed by a shared state table.

    The table stores every retained event time and outlives the checkpoint. Each batch commits its
    results before its state, so a retry either skips a completed batch or starts from the same
    state as the failed attempt.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if state_table.has(tag):
            return
        events = with_batch(get_accepted_events(batch_df), limits)
        with states_of_senders(state_table, events) as stored_states:
            history = stored_states.select(
                "ip",
                lit(LONG_MIN).alias("batch_start"),
                explode("recent_clicks").alias("event_time"),
            )
            verdicts = sliding_verdicts(
                history.union(events.select(*history.columns)), limits
            )
            with cached(flagged_batches(verdicts)) as flagged:
                outputs.append(apply_verdicts(events, flagged), batch_df, tag)
            upsert_host_states(state_table, stored_states, events, limits, tag)

    return StreamJob(screened.sparkSession, for_each_batch(screened, process_batch))


def for_each_batch_with_verdicts(
    df: DataFrame,
    verdicts: DataFrame,
    handler: Callable[[DataFrame, DataFrame, str], None],
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch's rows, verdicts and tag.

    The two streams are unioned into one query so that they share offsets and a checkpoint.
    """
    combined_df = df.withColumn("_is_row", lit(True)).unionByName(
        verdicts.withColumn("_is_row", lit(False)), allowMissingColumns=True
    )

    def split_batch(batch_df: DataFrame, tag: str) -> None:
        with cached(
            batch_df.where(~col("_is_row")).select(*verdicts.columns)
        ) as batch_verdicts:
            handler(batch_df.where("_is_row").select(*df.columns), batch_verdicts, tag)

    return for_each_batch(combined_df, split_batch)
