"""Jobs that label stored events and backfill, correct or apply retention to the result table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis

from burstwatch.functions.times import arrival_partition_columns, utc_date
from burstwatch.limits import DAY_MS, HOUR_MS, Limits
from burstwatch.operators import batches, result_table
from burstwatch.operators.labels import ban_periods, label_causal, label_snapshot
from burstwatch.plans.merging import merge_new_files
from burstwatch.rules import SlidingRule, TumblingRule
from burstwatch.sources.folders import materialize, resolve_output_folder
from burstwatch.sources.sinks import BatchLog
from burstwatch.sources.tables import (
    HOST_HISTORY,
    LABELLED_EVENTS,
    RECORDED_EVENTS,
    TOPIC_MESSAGES,
    read_activity_log,
)
from burstwatch.sources.versioned import publish
from burstwatch.streaming.intake import (
    get_accepted_events,
    get_rejected_rows,
    validate_strict,
)

THREE_IN_SIX_HOURS = Limits(
    min_events=3, width_ms=6 * HOUR_MS, retention_ms=DAY_MS, ban_ms=DAY_MS
)
_NOONS_OF_25_AND_26_FEBRUARY_2024_MS = (1_708_862_400_000, 1_708_948_800_000)


def label_sliding_causal(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Label each event with whether its host was banned by the sliding rule at event time."""
    events = RECORDED_EVENTS.read(spark, data_dir).drop("arrived_at")
    return label_causal(events, {"is_bot": SlidingRule(limits)})


def label_tumbling_causal(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Label each event with whether its host was banned by the tumbling rule at event time."""
    events = RECORDED_EVENTS.read(spark, data_dir).drop("arrived_at")
    return label_causal(events, {"is_bot": TumblingRule(limits)})


def label_sliding_batched(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Reproduce the streaming sliding detector's labels, accounting for out-of-order events."""
    batched = batches.with_batch(RECORDED_EVENTS.read(spark, data_dir), limits)
    return batches.label_sliding(batched, limits).drop("arrived_at")


def label_tumbling_batched(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Reproduce a run of the streaming tumbling detector, which drops late events."""
    batched = batches.with_batch(RECORDED_EVENTS.read(spark, data_dir), limits)
    return batches.label_tumbling(batched, limits).drop("arrived_at")


def label_events_snapshot(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Assign each event its host's final sliding-rule label, treating the table as one batch."""
    events = RECORDED_EVENTS.read(spark, data_dir).drop("arrived_at")
    return label_snapshot(events, SlidingRule(limits))


def label_user_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = THREE_IN_SIX_HOURS,
    table: str = "events",
    id_column: str = "event_id",
    host_column: str = "user_id",
    time_column: str = "ts",
) -> DataFrame:
    """Apply the sliding and tumbling rules to an activity log with custom columns and limits."""
    activity = read_activity_log(spark, data_dir, table).select(
        id_column, host_column, unix_millis(time_column).alias("event_time")
    )
    rules = {"sliding_bot": SlidingRule(limits), "tumbling_bot": TumblingRule(limits)}
    return label_causal(activity, rules, host=host_column)


def ban_intervals(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """List each host's ban periods, with renewals merged, for firewalls and billing disputes."""
    return ban_periods(RECORDED_EVENTS.read(spark, data_dir), SlidingRule(limits))


def backfill_from_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    output: str | None = None,
) -> DataFrame:
    """Backfill the result and quarantine tables from stored messages, and reconcile row counts.

    Counts are computed from the written tables. A rerun overwrites both tables.
    """
    output_dir = resolve_output_folder(spark, output)
    # Materialize because parsing is the most expensive step and three downstream steps reuse it.
    validated = materialize(
        validate_strict(TOPIC_MESSAGES.read_on_all_cores(spark, data_dir))
    )
    quarantine = publish(
        get_rejected_rows(validated).select(
            "partition_id", "msg_offset", "arrived_at", "payload", "error"
        ),
        f"{output_dir}/quarantine",
    )
    partition_cols = arrival_partition_columns()
    labelled = label_causal(
        get_accepted_events(validated), {"is_bot": SlidingRule(limits)}
    )
    results = publish(
        labelled.withColumns(partition_cols),
        f"{output_dir}/results",
        list(partition_cols),
    )
    return result_table.reconcile_by_hour(results, quarantine)


def backfill_result_table(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    output: str | None = None,
) -> DataFrame:
    """Label a recorded feed and upsert it by ID into a copy of the result table.

    Rows without a storable event time are quarantined exactly once. If the feed has no new files,
    the table is unchanged. Otherwise the whole feed is relabelled, because bursts can span files.
    """
    output_dir = resolve_output_folder(spark, output)
    feed = RECORDED_EVENTS.feed(spark, data_dir)
    quarantine = BatchLog(spark, f"{output_dir}/unusable_times")
    new_rows, new_files = feed.read_new(quarantine.received_files())
    if new_files:
        quarantine.append(
            new_rows.where(~result_table.has_storable_time()),
            uuid.uuid4().hex,
            new_files,
        )

    def compute_changes(existing_rows: DataFrame, _new_rows: DataFrame) -> DataFrame:
        events = RECORDED_EVENTS.read(spark, data_dir)
        results = result_table.build_results(events, SlidingRule(limits))
        return result_table.with_upsert_outcome(results, existing_rows)

    return merge_new_files(
        LABELLED_EVENTS, feed, data_dir, output_dir, compute_changes
    ).fillna("kept", "outcome")


def relabel_result_table(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    output: str | None = None,
) -> DataFrame:
    """Relabel a copy of the result table using the sliding rule and return the corrections."""
    table = LABELLED_EVENTS.copy_in(
        spark, data_dir, resolve_output_folder(spark, output)
    )
    results = table.read()
    corrections = materialize(
        result_table.find_label_corrections(results, SlidingRule(limits))
    )
    table.replace(result_table.apply_corrections(results, corrections))
    return corrections


def age_out_result_table(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs_ms: Sequence[int] = _NOONS_OF_25_AND_26_FEBRUARY_2024_MS,
    output: str | None = None,
) -> DataFrame:
    """Roll up expired results into daily totals per host, and partition the rest by date.

    Each cutoff is one run on a copy of the result table. A run commits the totals first and the
    deletion second, under a shared tag that includes the cutoff. This lets the next run detect and
    complete a pending deletion. Returns the totals of both tables, identified by ``store``.
    """
    output_dir = resolve_output_folder(spark, output)
    results = LABELLED_EVENTS.copy_in(spark, data_dir, output_dir)
    history = HOST_HISTORY.copy_in(spark, data_dir, output_dir)

    def is_before(cutoff_ms: int) -> Column:
        return col("event_time") < timestamp_millis(lit(cutoff_ms))

    def apply_pending_deletion() -> None:
        for _, _, tag in history.commits()[-1:]:
            retained = results.read().where(~is_before(int(tag.partition(".")[2])))
            retained_with_date = retained.withColumn(
                "event_date", utc_date("event_time")
            )
            results.replace(retained_with_date, tag, partition_by=["event_date"])

    apply_pending_deletion()
    for cutoff_ms in cutoffs_ms:
        expired = results.read().where(is_before(cutoff_ms))
        if not history.commits() or not expired.isEmpty():
            totals = result_table.add_to_history(history.read(), expired)
            history.replace(totals, f"{uuid.uuid4().hex}.{cutoff_ms}")
            apply_pending_deletion()
    history_totals = history.read()
    retained_totals = result_table.add_to_history(
        history_totals.limit(0), results.read()
    )
    return history_totals.select(lit("history").alias("store"), "*").union(
        retained_totals.select(lit("result"), "*")
    )
