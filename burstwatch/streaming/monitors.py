"""Streaming jobs that maintain small tables for alerts and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from burstwatch.functions.columns import coalesce_zero
from burstwatch.functions.times import window_start
from burstwatch.limits import MINUTE_MS, Limits
from burstwatch.operators.batches import apply_verdicts, flagged_batches, with_batch
from burstwatch.operators.decoding import decode
from burstwatch.operators.topic_audits import reject_rates
from burstwatch.sources.feeds import empty_dataframe
from burstwatch.sources.versioned import VersionedTable
from burstwatch.streaming.detectors import for_each_batch_with_verdicts
from burstwatch.streaming.job import StreamJob, for_each_batch
from burstwatch.streaming.shards import MAX_SHARDS
from burstwatch.streaming.verdicts import sliding_verdict_stream

_TOTAL_COLUMNS = ("events", "bot_events", "bot_hosts")
_SUMMARY_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("minute_start", *_TOTAL_COLUMNS)
)


def ban_alerts(
    events: DataFrame, limits: Limits, num_shards: int = MAX_SHARDS
) -> DataFrame:
    """Emit a ``banned`` or ``forgiven`` alert whenever a host's sliding-rule verdict changes."""
    alert = when(col("is_bot"), "banned").otherwise("forgiven")
    return (
        sliding_verdict_stream(with_batch(events, limits), limits, num_shards)
        .where(col("is_bot") != col("was_bot"))
        .select("ip", "batch_start", alert.alias("alert"), "last_seen")
    )


def live_summary(
    events: DataFrame,
    view_name: str,
    path: str,
    limits: Limits,
    num_shards: int = MAX_SHARDS,
) -> StreamJob:
    """Maintain the sliding detector's totals per arrival minute in the temp view ``view_name``.

    The view is backed by a versioned table at ``path``, so unlike a memory sink it survives a
    restart and other applications can read it. Each batch is attributed to the minute it starts in.
    """
    spark = events.sparkSession
    summary_table = VersionedTable(
        spark, path, seed=empty_dataframe(spark, _SUMMARY_SCHEMA)
    )
    summary_table.read().createOrReplaceTempView(view_name)

    def update_summary(batch_events: DataFrame, verdicts: DataFrame, tag: str) -> None:
        minute = window_start("batch_start", MINUTE_MS)
        already_counted = minute.eqNullSafe(
            window_start("previous_flagged_batch", MINUTE_MS)
        )
        new_events = apply_verdicts(batch_events, flagged_batches(verdicts)).select(
            minute.alias("minute_start"),
            lit(1).alias("events"),
            col("is_bot").cast("int").alias("bot_events"),
        )
        new_bot_hosts = verdicts.where(col("is_bot") & ~already_counted).select(
            minute.alias("minute_start"), lit(1).alias("bot_hosts")
        )
        totals = (
            summary_table.read()
            .unionByName(new_events, allowMissingColumns=True)
            .unionByName(new_bot_hosts, allowMissingColumns=True)
            .groupBy("minute_start")
            .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in _TOTAL_COLUMNS))
        )
        summary_table.replace(totals, tag).createOrReplaceTempView(view_name)

    batched = with_batch(events, limits)
    verdict_stream = sliding_verdict_stream(batched, limits, num_shards)
    return StreamJob(
        spark,
        for_each_batch_with_verdicts(
            batched.select("ip", "batch_start"), verdict_stream, update_summary
        ),
    )


def reject_monitor(
    messages: DataFrame, rates_table: VersionedTable, alarm_percent: int
) -> StreamJob:
    """Upsert the reject rate of each minute updated by a micro-batch, keyed by ``minute_start``.

    The state is only one row per minute, so no watermark is needed and late data is never dropped.
    """
    rates = reject_rates(decode(messages), alarm_percent)
    return StreamJob(
        messages.sparkSession, for_each_batch(rates, rates_table.upsert, "update")
    )
