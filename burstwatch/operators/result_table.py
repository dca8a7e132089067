"""Build, correct and reconcile the result table.

Its rows, the *results*, are events with a timestamp in ``event_time``, a label in ``is_bot`` and
a unique ``id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from burstwatch.functions.times import MAX_CALENDAR_MS, arrival_window, utc_date
from burstwatch.limits import HOUR_MS
from burstwatch.operators.labels import label_causal
from burstwatch.rules import Rule

EVENT_COLUMNS = ("id", "event_type", "ip", "event_time", "url")


def results_to_events(results: DataFrame) -> DataFrame:
    """Convert ``event_time`` to epoch ms, rounded down, as the detection operators expect."""
    return results.withColumn("event_time", unix_millis("event_time"))


def has_storable_time() -> Column:
    """Check whether ``event_time`` falls in the UTC years 1970 to 9999. Never null."""
    return col("event_time").isNotNull() & col("event_time").between(0, MAX_CALENDAR_MS)


def build_results(events: DataFrame, rule: Rule) -> DataFrame:
    """Label the events with a storable timestamp, then deduplicate by ``id``.

    Duplicates count towards bursts, as they do in streaming.
    """
    valid_events = events.where(has_storable_time()).select(*EVENT_COLUMNS)
    labelled = label_causal(valid_events, {"is_bot": rule}).dropDuplicates(["id"])
    return labelled.withColumn("event_time", timestamp_millis("event_time"))


def with_upsert_outcome(
    new_results: DataFrame, existing_results: DataFrame
) -> DataFrame:
    """Add the ``outcome`` of upserting each new result by ``id``: inserted or overwritten."""
    existing_ids = existing_results.select("id", lit("overwritten").alias("outcome"))
    return new_results.join(existing_ids, "id", "left").fillna("inserted", "outcome")


def add_to_history(history: DataFrame, results: DataFrame) -> DataFrame:
    """Merge the results into the historical totals per UTC ``event_date`` and host."""
    increments = results.select(
        utc_date("event_time").alias("event_date"),
        "ip",
        lit(1).alias("events"),
        col("is_bot").cast("int").alias("bot_events"),
        col("event_time").alias("first_seen"),
        col("event_time").alias("last_seen"),
    )
    return (
        history.unionByName(increments)
        .groupBy("event_date", "ip")
        .agg(
            F.sum("events").alias("events"),
            F.sum("bot_events").alias("bot_events"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def find_label_corrections(results: DataFrame, rule: Rule) -> DataFrame:
    """Find results whose stored label, ``old_is_bot``, differs from the rule's, ``new_is_bot``."""
    stored_labels = results.select(
        "id",
        "ip",
        "event_time",
        col("is_bot").alias("old_is_bot"),
        unix_millis("event_time").alias("event_ms"),
    )
    relabelled = label_causal(stored_labels, {"new_is_bot": rule}, time="event_ms")
    return relabelled.where(col("old_is_bot") != col("new_is_bot")).drop("event_ms")


def apply_corrections(results: DataFrame, corrections: DataFrame) -> DataFrame:
    """Update ``is_bot`` with the corrected labels, leaving all other columns unchanged."""
    return (
        results.join(corrections.select("id", "new_is_bot"), "id", "left")
        .withColumn("is_bot", coalesce("new_is_bot", "is_bot"))
        .select(*results.columns)
    )


def reconcile_by_run(labelled: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count total, rejected, bot and human messages per ``run_no`` and partition."""
    position_cols = ("run_no", "partition_id", "msg_offset")
    is_bot = col("is_bot")
    return (
        labelled.select(*position_cols, "is_bot")
        .unionByName(quarantined.select(*position_cols), allowMissingColumns=True)
        .groupBy("run_no", "partition_id")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("messages"),
            count_if(is_bot.isNull()).alias("rejected"),
            count_if(is_bot).alias("bot_events"),
            count_if(~is_bot).alias("human_events"),
        )
    )


def reconcile_by_hour(labelled: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count total, rejected, human and bot messages per arrival hour."""
    is_bot = col("is_bot")
    return (
        labelled.select("arrived_at", "ip", "is_bot")
        .unionByName(quarantined.select("arrived_at"), allowMissingColumns=True)
        .groupBy(arrival_window(HOUR_MS).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count_if(is_bot.isNull()).alias("rejected"),
            count_if(~is_bot).alias("human_events"),
            count_if(is_bot).alias("bot_events"),
            count_distinct(when(is_bot, col("ip"))).alias("bot_hosts"),
        )
    )
