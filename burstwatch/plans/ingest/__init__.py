"""Ingestion jobs: decode, quarantine, archive, export and audit event feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from burstwatch.functions.json_text import decode_utf8
from burstwatch.functions.times import arrival_partition_columns, as_timestamp
from burstwatch.functions.wire import event_id, serialize_event
from burstwatch.limits import MINUTE_MS, Limits
from burstwatch.operators import feed_audits, topic_audits
from burstwatch.operators.decoding import (
    decode,
    parseable_events,
    recover_event_times,
    rejected_messages,
    valid_events,
)
from burstwatch.operators.result_table import results_to_events
from burstwatch.sources.folders import resolve_output_folder
from burstwatch.sources.replay import Replay
from burstwatch.sources.sinks import BatchLog
from burstwatch.sources.tables import LABELLED_EVENTS, RECORDED_EVENTS, TOPIC_MESSAGES
from burstwatch.sources.versioned import publish
from burstwatch.streaming.job import StreamJob, batch_tag, to_parquet

_POSITION_COLUMNS = ("partition_id", "msg_offset")


def parse_events_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the messages in which all four fields are present and correctly typed."""
    messages = TOPIC_MESSAGES.read_on_all_cores(spark, data_dir)
    return valid_events(decode(messages)).drop("arrived_at")


def parse_events_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message that is a JSON object, setting missing or invalid fields to null."""
    messages = TOPIC_MESSAGES.read_on_all_cores(spark, data_dir)
    events = parseable_events(decode(messages)).drop("arrived_at")
    return events.withColumn("event_ts", as_timestamp("event_time"))


def rejected_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine the messages rejected by strict decoding, with their original text and error."""
    rejected = rejected_messages(
        decode(TOPIC_MESSAGES.read_on_all_cores(spark, data_dir))
    )
    quarantine = rejected.select(
        *_POSITION_COLUMNS, decode_utf8("payload").alias("original_message"), "error"
    )
    return publish(quarantine, f"{resolve_output_folder(spark, output)}/quarantine")


def recover_rejected_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover messages rejected only for a date-formatted or fractional time, for backfill."""
    rejected = rejected_messages(
        decode(TOPIC_MESSAGES.read_on_all_cores(spark, data_dir))
    )
    return recover_event_times(rejected).drop("arrived_at")


def assign_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each message's ID from its partition and offset, so it is stable across replays."""
    return TOPIC_MESSAGES.read(spark, data_dir).select(
        *_POSITION_COLUMNS, event_id().alias("id")
    )


def encode_events_json(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export events as text files in the wire format for republishing.

    The files contain one message per line, without IDs. An existing export is never overwritten.
    """
    messages = RECORDED_EVENTS.read(spark, data_dir).select(
        "id", serialize_event().alias("message")
    )
    messages.select("message").write.text(
        f"{resolve_output_folder(spark, output)}/messages"
    )
    return messages


def archive_topic_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the topic's message text to Parquet, partitioned by UTC arrival date and hour.

    Rerunning with the same ``output`` appends only new messages.
    """
    output_dir = resolve_output_folder(spark, output)
    partition_cols = arrival_partition_columns()
    archived = (
        TOPIC_MESSAGES.read_stream(spark, data_dir)
        .withColumns({**partition_cols, "message": decode_utf8("payload")})
        .drop("payload")
    )
    writer = to_parquet(archived, f"{output_dir}/archive").partitionBy(*partition_cols)
    StreamJob(spark, writer).run_available(f"{output_dir}/checkpoint")
    return (
        spark.read.schema(archived.schema)
        .parquet(f"{output_dir}/archive")
        .select(*archived.columns)
    )


def source_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_ms: int = 10 * MINUTE_MS,
    output: str | None = None,
) -> DataFrame:
    """Replay recorded events from JSON files, tagging each with its micro-batch in ``batch_no``."""
    output_dir = resolve_output_folder(spark, output)
    feed = RECORDED_EVENTS.feed(spark, data_dir)
    replay = Replay(feed, f"{output_dir}/replay", delivery_ms, file_format="json")
    batch_log = BatchLog(spark, f"{output_dir}/delivered")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered = batch_df.withColumn("batch_no", lit(batch_id + 1).cast("bigint"))
        batch_log.append(numbered, batch_tag(batch_df, batch_id))

    writer = replay.stream().drop("arrived_at").writeStream.foreachBatch(write_batch)
    StreamJob(spark, writer).run_replay(replay, f"{output_dir}/checkpoint")
    return batch_log.read()


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level message fields by JSON type to detect schema drift in producers."""
    return topic_audits.profile_json_fields(
        TOPIC_MESSAGES.read_on_all_cores(spark, data_dir)
    )


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the topic's partitions for missing offsets and skew."""
    return topic_audits.audit_offsets(TOPIC_MESSAGES.read(spark, data_dir))


def event_quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    window_ms: int = 10 * MINUTE_MS,
) -> DataFrame:
    """Count duplicates, missing values and events with clock skew per arrival window."""
    return feed_audits.quality_report(
        RECORDED_EVENTS.read(spark, data_dir), limits, window_ms
    )


def subtract_written_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recorded events missing from the result table, matching on content rather than ID."""
    written_events = results_to_events(LABELLED_EVENTS.read(spark, data_dir))
    return feed_audits.missing_events(
        RECORDED_EVENTS.read(spark, data_dir), written_events
    )
