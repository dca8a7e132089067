"""Data quality checks on the raw topic: offset gaps, field profiles and decoding failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from burstwatch.functions.times import arrival_window
from burstwatch.limits import MINUTE_MS, Limits
from burstwatch.operators.bursts import host_peaks, drop_null_event_times
from burstwatch.operators.decoding import WIRE_FIELDS, explode_fields
from burstwatch.operators.hot_keys import count_gaps


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's offset range, offset gaps and share of all messages."""
    offsets = messages.select("partition_id", "msg_offset")
    gaps = (
        count_gaps(offsets, ["partition_id"], "msg_offset")
        .where(col("gap") > 1)
        .groupBy("partition_id")
        .agg(
            F.sum("weight").alias("gaps"),
            F.sum(col("weight") * (col("gap") - 1)).alias("missing_offsets"),
            (F.max("gap") - 1).alias("largest_gap"),
        )
    )
    return (
        offsets.groupBy("partition_id")
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .join(gaps, "partition_id", "left")
        .fillna(0, ["gaps", "missing_offsets", "largest_gap"])
        .withColumn("message_share", col("messages") / offsets.agg(count("*")).scalar())
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last arrival per top-level field and JSON type."""
    return (
        explode_fields(messages)
        .groupBy("field_name", "json_kind")
        .agg(
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("known", col("field_name").isin(*WIRE_FIELDS))
    )


def reject_rates(decoded: DataFrame, alarm_percent: int) -> DataFrame:
    """Compute the rejection rate per arrival minute, setting ``alarm`` above ``alarm_percent``.

    Supports both batch and streaming DataFrames.
    """
    message_count = col("messages")
    rejected_count = col("rejected")
    return (
        decoded.groupBy(arrival_window(MINUTE_MS).alias("minute_start"))
        .agg(count("*").alias("messages"), count("error").alias("rejected"))
        .withColumn("reject_share", rejected_count / message_count)
        .withColumn("alarm", 100 * rejected_count > alarm_percent * message_count)
    )


def compare_decoders(decoded: DataFrame, limits: Limits) -> DataFrame:
    """Return the hosts that have events rejected by strict decoding.

    ``hidden_burst`` is true if the host reaches the threshold only under lenient decoding.
    """
    timestamp_counts = (
        drop_null_event_times(decoded)
        .groupBy("ip", "event_time")
        .agg(
            count_if(col("error").isNull()).alias("strict"), count("*").alias("lenient")
        )
    )
    is_burst = col("lenient_peak") >= limits.min_events
    return (
        host_peaks(timestamp_counts, limits.width_ms, ["strict", "lenient"])
        .where(col("lenient_events") > col("strict_events"))
        .withColumn("hidden_burst", is_burst & (col("strict_peak") < limits.min_events))
    )
