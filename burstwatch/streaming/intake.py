"""Input validation for the streaming detectors.

Each validator returns *validated* rows: events with ``arrived_at`` and an ``error`` column that
holds the reason the detector must skip the row, or null if the row is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, when

from burstwatch.functions.times import MAX_CALENDAR_MS
from burstwatch.functions.wire import event_id
from burstwatch.operators.decoding import MALFORMED, decode

UNUSABLE_TIME = "unusable_time"


def validate_strict(messages: DataFrame) -> DataFrame:
    """Validate that each message has all four fields with the correct types."""
    return _with_event_id(decode(messages))


def validate_lenient(messages: DataFrame) -> DataFrame:
    """Validate that each message is a JSON object with an event time before the year 10000."""
    error = (
        when(~col("is_object"), MALFORMED)
        .when(col("event_time") <= MAX_CALENDAR_MS, None)
        .otherwise(UNUSABLE_TIME)
    )
    return _with_event_id(decode(messages).withColumn("error", error))


def validate_events(events: DataFrame) -> DataFrame:
    """Validate that each decoded event has a non-null event time."""
    return events.withColumn("error", when(col("event_time").isNull(), UNUSABLE_TIME))


def with_processing_time(messages: DataFrame) -> DataFrame:
    """Set ``arrived_at`` to the micro-batch timestamp, so that each trigger forms one batch.

    Spark stores that timestamp in the checkpoint, so a retried micro-batch gets the same value.
    """
    return messages.withColumn("arrived_at", current_timestamp())


def get_accepted_events(validated: DataFrame) -> DataFrame:
    """Return the events that passed validation."""
    return validated.where(col("error").isNull()).drop("error", "payload")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their ``error``."""
    return validated.where(col("error").isNotNull())


def _with_event_id(decoded: DataFrame) -> DataFrame:
    """Add the event ID, and keep the payload only for rejected rows, which are quarantined."""
    payload = when(col("error").isNotNull(), col("payload"))
    message_id = event_id(with_topic="topic" in decoded.columns)
    return decoded.withColumns({"id": message_id, "payload": payload}).drop("is_object")
