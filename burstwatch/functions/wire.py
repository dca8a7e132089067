"""Event ID generation and wire-format serialization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    md5,
    struct,
    substring,
    to_json,
)

KEEP_NULL_FIELDS = {"ignoreNullFields": "false"}


def event_id(with_topic: bool = False) -> Column:
    """Build a deterministic UUID from ``partition_id``, ``msg_offset`` and optionally ``topic``.

    A replayed message gets the same ID, so it upserts the same row in a keyed store.
    """
    digest = md5(concat_ws(":", *["topic"] * with_topic, "partition_id", "msg_offset"))
    return concat(
        substring(digest, 1, 8),
        lit("-"),
        substring(digest, 9, 4),
        lit("-3"),
        substring(digest, 14, 3),
        lit("-8"),
        substring(digest, 18, 3),
        lit("-"),
        substring(digest, 21, 12),
    )


def serialize_event() -> Column:
    """Serialize an event in the producers' one-line JSON format, with explicit nulls and no ID."""
    fields = struct(col("event_type").alias("type"), "ip", "event_time", "url")
    return to_json(fields, KEEP_NULL_FIELDS)
