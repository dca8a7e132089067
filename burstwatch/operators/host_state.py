"""State table for the sliding-window rule: recent event times and bot status per host.

Serialized states have the columns ``ip`` and ``state_json``. Decoded states have ``ip``,
``recent_clicks``, ``is_bot`` and ``detection_time``. The schema stores all of a host's timestamps
in one value, so events are filtered to the retention window and counted per millisecond before
they are collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    forall,
    inline,
    inline_outer,
    isnotnull,
    size,
    struct,
    to_json,
    transform,
    when,
)

from burstwatch.functions.click_lists import (
    collect_times,
    detection_time,
    filter_retained_times,
)
from burstwatch.functions.columns import is_true, let, expand_struct
from burstwatch.functions.json_text import parse_object
from burstwatch.functions.times import saturating_elapsed
from burstwatch.functions.wire import KEEP_NULL_FIELDS
from burstwatch.limits import Limits
from burstwatch.operators.retention import recent_ticks

# Schema of the state_json column.
_STATE_SCHEMA = "recentClicks: array<bigint>, botDetection: struct<isBot: boolean, detectionTime: bigint>"


def decode_states(serialized_states: DataFrame) -> DataFrame:
    """Deserialize valid states as is. Corrupt entries are dropped, resetting the host's state."""
    return serialized_states.select("*", inline(_parse_state_json())).drop("state_json")


def encode_states(states: DataFrame) -> DataFrame:
    """Serialize states to compact JSON in ``state_json``."""
    bot_detection = struct(
        col("is_bot").alias("isBot"), col("detection_time").alias("detectionTime")
    )
    entry = struct(
        col("recent_clicks").alias("recentClicks"), bot_detection.alias("botDetection")
    )
    encoded = states.withColumn("state_json", to_json(entry, KEEP_NULL_FIELDS))
    return encoded.drop("recent_clicks", "is_bot", "detection_time")


def states_from_events(events: DataFrame, limits: Limits) -> DataFrame:
    """Build each host's state from its events, independent of arrival order and batching."""
    return _collect_new_clicks(events, limits).select(
        "ip", _build_state(col("new_clicks"), limits)
    )


def upsert_states(states: DataFrame, events: DataFrame, limits: Limits) -> DataFrame:
    """Return the new state of each host with events, and an ``outcome`` of updated or inserted.

    The table is keyed by ``ip``, so events with a null ``ip`` are dropped.
    """
    has_existing_state = col("recent_clicks").isNotNull()
    merged_clicks = concat(coalesce("recent_clicks", array()), "new_clicks")
    return (
        _collect_new_clicks(events.where(col("ip").isNotNull()), limits)
        .join(states.select("ip", "recent_clicks"), "ip", "left")
        .select(
            "ip",
            _build_state(merged_clicks, limits),
            when(has_existing_state, "updated").otherwise("inserted").alias("outcome"),
        )
    )


def lift_expired_bans(states: DataFrame, limits: Limits) -> DataFrame:
    """Clear bans at least ``ban_ms`` old as of the host's latest event; flag them in ``lifted``."""
    ban_age = saturating_elapsed("detection_time", array_max("recent_clicks"))
    lifted = col("lifted")
    return states.withColumn(
        "lifted", is_true(col("is_bot") & (ban_age >= limits.ban_ms))
    ).withColumns(
        {
            "is_bot": col("is_bot") & ~lifted,
            "detection_time": when(~lifted, col("detection_time")),
        }
    )


def prune_empty(states: DataFrame) -> DataFrame:
    """Drop states that are not flagged and have no recent clicks."""
    return states.where(col("is_bot") | (size("recent_clicks") > 0))


def clean_up_states(states: DataFrame, limits: Limits) -> DataFrame:
    """Lift expired bans, then drop empty states."""
    return prune_empty(lift_expired_bans(states, limits))


def audit_states(serialized_states: DataFrame, limits: Limits) -> DataFrame:
    """Find stored states that are corrupt, empty, untrimmed or inconsistent with their timestamps.

    Returns ``ip``, the first ``finding`` that applies, ``stored_time`` and ``expected_time``.
    """
    entries = serialized_states.select(
        "ip",
        inline_outer(_parse_state_json()).alias(
            "stored_clicks", "stored_ban", "stored_time"
        ),
    )
    recomputed = entries.select("*", _build_state(col("stored_clicks"), limits))
    finding = (
        when(col("stored_clicks").isNull(), "corrupt")
        .when(size("stored_clicks") == 0, "empty")
        .when(col("is_bot") & ~col("stored_ban"), "missed_ban")
        .when(col("stored_ban") & ~col("is_bot"), "false_ban")
        .when(~col("stored_time").eqNullSafe(col("detection_time")), "wrong_time")
        .when(size("recent_clicks") < size("stored_clicks"), "untrimmed")
    )
    return (
        recomputed.withColumns(
            {"finding": finding, "expected_time": col("detection_time")}
        )
        .where(col("finding").isNotNull())
        .select("ip", "finding", "stored_time", "expected_time")
    )


def _parse_state_json() -> Column:
    """Parse ``state_json`` into a one-element array, or an empty array on a schema mismatch."""
    entries = transform(
        parse_object("state_json", _STATE_SCHEMA),
        lambda entry: struct(
            entry["recentClicks"].alias("recent_clicks"),
            entry["botDetection"]["isBot"].alias("is_bot"),
            entry["botDetection"]["detectionTime"].alias("detection_time"),
        ),
    )
    return F.filter(
        entries,
        lambda entry: entry["is_bot"].isNotNull()
        & forall(entry["recent_clicks"], isnotnull),
    )


def _collect_new_clicks(events: DataFrame, limits: Limits) -> DataFrame:
    return (
        recent_ticks(events, limits)
        .groupBy("ip")
        .agg(collect_times().alias("new_clicks"))
    )


def _build_state(timestamps: Column, limits: Limits) -> Column:
    """Derive ``recent_clicks``, ``is_bot`` and ``detection_time`` from an array of timestamps."""

    def build_state_struct(retained_timestamps: Column) -> Column:
        return let(
            detection_time(retained_timestamps, limits),
            lambda detected_at: struct(
                retained_timestamps.alias("recent_clicks"),
                detected_at.isNotNull().alias("is_bot"),
                detected_at.alias("detection_time"),
            ),
        )

    return expand_struct(
        let(filter_retained_times(timestamps, limits), build_state_struct)
    )
