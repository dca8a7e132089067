"""User-defined detection rules.

A rule is a boolean aggregate over one host's retained event times. Its input has one row per
distinct timestamp, so the row count is bounded by the retention period in milliseconds:

``event_time``
    The event time, in epoch ms.
``copies``
    The host's event count at that timestamp.
``age_ms``
    The time between this timestamp and the host's latest event.
``gap_ms``
    The time since the previous distinct timestamp; null for the first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lit, struct, when

from burstwatch.functions.columns import is_true, coalesce_zero
from burstwatch.limits import Limits
from burstwatch.operators.retention import recent_ticks


def volume_rule(min_events: int) -> Column:
    """Flag hosts with at least ``min_events`` retained events, regardless of their timing."""
    return F.sum("copies") >= min_events


def regular_interval_rule(min_events: int, max_jitter_ms: int) -> Column:
    """Flag hosts with ``min_events`` or more events whose gaps vary by at most ``max_jitter_ms``."""
    shortest_gap = F.min(when(col("copies") > 1, 0).otherwise(col("gap_ms")))
    longest_gap = coalesce_zero(F.max("gap_ms"))
    return volume_rule(min_events) & (longest_gap - shortest_gap <= max_jitter_ms)


def apply_rules(
    events: DataFrame, rules: Mapping[str, Column], limits: Limits
) -> DataFrame:
    """Evaluate all rules in a single aggregation.

    Returns one row per host and rule: ``ip``, ``rule_name``, ``click_count`` (retained events),
    ``is_bot`` and ``detection_time``, the host's latest event time if the rule fires.
    """
    host_window = Window.partitionBy("ip").orderBy("event_time")
    outcomes = (
        struct(lit(name).alias("rule_name"), is_true(condition).alias("is_bot"))
        for name, condition in rules.items()
    )
    return (
        recent_ticks(events, limits)
        .withColumn("gap_ms", col("event_time") - lag("event_time").over(host_window))
        .groupBy("ip")
        .agg(
            F.sum("copies").alias("click_count"),
            F.max("event_time").alias("last_seen"),
            array(*outcomes).alias("outcomes"),
        )
        .select("*", inline("outcomes"))
        .withColumn("detection_time", when(col("is_bot"), col("last_seen")))
        .select("ip", "rule_name", "click_count", "is_bot", "detection_time")
    )
