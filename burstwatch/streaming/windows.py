"""Streaming event-time windows: tumbling buckets, sessions and sliding top-N rankings.

These use Spark's built-in streaming aggregations, which partially aggregate each host's events
before the shuffle and evict state as the watermark advances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    session_window,
    timestamp_millis,
    unix_millis,
    window,
)

from burstwatch.functions.times import delay_ms, watermark_time
from burstwatch.limits import Limits
from burstwatch.operators.buckets import reaches_threshold
from burstwatch.operators.hot_keys import top_n_per_key
from burstwatch.sources.versioned import VersionedTable
from burstwatch.streaming.job import StreamJob, for_each_batch, to_parquet

TOP_HOSTS_SCHEMA = "window_start bigint, place int, ip string, events bigint"
SESSION_SCHEMA = "ip string, session_start bigint, session_end bigint, events bigint, click_events bigint"


def filter_on_time(events: DataFrame, tolerance_ms: int) -> DataFrame:
    """Keep events whose event time is within ``tolerance_ms`` before or after their arrival."""
    return events.where(delay_ms().between(-tolerance_ms, tolerance_ms))


def closed_buckets(events: DataFrame, path: str, limits: Limits) -> StreamJob:
    """Append each host's bucket once, when the watermark reaches its end."""
    buckets = (
        events.where(col("event_time") > 0)
        .select("ip", "event_time", watermark_time("event_time").alias("event_ts"))
        .withWatermark("event_ts", _interval(limits.lateness_ms))
        .groupBy("ip", window("event_ts", _interval(limits.width_ms)))
        .agg(count("*").alias("click_count"), F.max("event_time").alias("last_click"))
        .select(
            "ip",
            unix_millis("window.start").alias("window_start"),
            "click_count",
            "last_click",
            reaches_threshold(limits).alias("is_bot"),
        )
    )
    # When multiple stateful operators are allowed, Spark accepts late rows for one extra batch.
    settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
    writer = to_parquet(buckets, path)
    return StreamJob(events.sparkSession, writer, settings, follows_watermark=True)


def closed_sessions(
    events: DataFrame, path: str, gap_ms: int, tolerance_ms: int
) -> StreamJob:
    """Sessionize on-time events and append each session once, when it can no longer be extended."""
    sessions = (
        _with_event_time_watermark(events, tolerance_ms, "event_type")
        .groupBy("ip", session_window("event_ts", _interval(gap_ms)))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("events"),
            F.sum(col("event_type").eqNullSafe("click").cast("int")).alias(
                "click_events"
            ),
        )
        .drop("session_window")
    )
    # Merge sessions locally first, to avoid shuffling all of a host's events to a single task.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return StreamJob(events.sparkSession, to_parquet(sessions, path), settings)


def read_open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the open sessions from a ``closed_sessions`` checkpoint, in that job's output schema."""
    return (
        spark.read.format("statestore")
        .load(checkpoint)
        .select(
            "value.ip",
            col("value.min").alias("session_start"),
            col("value.max").alias("session_end"),
            col("value.count").alias("events"),
            col("value.sum").alias("click_events"),
        )
    )


def top_hosts(
    events: DataFrame,
    rankings: VersionedTable,
    top_n: int,
    window_ms: int,
    slide_ms: int,
    tolerance_ms: int,
) -> StreamJob:
    """Upsert the top hosts by on-time event count, keyed by ``window_start`` and ``place``.

    Counts only increase, so a window's new top N can only come from its previous top N and the
    counts updated in this micro-batch. No other hosts need to be ranked.
    """
    counts = (
        _with_event_time_watermark(events, tolerance_ms)
        .groupBy("ip", window("event_ts", _interval(window_ms), _interval(slide_ms)))
        .agg(count("*").alias("events"))
        .select(unix_millis("window.start").alias("window_start"), "ip", "events")
    )

    def upsert_rankings(updates: DataFrame, tag: str) -> None:
        previous = rankings.read().join(
            updates.select("window_start").distinct(), "window_start"
        )
        candidates = (
            updates.unionByName(previous.drop("place"))
            .groupBy("window_start", "ip")
            .agg(F.max("events").alias("events"))
        )
        order_by = [desc("events"), asc_nulls_last("ip")]
        rankings.upsert(
            top_n_per_key(candidates, ["window_start"], order_by, top_n), tag
        )

    return StreamJob(
        events.sparkSession, for_each_batch(counts, upsert_rankings, "update")
    )


def _with_event_time_watermark(
    events: DataFrame, tolerance_ms: int, *columns: str
) -> DataFrame:
    """Filter to on-time events and add a watermark that never drops any of them.

    The delay covers twice the tolerance, because an event that is early by the full tolerance may
    be followed by one that is equally late.
    """
    return (
        filter_on_time(events, tolerance_ms)
        .select(
            "ip",
            "event_time",
            *columns,
            timestamp_millis("event_time").alias("event_ts"),
        )
        .withWatermark("event_ts", _interval(2 * tolerance_ms + 1))
    )


def _interval(ms: int) -> str:
    return f"{ms} milliseconds"
