"""Streaming jobs that monitor traffic alongside the detectors.

Each job streams a stored feed and stops once it is consumed. Checkpoints are stored in ``output``,
so rerunning a job with the same ``output`` resumes where it stopped and processes any new files.
``delivery_ms`` is the maximum span of arrival time per micro-batch; it has no effect on the
results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burstwatch.limits import HOUR_MS, MINUTE_MS, SECOND_MS, Limits
from burstwatch.sources.feeds import Feed, empty_dataframe
from burstwatch.sources.folders import Folder, resolve_output_folder
from burstwatch.sources.replay import Replay
from burstwatch.sources.sinks import BatchLog
from burstwatch.sources.tables import HOST_STATES, RECORDED_EVENTS, TOPIC_MESSAGES
from burstwatch.sources.versioned import VersionedTable, publish
from burstwatch.streaming import monitors, retries, windows
from burstwatch.streaming.blind_clicks import BlindClickFinder
from burstwatch.streaming.job import StreamJob, to_parquet
from burstwatch.streaming.shards import get_or_init_shard_count
from burstwatch.streaming.shared_state import known_bot_tagger

_TEN_MINUTES_MS = 10 * MINUTE_MS


def stream_ban_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    delivery_ms: int = HOUR_MS,
    output: str | None = None,
) -> DataFrame:
    """Append an alert whenever the sliding detector bans or unbans a host."""
    folder = resolve_output_folder(spark, output)
    replay = Replay(
        _recorded_events_feed(spark, data_dir),
        f"{folder}/replay",
        limits.batch_ms,
        delivery_ms,
    )
    num_shards = get_or_init_shard_count(spark, f"{folder}/checkpoint", replay)
    alerts = monitors.ban_alerts(replay.stream(), limits, num_shards)
    job = StreamJob(spark, to_parquet(alerts, f"{folder}/alerts"))
    job.run_replay(replay, f"{folder}/checkpoint")
    return spark.read.schema(alerts.schema).parquet(f"{folder}/alerts")


def stream_live_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    view: str = "live_summary",
    limits: Limits = Limits(),
    delivery_ms: int = HOUR_MS,
    output: str | None = None,
) -> DataFrame:
    """Maintain the sliding detector's per-minute totals in a named view for dashboards to query."""
    folder = resolve_output_folder(spark, output)
    replay = Replay(
        _recorded_events_feed(spark, data_dir),
        f"{folder}/replay",
        limits.batch_ms,
        delivery_ms,
    )
    num_shards = get_or_init_shard_count(spark, f"{folder}/checkpoint", replay)
    job = monitors.live_summary(
        replay.stream(), view, f"{folder}/summary", limits, num_shards
    )
    job.run_replay(replay, f"{folder}/checkpoint")
    return spark.table(view)


def stream_closed_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(batch_ms=_TEN_MINUTES_MS),
    output: str | None = None,
) -> DataFrame:
    """Append each host's count per bucket once, when the watermark has closed the bucket."""
    folder = resolve_output_folder(spark, output)
    replay = Replay(
        _recorded_events_feed(spark, data_dir), f"{folder}/replay", limits.batch_ms
    )
    job = windows.closed_buckets(replay.stream(), f"{folder}/buckets", limits)
    job.run_replay(replay, f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/buckets")


def stream_host_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = _TEN_MINUTES_MS,
    tolerance_ms: int = _TEN_MINUTES_MS,
    delivery_ms: int = HOUR_MS,
    output: str | None = None,
) -> DataFrame:
    """Sessionize each host's on-time events, splitting on inactivity gaps longer than ``gap_ms``.

    Closed sessions are appended to one table while the stream runs. Sessions still open when it
    ends are read from the checkpoint and written to a second table.
    """
    folder = resolve_output_folder(spark, output)
    events = _recorded_events_feed(spark, data_dir, "event_type")
    replay = Replay(events, f"{folder}/replay", SECOND_MS, delivery_ms)
    job = windows.closed_sessions(
        replay.stream(), f"{folder}/sessions", gap_ms, tolerance_ms
    )
    job.run_replay(replay, f"{folder}/checkpoint")
    closed_sessions = spark.read.schema(windows.SESSION_SCHEMA).parquet(
        f"{folder}/sessions"
    )
    open_sessions = windows.read_open_sessions(spark, f"{folder}/checkpoint")
    return closed_sessions.unionByName(
        publish(open_sessions, f"{folder}/open_sessions")
    )


def stream_top_hosts(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 10,
    window_ms: int = _TEN_MINUTES_MS,
    slide_ms: int = 5 * MINUTE_MS,
    tolerance_ms: int = _TEN_MINUTES_MS,
    delivery_ms: int = HOUR_MS,
    output: str | None = None,
) -> DataFrame:
    """Rank the busiest hosts per sliding window, updating the rankings as late events arrive."""
    folder = resolve_output_folder(spark, output)
    replay = Replay(
        _recorded_events_feed(spark, data_dir),
        f"{folder}/replay",
        SECOND_MS,
        delivery_ms,
    )
    key_columns = ["window_start", "place"]
    rankings = VersionedTable(
        spark,
        f"{folder}/top_hosts",
        key_columns,
        empty_dataframe(spark, windows.TOP_HOSTS_SCHEMA),
    )
    job = windows.top_hosts(
        replay.stream(), rankings, places, window_ms, slide_ms, tolerance_ms
    )
    job.run_replay(replay, f"{folder}/checkpoint")
    return rankings.read()


def stream_clicks_without_view(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_ms: int = _TEN_MINUTES_MS,
    tolerance_ms: int = _TEN_MINUTES_MS,
    delivery_ms: int = HOUR_MS,
    output: str | None = None,
) -> DataFrame:
    """Find clicks with no prior view of the same URL by the same host, a sign of scripted clicking.

    Finalized clicks are appended to one table while the stream runs. Pending clicks, which a late
    view could still match when it ends, are written to a second table that the next run overwrites.
    """
    folder = resolve_output_folder(spark, output)
    events = RECORDED_EVENTS.feed(spark, data_dir)
    replay = Replay(events, f"{folder}/replay", SECOND_MS, delivery_ms)
    click_log = BatchLog(spark, f"{folder}/clicks")
    state_folder = Folder(spark, f"{folder}/remembered")
    finder = BlindClickFinder(state_folder, click_log, lookback_ms, tolerance_ms)
    finder.job(replay.stream()).run_replay(replay, f"{folder}/checkpoint")
    return click_log.read().unionByName(
        publish(finder.waiting(), f"{folder}/waiting_clicks")
    )


def stream_suppress_retries(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = _TEN_MINUTES_MS,
    delivery_ms: int = HOUR_MS,
    output: str | None = None,
) -> DataFrame:
    """Emit each event once, dropping its duplicates until none has arrived for over ``gap_ms``.

    Rows are appended to the ``passed`` table as they arrive. Returns those rows with a
    ``suppressed`` column counting the duplicates dropped so far.
    """
    folder = resolve_output_folder(spark, output)
    events = RECORDED_EVENTS.feed(spark, data_dir)
    replay = Replay(
        events,
        f"{folder}/replay",
        SECOND_MS,
        delivery_ms,
        rows_per_core=retries.EVENTS_PER_TASK,
    )
    passed_log = BatchLog(spark, f"{folder}/passed")
    count_log = BatchLog(spark, f"{folder}/tallies")
    job = retries.retry_suppressor(replay.stream(), passed_log, count_log, gap_ms)
    job.run_replay(replay, f"{folder}/checkpoint")
    return retries.with_suppressed_counts(passed_log.read(), count_log.read(), gap_ms)


def stream_reject_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    alarm_percent: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Track the per-minute rate of undecodable messages, with an alarm when it is high."""
    folder = resolve_output_folder(spark, output)
    reject_rates = VersionedTable(spark, f"{folder}/reject_rates", ["minute_start"])
    messages = TOPIC_MESSAGES.read_stream_on_all_cores(spark, data_dir)
    monitors.reject_monitor(messages, reject_rates, alarm_percent).run_available(
        f"{folder}/checkpoint"
    )
    return reject_rates.read()


def stream_known_bot_tagging(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    state_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Tag a feed with the bans in the host state table, without running detection.

    The table is read from ``state_dir`` (e.g. a detector's output), defaulting to ``data_dir``.
    """
    folder = resolve_output_folder(spark, output)
    events = RECORDED_EVENTS.read_stream(spark, data_dir).select(
        "id", "ip", "event_time"
    )
    stored_states = HOST_STATES.read_on_all_cores(spark, state_dir or data_dir)
    tagged_log = BatchLog(spark, f"{folder}/tagged")
    known_bot_tagger(events, stored_states, tagged_log, limits).run_available(
        f"{folder}/checkpoint"
    )
    return tagged_log.read()


def _recorded_events_feed(
    spark: SparkSession, data_dir: str, *more_columns: str
) -> Feed:
    """Return the recorded events feed pruned to the required columns, as a replay copies them."""
    events = RECORDED_EVENTS.feed(spark, data_dir)
    return events.select("ip", "event_time", "arrived_at", *more_columns)
