"""End-to-end streaming jobs for the detectors.

Each job replays a stored topic or feed in arrival order and stops once it is consumed. Checkpoints
are stored in ``output``, so rerunning a job with the same ``output`` resumes where it stopped and
processes any new files. ``delivery_ms`` is the maximum span of arrival time per micro-batch; it
has no effect on the labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count_if,
    lit,
    size,
    unix_micros,
    unix_millis,
)

from burstwatch.limits import HOUR_MS, MINUTE_MS, Limits
from burstwatch.operators.decoding import decode, valid_events
from burstwatch.operators.host_state import decode_states
from burstwatch.operators.result_table import reconcile_by_run
from burstwatch.sources.feeds import Feed, empty_dataframe
from burstwatch.sources.folders import resolve_output_folder
from burstwatch.sources.replay import Replay
from burstwatch.sources.sinks import BatchLog, ConnectorSink
from burstwatch.sources.tables import HOST_STATES, RECORDED_EVENTS, TOPIC_MESSAGES
from burstwatch.sources.versioned import VersionedTable
from burstwatch.streaming import detectors, intake, shared_state, verdicts
from burstwatch.streaming.detectors import Outputs
from burstwatch.streaming.job import StreamJob
from burstwatch.streaming.live import live_detector
from burstwatch.streaming.shards import get_or_init_shard_count

TEN_MINUTE_BATCHES = Limits(batch_ms=10 * MINUTE_MS)
_FIRST_OF_MARCH_2024_MS = 1_709_251_200_000

_LABELLED_MESSAGE_COLUMNS = (
    "partition_id",
    "msg_offset",
    "id",
    "event_type",
    "ip",
    "event_time",
    "url",
    "is_bot",
)


def stream_sliding_detect(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    delivery_ms: int = HOUR_MS,
    output: str | None = None,
) -> DataFrame:
    """Label the topic's valid messages using the sliding rule, and quarantine invalid ones."""
    folder = resolve_output_folder(spark, output)
    messages = TOPIC_MESSAGES.feed(spark, data_dir)
    replay = Replay(messages, f"{folder}/replay", limits.batch_ms, delivery_ms)
    result_log, outputs = _open_result_logs(spark, folder)
    num_shards = get_or_init_shard_count(spark, f"{folder}/checkpoint", replay)
    validated = intake.validate_strict(replay.stream())
    job = detectors.sliding_detector(validated, outputs, limits, num_shards)
    job.run_replay(replay, f"{folder}/checkpoint")
    return result_log.read().select(*_LABELLED_MESSAGE_COLUMNS)


def stream_table_state_detect(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    delivery_ms: int = HOUR_MS,
    state_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Label the topic using the sliding rule, with host state in a table that other jobs can read.

    The table is stored in ``state_dir``, defaulting to ``output``. If it does not exist, it is
    seeded from the host states in ``data_dir``. Each entry holds all of its host's retained
    timestamps.
    """
    folder = resolve_output_folder(spark, output)
    messages = TOPIC_MESSAGES.feed(spark, data_dir)
    replay = Replay(messages, f"{folder}/replay", limits.batch_ms, delivery_ms)
    result_log, outputs = _open_result_logs(spark, folder)
    state_table = _open_shared_state_table(spark, data_dir, state_dir or folder, limits)
    validated = intake.validate_strict(replay.stream())
    job = detectors.table_state_detector(validated, outputs, limits, state_table)
    job.run_replay(replay, f"{folder}/checkpoint")
    return result_log.read().select(*_LABELLED_MESSAGE_COLUMNS)


def stream_tumbling_detect(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = TEN_MINUTE_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Decode the topic leniently, drop late events and label the rest using the tumbling rule."""
    folder = resolve_output_folder(spark, output)
    messages = TOPIC_MESSAGES.feed(spark, data_dir)
    replay = Replay(messages, f"{folder}/replay", limits.batch_ms)
    result_log, outputs = _open_result_logs(spark, folder)
    num_shards = get_or_init_shard_count(spark, f"{folder}/checkpoint", replay)
    validated = intake.validate_lenient(replay.stream())
    job = detectors.tumbling_detector(validated, outputs, limits, num_shards)
    job.run_replay(replay, f"{folder}/checkpoint")
    return result_log.read().select(*_LABELLED_MESSAGE_COLUMNS)


def live_topic_detect(
    spark: SparkSession,
    data_dir: str,
    *,
    detector: str = "table_state",
    limits: Limits = Limits(),
    delivery_ms: int = HOUR_MS,
    output: str | None = None,
) -> DataFrame:
    """Simulate a deployment by running a live detector on the topic's files instead of a broker.

    This is the job that ``python -m burstwatch live`` starts, with Parquet as the sink connector.
    Recorded arrival times replace the wall clock, so the labels match those of a job triggered
    every ``batch_ms``. The tumbling detector needs one micro-batch per trigger.
    """
    folder = resolve_output_folder(spark, output)
    by_arrival = detector != "tumbling"
    messages = _topics_feed(spark, data_dir, [TOPIC_MESSAGES.name])
    replay = Replay(
        messages, f"{folder}/replay", limits.batch_ms, delivery_ms if by_arrival else 0
    )
    outputs = Outputs(
        ConnectorSink("parquet", {"path": f"{folder}/results"}),
        BatchLog(spark, f"{folder}/quarantine"),
    )
    job = live_detector(
        detector,
        replay.stream(),
        outputs,
        limits,
        f"{folder}/{HOST_STATES.name}",
        HOST_STATES.read_on_all_cores(spark, data_dir),
        by_arrival,
    )
    job.run_replay(replay, f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/results")


def stream_topics_detect(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Sequence[str] = (TOPIC_MESSAGES.name,),
    limits: Limits = Limits(),
    delivery_ms: int = HOUR_MS,
    output: str | None = None,
) -> DataFrame:
    """Label multiple topics using the sliding rule, sharing each host's state across topics.

    Each topic is a table in ``data_dir`` with the ``topic_messages`` schema, and resumes from its
    own position. IDs are derived from the topic and the position, so they never collide.
    """
    folder = resolve_output_folder(spark, output)
    messages = _topics_feed(spark, data_dir, topics)
    replay = Replay(messages, f"{folder}/replay", limits.batch_ms, delivery_ms)
    result_log, outputs = _open_result_logs(spark, folder)
    num_shards = get_or_init_shard_count(spark, f"{folder}/checkpoint", replay)
    validated = intake.validate_strict(replay.stream())
    job = detectors.sliding_detector(validated, outputs, limits, num_shards)
    job.run_replay(replay, f"{folder}/checkpoint")
    return result_log.read().select("topic", *_LABELLED_MESSAGE_COLUMNS)


def topic_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    delivery_ms: int = HOUR_MS,
    output: str | None = None,
) -> DataFrame:
    """Run the sliding detector once as a scheduled job, and reconcile message counts per run.

    Each run labels the messages added to the topic since the last run with the same ``output``.
    Only a run that finds new files gets a new ``run_no``. Counts are based on the written output.
    """
    folder = resolve_output_folder(spark, output)
    messages = TOPIC_MESSAGES.feed(spark, data_dir)
    replay = Replay(messages, f"{folder}/replay", limits.batch_ms, delivery_ms)
    result_log, outputs = _open_result_logs(spark, folder)
    validated = intake.validate_strict(replay.stream()).withColumn(
        "run_no", lit(replay.portions)
    )
    num_shards = get_or_init_shard_count(spark, f"{folder}/checkpoint", replay)
    job = detectors.sliding_detector(validated, outputs, limits, num_shards)
    job.run_replay(replay, f"{folder}/checkpoint")
    return reconcile_by_run(
        result_log.read(), BatchLog(spark, f"{folder}/quarantine").read()
    )


def shared_state_handover(
    spark: SparkSession,
    data_dir: str,
    *,
    handover_ms: int = _FIRST_OF_MARCH_2024_MS,
    successor_min_events: int = 30,
    limits: Limits = Limits(),
    delivery_ms: int = HOUR_MS,
    output: str | None = None,
) -> DataFrame:
    """Cut over to a shared-state detector with a different threshold, reusing the existing state.

    The successor processes arrivals at or after ``handover_ms``. It has its own checkpoint and
    shares only the state table, which starts empty, and the result table. Returns the final states,
    with each detector's flagged event count in ``flagged_before`` and ``flagged_after``.
    """
    folder = resolve_output_folder(spark, output)
    result_log, outputs = _open_result_logs(spark, folder)
    is_after_handover = unix_millis("arrived_at") >= handover_ms
    phases = {
        "before": (~is_after_handover, limits),
        "after": (is_after_handover, replace(limits, min_events=successor_min_events)),
    }
    for phase, (phase_filter, phase_limits) in phases.items():
        messages = TOPIC_MESSAGES.feed(spark, data_dir).where(phase_filter)
        replay = Replay(
            messages, f"{folder}/{phase}/replay", limits.batch_ms, delivery_ms
        )
        empty_states = empty_dataframe(spark, HOST_STATES.schema)
        state_table = shared_state.open_state_table(
            f"{folder}/{HOST_STATES.name}", empty_states, limits
        )
        validated = intake.validate_strict(replay.stream()).withColumn(
            "shift", lit(phase)
        )
        job = detectors.table_state_detector(
            validated, outputs, phase_limits, state_table
        )
        job.run_replay(replay, f"{folder}/{phase}/checkpoint")
    count_exprs = {
        f"flagged_{phase}": count_if(col("shift") == phase) for phase in phases
    }
    flagged = result_log.read().where("is_bot").groupBy("ip")
    flagged = flagged.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    return (
        decode_states(state_table.read())
        .join(flagged, "ip", "left")
        .fillna(0, list(count_exprs))
    )


def stream_checkpoint_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    delivery_ms: int = HOUR_MS,
    output: str | None = None,
) -> DataFrame:
    """Stop the sliding detector halfway through a feed and restart it from its checkpoint.

    ``run_no`` identifies the run that wrote each row. The labels match an uninterrupted run.
    """
    folder = resolve_output_folder(spark, output)
    arrival_us = unix_micros("arrived_at")
    arrival_bounds_sum = RECORDED_EVENTS.read(spark, data_dir).agg(
        F.min(arrival_us) + F.max(arrival_us)
    )
    restart_at = (
        (arrival_bounds_sum.first()[0] or 0) // 2_000 // limits.batch_ms + 1
    ) * limits.batch_ms

    events = RECORDED_EVENTS.feed(spark, data_dir).select(
        "id", "ip", "event_time", "arrived_at"
    )
    replay = Replay(
        events, f"{folder}/replay", limits.batch_ms, delivery_ms, cut_at=restart_at
    )
    result_log = BatchLog(spark, f"{folder}/results")
    num_shards = get_or_init_shard_count(spark, f"{folder}/checkpoint", replay)
    for run_no, stop_before in ((1, restart_at), (2, None)):
        validated = intake.validate_events(replay.stream()).withColumn(
            "run_no", lit(run_no)
        )
        job = detectors.sliding_detector(
            validated, Outputs(result_log), limits, num_shards
        )
        job.run_replay(replay, f"{folder}/checkpoint", stop_before)
    return result_log.read().select("id", "ip", "event_time", "is_bot", "run_no")


def stream_state_table_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    output: str | None = None,
) -> DataFrame:
    """Upsert the topic's events into a copy of the host state table, and return it decoded."""
    folder = resolve_output_folder(spark, output)
    state_table = _open_shared_state_table(spark, data_dir, folder, limits)
    events = valid_events(
        decode(TOPIC_MESSAGES.read_stream_on_all_cores(spark, data_dir))
    )
    shared_state.state_keeper(events, state_table, limits).run_available(
        f"{folder}/checkpoint"
    )
    return decode_states(state_table.read()).select(
        "ip",
        size("recent_clicks").cast("bigint").alias("click_count"),
        array_max("recent_clicks").alias("last_click"),
        "is_bot",
        "detection_time",
    )


def stream_state_timeout(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = TEN_MINUTE_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Run the tumbling rule over a feed, and list the hosts remaining in its final state."""
    folder = resolve_output_folder(spark, output)
    events = RECORDED_EVENTS.feed(spark, data_dir).select(
        "ip", "event_time", "arrived_at"
    )
    replay = Replay(events, f"{folder}/replay", limits.batch_ms)
    num_shards = get_or_init_shard_count(spark, f"{folder}/checkpoint", replay)
    stream = verdicts.tumbling_verdict_stream(replay.stream(), limits, num_shards)
    job = StreamJob(spark, stream.writeStream.format("noop"), follows_watermark=True)
    job.run_replay(replay, f"{folder}/checkpoint")
    return verdicts.read_tumbling_hosts(spark, f"{folder}/checkpoint")


def _topics_feed(spark: SparkSession, data_dir: str, topics: Sequence[str]) -> Feed:
    """Union the given topic tables into one feed, adding a ``topic`` column."""

    def build_topic_feed(topic: str) -> Feed:
        messages = replace(TOPIC_MESSAGES, name=topic).feed(spark, data_dir)
        return messages.select(lit(topic).alias("topic"), "*")

    return reduce(Feed.union, map(build_topic_feed, sorted(set(topics))))


def _open_result_logs(spark: SparkSession, folder: str) -> tuple[BatchLog, Outputs]:
    result_log = BatchLog(spark, f"{folder}/results")
    return result_log, Outputs(result_log, BatchLog(spark, f"{folder}/quarantine"))


def _open_shared_state_table(
    spark: SparkSession, data_dir: str, state_dir: str, limits: Limits
) -> VersionedTable:
    stored_states = HOST_STATES.read_on_all_cores(spark, data_dir)
    return shared_state.open_state_table(
        f"{state_dir}/{HOST_STATES.name}", stored_states, limits
    )
