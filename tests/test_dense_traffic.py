"""Test that dense traffic uses few state entries (and Python calls) without changing verdicts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from burstwatch.plans import monitoring, streams
from burstwatch.sources.replay import Replay
from burstwatch.sources.tables import RECORDED_EVENTS
from burstwatch.streaming.shards import choose_shard_count
from tests.builders import T0, append_file, to_multiset, event, message, write_tables
from tests.test_state_shards import count_state_entries

# Synthetic hosts. Only the bot reaches the 20-event threshold, in a later micro-batch.
BACKGROUND_HOSTS = [f"host {i}" for i in range(33_000)]
NEAR_THRESHOLD_EVENTS = [event("bot", T0 - 1)] * 19 + [event("human", T0 - 1)] * 18
FOLLOW_UP_EVENTS = [event("bot", T0 - 1, T0), event("human", T0 - 1, T0)]
EARLIER_EVENTS = NEAR_THRESHOLD_EVENTS + [event(ip, T0 - 1) for ip in BACKGROUND_HOSTS]
LATER_EVENTS = FOLLOW_UP_EVENTS + [event(ip, T0) for ip in BACKGROUND_HOSTS]
EXPECTED_UNFLAGGED_COUNT = len(EARLIER_EVENTS + LATER_EVENTS) - 1
MAX_STATE_ENTRIES = 1_024


def assert_only_the_bot_is_flagged(labelled_df):
    assert to_multiset(labelled_df.where("is_bot"), "ip") == {("bot",): 1}
    assert labelled_df.where("NOT is_bot").count() == EXPECTED_UNFLAGGED_COUNT


def test_shard_count_scales_with_feed_size_for_dense_traffic():
    sizes = (10**5, 10**7, 10**8, 10**9, 10**12)
    assert [choose_shard_count(n_rows, 10**5) for n_rows in sizes] == [
        1_024,
        1_024,
        2_048,
        16_384,
        32_768,
    ]
    assert {choose_shard_count(n_rows, 100) for n_rows in sizes} == {32_768}


def test_tumbling_detector_bounds_state_entries(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", topic_messages=map(message, EARLIER_EVENTS + LATER_EVENTS)
    )
    labelled_df = streams.stream_tumbling_detect(spark, data_dir, output=str(tmp_path))
    assert_only_the_bot_is_flagged(labelled_df)
    assert count_state_entries(spark, tmp_path) == MAX_STATE_ENTRIES


def test_checkpoint_without_shard_metadata_keeps_shard_count_under_dense_traffic(
    spark, tmp_path
):
    data_dir = append_file(
        tmp_path / "data", "topic_messages", map(message, NEAR_THRESHOLD_EVENTS)
    )
    streams.stream_tumbling_detect(spark, data_dir, output=str(tmp_path))
    (tmp_path / "checkpoint" / "_shards").unlink()
    burst_events = [event("flood", T0)] * len(BACKGROUND_HOSTS)
    append_file(
        tmp_path / "data",
        "topic_messages",
        map(message, FOLLOW_UP_EVENTS + burst_events),
    )
    labelled_df = streams.stream_tumbling_detect(spark, data_dir, output=str(tmp_path))
    assert to_multiset(labelled_df.where("is_bot"), "ip") == {
        ("bot",): 1,
        ("flood",): len(burst_events),
    }


def test_sparse_run_reuses_shard_count_of_previous_dense_run(spark, tmp_path):
    for events in (EARLIER_EVENTS, FOLLOW_UP_EVENTS):
        messages = [(0, *message(record)[1:]) for record in events]
        data_dir = append_file(tmp_path / "data", "topic_messages", messages)
        summary_df = streams.topic_catch_up(spark, data_dir, output=str(tmp_path))
    runs = to_multiset(summary_df, "run_no", "bot_events", "human_events")
    assert runs == {(1, 0, len(EARLIER_EVENTS)): 1, (2, 1, 1): 1}
    assert count_state_entries(spark, tmp_path) == MAX_STATE_ENTRIES


def test_multi_topic_detector_bounds_state_entries(spark, tmp_path):
    topics = {"ads": EARLIER_EVENTS, "partners": LATER_EVENTS}
    for topic, events in topics.items():
        data_dir = append_file(
            tmp_path / "data", "topic_messages", map(message, events), topic
        )
    labelled_df = streams.stream_topics_detect(
        spark, data_dir, topics=[*topics], output=str(tmp_path)
    )
    assert_only_the_bot_is_flagged(labelled_df)
    assert count_state_entries(spark, tmp_path) == MAX_STATE_ENTRIES


def test_backlog_catch_up_bounds_state_entries(spark, tmp_path):
    messages = [(0, *message(record)[1:]) for record in LATER_EVENTS + EARLIER_EVENTS]
    data_dir = write_tables(tmp_path / "data", topic_messages=messages)
    summary_df = streams.topic_catch_up(spark, data_dir, output=str(tmp_path))
    assert to_multiset(summary_df, "bot_events", "human_events") == {
        (1, EXPECTED_UNFLAGGED_COUNT): 1
    }
    assert count_state_entries(spark, tmp_path) == MAX_STATE_ENTRIES


def test_large_replay_file_is_splittable_across_tasks(spark, tmp_path):
    # Use random URLs so the file stays large after compression.
    rng = random.Random(0)
    events = [event("host", T0, url=rng.randbytes(2_000).hex()) for _ in range(4_000)]
    feed = RECORDED_EVENTS.feed(
        spark, append_file(tmp_path / "data", "recorded_events", events)
    )
    Replay(feed, str(tmp_path / "replay"), 10_000)
    staged_df = spark.read.parquet(str(tmp_path / "replay" / "waiting" / "000001"))
    partition_sizes = [
        row["count"]
        for row in staged_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(events)
    assert max(partition_sizes) < 0.6 * len(events)


def test_sliding_detector_bounds_state_entries(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", topic_messages=map(message, EARLIER_EVENTS + LATER_EVENTS)
    )
    labelled_df = streams.stream_sliding_detect(spark, data_dir, output=str(tmp_path))
    assert_only_the_bot_is_flagged(labelled_df)
    assert count_state_entries(spark, tmp_path) == MAX_STATE_ENTRIES


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (monitoring.stream_ban_alerts, ["ip", "alert"], {("bot", "banned"): 1}),
        (
            monitoring.stream_live_summary,
            ["bot_events", "bot_hosts"],
            {(0, 0): 1, (1, 1): 1},
        ),
        (
            streams.stream_state_timeout,
            ["is_bot"],
            {(True,): 1, (False,): len(BACKGROUND_HOSTS) + 1},
        ),
    ],
)
def test_monitoring_jobs_bound_state_entries(spark, tmp_path, job, columns, expected):
    data_dir = write_tables(
        tmp_path / "data", recorded_events=EARLIER_EVENTS + LATER_EVENTS
    )
    assert to_multiset(job(spark, data_dir, output=str(tmp_path)), *columns) == expected
    assert count_state_entries(spark, tmp_path) == MAX_STATE_ENTRIES


def test_restart_restores_hosts_from_bounded_state_entries(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", recorded_events=EARLIER_EVENTS + LATER_EVENTS
    )
    labelled_df = streams.stream_checkpoint_resume(
        spark, data_dir, output=str(tmp_path)
    )
    assert_only_the_bot_is_flagged(labelled_df)
    assert to_multiset(labelled_df, "run_no") == {
        (1,): len(EARLIER_EVENTS),
        (2,): len(LATER_EVENTS),
    }
    assert count_state_entries(spark, tmp_path) == MAX_STATE_ENTRIES
