"""Test that hosts sharing a state store entry are labelled and evicted independently."""

from __future__ import annotations

from itertools import count, islice
from zlib import crc32

from burstwatch.plans import monitoring, streams
from tests.builders import T0, append_file, to_multiset, event, message, write_tables

MINUTE = 60_000
# Synthetic hosts that hash to the same shard as the null host.
BOT, HUMAN, IDLE = islice(
    (ip for ip in map(str, count()) if crc32(ip.encode()) % 2**15 == 0), 3
)
# Only the bot reaches 20 events, and it does so in a later micro-batch.
EARLIER_EVENTS = (
    [event(HUMAN, T0 - 2)] * 18 + [event(IDLE, T0 - 3)] + [event(BOT, T0 - 1)] * 19
)
LATER_EVENTS = [event(BOT, T0 - 1, T0), event(HUMAN, T0 - 1, T0)]
EXPECTED_LABELS = {
    (BOT, False): 19,
    (BOT, True): 1,
    (HUMAN, False): 19,
    (IDLE, False): 1,
}


def count_state_entries(spark, output):
    return spark.read.format("statestore").load(str(output / "checkpoint")).count()


def test_shard_timeout_evicts_only_idle_hosts(spark, tmp_path):
    events = [event(BOT, T0 + 1)] * 20 + [event(None, T0 + 1)] * 19
    events += [event(IDLE, T0), event("elsewhere", T0 + 20 * MINUTE + 1)]
    data_dir = write_tables(tmp_path / "data", recorded_events=events)
    assert to_multiset(
        streams.stream_state_timeout(spark, data_dir, output=str(tmp_path))
    ) == {
        (BOT, T0 + 1, True): 1,
        (None, T0 + 1, False): 1,
        ("elsewhere", T0 + 20 * MINUTE + 1, False): 1,
    }
    assert count_state_entries(spark, tmp_path) == 2


def test_summary_counts_each_bot_in_shard(spark, tmp_path):
    events = EARLIER_EVENTS + LATER_EVENTS + [event(None, T0)] * 20
    data_dir = write_tables(tmp_path / "data", recorded_events=events)
    summary_df = monitoring.stream_live_summary(spark, data_dir, output=str(tmp_path))
    assert to_multiset(summary_df) == {(T0 - MINUTE, 38, 0, 0): 1, (T0, 22, 21, 2): 1}
    assert count_state_entries(spark, tmp_path) == 1


def test_tumbling_windows_are_counted_per_host_within_shard(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", topic_messages=map(message, EARLIER_EVENTS + LATER_EVENTS)
    )
    labelled_df = streams.stream_tumbling_detect(spark, data_dir, output=str(tmp_path))
    assert to_multiset(labelled_df, "ip", "is_bot") == EXPECTED_LABELS
    assert count_state_entries(spark, tmp_path) == 1


def test_shard_state_persists_across_scheduled_runs(spark, tmp_path):
    for events in (EARLIER_EVENTS, LATER_EVENTS):
        messages = [(0, *message(row)[1:]) for row in events]
        data_dir = append_file(tmp_path / "data", "topic_messages", messages)
        run_stats_df = streams.topic_catch_up(spark, data_dir, output=str(tmp_path))
    assert to_multiset(run_stats_df, "run_no", "bot_events", "human_events") == {
        (1, 0, 38): 1,
        (2, 1, 1): 1,
    }
    assert count_state_entries(spark, tmp_path) == 1


def test_shard_state_is_shared_across_topics(spark, tmp_path):
    events_by_topic = {"ads": EARLIER_EVENTS, "partners": LATER_EVENTS}
    for topic, events in events_by_topic.items():
        data_dir = append_file(
            tmp_path / "data", "topic_messages", map(message, events), topic
        )
    labelled_df = streams.stream_topics_detect(
        spark, data_dir, topics=[*events_by_topic], output=str(tmp_path)
    )
    assert to_multiset(labelled_df, "ip", "is_bot") == EXPECTED_LABELS
    assert count_state_entries(spark, tmp_path) == 1


def test_shard_processes_backlog_in_batch_order(spark, tmp_path):
    events = [event(BOT, T0, T0 + MINUTE), *[event(HUMAN, T0), event(BOT, T0)] * 19]
    messages = [(0, *message(row)[1:]) for row in events]
    data_dir = write_tables(tmp_path / "data", topic_messages=messages)
    run_stats_df = streams.topic_catch_up(spark, data_dir, output=str(tmp_path))
    assert to_multiset(run_stats_df, "bot_events", "human_events") == {(1, 38): 1}
    assert count_state_entries(spark, tmp_path) == 1


def test_shard_updates_preserve_timestamps_of_inactive_hosts(spark, tmp_path):
    events = EARLIER_EVENTS + LATER_EVENTS + [event(IDLE, T0, T0 + 60 * MINUTE)] * 19
    data_dir = write_tables(tmp_path / "data", topic_messages=map(message, events))
    labelled_df = streams.stream_sliding_detect(spark, data_dir, output=str(tmp_path))
    assert to_multiset(labelled_df, "ip", "is_bot") == {
        **EXPECTED_LABELS,
        (IDLE, True): 19,
    }
    assert count_state_entries(spark, tmp_path) == 1


def test_checkpoint_recovery_restores_all_hosts_in_shard(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", recorded_events=EARLIER_EVENTS + LATER_EVENTS
    )
    labelled_df = streams.stream_checkpoint_resume(
        spark, data_dir, output=str(tmp_path)
    )
    assert to_multiset(labelled_df, "ip", "is_bot") == EXPECTED_LABELS
    assert to_multiset(labelled_df, "run_no") == {
        (1,): len(EARLIER_EVENTS),
        (2,): len(LATER_EVENTS),
    }
    assert count_state_entries(spark, tmp_path) == 1
