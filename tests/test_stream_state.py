"""Tests for streaming state retention and eviction across micro-batches."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql.functions import size, spark_partition_id

from burstwatch import Limits
from burstwatch.functions.times import MAX_CALENDAR_MS
from burstwatch.plans import ingest, monitoring, state, streams
from burstwatch.sources.folders import Folder
from burstwatch.sources.replay import Replay
from burstwatch.sources.sinks import BatchLog
from burstwatch.sources.tables import HOST_STATES, RECORDED_EVENTS
from burstwatch.sources.versioned import VersionedTable
from burstwatch.streaming import monitors
from burstwatch.streaming.blind_clicks import BlindClickFinder
from burstwatch.streaming.job import StreamJob
from burstwatch.streaming.shared_state import states_of_senders
from tests.awkward_tables import NUL_BYTE_VARIANTS
from tests.builders import (
    T0,
    append_file,
    to_multiset,
    event,
    make_dataframe,
    message,
    raw_message,
    write_tables,
)
from tests.plan_metrics import max_shuffled_rows

MINUTE = 60_000


def read_state_store(spark, output):
    return spark.read.format("statestore").load(str(output / "checkpoint"))


def make_replay(spark, base_dir, events, batch_ms=MINUTE, **options):
    feed = RECORDED_EVENTS.feed(
        spark, append_file(base_dir / "data", "recorded_events", events)
    )
    return Replay(feed, str(base_dir / "replay"), batch_ms, **options)


def test_host_is_evicted_when_watermark_passes_idle_timeout(spark, tmp_path):
    events = [
        *(event(None, T0 + 1) for _ in range(20)),
        event("a millisecond too old", T0),
        event("newest", T0 + 1_200_001),
    ]
    remaining_df = streams.stream_state_timeout(
        spark, write_tables(tmp_path, recorded_events=events)
    )
    assert to_multiset(remaining_df) == {
        (None, T0 + 1, True): 1,
        ("newest", T0 + 1_200_001, False): 1,
    }


def test_year_9999_timestamp_advances_watermark(spark, tmp_path):
    events = [
        event("first", MAX_CALENDAR_MS, T0),
        event("punctual", T0 + 10 * MINUTE),
        event("on the watermark", MAX_CALENDAR_MS - 600_000, T0 + 10 * MINUTE),
        event("just inside", MAX_CALENDAR_MS - 599_999, T0 + 10 * MINUTE),
    ]
    data_dir = write_tables(tmp_path, topic_messages=map(message, events))
    labelled_df = streams.stream_tumbling_detect(spark, data_dir)
    assert to_multiset(labelled_df, "ip") == {("first",): 1, ("just inside",): 1}


def test_state_store_stays_bounded_for_hot_key(spark, tmp_path):
    messages = [message(event("flood", T0 + n // 2)) for n in range(40_000)]
    data_dir = write_tables(tmp_path / "data", topic_messages=messages)

    labelled_df = streams.stream_sliding_detect(
        spark, data_dir, output=str(tmp_path / "store")
    )
    assert to_multiset(labelled_df, "is_bot") == {(True,): len(messages)}
    clicks_df = read_state_store(spark, tmp_path / "store").select(
        "value.groupState.recent_clicks"
    )
    assert [len(timestamps) for (timestamps,) in clicks_df.collect()] == [20]


def test_shared_state_table_stores_all_retained_timestamps_for_hot_key(spark, tmp_path):
    timestamps = [T0 + n // 2 for n in range(40_000)]
    messages = [message(event("flood", timestamp)) for timestamp in timestamps]
    data_dir = write_tables(tmp_path / "data", topic_messages=messages)
    streams.stream_table_state_detect(spark, data_dir, output=str(tmp_path))
    state_row = (
        VersionedTable(spark, str(tmp_path / "host_states"), ["ip"]).read().first()
    )
    assert json.loads(state_row["state_json"]) == {
        "recentClicks": timestamps,
        "botDetection": {"isBot": True, "detectionTime": T0 + 19_999},
    }
    buckets_df = state.migrate_state_to_buckets(spark, str(tmp_path))
    assert to_multiset(buckets_df, "click_count") == {(20_000,): 2}


@pytest.mark.parametrize(
    "detector", [streams.stream_table_state_detect, streams.live_topic_detect]
)
def test_detector_writes_same_state_as_upsert_job(
    spark, awkward_dir, tmp_path, detector
):
    detector(spark, awkward_dir, output=str(tmp_path / "detector"))
    streams.stream_state_table_upsert(
        spark, awkward_dir, output=str(tmp_path / "keeper")
    )
    detector_state = to_multiset(HOST_STATES.read(spark, str(tmp_path / "detector")))
    assert detector_state and detector_state == to_multiset(
        HOST_STATES.read(spark, str(tmp_path / "keeper"))
    )


def test_handover_to_higher_threshold_counts_all_prior_timestamps(spark, tmp_path):
    before = [event("flood", T0 - 1)] * 100 + [
        event("over", T0 - 1),
        event("under", T0 - 1),
    ] * 28
    after = [
        event("flood", T0),
        event("over", T0),
        event("over", T0),
        event("under", T0),
    ]
    data_dir = write_tables(tmp_path, topic_messages=map(message, before + after))
    handover_df = streams.shared_state_handover(spark, data_dir, handover_ms=T0)
    assert to_multiset(
        handover_df.withColumn("recent_clicks", size("recent_clicks"))
    ) == {
        ("flood", 101, True, T0, 100, 1): 1,
        ("over", 30, True, T0, 28, 2): 1,
        ("under", 29, False, None, 28, 0): 1,
    }


@pytest.mark.parametrize(
    "job", [monitoring.stream_ban_alerts, streams.stream_state_timeout]
)
def test_state_changelog_size_does_not_grow_with_inactive_hosts(spark, tmp_path, job):
    def measure_changelog_bytes(host_count):
        initial_events = [event(f"{host:06d}", T0) for host in range(host_count)]
        new_events = [
            event(f"{host:06d}", T0 + 1, T0 + 60 * MINUTE) for host in range(60)
        ]
        run_dir = tmp_path / str(host_count)
        job(
            spark,
            write_tables(run_dir, recorded_events=initial_events + new_events),
            output=str(run_dir),
        )
        assert read_state_store(spark, run_dir).count() == host_count
        return sum(
            path.stat().st_size
            for path in run_dir.glob("checkpoint/state/0/*/2.changelog")
        )

    assert 0 < measure_changelog_bytes(6_000) <= 1.1 * measure_changelog_bytes(60)


def test_state_lookup_shuffles_only_hosts_in_batch(spark, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    state_table = VersionedTable(spark, str(tmp_path), ["ip"])
    for version in range(3):
        state_json = json.dumps(
            {"recentClicks": [version], "botDetection": {"isBot": False}}
        )
        state_table.upsert(
            make_dataframe(
                spark,
                [(str(n), state_json) for n in range(version, 5_000)],
                "host_states",
            )
        )
    events_df = make_dataframe(
        spark, [event(ip, T0) for ip in ("0", "1", "2", "2", "new")]
    )
    with states_of_senders(state_table, events_df) as states_df:
        assert to_multiset(states_df, "ip", "recent_clicks") == {
            (str(n), (n,)): 1 for n in range(3)
        }
        assert 0 < max_shuffled_rows(states_df) < 20


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (streams.stream_sliding_detect, ["is_bot"], {(True,): 20}),
        (streams.stream_tumbling_detect, ["is_bot"], {(True,): 20}),
        (streams.stream_checkpoint_resume, ["is_bot"], {(True,): 20}),
        (streams.stream_state_timeout, ["is_bot"], {(True,): 1}),
        (monitoring.stream_ban_alerts, ["alert"], {("banned",): 1}),
    ],
)
def test_hosts_differing_after_nul_byte_have_separate_state(
    spark, tmp_path, job, columns, expected
):
    events = [event(ip, T0) for ip in NUL_BYTE_VARIANTS * 20]
    data_dir = write_tables(
        tmp_path, recorded_events=events, topic_messages=map(message, events)
    )
    assert to_multiset(job(spark, data_dir), "ip", *columns) == {
        (ip, *values): count
        for ip in NUL_BYTE_VARIANTS
        for values, count in expected.items()
    }


def test_summary_counts_hosts_differing_after_nul_byte_as_distinct(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, recorded_events=[event(ip, T0) for ip in NUL_BYTE_VARIANTS * 20]
    )
    assert to_multiset(monitoring.stream_live_summary(spark, data_dir)) == {
        (T0, 60, 60, 3): 1
    }


def test_bot_tagging_applies_bans_stored_by_detector(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        topic_messages=[message(event("bot", T0)) for _ in range(20)],
        recorded_events=[
            event("bot", T0 + 599_999),
            event("bot", T0 + 600_000),
            event("new", T0),
        ],
    )
    streams.stream_table_state_detect(spark, data_dir, output=str(tmp_path))
    tagged_df = monitoring.stream_known_bot_tagging(
        spark, data_dir, state_dir=str(tmp_path)
    )
    assert to_multiset(tagged_df, "event_time", "known_host", "ban_active") == {
        (T0 + 599_999, True, True): 1,
        (T0 + 600_000, True, False): 1,
        (T0, False, False): 1,
    }


def test_table_state_persists_with_new_checkpoint(spark, tmp_path):
    def run_detector(name, events):
        data_dir = write_tables(tmp_path / name, topic_messages=map(message, events))
        paths = {
            "state_dir": str(tmp_path / "shared"),
            "output": str(tmp_path / name / "out"),
        }
        return to_multiset(
            streams.stream_table_state_detect(spark, data_dir, **paths), "is_bot"
        )

    assert run_detector("first", [event("a", T0)] * 19) == {(False,): 19}
    assert run_detector("second", [event("a", T0 + 1)]) == {(True,): 1}


def test_detector_quarantines_invalid_messages(spark, tmp_path):
    messages = [message(event("a", T0)), raw_message(b"{"), message(event(None, T0))]
    data_dir = write_tables(tmp_path / "data", topic_messages=messages)
    assert (
        streams.stream_sliding_detect(spark, data_dir, output=str(tmp_path)).count()
        == 1
    )
    assert to_multiset(
        BatchLog(spark, str(tmp_path / "quarantine")).read(), "payload", "error"
    ) == {
        (b"{", "malformed"): 1,
        (messages[2][3], "missing_field"): 1,
    }


def test_resumes_from_checkpoint_after_input_volume_grows(spark, tmp_path):
    new_events = [
        event("a", T0 + 1, T0 + MINUTE),
        *[event("flood", T0 + MINUTE)] * 30_000,
    ]
    for events in ([event("a", T0)] * 19, new_events):
        data_dir = append_file(
            tmp_path / "data", "topic_messages", map(message, events)
        )
        labelled_df = streams.stream_sliding_detect(
            spark, data_dir, output=str(tmp_path)
        )
    expected = {("a", False): 19, ("a", True): 1, ("flood", True): 30_000}
    assert to_multiset(labelled_df, "ip", "is_bot") == expected


def test_closed_buckets_are_evicted_from_state(spark, tmp_path):
    events = [
        event("closed", T0 + 9_999),
        event("open", T0 + 10_000),
        event("open", T0 + 610_000),
    ]
    data_dir = write_tables(tmp_path / "data", recorded_events=events)
    closed_df = monitoring.stream_closed_buckets(spark, data_dir, output=str(tmp_path))
    assert to_multiset(closed_df, "ip") == {("closed",): 1}
    assert to_multiset(read_state_store(spark, tmp_path), "key.ip") == {("open",): 2}


def test_summary_is_queryable_while_stream_is_active(spark, tmp_path):
    events = [event("a", T0)] * 20 + [event("a", T0 + 30_000), event("b", T0 + MINUTE)]
    replay = make_replay(spark, tmp_path, events, 30_000)
    job = monitors.live_summary(
        replay.stream(), "totals", str(tmp_path / "summary"), Limits()
    )
    query = job.start(str(tmp_path / "checkpoint"))
    try:
        assert spark.table("totals").isEmpty()
        replay.deliver(query, before=T0 + 30_000)
        assert to_multiset(spark.table("totals")) == {(T0, 20, 20, 1): 1}
        replay.deliver(query)
        assert to_multiset(spark.table("totals")) == {
            (T0, 21, 21, 1): 1,
            (T0 + MINUTE, 1, 0, 0): 1,
        }
    finally:
        query.stop()


def test_late_event_merges_two_sessions(spark, tmp_path):
    events = [event("a", T0), event("a", T0 + 20 * MINUTE, T0 + 10 * MINUTE)]
    events += [
        event("a", T0 + 10 * MINUTE, T0 + 20 * MINUTE),
        event("a", T0 + 30 * MINUTE + 1),
    ]
    data_dir = write_tables(tmp_path, recorded_events=events)
    sessions_df = monitoring.stream_host_sessions(spark, data_dir, delivery_ms=MINUTE)
    assert to_multiset(sessions_df, "session_start", "events") == {
        (T0, 3): 1,
        (T0 + 30 * MINUTE + 1, 1): 1,
    }


def test_unmatched_click_is_emitted_only_once_no_view_can_match(spark, tmp_path):
    events = [
        event("blind", T0 - 1),
        event("seen", T0 - 1),
        event("last", T0 + 9 * MINUTE),
        event("seen", T0 - 1, T0 + 10 * MINUTE - 1, event_type="view"),
        event("other", T0 + 10 * MINUTE, event_type="view"),
    ]
    replay = make_replay(spark, tmp_path, events)
    click_sink = BatchLog(spark, str(tmp_path / "clicks"))
    log_dir = Folder(spark, str(tmp_path / "log"))
    finder = BlindClickFinder(log_dir, click_sink, 10 * MINUTE, 10 * MINUTE)
    job = finder.job(replay.stream())
    checkpoint = str(tmp_path / "checkpoint")

    job.run_replay(replay, checkpoint, before=T0 + 10 * MINUTE)
    assert click_sink.read().isEmpty()
    job.run_replay(replay, checkpoint)
    assert to_multiset(click_sink.read(), "ip") == {("blind",): 1}
    assert to_multiset(finder.waiting(), "ip") == {("last",): 1}


def test_clicks_are_logged_once_and_evicted_when_time_bucket_expires(spark, tmp_path):
    minutes = [0, 1, 40, 41, 42]
    events = [event(str(minute), T0 + minute * MINUTE) for minute in minutes]
    data_dir = write_tables(tmp_path / "data", recorded_events=events)
    options = {"delivery_ms": MINUTE, "output": str(tmp_path)}
    assert (
        monitoring.stream_clicks_without_view(spark, data_dir, **options).count() == 5
    )
    logged_df = spark.read.parquet(*map(str, tmp_path.glob("remembered/*/*/*.parquet")))
    assert to_multiset(logged_df, "ip") == {("40",): 1, ("41",): 1, ("42",): 1}


def test_retries_are_deduplicated_until_inactivity_gap_is_exceeded(spark, tmp_path):
    original = event(None, None, T0)
    duplicate = event(None, None, T0)
    retries = [event(None, None, T0 + minutes * MINUTE) for minutes in (1, 11, 21)]
    retry_after_gap = event(None, None, T0)._replace(
        arrived_us=1000 * (T0 + 31 * MINUTE) + 1
    )
    unrelated = event("other", T0 + 60 * MINUTE)
    options = {"delivery_ms": MINUTE, "output": str(tmp_path)}
    for events, expected in [
        ([duplicate, original, original], {original.id: 2}),
        (
            [*retries, retry_after_gap, unrelated],
            {original.id: 5, retry_after_gap.id: 0, unrelated.id: 0},
        ),
    ]:
        data_dir = append_file(tmp_path / "data", "recorded_events", events)
        deduplicated_df = monitoring.stream_suppress_retries(spark, data_dir, **options)
        assert to_multiset(deduplicated_df, "id", "suppressed") == Counter(
            expected.items()
        )
    append_file(
        tmp_path / "data", "recorded_events", [event("other", T0 + 61 * MINUTE)]
    )
    monitoring.stream_suppress_retries(spark, data_dir, **options)
    assert set(to_multiset(read_state_store(spark, tmp_path), "key.ip")) == {("other",)}


def test_retry_deduplication_bounds_rows_per_task_at_high_volume(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("burstwatch.streaming.retries.EVENTS_PER_TASK", 50)
    hosts = [str(n) for n in range(40 * spark.sparkContext.defaultParallelism)]
    originals = [event(ip, T0, T0 + 29 * MINUTE) for ip in hosts]
    retries = [event(ip, T0, T0 + 31 * MINUTE) for ip in hosts]
    data_dir = write_tables(tmp_path / "data", recorded_events=originals + retries)
    deduplicated_df = monitoring.stream_suppress_retries(
        spark, data_dir, output=str(tmp_path)
    )
    rows = deduplicated_df.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.id, row.suppressed) for row in rows) == [
        (original.id, 1) for original in originals
    ]
    assert len(list(tmp_path.glob("passed/written_by=*"))) == 2
    assert max(Counter(row.task for row in rows).values()) <= 50


def test_json_replay_preserves_microsecond_precision(spark, tmp_path):
    events = [event("a", T0)._replace(arrived_us=1000 * T0 + 7)]
    replay = make_replay(spark, tmp_path, events, file_format="json")
    writer = replay.stream().writeStream.format("memory").queryName("replayed")
    StreamJob(spark, writer).run_replay(replay, str(tmp_path / "checkpoint"))
    assert to_multiset(spark.table("replayed")) == to_multiset(
        make_dataframe(spark, events)
    )


def test_replay_continues_after_inbox_reaches_capacity(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("burstwatch.sources.replay._INBOX_SIZE", 2)
    events = [event("a", T0 + 20 * MINUTE * n) for n in range(5)]
    data_dir = write_tables(tmp_path / "data", recorded_events=events)
    replayed_df = ingest.source_replay(spark, data_dir, output=str(tmp_path))
    assert to_multiset(replayed_df, "id", "batch_no") == {
        (row.id, n): 1 for n, row in enumerate(events, 1)
    }
    assert not list(tmp_path.glob("replay/**/part-*"))


def test_replay_shortens_batch_interval_at_high_volume(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("burstwatch.sources.replay._MOST_ROWS_PER_CORE", 2)
    cores = spark.sparkContext.defaultParallelism
    events = [event("a", T0 + minute * MINUTE) for minute in (0, 2, 3)] * cores
    make_replay(spark, tmp_path, events, longest_ms=6 * MINUTE)
    partitions = {path.name for path in tmp_path.glob("replay/waiting/*/delivery=*")}
    assert partitions == {f"delivery={T0}", f"delivery={T0 + 3 * MINUTE}"}
