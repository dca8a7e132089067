"""Streams recover from restarts and mid-batch failures without data loss or duplicates."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from burstwatch.plans import catalog, streams
from tests.awkward_tables import make_edge_case_tables
from tests.builders import T0, append_file, to_multiset, event, message
from tests.sql_check import diff_against_sql

JOBS = catalog.all_jobs()
REFERENCE_SQL = catalog.load_reference_sql()
RESTART_US = 1000 * (T0 - 600_000)

# (job name, table, commit number): the job crashes right after that commit to the table.
CRASH_CASES = [
    ("stream_sliding_detect", "results", 2),
    ("stream_tumbling_detect", "results", 3),
    ("stream_table_state_detect", "results", 1),
    ("stream_table_state_detect", "host_states", 2),
    ("stream_state_table_upsert", "host_states", 2),
    ("stream_checkpoint_resume", "results", 2),
    ("stream_live_summary", "summary", 1),
    ("stream_top_hosts", "top_hosts", 2),
    ("stream_clicks_without_view", "clicks", 2),
    ("stream_clicks_without_view", "remembered", 2),
    ("stream_clicks_without_view", "waiting_clicks", 1),
    ("stream_suppress_retries", "passed", 2),
    ("stream_known_bot_tagging", "tagged", 1),
    ("stream_topics_detect", "results", 1),
    ("topic_catch_up", "results", 2),
    ("shared_state_handover", "host_states", 2),
    ("stream_ban_alerts", "replay/inbox", 2),
    ("stream_closed_buckets", "replay/inbox", 3),
    ("stream_host_sessions", "replay/inbox", 2),
    ("stream_state_timeout", "replay/inbox", 3),
    ("source_replay", "delivered", 2),
]


@pytest.mark.parametrize(("name", "table", "commit"), CRASH_CASES)
def test_job_resumes_after_crash(
    spark, awkward_dir, tmp_path, crash_after, name, table, commit
):
    crash_after(f"{tmp_path}/{table}", commit)
    with pytest.raises(
        (ConnectionError, StreamingQueryException), match="simulated crash"
    ):
        JOBS[name](spark, awkward_dir, output=str(tmp_path))
    assert not spark.streams.active
    resumed_df = JOBS[name](spark, awkward_dir, output=str(tmp_path))
    assert diff_against_sql(resumed_df, REFERENCE_SQL[name], awkward_dir) == {}


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("archive_topic_messages", "topic_messages"),
        ("stream_reject_monitor", "topic_messages"),
        ("stream_state_table_upsert", "topic_messages"),
        ("stream_known_bot_tagging", "recorded_events"),
    ],
)
def test_incremental_run_processes_new_files(spark, tmp_path, name, table):
    tables = make_edge_case_tables()
    data_dir = append_file(tmp_path / "data", "host_states", tables["host_states"])
    for batch_index in range(2):
        append_file(tmp_path / "data", table, tables[table][batch_index::2])
        result_df = JOBS[name](spark, data_dir, output=str(tmp_path / "out"))
    assert diff_against_sql(result_df, REFERENCE_SQL[name], data_dir) == {}


@pytest.mark.parametrize(
    "name",
    [
        "stream_sliding_detect",
        "stream_table_state_detect",
        "stream_tumbling_detect",
        "stream_topics_detect",
        "stream_checkpoint_resume",
        "stream_state_timeout",
        "stream_ban_alerts",
        "stream_live_summary",
        "stream_closed_buckets",
        "stream_host_sessions",
        "stream_top_hosts",
        "stream_clicks_without_view",
        "stream_suppress_retries",
        "source_replay",
    ],
)
def test_replay_restarted_with_new_files_matches_uninterrupted_run(
    spark, tmp_path, name
):
    tables = make_edge_case_tables()
    data_dir = append_file(tmp_path / "data", "host_states", tables["host_states"])
    for after_restart in (False, True):
        for table, arrival_index in (("recorded_events", 5), ("topic_messages", 2)):
            rows = (
                row
                for row in tables[table]
                if (row[arrival_index] >= RESTART_US) == after_restart
            )
            append_file(tmp_path / "data", table, rows)
        result_df = JOBS[name](spark, data_dir, output=str(tmp_path / "out"))
    sql = f"SELECT COLUMNS(lambda name: name <> 'run_no') FROM ({REFERENCE_SQL[name]})"
    assert diff_against_sql(result_df.drop("run_no"), sql, data_dir) == {}


def test_scheduled_runs_process_each_message_exactly_once(spark, tmp_path):
    def run_catch_up(*messages):
        if messages:
            append_file(tmp_path / "data", "topic_messages", messages)
        return to_multiset(
            streams.topic_catch_up(spark, str(tmp_path / "data"), output=str(tmp_path))
        )

    payload = message(event("a", T0))[3]
    first_run = {(1, 7, 0, 19, 20, 1, 0, 19): 1}
    assert (
        run_catch_up(
            *((7, offset, 0, payload) for offset in range(19)), (7, 19, 0, None)
        )
        == first_run
    )
    assert run_catch_up() == first_run
    assert run_catch_up((7, 25, RESTART_US, payload)) == {
        **first_run,
        (2, 7, 25, 25, 1, 0, 1, 0): 1,
    }


def test_topics_share_host_state_but_not_ids_or_offsets(spark, tmp_path):
    def run_detector():
        options = {"topics": ["ads", "partners"], "output": str(tmp_path)}
        return streams.stream_topics_detect(spark, str(tmp_path / "data"), **options)

    payload = message(event("a", T0))[3]
    for topic, message_count in (("ads", 10), ("partners", 9)):
        rows = [(0, offset, 0, payload) for offset in range(message_count)]
        append_file(tmp_path / "data", "topic_messages", rows, topic)
    run_detector()
    append_file(
        tmp_path / "data", "topic_messages", [(0, 9, RESTART_US, payload)], "partners"
    )
    labelled_df = run_detector()
    assert len(to_multiset(labelled_df, "id")) == 20
    expected = {("ads", False): 10, ("partners", False): 9, ("partners", True): 1}
    assert to_multiset(labelled_df, "topic", "is_bot") == expected


def test_job_leaves_session_config_unchanged(spark, empty_dir):
    original_conf = spark.conf.getAll
    JOBS["stream_closed_buckets"](spark, empty_dir)
    assert spark.conf.getAll == original_conf
