"""Tests for the persisted output and rerun behaviour of jobs that write tables."""

from __future__ import annotations

from collections import Counter
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from burstwatch.limits import DAY_MS
from burstwatch.plans import (
    catalog,
    detection,
    ingest,
    labelling,
    reporting,
    state,
    streams,
)
from burstwatch.sources.sinks import BatchLog
from burstwatch.sources.tables import (
    BUCKET_STATES,
    HOST_STATES,
    LABELLED_EVENTS,
    RECORDED_EVENTS,
)
from burstwatch.sources.versioned import VersionedTable
from tests.awkward_tables import make_edge_case_tables
from tests.builders import (
    T0,
    append_file,
    to_multiset,
    event,
    message,
    raw_message,
    result,
    write_tables,
)
from tests.sql_check import diff_against_sql


def read_output_table(spark, output, name):
    return VersionedTable(spark, str(output / name)).read()


@pytest.mark.parametrize(
    "job",
    [
        labelling.backfill_from_messages,
        labelling.backfill_result_table,
        labelling.age_out_result_table,
        state.merge_host_state,
        state.merge_window_state,
        state.evict_idle_buckets,
        reporting.blocklist_daily_changes,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_run = to_multiset(job(spark, awkward_dir, output=str(tmp_path)))
    assert first_run
    assert to_multiset(job(spark, awkward_dir, output=str(tmp_path))) == first_run


@pytest.mark.parametrize("job", [state.merge_host_state, state.merge_window_state])
def test_incremental_merge_matches_full_merge(spark, awkward_dir, tmp_path, job):
    tables = make_edge_case_tables()
    for batch_index in range(2):
        events = tables["recorded_events"][batch_index::2]
        data_dir = write_tables(
            tmp_path / str(batch_index), **{**tables, "recorded_events": events}
        )
        merged_df = job(spark, data_dir, output=str(tmp_path / "out"))
    columns = merged_df.drop("outcome", "newly_flagged").columns
    assert to_multiset(merged_df, *columns) == to_multiset(
        job(spark, awkward_dir), *columns
    )


MERGE_CASES = [
    (state.merge_host_state, HOST_STATES),
    (state.merge_window_state, BUCKET_STATES),
    (labelling.backfill_result_table, LABELLED_EVENTS),
]


@pytest.mark.parametrize(("job", "table"), MERGE_CASES)
def test_merge_ingests_only_new_files(spark, tmp_path, job, table):
    data_dir = append_file(tmp_path / "data", "labelled_events", [])
    batches = [event("b", T0) for _ in range(10)], [event("b", T0) for _ in range(10)]
    for events in ([*(event("a", T0) for _ in range(10)), *batches[0]], batches[1]):
        append_file(tmp_path / "data", "recorded_events", events)
        merged_df = job(spark, data_dir, output=str(tmp_path / "stepwise"))
    assert set(to_multiset(merged_df, "ip", "is_bot")) == {("a", False), ("b", True)}
    job(spark, data_dir, output=str(tmp_path / "whole"))
    incremental_df, full_df = (
        table.read(spark, str(tmp_path / name)) for name in ("stepwise", "whole")
    )
    assert to_multiset(incremental_df) == to_multiset(full_df)


@pytest.mark.parametrize(("job", "table"), MERGE_CASES)
def test_overwritten_file_with_same_path_and_size_is_merged(
    spark, tmp_path, job, table
):
    file_sizes = set()
    for ip in "ab":
        events = [event(ip, T0)._replace(id=ip)]
        job(
            spark,
            write_tables(tmp_path / "data", recorded_events=events),
            output=str(tmp_path),
        )
        file_sizes.add((tmp_path / "data/recorded_events.parquet").stat().st_size)
    assert len(file_sizes) == 1
    assert to_multiset(table.read(spark, str(tmp_path)), "ip") == {("a",): 1, ("b",): 1}


@pytest.mark.parametrize(("job", "table"), MERGE_CASES)
@pytest.mark.parametrize("suffix", ["_changes", ""])
def test_merge_can_be_retried_after_crash(
    spark, awkward_dir, tmp_path, crash_after, job, table, suffix
):
    crash_after(f"{tmp_path}/{table.name}{suffix}", 1)
    with pytest.raises(ConnectionError):
        job(spark, awkward_dir, output=str(tmp_path))
    retried_df = job(spark, awkward_dir, output=str(tmp_path))
    assert (
        diff_against_sql(
            retried_df, catalog.load_reference_sql()[job.__name__], awkward_dir
        )
        == {}
    )


@pytest.mark.parametrize(
    ("job", "table"), [*MERGE_CASES, (state.evict_idle_buckets, BUCKET_STATES)]
)
def test_output_table_matches_declared_schema(spark, awkward_dir, tmp_path, job, table):
    job(spark, awkward_dir, output=str(tmp_path))
    assert (
        read_output_table(spark, tmp_path, table.name).dtypes
        == table.read(spark, awkward_dir).dtypes
    )


@pytest.mark.parametrize("table", ["host_history", "labelled_events"])
def test_age_out_counts_each_event_exactly_once_after_crash(
    spark, tmp_path, crash_after, table
):
    timestamps = [-1, T0 - 1, T0, T0 + 1, T0 + 2, T0 + DAY_MS]
    labelled_events = [
        result(event(None, timestamp), timestamp == T0) for timestamp in timestamps
    ]
    data_dir = write_tables(tmp_path / "data", labelled_events=labelled_events)
    crash_after(f"{tmp_path}/{table}", 1)
    age_out = partial(
        labelling.age_out_result_table, spark, data_dir, output=str(tmp_path)
    )
    with pytest.raises(ConnectionError):
        age_out(cutoffs_ms=[T0 + 1])
    summary_df = age_out(cutoffs_ms=[T0 + 2])
    assert to_multiset(summary_df, "store", "event_date", "events", "bot_events") == {
        ("history", date(1969, 12, 31), 1, 0): 1,
        ("history", date(2023, 12, 31), 1, 0): 1,
        ("history", date(2024, 1, 1), 2, 1): 1,
        ("result", date(2024, 1, 1), 1, 0): 1,
        ("result", date(2024, 1, 2), 1, 0): 1,
    }
    assert to_multiset(LABELLED_EVENTS.read(spark, str(tmp_path))) == Counter(
        labelled_events[-2:]
    )
    partitions = max(tmp_path.glob("labelled_events/0*")).glob("event_date=*")
    assert {path.name for path in partitions} == {
        "event_date=2024-01-01",
        "event_date=2024-01-02",
    }


def test_result_table_can_be_backfilled_after_age_out(spark, tmp_path):
    old_row = result(event("old", T0), False)
    new_event = event("new", T0)
    data_dir = write_tables(
        tmp_path / "data", labelled_events=[old_row], recorded_events=[new_event]
    )
    labelling.age_out_result_table(
        spark, data_dir, cutoffs_ms=[T0], output=str(tmp_path)
    )
    backfilled_df = labelling.backfill_result_table(
        spark, data_dir, output=str(tmp_path)
    )
    assert to_multiset(backfilled_df, "ip", "outcome") == {
        ("old", "kept"): 1,
        ("new", "inserted"): 1,
    }
    assert to_multiset(LABELLED_EVENTS.read(spark, str(tmp_path))) == {
        old_row: 1,
        result(new_event, False): 1,
    }


def test_blocklist_overwrites_only_input_date_partitions(spark, tmp_path):
    def update_blocklist(day, **labels):
        labelled_events = [
            result(event(ip, T0 + (day - 1) * DAY_MS), is_bot)
            for ip, is_bot in labels.items()
        ]
        data_dir = write_tables(tmp_path / "data", labelled_events=labelled_events)
        reporting.blocklist_daily_changes(spark, data_dir, output=str(tmp_path))

    update_blocklist(1, a=True, b=True)
    update_blocklist(2, c=True)
    update_blocklist(6, a=True)
    update_blocklist(2, b=True, c=False)
    entries = to_multiset(
        read_output_table(spark, tmp_path, "blocklists"), "list_date", "ip"
    ).elements()
    assert sorted((day.day, ip) for day, ip in entries) == [
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (6, "a"),
    ]
    changes = to_multiset(
        read_output_table(spark, tmp_path, "blocklist_changes"),
        "list_date",
        "ip",
        "movement",
    )
    assert sorted((day.day, *change) for day, *change in changes.elements()) == [
        (1, "a", "added"),
        (1, "b", "added"),
        (2, "a", "removed"),
        (3, "b", "removed"),
        (6, "a", "added"),
    ]
    assert len(list(max(tmp_path.glob("blocklists/0*")).glob("list_date=*"))) == 3


def test_archive_is_partitioned_by_utc_arrival_time(spark, tmp_path):
    messages = [
        raw_message(b"a\n\xff", 1000 * T0 - 1),
        raw_message(None),
        raw_message(b""),
    ]
    data_dir = write_tables(tmp_path / "data", topic_messages=messages)
    ingest.archive_topic_messages(spark, data_dir, output=str(tmp_path))
    partitions = tmp_path.glob("archive/arrival_date=*/arrival_hour=*")
    assert {
        path.parts[-2:]: to_multiset(spark.read.parquet(str(path)), "message")
        for path in partitions
    } == {
        ("arrival_date=2023-12-31", "arrival_hour=23"): {("a\n\ufffd",): 1},
        ("arrival_date=2024-01-01", "arrival_hour=0"): {(None,): 1, ("",): 1},
    }


def test_reach_stores_one_compact_summary_per_site_and_date(spark, tmp_path):
    visits = [(str(host), T0, "https://Big.example/") for host in range(60_000)]
    visits += [
        ("0", T0 + DAY_MS, "https://big.example:8/"),
        ("0", T0, "https://small.example"),
    ]
    labelled_events = [
        result(event(ip, timestamp, url=url), False) for ip, timestamp, url in visits
    ]
    data_dir = write_tables(tmp_path / "data", labelled_events=labelled_events)
    reach_df = reporting.approx_site_reach(spark, data_dir, output=str(tmp_path))
    assert all("reach_summaries" in path for path in reach_df.inputFiles())
    assert to_multiset(
        read_output_table(spark, tmp_path, "reach_summaries"),
        "site",
        "event_date",
        "events",
    ) == {
        ("big.example", date(2024, 1, 1), 60_000): 1,
        ("big.example", date(2024, 1, 2), 1): 1,
        ("small.example", date(2024, 1, 1), 1): 1,
    }
    assert (
        sum(
            path.stat().st_size for path in tmp_path.glob("reach_summaries/*/*.parquet")
        )
        < 2**17
    )


def test_relabelling_updates_only_labels_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    corrections_df = labelling.relabel_result_table(
        spark, awkward_dir, output=str(tmp_path)
    )
    original_df = LABELLED_EVENTS.read(spark, awkward_dir)
    relabelled_df = LABELLED_EVENTS.read(spark, str(tmp_path))
    assert to_multiset(relabelled_df.drop("is_bot")) == to_multiset(
        original_df.drop("is_bot")
    )
    changed_labels = to_multiset(relabelled_df, "id", "is_bot") - to_multiset(
        original_df, "id", "is_bot"
    )
    assert changed_labels and changed_labels == to_multiset(
        corrections_df, "id", "new_is_bot"
    )
    assert labelling.relabel_result_table(
        spark, awkward_dir, output=str(tmp_path)
    ).isEmpty()


def test_expire_bans_preserves_click_timestamps_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    assert (
        not state.expire_bans(spark, awkward_dir, output=str(tmp_path))
        .where("lifted")
        .isEmpty()
    )
    before = to_multiset(state.decode_state_json(spark, awkward_dir), "recent_clicks")
    after = to_multiset(state.decode_state_json(spark, str(tmp_path)), "recent_clicks")
    assert before - after == {((),): 1}
    assert (
        state.expire_bans(spark, awkward_dir, output=str(tmp_path))
        .where("lifted")
        .isEmpty()
    )


def test_sequential_jobs_share_state_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        labelled_events=[result(event("a", T0), False) for _ in range(10)],
        recorded_events=[event("a", T0 + 1)] * 8,
        topic_messages=[
            message(event("a", T0 + 2)),
            message(event("a", T0 + 3, T0 + 10_000)),
        ],
    )
    output = str(tmp_path / "out")
    state.rebuild_state_table(spark, data_dir, output=output)
    state.merge_host_state(spark, data_dir, output=output)
    labelled_df = streams.stream_table_state_detect(spark, data_dir, output=output)
    assert to_multiset(labelled_df, "event_time", "is_bot") == {
        (T0 + 2, False): 1,
        (T0 + 3, True): 1,
    }
    state.expire_bans(spark, data_dir, output=output)
    state.merge_host_state(spark, data_dir, output=output)
    timestamps = (*[T0] * 10, *[T0 + 1] * 8, T0 + 2, T0 + 3)
    assert to_multiset(state.decode_state_json(spark, output)) == {
        ("a", timestamps, True, T0 + 3): 1
    }
    assert state.state_table_audit(spark, output).isEmpty()


def test_missing_state_table_reads_as_empty(spark, tmp_path):
    states_df = state.decode_state_json(spark, str(tmp_path))
    assert states_df.columns == ["ip", "recent_clicks", "is_bot", "detection_time"]
    assert states_df.isEmpty()


def test_missing_event_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="recorded_events"):
        state.host_state_snapshot(spark, str(tmp_path))


def test_migrated_state_matches_bucket_table_schema(spark, awkward_dir, tmp_path):
    state.migrate_state_to_buckets(spark, awkward_dir, output=str(tmp_path))
    expected = BUCKET_STATES.read(spark, awkward_dir).dtypes
    assert read_output_table(spark, tmp_path, "bucket_states").dtypes == expected


def test_backfilled_results_are_partitioned_by_utc_arrival_time(
    spark, awkward_dir, tmp_path
):
    labelling.backfill_from_messages(spark, awkward_dir, output=str(tmp_path))
    assert {
        path.parts[-2:] for path in tmp_path.glob("results/*/*/arrival_hour=*")
    } == {
        ("arrival_date=2023-12-31", "arrival_hour=23"),
        ("arrival_date=2024-01-01", "arrival_hour=0"),
    }
    assert (
        max(to_multiset(read_output_table(spark, tmp_path, "results"), "id").values())
        == 1
    )
    quarantine_df = read_output_table(spark, tmp_path, "quarantine")
    assert (b"{} {}", "malformed") in to_multiset(quarantine_df, "payload", "error")


def test_backfill_quarantines_invalid_timestamps_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        labelling.backfill_result_table(spark, awkward_dir, output=str(tmp_path))
    invalid_df = RECORDED_EVENTS.read(spark, awkward_dir).where(
        "(event_time >= 0) IS NOT TRUE"
    )
    assert to_multiset(
        BatchLog(spark, str(tmp_path / "unusable_times")).read()
    ) == to_multiset(invalid_df)


def test_late_events_are_written_with_all_source_columns(spark, awkward_dir, tmp_path):
    dropped_df = detection.watermark_late_drop(spark, awkward_dir, output=str(tmp_path))
    events_df = RECORDED_EVENTS.read(spark, awkward_dir)
    late_rows = to_multiset(
        read_output_table(spark, tmp_path, "late_events"), *events_df.columns
    )
    assert late_rows.total() == dropped_df.count() > 0
    assert late_rows <= to_multiset(events_df)


def test_applies_custom_detection_rule(spark, tmp_path):
    events = [event("patient", T0), event("patient", T0 + 500_000), event(None, T0)]
    rules = {"long_pause": F.max("gap_ms") > 400_000}
    data_dir = write_tables(tmp_path, recorded_events=events)
    result_df = detection.custom_detection_rule(spark, data_dir, more_rules=rules)
    assert to_multiset(
        result_df.where("rule_name = 'long_pause'"), "ip", "is_bot", "detection_time"
    ) == {
        ("patient", True, T0 + 500_000): 1,
        (None, False, None): 1,
    }
    assert result_df.count() == 6
