"""Commits are atomic and idempotent, and never delete data written by another run."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from burstwatch.sources.feeds import InputFile
from burstwatch.sources.folders import materialize, new_folder_path
from burstwatch.sources.sinks import BatchLog
from burstwatch.sources.versioned import VersionedTable, publish
from tests.builders import to_multiset


@pytest.fixture
def rows(spark):
    def make_df(values: dict[str | None, int]):
        return spark.createDataFrame(
            list(values.items()), "key string, value int"
        ).coalesce(1)

    return make_df


def content(table: VersionedTable) -> dict:
    stored_rows = list(to_multiset(table.read()).elements())
    assert len(dict(stored_rows)) == len(stored_rows)
    return dict(stored_rows)


def test_upsert_overwrites_by_key_and_preserves_unmatched_rows(spark, tmp_path, rows):
    table = VersionedTable(
        spark, str(tmp_path), ["key"], rows({"a": 0, "b": 0, None: 0})
    )
    for updates in ({"a": 1}, {None: 2, "c": 2}, {"c": 3}):
        table.upsert(rows(updates))
    assert [commit.kind for commit in table.commits()] == [
        "snapshot",
        "changes",
        "changes",
    ]
    reopened_table = VersionedTable(spark, str(tmp_path), ["key"])
    assert content(reopened_table) == {"a": 1, "b": 0, None: 2, "c": 3}


def test_commits_with_duplicate_tag_are_skipped(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.upsert(rows({"a": 1}), "monday")
    table.upsert(rows({"a": 2}), "monday")
    table.replace(rows({"a": 3}), "monday")
    assert content(table) == {"a": 1}


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(rows({"a": 1}))
    failing_df = rows({"a": 2}).withColumn("value", raise_error("lost").cast("int"))
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace(failing_df, "tuesday")
    assert content(table) == {"a": 1}
    assert len(list(tmp_path.iterdir())) == 1
    table.replace(rows({"a": 2}), "tuesday")
    assert content(table) == {"a": 2}


def test_reader_snapshot_is_isolated_from_next_commit(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path))
    snapshot_df = table.replace(rows({"a": 1}))
    table.replace(rows({"b": 2}))
    assert to_multiset(snapshot_df) == {("a", 1): 1}


def test_writer_prunes_only_its_own_old_commits(spark, tmp_path, rows):
    publish(rows({"earlier run": 0}), str(tmp_path))
    table = VersionedTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    for value in range(6):
        table.upsert(rows({"a": value}))
    assert [commit.number for commit in table.commits()] == [1, 5, 6, 7]
    assert content(table) == {"earlier run": 0, "a": 5}


def test_ingested_files_remain_tracked_after_commits_are_pruned(spark, tmp_path, rows):
    files = [InputFile(f"file:/feed/{number}", 10, 20) for number in range(2)]
    table = VersionedTable(spark, str(tmp_path), ["key"])
    for file in files:
        table.upsert(rows({file.path: 1}), files={file})
    for _ in range(2):
        table.replace(rows({"a": 1}))
    assert [commit.number for commit in table.commits()] == [3, 4]
    assert VersionedTable(spark, str(tmp_path)).received_files() == set(files)


def test_missing_table_and_invalid_tag_raise(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path / "missing"))
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="tag"):
        table.replace(rows({"a": 1}), "../elsewhere")


def test_batch_log_writes_plain_parquet_and_skips_duplicate_tags(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path))
    for tag, values in (("run-0", {"a": 1}), ("run-1", {"a": 1}), ("run-1", {"b": 2})):
        log.append(rows(values), tag)
    assert to_multiset(log.read()) == {("a", 1): 2}
    assert to_multiset(spark.read.parquet(str(tmp_path)), "key", "value") == {
        ("a", 1): 2
    }


def test_temp_tables_are_written_under_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_folder_path(spark, "anything").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in materialize(rows({"a": 1})).inputFiles()
    )
