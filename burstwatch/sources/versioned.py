"""Versioned Parquet tables with atomic commits.

Every write goes to a hidden staging folder that is renamed on completion. Readers therefore never
see a partial commit, a failed run leaves the table unchanged, and nothing is overwritten.
Like a streaming checkpoint, a table requires atomic renames and supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence, Set
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from burstwatch.sources.feeds import InputFile, read_manifests, write_manifest
from burstwatch.sources.folders import Folder

_TAG_PATTERN = r"[\w.-]+"
_COMMIT_FOLDER_PATTERN = re.compile(rf"(\d{{10}})-(snapshot|changes)-({_TAG_PATTERN})")


class Commit(NamedTuple):
    """A write of either the full table (kind ``snapshot``) or changed rows (kind ``changes``)."""

    number: int
    kind: str
    tag: str

    @property
    def folder_name(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.tag}"


def write_atomically(
    writer: DataFrameWriter,
    table_folder: Folder,
    name: str,
    files: Set[InputFile] = frozenset(),
) -> None:
    """Write to the table's subfolder ``name``, which becomes visible only when complete.

    A manifest of the input ``files`` is committed together with the data.
    """
    staging_folder = table_folder / f"_pending-{uuid.uuid4().hex}"
    try:
        writer.save(staging_folder.path)
        write_manifest(staging_folder, files)
        staging_folder.publish_as(table_folder / name)
    except Exception:
        staging_folder.remove()
        raise


class VersionedTable:
    """A merge-on-read table: the latest snapshot with any later changes applied by key.

    Commits can be tagged. A second commit with the same tag is a no-op, which makes batch retries
    idempotent. A commit can also record its input files so that later runs can skip them.

    Args:
        keys: Primary key columns. Only required for ``upsert`` and for reading upserted tables.
        seed: Initial contents, used until the first commit.
        snapshot_every: Interval, in commits, at which ``upsert`` writes a full snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        seed: DataFrame | None = None,
        snapshot_every: int = 30,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._keys = list(keys)
        self._seed = seed
        self._snapshot_every = snapshot_every
        self._schema = None if seed is None else seed.schema
        self._own_commits: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        matches = filter(
            None, map(_COMMIT_FOLDER_PATTERN.fullmatch, self._folder.names())
        )
        return [Commit(int(match[1]), match[2], match[3]) for match in matches]

    def has(self, tag: str | None) -> bool:
        """Return True if a completed commit has this tag."""
        return any(commit.tag == tag for commit in self.commits())

    def received_files(self) -> set[InputFile]:
        """Return the input files of all commits. Snapshot manifests are cumulative."""
        commits = self._since_snapshot()
        return read_manifests(self._folder / commit.folder_name for commit in commits)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current version of the table. Later commits don't affect the result.

        If ``keys`` is given, rows are filtered to those keys before versions are merged.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if keys is None else self._match(df, keys, "left_semi")

        commits = self._since_snapshot()
        if not commits:
            if self._seed is None:
                raise FileNotFoundError(
                    f"nothing has been committed to {self._folder.path}"
                )
            return filter_by_keys(self._seed)
        snapshot = filter_by_keys(self._load(commits[:1]))
        change_commits = commits[1:]
        if not change_commits:
            return snapshot
        latest_first_window = Window.partitionBy(*self._keys).orderBy(desc("_file"))
        latest_changes = (
            filter_by_keys(
                self._load(change_commits).withColumn(
                    "_file", col("_metadata.file_path")
                )
            )
            .withColumn("_age", row_number().over(latest_first_window))
            .where(col("_age") == 1)
            .drop("_file", "_age")
        )
        return self._overlay(snapshot, latest_changes)

    def replace(
        self,
        df: DataFrame,
        tag: str | None = None,
        partition_by: Sequence[str] = (),
        files: Set[InputFile] = frozenset(),
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and read the result back."""
        self._schema = df.schema
        if not self.has(tag):
            # Rebalance to write few files per partition while still splitting very large ones.
            balanced_df = df.hint("rebalance", *partition_by) if partition_by else df
            self._commit(
                balanced_df,
                "snapshot",
                tag,
                files | self.received_files(),
                partition_by,
            )
            self._drop_superseded()
        return self.read().select(*df.columns)

    def upsert(
        self, df: DataFrame, tag: str | None = None, files: Set[InputFile] = frozenset()
    ) -> None:
        """Insert or update rows by key. Only ``df`` is written unless a snapshot is due.

        Files are sorted by key so that point lookups can skip most Parquet pages.
        """
        if self.has(tag):
            return
        if 0 < len(self._since_snapshot()) < self._snapshot_every:
            self._commit(df.sortWithinPartitions(*self._keys), "changes", tag, files)
            return
        if self._seed is not None or self.commits():
            df = self._overlay(self.read(), df)
        self.replace(df.sortWithinPartitions(*self._keys), tag, files=files)

    def _since_snapshot(self) -> list[Commit]:
        commits = self.commits()
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == "snapshot"
        ]
        return commits[snapshot_indices[-1] :] if snapshot_indices else []

    def _load(self, commits: Sequence[Commit]) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(
            *((self._folder / commit.folder_name).path for commit in commits)
        )

    def _overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        # A snapshot may have extra columns that are only used for partitioning.
        unchanged = self._match(base, updates, "left_anti").drop(
            *set(base.columns) - set(updates.columns)
        )
        return unchanged.unionByName(updates)

    def _match(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        if not self._keys:
            raise ValueError(
                f"{self._folder.path} changes by key, so its keys must be given"
            )
        right_keys = right.select(
            *(col(key).alias(f"_other_{key}") for key in self._keys)
        )
        join_condition = [
            col(key).eqNullSafe(col(f"_other_{key}")) for key in self._keys
        ]
        return left.join(right_keys, join_condition, how)

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        tag: str | None,
        files: Set[InputFile],
        partition_by: Sequence[str] = (),
    ) -> None:
        if tag is not None and not re.fullmatch(_TAG_PATTERN, tag):
            raise ValueError(
                f"a tag consists of letters, digits, '_', '.' and '-', not {tag!r}"
            )
        next_number = max((commit.number for commit in self.commits()), default=0) + 1
        commit = Commit(next_number, kind, tag or uuid.uuid4().hex)
        writer = df.write.format("parquet").partitionBy(*partition_by)
        write_atomically(writer, self._folder, commit.folder_name, files)
        self._own_commits.append(commit)

    def _drop_superseded(self) -> None:
        """Delete this instance's commits that precede its second-to-last snapshot.

        Readers of the previous snapshot can finish, and commits from other runs are never deleted.
        """
        snapshots = [
            commit for commit in self._own_commits if commit.kind == "snapshot"
        ]
        while len(snapshots) > 1 and self._own_commits[0] != snapshots[-2]:
            (self._folder / self._own_commits.pop(0).folder_name).remove()


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the contents of the versioned table at ``path`` and read the result back."""
    return VersionedTable(df.sparkSession, path).replace(df, partition_by=partition_by)
