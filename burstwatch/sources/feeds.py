"""Incremental file sources, and manifests that track the files a consumer has ingested.

A file is identified by its path, size and modification time. An overwritten or moved file is
therefore treated as new and is read again in full.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Set
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from burstwatch.sources.folders import Folder

_MANIFEST_FILE = "_received_files.json"


class InputFile(NamedTuple):
    path: str
    size: int
    modified_ms: int


class FileBatch(NamedTuple):
    """A set of files from a feed and exactly the rows read from them."""

    rows: DataFrame
    files: Set[InputFile]


@dataclass(frozen=True)
class Feed:
    """An incremental file source. ``read_new(ingested_files)`` reads all files not in that set."""

    spark: SparkSession
    read_new: Callable[[Set[InputFile]], FileBatch]

    @classmethod
    def parquet(cls, spark: SparkSession, path: str, schema: str) -> Feed:
        """Create a feed from a Parquet file or directory."""

        def read_new(ingested_files: Set[InputFile]) -> FileBatch:
            listing = spark.read.format("binaryFile").load(path)
            file_metadata = listing.select(
                "path", "length", unix_millis("modificationTime")
            )
            new_files = (
                set(map(InputFile._make, file_metadata.collect())) - ingested_files
            )
            if not new_files:
                return FileBatch(empty_dataframe(spark, schema), new_files)
            reader = spark.read.schema(schema)
            if not Folder(spark, path).is_file():
                # Set basePath so that partition columns are discovered from subdirectory names.
                reader = reader.option("basePath", path)
            return FileBatch(
                reader.parquet(*sorted(file.path for file in new_files)), new_files
            )

        return cls(spark, read_new)

    def select(self, *columns: Column | str) -> Feed:
        return self._transform(lambda df: df.select(*columns))

    def where(self, condition: Column) -> Feed:
        return self._transform(lambda df: df.where(condition))

    def union(self, other: Feed) -> Feed:
        def read_new(ingested_files: Set[InputFile]) -> FileBatch:
            left = self.read_new(ingested_files)
            right = other.read_new(ingested_files)
            return FileBatch(
                left.rows.unionByName(right.rows), left.files | right.files
            )

        return Feed(self.spark, read_new)

    def _transform(self, transform_fn: Callable[[DataFrame], DataFrame]) -> Feed:
        def read_new(ingested_files: Set[InputFile]) -> FileBatch:
            df, new_files = self.read_new(ingested_files)
            return FileBatch(transform_fn(df), new_files)

        return Feed(self.spark, read_new)


def write_manifest(folder: Folder, files: Set[InputFile]) -> None:
    """Write a manifest of the folder's source files, if any. Spark readers ignore the manifest."""
    if files:
        (folder / _MANIFEST_FILE).write_text(json.dumps(sorted(files)))


def read_manifests(folders: Iterable[Folder]) -> set[InputFile]:
    """Return all files listed in the manifests of the given folders."""
    manifests = filter(Folder.exists, (folder / _MANIFEST_FILE for folder in folders))
    return {
        InputFile(*entry)
        for manifest in manifests
        for entry in json.loads(manifest.read_text())
    }


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
