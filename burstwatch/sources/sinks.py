"""Sinks for streaming micro-batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence, Set
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from burstwatch.sources.feeds import InputFile, read_manifests
from burstwatch.sources.folders import Folder
from burstwatch.sources.versioned import write_atomically

# Columns written to the result table in an external store.
STORED_COLUMNS = ("id", "event_type AS type", "ip", "event_time", "url", "is_bot")


class Sink(Protocol):
    def append(self, df: DataFrame, tag: str) -> None:
        """Write one batch. A failed batch is retried with the same data and tag."""


class BatchLog:
    """A plain Parquet table with one folder per batch. Appends are idempotent by tag."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def append(
        self, df: DataFrame, tag: str, files: Set[InputFile] = frozenset()
    ) -> None:
        partition_name = f"written_by={tag}"
        if not (self._folder / partition_name).exists():
            write_atomically(
                df.write.format("parquet"), self._folder, partition_name, files
            )

    def received_files(self) -> set[InputFile]:
        """Return the input files recorded in the batch manifests."""
        return read_manifests(self._folder / name for name in self._folder.names())

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._folder.spark.read.parquet(self._folder.path).drop("written_by")


@dataclass(frozen=True)
class ConnectorSink:
    """A sink that writes from the executors to an external store through any Spark connector.

    Retried batches are rewritten. Event ids are stable, so a store keyed by id deduplicates them.
    """

    connector: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Sequence[str] = STORED_COLUMNS

    def append(self, df: DataFrame, tag: str) -> None:
        writer = df.selectExpr(*self.columns).write.format(self.connector)
        writer.options(**self.options).mode("append").save()


def cassandra_sink(options: Mapping[str, str] | None = None) -> ConnectorSink:
    """Create a Cassandra sink for ``events.ad_events``, or the given ``keyspace`` and ``table``.

    Requires the Spark Cassandra connector on the classpath.
    """
    cassandra_options = {"keyspace": "events", "table": "ad_events", **(options or {})}
    return ConnectorSink("org.apache.spark.sql.cassandra", cassandra_options)
