"""Helpers for starting streaming queries with a checkpoint and the Spark config they require."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from burstwatch.sources.folders import Folder
from burstwatch.sources.replay import Replay

_QUERY_START_LOCK = threading.Lock()
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk without native libraries, the default manager spawns processes for each rename.
_CHECKPOINT_FILE_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its sink, ready to be started or resumed from a checkpoint.

    Attributes:
        settings: Session config overrides that apply only to this query.
        follows_watermark: Whether the job has work to do when the watermark advances without data.
    """

    spark: SparkSession
    writer: DataStreamWriter
    settings: Mapping[str, str] = field(default_factory=dict)
    follows_watermark: bool = False

    def start(self, checkpoint: str, **trigger: object) -> StreamingQuery:
        """Start the query in the background, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = self.writer.option("checkpointLocation", checkpoint)
        with _QUERY_START_LOCK, _session_settings(
            self.spark, self._all_settings(checkpoint)
        ):
            return writer.trigger(
                **(trigger or {"processingTime": "0 seconds"})
            ).start()

    def run_available(self, checkpoint: str) -> None:
        """Process all currently available input, then stop."""
        with _stop_on_exit(self.start(checkpoint, availableNow=True)) as query:
            query.awaitTermination()

    def run_replay(
        self, replay: Replay, checkpoint: str, before: int | None = None
    ) -> None:
        """Process all replay batches, or only those that start ``before`` a time, then stop."""
        # No-data micro-batches are unnecessary: the next replay batch applies the watermark anyway.
        settings = {
            **self.settings,
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
        job = replace(self, settings=settings)
        is_done = False
        while not is_done:
            with _stop_on_exit(job.start(checkpoint)) as query:
                is_done = replay.deliver(query, before)
                if is_done and (self.follows_watermark or replay.is_untouched()):
                    replay.deliver_nothing(query)
            replay.clear_inbox()

    def _all_settings(self, checkpoint: str) -> dict[str, str]:
        """Resolve the query config: job settings override session values, then state defaults."""
        conf = self.spark.conf
        is_local = Folder(self.spark, checkpoint).is_local()
        defaults = {
            **_ROCKSDB_STATE_STORE_CONF,
            **(_CHECKPOINT_FILE_MANAGER_CONF if is_local else {}),
        }
        # Small state partitions are never coalesced, so default to one partition per core.
        defaults[_SHUFFLE_PARTITIONS_KEY] = str(
            self.spark.sparkContext.defaultParallelism
        )
        resolved = {
            key: conf.get(key, None) or value for key, value in defaults.items()
        }
        return {**resolved, **self.settings}


def batch_tag(batch: DataFrame, batch_id: int) -> str:
    """Return a micro-batch tag that is stable across retries and unique across checkpoints."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query_id}-{batch_id}"


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that eagerly caches each micro-batch and calls ``handler(batch, tag)``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Stateful queries disable adaptive query execution, but joins need it to split skewed keys.
        aqe_conf = {"spark.sql.adaptive.enabled": "true"}
        with cached(batch), _session_settings(batch.sparkSession, aqe_conf):
            handler(batch, batch_tag(batch, batch_id))

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def to_parquet(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends each row exactly once to Parquet, using Spark's file sink."""
    return stream.writeStream.format("parquet").option("path", path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame so the planner knows its size, and unpersist it on exit."""
    try:
        rows.persist().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config.

    A query copies the session config on start, so it is safe to restore immediately afterwards.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def _stop_on_exit(query: StreamingQuery) -> Iterator[StreamingQuery]:
    try:
        yield query
    finally:
        query.stop()
