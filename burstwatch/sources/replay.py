"""Replay stored rows as a stream, in arrival order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import count, count_distinct, greatest, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from burstwatch.functions.times import arrival_window
from burstwatch.sources.feeds import Feed, read_manifests
from burstwatch.sources.folders import Folder
from burstwatch.sources.versioned import write_atomically

_MIN_ROWS_PER_CORE = 5_000
_MOST_ROWS_PER_CORE = 1_000_000
# Cap the number of deliveries in the inbox, since the stream lists all of them on every trigger.
_INBOX_SIZE = 24
# Tasks read whole row groups, so match Spark's minimum split size to balance the load across tasks.
_ROW_GROUP_BYTES = 4 * 2**20
_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class Replay:
    """Replays a feed as ``arrived_at`` partitions (*deliveries*), each exactly one micro-batch.

    On construction, input files not yet staged in the folder are written as a new group of
    deliveries (a *portion*), queued after any pending ones. This takes one pass and no shuffle.
    Deliveries are then moved one at a time into the stream's source directory (the *inbox*). New
    files are expected to contain later arrivals than earlier files; a batch that spans two portions
    is evaluated once in each.

    Args:
        batch_ms: Batch window length. A delivery covers one or more whole, aligned windows.
        longest_ms: Maximum time span of a delivery. High-volume traffic gets shorter deliveries.
        cut_at: A boundary, in epoch ms, that no delivery may cross.
        file_format: Storage format of the deliveries, such as ``parquet`` or ``json``.
        rows_per_core: Threshold, in rows per core per delivery, at which traffic counts as
            high-volume. Set it for streams that need more memory per row than usual.

    Attributes:
        portions: Number of times new files have been staged in the folder, including this run.
        new_rows: Number of rows staged by this run.
        rows_per_delivery: Approximate number of newly staged rows per delivery.
    """

    def __init__(
        self,
        feed: Feed,
        folder: str,
        batch_ms: int,
        longest_ms: int = 0,
        cut_at: int | None = None,
        file_format: str = "parquet",
        rows_per_core: int | None = None,
    ) -> None:
        self._format = file_format
        self._rows_per_core = rows_per_core or _MOST_ROWS_PER_CORE
        root = Folder(feed.spark, folder)
        self._waiting = root / "waiting"
        self._inbox = root / "inbox"
        self._processed = root / "processed"
        self._inbox.create()

        staged = [self._waiting / portion for portion in self._waiting.names()]
        self._rows, new_files = feed.read_new(read_manifests(staged))
        self.portions = len(staged) + bool(new_files)
        self._own_portion = f"{len(staged) + 1:06d}"
        self.new_rows = self.rows_per_delivery = 0
        if new_files:
            writer = self._deliveries(batch_ms, longest_ms, cut_at)
            write_atomically(writer, self._waiting, self._own_portion, new_files)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads the inbox with the feed's schema."""
        reader = self._rows.sparkSession.readStream.format(self._format).schema(
            self._rows.schema
        )
        return reader.option("recursiveFileLookup", True).load(self._inbox.path)

    def deliver(self, query: StreamingQuery, before: int | None = None) -> bool:
        """Process the pending deliveries, optionally only those starting earlier than ``before``.

        Returns False if the inbox fills up first. In that case, stop the query, call
        ``clear_inbox`` and resume.
        """
        _process_available(query)
        pending = sorted(
            (portion, int(name.partition("=")[2]))
            for portion in self._waiting.names()
            for name in (self._waiting / portion).names()
        )
        due = [
            (portion, start)
            for portion, start in pending
            if before is None or start < before
        ]
        free_slots = max(0, _INBOX_SIZE - len(self._inbox.names()))
        for portion, start in due[:free_slots]:
            delivery = self._waiting / portion / f"delivery={start}"
            delivery.publish_as(self._inbox / f"{portion}-at-{start}")
            _process_available(query)
        return len(due) <= free_slots

    def clear_inbox(self) -> None:
        """Delete processed deliveries, or archive them if they were staged by another run.

        Must not be called while a query is listing the inbox.
        """
        self._processed.create()
        for name in self._inbox.names():
            if name.startswith(f"{self._own_portion}-"):
                (self._inbox / name).remove()
            else:
                (self._inbox / name).publish_as(self._processed / name)

    def deliver_nothing(self, query: StreamingQuery) -> None:
        """Trigger an empty micro-batch so that the query's latest watermark takes effect."""
        empty_writer = self._writer(self._rows.limit(0))
        write_atomically(empty_writer, self._inbox, f"empty-{uuid.uuid4().hex}")
        _process_available(query)

    def is_untouched(self) -> bool:
        """Return True if nothing has been delivered yet."""
        return not self._inbox.names() and not self._processed.exists()

    def _deliveries(
        self, batch_ms: int, longest_ms: int, cut_at: int | None
    ) -> DataFrameWriter:
        """Build a writer partitioned by delivery, with files sized to use all cores."""
        max_batches = max(1, longest_ms // batch_ms)
        span_count_expr = count_distinct(arrival_window(max_batches * batch_ms))
        num_rows, num_spans = self._rows.agg(count("*"), span_count_expr).first()
        load_per_core = num_rows // max(
            1, num_spans * self._rows.sparkSession.sparkContext.defaultParallelism
        )
        num_batches = max(1, max_batches // (load_per_core // self._rows_per_core + 1))
        self.new_rows, self.rows_per_delivery = num_rows, num_rows * num_batches // max(
            1, num_spans * max_batches
        )
        cutoff_start = when(unix_millis("arrived_at") >= cut_at, cut_at)
        delivery_start = greatest(arrival_window(num_batches * batch_ms), cutoff_start)
        rows_per_file = min(max(load_per_core, _MIN_ROWS_PER_CORE), self._rows_per_core)
        writer = self._writer(
            self._rows.withColumn("delivery", delivery_start)
        ).partitionBy("delivery")
        writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
        return writer.option("maxRecordsPerFile", rows_per_file)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self._format).option(
            "timestampFormat", _MICROSECOND_TIMESTAMP_FORMAT
        )


def _process_available(query: StreamingQuery) -> None:
    # The first call may return after a trigger that listed the inbox before the latest file move.
    query.processAllAvailable()
    query.processAllAvailable()
