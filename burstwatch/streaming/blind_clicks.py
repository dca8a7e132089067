"""Detect clicks with no preceding view of the same URL by the same host.

A stream-stream join would pair every click from a high-volume host with each of its views. Instead,
event time is split into bins the length of the lookback (*cells*), and views are aggregated to the
first and last per host, URL and cell, so each click joins to at most one row.

Each micro-batch appends its clicks and views to a log partitioned by cell. A cell is finalized
once, when it can no longer receive events. Each row is therefore written once and read at most
twice, regardless of how many triggers it stays pending for.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    unix_millis,
    when,
)

from burstwatch.functions.columns import is_true
from burstwatch.functions.times import MIN_CALENDAR_MS, bin_index
from burstwatch.operators.hot_keys import skew_aware_join
from burstwatch.sources.feeds import empty_dataframe
from burstwatch.sources.folders import Folder
from burstwatch.sources.sinks import Sink
from burstwatch.sources.versioned import write_atomically
from burstwatch.streaming.job import StreamJob, for_each_batch
from burstwatch.streaming.windows import filter_on_time

_LOG_SCHEMA = "id string, ip string, event_time bigint, url string, is_view boolean"


class _LogEntry(NamedTuple):
    """A micro-batch's log entry, including the first cell that it did not finalize."""

    number: int
    open_cell: int
    tag: str

    @classmethod
    def parse(cls, folder_name: str) -> _LogEntry:
        number, open_cell, tag = folder_name.split("_", 2)
        return cls(int(number), int(open_cell), tag)

    @property
    def folder_name(self) -> str:
        return f"{self.number:010d}_{self.open_cell}_{self.tag}"


class BlindClickFinder:
    """Finds clicks with no matching view in the preceding ``lookback_ms``.

    A click is appended to ``output`` once a matching view can no longer arrive. Only events whose
    event time is within ``tolerance_ms`` of their arrival time are used. Input must be in arrival
    order.
    """

    def __init__(
        self, log: Folder, output: Sink, lookback_ms: int, tolerance_ms: int
    ) -> None:
        self._log = log
        self._output = output
        self._lookback_ms = lookback_ms
        self._tolerance_ms = tolerance_ms
        self._cell = bin_index("event_time", lookback_ms)
        self._own_entries: set[str] = set()

    def job(self, events: DataFrame) -> StreamJob:
        clicks_and_views = (
            filter_on_time(events, self._tolerance_ms)
            .where(col("event_type").isin("click", "view"))
            .dropna(subset=["ip", "url"])
            .withColumn("is_view", col("event_type") == "view")
            .select("id", "ip", "event_time", "url", "is_view", "arrived_at")
        )
        return StreamJob(
            events.sparkSession, for_each_batch(clicks_and_views, self._receive)
        )

    def waiting(self) -> DataFrame:
        """Return the pending clicks that would be unmatched if the stream ended now."""
        open_cell = self._last_entry().open_cell
        events = self._remembered(lambda cell: cell >= open_cell - 1)
        return self._unmatched(events.where(col("is_view") | (self._cell >= open_cell)))

    def _receive(self, batch_df: DataFrame, tag: str) -> None:
        last_entry = self._last_entry()
        if last_entry.tag == tag:
            return
        open_cell = last_entry.open_cell
        if (
            max_arrival_ms := batch_df.agg(unix_millis(F.max("arrived_at"))).first()[0]
        ) is not None:
            open_cell = max(
                open_cell, (max_arrival_ms - self._tolerance_ms) // self._lookback_ms
            )
        new_events = self._with_fewer_views(batch_df.drop("arrived_at"))

        events = new_events
        if open_cell > last_entry.open_cell:
            logged_events = self._remembered(
                lambda cell: last_entry.open_cell - 1 <= cell < open_cell
            )
            events = new_events.union(
                logged_events.where(
                    col("is_view") | (self._cell >= last_entry.open_cell)
                )
            )
        self._output.append(self._unmatched(events.where(self._cell < open_cell)), tag)

        entry = _LogEntry(last_entry.number + 1, open_cell, tag)
        retained = new_events.where(
            self._cell + col("is_view").cast("int") >= open_cell
        )
        writer = (
            retained.withColumn("cell", self._cell)
            .write.format("parquet")
            .partitionBy("cell")
        )
        write_atomically(writer, self._log, entry.folder_name)
        if open_cell > last_entry.open_cell:
            self._drop_entries_before(open_cell - 1)
        self._own_entries.add(entry.folder_name)

    def _with_fewer_views(self, events: DataFrame) -> DataFrame:
        time_bounds = array_distinct(array(F.min("event_time"), F.max("event_time")))
        views = events.where("is_view").groupBy(
            "ip", "url", "is_view", self._cell.alias("cell")
        )
        views = views.agg(explode(time_bounds).alias("event_time")).drop("cell")
        return events.where(~col("is_view")).unionByName(
            views, allowMissingColumns=True
        )

    def _unmatched(self, events: DataFrame) -> DataFrame:
        """Return the clicks with no matching view.

        A view covers the rest of its own cell, and the next cell up to its time plus the lookback.
        """
        event_time = col("event_time")
        in_next_cell = col("step") == 1
        view_coverage = (
            events.where("is_view")
            .withColumn("step", explode(lit([0, 1])))
            .groupBy("ip", "url", (self._cell + col("step")).alias("cell"))
            .agg(
                F.max(when(in_next_cell, event_time + self._lookback_ms)).alias(
                    "until"
                ),
                F.min(when(~in_next_cell, event_time)).alias("since"),
            )
        )
        clicks = events.where(~col("is_view")).withColumn("cell", self._cell)
        return (
            skew_aware_join(clicks, view_coverage, ["ip", "url", "cell"])
            .where(
                ~is_true((event_time <= col("until")) | (event_time >= col("since")))
            )
            .select("id", "ip", "event_time", "url")
        )

    def _last_entry(self) -> _LogEntry:
        names = self._log.names()
        return (
            _LogEntry.parse(names[-1]) if names else _LogEntry(0, MIN_CALENDAR_MS, "")
        )

    def _cells_of(self, entry: str) -> dict[int, Folder]:
        folder = self._log / entry
        return {int(name.partition("=")[2]): folder / name for name in folder.names()}

    def _remembered(self, cell_filter: Callable[[int], bool]) -> DataFrame:
        partitions = (
            item
            for entry in self._log.names()
            for item in self._cells_of(entry).items()
        )
        paths = [folder.path for cell, folder in partitions if cell_filter(cell)]
        if not paths:
            return empty_dataframe(self._log.spark, _LOG_SCHEMA)
        return self._log.spark.read.schema(_LOG_SCHEMA).parquet(*paths)

    def _drop_entries_before(self, cutoff_cell: int) -> None:
        """Delete this instance's log entries that have no rows in ``cutoff_cell`` or later."""
        for entry in sorted(self._own_entries):
            if all(cell < cutoff_cell for cell in self._cells_of(entry)):
                (self._log / entry).remove()
                self._own_entries.remove(entry)
