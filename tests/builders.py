"""Builders for small test inputs. All hosts, URLs and messages in the tests are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from itertools import count
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.sql_check import row_counts

# 2024-01-01T00:00:00Z, aligned to bucket, batch, hour and day boundaries.
T0 = 1_704_067_200_000

_TEXT = pa.string()
_LONG = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
_COLUMNS = {
    "recorded_events": dict(
        id=_TEXT,
        event_type=_TEXT,
        ip=_TEXT,
        event_time=_LONG,
        url=_TEXT,
        arrived_at=_INSTANT,
    ),
    "topic_messages": dict(
        partition_id=_LONG, msg_offset=_LONG, arrived_at=_INSTANT, payload=pa.binary()
    ),
    "labelled_events": dict(
        id=_TEXT,
        event_type=_TEXT,
        ip=_TEXT,
        event_time=_INSTANT,
        url=_TEXT,
        is_bot=pa.bool_(),
    ),
    "host_states": dict(ip=_TEXT, state_json=_TEXT),
    "bucket_states": dict(
        ip=_TEXT, window_start=_LONG, click_count=_LONG, last_click=_LONG
    ),
    "events": dict(event_id=_LONG, ts=pa.timestamp("us"), user_id=_LONG),
}

_id_counter = count()


class Event(NamedTuple):
    id: str
    event_type: str | None
    ip: str | None
    event_time: int | None
    url: str | None
    arrived_us: int


def event(
    ip, time, arrived_ms=None, url="https://a.example/", event_type="click"
) -> Event:
    """Create a recorded event with a unique ID. The arrival time defaults to the event time."""
    arrived_ms = time if arrived_ms is None else arrived_ms
    return Event(
        f"e{next(_id_counter):07d}", event_type, ip, time, url, 1000 * arrived_ms
    )


def result(source: Event, is_bot: bool) -> tuple:
    """Convert an event to a result table row."""
    return (
        source.id,
        source.event_type,
        source.ip,
        1000 * source.event_time,
        source.url,
        is_bot,
    )


def message(source: Event) -> tuple:
    """Serialize an event to a topic row with a JSON payload."""
    fields = {
        "type": source.event_type,
        "ip": source.ip,
        "event_time": source.event_time,
        "url": source.url,
    }
    return raw_message(
        json.dumps(fields, separators=(",", ":")).encode(), source.arrived_us
    )


def raw_message(payload: bytes | None, arrived_us: int = 1000 * T0) -> tuple:
    offset = next(_id_counter)
    return offset % 3, offset, arrived_us, payload


def state_json(
    click_times: list[int], is_bot: bool = False, detection_time: int | None = None
) -> str:
    detection = {"isBot": is_bot, "detectionTime": detection_time}
    return json.dumps(
        {"recentClicks": click_times, "botDetection": detection}, separators=(",", ":")
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "recorded_events"
) -> DataFrame:
    """Create a DataFrame with the schema of an input table. Timestamps are in microseconds."""
    return spark.createDataFrame(_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in _COLUMNS:
        pq.write_table(
            _arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_file(
    data_dir: Path,
    table_name: str,
    rows: Iterable[tuple],
    target_name: str | None = None,
) -> str:
    """Add a Parquet file to a table directory, or to ``target_name`` using the same schema."""
    table_dir = data_dir / f"{target_name or table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _arrow_table(table_name, rows), table_dir / f"{next(_id_counter)}.parquet"
    )
    return str(data_dir)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return row_counts(df.select(*columns or df.columns).toArrow())


def _arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(_COLUMNS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
