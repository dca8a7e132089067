"""Python functions that the stateful detectors run on the executors.

The state store is keyed by *shard*, a group of hosts, and each entry holds one list per field.
Hosts are grouped with Arrow and dictionaries because, unlike pandas, they compare every byte of a
string.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

from burstwatch.functions.times import MAX_TIMESTAMP_MS
from burstwatch.limits import Limits

# recent_clicks concatenates the timestamps of all hosts; click_count is the number per host.
SLIDING_STATE_SCHEMA = """
    recent_clicks array<bigint>, ip array<string>, click_count array<int>, is_bot array<boolean>,
    flagged_batch array<bigint>"""
SLIDING_VERDICT_SCHEMA = """
    ip string, batch_start bigint, last_seen bigint, is_bot boolean, was_bot boolean,
    previous_flagged_batch bigint"""
TUMBLING_STATE_SCHEMA = """
    ip array<string>, last_seen array<bigint>, detection_time array<bigint>,
    open_buckets array<array<array<bigint>>>"""
TUMBLING_VERDICT_SCHEMA = "ip string, watermark_ms bigint, is_bot boolean"

_MAX_ROWS_IN_MEMORY = 500_000

ArrowBatches = Iterable[pa.RecordBatch]
PandasChunks = Iterable[pd.DataFrame]


class SlidingHostState(NamedTuple):
    """Per-host state for the sliding rule.

    Timestamps before the start of the latest burst are dropped, as no later burst needs them.
    """

    recent_clicks: Sequence[int] = ()
    is_bot: bool = False
    flagged_batch: int | None = None

    def after(
        self, batch_start: int, event_times: list[int], limits: Limits
    ) -> SlidingHostState:
        clicks = sorted([*self.recent_clicks, *event_times])
        clicks = clicks[bisect_left(clicks, clicks[-1] - limits.retention_ms) :]
        is_bot = False
        for start_idx in range(len(clicks) - limits.min_events, -1, -1):
            burst_end = clicks[start_idx + limits.min_events - 1]
            if burst_end - clicks[start_idx] <= limits.width_ms:
                clicks, is_bot = (
                    clicks[start_idx:],
                    clicks[-1] - burst_end < limits.ban_ms,
                )
                break
        return SlidingHostState(
            clicks, is_bot, batch_start if is_bot else self.flagged_batch
        )


class TumblingHostState(NamedTuple):
    """Per-host state for the tumbling rule.

    Attributes:
        last_seen: The host's latest event time.
        detection_time: The time of the latest detection, or None if no ban is active.
        open_buckets: ``[count, latest event time]`` for each open bucket.
    """

    last_seen: int = 0
    detection_time: int | None = None
    open_buckets: Sequence[Sequence[int]] = ()

    def after(
        self, watermark: int, event_times: list[int], limits: Limits
    ) -> TumblingHostState:
        buckets = {
            last_ts // limits.width_ms: [count, last_ts]
            for count, last_ts in self.open_buckets
        }
        for ts in event_times:
            count, last_ts = buckets.get(ts // limits.width_ms, (0, ts))
            buckets[ts // limits.width_ms] = [count + 1, max(last_ts, ts)]
        last_seen = max(self.last_seen, *event_times)
        detections = [
            last_ts for count, last_ts in buckets.values() if count >= limits.min_events
        ]
        unexpired = (
            ts
            for ts in (self.detection_time, *detections)
            if ts and last_seen - ts < limits.ban_ms
        )
        first_open_idx = watermark // limits.width_ms
        open_buckets = [
            bucket for idx, bucket in buckets.items() if idx >= first_open_idx
        ]
        return TumblingHostState(last_seen, max(unexpired, default=None), open_buckets)


def thin_out(limits: Limits, batches: ArrowBatches) -> Iterator[pa.RecordBatch]:
    """Prune timestamps that cannot affect a verdict.

    For each host and batch, keep timestamps from newest to oldest until a bucket reaches the
    threshold. That bucket is a burst under both rules, and no older timestamp can be part of a
    later burst. Also drop timestamps so far behind the newest that any resulting ban has expired.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_ROWS_IN_MEMORY:
            yield _prune_rows(pa.concat_batches(buffer), limits)
            buffer.clear()
    if buffer:
        yield _prune_rows(pa.concat_batches(buffer), limits)


def thin_out_and_probe(
    limits: Limits, batches: ArrowBatches
) -> Iterator[pa.RecordBatch]:
    """Apply ``thin_out`` and add a sentinel row so that the watermark gets reported.

    The sentinel has a null ``ip`` and a timestamp that is always late.
    """
    for batch in thin_out(limits, batches):
        yield batch
        yield pa.record_batch({"ip": [None], "event_time": [0]}, batch.schema)


def update_sliding(
    limits: Limits, shard: tuple[int], chunks: PandasChunks, state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply the sliding rule, in batch order, to each host in the shard that has new events."""
    host_states = _deserialize_sliding_state(*state.get) if state.exists else {}
    times_by_key = defaultdict(list)
    for ip, batch_start, ts in _rows(chunks, "ip", "batch_start", "event_time"):
        times_by_key[ip, batch_start].append(ts)
    verdicts = []
    for ip, batch_start in sorted(times_by_key, key=lambda key: key[1]):
        prev = host_states.get(ip) or SlidingHostState()
        curr = host_states[ip] = prev.after(
            batch_start, times_by_key[ip, batch_start], limits
        )
        if curr.is_bot or prev.is_bot:
            last_seen = curr.recent_clicks[-1]
            verdicts.append(
                (
                    ip,
                    batch_start,
                    last_seen,
                    curr.is_bot,
                    prev.is_bot,
                    prev.flagged_batch,
                )
            )
    state.update(_serialize_sliding_state(host_states))
    if verdicts:
        yield _to_pandas(verdicts, SLIDING_VERDICT_SCHEMA)


def update_tumbling(
    limits: Limits, shard: tuple[int], chunks: PandasChunks, state: GroupState
) -> Iterator[pd.DataFrame]:
    """Evict the shard's idle hosts and count its events that are newer than the watermark.

    A null ``ip`` in the input always produces a verdict row, which reports the watermark.
    """
    watermark = state.getCurrentWatermarkMs()
    host_states = {
        ip: TumblingHostState(last_seen, detection_time, open_buckets)
        for ip, last_seen, detection_time, open_buckets in zip(*state.getOption or ())
        if last_seen + limits.idle_ms >= watermark
    }
    times_by_ip = defaultdict(list)
    for ip, ts in _rows(chunks, "ip", "event_time"):
        times_by_ip[ip].append(ts)
    verdicts = []
    for ip, event_times in times_by_ip.items():
        if on_time := [ts for ts in event_times if ts > watermark]:
            host_states[ip] = host_states.get(ip, TumblingHostState()).after(
                watermark, on_time, limits
            )
        is_bot = bool(on_time) and host_states[ip].detection_time is not None
        if is_bot or ip is None:
            verdicts.append((ip, watermark, is_bot))
    if host_states:
        state.update((list(host_states), *zip(*host_states.values())))
        min_last_seen = min(host_state.last_seen for host_state in host_states.values())
        state.setTimeoutTimestamp(min(min_last_seen, MAX_TIMESTAMP_MS) + limits.idle_ms)
    else:
        state.remove()
    if verdicts:
        yield _to_pandas(verdicts, TUMBLING_VERDICT_SCHEMA)


def _serialize_sliding_state(host_states: dict[str | None, SlidingHostState]) -> tuple:
    clicks, *fields = zip(*host_states.values())
    return (
        list(chain.from_iterable(clicks)),
        list(host_states),
        list(map(len, clicks)),
        *fields,
    )


def _deserialize_sliding_state(
    clicks: Sequence[int], *fields: Sequence
) -> dict[str | None, SlidingHostState]:
    click_iter = iter(clicks)
    return {
        ip: SlidingHostState(
            tuple(islice(click_iter, click_count)), is_bot, flagged_batch
        )
        for ip, click_count, is_bot, flagged_batch in zip(*fields)
    }


def _rows(chunks: PandasChunks, *columns: str) -> Iterator[tuple]:
    for chunk in filter(len, chunks):
        # A shard has few rows, so one NumPy conversion is much cheaper than pandas column lookups.
        values = dict(zip(chunk.columns.tolist(), chunk.to_numpy(object).T))
        yield from zip(*(values[name].tolist() for name in columns))


def _prune_rows(batch: pa.RecordBatch, limits: Limits) -> pa.RecordBatch:
    event_times = batch["event_time"].to_numpy()
    group_keys = [batch["ip"].dictionary_encode("encode").indices.to_numpy()]
    group_keys += [
        batch[name].to_numpy() for name in batch.schema.names if name == "batch_start"
    ]
    newest_first = np.lexsort([~event_times, *group_keys])
    group_keys = [column[newest_first] for column in group_keys]
    buckets = event_times[newest_first] // limits.width_ms

    group_starts = _run_start_indices(group_keys)
    at_threshold = (
        np.arange(len(batch)) - _run_start_indices([*group_keys, buckets])
        == limits.min_events - 1
    )
    bursts_seen = at_threshold.cumsum() - at_threshold
    no_burst_seen = bursts_seen == bursts_seen[group_starts]
    bucket_lag = (buckets[group_starts] - buckets).view(np.uint64)
    within_ban_window = bucket_lag <= limits.ban_ms // limits.width_ms + 2
    return batch.take(newest_first[no_burst_seen & within_ban_window])


def _run_start_indices(columns: list[np.ndarray]) -> np.ndarray:
    """Return, for each row, the start index of its run of consecutive identical rows."""
    is_boundary = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.maximum.accumulate(
        np.arange(len(columns[0])) * np.append(True, is_boundary)
    )


def _to_pandas(rows: list[tuple], schema: str) -> pd.DataFrame:
    """Build a DataFrame with object dtype, so integer columns with nulls aren't cast to float."""
    column_names = [field.split()[0] for field in schema.split(",")]
    return pd.DataFrame(rows, columns=column_names, dtype=object)
