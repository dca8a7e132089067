"""Test that pruning event times and storing only summary state never changes a host's verdict."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from burstwatch import Limits
from burstwatch.streaming.host_steps import (
    SlidingHostState,
    TumblingHostState,
    thin_out,
)
from tests import brute_force
from tests.awkward_tables import NUL_BYTE_VARIANTS

LIMITS = st.builds(
    Limits,
    min_events=st.integers(1, 5),
    width_ms=st.integers(1, 8),
    retention_ms=st.integers(8, 30),
    ban_ms=st.integers(1, 30),
    lateness_ms=st.integers(0, 40),
)
# Each batch is a list of event-time chunks, one per task.
CHUNKS = st.lists(
    st.lists(st.integers(-5, 45), min_size=1, max_size=15), min_size=1, max_size=2
)
BATCHES = st.lists(CHUNKS, max_size=5)


def pruned_times(chunks: list[list[int]], limits: Limits) -> list[int]:
    chunk_columns = (
        {"ip": pa.nulls(len(times), pa.string()), "event_time": times}
        for times in chunks
    )
    pruned_batches = (
        next(thin_out(limits, [pa.record_batch(columns)])) for columns in chunk_columns
    )
    return [
        time for batch in pruned_batches for time in batch["event_time"].to_pylist()
    ]


def test_prunes_each_host_and_batch_independently():
    group_keys = [
        (ip, batch) for ip in [None, "", *NUL_BYTE_VARIANTS] for batch in (0, 1)
    ]
    rows = [
        {"ip": ip, "batch_start": batch, "event_time": 5}
        for ip, batch in group_keys * 25
    ]
    retained_rows = next(
        thin_out(Limits(), [pa.RecordBatch.from_pylist(rows)])
    ).to_pylist()
    assert Counter((row["ip"], row["batch_start"]) for row in retained_rows) == Counter(
        group_keys * 20
    )


@settings(max_examples=200, deadline=None, database=None)
@given(LIMITS, BATCHES)
def test_sliding_state_matches_brute_force(limits, batches):
    state, seen = SlidingHostState(), []
    for batch_id, chunks in enumerate(batches):
        seen += sum(chunks, [])
        state = state.after(
            batch_id, pruned_times([pruned_times(chunks, limits)], limits), limits
        )
        assert state.is_bot == brute_force.sliding(seen, limits)
        assert state.recent_clicks[-1] == max(seen)


@settings(max_examples=200, deadline=None, database=None)
@given(LIMITS, BATCHES)
def test_tumbling_state_matches_brute_force(limits, batches):
    state, seen, watermark = TumblingHostState(), [], 0
    for chunks in batches:
        if accepted_times := [time for time in sum(chunks, []) if time > watermark]:
            seen += accepted_times
            retained_times = [
                time for time in pruned_times(chunks, limits) if time > watermark
            ]
            state = state.after(watermark, retained_times, limits)
            assert (state.detection_time is not None) == brute_force.tumbling(
                seen, limits
            )
            assert state.last_seen == max(seen)
            watermark = max(watermark, max(seen) - limits.lateness_ms)
