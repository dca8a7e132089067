"""Test the sliding and tumbling rules against brute force, with custom limits and extreme times."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest

from burstwatch import Limits, SlidingRule, TumblingRule
from burstwatch.functions.times import LONG_MAX, LONG_MIN
from burstwatch.operators import batches, bursts, host_state
from burstwatch.operators.labels import ban_periods, label_causal, label_snapshot
from burstwatch.operators.state_growth import state_size_by_minute
from burstwatch.plans import streams
from tests import brute_force
from tests.builders import T0, Event, to_multiset, event, make_dataframe, write_tables

LIMITS = {
    "short ban": Limits(
        min_events=4, width_ms=5, retention_ms=40, ban_ms=3, lateness_ms=25
    ),
    "short retention": Limits(
        min_events=3, width_ms=4, retention_ms=4, ban_ms=30, lateness_ms=0
    ),
    "balanced": Limits(
        min_events=5, width_ms=7, retention_ms=25, ban_ms=25, lateness_ms=40
    ),
    "every event": Limits(
        min_events=1, width_ms=2, retention_ms=9, ban_ms=1, lateness_ms=10
    ),
}


def random_events(seed: int) -> list[Event]:
    """Generate out-of-order events around epoch zero for hosts with varying event rates."""
    rng = random.Random(seed)
    events = [event("timeless", None, T0)]
    for host_index, ip in enumerate([None, "", *"abcdefghijklmn"]):
        for _ in range(10 + 12 * host_index):
            time = rng.randrange(-60, 260)
            batch = time // 15 + rng.choice([0, 0, 0, 1, 2, rng.randrange(12)])
            events += [event(ip, time, T0 + 10_000 * batch)] * rng.choice(
                [1] * 12 + [2, 7]
            )
    return events


EVENTS = random_events(1)
EXTREME_TIME_EVENTS = [
    event(ip, time, T0 + 10_000 * batch)
    for batch, time in enumerate([LONG_MIN, LONG_MIN + 1, 5, LONG_MAX - 1, LONG_MAX])
    for ip in ["everywhere", "low" if time < 0 else "high"] * 10
]
for_each_case = pytest.mark.parametrize(
    ("events", "limits"),
    [
        *((EVENTS, limits) for limits in LIMITS.values()),
        (EXTREME_TIME_EVENTS, Limits()),
    ],
    ids=[*LIMITS, "extreme times"],
)


@for_each_case
def test_causal_labels(spark, events, limits):
    events_df = make_dataframe(spark, events)
    rules = {"sliding": SlidingRule(limits), "tumbling": TumblingRule(limits)}
    labelled_df = label_causal(events_df, rules)
    for verdict in (brute_force.sliding, brute_force.tumbling):
        expected = brute_force.causal_labels(events, verdict, limits)
        assert to_multiset(labelled_df, "id", verdict.__name__) == expected


@pytest.mark.parametrize(
    ("label", "verdict"),
    [
        (batches.label_sliding, brute_force.sliding),
        (batches.label_tumbling, brute_force.tumbling),
    ],
)
@for_each_case
def test_batched_labels(spark, events, limits, label, verdict):
    events_df = make_dataframe(spark, events)
    labelled_df = label(batches.with_batch(events_df, limits), limits)
    assert to_multiset(labelled_df, "id", "is_bot") == brute_force.batched_labels(
        events, verdict, limits
    )


@pytest.mark.parametrize(
    ("rule", "verdict"),
    [(SlidingRule, brute_force.sliding), (TumblingRule, brute_force.tumbling)],
)
@for_each_case
def test_snapshot_labels(spark, events, limits, rule, verdict):
    events_df = make_dataframe(spark, events)
    times_by_host = brute_force.times_by_host(events)
    expected = {
        (ip, verdict(times, limits)): len(times) for ip, times in times_by_host.items()
    }
    assert (
        to_multiset(label_snapshot(events_df, rule(limits)), "ip", "is_bot") == expected
    )


@for_each_case
def test_streaming_sliding_labels(spark, events, limits, tmp_path):
    data_dir = write_tables(tmp_path, recorded_events=events)
    labelled_df = streams.stream_checkpoint_resume(
        spark, data_dir, limits=limits, delivery_ms=200_000
    )
    expected = brute_force.batched_labels(events, brute_force.sliding, limits)
    assert to_multiset(labelled_df, "id", "is_bot") == expected


@for_each_case
def test_host_state_contains_retained_timestamps_and_final_label(spark, events, limits):
    states_df = host_state.states_from_events(make_dataframe(spark, events), limits)
    assert to_multiset(states_df, "ip", "recent_clicks", "is_bot") == Counter(
        (
            ip,
            tuple(brute_force.retained_times(times, limits)),
            brute_force.sliding(times, limits),
        )
        for ip, times in brute_force.times_by_host(events).items()
    )


@for_each_case
def test_state_growth(spark, events, limits):
    limits = replace(limits, idle_ms=limits.width_ms)
    # Map each arrival batch to a minute, with increasing gaps between batches.
    batch_by_event = {
        row: (row.arrived_us // 1000 - T0) // 10_000 + 5 for row in events
    }
    events = [
        row._replace(arrived_us=(batch_by_event[row] ** 2 // 4 - 9) * 60_000_000)
        for row in events
    ]
    expected = Counter()
    for minute_us in {row.arrived_us for row in events if row.event_time is not None}:
        seen_hosts = brute_force.times_by_host(
            row for row in events if row.arrived_us <= minute_us
        )
        updated_hosts = brute_force.times_by_host(
            row for row in events if row.arrived_us == minute_us
        )
        states = [
            brute_force.retained_times(times, limits) for times in seen_hosts.values()
        ]
        idle_cutoff = (
            max(times[-1] for times in states) - limits.lateness_ms - limits.idle_ms
        )
        idle_sizes = [len(times) for times in states if times[-1] < idle_cutoff]
        metrics = (
            len(seen_hosts),
            len(updated_hosts),
            sum(map(len, states)),
            max(map(len, states)),
        )
        expected[minute_us // 1000, *metrics, len(idle_sizes), sum(idle_sizes)] += 1
    assert (
        to_multiset(state_size_by_minute(make_dataframe(spark, events), limits))
        == expected
    )


@for_each_case
def test_forward_frames(spark, events, limits):
    events_df = make_dataframe(spark, events)
    expected = Counter()
    for ip, times in brute_force.times_by_host(events).items():
        for frame_start in set(times):
            frame_times = [
                time
                for time in times
                if frame_start <= time <= frame_start + limits.width_ms
            ]
            expected[ip, frame_start, len(frame_times), max(frame_times)] += 1
    assert (
        to_multiset(
            bursts.count_forward_frames(
                bursts.count_by_timestamp(events_df), limits.width_ms
            )
        )
        == expected
    )


@for_each_case
def test_ban_periods_cover_flagged_events_and_are_fully_merged(spark, events, limits):
    events_df = make_dataframe(spark, events)
    periods = list(to_multiset(ban_periods(events_df, SlidingRule(limits))))
    labels = brute_force.causal_labels(events, brute_force.sliding, limits)
    flagged_times = brute_force.times_by_host(
        row for row in events if (row.id, True) in labels
    )
    for ip, start, end, count in periods:
        assert count == sum(start <= time <= end for time in flagged_times[ip])
        assert not any(
            other[0] == ip and start < other[1] <= end + 1 for other in periods
        )
    assert sum(period[3] for period in periods) == sum(map(len, flagged_times.values()))


@pytest.mark.parametrize("name", [name for name in LIMITS if name != "every event"])
def test_random_events_cover_both_labels(name):
    for verdict in (brute_force.sliding, brute_force.tumbling):
        labels = brute_force.batched_labels(EVENTS, verdict, LIMITS[name])
        assert {is_bot for _, is_bot in labels} == {True, False}


@pytest.mark.parametrize(
    "wrong",
    [
        {"min_events": 0},
        {"width_ms": 1.5},
        {"lateness_ms": -1},
        {"retention_ms": 9_999},
    ],
)
def test_invalid_limits_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Limits(**wrong)
