"""Scenario tests for the sliding and tumbling rules, in batch and in every streaming detector."""

from __future__ import annotations

from typing import NamedTuple

import pytest

from burstwatch import Limits
from burstwatch.limits import DAY_MS
from burstwatch.plans import labelling, streams
from tests.builders import T0, to_multiset, event, message, write_tables

BOT, HUMAN, DROPPED = True, False, None


class Scenario(NamedTuple):
    """A host's batches, each as {ms from start: event count}, and the expected label per batch."""

    batches: list[dict[int, int]]
    sliding: list[bool]
    tumbling: list[bool | None] | None = None


SCENARIOS = {
    "ordinary traffic": Scenario([{0: 1}, {0: 1}], [HUMAN, HUMAN]),
    "one below the limit": Scenario([{0: 19}], [HUMAN]),
    "exactly the limit": Scenario([{0: 20}], [BOT]),
    "burst over two batches": Scenario([{0: 10}, {3_000: 10}], [HUMAN, BOT]),
    "halves too far apart": Scenario([{0: 10}, {15_000: 10}], [HUMAN, HUMAN]),
    "out of order": Scenario([{420_000: 1, 5_000: 1, 0: 9}, {5_000: 10}], [HUMAN, BOT]),
    "old burst in a fresh batch": Scenario([{660_000: 1, 0: 25}], [HUMAN]),
    "very late batch": Scenario(
        [{720_000: 1}, {0: 20}], [HUMAN, HUMAN], [HUMAN, DROPPED]
    ),
    "on the watermark": Scenario(
        [{600_000: 1}, {0: 20}], [HUMAN, HUMAN], [HUMAN, DROPPED]
    ),
    "just inside the watermark": Scenario([{600_000: 1}, {1: 20}], [HUMAN, BOT]),
    "last millisecond of a bucket": Scenario([{0: 10, 9_999: 10}], [BOT]),
    "span of exactly the width": Scenario([{0: 10, 10_000: 10}], [BOT], [HUMAN]),
    "span just too wide": Scenario([{0: 10, 10_001: 10}], [HUMAN]),
    "split by a bucket boundary": Scenario([{9_999: 10, 10_000: 10}], [BOT], [HUMAN]),
    "9 and 11 minutes on": Scenario(
        [{0: 25}, {540_000: 1}, {660_000: 1}], [BOT, BOT, HUMAN]
    ),
    "end of a ban": Scenario([{0: 20}, {599_999: 1}, {600_000: 1}], [BOT, BOT, HUMAN]),
    "first event ages out": Scenario(
        [{0: 10, 5_000: 10}, {600_000: 1}, {600_001: 1}],
        [BOT, BOT, HUMAN],
        [BOT, BOT, BOT],
    ),
    "expiry in the first batch": Scenario([{0: 20, 600_000: 1}], [HUMAN]),
    "early event shares the verdict": Scenario([{0: 1, 60_000: 20}], [BOT]),
    "second burst renews": Scenario(
        [{0: 20}, {300_000: 20}, {660_000: 1}], [BOT, BOT, BOT]
    ),
}

RULE_OF_JOB = {
    labelling.label_sliding_batched: "sliding",
    streams.stream_sliding_detect: "sliding",
    streams.stream_table_state_detect: "sliding",
    labelling.label_tumbling_batched: "tumbling",
    streams.stream_tumbling_detect: "tumbling",
}


def write_scenarios(data_dir):
    """Write all scenarios as one dataset, a day apart so that their watermarks do not interfere."""
    events, arrival_ms = [], T0
    for day, (name, scenario) in enumerate(SCENARIOS.items()):
        for batch_index, batch in enumerate(scenario.batches):
            arrival_ms += 200_000
            for offset_ms, event_count in batch.items():
                time = T0 + day * DAY_MS + offset_ms
                events += [
                    event(name, time, arrival_ms, url=str(batch_index))
                    for _ in range(event_count)
                ]
    return write_tables(
        data_dir, recorded_events=events, topic_messages=map(message, events)
    )


@pytest.mark.parametrize(("job", "rule"), RULE_OF_JOB.items())
def test_scenarios(spark, tmp_path, job, rule):
    labelled_df = job(spark, write_scenarios(tmp_path), limits=Limits())
    expected = {}
    for name, scenario in SCENARIOS.items():
        labels = getattr(scenario, rule) or scenario.sliding
        for batch_index, (batch, label) in enumerate(
            zip(scenario.batches, labels, strict=True)
        ):
            if label is not DROPPED:
                expected[name, str(batch_index), label] = sum(batch.values())
    assert to_multiset(labelled_df, "ip", "url", "is_bot") == expected
