"""Pure-Python reference implementations for validating the Spark detection rules and decoders."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

from burstwatch import Limits
from tests.builders import Event

Verdict = Callable[[list[int], Limits], bool]


def retained_times(times: list[int], limits: Limits) -> list[int]:
    latest_time = max(times)
    return sorted(time for time in times if time >= latest_time - limits.retention_ms)


def sliding(times: list[int], limits: Limits) -> bool:
    latest_time = max(times)
    retained = retained_times(times, limits)
    return any(
        sum(end - limits.width_ms <= time <= end for time in retained)
        >= limits.min_events
        for end in set(retained)
        if end > latest_time - limits.ban_ms
    )


def tumbling(times: list[int], limits: Limits) -> bool:
    latest_time = max(times)
    counts = Counter(time // limits.width_ms for time in times)
    return any(
        counts[time // limits.width_ms] >= limits.min_events
        and time > latest_time - limits.ban_ms
        for time in times
    )


def times_by_host(events: Iterable[Event]) -> dict[str | None, list[int]]:
    host_times = defaultdict(list)
    for row in events:
        if row.event_time is not None:
            host_times[row.ip].append(row.event_time)
    return host_times


def causal_labels(events: list[Event], rule: Verdict, limits: Limits) -> Counter:
    host_times = times_by_host(events)
    return Counter(
        (
            row.id,
            rule(
                [time for time in host_times[row.ip] if time <= row.event_time], limits
            ),
        )
        for row in events
        if row.event_time is not None
    )


def batched_labels(events: list[Event], rule: Verdict, limits: Limits) -> Counter:
    """Return the expected labels of a streaming run. Only the tumbling rule uses a watermark."""
    batches = defaultdict(list)
    for row in events:
        if row.event_time is not None:
            batches[row.arrived_us // 1000 // limits.batch_ms].append(row)
    labels, history, watermark = Counter(), [], 0
    for _, batch in sorted(batches.items()):
        accepted_events = [
            row for row in batch if rule is sliding or row.event_time > watermark
        ]
        history += accepted_events
        host_times = times_by_host(history)
        labels.update(
            (row.id, rule(host_times[row.ip], limits)) for row in accepted_events
        )
        watermark = max(
            watermark, *(row.event_time - limits.lateness_ms for row in batch)
        )
    return labels


def decode(payload: bytes | None) -> tuple:
    """Return a message's leniently parsed type, ip, time and url, plus its strict-mode error."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        fields = json.loads(
            (payload or b"").decode(errors="replace"), parse_constant=reject_constant
        )
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return None, None, None, None, "malformed"

    def get_string(name: str) -> str | None:
        value = fields.get(name)
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    int_match = re.fullmatch("-?[0-9]+", get_string("event_time") or "")
    event_time = (
        int(int_match[0])
        if int_match and -(2**63) <= int(int_match[0]) < 2**63
        else None
    )
    string_fields = [fields.get(name) for name in ("type", "ip", "url")]
    error = None
    if None in string_fields or fields.get("event_time") is None:
        error = "missing_field"
    elif event_time is None or not all(
        isinstance(value, str) for value in string_fields
    ):
        error = "wrong_type"
    return get_string("type"), get_string("ip"), event_time, get_string("url"), error
