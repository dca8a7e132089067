"""Bot detection thresholds shared by all batch and streaming jobs."""

from __future__ import annotations

from dataclasses import asdict, dataclass

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


@dataclass(frozen=True)
class Limits:
    """Detection settings. By default, 20 events in 10 seconds ban a host for 10 minutes.

    Retention and ban expiry are measured against each host's maximum event time. Bans never expire
    based on wall-clock time.

    Attributes:
        min_events: Minimum number of events from one host that counts as a burst.
        width_ms: Maximum duration of a burst, or the length of a tumbling window.
        retention_ms: How far behind a host's maximum event time the sliding rule retains events.
        ban_ms: Ban duration, measured from the last event of the burst.
        lateness_ms: Watermark delay, relative to the maximum event time across all hosts.
        idle_ms: How far a host may lag the watermark before the tumbling detector evicts its state.
            Eviction does not affect labels as long as this is at least ``ban_ms`` and ``width_ms``.
        batch_ms: Length of the aligned arrival window whose events share a verdict.
    """

    min_events: int = 20
    width_ms: int = 10 * SECOND_MS
    retention_ms: int = 10 * MINUTE_MS
    ban_ms: int = 10 * MINUTE_MS
    lateness_ms: int = 10 * MINUTE_MS
    idle_ms: int = 10 * MINUTE_MS
    batch_ms: int = 10 * SECOND_MS

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            minimum = 0 if name == "lateness_ms" else 1
            if not isinstance(value, int) or value < minimum:
                raise ValueError(
                    f"{name} must be an integer of at least {minimum}, not {value!r}"
                )
        if self.retention_ms < self.width_ms:
            raise ValueError(
                "retention_ms must be at least width_ms, to hold a whole burst"
            )
