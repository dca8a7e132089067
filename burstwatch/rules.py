"""The two detection rules, as column expressions.

A rule takes the first and last timestamps of ``min_events`` consecutive events from a host and
returns the end time of the resulting ban. A later burst's ban never ends before an earlier one's,
so every verdict in the library reduces to the same check: whether the host's clock is at or before
the maximum ban end so far.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import least, when

from burstwatch.functions.times import saturating_elapsed, saturating_add, bin_index
from burstwatch.limits import Limits


@dataclass(frozen=True)
class Rule(ABC):
    """Base class for burst detection rules, configured by ``limits``."""

    limits: Limits = Limits()

    @property
    @abstractmethod
    def shortest_ban_ms(self) -> int:
        """Minimum ban duration in milliseconds, measured from the burst's last event."""

    @abstractmethod
    def ban_end(self, first_time: Column, last_time: Column) -> Column:
        """Return the inclusive ban end in milliseconds, or null if the events are not a burst."""


class SlidingRule(Rule):
    """A burst is any ``min_events`` events that span at most ``width_ms``.

    The ban ends early if the burst's first event falls out of the retention window.
    """

    @property
    def shortest_ban_ms(self) -> int:
        return min(
            self.limits.ban_ms, self.limits.retention_ms - self.limits.width_ms + 1
        )

    def ban_end(self, first_time: Column, last_time: Column) -> Column:
        retention_expiry = saturating_add(first_time, self.limits.retention_ms)
        ban_expiry = saturating_add(last_time, self.limits.ban_ms - 1)
        is_burst = saturating_elapsed(first_time, last_time) <= self.limits.width_ms
        return when(is_burst, least(retention_expiry, ban_expiry))


class TumblingRule(Rule):
    """A burst is ``min_events`` events in one epoch-aligned, half-open bucket of ``width_ms``."""

    @property
    def shortest_ban_ms(self) -> int:
        return self.limits.ban_ms

    def ban_end(self, first_time: Column, last_time: Column) -> Column:
        is_burst = bin_index(first_time, self.limits.width_ms) == bin_index(
            last_time, self.limits.width_ms
        )
        return when(is_burst, saturating_add(last_time, self.limits.ban_ms - 1))
