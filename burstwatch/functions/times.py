"""Arithmetic on epoch milliseconds.

Event times are client-supplied, so any 64-bit value is possible. These expressions saturate instead
of failing the job on overflow, round toward negative infinity, and are independent of the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    least,
    lit,
    pmod,
    timestamp_millis,
    try_subtract,
    unix_millis,
    when,
)

from burstwatch.functions.columns import as_column
from burstwatch.limits import DAY_MS, HOUR_MS

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

# The first and the last millisecond of the UTC years 1 to 9999.
MIN_CALENDAR_MS = -62_135_596_800_000
MAX_CALENDAR_MS = 253_402_300_799_999
# Spark timestamps extend about 290,000 years; this cap leaves headroom for a window's end.
MAX_TIMESTAMP_MS = 9 * 10**15


def bin_index(value: Column | str, width: int) -> Column:
    """Return the index of the aligned, half-open bin of size ``width`` containing ``value``."""
    value = as_column(value)
    return call_function("div", value, lit(width)) - (value % width < 0).cast("bigint")


def window_start(ms: Column | str, width_ms: int) -> Column:
    """Round the time down to a multiple of ``width_ms``."""
    ms = as_column(ms)
    return when(ms < LONG_MIN + (-LONG_MIN % width_ms), LONG_MIN).otherwise(
        ms - pmod(ms, lit(width_ms))
    )


def saturating_add(ms: Column | str, delta_ms: int) -> Column:
    """Return ``ms + delta_ms``, clamped to the signed 64-bit range."""
    ms = as_column(ms)
    if delta_ms >= 0:
        return when(ms > LONG_MAX - delta_ms, LONG_MAX).otherwise(ms + delta_ms)
    return when(ms < LONG_MIN - delta_ms, LONG_MIN).otherwise(ms + delta_ms)


def saturating_elapsed(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start``, clamped to the signed 64-bit range."""
    start, end = as_column(start), as_column(end)
    saturated = when(end > start, LONG_MAX).when(end < start, LONG_MIN)
    return coalesce(try_subtract(end, start), saturated)


def as_timestamp(ms: Column | str) -> Column:
    """Convert epoch ms to an exact timestamp, or null outside the UTC years 1 to 9999."""
    ms = as_column(ms)
    return timestamp_millis(when(ms.between(MIN_CALENDAR_MS, MAX_CALENDAR_MS), ms))


def watermark_time(ms: Column | str) -> Column:
    """Convert positive epoch ms to a timestamp, capped to stay within Spark's supported range."""
    return timestamp_millis(least(ms, lit(MAX_TIMESTAMP_MS)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(bin_index(unix_millis(timestamp), DAY_MS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(bin_index(unix_millis(timestamp), HOUR_MS), lit(24)).cast("int")


def arrival_window(width_ms: int) -> Column:
    """Return the start (epoch ms) of the ``width_ms`` tumbling window containing ``arrived_at``."""
    return window_start(unix_millis("arrived_at"), width_ms)


def arrival_partition_columns() -> dict[str, Column]:
    """Return the archive partition columns: the UTC date and hour of ``arrived_at``."""
    return {
        "arrival_date": utc_date("arrived_at"),
        "arrival_hour": utc_hour("arrived_at"),
    }


def delay_ms() -> Column:
    """Return the delay from ``event_time`` to arrival, negative if the client's clock is ahead."""
    return saturating_elapsed("event_time", unix_millis("arrived_at"))
