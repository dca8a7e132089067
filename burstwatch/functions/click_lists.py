"""Expressions on per-host arrays of event times, the storage format for sliding-window state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    collect_list,
    flatten,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from burstwatch.functions.columns import let
from burstwatch.functions.times import saturating_elapsed, saturating_add
from burstwatch.limits import Limits


def collect_times() -> Column:
    """Aggregate ``event_time`` into an ascending array, repeating each value ``copies`` times.

    Duplicates are kept as counts and expanded only after the shuffle.
    """
    time_counts = sort_array(collect_list(struct("event_time", "copies")))
    return flatten(
        transform(
            time_counts,
            lambda x: array_repeat(x["event_time"], x["copies"].cast("int")),
        )
    )


def filter_retained_times(times: Column, limits: Limits) -> Column:
    """Return the times within ``retention_ms`` of the latest one, in ascending order."""
    retention_cutoff = let(
        array_max(times), lambda latest: saturating_add(latest, -limits.retention_ms)
    )
    return sort_array(
        let(retention_cutoff, lambda cutoff: F.filter(times, lambda t: t >= cutoff))
    )


def max_over_sliding_windows(
    sorted_times: Column, window_size: int, metric: Callable[[Column, Column], Column]
) -> Column:
    """Return the maximum non-null ``metric(first, last)`` over windows of ``window_size`` times.

    ``last`` is null for windows that extend past the end of the array.
    """
    window_ends = F.slice(sorted_times, window_size, size(sorted_times))
    return array_max(zip_with(sorted_times, window_ends, metric))


def detection_time(retained_times: Column, limits: Limits) -> Column:
    """Return the end of the latest burst in ``retained_times``, or null if no ban is active."""

    def burst_end(first: Column, last: Column) -> Column:
        return when(saturating_elapsed(first, last) <= limits.width_ms, last)

    return let(
        max_over_sliding_windows(retained_times, limits.min_events, burst_end),
        lambda end: when(
            saturating_elapsed(end, array_max(retained_times)) < limits.ban_ms, end
        ),
    )
