"""Filter events to a retention window relative to each host's latest event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, try_subtract

from burstwatch.functions.times import saturating_elapsed, bin_index
from burstwatch.limits import Limits
from burstwatch.operators.bursts import count_by_timestamp, drop_null_event_times
from burstwatch.operators.hot_keys import null_safe_join, skew_aware_join
from burstwatch.sources.folders import materialize


def last_seen_by_host(events: DataFrame) -> DataFrame:
    """Return each host's latest event time as ``last_seen``."""
    return (
        drop_null_event_times(events)
        .groupBy("ip")
        .agg(F.max("event_time").alias("last_seen"))
    )


def retain_recent(events: DataFrame, limits: Limits) -> DataFrame:
    """Keep events within ``retention_ms`` of their host's latest event, adding their ``age_ms``."""
    with_last_seen = skew_aware_join(
        drop_null_event_times(events),
        materialize(last_seen_by_host(events)),
        ["ip"],
        "inner",
    )
    return _filter_within_retention(with_last_seen, limits)


def recent_ticks(events: DataFrame, limits: Limits) -> DataFrame:
    """Count retained events per host and timestamp: at most ``retention_ms + 1`` rows per host.

    The counts are joined to ``last_seen`` on host and time bin, which bounds the rows per join key.
    """
    last_seen_bin = bin_index("last_seen", limits.retention_ms)
    candidate_bins = explode(array(last_seen_bin, try_subtract(last_seen_bin, lit(1))))
    last_seen_lookup = last_seen_by_host(events).withColumn("cell", candidate_bins)
    binned_counts = count_by_timestamp(events).withColumn(
        "cell", bin_index("event_time", limits.retention_ms)
    )
    with_last_seen = null_safe_join(
        binned_counts, last_seen_lookup, ["ip", "cell"], "inner"
    ).drop("cell")
    return _filter_within_retention(with_last_seen, limits)


def _filter_within_retention(with_last_seen: DataFrame, limits: Limits) -> DataFrame:
    with_age = with_last_seen.withColumn(
        "age_ms", saturating_elapsed("event_time", "last_seen")
    )
    return with_age.where(col("age_ms") <= limits.retention_ms).drop("last_seen")
