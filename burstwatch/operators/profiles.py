"""Per-host activity profiles and behaviour features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, log

from burstwatch.functions.times import bin_index
from burstwatch.limits import Limits
from burstwatch.operators.bursts import (
    count_by_timestamp,
    host_peaks,
    drop_null_event_times,
)
from burstwatch.operators.hot_keys import count_gaps, low_cardinality_median

BEHAVIOUR_FEATURES = ("log_events", "log_peak", "click_share")


def activity_profiles(events: DataFrame, limits: Limits) -> DataFrame:
    """Compute each host's event and URL counts, first and last seen times, peak and median gap."""
    timestamp_counts = count_by_timestamp(events)
    totals = (
        drop_null_event_times(events)
        .groupBy("ip")
        .agg(
            count("*").alias("events"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count_distinct("url").alias("urls"),
        )
    )
    peaks = host_peaks(timestamp_counts, limits.width_ms, ["copies"]).select(
        "ip", col("copies_peak").alias("peak_events")
    )
    metrics = totals.unionByName(peaks, allowMissingColumns=True).unionByName(
        _median_gaps(timestamp_counts), allowMissingColumns=True
    )
    return metrics.groupBy("ip").agg(
        *(F.max(name).alias(name) for name in metrics.columns[1:])
    )


def compute_behaviour_features(
    events: DataFrame, keys: Sequence[str], limits: Limits
) -> DataFrame:
    """Compute ``events``, ``peak`` (max events per time bin) and ``BEHAVIOUR_FEATURES`` per key."""
    return (
        drop_null_event_times(events)
        .groupBy(*keys, bin_index("event_time", limits.width_ms))
        .agg(
            count("*").alias("sent"),
            count_if(col("event_type") == "click").alias("clicks"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("sent").alias("events"),
            F.max("sent").alias("peak"),
            log(F.sum("sent")).alias("log_events"),
            log(F.max("sent")).alias("log_peak"),
            (F.sum("clicks") / F.sum("sent")).alias("click_share"),
        )
    )


def _median_gaps(timestamp_counts: DataFrame) -> DataFrame:
    """Compute the median gap between consecutive events per host.

    Gaps sum to the host's time span, so a year of data has at most 251,000 distinct gap values.
    """
    zero_gaps = timestamp_counts.where(col("copies") > 1).select(
        "ip", lit(0).alias("gap"), (col("copies") - 1).alias("weight")
    )
    gaps = count_gaps(timestamp_counts, ["ip"], "event_time").unionByName(zero_gaps)
    return low_cardinality_median(gaps, ["ip"], "gap").select(
        "ip", col("gap").alias("median_gap_ms")
    )
