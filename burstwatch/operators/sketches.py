"""Approximate aggregations using bounded-size sketches, built per task and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from burstwatch.functions.addresses import extract_site
from burstwatch.functions.times import arrival_window, delay_ms, utc_date
from burstwatch.operators.bursts import drop_null_event_times

# 2**14 registers: about 8 KB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_DELAY_PERCENTILES = (50, 95, 99)
# Per-task sketches are merged in this many groups first, so that no single task merges them all.
_SKETCH_MERGE_GROUPS = 1_024


def build_daily_reach_sketches(results: DataFrame) -> DataFrame:
    """Count unflagged ``events`` per site and date, with a HyperLogLog ``sketch`` of the hosts."""
    return (
        results.where(~col("is_bot") & col("ip").isNotNull())
        .groupBy(
            extract_site("url").alias("site"),
            utc_date("event_time").alias("event_date"),
        )
        .agg(
            count("*").alias("events"),
            # Hash first, because the sketch would ignore a host that is an empty string.
            hll_sketch_agg(xxhash64("ip"), _HLL_PRECISION).alias("sketch"),
        )
        .where(col("site").isNotNull())
    )


def estimate_site_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each site's distinct hosts per date and overall, using only the daily sketches."""
    return (
        daily_sketches.groupingSets(
            [["site", "event_date"], ["site"]], "site", "event_date"
        )
        .agg(
            when(grouping("event_date") == 1, "all").otherwise("day").alias("grain"),
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_hosts"),
        )
        .select("grain", "site", "event_date", "events", "approx_hosts")
    )


def find_heavy_hitters(events: DataFrame, min_share: float) -> DataFrame:
    """Return every host with at least ``min_share`` of the rows, and none with under half of that.

    The frequent-items sketch has an error of at most 3.5 / ``num_counters`` of all rows, in any row
    order. That is less than a quarter of ``min_share``, so a threshold at three quarters of it
    separates the two groups.
    """
    num_counters = lit(round(20 / min_share))
    num_candidates = lit(round(2 / min_share))
    sketch = call_function("approx_top_k_accumulate", "ip", num_counters)
    merged_sketch = call_function("approx_top_k_combine", "sketch", num_counters)
    top_k = call_function("approx_top_k_estimate", merged_sketch, num_candidates)
    return (
        events.where(col("ip").isNotNull())
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # A constant key makes empty input yield no rows; Spark can't merge an empty sketch.
        .groupBy(lit("all"))
        .agg(top_k.alias("top"), F.sum("rows").alias("rows"))
        .select(inline("top").alias("ip", "approx_events"), "rows")
        .where(col("approx_events") >= 0.75 * min_share * col("rows"))
        .drop("rows")
    )


def estimate_delay_percentiles(events: DataFrame, window_ms: int) -> DataFrame:
    """Compute the event count, maximum delay and approximate delay percentiles per arrival window.

    Events with a null ``event_time`` are excluded.
    """
    quantiles = [percentile / 100 for percentile in _DELAY_PERCENTILES]
    window_stats = (
        drop_null_event_times(events)
        .select(
            arrival_window(window_ms).alias("window_start"), delay_ms().alias("delay")
        )
        .groupBy("window_start")
        .agg(
            count("*").alias("events"),
            F.max("delay").alias("max_ms"),
            percentile_approx("delay", quantiles, _PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    return window_stats.withColumns(
        {
            f"p{percentile}_ms": col("estimates")[i]
            for i, percentile in enumerate(_DELAY_PERCENTILES)
        }
    ).drop("estimates")
