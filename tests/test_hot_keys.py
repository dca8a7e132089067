"""Test that the skew-handling operators give exact results and that their plans split hot keys."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import median_low

import pytest
from pyspark.sql.functions import col, lit, pmod, sha2, size, spark_partition_id, when

from burstwatch import Limits, SlidingRule
from burstwatch.operators import batches, bursts, hot_keys
from burstwatch.operators.labels import label_causal
from burstwatch.plans import investigation, labelling
from burstwatch.sources.folders import ScratchSpace
from burstwatch.sources.tables import RECORDED_EVENTS
from tests.builders import T0, to_multiset
from tests.plan_metrics import count_table_scans


def use_many_small_tasks(spark, num_partitions: int = 7) -> None:
    spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def keyed_values(spark):
    use_many_small_tasks(spark)
    rng = random.Random(0)
    pairs = [
        (rng.choice([None, None, "", "a"]), rng.randrange(-300, 300))
        for _ in range(500)
    ]
    pairs += [("single", 5), ("two", 1), ("two", 99), *[("copies", 3)] * 300]
    values_by_key = defaultdict(list)
    for key, value in sorted(pairs, key=lambda pair: pair[1]):
        values_by_key[key].append(value)
    return spark.createDataFrame(pairs, "key string, value bigint"), values_by_key


def test_count_gaps_across_blocks(spark):
    df, values_by_key = keyed_values(spark)
    expected = Counter(
        (key, current - previous)
        for key, sorted_values in values_by_key.items()
        for previous, current in pairwise(sorted(set(sorted_values)))
    )
    gaps = hot_keys.count_gaps(df.distinct(), ["key"], "value", block=8).collect()
    assert (
        Counter((key, gap) for key, gap, weight in gaps for _ in range(weight))
        == expected
    )


def test_preceding_max_across_blocks(spark):
    df, values_by_key = keyed_values(spark)
    expected = Counter(
        (
            key,
            value,
            max((other % 97 for other in sorted_values if other < value), default=None),
        )
        for key, sorted_values in values_by_key.items()
        for value in set(sorted_values)
    )
    scored_df = df.distinct().withColumn("score", pmod("value", lit(97)))
    preceding_max_df = hot_keys.with_preceding_max(
        scored_df, ["key"], "value", ["score"], block=8
    )
    assert to_multiset(preceding_max_df, "key", "value", "earlier_score") == expected


def test_median_across_blocks(spark):
    df, values_by_key = keyed_values(spark)
    expected = Counter(
        (key, median_low(sorted_values)) for key, sorted_values in values_by_key.items()
    )
    assert to_multiset(hot_keys.median(df, ["key"], "value", block=8)) == expected


def test_row_numbers_across_partitions(spark):
    df, values_by_key = keyed_values(spark)
    expected = Counter(
        (key, value, row_number)
        for key, sorted_values in values_by_key.items()
        for row_number, value in enumerate(sorted_values, 1)
    )
    assert (
        to_multiset(hot_keys.with_row_number(df, ["key"], ["value"], "number"))
        == expected
    )


def test_splitting_burst_across_tasks_preserves_row_numbers(spark, awkward_dir):
    use_many_small_tasks(spark)
    events_df = RECORDED_EVENTS.read(spark, awkward_dir)
    split_df = bursts.latest_burst_events(events_df, Limits(), rows_per_task=1)
    assert to_multiset(split_df) == to_multiset(
        bursts.latest_burst_events(events_df, Limits())
    )


def test_events_are_not_shuffled_when_bans_can_be_broadcast(spark, sample_dir):
    labelled_df = label_causal(
        RECORDED_EVENTS.read(spark, sample_dir), {"is_bot": SlidingRule()}
    )
    plan = final_plan(labelled_df)
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def flood(spark):
    """Return skewed events spanning two milliseconds, a third of which have a null IP."""
    return spark.range(30_000, numPartitions=6).select(
        when(col("id") % 3 > 0, col("id").cast("string")).alias("ip"),
        (col("id") % 2 + T0).alias("event_time"),
        sha2(col("id").cast("string"), 512).alias("url"),
    )


def test_hot_key_is_salted_when_bans_cannot_be_broadcast(spark):
    use_many_small_tasks(spark, 20)
    labelled_df = label_causal(flood(spark), {"is_bot": SlidingRule()})
    assert to_multiset(labelled_df, "is_bot") == {(True,): 10_000, (False,): 20_000}
    partition_counts = to_multiset(
        labelled_df.select(spark_partition_id().alias("task"), "is_bot")
    )
    assert max(partition_counts.values()) <= 5_000


def test_null_safe_join_supports_aqe_skew_optimization(spark):
    use_many_small_tasks(spark, 20)
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    events_df = flood(spark)
    joined_df = hot_keys.null_safe_join(
        events_df, events_df.groupBy("ip").count(), ["ip"]
    )
    assert "SortMergeJoin(skew=true)" in final_plan(joined_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    df, _ = keyed_values(spark)
    lookup_df = spark.createDataFrame(
        [(None, 1), (None, 2), ("two", 3)], "key string, fact int"
    )
    expected = to_multiset(hot_keys.null_safe_join(df, lookup_df, ["key"], how))
    assert (
        to_multiset(hot_keys.skew_aware_join(df, lookup_df, ["key"], how)) == expected
    )


def test_find_bursts_prunes_columns_and_uses_partial_aggregation(spark, sample_dir):
    plan = final_plan(
        bursts.find_bursts(RECORDED_EVENTS.read(spark, sample_dir), Limits())
    )
    assert "ReadSchema: struct<ip:string,event_time:bigint>" in plan
    assert "PushedFilters: [IsNotNull(event_time)]" in plan
    assert "partial_count" in plan


def test_batched_verdicts_limit_rows_per_host_before_shuffle(spark, sample_dir):
    batched_df = batches.with_batch(RECORDED_EVENTS.read(spark, sample_dir), Limits())
    assert "row_number(), 20, Partial" in final_plan(
        batches.sliding_verdicts(batched_df, Limits())
    )


def test_arrivals_array_is_bounded_when_event_time_is_constant(spark):
    constant_time_df = spark.range(100_000).select(
        lit("stuck").alias("ip"),
        col("id").alias("batch_start"),
        lit(T0).alias("event_time"),
    )
    arrivals_df = batches.group_arrivals_by_bucket_pair(constant_time_df, Limits())
    assert to_multiset(arrivals_df.select(size("arrivals").alias("batches"))) == {
        (20,): 2
    }
    assert to_multiset(batches.label_sliding(constant_time_df, Limits()), "is_bot") == {
        (False,): 19,
        (True,): 99_981,
    }


def test_hot_key_is_salted_when_host_is_not_banned(spark):
    use_many_small_tasks(spark, 20)
    future_event_df = spark.sql(f"SELECT string(NULL), {T0 + 10**6}, ''")
    batched_df = flood(spark).union(future_event_df).withColumn("batch_start", lit(T0))
    labelled_df = batches.label_sliding(batched_df, Limits())
    partition_counts = to_multiset(
        labelled_df.select(spark_partition_id().alias("task"), "is_bot")
    )
    assert {is_bot for _, is_bot in partition_counts} == {False} and max(
        partition_counts.values()
    ) <= 5_000


@pytest.mark.parametrize(
    "job",
    [
        labelling.label_sliding_causal,
        labelling.label_tumbling_causal,
        labelling.label_sliding_batched,
        labelling.label_tumbling_batched,
        labelling.label_events_snapshot,
        labelling.ban_intervals,
        investigation.respelled_host_bursts,
    ],
)
def test_source_table_is_scanned_at_most_three_times(
    spark, awkward_dir, monkeypatch, job
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scan_counts = []
    original_store = ScratchSpace.store

    def count_scans_and_store(scratch, df):
        scan_counts.append(count_table_scans(df, "recorded_events"))
        return original_store(scratch, df)

    monkeypatch.setattr(ScratchSpace, "store", count_scans_and_store)
    scan_counts.append(count_table_scans(job(spark, awkward_dir), "recorded_events"))
    assert 2 <= sum(scan_counts) <= 3
