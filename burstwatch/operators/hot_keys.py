"""Exact per-key operations that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from burstwatch.functions.times import saturating_elapsed, bin_index
from burstwatch.sources.folders import materialize

# Each key's values are partitioned into blocks of this many distinct integers.
BLOCK_SIZE = 2**16
# Salted splits are smaller than a task's share of the rows, because several can hash to one task.
_SPLITS_PER_TASK = 4
# A key with fewer rows than this is never worth salting.
HOT_KEY_ROW_THRESHOLD = 10_000


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key. Null join keys match each other.

    Skew is left to adaptive query execution (AQE). It can split hot keys because a null-safe join
    reshuffles both sides instead of reusing the lookup table's partitioning.
    """
    aliases = {key: f"_fact_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, a measured size if ``df`` is materialized or cached."""
    return int(
        str(df.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_count: str | None = None,
) -> DataFrame:
    """Run a ``null_safe_join`` that tolerates arbitrary key skew in ``df``.

    A lookup table within the session's broadcast threshold is broadcast, so ``df`` isn't shuffled.
    Pass it materialized or cached, so that its size is known.

    Above the threshold, each key with over a quarter of a task's share of the rows is salted, and
    its lookup rows are replicated for every salt. There are at most four such keys per task, so
    the list of hot keys is always small enough to broadcast.

    Args:
        row_count: A column of ``lookup``, with one value per key, holding that key's row count in
            ``df``. It saves a counting pass over ``df`` and is dropped from the result.
    """
    spark = df.sparkSession
    if row_count:
        key_counts = lookup.select(*keys, col(row_count).alias("_rows"))
        lookup = lookup.drop(row_count)
    if estimate_size_bytes(lookup) <= spark._jconf.autoBroadcastJoinThreshold():
        return null_safe_join(df, broadcast(lookup), keys, how)

    if not row_count:
        key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    num_splits = _SPLITS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_split = key_counts.agg(F.sum("_rows") / num_splits).scalar()
    salt_counts = key_counts.select(
        *keys, ceil(col("_rows") / rows_per_split).alias("_salts")
    )
    hot_keys = broadcast(salt_counts.where(col("_salts") > 1))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(join_side: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(join_side, hot_keys, keys)
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    # Use a deterministic salt so that it stays the same when a lost partition is recomputed.
    bigint_cols = (name for name, dtype in df.dtypes if dtype == "bigint")
    salted_df = add_salt(
        df, pmod(F.hash(spark_partition_id(), *bigint_cols), num_salts)
    )
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted_df, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``place``.

    For ``n`` up to 1,000, Spark also applies the limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def count_gaps(
    df: DataFrame, keys: Sequence[str], position_col: str, block: int = BLOCK_SIZE
) -> DataFrame:
    """Count the gaps between consecutive positions, which must be unique within each key.

    Returns the keys, ``gap`` and its frequency in ``weight``; a gap value may appear in several
    rows. Gaps are computed block by block, so only the counts and each block's two boundary rows
    are shuffled to a single task per key.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(position_col)
    gap, boundary = col("gap"), col("_block_end")
    is_boundary = gap.isNull() | col("_next").isNull()
    previous_boundary = lag(boundary).over(Window.partitionBy(*keys).orderBy(boundary))
    return (
        df.withColumn("_block", bin_index(position_col, block))
        .withColumns(
            {
                "gap": col(position_col) - lag(position_col).over(block_window),
                "_next": lead(position_col).over(block_window),
            }
        )
        .groupBy(*keys, gap, when(is_boundary, col(position_col)).alias("_block_end"))
        .agg(count("*").alias("weight"))
        .withColumn("_previous_end", previous_boundary)
        .select(
            *keys,
            coalesce(gap, saturating_elapsed("_previous_end", boundary)).alias("gap"),
            "weight",
        )
        .where(gap.isNotNull())
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    columns: Sequence[str],
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``earlier_<column>``, each column's maximum over the key's preceding rows.

    Positions must be unique within each key. A running maximum within each block is combined with
    a running maximum over the preceding blocks.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rowsBetween(*preceding_frame)
    )
    binned = df.withColumn("_block", bin_index(position_col, block))
    preceding_block_maxima = (
        binned.groupBy(*keys, "_block")
        .agg(*(F.max(name).alias(name) for name in columns))
        .withColumns(
            {f"earlier_{name}": F.max(name).over(preceding_blocks) for name in columns}
        )
        .drop(*columns)
    )
    maxima = {
        f"earlier_{name}": greatest(f"earlier_{name}", F.max(name).over(preceding_rows))
        for name in columns
    }
    return (
        null_safe_join(binned, preceding_block_maxima, [*keys, "_block"])
        .withColumns(maxima)
        .drop("_block")
    )


def low_cardinality_median(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the lower median per key, weighted by ``weight``, for keys with few distinct values.

    Returns the keys, the value and ``rank``, the median's position among that value's occurrences.
    """
    counts = df.groupBy(*keys, value_col).agg(F.sum("weight").alias("weight"))
    total_weight = F.sum("weight").over(Window.partitionBy(*keys))
    ranked = counts.withColumn("rank", total_weight + 1).withColumn(
        "rank", bin_index("rank", 2)
    )
    return _value_at_rank(ranked, keys, value_col)


def median(
    df: DataFrame, keys: Sequence[str], value_col: str, block: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the lower median per key for an integer column of any cardinality.

    A first pass over counts per block finds the block that contains the median, and a second pass
    sorts only that block's distinct values.
    """
    binned = df.withColumns({"_block": bin_index(value_col, block), "weight": lit(1)})
    median_blocks = low_cardinality_median(binned, keys, "_block")
    counts = binned.groupBy(*keys, "_block", value_col).agg(
        F.sum("weight").alias("weight")
    )
    candidates = null_safe_join(counts, median_blocks, [*keys, "_block"], "inner")
    return _value_at_rank(candidates, keys, value_col).drop("rank")


def _value_at_rank(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    preceding_weight = F.sum("weight").over(
        Window.partitionBy(*keys).orderBy(value_col)
    ) - col("weight")
    return (
        counts.withColumn("rank", col("rank") - preceding_weight)
        .where(col("rank").between(1, col("weight")))
        .select(*keys, value_col, "rank")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, without moving a hot key into a single partition.

    A range sort splits a large key across partitions. Each partition is numbered independently and
    then offset by the key's row count in the preceding partitions. The source partition ID breaks
    ties, so that rows with equal sort keys are distributed too.
    """
    sort_key = [*keys, *order_by, "_source"]
    sorted_df = materialize(
        df.withColumn("_source", spark_partition_id())
        .orderBy(*sort_key)
        .withColumns(
            {"_piece": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_piece"))
    offsets = (
        sorted_df.groupBy(*keys, "_piece")
        .agg(count("*").alias("_size"), F.max("_row").alias("_last_row"))
        .select(*keys, "_piece", (cumulative_count - col("_last_row")).alias("_offset"))
    )
    with_offsets = null_safe_join(sorted_df, offsets, [*keys, "_piece"], "inner")
    return with_offsets.select(
        *df.columns, (col("_row") + col("_offset")).alias(output_col)
    )
