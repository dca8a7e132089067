"""Sum fixed-shape count arrays across all partitions of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from burstwatch.llm.arrays import Batches

_SLICES_SCHEMA = "slice long, counts binary"
_SLICE_LENGTH = 2**14
_FAN_IN = 1024


def tree_aggregate_counts(
    df: DataFrame,
    update_counts: Callable[[np.ndarray, Batches], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Compute a count array for each partition and return the element-wise sum.

    ``update_counts(counts, batches)`` updates each partition's zero-initialized array in place. The
    arrays are summed slice by slice in a two-level tree aggregation, so no task has to collect
    every partition's array and the driver receives one array regardless of the partition count.
    """

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        update_counts(counts, batches)
        starts = range(0, counts.size, _SLICE_LENGTH)
        slices = {
            start: counts.ravel()[start : start + _SLICE_LENGTH] for start in starts
        }
        yield from _pack(
            {start: values for start, values in slices.items() if values.any()}
        ).to_batches()

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        return _pack(
            {
                partial_counts["slice"][0].as_py(): sum(
                    map(_unpack, partial_counts["counts"])
                )
            }
        )

    slice_totals = (
        df.mapInArrow(count_partition, _SLICES_SCHEMA)
        .withColumn("branch", floor(spark_partition_id() / _FAN_IN))
        .groupBy("slice", "branch")
        .applyInArrow(merge_counts, _SLICES_SCHEMA)
        .groupBy("slice")
        .applyInArrow(merge_counts, _SLICES_SCHEMA)
        .toArrow()
    )
    total = np.zeros(shape)
    for start, counts in zip(slice_totals["slice"].to_pylist(), slice_totals["counts"]):
        total.ravel()[start : start + _SLICE_LENGTH] = _unpack(counts)
    return total


def _pack(slices: dict[int, np.ndarray]) -> pa.Table:
    counts = [
        zstandard.compress(values.tobytes(), level=1) for values in slices.values()
    ]
    schema = pa.schema({"slice": pa.int64(), "counts": pa.binary()})
    return pa.table([list(slices), counts], schema=schema)


def _unpack(counts: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(counts.as_py()))
