"""Graph algorithms on edge tables with string or integer node IDs.

Each iteration range-partitions the edges into partitions of bounded size, which also splits
high-degree nodes across tasks. Each task processes its partition locally, and joins then merge the
partial results. Every iteration is written to a table, which truncates the lineage and survives
executor loss.

Tasks map node IDs to indices with Arrow, which compares every byte of a string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64
from pyspark.sql.types import StructType

from burstwatch.operators.hot_keys import skew_aware_join
from burstwatch.sources.folders import ScratchSpace

BYTES_PER_TASK = 128 * 2**20
_BYTES_PER_EDGE = 64


def connected_components(
    edges: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Return each node's ``component``, given undirected edges between ``node`` and ``other``.

    The component ID is an arbitrary member node. Nodes with only self-loops are omitted.

    Each iteration merges every node into the connected node with the lowest random rank found by
    any task. This removes a constant fraction of the nodes, so even long paths converge in a
    logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis").
    """
    with ScratchSpace() as scratch:

        def store_distinct_edges(pairs: DataFrame) -> tuple[DataFrame, int]:
            table = scratch.store(pairs.where(col("node") != col("other")).distinct())
            return table, _size_in_bytes(table)

        edges, size = store_distinct_edges(edges.select("node", "other"))
        if not size:
            return scratch.keep(edges).toDF("node", "component")
        for seed in count():
            num_partitions = 2 * size // bytes_per_task + 1
            representatives = local_components = scratch.store(
                _find_local_components(edges, num_partitions, seed)
            )
            stale_tables, size = {edges, local_components}, 0
            # A single partition contains all remaining edges, so its result needs no merging.
            if num_partitions > 1:
                min_rank_component = F.min(
                    struct(_hash_rank("component", seed), "component")
                )["component"]
                representatives = scratch.store(
                    local_components.groupBy("node").agg(
                        min_rank_component.alias("component")
                    )
                )
                merged = _relabel_nodes(
                    _relabel_nodes(local_components, "node", representatives),
                    "component",
                    representatives,
                )
                edges, size = store_distinct_edges(
                    merged.select("node", col("component").alias("other"))
                )
            if seed == 0:
                components = representatives
            else:
                stale_tables |= {components, representatives}
                components = scratch.store(
                    _relabel_nodes(components, "component", representatives)
                )
            if not size:
                return scratch.keep(components)
            scratch.release(*stale_tables)


def bipartite_core(
    edges: DataFrame,
    left: str,
    right: str,
    min_degree: int,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Return the k-core: the largest edge set in which every degree is at least ``min_degree``.

    Input edges must be distinct. Each task starts an iteration with the global degrees and
    decrements them as it drops edges. Edges dropped by other tasks can only lower the true degrees
    further, so no task ever drops an edge of the core.
    """
    prune = partial(
        _prune_low_degree_nodes, left=left, right=right, min_degree=min_degree
    )
    with ScratchSpace() as scratch:
        edges = scratch.store(edges.select(left, right))
        size, previous_size = _size_in_bytes(edges), None
        while size != previous_size:
            with_degrees = previous_edges = edges
            for side in (left, right):
                degrees = edges.groupBy(side).agg(F.count("*").alias(f"{side}_degree"))
                with_degrees = skew_aware_join(with_degrees, degrees, [side])
            partitioned = with_degrees.repartitionByRange(
                size // bytes_per_task + 1, right, left
            )
            edges = scratch.store(_map_partitions(partitioned, prune, edges.schema))
            scratch.release(previous_edges)
            size, previous_size = _size_in_bytes(edges), size
        return scratch.keep(edges)


def _find_local_components(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Return each ``node`` with its local ``component`` in every partition it appears in."""
    if num_partitions == 1:
        partitioned = edges.coalesce(1)
    else:
        symmetric_edges = edges.union(edges.select("other", "node"))
        partitioned = symmetric_edges.repartitionByRange(
            num_partitions, "node", "other"
        )
    ranks = {
        f"{endpoint}_rank": _hash_rank(endpoint, seed) for endpoint in edges.columns
    }
    return _map_partitions(
        partitioned.withColumns(ranks), _contract_to_stars, edges.schema
    ).toDF("node", "component")


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    """Link each node in a partition directly to the lowest-ranked node in its local component."""
    node_ids = pa.concat_arrays([*edges["node"].chunks, *edges["other"].chunks])
    ranks = np.concatenate([edges["node_rank"], edges["other_rank"]])
    nodes = node_ids.take(np.argsort(ranks)).unique()
    endpoints = pc.index_in(node_ids, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"node": nodes, "other": nodes.take(root)})


def _prune_low_degree_nodes(
    edges: pa.Table, left: str, right: str, min_degree: int
) -> pa.Table:
    """Iteratively prune nodes below ``min_degree``, reading only the frontier's edges each round."""
    left_indices, right_indices = (
        edges[side].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        for side in (left, right)
    )
    right_indices = right_indices + left_indices.max() + 1
    degree = np.zeros(right_indices.max() + 1, dtype=np.int64)
    degree[left_indices], degree[right_indices] = (
        edges[f"{left}_degree"],
        edges[f"{right}_degree"],
    )
    sources = np.concatenate([left_indices, right_indices])
    targets = np.concatenate([right_indices, left_indices])
    offsets = np.concatenate([[0], np.bincount(sources).cumsum()])
    neighbours = pa.LargeListArray.from_arrays(offsets, targets[np.argsort(sources)])
    frontier = np.flatnonzero(degree < min_degree)
    while len(frontier):
        affected, decrements = np.unique(
            neighbours.take(frontier).flatten(), return_counts=True
        )
        had_min_degree = degree[affected] >= min_degree
        degree[affected] -= decrements
        frontier = affected[had_min_degree & (degree[affected] < min_degree)]
    keep_mask = np.minimum(degree[left_indices], degree[right_indices]) >= min_degree
    return edges.select([left, right]).filter(keep_mask)


def _map_partitions(
    edges: DataFrame, transform: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            yield from transform(pa.Table.from_batches(partition_batches)).to_batches()

    return edges.mapInArrow(process_partition, schema)


def _size_in_bytes(edges: DataFrame) -> int:
    string_columns = (name for name, dtype in edges.dtypes if dtype == "string")
    row_size = sum(map(octet_length, string_columns), lit(_BYTES_PER_EDGE))
    return edges.agg(F.sum(row_size)).first()[0] or 0


def _hash_rank(node: str, seed: int) -> Column:
    return xxhash64(lit(seed), node)


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``representatives``, if any."""
    mapping = representatives.select(
        col("node").alias(column), col("component").alias("_leader")
    )
    relabelled = skew_aware_join(df, mapping, [column]).withColumn(
        column, coalesce("_leader", column)
    )
    return relabelled.drop("_leader")
