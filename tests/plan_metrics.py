"""Helpers for reading metrics from Spark's executed physical plan."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def max_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the most rows written by any shuffle, including in cached plans."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    shuffles = (node for node in nodes if node.nodeName() == "Exchange")
    return max(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def count_table_scans(df: DataFrame, table: str) -> int:
    """Execute ``df`` and count its Parquet scans of ``table``. Reused exchanges add no scans."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    scans = (node for node in nodes if node.nodeName().startswith("Scan parquet"))
    return sum(
        table in scan.relation().location().rootPaths().toString() for scan in scans
    )


def _walk_plan(plan) -> Iterator:
    yield plan
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        children = [plan.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [plan.plan()]
    elif name == "InMemoryTableScan":
        children = [plan.relation().cachedPlan()]
    else:
        node_seqs = plan.children(), plan.subqueries()
        children = [
            nodes.apply(index) for nodes in node_seqs for index in range(nodes.size())
        ]
    for child in children:
        yield from _walk_plan(child)
