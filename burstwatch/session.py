"""Spark session configuration for running the library from the command line or a script."""

from __future__ import annotations

from pyspark.sql import SparkSession


def session_builder(app_name: str = "burstwatch") -> SparkSession.Builder:
    """Return a builder that leaves master, resource and shared folder settings to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        # Some joins rely on adaptive query execution to split partitions skewed by hot keys.
        .config("spark.sql.adaptive.enabled", "true").config(
            "spark.sql.adaptive.skewJoin.enabled", "true"
        )
        # Above 2,000 partitions, Spark would otherwise average shuffle block sizes, hiding skew.
        .config("spark.shuffle.accurateBlockSkewedFactor", "5")
        # A detector's micro-batch can use more generated classes than Spark caches by default.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Recording the Python call site of every column would slow down each micro-batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
