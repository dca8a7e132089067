"""Kafka streaming source. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

DEFAULT_TOPIC = "ad_events"


def subscribe(
    spark: SparkSession,
    brokers: str,
    topic: str = DEFAULT_TOPIC,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream one or more comma-separated topics in the ``topic_messages`` schema, plus ``topic``.

    The first run starts from the latest offsets; later runs resume from the checkpoint. Offsets are
    never committed to the broker. ``options`` are passed to the connector and override the defaults.
    """
    kafka_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "latest",
        **(options or {}),
    }
    records = spark.readStream.format("kafka").options(**kafka_options).load()
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").alias("payload"),
    )
