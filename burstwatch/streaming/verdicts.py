"""Streaming versions of the sliding and tumbling rules, with host state in Spark's state store.

Three optimizations handle high host cardinality and skew, where a few hosts send most events:

* Only IPs and timestamps pass through the stateful operator. Full events bypass it and are joined
  with their verdicts afterwards.
* Before any shuffle, each task prunes timestamps that can't affect a verdict. This reduces a hot
  host to one or two bursts per task and batch, and keeps its state equally small.
* Passing a state entry to Python costs far more time and memory than evaluating a rule for a host,
  so hosts are hashed into shards with one entry per shard. A trigger reads and writes only the
  shards of its active hosts, and never more entries than there are shards. ``num_shards`` has no
  effect on the verdicts, but must stay the same for the lifetime of a checkpoint.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrays_zip, col, crc32, inline, lit
from pyspark.sql.streaming.state import GroupStateTimeout

from burstwatch.functions.columns import coalesce_zero
from burstwatch.functions.times import watermark_time
from burstwatch.limits import Limits
from burstwatch.streaming import host_steps
from burstwatch.streaming.shards import MAX_SHARDS

_TIMES_SCHEMA = "ip string, event_time bigint"
_BATCHED_TIMES_SCHEMA = "ip string, batch_start bigint, event_time bigint"


def sliding_verdict_stream(
    batched_events: DataFrame, limits: Limits, num_shards: int = MAX_SHARDS
) -> DataFrame:
    """Emit one row per host and batch whose verdict is true or has just changed to false.

    A micro-batch may contain several ``batch_start`` values. They are processed in order, so a
    detector catching up after downtime produces the same labels as an uninterrupted run.
    """
    prune = partial(host_steps.thin_out, limits)
    event_times = (
        batched_events.select("ip", "batch_start", "event_time")
        .mapInArrow(prune, _BATCHED_TIMES_SCHEMA)
        # A host's batch may be spread over all partitions, so colocate its rows and prune again.
        .repartition("ip", "batch_start")
        .mapInArrow(prune, _BATCHED_TIMES_SCHEMA)
    )
    return _group_by_shard(event_times, num_shards).applyInPandasWithState(
        partial(host_steps.update_sliding, limits),
        host_steps.SLIDING_VERDICT_SCHEMA,
        host_steps.SLIDING_STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def tumbling_verdict_stream(
    events: DataFrame, limits: Limits, num_shards: int = MAX_SHARDS
) -> DataFrame:
    """Emit one row per host and micro-batch whose verdict is true.

    The null ``ip`` gets a row even if its verdict is false, so the micro-batch's ``watermark_ms``
    is available when there are no bots. A host's state is evicted once the watermark is more than
    ``idle_ms`` past its latest event time.
    """
    watermarked = (
        events.select("ip", "event_time")
        .where(col("event_time") > 0)
        .mapInArrow(partial(host_steps.thin_out_and_probe, limits), _TIMES_SCHEMA)
        .withColumn("event_ts", watermark_time("event_time"))
        .withWatermark("event_ts", f"{limits.lateness_ms} milliseconds")
    )
    # Timeouts need the watermark column but not its values, which overflow in pandas after 2262.
    null_ts = lit(None).cast("bigint")
    watermark_metadata = watermarked.schema["event_ts"].metadata
    event_times = watermarked.select(
        "ip", "event_time", null_ts.alias("event_ts", metadata=watermark_metadata)
    )
    return _group_by_shard(event_times, num_shards).applyInPandasWithState(
        partial(host_steps.update_tumbling, limits),
        host_steps.TUMBLING_VERDICT_SCHEMA,
        host_steps.TUMBLING_STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def read_tumbling_hosts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read each host's ``ip``, ``last_seen`` and ``is_bot`` from a tumbling detector checkpoint."""
    return (
        spark.read.format("statestore")
        .load(checkpoint)
        .select("value.groupState.*")
        .select(inline(arrays_zip("ip", "last_seen", "detection_time")))
        .select("ip", "last_seen", col("detection_time").isNotNull().alias("is_bot"))
    )


def _group_by_shard(event_times: DataFrame, num_shards: int) -> GroupedData:
    shard = coalesce_zero(crc32(col("ip").cast("binary"))) % num_shards
    return event_times.select(shard.alias("shard"), "*").groupBy("shard")
