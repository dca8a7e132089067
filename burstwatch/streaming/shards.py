"""Selection of the number of shards (state store entries) that a stream's hosts are hashed into.

Passing an entry to Python costs milliseconds, while each inactive host in it adds microseconds.
Many small shards therefore pay off only when a micro-batch leaves most of them untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from burstwatch.sources.folders import Folder
from burstwatch.sources.replay import Replay

# Checkpoints without a shard count file use this value, so it is part of the checkpoint format.
MAX_SHARDS = 2**15
_MIN_SHARDS = 2**10
_ROWS_PER_SHARD = 2**16
_SHARD_COUNT_FILE = "_shards"


def choose_shard_count(total_rows: int, rows_per_batch: int) -> int:
    """Return ``MAX_SHARDS`` for small batches, otherwise just enough to keep state entries small."""
    if rows_per_batch < MAX_SHARDS:
        return MAX_SHARDS
    return min(
        max(2 ** (total_rows // _ROWS_PER_SHARD).bit_length(), _MIN_SHARDS), MAX_SHARDS
    )


def get_or_init_shard_count(
    spark: SparkSession, checkpoint: str, replay: Replay
) -> int:
    """Return the checkpoint's shard count, sizing it from the replay if the checkpoint is new.

    State is keyed by shard, so the count is stored in the checkpoint and reused by every later run.
    """
    checkpoint_dir = Folder(spark, checkpoint)
    count_file = checkpoint_dir / _SHARD_COUNT_FILE
    if not count_file.exists():
        if checkpoint_dir.names():
            return MAX_SHARDS
        temp_file = checkpoint_dir / f"{_SHARD_COUNT_FILE}-{uuid.uuid4().hex}"
        temp_file.write_text(
            str(choose_shard_count(replay.new_rows, replay.rows_per_delivery))
        )
        temp_file.publish_as(count_file)
    return int(count_file.read_text())
