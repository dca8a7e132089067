"""Input table definitions.

A table is read from the Parquet file or folder ``<data_dir>/<name>.parquet``, falling back to the
versioned table ``<data_dir>/<name>``. This lets one job's output folder be the next job's input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from burstwatch.sources.feeds import Feed, empty_dataframe
from burstwatch.sources.folders import Folder
from burstwatch.sources.versioned import VersionedTable

_BYTES_PER_CORE_AND_TRIGGER = 512 * 2**20
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20
# Up to this size, processing in a single task is faster than shuffling.
_NEGLIGIBLE_BYTES = 2**19


@dataclass(frozen=True)
class Table:
    """An input table with its declared schema.

    Attributes:
        keys: Primary key columns, if any.
        optional: Whether a missing table is read as empty, e.g. state before the first run.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    optional: bool = False

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        parquet_source = self._files(spark, data_dir)
        if parquet_source.exists():
            return spark.read.schema(self.schema).parquet(parquet_source.path)
        seed = empty_dataframe(spark, self.schema) if self.optional else None
        versioned_table = VersionedTable(
            spark, f"{data_dir}/{self.name}", self.keys, seed
        )
        if not self.optional and not versioned_table.commits():
            raise FileNotFoundError(f"there is no table {self.name} in {data_dir}")
        return versioned_table.read().select(*self.columns)

    def copy_in(
        self, spark: SparkSession, data_dir: str, output: str
    ) -> VersionedTable:
        """Return a versioned table under ``output``, seeded with the input table."""
        return VersionedTable(
            spark, f"{output}/{self.name}", self.keys, self.read(spark, data_dir)
        )

    def feed(self, spark: SparkSession, data_dir: str) -> Feed:
        """Return the table as a feed, for incremental jobs that process each file once."""
        return Feed.parquet(spark, self._files(spark, data_dir).path, self.schema)

    def read_stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the table's files in place, for jobs that don't depend on batch boundaries."""
        max_bytes = _BYTES_PER_CORE_AND_TRIGGER * spark.sparkContext.defaultParallelism
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", max_bytes
        )
        # The file stream source only accepts a single file if its path is a glob.
        return reader.parquet(f"{data_dir}/{{{self.name}}}.parquet")

    def read_on_all_cores(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table for expensive per-row work, repartitioning only if it has few splits."""
        return self._spread(self.read(spark, data_dir), data_dir)

    def read_stream_on_all_cores(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like ``read_stream``, but repartitioned as in ``read_on_all_cores``."""
        return self._spread(self.read_stream(spark, data_dir), data_dir)

    def _files(self, spark: SparkSession, data_dir: str) -> Folder:
        return Folder(spark, f"{data_dir}/{self.name}.parquet")

    def _spread(self, df: DataFrame, data_dir: str) -> DataFrame:
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        size_bytes = self._files(df.sparkSession, data_dir).size()
        has_few_splits = 2 * size_bytes < num_cores * _MIN_SPLIT_BYTES
        return (
            df.repartition(num_cores)
            if has_few_splits and size_bytes > _NEGLIGIBLE_BYTES
            else df
        )


def read_activity_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with any schema, treating timezone-naive timestamps as UTC."""
    path = f"{data_dir}/{name}.parquet"
    schema = StructType()
    for field in spark.read.parquet(path).schema:
        is_timestamp_ntz = isinstance(field.dataType, TimestampNTZType)
        schema.add(field.name, TimestampType() if is_timestamp_ntz else field.dataType)
    return spark.read.schema(schema).parquet(path)


TOPIC_MESSAGES = Table(
    "topic_messages",
    "partition_id bigint, msg_offset bigint, arrived_at timestamp, payload binary",
)
RECORDED_EVENTS = Table(
    "recorded_events",
    "id string, event_type string, ip string, event_time bigint, url string, arrived_at timestamp",
)
LABELLED_EVENTS = Table(
    "labelled_events",
    "id string, event_type string, ip string, event_time timestamp, url string, is_bot boolean",
    keys=("id",),
)
HOST_STATES = Table(
    "host_states", "ip string, state_json string", keys=("ip",), optional=True
)
BUCKET_STATES = Table(
    "bucket_states",
    "ip string, window_start bigint, click_count bigint, last_click bigint",
    keys=("ip", "window_start"),
    optional=True,
)
HOST_HISTORY = Table(
    "host_history",
    "event_date date, ip string, events bigint, bot_events bigint, "
    "first_seen timestamp, last_seen timestamp",
    keys=("event_date", "ip"),
    optional=True,
)
