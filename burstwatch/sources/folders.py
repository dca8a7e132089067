"""File system helpers for any path Spark can access, and shared scratch storage."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Folder:
    """A thin wrapper around the Hadoop FileSystem API for a single path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isFile()

    def uri(self) -> str:
        """Return the fully qualified URI, as required by libraries other than Spark."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def is_local(self) -> bool:
        return self._resolve()[0].getScheme() == "file"

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength() if self.exists() else 0

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark treats as hidden."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if the path already exists."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(text.encode())

    def publish_as(self, target: Folder) -> None:
        """Atomically rename the folder to ``target``, which must not exist."""
        file_system, path = self._resolve()
        if target.exists() or not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by this run."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder on application exit. Use only on folders created by this run."""
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, which the cluster names in spark.checkpoint.dir.

    On a single machine without that setting, it is a temporary one that ends with the application.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_folder = Folder(spark, tempfile.mkdtemp(prefix="burstwatch-"))
    temp_folder.remove_at_exit()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new path for the job's output tables."""
    folder = output or new_folder_path(spark, "output")
    _log.info("writing to %s", folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a scratch table that is deleted on application exit.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so joins broadcast the result only if it is under the session's
    threshold.
    """
    return ScratchSpace().store(df)


class ScratchSpace:
    """Context manager that deletes a computation's intermediate tables on exit.

    Use ``materialize`` or ``keep`` for results that must outlive the ``with`` block.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, Folder] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame to a new table under the shared root and read it back."""
        spark = df.sparkSession
        folder = Folder(spark, new_folder_path(spark, "scratch"))
        folder.create()
        folder.remove_at_exit()
        # Upstream shuffle files are no longer needed once the table is written.
        with _override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true"):
            df.write.mode("append").parquet(folder.path)
        table = spark.read.schema(df.schema).parquet(folder.path)
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete stored tables that are no longer needed."""
        for table in tables:
            self._folders.pop(table).remove()

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a stored table until the application exits."""
        del self._folders[table]
        return table


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
