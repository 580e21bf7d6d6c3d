"""Shared storage for intermediate tables and small state files, on any Hadoop file system."""

import functools
import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count, permutations
from typing import Any, Self

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from bellfield.errors import InvalidSettingsError
from bellfield.functions.columns import quoted
from bellfield.settings import overriding

# A task that writes to fewer partitions than this keeps a file open for each, which avoids sorting its rows.
MAX_OPEN_FILES = 8


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="bellfield-")


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise InvalidSettingsError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_root()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{shared_root(spark)}/bellfield/{purpose}-{uuid.uuid4().hex}"


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _overwrite_partitioned(rows: DataFrame, path: str, column: str) -> DataFrame:
    with overriding(
        rows.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)},
    ):
        rows.write.parquet(path, mode="overwrite", partitionBy=column)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*map(quoted, rows.columns))
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows in shared storage so that an executor failure cannot lose or change them."""
    return overwrite_table(rows, new_folder(rows.sparkSession, purpose))


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory path in shared storage and delete the directory on exit."""
    temp_dir = StoragePath(spark, new_folder(spark, purpose))
    try:
        yield temp_dir.path
    finally:
        temp_dir._files.delete(temp_dir._hadoop_path, True)


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str, partition_by: str | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames as temporary tables, which are deleted on exit.

    ``partition_by`` names a low-cardinality partition column, so that reads can use partition pruning.
    """
    write_table = (
        functools.partial(_overwrite_partitioned, column=partition_by)
        if partition_by
        else overwrite_table
    )
    with scratch_folder(spark, purpose) as temp_dir:
        table_ids = count()
        yield lambda rows: write_table(rows, f"{temp_dir}/{next(table_ids)}")


@contextmanager
def persisted(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions in a ``with`` block and unpersist it on exit."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


def quarantine(
    checked_df: DataFrame, path: str, status_column: str = "status"
) -> DataFrame:
    """Overwrite ``path`` with the rows whose ``status_column`` is not 'ok', and return the valid rows."""
    checked_df.filter(f"{status_column} != 'ok'").write.parquet(path, mode="overwrite")
    return checked_df.filter(f"{status_column} = 'ok'").drop(status_column)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse_json_object(text: str | None) -> dict[str, Any] | None:
    """Parse ``text`` into a dict, returning None unless it is exactly one well-formed JSON object."""
    try:
        parsed = json.loads(text or "", parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None
    return parsed if isinstance(parsed, dict) else None


class StoragePath:
    """A file or directory accessed using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Self:
        return type(self)(self._spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def contains(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches the glob."""
        return bool(self._files.globStatus((self / pattern)._hadoop_path))

    def names(self, pattern: str, last: int | None = None) -> list[str]:
        """Return the sorted names of entries matching the glob, optionally limited to the final ``last`` entries."""
        matches = self._files.globStatus((self / pattern)._hadoop_path) or []
        indices = range(len(matches))[-last:] if last else range(len(matches))
        return [matches[i].getPath().getName() for i in indices]

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Self) -> None:
        """Publish a staged file or directory by renaming it to ``target``, which must not exist."""
        self._files.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not publish {self.path} as {target.path}")


def require_disjoint_paths(spark: SparkSession, **paths: str) -> None:
    """Reject identical or nested paths, since overwriting one would destroy the other."""
    qualified_paths = {
        role: StoragePath(spark, path).qualified().rstrip("/") + "/"
        for role, path in paths.items()
    }
    for parent, child in permutations(qualified_paths, 2):
        if qualified_paths[child].startswith(qualified_paths[parent]):
            raise InvalidSettingsError(
                f"the {parent} and {child} paths must be separate, but overlap at {paths[parent]}"
            )


class Journal:
    """A commit log of numbered JSON entries that records a job's progress so it can resume after a restart.

    Entries are written atomically and are immutable. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = StoragePath(spark, path)

    def numbers(self, last: int | None = None) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self._folder.names("[0-9]*.json", last)
        ]

    def read(self, entry_id: int) -> dict[str, Any]:
        return json.loads((self._folder / f"{entry_id:012d}.json").read_text())

    def latest(self) -> tuple[int, dict[str, Any] | None]:
        """Return the highest entry id and its entry, or ``(-1, None)`` if the journal is empty."""
        entry_ids = self.numbers(last=1)
        return (entry_ids[0], self.read(entry_ids[0])) if entry_ids else (-1, None)

    def record(self, entry_id: int, entry: dict[str, Any]) -> None:
        staging_file = self._folder / f"_draft-{uuid.uuid4().hex}"
        staging_file.write_text(json.dumps(entry))
        staging_file.move_to(self._folder / f"{entry_id:012d}.json")
