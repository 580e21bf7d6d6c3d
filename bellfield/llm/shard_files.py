"""Read and write binary shard files directly from tasks, for formats that have no Spark data source."""

import posixpath
import uuid
from collections.abc import Iterable
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from bellfield.errors import InvalidSettingsError
from bellfield.sources.storage import StoragePath

BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder for shards and return its fully qualified path. Raise if the folder is not empty."""
    location = StoragePath(spark, folder)
    if location.contains("*"):
        raise InvalidSettingsError(f"{folder} is not empty")
    (location / "_STARTED").write_text("")
    return location.qualified()


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@"))


def write_shard(folder: str, suffix: str, chunks: Iterable[bytes]) -> str | None:
    """Write this task's shard and return its file name, or None if there are no chunks.

    The name depends only on the partition id, and the file is moved into place once complete. A retried task
    therefore overwrites its own output, and a failed task leaves at most a hidden temporary file.
    """
    chunks = iter(chunks)
    if (first_chunk := next(chunks, None)) is None:
        return None
    fs, path = _resolve_path(folder)
    name = f"part-{TaskContext.get().partitionId():07d}{suffix}"
    temp_path = posixpath.join(path, f".draft-{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        for chunk in chain([first_chunk], chunks):
            stream.write(chunk)
    fs.move(temp_path, posixpath.join(path, name))
    return name


def open_shard(path: str) -> pa.NativeFile:
    """Open a shard as a raw byte stream."""
    fs, path = _resolve_path(path)
    return fs.open_input_stream(path, compression=None, buffer_size=BUFFER_BYTES)
