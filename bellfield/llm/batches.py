"""Utilities for Arrow batches within a task: splitting by size, rebatching by key and flattening binary arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

OUTPUT_BATCH_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 256


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices in which the binary ``column`` exceeds ``max_bytes`` by at most one value."""
    for batch in filter(len, batches):
        _, offsets = flatten_binary_array(batch[column])
        starts = np.flatnonzero(run_start_mask(offsets[:-1] // max_bytes))
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch[start:end]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by an integer key to about ``target_rows`` rows, keeping each key in a single batch."""
    buffer, n_buffered, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        is_group_start = run_start_mask(keys)
        is_group_start[0], last_key = keys[0] != last_key, keys[-1]
        boundaries = np.flatnonzero(is_group_start)
        offset = 0
        while (
            index := np.searchsorted(boundaries, offset + target_rows - n_buffered)
        ) < len(boundaries):
            yield pa.concat_batches([*buffer, batch[offset : boundaries[index]]])
            buffer = []
            n_buffered = 0
            offset = int(boundaries[index])
        buffer.append(batch[offset:])
        n_buffered += len(batch) - offset
    if buffer:
        yield pa.concat_batches(buffer)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting a few hundred at a time."""
    for batch in batches:
        for start in range(0, len(batch), 512):
            yield from zip(
                *(column.to_pylist() for column in batch[start : start + 512].columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches with a few megabytes of string and binary data. Inverse of ``batches_to_rows``."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += ROW_OVERHEAD_BYTES + sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if n_bytes >= OUTPUT_BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
