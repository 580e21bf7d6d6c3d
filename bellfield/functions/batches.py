"""Conversion between Arrow columns of feature vectors and NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Approximate number of feature values per kernel call: 2 MB, even after densifying sparse vectors.
VALUES_PER_BLOCK = 1 << 18


def vector_lengths(vectors: pa.Array) -> np.ndarray:
    """Return the dimension of each dense or sparse vector, or 0 for nulls."""
    if pa.types.is_struct(vectors.type):
        return vectors.flatten()[0].fill_null(0).to_numpy()
    return vectors.value_lengths().fill_null(0).to_numpy()


def rebatch_vectors[T: (pa.Array, pa.RecordBatch)](
    batches: Iterable[T], dimension: int
) -> Iterator[list[T]]:
    """Split and regroup vector batches into lists of chunks totalling about ``VALUES_PER_BLOCK`` values.

    Combining small batches lets the kernels prune more centres, since they process more points at once.
    """
    rows_per_block = max(1, VALUES_PER_BLOCK // dimension)
    chunks, remaining_capacity = [], rows_per_block
    for batch in batches:
        while len(batch):
            chunks.append(batch[:remaining_capacity])
            batch = batch[remaining_capacity:]
            remaining_capacity = remaining_capacity - len(chunks[-1])
            if not remaining_capacity:
                yield chunks
                chunks, remaining_capacity = [], rows_per_block
    if chunks:
        yield chunks


def to_point_matrix(vectors: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of the finite vectors with the given dimension, and a validity mask over the input rows."""
    valid_mask = vector_lengths(vectors) == dimension
    filtered_vectors = vectors if valid_mask.all() else vectors.filter(valid_mask)
    if pa.types.is_struct(filtered_vectors.type):
        _, indices, entries = filtered_vectors.flatten()
        row_indices = np.repeat(
            np.arange(len(filtered_vectors)), indices.value_lengths().to_numpy()
        )
        points = np.zeros((len(filtered_vectors), dimension))
        points[row_indices, indices.flatten().to_numpy()] = entries.flatten().to_numpy()
    else:
        points = (
            filtered_vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, dimension)
        )
    if not np.isfinite(points).all():
        finite_mask = np.isfinite(points).all(axis=1)
        valid_mask[valid_mask] = finite_mask
        points = points[finite_mask]
    return points, valid_mask


def to_list_array(
    matrix: np.ndarray, keep_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert each matrix row to an Arrow list, optionally filtering its elements by ``keep_mask``."""
    if keep_mask is None:
        values = matrix.ravel()
        lengths = np.full(len(matrix), matrix.shape[1])
    else:
        values = matrix[keep_mask]
        lengths = keep_mask.sum(axis=1)
    return pa.ListArray.from_arrays(
        np.cumulative_sum(lengths, dtype=np.int32, include_initial=True), values
    )


def scatter_with_nulls(values: pa.Array, valid_mask: np.ndarray) -> pa.Array:
    """Scatter values to the rows selected by ``valid_mask``, filling the other rows with nulls."""
    if valid_mask.all():
        return values
    return values.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))
