"""Executor-side validation of training rows and conversion to NumPy blocks of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bellfield.errors import InvalidInputError
from bellfield.functions.batches import rebatch_vectors, to_point_matrix, vector_lengths
from bellfield.functions.kernels import row_slices

# Aggregating duplicate points is only worth the cost when at least this fraction of a block's rows are duplicates.
MIN_DUPLICATE_FRACTION = 0.2


class Block(NamedTuple):
    """A block of rows from a single partition.

    ``tags`` holds caller-supplied integers, and ``copies`` holds each row's frequency weight.
    """

    points: np.ndarray
    labels: np.ndarray | None = None
    tags: np.ndarray | None = None
    copies: np.ndarray | None = None

    @property
    def n_rows(self) -> int:
        """The number of input rows that the block represents."""
        return len(self.points) if self.copies is None else int(self.copies.sum())

    def take(self, rows: slice | np.ndarray) -> "Block":
        return Block(*(None if column is None else column[rows] for column in self))

    def slices(self, n_columns: int, min_rows: int = 1) -> Iterator["Block"]:
        """Split the block into row slices that limit the size of a matrix with ``n_columns`` columns."""
        return map(self.take, row_slices(len(self.points), n_columns, min_rows))

    def condensed(self) -> "Block":
        """Aggregate a labelled block to at most two rows per distinct point, if it has enough duplicates.

        Aggregation drops tags but preserves the count, mean and variance of each point's labels, which are
        sufficient statistics for clustering and least squares. One row has weight 1 and a label above the mean;
        the other has the remaining weight and a label below the mean.
        """
        # Sorting by an oblique projection makes duplicate points adjacent; distinct points rarely collide.
        projection = np.einsum(
            "ij,j->i", self.points, np.sin(np.arange(1, self.points.shape[1] + 1))
        )
        if np.count_nonzero(
            np.diff(np.sort(projection)) == 0
        ) < MIN_DUPLICATE_FRACTION * len(projection):
            return self
        points, labels, *_ = self.take(np.argsort(projection))
        group_starts = np.flatnonzero(
            np.r_[True, (points[1:] != points[:-1]).any(axis=1)]
        )
        counts = np.diff(group_starts, append=len(points))
        means = np.add.reduceat(labels, group_starts) / counts
        variances = (
            np.add.reduceat(np.square(labels - means.repeat(counts)), group_starts)
            / counts
        )
        offsets = np.sqrt(variances * (counts - 1))
        is_duplicated = counts > 1
        return Block(
            points=points[np.r_[group_starts, group_starts[is_duplicated]]],
            labels=np.r_[
                means + offsets,
                means[is_duplicated]
                - offsets[is_duplicated] / (counts[is_duplicated] - 1),
            ],
            copies=np.r_[np.ones_like(counts), counts[is_duplicated] - 1],
        )


def validate_vector_length(length: int, dimension: int) -> None:
    """Raise if a vector's length differs from ``dimension``; 0 indicates a null, empty or malformed vector."""
    if length == 0:
        raise InvalidInputError("a feature vector is null, empty or malformed")
    if length != dimension:
        raise InvalidInputError(
            f"feature vectors differ in length: expected {dimension}, found {length}"
        )


def to_block(batch: pa.RecordBatch, dimension: int) -> Block:
    """Validate and convert a batch with a ``features`` column and optional ``label`` and ``tag`` columns."""
    points, valid_mask = to_point_matrix(batch["features"], dimension)
    if not valid_mask.all():
        validate_vector_length(
            vector_lengths(batch["features"])[np.argmin(valid_mask)], dimension
        )
        raise InvalidInputError("a feature is null, NaN or infinite")
    labels, tags = (
        (
            batch[name].to_numpy(zero_copy_only=False)
            if name in batch.column_names
            else None
        )
        for name in ("label", "tag")
    )
    if labels is not None and not np.isfinite(labels).all():
        raise InvalidInputError("a label is null, NaN or infinite")
    return Block(points, labels, tags)


def read_blocks(
    batches: Iterable[pa.RecordBatch], dimension: int | None
) -> Iterator[Block]:
    """Yield validated blocks from a partition's batches. If ``dimension`` is None, infer it from the first vector."""
    batches = filter(len, batches)
    if first_batch := next(batches, None):
        dimension = dimension or max(1, int(vector_lengths(first_batch["features"])[0]))
        for chunks in rebatch_vectors(chain([first_batch], batches), dimension):
            yield to_block(pa.concat_batches(chunks), dimension)
