"""Training passes: each partition aggregates its own rows, and Spark merges the summaries in a tree reduction.

Every training step needs only aggregates whose size depends on the network, not on the row count. The rows
therefore stay in their partitions, and only one small summary per task is shuffled or collected.
"""

import copy
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bellfield.errors import InvalidInputError, EmptyInputError
from bellfield.functions.blocks import Block, read_blocks, validate_vector_length
from bellfield.functions.columns import feature_vectors, numeric_label, quoted
from bellfield.parallelism import task_count

# Approximate upper bounds on the summaries and bytes received by a merge task or by the driver.
MERGE_FAN_IN = 64
MERGE_BYTES = 256 << 20
# Summaries this large cost so much per row that it is worth repartitioning a small input across idle cores first.
LARGE_SUMMARY_BYTES = 64 << 10
# Partitions are coalesced to keep a pass's summaries within this size, but not below a few tasks per core.
PASS_BYTES = 1 << 30
TASKS_PER_CORE = 2


def add(left: Any, right: Any) -> Any:
    """Add two summaries made of numbers and arrays, nested in lists or tuples."""
    if isinstance(left, (list, tuple)):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


def each(merge: Callable[[Any, Any], Any]) -> Callable[[list, list], list]:
    """Return a function that applies ``merge`` element-wise to two equal-length lists of summaries."""
    return lambda left, right: [merge(a, b) for a, b in zip(left, right, strict=True)]


def _reduce_summaries(
    summaries: Iterable[Any], merge: Callable[[Any, Any], Any]
) -> Iterator[Any]:
    """Yield a single merged summary, or nothing if the input is empty."""
    acc = None
    for summary in summaries:
        acc = summary if acc is None else merge(acc, summary)
    if acc is not None:
        yield acc


def _map_partitions_serialized(
    df: DataFrame, partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Any]]
) -> DataFrame:
    """Apply ``partition_fn`` to each partition and emit one row per pickled result.

    Invalid input produces an error row, so it is reported as an input error instead of retried as a task failure.
    """

    def to_record_batch(value: bytes | None, fault: str | None) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "value": pa.array([value], pa.binary()),
                "fault": pa.array([fault], pa.string()),
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        try:
            for value in partition_fn(batches):
                yield to_record_batch(
                    pickle.dumps(value, pickle.HIGHEST_PROTOCOL), None
                )
        except InvalidInputError as exc:
            yield to_record_batch(None, str(exc))

    return df.mapInArrow(process_partition, "value binary, fault string")


def _deserialize_or_raise(value: bytes | None, fault: str | None) -> Any:
    if fault is not None:
        raise InvalidInputError(fault)
    return pickle.loads(value)


def _deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    for batch in batches:
        for value, fault in zip(batch["value"], batch["fault"]):
            yield _deserialize_or_raise(value.as_py(), fault.as_py())


class Samples:
    """The feature vectors of a DataFrame, with optional labels and tags, prepared for training passes.

    A pass rejects null, non-finite and mixed-length input; filter or quarantine such rows first.
    """

    def __init__(
        self,
        df: DataFrame,
        features: str = "features",
        label: str | None = None,
        tag: str | None = None,
        dimension: int | None = None,
    ) -> None:
        columns = [feature_vectors(df, features).alias("features")]
        if label is not None:
            columns.append(numeric_label(df, label).alias("label"))
        if tag is not None:
            columns.append(expr(f"bigint({quoted(tag)}) AS tag"))
        self.spark = df.sparkSession
        self.rows = df.select(*columns)
        self._stated_dimension = dimension
        self._blocks: DataFrame | None = None
        self._condense = False

    @cached_property
    def dimension(self) -> int:
        """The vector length. If not specified, it is inferred from the first row, using the cache when available."""
        if self._stated_dimension:
            return self._stated_dimension
        first_row = (self.rows if self._blocks is None else self._blocks).first()
        if first_row is None:
            raise EmptyInputError
        if self._blocks is not None:
            return Block._make(_deserialize_or_raise(*first_row)).points.shape[1]
        if not first_row.features:
            raise InvalidInputError("a feature vector is null, empty or malformed")
        return (
            len(first_row.features)
            if isinstance(first_row.features, list)
            else first_row.features.dim
        )

    @cached_property
    def is_plain_scan(self) -> bool:
        """Whether the plan has no shuffle or join. Only then can partitions be counted without triggering a job."""
        return (
            self.rows._jdf.queryExecution().executedPlan().nodeName()
            != "AdaptiveSparkPlan"
        )

    @cached_property
    def _n_partitions(self) -> int | None:
        return self.rows.rdd.getNumPartitions() if self.is_plain_scan else None

    def _reader(
        self, dimension: int | None
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[Block]]:
        """Return a function that reads a partition as blocks. It is sent to executors, so it must not capture ``self``."""

        def read_cached_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            for block in map(Block._make, _deserialize_batches(batches)):
                validate_vector_length(block.points.shape[1], dimension)
                yield block

        if self._blocks is not None:
            return read_cached_blocks
        if self._condense:
            return lambda batches: map(Block.condensed, read_blocks(batches, dimension))
        return lambda batches: read_blocks(batches, dimension)

    def condensed(self) -> Self:
        """Return a copy that deduplicates vectors within each block, for passes that weight rows by ``copies``."""
        deduplicated = copy.copy(self)
        deduplicated._condense = True
        return deduplicated

    def _spread(self) -> Self:
        """Return a copy, repartitioned across all cores if the input is a plain scan with too few partitions."""
        n_cores = self.spark.sparkContext.defaultParallelism
        needs_repartition = self.is_plain_scan and self._n_partitions < n_cores
        samples = copy.copy(self)
        if needs_repartition:
            samples.rows, samples._n_partitions = (
                self.rows.repartition(n_cores),
                n_cores,
            )
        return samples

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Persist the samples on the executors as serialized blocks for the duration of the ``with`` statement.

        Later passes then deserialize a few large values instead of converting every row. Lineage is preserved, so
        blocks on a lost executor are recomputed.
        """
        if self._blocks is not None:
            yield self
            return
        cached_samples = self._spread()
        read_partition = self._reader(self._stated_dimension)
        cached_samples._blocks = _map_partitions_serialized(
            cached_samples.rows, lambda batches: map(tuple, read_partition(batches))
        ).persist()
        try:
            if not self.is_plain_scan:
                cached_samples._blocks.count()
                cached_samples._n_partitions = cached_samples._blocks.select(
                    "fault"
                ).rdd.getNumPartitions()
            yield cached_samples
        finally:
            cached_samples._blocks.unpersist()

    def reduce(
        self,
        summarize: Callable[[Block], Any],
        merge: Callable[[Any, Any], Any] = add,
        *,
        if_empty: Any = None,
        summary_bytes: int = 1,
    ) -> Any:
        """Aggregate all rows in one pass: ``summarize`` each block and ``merge`` the results in arbitrary order.

        Summaries consist of arrays, numbers, lists and tuples. Set ``summary_bytes`` if they may be large.
        Empty input returns ``if_empty``, or raises ``EmptyInputError`` if that is not given.
        """
        if self._blocks is not None:
            source_df = self._blocks
            n_summaries = self._n_partitions
        else:
            samples = self._spread() if summary_bytes >= LARGE_SUMMARY_BYTES else self
            source_df = samples.rows
            n_summaries = samples._n_partitions
        max_tasks = max(
            TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism,
            PASS_BYTES // summary_bytes,
        )
        if n_summaries is None or n_summaries > max_tasks:
            n_summaries = min(
                max_tasks, n_summaries or TASKS_PER_CORE * task_count(self.spark)
            )
            source_df = source_df.coalesce(n_summaries)
        read_partition = self._reader(self.dimension)
        summaries_df = _map_partitions_serialized(
            source_df,
            lambda batches: _reduce_summaries(
                map(summarize, read_partition(batches)), merge
            ),
        )

        fan_in = max(2, min(MERGE_FAN_IN, MERGE_BYTES // summary_bytes))
        while n_summaries > fan_in:
            n_summaries = math.ceil(n_summaries / fan_in)
            repartitioned_df = summaries_df.repartition(n_summaries)
            summaries_df = _map_partitions_serialized(
                repartitioned_df,
                lambda batches: _reduce_summaries(_deserialize_batches(batches), merge),
            )

        result = next(
            _reduce_summaries(
                (_deserialize_or_raise(*row) for row in summaries_df.collect()), merge
            ),
            if_empty,
        )
        if result is None:
            raise EmptyInputError
        return result
