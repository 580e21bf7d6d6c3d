"""Exact maximum inner product search using a block matrix join on int8-quantized vectors.

Queries and candidates are packed into blocks of bounded size, and each pair of blocks is one tile of the product
matrix. Tiles are computed on int8 codes. The known quantization errors bound each pair's score, and only pairs whose
upper bound reaches the query's top ``k`` lower bounds are rescored with the original vectors, so no true neighbour is
missed.

Each task processes a *band* (group) of query blocks and a band of candidate blocks, so a block is shuffled once per
band of the other side rather than once per tile. Results from earlier tiles raise the pruning threshold for later
ones. The tasks' sorted lists are then combined by a multi-level heap merge with bounded fan-in.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    create_map,
    exists,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    try_element_at,
    xxhash64,
)

from bellfield.errors import InvalidSettingsError
from bellfield.llm.batches import lengths_to_offsets
from bellfield.llm.frames import map_rows
from bellfield.parallelism import task_count
from bellfield.sources.storage import materialize

BAND_BYTES = 32 << 20
# Each component takes up to 8 bytes plus a 1-byte code; each vector also stores an id and three quantization stats.
_COMPONENT_BYTES, _VECTOR_BYTES = 9, 32
# Band pairs are hash-partitioned, so give each task several to reduce skew.
PAIRS_PER_TASK = 2
STRIP_CELLS = 1 << 19
GROUPS_PER_NEIGHBOUR = 8
# float32 can sum this many products of int8 codes without rounding error.
_EXACT_TERMS = 1024
# Score bounds are also computed in float32, so they are widened by more than the worst-case floating-point error.
_ROUNDING_TOLERANCE = 1e-5
_UNDERFLOW_TOLERANCE = 1e-30
_BLOCKS_SCHEMA = "dimension int, block long, ids binary, vectors binary, codes binary, measures binary"
_TOP_K_SCHEMA = "query_id long, ids array<long>, scores array<double>, heap long"
_TASK_KEY = ["dimension", "query_band", "band"]


class Block(NamedTuple):
    """Vectors with their int8 codes. ``measures`` holds each vector's scale, code norm and quantization error norm."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    measures: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        scales = np.abs(vectors).max(axis=1).astype(np.float64)
        scaled = vectors / scales[:, None] * 127
        codes = np.rint(scaled)
        norms = np.linalg.norm(codes, axis=1)
        errors = np.linalg.norm(scaled - codes, axis=1) + _ROUNDING_TOLERANCE * norms
        return cls(
            ids,
            vectors,
            codes.astype(np.int8),
            np.column_stack([scales, norms, errors]),
        )

    @classmethod
    def unpack(cls, band: pa.Table, row: int) -> Self:
        ids, vectors, codes, measures = (
            band[name][row].as_buffer() for name in cls._fields
        )
        ids = np.frombuffer(ids, np.int64)
        dtypes = (f"f{len(vectors) // len(codes)}", np.int8, np.float64)
        matrices = map(np.frombuffer, (vectors, codes, measures), dtypes)
        return cls(ids, *(matrix.reshape(len(ids), -1) for matrix in matrices))

    def rows(self, row_slice: slice) -> Self:
        return type(self)(*(array[row_slice] for array in self))


class TopKCandidates:
    """The running top ``k`` candidates for each query in a block, best first. Slots beyond ``counts`` are unused."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.ids = np.zeros((n_queries, k), np.int64)
        self.scores = np.full((n_queries, k), -np.inf)
        self.counts = np.zeros(n_queries, np.int64)
        self._places = np.arange(k)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored candidates into the top ``k`` of the queries at ``query_indices``."""
        affected, groups, new_counts = np.unique(
            query_indices, return_inverse=True, return_counts=True
        )
        filled = self._places < self.counts[affected, None]
        ids = np.append(self.ids[affected][filled], ids)
        scores = np.append(self.scores[affected][filled], scores)
        order = np.lexsort((ids, -scores, np.append(filled.nonzero()[0], groups)))
        total_counts = self.counts[affected] + new_counts
        groups, ranks = np.nonzero(self._places < total_counts[:, None])
        selected = order[lengths_to_offsets(total_counts)[groups] + ranks]
        self.ids[affected[groups], ranks], self.scores[affected[groups], ranks] = (
            ids[selected],
            scores[selected],
        )
        self.counts[affected] = np.minimum(total_counts, len(self._places))

    def lists(self, query_ids: np.ndarray) -> pa.RecordBatch:
        filled = self._places < self.counts[:, None]
        offsets = lengths_to_offsets(self.counts).astype(np.int32)
        lists = (
            pa.ListArray.from_arrays(offsets, values[filled])
            for values in (self.ids, self.scores)
        )
        return pa.record_batch([query_ids, *lists], ["query_id", "ids", "scores"])


def prune_candidates(
    queries: Block,
    candidates: Block,
    k: int,
    exclude_self: bool,
    min_scores: np.ndarray | float = -np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of all pairs that could be in the top ``k`` given their int8 scores.

    The pruning threshold is the ``k``-th largest of the maximum lower bounds of several candidate groups. At least
    ``k`` candidates meet it, and it is much cheaper to compute than the ``k``-th largest overall. It is raised to
    ``min_scores``, which ``k`` candidates from other tiles are already known to meet.
    """
    chunks = (
        slice(start, start + _EXACT_TERMS)
        for start in range(0, queries.codes.shape[1], _EXACT_TERMS)
    )
    partials = (
        np.matmul(
            queries.codes[:, chunk], candidates.codes[:, chunk].T, dtype=np.float32
        )
        for chunk in chunks
    )
    products, (scales, norms, errors) = reduce(np.add, partials), candidates.measures.T
    margins = np.matmul(
        queries.measures[:, 1:], np.stack([errors, norms + errors]), dtype=np.float32
    )
    with np.errstate(over="ignore"):
        scaled_min_scores = (
            min_scores / queries.measures[:, 0] / scales.max() * 127**2
        ).astype(np.float32)
    scales = (scales / scales.max()).astype(np.float32)
    lower_bounds = (products - margins) * scales
    upper_bounds = (products + margins) * scales
    if exclude_self:
        _, *self_pairs = np.intersect1d(
            queries.ids, candidates.ids, assume_unique=True, return_indices=True
        )
        lower_bounds[*self_pairs], upper_bounds[*self_pairs] = -np.inf, np.nan
    n_groups = min(len(scales), GROUPS_PER_NEIGHBOUR * k)
    group_max = (
        lower_bounds[:, : len(scales) // n_groups * n_groups]
        .reshape(len(products), -1, n_groups)
        .max(axis=1)
    )
    thresholds = np.fmax(
        scaled_min_scores,
        np.partition(group_max, -k, axis=1)[:, -k] if k <= n_groups else -np.inf,
    )
    return np.divmod(
        np.flatnonzero(upper_bounds >= thresholds[:, None] - _UNDERFLOW_TOLERANCE),
        len(scales),
    )


def find_top_k_in_band(
    queries: Block, band: Sequence[Block], k: int, exclude_self: bool
) -> pa.RecordBatch:
    """Find each query's top ``k`` in a band, in row strips. Summation order is fixed so identical vectors tie."""
    top_k = TopKCandidates(
        len(queries.ids), min(k, sum(len(block.ids) for block in band))
    )
    for block in band:
        by_dimension = np.ascontiguousarray(block.vectors.T, dtype=np.float64)
        candidates = block._replace(codes=block.codes.astype(np.float32))
        n_rows = max(1, STRIP_CELLS // len(block.ids))
        for start in range(0, len(queries.ids), n_rows):
            strip = queries.rows(slice(start, start + n_rows))
            min_scores = top_k.scores[start : start + n_rows, -1]
            rows, columns = prune_candidates(
                strip, candidates, k, exclude_self, min_scores
            )
            scores = np.zeros(len(rows))
            for query_values, candidate_values in zip(strip.vectors.T, by_dimension):
                scores += query_values[rows] * candidate_values[columns]
            top_k.offer(start + rows, block.ids[columns], scores)
    return top_k.lists(queries.ids)


def _merge_top_k_lists(top_k: DataFrame, k: int, fan_in: int) -> DataFrame:
    """Merge the sorted top-k lists per ``query_id`` and ``heap``, and assign the ``heap`` for the next merge level."""

    def merge(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (query_id, heap), group in groupby(rows, itemgetter(0, 3)):
            pairs = (zip(ids, scores) for _, ids, scores, _ in group)
            best = list(
                islice(heapq.merge(*pairs, key=lambda pair: (-pair[1], pair[0])), k)
            )
            yield query_id, [vec_id for vec_id, _ in best], [
                score for _, score in best
            ], heap // fan_in

    return map_rows(
        top_k.repartition("query_id", "heap").sortWithinPartitions("query_id", "heap"),
        merge,
        _TOP_K_SCHEMA,
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Filter to finite, non-zero vectors and deduplicate by ``id``, preserving the input precision."""
    vector_type = (
        "array<float>"
        if df.select(vector_col).dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    df = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast(vector_type).alias("vector"),
    )
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    is_valid = (max_abs > 0) & (max_abs < float("inf")) & ~exists("vector", isnull)
    return (
        df.filter(col("id").isNotNull() & is_valid)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _lookup_count_by_dimension(counts: Mapping[int, int]) -> Column:
    """Look up the count for a row's ``dimension``, returning null if there is none."""
    count_map = create_map(
        *(lit(value) for pair in {0: 1, **counts}.items() for value in pair)
    )
    return try_element_at(count_map, col("dimension")).cast("long")


def _build_quantized_blocks(
    df: DataFrame, block_size: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return quantized blocks of same-dimension vectors, and the block count per dimension."""
    df = materialize(df.withColumn("dimension", size("vector")), "vectors")
    n_blocks = {
        dimension: -(-count // block_size)
        for dimension, count in df.groupBy("dimension").count().collect()
    }

    def pack_block(group: pa.Table) -> pa.Table:
        vectors = (
            group["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(group), -1)
        )
        arrays = Block.quantise(group["id"].to_numpy(), vectors)._asdict()
        block_key = {name: group[name][:1] for name in ("dimension", "block")}
        return pa.table(
            block_key | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    bucketed = df.withColumn(
        "block", pmod(xxhash64("id"), _lookup_count_by_dimension(n_blocks))
    )
    return (
        bucketed.groupBy("dimension", "block").applyInArrow(pack_block, _BLOCKS_SCHEMA),
        n_blocks,
    )


def plan_bands(
    n_query_blocks: int, n_blocks: int, block_bytes: int, n_pairs: int
) -> tuple[int, int]:
    """Choose query and candidate band counts, targeting ``n_pairs`` pairs with each band within ``BAND_BYTES``.

    Each side is shuffled once per band of the other, so shuffle volume is lowest when both use the same band size.
    """
    balanced_size = round((n_query_blocks * n_blocks / n_pairs) ** 0.5)
    band_size = max(1, min(BAND_BYTES // block_bytes, balanced_size))
    n_query_bands = -(-n_query_blocks // band_size)
    return n_query_bands, min(
        n_blocks, max(-(-n_blocks // band_size), -(-n_pairs // n_query_bands))
    )


def nearest_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_size: int = 4096,
    fan_in: int = 32,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1, ties go to the smaller id, and scores are in double precision. ``exclude_self`` skips the
    candidate with the query's own id. If a query has fewer than ``k`` candidates, all are returned.

    Rows with a null id and vectors that are null, empty, zero, or contain a null or non-finite value are dropped. Only
    vectors of the same dimension are compared. Rows are deduplicated by id, keeping the smallest vector. If either
    input is empty, no rows are returned.
    """
    if k < 1 or block_size < 1 or fan_in < 2:
        raise InvalidSettingsError(
            "k and block_size must be at least 1, and fan_in at least 2"
        )
    n_tasks = task_count(queries.sparkSession)
    query_blocks, n_query_blocks = _build_quantized_blocks(
        _select_valid_vectors(queries, id_col, vector_col), block_size
    )
    blocks, n_blocks = _build_quantized_blocks(
        _select_valid_vectors(candidates, id_col, vector_col), block_size
    )
    n_bands = {"query_band": {}, "band": {}}
    for dimension in n_query_blocks.keys() & n_blocks.keys():
        block_bytes = block_size * (dimension * _COMPONENT_BYTES + _VECTOR_BYTES)
        plan = plan_bands(
            n_query_blocks[dimension],
            n_blocks[dimension],
            block_bytes,
            PAIRS_PER_TASK * n_tasks,
        )
        n_bands["query_band"][dimension], n_bands["band"][dimension] = plan

    def group_by_task(df: DataFrame, band_col: str, other_band_col: str) -> GroupedData:
        banded = df.withColumn(
            band_col, col("block") % _lookup_count_by_dimension(n_bands[band_col])
        )
        replicated = banded.withColumn(
            other_band_col,
            explode(
                sequence(
                    lit(0), _lookup_count_by_dimension(n_bands[other_band_col]) - 1
                )
            ),
        )
        return replicated.repartition(n_tasks, *_TASK_KEY).groupBy(*_TASK_KEY)

    def search_band_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        query_band, band = (
            [Block.unpack(side, row) for row in range(len(side))]
            for side in (left, right)
        )
        results = pa.Table.from_batches(
            find_top_k_in_band(block, band, k, exclude_self) for block in query_band
        )
        return results.append_column(
            "heap", pa.repeat(right["band"][0].as_py() // fan_in, len(results))
        )

    tasks = group_by_task(query_blocks, "query_band", "band").cogroup(
        group_by_task(blocks, "band", "query_band")
    )
    top_k = tasks.applyInArrow(search_band_pair, _TOP_K_SCHEMA)
    n_lists = max(n_bands["band"].values(), default=1)
    while n_lists > 1:
        top_k = _merge_top_k_lists(top_k, k, fan_in)
        n_lists = -(-n_lists // fan_in)
    ranked = top_k.select("query_id", posexplode(arrays_zip("ids", "scores")))
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.ids AS vec_id", "col.scores AS score"
    )
