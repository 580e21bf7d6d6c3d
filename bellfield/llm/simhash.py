"""Near-duplicate detection with SimHash fingerprints, matched on Golay-code keys."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from bellfield.errors import InvalidSettingsError
from bellfield.llm import golay
from bellfield.llm.batches import run_start_mask, rebatch_by_key
from bellfield.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    compute_star_edges,
)
from bellfield.llm.frames import (
    select_id_and_text,
    salted_join,
    map_rows,
    shuffle_cleanup,
    spread,
)
from bellfield.parallelism import task_count
from bellfield.sources.storage import materialize, scratch_tables

KEYS_PER_BLOCK = 1 << 16
MAX_BUFFERED_EDGES = 1 << 20
EXPECTED_IN_SAMPLE = 32
# Chunks of about 64 KB that end on a word boundary, small enough that the 16-bit per-bit counts cannot overflow.
_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def _iter_shingles(text: bytes, shingle_size: int) -> Iterator[Iterable[bytes]]:
    """Yield all shingles of a text in bounded chunks. A text with fewer words than a shingle is a single shingle."""
    words, n_words = [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        new_words = chunk[0].lower().split()
        words, n_words = words[
            max(len(words) - shingle_size + 1, 0) :
        ] + new_words, n_words + len(new_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    if 0 < n_words < shingle_size:
        yield [b" ".join(words)]


def fingerprint(text: bytes, shingle: int, seed: int) -> int:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in the XXH64 of more than half the shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    bit_counts = np.zeros(64, dtype=np.int64)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _explode_fuzzy_keys(fingerprints: DataFrame) -> DataFrame:
    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, row_indices = golay.compute_fuzzy_keys(
                batch["fingerprint"].to_numpy()
            )
            yield pa.record_batch(
                {"key": keys, "fingerprint": batch["fingerprint"].take(row_indices)}
            )

    return fingerprints.mapInArrow(explode_keys, "key long, fingerprint long")


def _assign_buckets(
    fingerprints: DataFrame,
    slice_size: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign fingerprints to buckets of bounded size, so that any two that share a key also share a ``bucket``.

    A skewed key is split into slices, and each pair of slices forms a bucket. Skew is estimated from a sample, which
    affects only how the work is distributed: every pair that shares a key is still compared.
    """
    stride = max(1, slice_size // EXPECTED_IN_SAMPLE)
    sampled = _explode_fuzzy_keys(
        fingerprints.filter(
            pmod(xxhash64("fingerprint", lit("sample")), lit(stride)) == 0
        )
    )
    slice_counts = sampled.groupBy("key").agg(
        ceil(count("*") * stride / slice_size).alias("n_slices")
    )
    keyed = _explode_fuzzy_keys(fingerprints).join(
        checkpoint(slice_counts.filter("n_slices > 2").hint("rebalance")), "key", "left"
    )
    n_slices = coalesce("n_slices", lit(1))
    slice_id = pmod(xxhash64("fingerprint"), n_slices).alias("own")
    slice_pairs = keyed.select(
        "*", slice_id, explode(sequence(lit(0), n_slices - 1)).alias("other")
    )
    bucket = xxhash64("key", least("own", "other"), greatest("own", "other"))
    return slice_pairs.filter("own != other OR n_slices IS NULL").select(
        bucket.alias("bucket"), "fingerprint"
    )


def _verify_candidate_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs in each sorted bucket and return a spanning forest of those within ``max_distance`` bits."""
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    sizes = np.diff(bucket_starts, append=len(buckets))
    bucket_ends = np.repeat(bucket_starts + sizes, sizes)
    indices = np.arange(len(buckets))
    edges = [np.empty((2, 0), dtype=np.int64)]
    n_edges = 0
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < bucket_ends[indices]]
        left = fingerprints[indices]
        right = fingerprints[indices + offset]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        edges.append(np.stack([left[is_match], right[is_match]]))
        if (n_edges := n_edges + edges[-1].shape[1]) > MAX_BUFFERED_EDGES:
            edges = [np.stack(compute_star_edges(*np.hstack(edges)).columns)]
            n_edges = 0
    return compute_star_edges(*np.hstack(edges))


def group_fingerprints(
    documents: DataFrame, max_distance: int = 3, slice_size: int = 512
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``, which is scanned several times.

    The component id is the smallest id reachable through fingerprints within Hamming distance ``max_distance``.
    Fingerprints are deduplicated before the search. ``slice_size`` bounds bucket size and does not affect the result.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise InvalidSettingsError(
            f"the keys guarantee a match only up to {golay.MAX_DISTANCE} differing bits"
        )
    spark = documents.sparkSession

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "bucket", KEYS_PER_BLOCK):
            yield _verify_candidate_pairs(
                block["bucket"].to_numpy(),
                block["fingerprint"].to_numpy(),
                max_distance,
            )

    with shuffle_cleanup(spark), scratch_tables(spark, "simhash") as checkpoint:
        distinct = checkpoint(
            documents.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first"), count("*").alias("n")
            )
        )
        buckets = _assign_buckets(
            spread(distinct.select("fingerprint")), slice_size, checkpoint
        )
        edges = (
            buckets.repartition(task_count(spark), "bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(find_edges, EDGES_SCHEMA)
        )
        roots = connected_components(edges.distinct()).withColumnRenamed(
            "node", "fingerprint"
        )
        members = distinct.join(roots, "fingerprint", "left")
        members = checkpoint(
            members.withColumn("root", coalesce("root", "fingerprint"))
        )
        components = members.groupBy("root").agg(
            F.min("first").alias("component_id"), F.sum("n").alias("size")
        )
        labels = salted_join(members, components.filter("size > 1"), "root").select(
            "fingerprint", "component_id"
        )
        labels = materialize(labels, "near-duplicates")
    return salted_join(
        documents.select("doc_id", "fingerprint"), labels, "fingerprint", "left"
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def near_duplicates(
    documents: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, text ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Rows with duplicate ids are all
    returned; rows with a null id are dropped. Empty input returns no rows. A tied fingerprint bit is 0.
    Texts are never truncated, and other columns are ignored.
    """
    if shingle < 1:
        raise InvalidSettingsError("a shingle needs at least one word")
    fingerprints = map_rows(
        spread(select_id_and_text(documents, id_col, text_col)),
        lambda rows: (
            (doc_id, fingerprint(text, shingle, seed)) for doc_id, text in rows
        ),
        "doc_id long, fingerprint long",
    )
    return group_fingerprints(materialize(fingerprints, "fingerprints"), max_distance)
