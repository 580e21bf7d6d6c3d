"""Exact substring deduplication: use suffix arrays to remove every passage that occurs more than once in a corpus.

A *window* is the ``min_length`` bytes starting at a position in a document. The corpus's suffix array does not fit in
one task, so suffixes are partitioned by *anchor* (a minimizer): the smallest n-gram hash within their window.
Equal windows have equal anchors. Adjacent windows usually share an anchor and are shuffled together as one *excerpt*.

1. Excerpts whose anchor is unique cannot contain a duplicate and are skipped.
2. The rest are extracted from their texts, then deduplicated and counted, however many copies there are.
3. A skewed anchor that still has too many excerpts is split into finer ones, down to the hash of the whole window.
4. Tasks build suffix arrays over blocks of complete anchor groups (see ``suffix_sort``) and compare adjacent suffixes
   byte by byte.

Hashes are used only to partition suffixes, so the result is exact.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from bellfield.errors import InvalidSettingsError
from bellfield.llm.batches import (
    split_batches_by_bytes,
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    rebatch_by_key,
)
from bellfield.llm.frames import (
    ROW_KEY,
    hash_join,
    select_id_and_text,
    salted_join,
    shuffle_cleanup,
    spread,
    with_text_version,
)
from bellfield.llm.suffix_sort import mark_repeated_starts
from bellfield.parallelism import task_count
from bellfield.sources.storage import materialize, scratch_tables

HASH_CHUNK_BYTES = 1 << 16
BATCH_BYTES = 1 << 20
EXCERPTS_PER_BLOCK = 4096
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EXCERPTS_SCHEMA = "doc_id long, version long, start long, anchor long, text binary"


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the ``ngram_size`` bytes at each position by repeatedly combining the hashes of two shorter n-grams."""
    width = 8 if ngram_size >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
        np.uint64
    )
    while width < ngram_size:
        step = min(width, ngram_size - width)
        mixed = hashes[:-step] * _ODD_MULTIPLIER
        mixed ^= mixed >> np.uint64(23 + width.bit_length())
        mixed += hashes[step:]
        hashes, width = mixed, width + step
    return (hashes * _ODD_MULTIPLIER).view(np.int64)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def iter_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Group the windows of concatenated texts into runs that share an anchor, one bounded chunk at a time.

    Yields each run's text index, start position in ``data``, window count and anchor, and whether the anchor's n-gram
    may occur more than once in the run, which is the only way a run can contain duplicate windows. Periodic text
    produces unbounded runs, so these are split to keep every excerpt within two window lengths.
    """
    for base in range(0, len(data) - window_size + 1, HASH_CHUNK_BYTES):
        chunk = data[base : base + HASH_CHUNK_BYTES + window_size - 1]
        hashes = _hash_ngrams(chunk, ngram_size)
        anchors = _sliding_minimum(hashes, window_size - ngram_size + 1)
        is_run_start = run_start_mask(anchors)
        is_run_start[
            offsets[slice(*np.searchsorted(offsets, [base, base + len(anchors)]))]
            - base
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        rows = np.searchsorted(offsets, base + run_starts, side="right") - 1
        counts = np.minimum(
            np.diff(run_starts, append=len(anchors)),
            offsets[rows + 1] - window_size + 1 - base - run_starts,
        )
        may_repeat = np.logical_or.reduceat(
            (hashes[window_size - ngram_size :] == anchors) & ~is_run_start, run_starts
        )
        n_parts = np.maximum(-(-counts // window_size), 0)
        runs = np.repeat(np.arange(len(run_starts)), n_parts)
        part_offsets = window_size * concat_ranges(np.zeros_like(n_parts), n_parts)
        counts = np.minimum(counts[runs] - part_offsets, window_size)
        yield rows[runs], base + run_starts[runs] + part_offsets, counts, anchors[
            run_starts[runs]
        ], may_repeat[runs]


def _find_candidate_runs(
    texts: DataFrame,
    window_size: int,
    ngram_size: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each row's ``runs`` of windows whose anchor occurs more than once in the corpus."""

    def compute_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            data, offsets = flatten_binary_array(batch["text"])
            if chunks := list(
                iter_anchored_runs(data, offsets, window_size, ngram_size)
            ):
                rows, run_starts, counts, anchors, may_repeat = map(
                    np.concatenate, zip(*chunks)
                )
                columns = {
                    "start": run_starts - offsets[rows],
                    "n_windows": counts,
                    "anchor": anchors,
                    "recurs": may_repeat,
                }
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in ROW_KEY} | columns
                )

    schema = "doc_id long, version long, start long, n_windows long, anchor long, recurs boolean"
    runs = checkpoint(spread(texts).mapInArrow(compute_runs, schema))
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum(1 + col("recurs").cast("int")).alias("uses")
    )
    candidates = salted_join(
        runs, anchor_counts.filter("uses > 1"), "anchor", "left_semi", by_hash=True
    )
    return candidates.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "n_windows", "anchor")).alias("runs")
    )


def _iter_excerpt_batches(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    anchors: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield excerpts in batches of bounded size. The input's ``start`` column is each text's offset in its document."""
    data, offsets = flatten_binary_array(batch["text"])
    split_points = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths)[:-1] // BATCH_BYTES)
    )[1:]
    for indices in np.split(np.arange(len(rows)), split_points):
        excerpts = data[
            concat_ranges(offsets[rows[indices]] + starts[indices], lengths[indices])
        ]
        columns = {
            "start": batch["start"].to_numpy()[rows[indices]] + starts[indices],
            "anchor": anchors[indices],
            "text": build_binary_array(excerpts, lengths_to_offsets(lengths[indices])),
        }
        yield pa.record_batch(
            {name: batch[name].take(rows[indices]) for name in ROW_KEY} | columns
        )


def _extract_excerpts(
    texts: DataFrame, candidates: DataFrame, window_size: int
) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            starts, counts, anchors = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            rows = np.repeat(
                np.arange(len(batch)), batch["runs"].value_lengths().to_numpy()
            )
            yield from _iter_excerpt_batches(
                batch, rows, starts, counts + window_size - 1, anchors
            )

    return (
        hash_join(texts, candidates, ROW_KEY)
        .withColumn("start", lit(0))
        .mapInArrow(extract, _EXCERPTS_SCHEMA)
    )


def _split_skewed_anchors(
    excerpts: DataFrame,
    window_size: int,
    ngram_sizes: list[int],
    crowd: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Split anchors with more than ``crowd`` distinct excerpts into finer ones, using each of ``ngram_sizes`` in turn."""
    if not ngram_sizes:
        return excerpts
    distinct_counts = excerpts.groupBy("anchor").agg(
        count_distinct(xxhash64("text")).alias("variants")
    )
    skewed_anchors = checkpoint(
        distinct_counts.filter(col("variants") > crowd).select("anchor")
    )
    if skewed_anchors.isEmpty():
        return excerpts

    def refine_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            data, offsets = flatten_binary_array(batch["text"])
            for rows, run_starts, counts, anchors, _ in iter_anchored_runs(
                data, offsets, window_size, ngram_sizes[0]
            ):
                yield from _iter_excerpt_batches(
                    batch,
                    rows,
                    run_starts - offsets[rows],
                    counts + window_size - 1,
                    anchors,
                )

    refined = checkpoint(
        excerpts.join(skewed_anchors, "anchor", "left_semi").mapInArrow(
            refine_anchors, _EXCERPTS_SCHEMA
        )
    )
    non_skewed = excerpts.join(skewed_anchors, "anchor", "left_anti")
    return non_skewed.unionByName(
        _split_skewed_anchors(refined, window_size, ngram_sizes[1:], crowd, checkpoint)
    )


def _find_duplicate_spans(excerpts: DataFrame, window_size: int) -> DataFrame:
    """Return the ``spans`` covered by each row's duplicate windows. Spans may overlap."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "anchor", EXCERPTS_PER_BLOCK):
            data, offsets = flatten_binary_array(block["text"])
            counts = np.diff(offsets) - window_size + 1
            positions = concat_ranges(offsets[:-1], counts)
            rows = np.repeat(np.arange(len(block)), counts)
            is_repeated = (
                mark_repeated_starts(data, positions, window_size)[positions]
                | (block["count"].to_numpy() > 1)[rows]
            )
            positions = positions[is_repeated]
            rows = rows[is_repeated]
            run_starts = np.flatnonzero(
                run_start_mask(positions - np.arange(len(positions)))
                | run_start_mask(rows)
            )
            starts = positions[run_starts] - offsets[rows[run_starts]]
            ends = starts + np.diff(run_starts, append=len(positions)) + window_size - 1
            yield pa.record_batch(
                {
                    "digest": block["digest"].take(rows[run_starts]),
                    "low": starts,
                    "high": ends,
                }
            )

    digest = unhex(sha2("text", 256)).alias("digest")
    distinct = excerpts.groupBy("anchor", "text").count()
    partitioned = distinct.repartition(
        task_count(excerpts.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    excerpt_spans = partitioned.select("*", digest).mapInArrow(
        find_spans, "digest binary, low long, high long"
    )
    span = struct(
        (col("start") + col("low")).alias("start"),
        (col("start") + col("high")).alias("end"),
    )
    occurrences = salted_join(
        excerpts.select(*ROW_KEY, "start", digest),
        excerpt_spans,
        "digest",
        by_hash=True,
    )
    return occurrences.groupBy(*ROW_KEY).agg(collect_set(span).alias("spans"))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping or adjacent spans and remove them from the text."""
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        data, offsets = flatten_binary_array(batch["text"])
        rows = np.repeat(
            np.arange(len(batch)),
            batch["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        starts, ends = (
            np.sort(offsets[rows] + field.to_numpy())
            for field in batch["spans"].flatten().flatten()
        )
        is_span_start = run_start_mask(rows)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        rows, starts, ends = (
            rows[is_span_start],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        )
        n_removed = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        remaining_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        span_offsets = lengths_to_offsets(
            np.bincount(rows, minlength=len(batch))
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": n_removed,
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": build_binary_array(
                    remaining_bytes, offsets - lengths_to_offsets(n_removed)
                ),
            }
        )


def remove_repeated_passages(
    documents: DataFrame,
    min_length: int = 200,
    crowd: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a document; matches never cross document boundaries.
    Returns per row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (``start``, ``end``) and the
    ``kept`` bytes, which may begin or end mid-character. ``crowd`` is the skew threshold: it limits how many distinct
    excerpts of one anchor a task sorts together, and does not affect the result.

    Null texts become empty; empty and short texts are unchanged. Rows that share an id are separate documents, so a
    duplicate row counts as repeated text. Rows with a null id are ignored, and empty input returns no rows. Texts are
    never truncated, and other columns are ignored.
    """
    if min_length < 1 or crowd < 1:
        raise InvalidSettingsError("min_length and crowd must be at least 1")
    spark = documents.sparkSession
    texts = with_text_version(select_id_and_text(documents, id_col, text_col))
    coarse_size, *finer_sizes = sorted(
        {-(-min_length // 4), min_length - min_length // 12, min_length}
    )
    with shuffle_cleanup(spark), scratch_tables(spark, "passages") as checkpoint:
        candidates = checkpoint(
            _find_candidate_runs(texts, min_length, coarse_size, checkpoint)
        )
        excerpts = _split_skewed_anchors(
            checkpoint(_extract_excerpts(texts, candidates, min_length)),
            min_length,
            finer_sizes,
            crowd,
            checkpoint,
        )
        duplicate_spans = materialize(
            _find_duplicate_spans(excerpts, min_length), "repeated-spans"
        )
    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    return hash_join(texts, duplicate_spans, ROW_KEY, "left").mapInArrow(
        _remove_spans, schema
    )
