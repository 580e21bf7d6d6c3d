"""Exact deduplication using a tree merge of sorted digest runs.

Each partition (``peer``) sorts its digests into runs. In each round, groups of ``fan_in`` peers send their runs to a
single peer, as in a binomial tree, which merges them and keeps one entry per text. Each merged run is split into
``fan_in`` digest ranges (``lane``) before the next round. Lanes increase as peers decrease, so parallelism stays
constant and run size stays bounded. A text takes one entry per run, however many duplicates it has.
"""

import hashlib
from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    lower,
    spark_partition_id,
)

from bellfield.errors import InvalidInputError, InvalidSettingsError
from bellfield.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    run_start_mask,
)
from bellfield.llm.frames import (
    ROW_KEY,
    broadcast_or_hash_join,
    select_id_and_text,
    salted_join,
    map_rows,
    shuffle_cleanup,
    spread,
    with_text_version,
)
from bellfield.sources.storage import materialize, scratch_tables

# "witness" is an independent second hash of the text. "rank" is the id, or its bitwise complement if keep="largest".
ENTRY_DTYPE = np.dtype(
    [("digest", "S32"), ("witness", "<i8"), ("rank", "<i8"), ("count", "<i8")]
)
_RUNS_SCHEMA = "peer long, lane long, run binary"
_COLLISION_MESSAGE = "two different texts have the same SHA-256 digest"


def merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated sorted runs, keeping the minimum rank and total count for each digest.

    The stable sort detects and merges the runs. Raises if entries share a digest but differ in their ``witness`` hash.
    """
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    is_group_start = run_start_mask(entries["digest"])
    if (run_start_mask(entries["witness"]) & ~is_group_start).any():
        raise InvalidInputError(_COLLISION_MESSAGE)
    group_starts = np.flatnonzero(is_group_start)
    merged = entries[group_starts]
    merged["rank"] = np.minimum.reduceat(entries["rank"], group_starts)
    merged["count"] = np.add.reduceat(entries["count"], group_starts)
    return merged


def _partition_run_by_prefix(
    run: np.ndarray, target_peer: int, prefix_bits: int
) -> pa.RecordBatch:
    """Partition a sorted run by digest prefix and assign the resulting runs to ``target_peer``."""
    leading_bits = np.ndarray(len(run), ">u8", run, strides=(ENTRY_DTYPE.itemsize,))
    prefixes = (leading_bits >> np.uint64(64 - prefix_bits)).astype(np.int64)
    starts = np.flatnonzero(run_start_mask(prefixes))
    serialized_runs = build_binary_array(
        run.view(np.uint8), np.append(starts, len(run)) * ENTRY_DTYPE.itemsize
    )
    return pa.record_batch(
        {
            "peer": np.full(len(starts), target_peer),
            "lane": prefixes[starts],
            "run": serialized_runs,
        }
    )


def _merge_serialized_runs(runs: pa.Table) -> np.ndarray:
    return merge_runs(np.frombuffer(b"".join(runs["run"].to_pylist()), ENTRY_DTYPE))


def _find_duplicate_groups(
    digests_df: DataFrame, fan_in: int, run_size: int
) -> DataFrame:
    """Return the minimum ``rank`` and the ``group_size`` of each ``digest`` that occurs more than once."""
    digests_df = digests_df.withColumn("peer", spark_partition_id())
    max_peer, max_partition_rows = (
        digests_df.groupBy("peer").count().agg(F.max("peer"), F.max("count")).first()
    )
    fan_in_bits = (fan_in - 1).bit_length()
    initial_bits = fan_in_bits + ((max_partition_rows or 0) // run_size).bit_length()

    def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            entries = np.ones(len(batch), ENTRY_DTYPE)
            entries["digest"] = flatten_binary_array(batch["digest"])[0].view("S32")
            entries["witness"], entries["rank"] = batch["witness"], batch["rank"]
            yield _partition_run_by_prefix(
                merge_runs(entries), batch["peer"][0].as_py() // fan_in, initial_bits
            )

    def run_merge_round(runs_df: DataFrame, prefix_bits: int) -> DataFrame:
        def merge_and_partition(group: pa.Table) -> pa.Table:
            return pa.table(
                _partition_run_by_prefix(
                    _merge_serialized_runs(group),
                    group["peer"][0].as_py() // fan_in,
                    prefix_bits,
                )
            )

        return runs_df.groupBy("peer", "lane").applyInArrow(
            merge_and_partition, _RUNS_SCHEMA
        )

    def extract_duplicates(group: pa.Table) -> pa.Table:
        run = _merge_serialized_runs(group)
        run = run[run["count"] > 1]
        digest = build_binary_array(
            run["digest"].copy().view(np.uint8), 32 * np.arange(len(run) + 1)
        )
        return pa.table(
            {"digest": digest, "rank": run["rank"], "group_size": run["count"]}
        )

    runs_df, prefix_bits, max_peer = (
        digests_df.mapInArrow(build_runs, _RUNS_SCHEMA),
        initial_bits,
        (max_peer or 0) // fan_in,
    )
    while max_peer:
        prefix_bits, max_peer = prefix_bits + fan_in_bits, max_peer // fan_in
        runs_df = run_merge_round(runs_df, prefix_bits)
    return runs_df.groupBy("lane").applyInArrow(
        extract_duplicates, "digest binary, rank long, group_size long"
    )


def check_hash_collisions(
    texts_df: DataFrame, duplicates_df: DataFrame, normalise: Callable[[bytes], bytes]
) -> None:
    """Verify that each group's normalised texts are byte-identical. Texts are deduplicated map-side first."""
    with scratch_tables(texts_df.sparkSession, "copies") as checkpoint:
        members_df = broadcast_or_hash_join(
            texts_df,
            checkpoint(duplicates_df.select(*ROW_KEY, "digest").distinct()),
            ROW_KEY,
        ).select("digest", "text")
        members_df = map_rows(
            members_df,
            lambda rows: ((digest, normalise(text)) for digest, text in rows),
            "digest binary, text binary",
        )
        if (
            not members_df.distinct()
            .groupBy("digest")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            raise InvalidInputError(_COLLISION_MESSAGE)


def find_exact_duplicates(
    documents_df: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Callable[[bytes], bytes] = bytes,
    compare_texts: bool = True,
    fan_in: int = 4,
    run_size: int = 1 << 18,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group rows whose UTF-8 texts are identical after ``normalise``. Pass ``bytes.lower`` to ignore ASCII case.

    Returns per row: ``doc_id``, ``keep_id`` (the group's smallest or largest id), ``group_size``, ``kept`` and
    ``text_sha256``. Every merge verifies digests against a second hash. ``compare_texts`` also compares duplicates byte
    by byte, at the cost of a join with the texts. A hash collision raises an error rather than dropping a document.

    Null text is treated as empty. Repeated input rows are each counted and returned, and are all ``kept`` if their id
    is. Rows with a null id are dropped, and empty input returns no rows.
    """
    if keep not in ("smallest", "largest") or fan_in < 2 or run_size < 1:
        raise InvalidSettingsError(
            "keep must be 'smallest' or 'largest', fan_in at least 2 and run_size positive"
        )

    def hash_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, version in rows:
            text = normalise(text)
            yield doc_id, version, hashlib.sha256(
                text
            ).digest(), xxhash.xxh3_64_intdigest(text) - (1 << 63)

    rank_fn = bitwise_not if keep == "largest" else col
    texts_df = with_text_version(select_id_and_text(documents_df, id_col, text_col))
    with shuffle_cleanup(documents_df.sparkSession):
        digests_df = map_rows(
            spread(texts_df),
            hash_texts,
            "doc_id long, version long, digest binary, witness long",
        )
        digests_df = materialize(digests_df, "digests")
        ranked_df = digests_df.select(
            "digest", "witness", rank_fn("doc_id").alias("rank")
        )
        groups_df = materialize(
            _find_duplicate_groups(ranked_df, fan_in, run_size), "copies"
        )
        joined_df = salted_join(digests_df, groups_df, "digest", "left")
        if compare_texts:
            check_hash_collisions(
                texts_df, joined_df.filter("group_size > 1"), normalise
            )
    keep_id = coalesce(rank_fn("rank"), "doc_id")
    return joined_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )
