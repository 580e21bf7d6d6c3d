"""Bin-pack tokenized documents into fixed-length sequences, splitting only documents longer than one sequence.

Only piece lengths are shuffled, not tokens. Pieces are randomly partitioned into bounded-size groups (*lots*),
regardless of source or content. Each lot is packed by an island-model genetic algorithm with one task per island.
Between epochs a shuffle migrates each island's best packing to the next island in a ring; the overall best is used.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from bellfield.errors import InvalidSettingsError
from bellfield.llm.batches import (
    split_batches_by_bytes,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
)
from bellfield.llm.bin_search import Island
from bellfield.llm.frames import hash_join, select_id_and_text, spread
from bellfield.llm.tokenizing import (
    TEXT_BYTES_PER_CALL,
    compute_checksums,
    broadcast_encoder,
)
from bellfield.parallelism import task_count
from bellfield.sources.storage import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_POPULATION_SCHEMA = (
    "lot long, island long, lengths binary, packing binary, n_bins long, evenness long"
)


@dataclass(frozen=True)
class PackingSearchConfig:
    """Search settings per lot of about ``lot_size`` pieces. ``children`` is the offspring count per island and epoch."""

    lot_size: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 24
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.lot_size, self.islands, self.epochs, self.population) < 1
            or min(self.children, self.seed) < 0
        ):
            raise InvalidSettingsError(
                f"a search needs at least one of everything, but got {self}"
            )


def _tokenize_and_split(
    texts: DataFrame, tokenizer_file: str, end_id: int, capacity: int, with_ids: bool
) -> DataFrame:
    encoder = broadcast_encoder(texts.sparkSession, tokenizer_file, end_id)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_PER_CALL):
            ids, offsets = encoder.value.encode(batch["text"])
            counts = -(-np.diff(offsets) // capacity)
            piece_indices = concat_ranges(np.zeros_like(counts), counts)
            bounds = np.append(
                np.repeat(offsets[:-1], counts) + piece_indices * capacity, len(ids)
            )
            columns = {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(bounds),
                "ids_crc32": compute_checksums(ids, bounds),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    bounds.astype(np.int32), ids.astype(np.int32)
                )
            yield pa.record_batch(columns)

    return spread(texts).mapInArrow(
        split_into_pieces, _PIECES_SCHEMA + (", ids array<int>" if with_ids else "")
    )


def _run_epoch(
    population: DataFrame, epoch: int, capacity: int, search: PackingSearchConfig
) -> DataFrame:
    """Evolve each island for one epoch, keeping its survivors and migrating a copy of the best to the next island."""

    def evolve_island(rows: pa.Table) -> pa.Table:
        lot, island_id, lengths = (
            rows[name][0].as_py() for name in ("lot", "island", "lengths")
        )
        rng = np.random.default_rng([search.seed, lot, island_id, epoch])
        island = Island(np.frombuffer(lengths, np.int32), capacity, rng)
        packings = [
            np.frombuffer(packing, np.int32)
            for packing in sorted(rows["packing"].drop_null().to_pylist())
        ]
        packings = island.evolve(
            packings or island.founders(search.population),
            search.population,
            search.children,
        )
        assignments = [(island_id, packing) for packing in packings] + [
            ((island_id + 1) % search.islands, packings[0])
        ]
        survivors = [
            (lot, target, lengths, packing.tobytes(), *island.cost(packing))
            for target, packing in assignments
        ]
        return pa.table(list(map(list, zip(*survivors))), schema=rows.schema)

    partitioned = population.repartition(
        task_count(population.sparkSession), "lot", "island"
    )
    return partitioned.groupBy("lot", "island").applyInArrow(
        evolve_island, _POPULATION_SCHEMA
    )


def _find_best_packings(
    lots: DataFrame, capacity: int, search: PackingSearchConfig
) -> DataFrame:
    """Return the best ``packing`` found for each ``lot``, as bin assignments ordered by piece key."""

    def collect_lengths(pieces: pa.Table) -> pa.Table:
        lengths = pieces.sort_by("key")["length"].to_numpy().astype(np.int32)
        return pa.table({"lot": pieces["lot"][:1], "lengths": [lengths.tobytes()]})

    population = (
        lots.select("lot", "key", "length")
        .groupBy("lot")
        .applyInArrow(collect_lengths, "lot long, lengths binary")
    )
    population = population.select(
        "lot",
        explode(sequence(lit(0).cast("long"), lit(search.islands - 1))).alias("island"),
        "lengths",
        lit(None).cast("binary").alias("packing"),
        *(lit(None).cast("long").alias(name) for name in ("n_bins", "evenness")),
    )
    for epoch in range(search.epochs):
        population = _run_epoch(population, epoch, capacity, search)
    return population.groupBy("lot").agg(
        F.min(struct("n_bins", "evenness", "packing"))["packing"].alias("packing")
    )


def _compute_placements(pieces: pa.Table, best: pa.Table) -> pa.Table:
    """Assign each piece in a lot its ``sequence_id`` and ``offset``. A sequence's id is the key of its first piece."""
    bins = np.frombuffer(best["packing"][0].as_py(), np.int32)
    order = np.argsort(bins, kind="stable")
    pieces = pieces.sort_by("key").take(order)
    bins = bins[order]
    bin_starts = np.flatnonzero(run_start_mask(bins))[bins]
    offsets = lengths_to_offsets(pieces["length"].to_numpy())[:-1]
    placements = pieces.select(_PIECE_COLUMNS).append_column(
        "sequence_id", pieces["key"].take(bin_starts)
    )
    return placements.append_column("offset", pa.array(offsets - offsets[bin_starts]))


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    search: PackingSearchConfig = PackingSearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each document's tokens to sequences of at most ``capacity`` tokens.

    Documents are tokenized, terminated with ``end_id`` and, if too long, split into full pieces and a remainder.
    Returns per piece: ``doc_id``, ``piece``, ``start`` within the document, ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``. A lot never uses more sequences than best-fit decreasing would.

    A null or empty text yields one token. Rows with duplicate ids are packed separately to support upsampled mixes;
    rows with a null id are dropped. Empty input returns no rows. Pieces of equal length are interchangeable.
    Texts are never truncated, and other columns are ignored.
    """
    if capacity < 1:
        raise InvalidSettingsError("a sequence must hold at least one token")
    pieces = _tokenize_and_split(
        select_id_and_text(documents, id_col, text_col),
        tokenizer_file,
        end_id,
        capacity,
        False,
    )
    pieces = materialize(
        pieces.withColumn("key", monotonically_increasing_id()), "pieces"
    )
    full_pieces = pieces.filter(col("length") == capacity)
    short_pieces = pieces.filter(col("length") < capacity)
    n_lots = max(1, round(short_pieces.count() / search.lot_size))
    lots = short_pieces.withColumn(
        "lot", pmod(xxhash64("key", lit(search.seed)), lit(n_lots))
    )
    packed = (
        lots.groupBy("lot")
        .cogroup(_find_best_packings(lots, capacity, search).groupBy("lot"))
        .applyInArrow(
            _compute_placements, f"{_PIECES_SCHEMA}, sequence_id long, offset long"
        )
    )
    return packed.union(full_pieces.select(*_PIECE_COLUMNS, "key", lit(0).cast("long")))


def build_sequences(
    placements: DataFrame,
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build token sequences from the placements that ``pack_documents`` returned for the same arguments.

    Returns one row per ``sequence_id`` with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks.
    """
    join_keys = ["doc_id", "piece", "length", "ids_crc32"]
    pieces = _tokenize_and_split(
        select_id_and_text(documents, id_col, text_col),
        tokenizer_file,
        end_id,
        capacity,
        True,
    )
    joined = hash_join(
        pieces.dropDuplicates(join_keys),
        placements.select(*join_keys, "sequence_id", "offset"),
        join_keys,
    )
    sequence_parts = joined.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    )
    return sequence_parts.select(
        "sequence_id",
        flatten("parts.ids").alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
