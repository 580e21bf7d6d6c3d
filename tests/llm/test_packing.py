"""Tests that sequence packing is complete and valid, and that the genetic search improves on best-fit decreasing."""

import zlib
from collections import defaultdict

import numpy as np

from bellfield.llm.bin_search import Island
from bellfield.llm.packing import PackingSearchConfig, build_sequences, pack_documents
from bellfield.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    in_order,
    make_edge_case_texts,
    get_reference_token_ids,
    table,
)


def generate_triplet_lengths(n_bins: int, seed: int) -> np.ndarray:
    """Generate ``n_bins`` triplets of lengths that each sum to 100. Best-fit decreasing misses this optimal packing."""
    first, second = (
        np.random.default_rng(seed).integers([38, 25], [49, 27], (n_bins, 2)).T
    )
    return np.concatenate([first, second, 100 - first - second])


def test_genetic_search_beats_best_fit_decreasing():
    island = Island(generate_triplet_lengths(40, 0), 100, np.random.default_rng(0))
    initial_population = island.founders(6)
    best, *others = island.evolve(initial_population, 6, 600)
    assert 40 <= island.cost(best)[0] < island.cost(initial_population[0])[0]
    for packing in (best, *others):
        assert (
            packing.min() == 0
            and 0 < island.fills(packing).min()
            and island.fills(packing).max() <= 100
        )


def test_crossover_preserves_a_full_bin_from_parent():
    island = Island(generate_triplet_lengths(40, 1), 100, np.random.default_rng(1))
    optimal_packing = np.tile(np.arange(40, dtype=np.int32), 3)
    child = island.cross(island.founders(1)[0], optimal_packing)
    assert any(
        np.flatnonzero(child == child[n]).tolist() == [n, n + 40, n + 80]
        for n in range(40)
    )


def test_every_token_is_placed_once_without_gaps(spark):
    rows, tokenizer_path, capacity = (
        make_edge_case_texts(),
        resolve_vocabulary_path("word_bpe_49k.json"),
        256,
    )
    rows += [(900, "a " * 255), (901, "a " * 256)]
    documents_df = table(spark, [*rows, (None, "no id")])
    placements_df = pack_documents(
        documents_df,
        tokenizer_path,
        0,
        capacity,
        PackingSearchConfig(lot_size=20, epochs=2),
    ).cache()
    chunks = [
        (doc_id, start // capacity, start, [*ids, 0][start : start + capacity])
        for (doc_id, _), ids in zip(
            rows, get_reference_token_ids(tokenizer_path, [text for _, text in rows])
        )
        for start in range(0, len(ids) + 1, capacity)
    ]
    expected_metadata = [
        (*chunk[:3], len(chunk[3]), zlib.crc32(np.array(chunk[3], "<u4")))
        for chunk in chunks
    ]
    placement_rows = placements_df.orderBy("offset").collect()
    assert in_order(tuple(row[:5]) for row in placement_rows) == in_order(
        expected_metadata
    )

    token_ids_by_chunk = {
        key: chunk[3] for key, chunk in zip(expected_metadata, chunks)
    }
    sequences = defaultdict(list)
    for row in placement_rows:
        assert row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += token_ids_by_chunk[row[:5]]
    assert max(map(len, sequences.values())) == capacity
    assert len(sequences) <= sum(map(len, sequences.values())) / capacity + 5
    sequences_df = build_sequences(
        placements_df, documents_df, tokenizer_path, 0, capacity
    )
    assert dict(sequences_df.select("sequence_id", "ids").collect()) == sequences


def test_island_search_reduces_sequence_count_on_hard_input(spark):
    lengths = generate_triplet_lengths(40, 2)
    documents_df = table(
        spark, [(n, "a " * (length - 1)) for n, length in enumerate(lengths.tolist())]
    )
    placements_df = pack_documents(
        documents_df,
        resolve_vocabulary_path("word_bpe_49k.json"),
        0,
        100,
        PackingSearchConfig(children=200),
    )
    island = Island(lengths, 100, np.random.default_rng(0))
    assert (
        placements_df.select("sequence_id").distinct().count()
        < island.cost(island.founders(1)[0])[0]
    )


def test_empty_input_returns_no_placements(spark):
    assert (
        pack_documents(
            table(spark, []), resolve_vocabulary_path("word_bpe_49k.json"), 0
        ).collect()
        == []
    )
