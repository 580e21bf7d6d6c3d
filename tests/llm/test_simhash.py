"""Tests that SimHash fingerprints, Golay keys and connected components match their definitions."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from bellfield.errors import InvalidSettingsError
from bellfield.llm import golay
from bellfield.llm.components import connected_components
from bellfield.llm.simhash import group_fingerprints, near_duplicates
from tests.llm.corpus import (
    in_order,
    make_edge_case_texts,
    generate_text,
    table,
    collect_sorted_rows,
)


def signed(number: int) -> int:
    return (number + 2**63) % 2**64 - 2**63


def brute_force_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def brute_force_clusters(
    rows: list[tuple[int, int]], max_distance: int = 3
) -> list[tuple]:
    labels, fingerprints = np.array(rows).T
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = new_labels
    return in_order((*row, label) for row, label in zip(rows, labels.tolist()))


def test_each_codeword_covers_hamming_ball_of_radius_three():
    assert (np.bincount(golay.decode(np.arange(1 << 23, dtype=np.int32))) == 2048).all()
    errors = [sum(bits) for bits in combinations([1 << bit for bit in range(23)], 3)]
    assert not golay.decode(np.array(errors)).any()


@pytest.mark.parametrize("seed", range(4))
def test_every_fingerprint_within_three_bits_shares_a_key(seed):
    centre = np.random.default_rng(seed).integers(-(2**63), 2**63, 1) * min(seed, 1)
    bits = [1 << bit for bit in range(64)]
    flip_masks = np.array(
        [signed(sum(subset)) for n in range(4) for subset in combinations(bits, n)]
    )
    keys, fingerprint_indices = golay.compute_fuzzy_keys(centre ^ flip_masks)
    assert len(
        np.unique(
            fingerprint_indices[np.isin(keys, golay.compute_fuzzy_keys(centre)[0])]
        )
    ) == len(flip_masks)


def test_key_collisions_are_rare_for_random_fingerprints():
    keys, _ = golay.compute_fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) < 60 * 20_000 and len(keys) - len(np.unique(keys)) < 100


def test_near_duplicate_clusters_match_brute_force(spark):
    long_text = generate_text(3000, 5)
    rows = make_edge_case_texts() + [
        (500 + n, f"{long_text} edit{n}") for n in range(5)
    ]
    expected = brute_force_clusters(
        [(doc_id, brute_force_simhash(text)) for doc_id, text in rows]
    )
    assert (
        collect_sorted_rows(near_duplicates(table(spark, [*rows, (None, "no id")])))
        == expected
    )
    assert (
        len({component for doc_id, _, component in expected if 500 <= doc_id < 505})
        == 1
    )


@pytest.mark.parametrize(("max_distance", "slice_size"), [(3, 512), (3, 16), (1, 64)])
def test_grouping_matches_brute_force_for_chains_and_skewed_buckets(
    spark, max_distance, slice_size
):
    rng = np.random.default_rng(1)
    fingerprints = [2**63 + 12345]
    for _ in range(200):
        flipped_bits = rng.choice(64, rng.integers(1, 5), replace=False)
        fingerprints.append(
            fingerprints[-1] ^ sum(1 << int(bit) for bit in flipped_bits)
        )
    fingerprints += [
        99 ^ sum(1 << int(bit) for bit in rng.choice(26, 5, False)) for _ in range(300)
    ]
    rows = list(
        zip(rng.permutation(len(fingerprints)).tolist(), map(signed, fingerprints))
    )
    grouped_df = group_fingerprints(
        table(spark, rows, "doc_id long, fingerprint long"), max_distance, slice_size
    )
    assert collect_sorted_rows(grouped_df) == brute_force_clusters(rows, max_distance)


def test_finds_components_larger_than_per_task_edge_limit(spark):
    path = np.random.default_rng(2).permutation(120).tolist()
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 560)),
        (7000, 7000),
        (-2, -1),
        (-1, -2),
    ]
    components_df = connected_components(
        table(spark, edges, "a long, b long").select("a", "b"), edges_per_task=16
    )
    expected = (
        [(node, 0) for node in range(1, 120)]
        + [(node, 500) for node in (*range(501, 560), 900)]
        + [(-1, -2)]
    )
    assert collect_sorted_rows(components_df) == in_order(expected)


def test_near_duplicates_accepts_empty_input_and_rejects_unsupported_distance(spark):
    assert near_duplicates(table(spark, [])).collect() == []
    with pytest.raises(InvalidSettingsError):
        near_duplicates(table(spark, []), max_distance=4)
