"""Tests that the 8-bit quantised nearest-neighbour search matches brute force exactly."""

import math
from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bellfield.llm.neighbours import (
    BAND_BYTES,
    Block,
    find_top_k_in_band,
    nearest_by_inner_product,
    plan_bands,
    prune_candidates,
)
from tests.llm.corpus import in_order, table, collect_sorted_rows

VECTORS_SCHEMA_TEMPLATE = "vec_id long, embedding array<{}>"


def brute_force_neighbours(rows, k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in (row for row in rows if row[0] % 20 == 0):
        scored = [
            (
                vec_id,
                reduce(
                    lambda total, pair: total + pair[0] * pair[1],
                    zip(query, vector),
                    0.0,
                ),
            )
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        top_k = sorted(scored, key=lambda pair: (-pair[1], pair[0]))[:k]
        neighbours += [(query_id, rank, *pair) for rank, pair in enumerate(top_k, 1)]
    return in_order(neighbours)


@pytest.mark.parametrize(
    ("kind", "block_size", "fan_in"), [("float", 4096, 32), ("double", 12, 3)]
)
def test_top_k_matches_brute_force_with_ties_and_invalid_vectors(
    spark, kind, block_size, fan_in
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 9)) * rng.choice([1e-20, 0.01, 1, 1, 1], (300, 1))
    vectors[100:200] = vectors[100] / np.abs(vectors[100]).max() * 4
    valid_rows = list(
        enumerate(
            vectors.astype(np.float32 if kind == "float" else np.float64).tolist(), -40
        )
    )
    valid_rows += [(400, [1.0, 2.0]), (401, [-1.0, 0.0]), (420, [5.0])]
    invalid_vectors = [
        None,
        [],
        [0.0] * 9,
        [None] + [1.0] * 8,
        [math.nan] + [1.0] * 8,
        [-math.inf] + [1.0] * 8,
    ]
    rows = [
        *valid_rows,
        valid_rows[40],
        (None, [1.0] * 9),
        *((500 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)),
    ]
    vectors_df = table(spark, rows, VECTORS_SCHEMA_TEMPLATE.format(kind))
    result_df = nearest_by_inner_product(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        5,
        block_size=block_size,
        fan_in=fan_in,
    )
    assert collect_sorted_rows(result_df) == brute_force_neighbours(valid_rows, 5)


@pytest.mark.parametrize(("dimension", "share_left"), [(64, 0.03), (2500, 0.3)])
def test_pruning_drops_most_pairs_and_keeps_true_neighbours(dimension, share_left):
    """Pruning weakens in higher dimensions: random inner products concentrate, but the bounds do not tighten."""
    vectors = np.random.default_rng(1).normal(size=(2000, dimension)).astype(np.float32)
    block = Block.quantise(np.arange(2000), vectors)
    pairs = set(
        zip(*prune_candidates(block.rows(slice(30)), block, 20, exclude_self=False))
    )
    top_k = np.argsort(-vectors[:30].astype(float) @ vectors.T.astype(float), axis=1)[
        :, :20
    ]
    assert pairs >= {
        (query, candidate) for query in range(30) for candidate in top_k[query]
    }
    assert len(pairs) < share_left * 30 * 2000


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 6),
    st.integers(1, 30),
    st.integers(1, 9),
    st.booleans(),
)
def test_threshold_from_earlier_tiles_preserves_neighbours_and_ties(
    seed, dimension, k, n_blocks, is_discrete
):
    rng = np.random.default_rng(seed)
    vectors = (
        rng.choice([-2.0, -1, 1, 3], (90, dimension))
        if is_discrete
        else rng.normal(size=(90, dimension))
    )
    vectors = vectors * rng.choice([1e-60, 0.1, 1, 1, 1e50], (90, 1))
    ids = rng.permutation(90)
    full_block = Block.quantise(ids, vectors)
    band = [full_block.rows(slice(start, None, n_blocks)) for start in range(n_blocks)]
    top_k_rows = find_top_k_in_band(
        full_block.rows(ids % 20 == 0), band, k, exclude_self=True
    ).to_pylist()
    actual = [
        (row["query_id"], rank, *pair)
        for row in top_k_rows
        for rank, pair in enumerate(zip(row["ids"], row["scores"]), 1)
    ]
    assert in_order(actual) == brute_force_neighbours(
        list(zip(ids.tolist(), vectors.tolist())), k
    )


@pytest.mark.parametrize(
    ("n_query_blocks", "n_blocks"), [(1, 1), (1, 25), (3, 60), (1500, 30_000), (900, 2)]
)
def test_plan_bands_bounds_band_size_and_pair_count(n_query_blocks, n_blocks):
    n_query_bands, n_bands = plan_bands(
        n_query_blocks, n_blocks, BAND_BYTES // 10, n_pairs=24
    )
    assert (
        max(math.ceil(n_query_blocks / n_query_bands), math.ceil(n_blocks / n_bands))
        <= 10
    )
    min_pairs = max(
        min(24, n_query_blocks * n_blocks),
        math.ceil(n_query_blocks / 10) * math.ceil(n_blocks / 10),
    )
    assert min_pairs <= n_query_bands * n_bands <= 2 * min_pairs


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = table(spark, rows, VECTORS_SCHEMA_TEMPLATE.format("float"))
    assert nearest_by_inner_product(vectors_df, vectors_df, 20).collect() == []
