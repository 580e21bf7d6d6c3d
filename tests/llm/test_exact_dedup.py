"""Tests that the tree merge groups only identical texts, regardless of fan-in and run size."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from bellfield.errors import InvalidInputError
from bellfield.llm.exact_dedup import (
    ENTRY_DTYPE,
    find_exact_duplicates,
    merge_runs,
    check_hash_collisions,
)
from tests.llm.corpus import in_order, make_edge_case_texts, table, collect_sorted_rows


def brute_force_exact_dedup(rows, pick, normalise) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalise((text or "").encode())].append(doc_id)
    return in_order(
        (
            doc_id,
            pick(ids),
            len(ids),
            doc_id == pick(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.parametrize(
    ("keep", "pick", "normalise", "fan_in", "run_size"),
    [("largest", max, bytes.lower, 4, 1 << 18), ("smallest", min, bytes, 2, 50)],
)
def test_duplicate_groups_match_brute_force(
    spark, uncoalesced, keep, pick, normalise, fan_in, run_size
):
    rows = make_edge_case_texts() + [
        (1000 + n, "hot" if n % 3 == 0 else f"text {n % 1100}") for n in range(3000)
    ]
    result_df = find_exact_duplicates(
        table(spark, [*rows, (None, "hot")]),
        keep,
        normalise,
        fan_in=fan_in,
        run_size=run_size,
    )
    assert collect_sorted_rows(result_df) == brute_force_exact_dedup(
        rows, pick, normalise
    )


def test_merge_runs_keeps_min_rank_and_sums_counts():
    runs = np.array(
        [(b"a", 1, 9, 2), (b"c", 3, 5, 1), (b"a", 1, 4, 3), (b"b", 2, 7, 1)],
        ENTRY_DTYPE,
    )
    assert merge_runs(runs).tolist() == [
        (b"a", 1, 4, 5),
        (b"b", 2, 7, 1),
        (b"c", 3, 5, 1),
    ]


def test_hash_collision_raises_error(spark):
    # The digests are synthetic because no real collision is known.
    with pytest.raises(InvalidInputError):
        merge_runs(np.array([(b"a", 1, 1, 1), (b"a", 2, 2, 1)], ENTRY_DTYPE))
    texts_df = table(
        spark,
        [(1, 0, b"one"), (2, 0, b"two")],
        "doc_id long, version long, text binary",
    )
    duplicates_df = texts_df.selectExpr("doc_id", "version", "X'AA' AS digest")
    with pytest.raises(InvalidInputError):
        check_hash_collisions(
            texts_df.select("doc_id", "version", "text"), duplicates_df, bytes
        )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []
