"""Tests that suffix arrays match a naive sort and substring deduplication matches brute-force window counting."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bellfield.llm.substring_dedup import iter_anchored_runs, remove_repeated_passages
from bellfield.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import in_order, make_edge_case_texts, generate_text, table

REPETITIVE_BYTES = st.lists(
    st.tuples(
        st.sampled_from([b"\x00", b"a", b"ab", b"\xff\x00", b"abcdefghij"]),
        st.integers(1, 90),
    ),
    min_size=1,
    max_size=6,
).map(lambda runs: b"".join(pattern * repeats for pattern, repeats in runs))


def brute_force_substring_dedup(rows, length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[pos : pos + length]
        for _, text in texts
        for pos in range(len(text) - length + 1)
    )
    expected = []
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), dtype=bool)
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                removed_mask[pos : pos + length] = True
        spans = [run.span() for run in re.finditer(b"\x01+", removed_mask.tobytes())]
        expected.append(
            (
                doc_id,
                len(text),
                int(removed_mask.sum()),
                spans,
                np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return in_order(expected)


def run_substring_dedup(documents_df, **kwargs) -> list[tuple]:
    rows = remove_repeated_passages(documents_df, **kwargs).collect()
    return in_order(
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )


def test_difference_cover_generates_every_residue():
    assert set((DIFFERENCE_COVER[:, None] - DIFFERENCE_COVER).ravel() % PERIOD) == set(
        range(PERIOD)
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    REPETITIVE_BYTES | st.binary(min_size=1),
    st.sampled_from([7, 100, 10_000]),
    st.integers(1, 3),
)
def test_concatenated_buckets_equal_suffix_array(text, bucket_size, stride):
    text *= 2
    positions = np.arange(0, len(text), stride)
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(positions, bucket_size)
    )
    assert max(map(len, buckets)) <= bucket_size
    assert np.concatenate(buckets).tolist() == sorted(
        positions.tolist(), key=lambda pos: text[pos:]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(REPETITIVE_BYTES | st.binary(), min_size=1, max_size=4), st.integers(1, 20)
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, ngram_size
):
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    covered_positions, anchor_by_window = [], {}
    for _, run_starts, counts, anchors, _ in iter_anchored_runs(
        np.frombuffer(data, np.uint8), offsets, 20, ngram_size
    ):
        assert (counts <= 20).all()
        for run_start, count, anchor in zip(run_starts, counts, anchors):
            covered_positions += range(run_start, run_start + count)
            assert all(
                anchor_by_window.setdefault(data[pos : pos + 20], anchor) == anchor
                for pos in range(run_start, run_start + count)
            )
    assert covered_positions == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - 19)
    ]


@pytest.mark.parametrize(("length", "crowd"), [(200, 8192), (200, 2), (24, 3)])
def test_removes_exactly_the_repeated_windows(spark, length, crowd):
    passage = generate_text(90, 500)
    pattern = "x" + "0123456789" * 2
    short_text = generate_text(70, 501)
    split_text = generate_text(90, 502)
    unique_text = "".join(f"{n:03d}," for n in range(100))
    rows = make_edge_case_texts() + [
        (1000 + n, generate_text(n, 600 + n) + passage + generate_text(n, 700 + n))
        for n in range(12)
    ]
    rows += [
        (2000, f"A{unique_text[:200]}B"),
        (2001, f"C{unique_text[:200]}D"),
        (2002, f"E{unique_text[200:399]}F"),
    ]
    rows += [
        (2003, f"G{unique_text[200:399]}H"),
        (2004, "q" * 200),
        (2005, "r" * 201),
        (2006, "é" * 70_000),
    ]
    rows += [
        (2007, short_text + "|" + short_text),
        (2008, pattern * 30),
        (2009, split_text),
        (2010, split_text[:150]),
    ]
    rows += [(2011, split_text[150:300])]
    documents_df = table(spark, [*rows, (None, passage)])
    assert run_substring_dedup(
        documents_df, min_length=length, crowd=crowd
    ) == brute_force_substring_dedup(rows, length)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, generate_text(200, 0))]])
def test_input_without_repeats_is_unchanged(spark, rows):
    assert run_substring_dedup(table(spark, rows)) == brute_force_substring_dedup(
        rows, 200
    )
