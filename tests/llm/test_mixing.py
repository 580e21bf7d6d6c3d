"""Tests for source mixing: budget allocation, exponentially tilted sampling rates and rounding."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from bellfield.errors import InvalidSettingsError
from bellfield.llm.mixing import mix_sources, round_sampling_rates, allocate_budget
from bellfield.llm.queries import standard_mix
from tests.llm.corpus import in_order, make_edge_case_texts, table, collect_sorted_rows

TOKEN_COUNTS_SCHEMA = "doc_id long, source string, tokens long"


def test_allocate_budget_redistributes_shortfall_by_weight():
    assert allocate_budget(
        120, np.array([3.0, 2, 1, 1]), np.array([10.0, 50, 99, 99])
    ).tolist() == [10, 50, 30, 30]
    assert allocate_budget(120, np.array([1.0, 0]), np.array([10.0, 99])).tolist() == [
        10,
        0,
    ]


def test_sampling_rates_are_exponentially_tilted_and_meet_targets(spark):
    sizes = np.random.default_rng(0).lognormal(4, 1.2, 3000).astype(int).tolist()
    rows = [
        (n, ("hot", "hot", "hot", "up", "full", "none")[n % 6], size)
        for n, size in enumerate(sizes)
    ]
    settings = {
        "weights": {"hot": 1, "up": 2, "full": 9},
        "budget": 0.7,
        "size": col("tokens"),
        "stratum_size": 200,
    }
    mix_df = mix_sources(table(spark, rows, TOKEN_COUNTS_SCHEMA), **settings)
    repartitioned_mix_df = mix_sources(
        table(spark, rows, TOKEN_COUNTS_SCHEMA, partitions=7), **settings
    )
    assert collect_sorted_rows(mix_df, "doc_id", "copies") == collect_sorted_rows(
        repartitioned_mix_df, "doc_id", "copies"
    )
    rows_by_source = dict(
        iter(mix_df.where("size > 0").toArrow().to_pandas().groupby("source"))
    )
    assert sum(
        rows.target.iloc[0] for rows in rows_by_source.values()
    ) == pytest.approx(0.7 * sum(sizes))
    assert set(rows_by_source["full"].copies) == {2} and set(
        rows_by_source["none"].copies
    ) == {0}
    for rows in (rows_by_source["hot"], rows_by_source["up"]):
        assert rows.rate @ rows["size"] == pytest.approx(rows.target.iloc[0], rel=1e-5)
        assert rows.taken.sum() == pytest.approx(rows.target.iloc[0], rel=2e-3)
        assert (abs(rows.copies - rows.rate) < 1).all()
        tilts = (np.log(rows.rate) / rows["size"])[rows.rate < 2]
        assert tilts.max() == pytest.approx(tilts.min())


def test_rounding_is_approximately_unbiased():
    rng = np.random.default_rng(1)
    rates = rng.uniform(0, 2, 200)
    sizes = rng.integers(50, 150, 200)
    mean_copies = np.mean(
        [round_sampling_rates(rates, sizes, rng.random(200)) for _ in range(1500)],
        axis=0,
    )
    assert abs(mean_copies - rates).max() < 0.07


def test_edge_case_rows_have_correct_sizes_and_bounded_copies(spark):
    texts = [*make_edge_case_texts(), (700, "a\x0bb\x0cc\rd\u00a0e\x1cf\x08g\x0eh")]
    rows = [
        (doc_id, text, ("b", None, "É", "a", "")[doc_id % 5]) for doc_id, text in texts
    ] + [(800, "", "blank")]
    mix_rows = standard_mix(
        table(
            spark,
            [*rows, (None, "no id", "a")],
            "doc_id long, text string, source string",
        )
    ).collect()
    expected = [
        (doc_id, source, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text, source in rows
    ]
    assert in_order(tuple(row[:3]) for row in mix_rows) == in_order(expected)
    sources = ["", "a", "b", "blank", "É", None]
    sizes = np.array(
        [
            sum(size for _, source, size in expected if source == name)
            for name in sources
        ]
    )
    targets = allocate_budget(
        1.5 * sizes.sum(), np.array([3.0, 1, 2, 3, 1, 2]), 2.0 * sizes
    )
    for row in mix_rows:
        assert (row.source_size, row.target) == (
            sizes[sources.index(row.source)],
            targets[sources.index(row.source)],
        )
        assert row.taken == row.copies * row.size and (
            0 <= row.copies <= 2 if row.size else row.copies == 1
        )


def test_mix_sources_accepts_empty_input_and_rejects_negative_weight(spark):
    assert (
        mix_sources(
            table(spark, [], TOKEN_COUNTS_SCHEMA), {}, size=col("tokens")
        ).collect()
        == []
    )
    with pytest.raises(InvalidSettingsError):
        mix_sources(
            table(spark, [(1, "a", None)], TOKEN_COUNTS_SCHEMA),
            {"a": -1},
            size=col("tokens"),
        )


def test_rounding_swaps_small_documents_for_large_one_to_meet_target():
    rates = np.array([0.9, 0.5, 0.5, 0.5, 0.5])
    sizes = np.array([1000, 100, 100, 100, 100])
    assert (
        round_sampling_rates(rates, sizes, np.array([0.99, 0.1, 0.2, 0.3, 0.4])) @ sizes
        == 1100
    )
