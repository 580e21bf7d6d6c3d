"""Integration tests for the pipeline stages and the queries over a directory of tables. Toxic terms are synthetic."""

import hashlib
import os
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from bellfield.llm import frames, queries
from bellfield.llm.selection import filter_documents, repeat_documents
from bellfield.sources.storage import materialize
from tests.llm.corpus import in_order, generate_text, table, collect_sorted_rows
from tests.support import get_query_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def write_tables(spark, data_dir, rows) -> str:
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(90)]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def test_each_stage_filters_or_repeats_expected_documents(spark, tmp_path):
    long_text = generate_text(4000, 1)
    rows = [
        (
            n,
            generate_text(80, n) + " zorblat" * 3 * (n % 6 == 0),
            ("a", "b", None, "b")[n % 4],
        )
        for n in range(120)
    ]
    rows += [
        (200, "Same words in every copy", "a"),
        (201, "SAME words in every copy", "b"),
        rows[1],
        rows[1],
    ]
    rows += [
        (300, long_text + " end", "b"),
        (301, long_text + " fin", "b"),
        (400, None, None),
        (401, "", "a"),
        (None, "x", "a"),
    ]
    data_dir = write_tables(spark, tmp_path, rows)
    documents_df, id_counts_by_stage = (
        queries.read_corpus_table(spark, data_dir, "documents"),
        [],
    )
    input_rows = set(documents_df.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, documents_df, data_dir), name)
        assert (
            output_df.dtypes == documents_df.dtypes
            and set(output_df.collect()) <= input_rows
        )
        documents_df = output_df
        id_counts_by_stage.append(Counter(row.doc_id for row in documents_df.collect()))

    non_toxic, exact_deduped, near_deduped, mixed = id_counts_by_stage
    assert non_toxic == Counter(
        doc_id for doc_id, text, _ in rows if "zorblat" not in (text or "")
    )
    assert exact_deduped == Counter(set(non_toxic) - {200, 400, None})
    assert near_deduped == Counter(set(exact_deduped) - {301})
    assert set(mixed.values()) == {1, 2} and set(mixed) <= set(near_deduped)
    assert (
        Counter(
            row.doc_id
            for row in corpus_pipeline.run(spark, data_dir)
            .filter("piece = 0")
            .collect()
        )
        == mixed
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(100, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_decisions_are_broadcast_only_within_row_limit(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", limit)
    documents_df = table(spark, [(0, "a"), (1, None), (2, "c"), (2, "c"), (None, "d")])
    decisions_df = documents_df.selectExpr("doc_id", "doc_id AS copies").dropna()
    filtered_df = filter_documents(documents_df, decisions_df, col("copies") > 0)
    repeated_df = repeat_documents(documents_df, decisions_df)
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [(1, None), (2, "c")]
    assert collect_sorted_rows(repeated_df, "doc_id", "text") == [
        (1, None),
        *[(2, "c")] * 4,
    ]
    assert filtered_df.columns == repeated_df.columns == documents_df.columns
    assert join in get_query_plan(filtered_df, capsys) and join in get_query_plan(
        repeated_df, capsys
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []


def test_exact_duplicate_groups_match_reference_sql(spark, sample_folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert collect_sorted_rows(
        queries.exact_duplicate_groups(spark, sample_folder)
    ) == in_order(expected)


def test_archived_page_digests_match_source_table(spark, sample_folder):
    pages = pq.read_table(f"{sample_folder}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], hashlib.sha256((page["html"] or "").encode()).hexdigest())
        for page in pages
    ]
    assert collect_sorted_rows(
        queries.archived_pages(spark, sample_folder), "page_id", "payload_digest"
    ) == in_order(expected)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, sample_folder):
    scores_df = queries.toxicity_scores(spark, sample_folder)
    labels_df = queries.read_corpus_table(spark, sample_folder, "labels").join(
        scores_df, "doc_id"
    )
    labels_df.selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_corpus_table(spark, sample_folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores_df)
