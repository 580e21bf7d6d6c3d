"""Tests that salting distributes a skewed key across many tasks without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, spark_partition_id, xxhash64

from bellfield.llm import frames
from bellfield.llm.components import connected_components
from bellfield.llm.exact_dedup import find_exact_duplicates
from bellfield.llm.simhash import near_duplicates
from bellfield.llm.substring_dedup import remove_repeated_passages
from bellfield.llm.warc import read_warc, resolve_revisits, write_warc
from bellfield.settings import overriding
from tests.llm.corpus import in_order, generate_text, table, collect_sorted_rows

DUPLICATE_IDS = range(10, 70)
TEXTS = [(n, generate_text(70, 10 if n in DUPLICATE_IDS else n)) for n in range(80)]


@pytest.fixture
def salted(monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 4)


@pytest.mark.parametrize(
    ("how", "hot"), [("inner", 0), ("left_semi", 0), ("left_anti", 1), ("left", "NULL")]
)
def test_salted_join_distributes_hot_key_when_joining_an_aggregate(
    spark, uncoalesced, how, hot
):
    skewed_df = spark.range(150_000).selectExpr(
        "id", f"if(id % 3 = 0, id, {hot}) AS key"
    )
    counts_df = skewed_df.groupBy("key").count().filter("key % 2 = 0")
    checksum = count("*"), bit_xor(xxhash64("*"))
    with overriding(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        joined_df = frames.salted_join(skewed_df, counts_df, "key", how)
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 25_000
        )
        assert tuple(joined_df.agg(*checksum).first()) == tuple(
            skewed_df.join(counts_df, "key", how).agg(*checksum).first()
        )


def test_salting_keeps_duplicates_in_one_group(spark, salted):
    expected = in_order(
        (n, DUPLICATE_IDS[0] if n in DUPLICATE_IDS else n) for n, _ in TEXTS
    )
    assert (
        collect_sorted_rows(
            find_exact_duplicates(table(spark, TEXTS)), "doc_id", "keep_id"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            near_duplicates(table(spark, TEXTS)), "doc_id", "component_id"
        )
        == expected
    )


def test_removes_all_occurrences_of_heavily_repeated_passage(spark, salted):
    expected = in_order(
        (n, len(text.encode()) * (n in DUPLICATE_IDS)) for n, text in TEXTS
    )
    assert (
        collect_sorted_rows(
            remove_repeated_passages(table(spark, TEXTS)), "doc_id", "n_removed"
        )
        == expected
    )


def test_resolves_many_revisits_to_same_response(spark, salted, tmp_path):
    write_warc(
        table(spark, TEXTS).selectExpr(
            "doc_id AS page_id", "'' AS url", "text AS html"
        ),
        str(tmp_path),
    )
    records_df = resolve_revisits(read_warc(spark, str(tmp_path)))
    expected = in_order(
        (n, DUPLICATE_IDS[0] if n in DUPLICATE_IDS[1:] else None, text)
        for n, text in TEXTS
    )
    assert (
        collect_sorted_rows(
            records_df, "page_id", "refers_to", col("payload").cast("string")
        )
        == expected
    )


def test_connected_components_handles_high_degree_node(spark, salted):
    edges_df = table(
        spark, [(n, 30) for n in range(60) if n != 30], "node long, root long"
    ).select("node", "root")
    assert collect_sorted_rows(
        connected_components(edges_df, edges_per_task=8)
    ) == in_order((n, 0) for n in range(1, 60))
