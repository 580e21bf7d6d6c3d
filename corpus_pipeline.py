"""Turn raw documents into packed training sequences: filter toxic text, deduplicate, mix sources, and pack.

Each stage takes the session, the previous stage's output and the table directory. All stages but the last preserve
their input columns, regardless of name. Documents are keyed by ``doc_id``: deduplication drops rows with a null id
and collapses rows that share an id into one. Null text is treated as an empty string, a null source is treated as its
own source, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bellfield.llm import queries
from bellfield.llm.selection import filter_documents, repeat_documents
from bellfield.llm.simhash import near_duplicates
from bellfield.sources.storage import materialize, scratch_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a lexicon learned from the ``labels`` table."""
    labels_df = queries.read_corpus_table(spark, sf_dir, "labels")
    return docs.filter(queries.learned_toxicity(docs, labels_df) < queries.TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return filter_documents(
        docs, queries.find_duplicates_keep_latest(docs), col("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHash near-duplicates."""
    components_df = near_duplicates(docs, shingle=3, max_distance=3)
    return filter_documents(docs, components_df, col("doc_id") == col("component_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix. Each document appears zero, one or two times under its original id."""
    return repeat_documents(docs, queries.standard_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of every chunk of every copy."""
    return queries.standard_packing(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table. Each result is written as Parquet and read by the next stage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_stage_name, final_stage) = STAGES
    with scratch_tables(spark, "corpus") as materialize_temp:
        for _, stage in intermediate_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)
