"""Queries that run the corpus operators with production settings, given a SparkSession and a table directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id, embedding)
and ``pages`` (page_id, url, html). Output files are written to new directories in the session's shared storage.
"""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, size

from bellfield.llm.exact_dedup import find_exact_duplicates
from bellfield.llm.mixing import mix_sources
from bellfield.llm.neighbours import nearest_by_inner_product
from bellfield.llm.packing import pack_documents
from bellfield.llm.simhash import near_duplicates
from bellfield.llm.substring_dedup import remove_repeated_passages
from bellfield.llm.token_files import read_token_files, write_token_files
from bellfield.llm.tokenizing import TEXT_BYTES_PER_CALL, resolve_vocabulary_path
from bellfield.llm.toxicity import fit_lexicon, toxicity
from bellfield.llm.warc import WarcWriteOptions, read_warc, resolve_revisits, write_warc
from bellfield.sources.storage import new_folder

TOXIC_FROM = 0.5
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``sf_dir``, capping Arrow batches at a few MB unless the session already sets a limit.

    A batch of 10,000 texts uses hundreds of MB of off-heap executor memory. The setting is not restored afterwards,
    because Spark only reads it at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, TEXT_BYTES_PER_CALL)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def learned_toxicity(documents: DataFrame, labels: DataFrame) -> Column:
    """Score the toxicity of ``text`` using a lexicon fitted with 20% of the labels held out."""
    return toxicity("text", fit_lexicon(documents, labels.filter(~_is_held_out())))


def find_duplicates_keep_latest(documents: DataFrame) -> DataFrame:
    """Find exact duplicates ignoring ASCII case, marking the largest id in each group as kept."""
    return find_exact_duplicates(documents, keep="largest", normalise=bytes.lower)


def standard_mix(documents: DataFrame) -> DataFrame:
    """Resample to 150% of the word count, with source weights cycling 3, 1, 2 in name order and at most two copies."""
    return mix_sources(
        documents,
        lambda sources: list(islice(cycle((3, 1, 2)), len(sources))),
        1.5,
        max_copies=2,
    )


def standard_packing(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 word-BPE tokens, using id 0 as the end-of-document token."""
    return pack_documents(
        documents, resolve_vocabulary_path("word_bpe_49k.json"), end_id=0, capacity=2048
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, along with its source's size and target."""
    mix = standard_mix(read_corpus_table(spark, sf_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each embedding whose id is a multiple of 20."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    return nearest_by_inner_product(
        embeddings.filter("vec_id % 20 = 0"), embeddings, k=20
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it is in the holdout set."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    score = learned_toxicity(documents, read_corpus_table(spark, sf_dir, "labels"))
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= TOXIC_FROM).cast("int"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC records of at most 16 KiB, then read back the record metadata."""
    output_dir = new_folder(spark, "archives")
    write_warc(
        read_corpus_table(spark, sf_dir, "pages"),
        output_dir,
        WarcWriteOptions(segment_bytes=16 << 10, chunk_bytes=4096),
    )
    records = resolve_revisits(read_warc(spark, output_dir, with_payload=False))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its cluster, linking pairs within Hamming distance 3."""
    groups = near_duplicates(
        read_corpus_table(spark, sf_dir, "documents"), shingle=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece in the standard packing."""
    return standard_packing(read_corpus_table(spark, sf_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    return find_duplicates_keep_latest(read_corpus_table(spark, sf_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = """
WITH plain AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM plain
WINDOW copies AS (PARTITION BY text)
"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 200 bytes and summarize the result for each document."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, sf_dir, "documents"), min_length=200
    )
    summary_cols = size("spans").cast("long").alias("n_spans"), sha2("kept", 256).alias(
        "kept_sha256"
    )
    return cleaned.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as byte-BPE token shards with end-of-document id 2, then read back their metadata."""
    output_dir = new_folder(spark, "tokens")
    documents = read_corpus_table(spark, sf_dir, "documents")
    write_token_files(
        documents, output_dir, resolve_vocabulary_path("byte_bpe_50k.json"), end_id=2
    )
    return read_token_files(spark, output_dir, with_ids=False)
