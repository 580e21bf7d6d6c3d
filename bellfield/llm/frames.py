"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bellfield.llm.batches import batches_to_rows, rows_to_batches
from bellfield.parallelism import task_count
from bellfield.settings import overriding

ROW_KEY = ["doc_id", "version"]
SMALL_BYTES_PER_CORE = 2 << 20
# Assumes rows of at most 100 bytes each.
MAX_BROADCAST_ROWS = 500_000
# A key gets one salt per ROWS_PER_SALT rows, of which about SAMPLED_PER_SALT are sampled.
ROWS_PER_SALT = 2048
SAMPLED_PER_SALT = 16
# Only the most frequent keys are salted; any other key has too small a share of the rows to cause skew.
MAX_SALTED_KEYS = 10_000


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string").cast("binary"), lit(b""))


def select_id_and_text(
    documents_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Select ``doc_id`` and binary ``text``, dropping rows with a null id."""
    texts_df = documents_df.select(
        col(id_col).cast("long").alias("doc_id"), to_utf8_bytes(text_col).alias("text")
    )
    return texts_df.where(col("doc_id").isNotNull())


def with_text_version(texts_df: DataFrame) -> DataFrame:
    """Add ``version``, a hash of the text, so joins on ``ROW_KEY`` distinguish different texts with the same id."""
    return texts_df.withColumn("version", xxhash64("text"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame so small that its scan would leave most cores idle. Larger ones are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(n_cores)
        if estimated_bytes < n_cores * SMALL_BYTES_PER_CORE
        else df
    )


def hash_join(
    texts_df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Shuffle hash join with the narrow lookup table as the build side, to avoid sorting or spilling wide text rows."""
    return texts_df.join(lookup_df.hint("shuffle_hash"), on, how)


def broadcast_or_hash_join(
    texts_df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Broadcast the lookup table if it is small enough, to avoid shuffling the texts; otherwise use ``hash_join``.

    ``lookup_df`` is counted first, so it should be a materialized table of ids and digests.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return texts_df.join(broadcast(lookup_df), on, how)
    return hash_join(texts_df, lookup_df, on, how)


def _find_skewed_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the most frequent keys (``common``) in a deterministic sample, with the ``n_salts`` each needs."""
    sample_stride = max(1, ROWS_PER_SALT // SAMPLED_PER_SALT)
    max_salts = 4 * task_count(df.sparkSession)
    sample_df = df.where(
        pmod(xxhash64(lit("sample"), *df.columns), lit(sample_stride)) == 0
    )
    key_counts_df = sample_df.groupBy(col(key).alias("common")).count()
    n_salts = least(ceil(col("count") * sample_stride / ROWS_PER_SALT), lit(max_salts))
    return (
        key_counts_df.orderBy(desc("count"), "common")
        .limit(MAX_SALTED_KEYS)
        .select("common", n_salts.alias("n_salts"))
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    by_hash: bool = False,
) -> DataFrame:
    """Join a materialized DataFrame to a lookup table, salting skewed join keys to spread their rows across tasks.

    Lookup rows are replicated once per salt. Spark's built-in skew join handling is not enough, as it skips joins that
    share their partitioning with an aggregation. ``how`` must be inner, left, left_semi or left_anti. ``by_hash`` uses
    a shuffle hash join to avoid sorting. The sample used to detect skew affects only partitioning, never the result.
    """
    skewed_keys_df = broadcast(_find_skewed_keys(df, key))
    n_salts = coalesce("n_salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            skewed_keys_df, col(key).eqNullSafe(col("common")), "left"
        )
        return joined_df.select(*side_df.columns, salt.alias("salt"))

    salted_df = add_salt(df, pmod(xxhash64(*df.columns), n_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(
        replicated_df.hint("shuffle_hash") if by_hash else replicated_df,
        [key, "salt"],
        how,
    ).drop("salt")


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows, in order, through ``func`` as tuples. Data is transferred in Arrow batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: rows_to_batches(func(batches_to_rows(batches)), arrow_schema),
        spark_schema,
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes each action's shuffle files as soon as it completes."""
    return overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
