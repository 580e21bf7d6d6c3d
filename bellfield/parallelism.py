"""Helpers for sizing tasks and partitions to the Spark cluster."""

from pyspark.sql import DataFrame, SparkSession

MIN_GROUP_LIMIT = 50_000
MAX_GROUP_LIMIT = 1_000_000
SKETCHES_PER_CORE = 4


def task_count(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, for stages where shuffle size underestimates compute cost."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def group_limit(spark: SparkSession, n_rows: int) -> int:
    """Return the maximum rows of one group per task: the average rows per task, clamped to fixed bounds."""
    return min(MAX_GROUP_LIMIT, max(MIN_GROUP_LIMIT, n_rows // task_count(spark)))


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce to at most a few partitions per core, without a shuffle.

    A single task merges every partition's sketch, so the partition count must scale with the cluster, not the data.
    """
    return df.coalesce(SKETCHES_PER_CORE * task_count(df.sparkSession))
