"""Per-group reports that pre-aggregate to keep the shuffle small regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import dense_rank, desc, expr, row_number, spark_partition_id

from bellfield.functions.columns import named, quoted

# 2^13 registers give a standard error of about 1%; estimates are near-exact at low cardinality.
SKETCH_BITS = 13
# Pre-merge each key's sketches in batches of this many partitions, so no task receives one from every partition.
SKETCH_FAN_IN = 1024


def top_per_group(
    rows: DataFrame, key: str, score: Column, id_col: str, count: int
) -> DataFrame:
    """Return the top ``count`` rows per group by score, with a 1-based ``rank_no``; ties go to the lowest ID.

    Rows are deduplicated on ``id_col`` within each group. Each input partition is first reduced to its local top
    rows, so neither a skewed group nor heavy duplication overloads a single task.
    """
    order = [desc("_score"), id_col]
    candidates = (
        rows.withColumns({"_score": score, "_part": spark_partition_id()})
        .withColumn(
            "rank_no",
            dense_rank().over(Window.partitionBy(key, "_part").orderBy(*order)),
        )
        .filter(f"rank_no <= {count:d}")
        .dropDuplicates([key, "_part", id_col])
    )
    return (
        candidates.repartition(key)
        .dropDuplicates([key, id_col])
        .withColumn(
            "rank_no", row_number().over(Window.partitionBy(key).orderBy(*order))
        )
        .filter(f"rank_no <= {count:d}")
        .drop("_score", "_part")
    )


def estimate_distinct_locations(
    rows: DataFrame, key: str, coordinate_cols: Sequence[str]
) -> DataFrame:
    """Return each key's exact row count (``n_rows``) and HyperLogLog distinct location count (``n_locations``)."""
    # Adding zero normalises -0.0 to 0.0 so that both hash to the same value.
    location_hash = (
        "xxhash64("
        + ", ".join(f"{quoted(name)} + 0d" for name in coordinate_cols)
        + ")"
    )
    sketches = (
        rows.withColumn("_part", expr(f"spark_partition_id() DIV {SKETCH_FAN_IN}"))
        .groupBy(key, "_part")
        .agg(
            *named(
                _n="count(*)", _sketch=f"hll_sketch_agg({location_hash}, {SKETCH_BITS})"
            )
        )
    )
    estimate = (
        "greatest(1, least(sum(_n), hll_sketch_estimate(hll_union_agg(_sketch))))"
    )
    return sketches.groupBy(key).agg(*named(n_rows="sum(_n)", n_locations=estimate))
