"""Fit network weights jointly with one additive offset per group, for any number of groups.

The offsets are never added to the design matrix. Centring activations and labels within each group leaves a problem
in the weights alone (the Frisch-Waugh-Lovell theorem), and a group's offset is then its mean residual. Groups can be
aggregated in two stages by applying the same centring step to their partial means.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from bellfield.errors import EmptyInputError
from bellfield.functions.batches import to_list_array
from bellfield.functions.blocks import Block, read_blocks
from bellfield.functions.scoring import apply_point_function
from bellfield.network import Network
from bellfield.operators.hot_groups import HotGroups, find_hot_groups
from bellfield.operators.least_squares import Designs, factorize
from bellfield.operators.samples import Samples
from bellfield.parallelism import task_count
from bellfield.sources.storage import materialize, scratch_tables

ROWS_PER_STEP = 4096
# Tagged rows hold a group mean, with its row count in ``label``. Rows with a null tag belong to the centred problem.
_PARTIALS_SCHEMA = "features array<double>, label double, tag bigint"


@dataclass(eq=False)
class OffsetFit:
    """The fitted network, its RMSE, and a DataFrame of ``n_points``, ``is_anchor`` and ``offset`` per key."""

    network: Network
    rmse: float
    offsets: DataFrame


def _to_partials_batch(
    matrix: np.ndarray, counts: np.ndarray, tags: np.ndarray | None
) -> pa.RecordBatch:
    tags = pa.nulls(len(matrix), pa.int64()) if tags is None else tags
    return pa.record_batch(
        {"features": to_list_array(matrix), "label": counts, "tag": tags}
    )


def _centred(
    rows: DataFrame,
    dimension: int,
    expand: Callable[[Block], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Reduce each partition to one mean per tag and the R factor (from QR) of the deviations from those means.

    ``expand`` maps a block to a matrix and the number of input rows that each matrix row represents.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r_factor, pending_group = [], None
        for block in read_blocks(batches, dimension):
            for chunk in block.slices(ROWS_PER_STEP, ROWS_PER_STEP):
                matrix, counts, tags = (*expand(chunk), chunk.tags)
                if pending_group:
                    matrix, counts, tags = map(
                        np.concatenate, zip(pending_group, (matrix, counts, tags))
                    )
                tags, starts, group_idx = np.unique(
                    tags, return_index=True, return_inverse=True
                )
                # Subtract each group's first row so that columns constant within a group become exactly zero.
                shifted = matrix - matrix[starts][group_idx]
                group_counts = np.add.reduceat(counts, starts)
                shifted_means = (
                    np.add.reduceat(shifted * counts[:, None], starts)
                    / group_counts[:, None]
                )
                deviations = (shifted - shifted_means[group_idx]) * np.sqrt(counts)[
                    :, None
                ]
                r_factor = [np.linalg.qr(np.vstack([*r_factor, deviations]), mode="r")]
                group_stats = matrix[starts] + shifted_means, group_counts, tags
                yield _to_partials_batch(*(column[:-1] for column in group_stats))
                pending_group = [column[-1:] for column in group_stats]
        if pending_group:
            yield _to_partials_batch(*pending_group)
            yield _to_partials_batch(r_factor[0], np.ones(len(r_factor[0])), None)

    return rows.sortWithinPartitions("tag").mapInArrow(
        reduce_partition, _PARTIALS_SCHEMA
    )


def _repartition_by_group(rows: DataFrame, hot: HotGroups) -> DataFrame:
    """Repartition by group in one scan, salting hot groups into buckets of about ``ROWS_PER_STEP`` rows."""
    # The salt is null for regular groups and stable across task retries. The partition ID spreads duplicate rows.
    salt = expr(
        f"pmod(xxhash64(features, label, spark_partition_id()), ceil(n_rows / {ROWS_PER_STEP}))"
    )
    # Double the partition count so that rows from hot groups do not increase the amount each task has to sort.
    return (
        hot.join(rows, hot.sizes, "left")
        .repartition(2 * task_count(rows.sparkSession), "tag", salt)
        .drop("n_rows")
    )


def fit_group_offsets(
    rows: DataFrame,
    key: str,
    network: Network,
    features: str = "features",
    label: str = "label",
    limit: int | None = None,
) -> OffsetFit:
    """Refit the weights of ``network`` on finite rows, with an offset for each non-null integer key.

    The largest group (ties broken by lowest key) is the anchor and has offset 0. If the solution is not unique, the
    minimum-norm weights are used. Groups with more than ``limit`` rows are partially aggregated across tasks.
    """
    spark = rows.sparkSession
    n_cols = network.n_units + 1
    keyed = Samples(rows, features, label, tag=key).rows.filter("tag IS NOT NULL")
    hot = find_hot_groups(keyed, "tag", limit)
    partitioned = (
        _repartition_by_group(keyed, hot)
        if hot
        else keyed.repartition(task_count(spark), "tag")
    )

    def with_activations(block: Block) -> tuple[np.ndarray, np.ndarray]:
        return np.column_stack(
            [network.activations(block.points), block.labels]
        ), np.ones(len(block.points))

    with scratch_tables(spark, "group-offsets") as checkpoint:
        partials = checkpoint(
            _centred(partitioned, network.dimension, with_activations)
        )
        if hot:
            regular_partials, hot_partials = hot.split(partials)
            merged = _centred(
                hot_partials.repartition("tag"),
                n_cols,
                lambda block: (block.points, block.labels),
            )
            partials = checkpoint(regular_partials.unionByName(merged))
        means = partials.filter("tag IS NOT NULL")
        n_rows, anchor = means.selectExpr(
            "sum(label)", "min(struct(-label, tag)).tag"
        ).first()
        if anchor is None:
            raise EmptyInputError
        # The anchor has no offset to absorb its mean, so include that mean with the centred rows (whose label is 1).
        centered = partials.filter(isnull("tag") | (col("tag") == anchor))
        centered = centered.selectExpr(
            "transform(features, value -> value * sqrt(label)) AS features"
        )
        [problem] = factorize(
            Samples(centered, dimension=n_cols),
            Designs([n_cols - 1], lambda block: [block.points]),
        )
        weights = problem.weights()
        mean_residual = apply_point_function(
            "features",
            n_cols,
            "double",
            lambda mean: pa.array(mean @ np.append(-weights, 1.0)),
        )
        offsets = means.select(
            col("tag").alias(key),
            col("label").cast("bigint").alias("n_points"),
            (col("tag") == anchor).alias("is_anchor"),
            when(col("tag") == anchor, 0.0).otherwise(mean_residual).alias("offset"),
        )
        rmse = float(np.linalg.norm(problem.residual(weights)) / np.sqrt(n_rows))
        return OffsetFit(
            network.with_weights(weights), rmse, materialize(offsets, "group-offsets")
        )
