"""Train one small network per group, for high-cardinality and possibly skewed keys.

Training is implemented once, as passes that aggregate blocks of rows from many groups at a time. Each regular group
is shuffled to a single task, where a pass is a local function call. Hot groups are never co-located: for them a
pass is a distributed reduction. Both paths produce the same networks.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bellfield.errors import InvalidSettingsError
from bellfield.functions.batches import to_list_array, scatter_with_nulls
from bellfield.functions.blocks import Block, to_block
from bellfield.functions.kernels import gaussian, squared_norms
from bellfield.operators.clusters import (
    Clusters,
    ClusterStats,
    merge_tallies,
    compute_cluster_stats,
)
from bellfield.operators.hot_groups import HotGroups, find_hot_groups
from bellfield.operators.kmeans import CenterSearch
from bellfield.operators.samples import Samples, add
from bellfield.operators.seeding import draw, merge_draws
from bellfield.operators.training import FitConfig
from bellfield.operators.units import check_width_factor, impute_degenerate_radii
from bellfield.parallelism import task_count
from bellfield.sources.storage import new_folder
from bellfield.sources.tables import NETWORK_FIELDS

CANDIDATES_PER_CENTER = 5
# Hot groups are trained in waves of about this size, which bounds the data a pass sends and returns.
GROUPS_PER_WAVE = 4096
ROWS_PER_STEP = 1 << 16
_SCHEMA = (
    f"tag bigint, n_points bigint, status string, {NETWORK_FIELDS}, train_rmse double"
)

# Aggregates all rows with ``(summarize, merge)``. The rows' tags are zero-based group indices.
AggregateFn = Callable[[Callable[[Block], Any], Callable[[Any, Any], Any]], Any]
# Takes group keys and an ``AggregateFn`` over their rows, and returns one ``_SCHEMA`` row per group.
Trainer = Callable[[np.ndarray, AggregateFn], pa.RecordBatch]


def _group_sq_distances(centers: np.ndarray, block: Block) -> np.ndarray:
    return squared_norms(centers[block.tags] - block.points[:, None, :])


def _aggregate_cluster_stats(centers: np.ndarray, block: Block) -> ClusterStats:
    n_groups, n_units, _ = centers.shape
    sq_dist = _group_sq_distances(centers, block)
    nearest_unit = sq_dist.argmin(axis=1)
    min_sq_dist = sq_dist[np.arange(len(nearest_unit)), nearest_unit]
    return compute_cluster_stats(
        block.points,
        block.tags * n_units + nearest_unit,
        min_sq_dist,
        n_groups * n_units,
    )


def _farthest_first(
    candidates: np.ndarray, counts: np.ndarray, n_centers: int
) -> np.ndarray:
    """Select each group's initial centers by farthest-first traversal, starting from its first candidate."""
    positions = np.minimum(np.arange(counts.max()), counts[:, None] - 1)
    pool = candidates[(np.cumsum(counts) - counts)[:, None] + positions]
    centers, sq_dist = [pool[:, 0]], np.inf
    while len(centers) < n_centers:
        sq_dist = np.minimum(sq_dist, squared_norms(pool - centers[-1][:, None, :]))
        centers.append(pool[np.arange(len(pool)), sq_dist.argmax(axis=1)])
    return np.stack(centers, axis=1)


def _run_group_kmeans(
    run: AggregateFn, centers: np.ndarray, is_eligible: np.ndarray, search: CenterSearch
) -> Clusters:
    """Run k-means on the eligible groups. Each stops independently, so other groups cannot affect its result."""
    remaining_iters = np.where(is_eligible, search.max_iter, 0)
    while True:
        clusters = Clusters(
            centers, *run(partial(_aggregate_cluster_stats, centers), merge_tallies)
        )
        is_active = (
            (remaining_iters > 0)
            & (clusters.shift > 0)
            & (clusters.gain >= search.min_gain)
        )
        if not is_active.any():
            return clusters
        centers = np.where(is_active[:, None, None], clusters.means, centers)
        remaining_iters = np.where(
            is_active & (clusters.shift > search.tol), remaining_iters - 1, 0
        )


def _design_columns(
    clusters: Clusters,
    sigma: np.ndarray,
    intercepts: np.ndarray,
    weights: np.ndarray,
    block: Block,
) -> list[np.ndarray]:
    """Return one activation column per unit of each row's group, followed by the residual column."""
    group_indices = block.tags
    activations = (
        gaussian(_group_sq_distances(clusters.centers, block), sigma[group_indices])
        * (clusters.counts > 0)[group_indices]
    )
    residual = (
        block.labels
        - intercepts[group_indices]
        - np.einsum("ij,ij->i", activations, weights[group_indices])
    )
    return [*np.ascontiguousarray(activations.T), residual]


def _group_gram_matrices(
    clusters: Clusters, sigma: np.ndarray, intercepts: np.ndarray, block: Block
) -> np.ndarray:
    """Compute each group's Gram matrix of unit activations, augmented with the residual at zero weights."""
    columns = _design_columns(clusters, sigma, intercepts, np.zeros_like(sigma), block)
    gram = np.empty((len(sigma), len(columns), len(columns)))
    for i, j in combinations_with_replacement(range(len(columns)), 2):
        gram[:, i, j] = gram[:, j, i] = np.bincount(
            block.tags, columns[i] * columns[j], len(sigma)
        )
    return gram


def _residual_products(
    clusters: Clusters,
    sigma: np.ndarray,
    intercepts: np.ndarray,
    weights: np.ndarray,
    block: Block,
) -> np.ndarray:
    """Compute each column's dot product with the residual, per group. Only these products depend on the weights."""
    columns = _design_columns(clusters, sigma, intercepts, weights, block)
    return np.column_stack(
        [
            np.bincount(block.tags, column * columns[-1], len(sigma))
            for column in columns
        ]
    )


def _solve_group_weights(
    run: AggregateFn, clusters: Clusters, sigma: np.ndarray, intercepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return weights and total squared error per group. One step of iterative refinement corrects rounding errors."""
    gram = run(partial(_group_gram_matrices, clusters, sigma, intercepts), add)
    inverse = np.linalg.pinv(gram[:, :-1, :-1], hermitian=True)
    weights = np.einsum("gij,gj->gi", inverse, gram[:, :-1, -1])
    residual_products = run(
        partial(_residual_products, clusters, sigma, intercepts, weights), add
    )
    moments = residual_products[:, :-1]
    squared_error = residual_products[:, -1]
    correction = np.einsum("gij,gj->gi", inverse, moments)
    return weights + correction, np.maximum(
        squared_error - (correction * moments).sum(axis=1), 0.0
    )


def _build_network_batch(
    keys: np.ndarray,
    run: AggregateFn,
    clusters: Clusters,
    is_eligible: np.ndarray,
    width_factor: float,
    intercepts: np.ndarray,
) -> pa.RecordBatch:
    """Build one ``_SCHEMA`` row per group, fitting widths and weights for the eligible groups."""
    radius, is_degenerate = impute_degenerate_radii(
        clusters.centers, clusters.sum_sq_dist / np.maximum(clusters.counts, 1)
    )
    fitted = is_eligible & ~is_degenerate.all(axis=1)
    sigma = np.where(fitted[:, None], width_factor * radius, 1.0)
    weights, squared_error = _solve_group_weights(run, clusters, sigma, intercepts)

    n_points = clusters.counts.sum(axis=1)
    non_empty = clusters.counts[fitted] > 0
    widths = to_list_array(sigma[fitted], non_empty)
    network_columns = {
        "intercept": pa.array(intercepts[fitted]),
        "centers": pa.ListArray.from_arrays(
            widths.offsets, to_list_array(clusters.centers[fitted][non_empty])
        ),
        "sigma": widths,
        "coefficients": to_list_array(weights[fitted], non_empty),
        "train_rmse": pa.array(np.sqrt(squared_error / n_points)[fitted]),
    }
    status = np.select([fitted, is_eligible], ["fitted", "no_width"], "too_few")
    return pa.record_batch(
        {"tag": keys, "n_points": n_points, "status": status}
        | {
            name: scatter_with_nulls(values, fitted)
            for name, values in network_columns.items()
        }
    )


def _with_group_indices(block: Block, keys: np.ndarray) -> Block:
    return Block(block.points, block.labels, np.searchsorted(keys, block.tags))


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by tag so that no group spans two batches."""
    pending = []
    for batch in batches:
        tags = batch["tag"].to_numpy()
        last_group_start = np.searchsorted(tags, tags[-1])
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        elif pending and pending[0]["tag"][0].as_py() != tags[0]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _fit_regular_groups(df: DataFrame, dimension: int, trainer: Trainer) -> DataFrame:
    def fit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = np.unique(batch["tag"])
        blocks = list(
            _with_group_indices(to_block(batch, dimension), keys).slices(
                dimension, ROWS_PER_STEP
            )
        )
        return trainer(
            keys, lambda summarize, merge: reduce(merge, map(summarize, blocks))
        )

    partitioned_df = df.repartition(
        task_count(df.sparkSession), "tag"
    ).sortWithinPartitions("tag")
    return partitioned_df.mapInArrow(
        lambda batches: map(fit_batch, _rebatch_by_group(batches)), _SCHEMA
    )


def _fit_hot_batch(
    df: DataFrame, keys: np.ndarray, dimension: int, trainer: Trainer
) -> DataFrame:
    with Samples(df, label="label", tag="tag", dimension=dimension).cached() as samples:
        networks = trainer(
            keys,
            lambda summarize, merge: samples.reduce(
                lambda block: summarize(_with_group_indices(block, keys)), merge
            ),
        )
    return df.sparkSession.createDataFrame(pa.table(networks), _SCHEMA)


def _fit_hot_groups(
    df: DataFrame, hot: HotGroups, dimension: int, trainer: Trainer
) -> DataFrame:
    spark = df.sparkSession
    staging_dir = new_folder(spark, "hot-group-networks")
    n_waves = math.ceil(hot.n_groups / GROUPS_PER_WAVE)
    wave_expr = expr(f"pmod(xxhash64(tag), {n_waves})")
    df = df.withColumn("wave", wave_expr)
    groups_df = hot.sizes.withColumn("wave", wave_expr)
    if n_waves > 1:
        df.write.partitionBy("wave").parquet(f"{staging_dir}/rows")
        df = spark.read.parquet(f"{staging_dir}/rows")
    for wave in range(n_waves):
        keys = np.sort(groups_df.filter(f"wave = {wave}").toArrow()["tag"].to_numpy())
        if len(keys):
            networks_df = _fit_hot_batch(
                df.filter(f"wave = {wave}"), keys, dimension, trainer
            )
            networks_df.write.parquet(f"{staging_dir}/networks", mode="append")
    return spark.read.schema(_SCHEMA).parquet(f"{staging_dir}/networks")


def _fit_groups(samples: Samples, trainer: Trainer, limit: int | None) -> DataFrame:
    keyed_df = samples.rows.filter("tag IS NOT NULL")
    if (hot := find_hot_groups(keyed_df, "tag", limit)) is None:
        return _fit_regular_groups(keyed_df, samples.dimension, trainer)
    regular_df, hot_df = hot.split(keyed_df)
    networks_df = _fit_regular_groups(regular_df, samples.dimension, trainer)
    return networks_df.unionByName(
        _fit_hot_groups(hot_df, hot, samples.dimension, trainer)
    )


def fit_per_group_with_centers(
    df: DataFrame,
    key: str,
    get_centers: Callable[[np.ndarray], np.ndarray],
    width_factor: float,
    min_points: int,
    dimension: int,
    limit: int | None = None,
) -> DataFrame:
    """Like ``fit_per_group``, but with fixed ``groups x units x dimension`` centers from ``get_centers(keys)``.

    A group needs at least ``min_points`` rows of ``features`` and ``label``. Its mean label is used as its intercept.
    """
    check_width_factor(width_factor)

    def train(keys: np.ndarray, run: AggregateFn) -> pa.RecordBatch:
        centers = get_centers(keys)
        cluster_stats, label_sums = run(
            lambda block: (
                _aggregate_cluster_stats(centers, block),
                np.bincount(block.tags, block.labels, len(keys)),
            ),
            lambda left, right: (merge_tallies(left[0], right[0]), left[1] + right[1]),
        )
        clusters = Clusters(centers, *cluster_stats)
        n_points = clusters.counts.sum(axis=1)
        return _build_network_batch(
            keys,
            run,
            clusters,
            n_points >= min_points,
            width_factor,
            label_sums / n_points,
        )

    samples = Samples(df, label="label", tag=key, dimension=dimension)
    return _fit_groups(samples, train, limit).withColumnRenamed("tag", key)


def fit_per_group(
    df: DataFrame,
    key: str,
    config: FitConfig,
    min_locations: int,
    features: str = "features",
    label: str = "label",
    dimension: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Train a small network for each non-null integer key, using only that group's rows.

    Returns one row per group with ``n_points``, ``status``, the network's fields and ``train_rmse``. The status
    is 'too_few' below ``min_locations`` distinct points, 'no_width' if all radii are degenerate, otherwise 'fitted'.
    The remaining columns are null for unfitted groups. No task receives more than ``limit`` rows of one group.
    """
    if config.search.start is not None:
        raise InvalidSettingsError(
            "each group finds its own centres, so none can be supplied"
        )
    search = config.search

    def train(keys: np.ndarray, run: AggregateFn) -> pa.RecordBatch:
        # The sample is deduplicated, so it also identifies exactly which groups have too few distinct points.
        sample_size = max(min_locations, CANDIDATES_PER_CENTER * search.n_centers)
        group_indices, _, candidates = run(
            lambda block: draw(block.points, sample_size, search.seed, block.tags),
            partial(merge_draws, count=sample_size),
        )
        n_sampled = np.bincount(group_indices, minlength=len(keys))
        is_eligible = n_sampled >= min_locations
        clusters = _run_group_kmeans(
            run,
            _farthest_first(candidates, n_sampled, search.n_centers),
            is_eligible,
            search,
        )
        return _build_network_batch(
            keys, run, clusters, is_eligible, config.width_factor, np.zeros(len(keys))
        )

    samples = Samples(df, features, label, tag=key, dimension=dimension)
    return _fit_groups(samples, train, limit).withColumnRenamed("tag", key)
