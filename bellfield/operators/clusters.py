"""Nearest-centre assignment and per-cluster statistics."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from bellfield.functions.blocks import Block
from bellfield.functions.columns import feature_vectors, named, unpack_struct
from bellfield.functions.kernels import nearest, squared_norms
from bellfield.functions.scoring import nearest_center
from bellfield.operators.samples import Samples, each

# Per cluster: point count, centroid and sum of squared distances to the centre.
ClusterStats = tuple[np.ndarray, np.ndarray, np.ndarray]


def assign(
    df: DataFrame, centers: np.ndarray, features_col: str = "features"
) -> DataFrame:
    """Add ``unit_id``, ``sq_dist`` and ``center`` of each row's nearest centre, without a shuffle."""
    return df.select(
        "*",
        unpack_struct(
            nearest_center(feature_vectors(df, features_col), centers, center=centers)
        ),
    )


def spread(
    df: DataFrame, centers: np.ndarray, features_col: str = "features"
) -> DataFrame:
    """Return the point count and the mean and max squared distance per non-empty cluster. Supports streaming."""
    aggregates = named(
        n_points="count(*)", mean_sq_dist="avg(sq_dist)", max_sq_dist="max(sq_dist)"
    )
    assigned_df = df.select(
        unpack_struct(nearest_center(feature_vectors(df, features_col), centers))
    )
    return assigned_df.groupBy("unit_id").agg(*aggregates)


def compute_cluster_stats(
    points: np.ndarray,
    unit_ids: np.ndarray,
    sq_dist: np.ndarray,
    n_units: int,
    frequencies: np.ndarray | None = None,
) -> ClusterStats:
    """Aggregate assigned points per cluster, weighted by ``frequencies`` (rows per point) if given.

    Means are computed relative to one cluster member, so the mean of identical points is exactly that point.
    """

    def sum_by_cluster(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            unit_ids, values if frequencies is None else values * frequencies, n_units
        )

    counts = np.bincount(unit_ids, frequencies, n_units)
    anchor_indices = np.zeros(n_units, np.intp)
    anchor_indices[unit_ids] = np.arange(len(unit_ids))
    anchors = points[anchor_indices]
    offsets = np.column_stack(
        [
            sum_by_cluster(coords - anchor[unit_ids])
            for coords, anchor in zip(points.T, anchors.T)
        ]
    )
    return (
        counts,
        anchors + offsets / np.maximum(counts, 1)[:, None],
        sum_by_cluster(sq_dist),
    )


def merge_tallies(left: ClusterStats, right: ClusterStats) -> ClusterStats:
    """Merge the cluster statistics of two disjoint sets of rows."""
    (left_counts, left_means, left_sq), (right_counts, right_means, right_sq) = (
        left,
        right,
    )
    counts = left_counts + right_counts
    merged_means = (
        left_means
        + (right_means - left_means) * (right_counts / np.maximum(counts, 1))[:, None]
    )
    return (
        counts,
        np.where(left_counts[:, None] > 0, merged_means, right_means),
        left_sq + right_sq,
    )


@dataclass(eq=False)
class Clusters:
    """Cluster centres and their statistics. The mean of an empty cluster defaults to its centre.

    The arrays may have a leading batch axis over independent sets of centres.
    """

    centers: np.ndarray
    counts: np.ndarray
    means: np.ndarray
    sum_sq_dist: np.ndarray

    def __post_init__(self) -> None:
        self.counts = self.counts.astype(np.int64).reshape(self.centers.shape[:-1])
        self.sum_sq_dist = self.sum_sq_dist.reshape(self.counts.shape)
        self.means = np.where(
            self.counts[..., None] > 0,
            self.means.reshape(self.centers.shape),
            self.centers,
        )

    @property
    def cost(self) -> np.ndarray:
        """Total squared distance of the rows to their centres."""
        return self.sum_sq_dist.sum(axis=-1)

    @property
    def shift(self) -> np.ndarray:
        """Maximum distance between a centre and its cluster mean."""
        return np.sqrt(squared_norms(self.means - self.centers).max(axis=-1))

    @property
    def gain(self) -> np.ndarray:
        """Relative cost reduction from moving every centre to its cluster mean."""
        cost_reduction = (self.counts * squared_norms(self.means - self.centers)).sum(
            axis=-1
        )
        return cost_reduction / np.where(self.cost > 0, self.cost, 1.0)


def measure_center_sets(
    samples: Samples, center_sets: Sequence[np.ndarray], allow_empty: bool = False
) -> list[Clusters]:
    """Compute cluster statistics for each set of centres in a single pass."""

    def summarize(block: Block) -> list[ClusterStats]:
        points = block.points
        return [
            compute_cluster_stats(
                points, *nearest(points, centers), len(centers), block.copies
            )
            for centers in center_sets
        ]

    empty_stats = [
        (np.zeros(len(centers)), centers, np.zeros(len(centers)))
        for centers in center_sets
    ]
    stats_per_set = samples.reduce(
        summarize,
        each(merge_tallies),
        if_empty=empty_stats if allow_empty else None,
        summary_bytes=sum(2 * centers.nbytes for centers in center_sets),
    )
    return [
        Clusters(centers, *stats) for centers, stats in zip(center_sets, stats_per_set)
    ]


def measure_clusters(
    samples: Samples, centers: np.ndarray, allow_empty: bool = False
) -> Clusters:
    """Assign rows to their nearest centre and compute cluster statistics in a single pass."""
    return measure_center_sets(samples, [centers], allow_empty)[0]
