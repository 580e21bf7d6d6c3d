"""Silhouette scores for measuring cluster separation, using squared Euclidean distance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bellfield.functions.columns import named, unpack_struct
from bellfield.functions.kernels import nearest, squared_distances, squared_norms
from bellfield.functions.scoring import (
    with_row_slicing,
    apply_point_function,
    to_struct_array,
)
from bellfield.operators.clusters import measure_clusters
from bellfield.operators.samples import Samples


def compute_silhouettes(samples: Samples, centers: np.ndarray) -> DataFrame:
    """Compute ``n_points`` and the mean and minimum silhouette score of each non-empty cluster in two passes.

    A row's mean squared distance to a cluster's points equals its squared distance to their centroid plus their
    variance, so the result is exact without computing pairwise distances between rows.
    """
    clusters = measure_clusters(samples, centers, allow_empty=True)
    counts, means = clusters.counts, clusters.means
    variance = np.maximum(
        clusters.sum_sq_dist / np.maximum(counts, 1) - squared_norms(means - centers),
        0.0,
    )
    variance[counts == 0] = np.inf

    def score_points(points: np.ndarray) -> pa.Array:
        unit_ids, _ = nearest(points, centers)
        assigned_idx = np.arange(len(points)), unit_ids
        mean_sq_dist = squared_distances(points, means) + variance
        intra_dist = (
            mean_sq_dist[assigned_idx]
            * counts[unit_ids]
            / np.maximum(counts[unit_ids] - 1, 1)
        )
        mean_sq_dist[assigned_idx] = np.inf
        inter_dist = mean_sq_dist.min(axis=1)
        max_dist = np.maximum(intra_dist, inter_dist)
        is_defined = (counts[unit_ids] > 1) & (max_dist > 0) & np.isfinite(max_dist)
        silhouette = np.divide(
            inter_dist - intra_dist,
            max_dist,
            out=np.zeros(len(points)),
            where=is_defined,
        )
        return to_struct_array(unit_id=unit_ids.astype(np.int32), silhouette=silhouette)

    schema = "unit_id int, silhouette double"
    scores = apply_point_function(
        "features",
        samples.dimension,
        schema,
        with_row_slicing(len(centers), score_points),
    )
    aggs = named(
        n_points="count(*)",
        mean_silhouette="avg(silhouette)",
        min_silhouette="min(silhouette)",
    )
    return samples.rows.select(unpack_struct(scores)).groupBy("unit_id").agg(*aggs)
