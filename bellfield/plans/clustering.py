"""Queries for fitting centers, assigning rows to clusters and deriving unit widths."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from bellfield.operators.activations import (
    with_design_vectors,
    with_assigned_activation,
)
from bellfield.operators.clusters import assign, measure_clusters, spread
from bellfield.operators.kmeans import (
    CenterSearch,
    compute_cost_history,
    find_clusters,
    refine_with_checkpoints,
)
from bellfield.operators.samples import Samples
from bellfield.operators.silhouette import compute_silhouettes
from bellfield.operators.units import Units
from bellfield.plans import sql_parts as sql
from bellfield.plans.inputs import (
    CENTER_XY,
    SEED,
    SURFACE_UNITS,
    VECTOR_DIMENSION,
    WIDTH_FACTOR,
    load_center_set,
    heights,
    read_located_points,
    measured,
    positions,
    load_stored_network,
    vectors,
)
from bellfield.sources.storage import new_folder
from bellfield.sources.tables import table_from_columns


def kmeans_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit 200 k-means centers to the survey positions, stopping at convergence or the iteration limit."""
    with positions(spark, sf_dir).cached() as samples:
        [clusters] = find_clusters(samples, [CenterSearch(SURFACE_UNITS, SEED)])
    non_empty_ids = np.flatnonzero(clusters.counts)
    return table_from_columns(
        spark,
        "unit_id int, center_x double, center_y double, n_points bigint, sum_sq_dist double",
        unit_id=range(len(non_empty_ids)),
        center_x=clusters.centers[non_empty_ids, 0],
        center_y=clusters.centers[non_empty_ids, 1],
        n_points=clusters.counts[non_empty_ids],
        sum_sq_dist=clusters.sum_sq_dist[non_empty_ids],
    )


def refine_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine the 'medium' centers on the survey positions, checkpointing after every iteration."""
    initial_centers = load_center_set(spark, sf_dir, "medium")
    checkpoint_path = new_folder(spark, "refine-centers")
    clusters, n_iterations = refine_with_checkpoints(
        positions(spark, sf_dir), initial_centers, checkpoint_path
    )
    return table_from_columns(
        spark,
        "unit_id int, center_x double, center_y double, n_points bigint, n_rounds int",
        unit_id=range(len(initial_centers)),
        center_x=clusters.centers[:, 0],
        center_y=clusters.centers[:, 1],
        n_points=clusters.counts,
        n_rounds=n_iterations,
    )


def kmeans_cost_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report k-means cost per iteration on the feature vectors from the 'vector' centers, to assess convergence."""
    samples = Samples(vectors(spark, sf_dir), dimension=VECTOR_DIMENSION)
    return compute_cost_history(samples, load_center_set(spark, sf_dir, "vector"))


def assign_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nearest 'fine' center and its squared distance for each survey row with finite coordinates."""
    assigned = assign(
        read_located_points(spark, sf_dir, "survey_points"),
        load_center_set(spark, sf_dir, "fine"),
    )
    return assigned.selectExpr("point_id", "unit_id", *CENTER_XY, "sq_dist")


ASSIGN_CLUSTERS_SQL = f"""
SELECT point_id, unit_id, center[1] AS center_x, center[2] AS center_y, sq_dist
FROM {sql.with_nearest_center(sql.with_finite_xy("survey_points"), "fine")}"""


def assign_clusters_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each resample point to one of the thousands of 'terrain_large' centers.

    An approximate nearest neighbor would suffice, but bounding-box pruning makes the exact search just as cheap.
    """
    centers = load_stored_network(spark, sf_dir, "terrain_large").centers
    assigned = assign(read_located_points(spark, sf_dir, "resample_points"), centers)
    return assigned.select("target_id", "x", "y", "unit_id", "sq_dist")


def cluster_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the dispersion of the feature vectors in each non-empty 'vector' cluster."""
    return spread(vectors(spark, sf_dir), load_center_set(spark, sf_dir, "vector"))


CLUSTER_SPREAD_SQL = f"""
SELECT unit_id, count(*) AS n_points, avg(sq_dist) AS mean_sq_dist, max(sq_dist) AS max_sq_dist
FROM {sql.with_nearest_center(sql.VECTORS, "vector", VECTOR_DIMENSION)} GROUP BY unit_id"""


def cluster_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-cluster silhouette scores for the feature vectors, using the 'vector' centers."""
    samples = Samples(vectors(spark, sf_dir), dimension=VECTOR_DIMENSION)
    return compute_silhouettes(samples, load_center_set(spark, sf_dir, "vector"))


def _units(samples: Samples, centers: np.ndarray) -> Units:
    return Units.of(measure_clusters(samples, centers, allow_empty=True), WIDTH_FACTOR)


def unit_widths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the unit table for the 'fine' centers: point count, dispersion and sigma of each non-empty cluster."""
    units = _units(
        positions(spark, sf_dir), load_center_set(spark, sf_dir, "fine")
    ).table(spark)
    return units.selectExpr(
        "unit_id", *CENTER_XY, "n_points", "mean_sq_dist", "degenerate", "sigma"
    )


UNIT_WIDTHS_SQL = f"""
SELECT unit_id, center[1] AS center_x, center[2] AS center_y, n_points, mean_sq_dist, degenerate, sigma
FROM {sql.widths(sql.with_finite_xy("survey_points"), "fine")}"""


def own_unit_activation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the activation of the assigned 'medium' unit for each survey row with finite coordinates."""
    centers = load_center_set(spark, sf_dir, "medium")
    units = _units(positions(spark, sf_dir), centers)
    activations = with_assigned_activation(
        read_located_points(spark, sf_dir, "survey_points"), centers, units
    )
    return activations.select("point_id", "unit_id", "sigma", "activation")


OWN_UNIT_ACTIVATION_SQL = f"""
SELECT point_id, unit_id, sigma, {sql.ACTIVATION} AS activation
FROM {sql.with_nearest_center(sql.with_finite_xy("survey_points"), "medium")}
JOIN {sql.widths(sql.with_finite_xy("survey_points"), "medium")} USING (unit_id)"""


def labeled_design(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 'coarse' unit activations of each labeled survey row, as features for a linear model."""
    centers = load_center_set(spark, sf_dir, "coarse")
    units = _units(heights(spark, sf_dir), centers)
    design = with_design_vectors(
        measured(spark, sf_dir, "survey_points"), centers, units
    )
    return design.selectExpr("point_id", "z AS label", "activations")


LABELED_DESIGN_SQL = f"""
WITH all_units AS (
    SELECT unit_id, center, sigma
    FROM (SELECT unnest(range(len(centers))) AS unit_id FROM center_sets WHERE set_name = 'coarse')
    LEFT JOIN {sql.widths(sql.measured("survey_points"), "coarse")} USING (unit_id))
SELECT point_id, z AS label,
       (SELECT list(coalesce(exp(-{sql.sq_dist()} / sigma ** 2), 0) ORDER BY unit_id) FROM all_units) AS activations
FROM {sql.measured("survey_points")}"""
