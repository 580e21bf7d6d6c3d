"""Queries that score data with stored networks and explain the predictions."""

from pyspark.sql import DataFrame, SparkSession

from bellfield.functions.columns import feature_vectors, unpack_struct
from bellfield.functions.scoring import (
    gradient,
    largest_contributions,
    most_active_unit,
    prediction,
)
from bellfield.jobs.surface import with_predicted_heights
from bellfield.operators.activations import explode_activations
from bellfield.operators.as_of import Timeline, join_as_of
from bellfield.operators.stored_networks import (
    predict_with_row_network,
    filter_valid_networks,
)
from bellfield.plans import sql_parts as sql
from bellfield.plans.inputs import (
    SPARSE_DIMENSION,
    VECTOR_DIMENSION,
    read_located_points,
    load_stored_network,
)
from bellfield.sources.storage import new_folder, overwrite_table
from bellfield.sources.tables import read_table

PREVIEW_ROWS = 20
MILLIMETRE = 0.001


def score_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every request with 'terrain' and write the results. The prediction is null if x or y is not finite."""
    scored = with_predicted_heights(
        read_table(spark, sf_dir, "resample_points"),
        load_stored_network(spark, sf_dir, "terrain"),
    )
    stored = overwrite_table(scored, f"{new_folder(spark, 'score-points')}/scored")
    return stored.select("target_id", "survey_id", "x", "y", "z", "prediction")


SCORE_POINTS_SQL = f"""
SELECT target_id, survey_id, x, y, z, prediction FROM resample_points
LEFT JOIN (SELECT target_id, prediction FROM {sql.scored(sql.with_finite_xy("resample_points"))}) USING (target_id)"""


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the 20 earliest requests with 'terrain' as a preview before a full run."""
    earliest = (
        read_table(spark, sf_dir, "resample_points")
        .orderBy("requested_at", "target_id")
        .limit(PREVIEW_ROWS)
    )
    row_number_expr = "row_number() OVER (ORDER BY requested_at, target_id) AS row_no"
    numbered = earliest.selectExpr(row_number_expr, "target_id", "x", "y", "z")
    return with_predicted_heights(
        numbered, load_stored_network(spark, sf_dir, "terrain")
    )


PREVIEW_ROWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY requested_at, target_id))::INT AS row_no, target_id, x, y, z, prediction
FROM ({SCORE_POINTS_SQL}) JOIN (SELECT target_id, requested_at FROM resample_points) USING (target_id)
ORDER BY row_no LIMIT {PREVIEW_ROWS}"""


def score_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every feature row with the 'vector' model. The prediction is null for invalid vectors."""
    network = load_stored_network(spark, sf_dir, "vector")
    return read_table(spark, sf_dir, "feature_rows").withColumn(
        "prediction", prediction("features", network)
    )


SCORE_FEATURE_VECTORS_SQL = f"""
SELECT row_id, features, label, prediction FROM feature_rows
LEFT JOIN (SELECT row_id, prediction FROM {sql.scored(sql.VECTORS, "vector", VECTOR_DIMENSION)}) USING (row_id)"""


def score_sparse_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every sparse row with the 'sparse' model. The prediction is null for malformed vectors."""
    sparse_rows = read_table(spark, sf_dir, "sparse_rows")
    network = load_stored_network(spark, sf_dir, "sparse")
    return sparse_rows.select(
        "row_id",
        prediction(feature_vectors(sparse_rows, "features"), network).alias(
            "prediction"
        ),
    )


SCORE_SPARSE_VECTORS_SQL = f"""
WITH dense AS (
    SELECT row_id, [coalesce(entries[list_position(indices, i)], 0) FOR i IN range({SPARSE_DIMENSION})] AS features
    FROM (SELECT row_id, features.* FROM sparse_rows)
    WHERE dim = {SPARSE_DIMENSION} AND len(indices) = len(entries) AND {sql.all_finite("entries")}
      AND indices = list_filter(range({SPARSE_DIMENSION}), lambda i: list_contains(indices, i)))
SELECT row_id, prediction FROM sparse_rows
LEFT JOIN {sql.scored("dense", "sparse", SPARSE_DIMENSION)} USING (row_id)"""


def score_large_model_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score requests with 'terrain_large' to a 1 mm tolerance, evaluating only the units near each point."""
    height = prediction(
        "features",
        load_stored_network(spark, sf_dir, "terrain_large"),
        tolerance=MILLIMETRE,
    )
    return read_located_points(spark, sf_dir, "resample_points").select(
        "target_id", "x", "y", height.alias("prediction")
    )


def score_by_survey_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each request with its survey's latest valid model at request time, using an as-of join."""
    requests = read_located_points(spark, sf_dir, "resample_points").drop(
        "z", "features"
    )
    model_versions = filter_valid_networks(
        read_table(spark, sf_dir, "survey_models"), dimension=2
    )
    joined = join_as_of(
        Timeline(requests, "survey_id", "requested_at", "target_id"),
        Timeline(model_versions, "survey_id", "saved_at", "model_id"),
    )
    return joined.select(
        "target_id",
        "version.model_id",
        predict_with_row_network("version", ["x", "y"]).alias("prediction"),
    )


SCORE_BY_SURVEY_MODEL_SQL = f"""
WITH sound AS (
    SELECT * FROM survey_models
    WHERE len(centers) > 0 AND len(centers) = len(sigma) AND len(sigma) = len(coefficients)
      AND len(list_filter(centers, lambda c: len(c) = 2)) = len(centers) AND list_min(sigma) > 0
      AND {sql.all_finite("flatten(centers) || sigma || coefficients || [intercept]")})
SELECT target_id, model_id, intercept + list_sum(list_transform(
           list_zip(centers, sigma, coefficients),
           lambda unit: unit[3] * exp(-((x - unit[1][1]) ** 2 + (y - unit[1][2]) ** 2) / unit[2] ** 2))) AS prediction
FROM {sql.with_finite_xy("resample_points")} request
LEFT JOIN sound ON sound.survey_id = request.survey_id AND saved_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY saved_at DESC, model_id DESC) = 1"""


def activations_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the squared distance and activation per 'terrain_small' unit for each request with finite x and y."""
    network = load_stored_network(spark, sf_dir, "terrain_small")
    activations = explode_activations(
        read_located_points(spark, sf_dir, "resample_points"), network
    )
    return activations.select("target_id", "unit_id", "sq_dist", "activation")


ACTIVATIONS_LONG_SQL = f"""
SELECT target_id, unit_id, sq_dist, activation
FROM {sql.with_activations(sql.with_finite_xy("resample_points"), "terrain_small")}"""


def top_contributing_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three unit contributions per 'terrain' prediction. Requests far from all units may have none."""
    top_units = largest_contributions(
        "features", load_stored_network(spark, sf_dir, "terrain"), count=3, floor=1e-9
    )
    return (
        read_located_points(spark, sf_dir, "resample_points")
        .select("target_id", unpack_struct(top_units))
        .selectExpr(
            "target_id",
            "prediction",
            "posexplode(arrays_zip(unit_ids, contributions)) AS (position, term)",
        )
        .selectExpr(
            "target_id",
            "position + 1 AS rank_no",
            "term.unit_ids AS unit_id",
            "term.contributions AS contribution",
            "prediction",
        )
    )


TOP_CONTRIBUTING_UNITS_SQL = f"""
SELECT target_id,
       (row_number() OVER (PARTITION BY target_id ORDER BY abs(weight * activation) DESC, unit_id))::INT AS rank_no,
       unit_id, weight * activation AS contribution,
       intercept + sum(weight * activation) OVER (PARTITION BY target_id) AS prediction
FROM {sql.with_activations(sql.with_finite_xy("resample_points"), "terrain")}
QUALIFY rank_no <= 3 AND abs(contribution) >= 1e-9"""


def extrapolated_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find requests more than one sigma from every 'terrain' unit, where predictions decay toward the intercept."""
    nearest_unit = most_active_unit(
        "features", load_stored_network(spark, sf_dir, "terrain")
    )
    requests = read_located_points(spark, sf_dir, "resample_points")
    return requests.select("target_id", "x", "y", unpack_struct(nearest_unit)).filter(
        "scaled_distance > 1"
    )


EXTRAPOLATED_POINTS_SQL = f"""
SELECT target_id, x, y, unit_id, sqrt(sq_dist) / sigma AS scaled_distance
FROM {sql.with_activations(sql.with_finite_xy("resample_points"), "terrain")}
QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY scaled_distance, unit_id) = 1 AND scaled_distance > 1"""


def surface_slope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the analytic gradient of 'terrain' and its slope in degrees for each request with finite x and y."""
    gradient_col = gradient("features", load_stored_network(spark, sf_dir, "terrain"))
    return (
        read_located_points(spark, sf_dir, "resample_points")
        .select("target_id", gradient_col.alias("slope"))
        .selectExpr("target_id", "slope[0] AS dz_dx", "slope[1] AS dz_dy")
        .selectExpr("*", "degrees(atan(hypot(dz_dx, dz_dy))) AS slope_degrees")
    )


SURFACE_SLOPE_SQL = f"""
SELECT target_id,
       sum(-2 * (x - center[1]) / sigma ** 2 * weight * activation) AS dz_dx,
       sum(-2 * (y - center[2]) / sigma ** 2 * weight * activation) AS dz_dy,
       degrees(atan(sqrt(dz_dx ** 2 + dz_dy ** 2))) AS slope_degrees
FROM {sql.with_activations(sql.with_finite_xy("resample_points"), "terrain")} GROUP BY target_id"""
