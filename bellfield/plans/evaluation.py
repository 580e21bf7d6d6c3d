"""Evaluation queries for stored networks: error metrics and residual diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellfield.operators import residuals
from bellfield.operators.groups import top_per_group
from bellfield.operators.leverage import LeverageFit
from bellfield.operators.medians import robust_summary
from bellfield.operators.response_curves import response_curves
from bellfield.operators.samples import Samples
from bellfield.plans import sql_parts as sql
from bellfield.plans.inputs import (
    VECTOR_DIMENSION,
    heights,
    read_located_points,
    measured,
    load_stored_network,
    vectors,
    read_labeled_vectors,
)
from bellfield.sources.catalog import load_named_models
from bellfield.sources.tables import read_table

SURFACE_MODELS = (
    "terrain",
    "terrain_old",
    "terrain_small",
    "terrain_medium",
    "terrain_medium_copy",
    "terrain_large",
)


def _survey_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    points = measured(spark, sf_dir, "survey_points").select(
        "survey_id", "point_id", "z", "features"
    )
    return residuals.with_residuals(
        points, load_stored_network(spark, sf_dir, "terrain"), "z"
    ).drop("features")


def surface_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute overall error metrics for 'terrain' against the reference heights in ``resample_points``."""
    reference_points = measured(spark, sf_dir, "resample_points")
    return residuals.overall_errors(
        reference_points, load_stored_network(spark, sf_dir, "terrain"), "z"
    )


SURFACE_RESIDUALS_SQL = f"""
SELECT count(*) AS n, avg(residual) AS bias, sqrt(avg(residual ** 2)) AS rmse, avg(abs(residual)) AS mae,
       max(abs(residual)) AS max_abs_error, if(min(z) < max(z), 1 - avg(residual ** 2) / var_pop(z), NULL) AS r2
FROM {sql.with_residuals("resample_points")}"""


def residual_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate absolute error quantiles for 'terrain', to report accuracy as, e.g., '95% within N metres'."""
    return residuals.error_quantiles(
        _survey_residuals(spark, sf_dir), (0.5, 0.68, 0.9, 0.95, 0.99)
    )


def residuals_by_survey(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate 'terrain' residuals by survey. The median detects height offsets and the MAD detects unusual noise."""
    summary = robust_summary(_survey_residuals(spark, sf_dir), "survey_id", "residual")
    return summary.selectExpr(
        "survey_id",
        "n",
        "mean AS bias",
        "root_mean_square AS rmse",
        "median AS median_residual",
        "mad",
    )


RESIDUALS_BY_SURVEY_SQL = f"""
SELECT survey_id, count(*) AS n, avg(residual) AS bias, sqrt(avg(residual ** 2)) AS rmse,
       median(residual) AS median_residual, mad(residual) AS mad
FROM {sql.with_residuals("survey_points")} GROUP BY survey_id"""


def worst_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five distinct measurements per survey with the largest absolute 'terrain' residuals."""
    ranked = top_per_group(
        _survey_residuals(spark, sf_dir),
        "survey_id",
        F.abs("residual"),
        "point_id",
        count=5,
    )
    return ranked.select(
        "survey_id", "rank_no", "point_id", "z", "prediction", "residual"
    )


WORST_RESIDUALS_SQL = f"""
SELECT survey_id,
       (row_number() OVER (PARTITION BY survey_id ORDER BY abs(residual) DESC, point_id))::INT AS rank_no,
       point_id, z, prediction, residual
FROM {sql.with_residuals("(SELECT DISTINCT * FROM survey_points)")}
QUALIFY rank_no <= 5"""


def residual_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate measured heights, 'terrain' predictions and errors into 250 m grid cells for plotting."""
    points = measured(spark, sf_dir, "survey_points")
    return residuals.error_raster(
        points, load_stored_network(spark, sf_dir, "terrain"), cell_size=250
    )


RESIDUAL_MAP_SQL = f"""
SELECT floor(x / 250)::BIGINT AS cell_x, floor(y / 250)::BIGINT AS cell_y, count(*) AS n, avg(z) AS mean_z,
       avg(prediction) AS mean_prediction, sqrt(avg(residual ** 2)) AS rmse, max(abs(residual)) AS max_abs_error
FROM {sql.with_residuals("survey_points")} GROUP BY cell_x, cell_y"""


def residuals_by_unit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate 'vector' residuals by each row's most active unit to locate errors in feature space."""
    network = load_stored_network(spark, sf_dir, "vector")
    return residuals.errors_by_unit(
        read_labeled_vectors(spark, sf_dir), network, "label"
    )


RESIDUALS_BY_UNIT_SQL = f"""
WITH owned AS (
    SELECT first(unit_id ORDER BY sqrt(sq_dist) / sigma, unit_id) AS unit_id,
           any_value(label - intercept) - sum(weight * activation) AS residual
    FROM {sql.with_activations(sql.LABELED_VECTORS, "vector", VECTOR_DIMENSION)} GROUP BY row_id)
SELECT unit_id, count(residual) AS n, avg(residual) AS bias, sqrt(avg(residual ** 2)) AS rmse,
       coalesce(sum(residual ** 2) / nullif(sum(sum(residual ** 2)) OVER (), 0), 0) AS error_share
FROM {sql.units("vector")} LEFT JOIN owned USING (unit_id) GROUP BY unit_id"""


def compare_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the stored surface models by their error on the same reference heights."""
    models = load_named_models(
        read_table(spark, sf_dir, "saved_models"), SURFACE_MODELS
    )
    networks = {name: model.network for name, model in zip(SURFACE_MODELS, models)}
    return residuals.rank_networks(
        measured(spark, sf_dir, "resample_points"), networks, "z"
    )


_ERRORS_BY_MODEL_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS model_name, (SELECT count(*) FROM {sql.units(name)})::INT AS n_units, count(*) AS n,
               sqrt(avg(residual ** 2)) AS rmse, avg(abs(residual)) AS mae
        FROM {sql.with_residuals("resample_points", name)}"""
    for name in SURFACE_MODELS
)
COMPARE_MODELS_SQL = f"""
WITH errors AS MATERIALIZED ({_ERRORS_BY_MODEL_SQL})
SELECT *, (SELECT 1 + count(*) FROM errors other WHERE own.rmse - other.rmse > 1e-6)::INT AS place FROM errors own"""


def unit_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each 'terrain' unit's activation statistics and the RMSE with that unit removed, to guide pruning."""
    return residuals.unit_importance(
        heights(spark, sf_dir), load_stored_network(spark, sf_dir, "terrain")
    )


UNIT_IMPORTANCE_SQL = f"""
SELECT unit_id, count(*) FILTER (sqrt(sq_dist) <= sigma) AS n_active, avg(activation) AS mean_activation,
       sqrt(avg((residual + weight * activation) ** 2)) AS rmse_without, sqrt(avg(residual ** 2)) AS rmse_full
FROM {sql.with_activations(sql.with_residuals("survey_points"), "terrain")} GROUP BY unit_id"""


def prediction_standard_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the 'terrain' weights and return a prediction and standard error for each request with finite x and y."""
    fit = LeverageFit.of(
        heights(spark, sf_dir), load_stored_network(spark, sf_dir, "terrain")
    )
    scored = fit.with_standard_errors(
        read_located_points(spark, sf_dir, "resample_points")
    )
    return scored.select("target_id", "prediction", "standard_error")


def leave_one_out_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the 'terrain' weights and compute leave-one-out residuals, which need no separate holdout set."""
    fit = LeverageFit.of(
        heights(spark, sf_dir), load_stored_network(spark, sf_dir, "terrain")
    )
    scored = fit.with_left_out_residuals(measured(spark, sf_dir, "survey_points"), "z")
    return scored.select("point_id", "leverage", "residual", "left_out_residual")


def feature_response_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute partial dependence curves for 'vector': prediction mean and deviation over each feature's range."""
    samples = Samples(vectors(spark, sf_dir), dimension=VECTOR_DIMENSION)
    return response_curves(
        samples, load_stored_network(spark, sf_dir, "vector"), n_steps=20
    )
