"""Queries that refit, prune and grow existing networks using the current survey points."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bellfield.jobs.incremental import IncrementalRefit
from bellfield.operators import refitting
from bellfield.operators.fine_tuning import fine_tune
from bellfield.operators.growth import combine_networks, fit_levels, grow_network
from bellfield.operators.kmeans import CenterSearch
from bellfield.operators.large_solver import solve_iteratively
from bellfield.operators.samples import Samples
from bellfield.operators.training import FitConfig, train
from bellfield.plans import sql_parts as sql
from bellfield.plans.inputs import (
    CENTER_XY,
    WIDTH_FACTOR,
    load_center_set,
    heights,
    save_surface_model,
    measured,
    load_stored_model,
    load_stored_network,
)
from bellfield.sources.catalog import load_named_centers
from bellfield.sources.storage import StoragePath, new_folder
from bellfield.sources.tables import read_table, table_from_rows, unit_table

NEGLIGIBLE_WEIGHT = 1e-6


def solve_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the 'terrain' weights, keeping centers and widths fixed."""
    refitted = refitting.refit_weights(
        heights(spark, sf_dir), load_stored_network(spark, sf_dir, "terrain")
    )
    return unit_table(spark, refitted).selectExpr(
        "unit_id", *CENTER_XY, "sigma", "weight"
    )


def solve_weights_large(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the thousands of weights in 'terrain_large' with an iterative solver and save the model."""
    fit = solve_iteratively(
        heights(spark, sf_dir), load_stored_network(spark, sf_dir, "terrain_large")
    )
    save_surface_model(spark, fit.network, "solve-weights-large")
    units = unit_table(spark, fit.network, train_rmse=fit.rmse)
    return units.selectExpr("unit_id", *CENTER_XY, "sigma", "weight", "train_rmse")


def robust_weight_refit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare ordinary and robust 'terrain' weights after five fits, downweighting rows with errors over 10 m."""
    network = load_stored_network(spark, sf_dir, "terrain")
    fits = refitting.refit_robustly(
        heights(spark, sf_dir), network, threshold=10.0, n_fits=5
    )
    return unit_table(spark, fits[-1], first_weight=fits[0].weights).select(
        "unit_id", "first_weight", "weight"
    )


def normal_equations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate all samples into the Gram matrix and moment vector used to solve for the 'terrain_medium' weights."""
    return refitting.normal_equations(
        heights(spark, sf_dir), load_stored_network(spark, sf_dir, "terrain_medium")
    )


NORMAL_EQUATIONS_SQL = f"""
WITH samples AS (SELECT row_number() OVER () AS sample_no, * FROM {sql.measured("survey_points")}),
activations AS (SELECT sample_no, unit_id, activation, z FROM {sql.with_activations("samples", "terrain_medium")}),
columns AS (
    SELECT unit_id, list(activation ORDER BY sample_no) AS by_sample, sum(activation * z) AS moment
    FROM activations GROUP BY unit_id)
SELECT a.unit_id AS unit_a, b.unit_id AS unit_b, list_dot_product(a.by_sample, b.by_sample) AS gram,
       if(a.unit_id = b.unit_id, a.moment, NULL) AS moment
FROM columns a JOIN columns b ON a.unit_id <= b.unit_id"""


def incremental_weight_refit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally refit the 'terrain_medium' weights, reading each monthly partition once."""
    folder = new_folder(spark, "incremental-weight-refit")
    model = (
        load_stored_model(spark, sf_dir, "terrain_medium")
        .setFeaturesCol("features")
        .setLabelCol("z")
    )
    month_expr = "year(received_at) * 100 + month(received_at) AS month"
    points = measured(spark, sf_dir, "survey_points").selectExpr(
        "features", "z", month_expr
    )
    points.write.partitionBy("month").parquet(f"{folder}/deliveries")

    refit = IncrementalRefit(spark, model, folder)
    reader = spark.read.schema(points.drop("month").schema)
    for partition_dir in StoragePath(spark, f"{folder}/deliveries").names("month=*"):
        refit.apply(
            int(partition_dir.removeprefix("month=")),
            reader.parquet(f"{folder}/deliveries/{partition_dir}"),
        )
    return table_from_rows(
        spark,
        "delivery_month date, unit_id int, n_rows bigint, weight double",
        (
            (date(*divmod(version.number, 100), 1), unit_id, version.n_rows, weight)
            for version in refit.versions()
            for unit_id, weight in enumerate(version.weights)
        ),
    )


def warm_start_refit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fully retrain 'terrain_old', warm-starting from its centers, and save the result as a new model."""
    center_search = CenterSearch(
        start=load_stored_network(spark, sf_dir, "terrain_old").centers
    )
    [fit] = train(heights(spark, sf_dir), [FitConfig(center_search, WIDTH_FACTOR)])
    save_surface_model(spark, fit.network, "warm-start-refit")
    return fit.table(spark).selectExpr(
        "unit_id", *CENTER_XY, "n_points", "sigma", "weight"
    )


def select_units_greedily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use greedy forward selection to choose the 20 'terrain' units that best explain the samples."""
    return refitting.select_units(
        heights(spark, sf_dir),
        load_stored_network(spark, sf_dir, "terrain"),
        n_steps=20,
    )


def multilevel_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the 'coarse', 'medium' and 'fine' levels in turn to the remaining residuals and save the combined model."""
    center_sets = load_named_centers(
        read_table(spark, sf_dir, "center_sets"), ["coarse", "medium", "fine"]
    )
    levels = fit_levels(heights(spark, sf_dir), center_sets, WIDTH_FACTOR)
    save_surface_model(
        spark, combine_networks([fit.network for fit in levels]), "multilevel-fit"
    )
    return table_from_rows(
        spark,
        "level_no int, unit_id int, sigma double, weight double, rmse double",
        (
            (
                level_no,
                unit_id,
                sigma,
                weight if abs(weight) >= NEGLIGIBLE_WEIGHT else 0.0,
                fit.rmse,
            )
            for level_no, fit in enumerate(levels, start=1)
            for unit_id, sigma, weight in zip(
                fit.units.unit_ids, fit.network.sigma, fit.network.weights
            )
        ),
    )


def grow_network_adaptively(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grow a network from the 'coarse' centers in six steps, each adding a unit where the error is largest."""
    samples = Samples(
        measured(spark, sf_dir, "survey_points"), label="z", tag="point_id", dimension=2
    )
    steps = grow_network(
        samples, load_center_set(spark, sf_dir, "coarse"), WIDTH_FACTOR, n_steps=6
    )
    return table_from_rows(
        spark,
        "round_no int, n_units int, rmse double, new_x double, new_y double",
        (
            (i, step.fit.network.n_units, step.fit.rmse, *step.new_center)
            for i, step in enumerate(steps, start=1)
        ),
    )


def fine_tune_network(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Jointly optimize the centers, widths and weights of 'terrain_small' and save the result as a new model."""
    tuned = fine_tune(
        heights(spark, sf_dir), load_stored_network(spark, sf_dir, "terrain_small")
    )
    save_surface_model(spark, tuned.network, "fine-tune-network")
    units = unit_table(
        spark, tuned.network, start_rmse=tuned.start_rmse, final_rmse=tuned.final_rmse
    )
    return units.selectExpr(
        "unit_id", *CENTER_XY, "sigma", "weight", "start_rmse", "final_rmse"
    )
