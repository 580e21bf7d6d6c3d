"""End-to-end training of centres, widths and weights for each input type."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from bellfield.functions.columns import is_dense_vector, is_finite
from bellfield.functions.scoring import predictions
from bellfield.jobs.requested_fits import fit_requested_models
from bellfield.jobs.tables import fit_and_score, fit_pipeline
from bellfield.ml.estimator import GaussianNetwork, fit_estimators
from bellfield.ml.features import FeatureStandardizer
from bellfield.ml.model import save_model
from bellfield.operators.features import (
    column_status,
    dense_status,
    sparse_status,
    with_features,
)
from bellfield.operators.per_group import fit_per_group
from bellfield.operators.samples import Samples
from bellfield.operators.training import train_with_sampled_centers
from bellfield.plans import sql_parts as sql
from bellfield.plans.inputs import (
    CENTER_XY,
    SEED,
    SPARSE_DIMENSION,
    SURFACE_UNITS,
    VECTOR_DIMENSION,
    make_fixed_center_estimator,
    load_center_set,
    read_located_points,
    measured,
    make_kmeans_estimator,
    read_labeled_vectors,
)
from bellfield.sources.storage import new_folder, overwrite_table, quarantine
from bellfield.sources.tables import read_table

EMBEDDING_DIMENSION = 64


def _fit_and_save(
    checked_df: DataFrame, estimator: GaussianNetwork, job_name: str
) -> DataFrame:
    """Quarantine rows whose status is not 'ok', fit on the valid rows, save the model and return its unit summary."""
    spark = checked_df.sparkSession
    output_dir = new_folder(spark, job_name)
    model = estimator.fit(quarantine(checked_df, f"{output_dir}/quarantine"))
    save_model(spark, model, f"{output_dir}/model")
    return model.summary.table(spark)


def fit_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train 32 units on the dense feature rows and save the model."""
    checked_df = read_table(spark, sf_dir, "feature_rows").withColumn(
        "status", dense_status(VECTOR_DIMENSION)
    )
    units = _fit_and_save(checked_df, make_kmeans_estimator(32), "fit-feature-vectors")
    return units.selectExpr(
        "slot AS unit_id", "center", "n_points", "sigma", "weight", "intercept"
    )


def fit_given_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train widths and weights for the 'fine' centres; ``slot`` is a unit's index in the saved model."""
    points = with_features(read_table(spark, sf_dir, "survey_points"), ["x", "y"])
    checked_df = points.withColumn("status", column_status(["x", "y"], "z"))
    units = _fit_and_save(
        checked_df,
        make_fixed_center_estimator(load_center_set(spark, sf_dir, "fine"), "z"),
        "fit-given-centers",
    )
    return units.selectExpr(
        "unit_id", "slot", *CENTER_XY, "n_points", "sigma", "weight"
    )


def fit_sparse_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train widths and weights for the 'sparse' centres, treating sparse vectors as their dense equivalents."""
    checked_df = read_table(spark, sf_dir, "sparse_rows").withColumn(
        "status", sparse_status(SPARSE_DIMENSION)
    )
    units = _fit_and_save(
        checked_df,
        make_fixed_center_estimator(load_center_set(spark, sf_dir, "sparse")),
        "fit-sparse-vectors",
    )
    return units.select("unit_id", "n_points", "sigma", "weight")


def fit_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train 20 units on single-precision embeddings with an integer label."""
    is_valid = is_dense_vector("embedding", EMBEDDING_DIMENSION) & is_finite("label")
    model = (
        make_kmeans_estimator(20)
        .setFeaturesCol("embedding")
        .fit(read_table(spark, sf_dir, "embeddings").filter(is_valid))
    )
    units = model.summary.table(spark)
    return units.selectExpr(
        "slot AS unit_id", "center", "n_points", "sigma", "weight", "train_rmse"
    )


def fit_discrete_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress price on quantity and discount, whose low cardinality produces some zero-width clusters."""
    pipeline_model = fit_pipeline(
        read_table(spark, sf_dir, "lineitem"),
        ["l_quantity", "l_discount"],
        make_kmeans_estimator(200, "l_extendedprice"),
        f"{new_folder(spark, 'fit-discrete-features')}/quarantine",
    )
    center_exprs = ("center[0] AS center_quantity", "center[1] AS center_discount")
    return (
        pipeline_model.stages[-1]
        .summary.table(spark)
        .selectExpr("slot AS unit_id", *center_exprs, "n_points", "sigma", "weight")
    )


def fit_sampled_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train 32 units on the feature rows, fitting the centres on a sample of about 10%."""
    samples = Samples(
        read_labeled_vectors(spark, sf_dir), label="label", dimension=VECTOR_DIMENSION
    )
    units = train_with_sampled_centers(
        samples, make_kmeans_estimator(32).recipe()
    ).table(spark)
    return units.selectExpr("slot AS unit_id", "center", "n_points", "sigma", "weight")


def fit_default_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and score the feature rows with default parameters, which give one unit centred on their mean."""
    df = read_labeled_vectors(spark, sf_dir)
    return (
        GaussianNetwork().fit(df).transform(df).select("row_id", "label", "prediction")
    )


FIT_DEFAULT_SETTINGS_SQL = f"""
WITH mean AS (
    SELECT [{", ".join(f"avg(features[{i + 1}])" for i in range(VECTOR_DIMENSION))}] FROM {sql.LABELED_VECTORS}),
distances AS (
    SELECT row_id, label, {sql.sq_dist(VECTOR_DIMENSION)} AS sq_dist
    FROM (SELECT *, (FROM mean) AS center FROM {sql.LABELED_VECTORS})),
activations AS (SELECT *, exp(-sq_dist / avg(sq_dist) OVER ()) AS activation FROM distances)
SELECT row_id, label, activation * sum(activation * label) OVER () / sum(activation ** 2) OVER () AS prediction
FROM activations"""


def fit_standardized_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize the features and 'vector' centres with one scaler so no feature dominates, then fit and score."""
    df = read_labeled_vectors(spark, sf_dir)
    scaler = FeatureStandardizer().fit(df)
    centers = (load_center_set(spark, sf_dir, "vector") - scaler.getMean()) / np.array(
        scaler.getScale()
    )
    model = (
        make_fixed_center_estimator(centers)
        .setFeaturesCol(scaler.getOutputCol())
        .fit(scaler.transform(df))
    )
    return (
        PipelineModel([scaler, model])
        .transform(df)
        .select("row_id", "label", "prediction")
    )


def resample_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a surface to the survey table, save and reload the pipeline, and predict a height for every request."""
    output_dir = new_folder(spark, "resample-table")
    scored_df = fit_and_score(
        training=read_table(spark, sf_dir, "survey_points"),
        targets=read_table(spark, sf_dir, "resample_points"),
        feature_columns=["x", "y"],
        estimator=make_kmeans_estimator(SURFACE_UNITS, "z").setPredictionCol("height"),
        model_path=f"{output_dir}/chain",
        output_path=f"{output_dir}/scored",
        quarantine_path=f"{output_dir}/quarantine",
    )
    return scored_df.select("target_id", "survey_id", "x", "y", "z", "height")


def fit_with_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit one model per settings row in shared data passes. Nulls use defaults; failures are isolated per row."""
    settings = read_table(spark, sf_dir, "fit_settings")
    points = measured(spark, sf_dir, "survey_points")
    output_dir = new_folder(spark, "fit-with-settings")
    return fit_requested_models(
        settings, points, GaussianNetwork(labelCol="z"), output_dir
    ).drop("reason")


def fit_per_survey(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train four units for every survey with at least 20 distinct locations, and store them in one table."""
    points = measured(spark, sf_dir, "survey_points")
    networks = fit_per_group(
        points,
        "survey_id",
        make_kmeans_estimator(4).recipe(),
        min_locations=20,
        label="z",
        dimension=2,
    )
    output_dir = new_folder(spark, "fit-per-survey")
    report = overwrite_table(networks, f"{output_dir}/report")
    report.filter("status = 'fitted'").drop(
        "n_points", "status", "train_rmse"
    ).write.parquet(f"{output_dir}/networks")
    return report.selectExpr(
        "survey_id",
        "n_points",
        "status",
        "centers",
        "sigma",
        "coefficients AS weights",
        "train_rmse",
    )


def seed_ensemble_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average predictions from three 64-unit models with different seeds; ``spread`` measures seed sensitivity."""
    estimators = [
        make_kmeans_estimator(64, "z").setSeed(SEED + offset) for offset in range(3)
    ]
    networks = [
        model.network
        for model in fit_estimators(
            estimators, measured(spark, sf_dir, "survey_points")
        )
    ]
    prediction_exprs = [f"predictions[{i}]" for i in range(len(networks))]
    squared_deviations = [
        f"pow({expr} - mean_prediction, 2)" for expr in prediction_exprs
    ]
    return (
        read_located_points(spark, sf_dir, "resample_points")
        .select("target_id", predictions("features", networks).alias("predictions"))
        .selectExpr(
            "*",
            f"({' + '.join(prediction_exprs)}) / {len(prediction_exprs)} AS mean_prediction",
        )
        .selectExpr(
            "*",
            f"sqrt(({' + '.join(squared_deviations)}) / {len(prediction_exprs)}) AS spread",
        )
    )
