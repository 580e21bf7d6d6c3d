"""Hyperparameter tuning (unit count, width factor and ridge penalty) and feature selection."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from bellfield.jobs.tables import select_features
from bellfield.ml.estimator import GaussianNetwork, fit_estimators
from bellfield.ml.model import save_model
from bellfield.operators.refitting import compute_condition_numbers, ridge_path
from bellfield.operators.samples import Samples
from bellfield.operators.selection import (
    against_baselines,
    cross_validate,
    held_out_rmse,
)
from bellfield.plans.inputs import (
    VECTOR_DIMENSION,
    WIDTH_FACTOR,
    make_fixed_center_estimator,
    load_center_set,
    heights,
    measured,
    positions,
    make_kmeans_estimator,
    read_labeled_vectors,
)
from bellfield.sources.storage import new_folder
from bellfield.sources.tables import table_from_columns

N_FOLDS = 5


def _select_best_model(
    spark: SparkSession,
    sf_dir: str,
    estimators: Sequence[GaussianNetwork],
    job_name: str,
) -> DataFrame:
    """Train on the survey points and save the model with the lowest held-out RMSE, choosing the first on a tie."""
    models = fit_estimators(estimators, measured(spark, sf_dir, "survey_points"))
    test_rmse = held_out_rmse(
        heights(spark, sf_dir, "resample_points"), [model.summary for model in models]
    )
    best_model = models[np.argmin(test_rmse)]
    save_model(spark, best_model, f"{new_folder(spark, job_name)}/model")
    return table_from_columns(
        spark,
        "num_gauss int, width_factor double, n_units int, centers array<array<double>>,"
        " train_rmse double, test_rmse double, is_best boolean",
        num_gauss=[model.getNumGauss() for model in models],
        width_factor=[model.getWidthFactor() for model in models],
        n_units=[model.network.n_units for model in models],
        centers=[model.network.centers.tolist() for model in models],
        train_rmse=[model.summary.rmse for model in models],
        test_rmse=test_rmse,
        is_best=[model is best_model for model in models],
    )


def width_factor_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate five width factors on the 'medium' centres and save the model with the lowest held-out error."""
    centers = load_center_set(spark, sf_dir, "medium")
    estimators = [
        make_fixed_center_estimator(centers, "z").setWidthFactor(factor)
        for factor in (0.5, 1, 2, 3, 4)
    ]
    return _select_best_model(spark, sf_dir, estimators, "width-factor-sweep").drop(
        "num_gauss", "centers"
    )


def tune_units_and_width(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid search three unit counts and three width factors in the data passes of one fit; save the best model."""
    estimators = [
        make_kmeans_estimator(n_units, "z").setWidthFactor(factor)
        for n_units in (16, 64, 200)
        for factor in (1, 2, 3)
    ]
    return _select_best_model(spark, sf_dir, estimators, "tune-units-and-width").drop(
        "n_units"
    )


def cross_validate_width_factor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune the width factor for the 'vector' centres by five-fold cross-validation, refit on all rows and save."""
    df = read_labeled_vectors(spark, sf_dir).selectExpr(
        "*", f"pmod(row_id, {N_FOLDS}) AS fold"
    )
    samples = Samples(df, label="label", tag="fold", dimension=VECTOR_DIMENSION)
    centers = load_center_set(spark, sf_dir, "vector")
    cv_result = cross_validate(samples, centers, (1.0, 2.0, 3.0), N_FOLDS)
    model = (
        make_fixed_center_estimator(centers)
        .setWidthFactor(cv_result.width_factor)
        .modelOf(cv_result.fit)
    )
    save_model(
        spark, model, f"{new_folder(spark, 'cross-validate-width-factor')}/model"
    )
    return cv_result.report


def compare_with_baselines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare a network on the 'medium' centres with cluster-mean, linear and constant baselines."""
    train_samples = heights(spark, sf_dir)
    test_samples = heights(spark, sf_dir, "resample_points")
    return against_baselines(
        train_samples,
        test_samples,
        load_center_set(spark, sf_dir, "medium"),
        WIDTH_FACTOR,
    )


def design_conditioning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute condition numbers by width factor to show when overlapping 'medium' units make weights unstable."""
    return compute_condition_numbers(
        positions(spark, sf_dir),
        load_center_set(spark, sf_dir, "medium"),
        (1.0, 2.0, 3.0, 4.0, 5.0),
    )


def ridge_weight_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the ridge path (error versus weight magnitude) for the 'medium' units at width factor 10."""
    centers = load_center_set(spark, sf_dir, "medium")
    return ridge_path(
        heights(spark, sf_dir),
        centers,
        width_factor=10.0,
        penalties=(1e-8, 1e-6, 1e-4, 1e-2),
    )


def select_feature_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run backward feature elimination by held-out error on the 'vector' centres, and save the best pipeline."""
    feature_columns = [f"feature_{i}" for i in range(VECTOR_DIMENSION)]
    feature_exprs = (
        f"features[{i}] AS {name}" for i, name in enumerate(feature_columns)
    )
    df = read_labeled_vectors(spark, sf_dir).selectExpr(
        "row_id % 5 = 0 AS is_test", "label", *feature_exprs
    )
    estimator = make_fixed_center_estimator(load_center_set(spark, sf_dir, "vector"))
    output_dir = new_folder(spark, "select-feature-columns")
    return select_features(
        df.filter("NOT is_test"),
        df.filter("is_test"),
        feature_columns,
        estimator,
        f"{output_dir}/chain",
    )
