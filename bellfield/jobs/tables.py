"""Training and scoring on tables with named numeric columns."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from bellfield.errors import InvalidSettingsError
from bellfield.functions.columns import numeric_label
from bellfield.ml.estimator import GaussianNetwork
from bellfield.ml.features import FeatureAssembler
from bellfield.operators.elimination import eliminate_features
from bellfield.operators.features import column_status, with_features
from bellfield.operators.samples import Samples
from bellfield.sources.storage import (
    overwrite_table,
    quarantine,
    require_disjoint_paths,
)

_FEATURES_COL = "_assembled_features"


def _build_pipeline(
    feature_columns: Sequence[str], estimator: GaussianNetwork
) -> Pipeline:
    assembler = (
        FeatureAssembler().setInputCols(feature_columns).setOutputCol(_FEATURES_COL)
    )
    return Pipeline(
        stages=[assembler, estimator.copy().setFeaturesCol(_FEATURES_COL).validated()]
    )


def fit_pipeline(
    df: DataFrame,
    feature_columns: Sequence[str],
    estimator: GaussianNetwork,
    quarantine_path: str,
) -> PipelineModel:
    """Quarantine rows with non-finite values, then fit the feature assembler and network as one pipeline.

    The label and prediction column names come from the estimator.
    """
    pipeline = _build_pipeline(feature_columns, estimator)
    label_col = estimator.getLabelCol()
    status_df = df.withColumns(
        {
            label_col: numeric_label(df, label_col),
            "_status": column_status(feature_columns, label_col),
        }
    )
    return pipeline.fit(quarantine(status_df, quarantine_path, "_status"))


def fit_and_score(
    training: DataFrame,
    targets: DataFrame,
    feature_columns: Sequence[str],
    estimator: GaussianNetwork,
    model_path: str,
    output_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Fit a pipeline on ``training``, save and reload it, and overwrite the output table with the scored ``targets``."""
    spark = training.sparkSession
    require_disjoint_paths(
        spark, model=model_path, output=output_path, quarantine=quarantine_path
    )
    model = fit_pipeline(training, feature_columns, estimator, quarantine_path)
    model.write().session(spark).overwrite().save(model_path)
    reloaded_model = PipelineModel.read().session(spark).load(model_path)
    return overwrite_table(
        reloaded_model.transform(targets).drop(_FEATURES_COL), output_path
    )


def select_features(
    training: DataFrame,
    test: DataFrame,
    feature_columns: Sequence[str],
    estimator: GaussianNetwork,
    model_path: str,
) -> DataFrame:
    """Run backward feature elimination, save the pipeline with the lowest test error, and return a per-round report.

    Input values must be finite. The estimator must have fixed centres with one coordinate per feature column.
    """
    search = estimator.recipe().search
    if search.start is None or search.max_iter > 0:
        raise InvalidSettingsError(
            "selecting columns needs fixed centres: set initialCenters, and maxIter to 0"
        )
    centers = np.array(search.checked_for(len(feature_columns)).start)
    samples = (
        Samples(
            with_features(df, feature_columns, _FEATURES_COL),
            _FEATURES_COL,
            estimator.getLabelCol(),
        )
        for df in (training, test)
    )
    result = eliminate_features(*samples, centers, estimator.getWidthFactor())
    best_estimator = estimator.copy().setInitialCenters(centers[:, result.best])
    model = _build_pipeline(
        [feature_columns[index] for index in result.best], best_estimator
    ).fit(training)
    model.write().session(training.sparkSession).overwrite().save(model_path)
    return result.report
