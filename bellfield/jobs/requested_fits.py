"""Fit one model per row of a settings table of any size, recording invalid settings and failed fits."""

import logging
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession

from bellfield.errors import BellfieldError, InvalidSettingsError
from bellfield.ml.estimator import GaussianNetwork
from bellfield.operators.samples import Samples
from bellfield.operators.training import Fit, FitConfig, train_each
from bellfield.sources.tables import table_from_rows, write_in_batches

log = logging.getLogger(__name__)

SETTINGS_PER_WAVE = 32
FIT_RESULT_FIELDS = (
    "setting_name string, status string, num_gauss int, width_factor double, random_state bigint,"
    " centers array<array<double>>, sigma array<double>, weights array<double>, train_rmse double, reason string"
)


def _save_and_reload_config(
    spark: SparkSession, template: GaussianNetwork, setting: Row, path: str
) -> FitConfig:
    """Save an estimator configured from a settings row, reload it and return its fit config."""
    overrides = {
        "numGauss": setting.num_gauss,
        "widthFactor": setting.width_factor,
        "seed": setting.random_state,
    }
    estimator = template.copy(
        {
            template.getParam(name): value
            for name, value in overrides.items()
            if value is not None
        }
    )
    estimator.validated().write().session(spark).save(path)
    return GaussianNetwork.read().session(spark).load(path).recipe()


def _unfitted_result_row(name: str, status: str, error: BellfieldError) -> tuple:
    log.warning("setting %s has no fit: %s", name, error)
    return name, status, *[None] * 7, str(error)


def _fitted_result_row(
    name: str, recipe: FitConfig, fit: Fit | BellfieldError
) -> tuple:
    if isinstance(fit, BellfieldError):
        return _unfitted_result_row(name, "failed", fit)
    _, *fitted_params = fit.network.fields()
    return (
        name,
        "fitted",
        recipe.search.n_centers,
        recipe.width_factor,
        recipe.search.seed,
        *fitted_params,
        fit.rmse,
        None,
    )


def fit_requested_models(
    settings_df: DataFrame, train_df: DataFrame, template: GaussianNetwork, folder: str
) -> DataFrame:
    """Fit a model on ``train_df`` per ``setting_name``, and write a ``FIT_RESULT_FIELDS`` table to a new folder.

    Non-null ``num_gauss``, ``width_factor`` and ``random_state`` values override the template. The status is
    'invalid' for out-of-range settings, 'failed' if training fails on this data, and 'fitted' otherwise.
    Fits in the same batch share passes over the data, and all batches reuse the same cached samples.
    """
    spark = train_df.sparkSession
    samples = Samples(train_df, template.getFeaturesCol(), template.getLabelCol())

    def fit_batch(
        cached_samples: Samples, batch: tuple[tuple[int, Row], ...]
    ) -> DataFrame:
        configs, result_rows = {}, []
        for index, setting in batch:
            name = setting.setting_name
            try:
                configs[name] = _save_and_reload_config(
                    spark, template, setting, f"{folder}/estimators/{index}"
                )
            except InvalidSettingsError as error:
                result_rows.append(_unfitted_result_row(name, "invalid", error))
        result_rows += map(
            _fitted_result_row,
            configs,
            configs.values(),
            train_each(cached_samples, list(configs.values())),
        )
        return table_from_rows(spark, FIT_RESULT_FIELDS, result_rows)

    with samples.condensed().cached() as cached_samples:
        batches = batched(enumerate(settings_df.toLocalIterator()), SETTINGS_PER_WAVE)
        return write_in_batches(
            spark,
            (fit_batch(cached_samples, batch) for batch in batches),
            FIT_RESULT_FIELDS,
            f"{folder}/outcomes",
        )
