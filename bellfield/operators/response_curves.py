"""Partial dependence (Friedman, 2001): how the mean prediction changes when one feature is fixed for all rows.

A Gaussian factorizes over the features, so each row's activations excluding a feature are computed once. A matrix
product then gives its predictions for all grid values of that feature. No rows are replicated or shuffled.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from bellfield.errors import InvalidSettingsError, EmptyInputError
from bellfield.functions.blocks import Block
from bellfield.functions.kernels import gaussian
from bellfield.network import Network
from bellfield.operators.samples import Samples
from bellfield.sources.tables import table_from_columns, table_from_rows

_CURVE_SCHEMA = "feature_no int, step_no int, feature_value double, mean_prediction double, std_prediction double"

# Row count, then the mean and sum of squared deviations of the predictions per feature and step.
Moments = tuple[int, np.ndarray, np.ndarray]


def _activation_factors(points: np.ndarray, network: Network) -> np.ndarray:
    """Return the per-feature factors of each activation, with shape ``features x rows x units``."""
    return gaussian(
        np.square(points.T[:, :, None] - network.centers.T[:, None, :]), network.sigma
    )


def _merge_moments(left: Moments, right: Moments) -> Moments:
    n_rows = left[0] + right[0]
    delta = right[1] - left[1]
    return (
        n_rows,
        left[1] + delta * (right[0] / n_rows),
        left[2] + right[2] + delta * delta * (left[0] * right[0] / n_rows),
    )


def response_curves(samples: Samples, network: Network, n_steps: int = 20) -> DataFrame:
    """Compute the prediction mean and standard deviation at ``n_steps + 1`` values across each feature's range.

    Takes two passes. Returns an empty DataFrame if there are no samples.
    """
    if n_steps < 1:
        raise InvalidSettingsError("a curve needs at least one step")
    try:
        low, high = samples.reduce(
            lambda block: (block.points.min(axis=0), block.points.max(axis=0)),
            lambda left, right: (
                np.minimum(left[0], right[0]),
                np.maximum(left[1], right[1]),
            ),
        )
    except EmptyInputError:
        return table_from_rows(samples.spark, _CURVE_SCHEMA, [])
    grid_values = low + np.arange(n_steps + 1)[:, None] * (high - low) / n_steps
    grid_terms = (
        _activation_factors(grid_values, network) * network.weights
    ).transpose(0, 2, 1)

    def compute_moments(chunk: Block) -> Moments:
        factors = _activation_factors(chunk.points, network)
        prefix_products = np.cumulative_prod(factors[:-1], axis=0, include_initial=True)
        suffix_products = np.cumulative_prod(
            factors[:0:-1], axis=0, include_initial=True
        )[::-1]
        predictions = (prefix_products * suffix_products) @ grid_terms
        return (
            len(chunk.points),
            predictions.mean(axis=1),
            predictions.var(axis=1) * len(chunk.points),
        )

    n_rows, means, sum_sq_dev = samples.reduce(
        lambda block: reduce(
            _merge_moments, map(compute_moments, block.slices(network.centers.size))
        ),
        _merge_moments,
    )
    feature_no, step_no = np.indices(means.shape).reshape(2, -1)
    return table_from_columns(
        samples.spark,
        _CURVE_SCHEMA,
        feature_no=feature_no,
        step_no=step_no,
        feature_value=grid_values.T.ravel(),
        mean_prediction=means.ravel() + network.intercept,
        std_prediction=np.sqrt(sum_sq_dev.ravel() / n_rows),
    )
