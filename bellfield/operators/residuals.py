"""Error metrics for a network on labeled data. A residual is label minus prediction.

Input rows must have finite features and labels.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame

from bellfield.functions.blocks import Block
from bellfield.functions.columns import feature_vectors, named, quoted
from bellfield.functions.kernels import gaussian, squared_distances
from bellfield.functions.scoring import most_active_unit, prediction, predictions
from bellfield.network import Network
from bellfield.operators.samples import Samples, add
from bellfield.parallelism import coalesce_for_sketches
from bellfield.sources.tables import table_from_columns, table_from_rows

# Far below the rounding of any error metric, but large enough to skip most units of a large network.
COMPARISON_TOLERANCE = 1e-13

_ERROR_METRICS = {
    "n": "count(*)",
    "bias": "avg(residual)",
    "rmse": "sqrt(avg(residual * residual))",
    "mae": "avg(abs(residual))",
    "max_abs_error": "max(abs(residual))",
    "squared_error": "sum(residual * residual)",
}


def measures(*names: str) -> list[Column]:
    """Return aggregate expressions over ``residual``: any of n, bias, rmse, mae, max_abs_error and squared_error."""
    return named(**{name: _ERROR_METRICS[name] for name in names})


def with_residuals(
    df: DataFrame, network: Network, label: str, features: str = "features"
) -> DataFrame:
    """Add ``prediction`` and ``residual`` columns."""
    scored_df = df.withColumn(
        "prediction", prediction(feature_vectors(df, features), network)
    )
    return scored_df.selectExpr("*", f"{quoted(label)} - prediction AS residual")


def overall_errors(
    df: DataFrame, network: Network, label: str, features: str = "features"
) -> DataFrame:
    """Return one row with n, bias, rmse, mae, max_abs_error and r2; r2 is null if all labels are equal."""
    y = quoted(label)
    r2 = f"if(min({y}) < max({y}), 1 - try_divide(avg(residual * residual), var_pop({y})), NULL)"
    agg_exprs = measures("n", "bias", "rmse", "mae", "max_abs_error") + named(r2=r2)
    return with_residuals(df, network, label, features).agg(*agg_exprs)


def error_quantiles(
    scored_df: DataFrame, probabilities: Sequence[float], accuracy: int = 2500
) -> DataFrame:
    """Return the row count and approximate quantile of the absolute ``residual`` for each probability.

    Uses a mergeable sketch whose rank error is at most the row count divided by ``accuracy``.
    """
    probabilities_sql = (
        "array("
        + ", ".join(f"{float(probability)}d" for probability in probabilities)
        + ")"
    )
    agg_exprs = named(
        n="count(*)",
        quantiles=f"percentile_approx(abs(residual), {probabilities_sql}, {accuracy:d})",
    )
    return (
        coalesce_for_sketches(scored_df.select("residual"))
        .agg(*agg_exprs)
        .selectExpr("*", f"posexplode({probabilities_sql}) AS (position, probability)")
        .selectExpr("probability", "n", "quantiles[position] AS abs_error")
    )


def error_raster(points_df: DataFrame, network: Network, cell_size: float) -> DataFrame:
    """Compute mean height, mean prediction and errors per square grid cell. Requires x, y, z and features columns."""
    cell_keys = named(
        cell_x=f"floor(x / {float(cell_size)}d)",
        cell_y=f"floor(y / {float(cell_size)}d)",
    )
    means = named(mean_z="avg(z)", mean_prediction="avg(prediction)")
    agg_exprs = measures("n") + means + measures("rmse", "max_abs_error")
    return with_residuals(points_df, network, "z").groupBy(*cell_keys).agg(*agg_exprs)


def errors_by_unit(
    df: DataFrame, network: Network, label: str, features: str = "features"
) -> DataFrame:
    """Group rows by most active unit and return every unit's error metrics and share of the total squared error."""
    unit_id = most_active_unit(feature_vectors(df, features), network)["unit_id"]
    scored_df = with_residuals(df, network, label, features).select(
        unit_id.alias("unit_id"), "residual"
    )
    unit_rows = (
        scored_df.groupBy("unit_id")
        .agg(*measures("n", "bias", "rmse", "squared_error"))
        .collect()
    )
    total_error = sum(row.squared_error for row in unit_rows) or 1.0
    metrics_by_unit = {
        row.unit_id: (row.n, row.bias, row.rmse, row.squared_error / total_error)
        for row in unit_rows
    }
    return table_from_rows(
        df.sparkSession,
        "unit_id int, n bigint, bias double, rmse double, error_share double",
        [
            (unit, *metrics_by_unit.get(unit, (0, None, None, 0.0)))
            for unit in range(network.n_units)
        ],
    )


def rank_networks(
    df: DataFrame,
    networks: Mapping[str, Network],
    label: str,
    features: str = "features",
    tie_tolerance: float = 1e-6,
) -> DataFrame:
    """Evaluate named networks in one scan and rank them by RMSE; those within ``tie_tolerance`` share a ``place``."""
    predicted = predictions(
        feature_vectors(df, features), list(networks.values()), COMPARISON_TOLERANCE
    )
    residual_exprs = [
        f"(label - predicted[{position}])" for position in range(len(networks))
    ]
    agg_exprs = named(
        n="count(*)",
        rmse="array("
        + ", ".join(
            f"sqrt(avg({residual} * {residual}))" for residual in residual_exprs
        )
        + ")",
        mae="array("
        + ", ".join(f"avg(abs({residual}))" for residual in residual_exprs)
        + ")",
    )
    metrics = (
        df.select(predicted.alias("predicted"), *named(label=quoted(label)))
        .agg(*agg_exprs)
        .first()
    )
    return table_from_columns(
        df.sparkSession,
        "model_name string, n_units int, n bigint, rmse double, mae double, place int",
        model_name=list(networks),
        n_units=[network.n_units for network in networks.values()],
        **metrics.asDict(),
        place=[
            (
                1 + sum(rmse - other > tie_tolerance for other in metrics.rmse)
                if metrics.n
                else 1
            )
            for rmse in metrics.rmse
        ],
    )


def unit_importance(samples: Samples, network: Network) -> DataFrame:
    """Compute each unit's row count within one sigma, mean activation and ablation RMSE, in one pass."""

    def summarize(chunk: Block) -> list[np.ndarray]:
        sq_dist = squared_distances(chunk.points, network.centers)
        activations = gaussian(sq_dist, network.sigma)
        residual = chunk.labels - network.intercept - activations @ network.weights
        ablated_residuals = activations * network.weights + residual[:, None]
        n_within_sigma = np.count_nonzero(np.sqrt(sq_dist) <= network.sigma, axis=0)
        ablated_sse = np.einsum("ij,ij->j", ablated_residuals, ablated_residuals)
        return [
            len(residual),
            residual @ residual,
            n_within_sigma,
            activations.sum(axis=0),
            ablated_sse,
        ]

    n_rows, total_sse, n_active, activation_sums, total_ablated_sse = samples.reduce(
        lambda block: reduce(add, map(summarize, block.slices(network.n_units))),
        if_empty=[0] * 5,
    )
    return table_from_columns(
        samples.spark,
        "unit_id int, n_active bigint, mean_activation double, rmse_without double, rmse_full double",
        unit_id=range(network.n_units),
        n_active=n_active,
        mean_activation=activation_sums / n_rows if n_rows else None,
        rmse_without=np.sqrt(total_ablated_sse / n_rows) if n_rows else None,
        rmse_full=np.sqrt(total_sse / n_rows) if n_rows else None,
    )
