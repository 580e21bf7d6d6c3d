"""Clean raw height samples by imputing missing heights and replacing outliers (spikes)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from bellfield.errors import EmptyInputError
from bellfield.functions.batches import scatter_with_nulls
from bellfield.functions.columns import assemble_features, is_finite
from bellfield.functions.scoring import (
    most_active_unit,
    apply_point_function,
    prediction,
)
from bellfield.network import Network
from bellfield.operators.least_squares import RowWeightFn
from bellfield.operators.samples import Samples
from bellfield.operators.training import WeightSolver
from bellfield.sources.storage import (
    overwrite_table,
    require_disjoint_paths,
    scratch_tables,
)


def _refit(
    points: DataFrame, units: Network, trust: RowWeightFn | None = None
) -> tuple[Network, float]:
    """Return the least squares surface and its RMSE. For empty input, the minimum-norm weights are all zero."""
    samples = Samples(
        points.select(assemble_features(["x", "y"]).alias("features"), "z"),
        label="z",
        dimension=2,
    )
    try:
        return WeightSolver(samples, [units], trust).solve(units)
    except EmptyInputError:
        return units.with_weights(np.zeros(units.n_units)), 0.0


def _make_spike_filter(initial_surface: Network, max_residual: float) -> RowWeightFn:
    """Build a row weight function that excludes spikes from a refit.

    The refit must use the same units as ``initial_surface``, since its activations are reused to compute residuals.
    """

    def compute_row_weights(
        activations: np.ndarray, z: np.ndarray, unit_ids: np.ndarray | slice
    ) -> np.ndarray:
        # Sum as in ``Network.predict``, so that rounding flags the same spikes as ``_spike_replacement_height``.
        is_spike = (
            np.abs(
                z - np.einsum("ij,j->i", activations, initial_surface.weights[unit_ids])
            )
            > max_residual
        )
        return np.where(is_spike, 0.0, 1.0)

    return compute_row_weights


def _predict_height(surface: Network) -> Column:
    return prediction(assemble_features(["x", "y"]), surface)


def _spike_replacement_height(
    surface: Network, initial_surface: Network, max_residual: float
) -> Column:
    """Predict with ``surface`` where the absolute residual of ``initial_surface`` exceeds ``max_residual``, else null."""

    def compute(rows: np.ndarray) -> pa.Array:
        points, z = rows[:, :2], rows[:, 2]
        is_spike = np.abs(z - initial_surface.predict(points)) > max_residual
        return scatter_with_nulls(pa.array(surface.predict(points[is_spike])), is_spike)

    return apply_point_function(
        assemble_features(["x", "y", "z"]), 3, "double", compute
    )


def repair_heights(
    points: DataFrame,
    units: Network,
    repaired_path: str,
    quarantine_path: str,
    spike_rmses: float = 3.0,
) -> DataFrame:
    """Deduplicate by ``point_id``, add ``status`` and ``height``, and overwrite the repaired and quarantine tables.

    The weights of ``units`` are fitted twice: on all covered points, then again without spikes. A point is covered
    if it is within one sigma of any centre, and is a spike if its absolute residual in the first fit exceeds
    ``spike_rmses`` times the RMSE.

    'no_position' and 'uncovered' points are quarantined with a null height. In the repaired table, 'filled' points
    (non-finite z) and 'spike' points use the second fit's prediction, and 'kept' points retain their original z.
    """
    spark = points.sparkSession
    status = col("status")
    require_disjoint_paths(spark, repaired=repaired_path, quarantine=quarantine_path)
    initial_status = (
        when(~is_finite("x", "y"), "no_position")
        .when(
            most_active_unit(assemble_features(["x", "y"]), units)["scaled_distance"]
            > 1,
            "uncovered",
        )
        .when(~is_finite("z"), "filled")
        .otherwise("kept")
    )
    with scratch_tables(spark, "repair", partition_by="status") as materialize:
        classified_df = materialize(
            points.dropDuplicates(["point_id"]).withColumn("status", initial_status)
        )
        measured_df = classified_df.filter(status == "kept")
        missing_df = classified_df.filter(status == "filled")
        initial_surface, rmse = _refit(measured_df, units)
        max_residual = spike_rmses * rmse
        surface, _ = _refit(
            measured_df, units, _make_spike_filter(initial_surface, max_residual)
        )
        despiked_df = measured_df.withColumn(
            "height", _spike_replacement_height(surface, initial_surface, max_residual)
        )
        despiked_df = despiked_df.withColumn(
            "status", when(isnotnull("height"), "spike").otherwise(status)
        )
        imputed_df = missing_df.withColumn("height", _predict_height(surface))
        repaired_df = despiked_df.union(imputed_df).withColumn(
            "height", coalesce("height", "z")
        )
        rejected_df = classified_df.filter(~status.isin("filled", "kept")).withColumn(
            "height", lit(None).cast("double")
        )
        return overwrite_table(repaired_df, repaired_path).union(
            overwrite_table(rejected_df, quarantine_path)
        )
