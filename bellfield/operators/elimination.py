"""Backward feature elimination, scored by the held-out error of a network retrained without each feature.

All fits in a round share three passes over the cached rows: widths, weights and test error.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from bellfield.errors import EmptyInputError
from bellfield.functions.blocks import Block
from bellfield.functions.kernels import nearest
from bellfield.operators.least_squares import Designs, evaluate_weights, reduce_problems
from bellfield.operators.samples import Samples
from bellfield.operators.units import Units
from bellfield.sources.tables import table_from_rows

_REPORT_SCHEMA = "round_no int, feature_no int, rmse_with double, rmse_without double, dropped boolean"

FeatureSet = tuple[int, ...]


@dataclass(eq=False)
class Elimination:
    """A report with one row per round and candidate feature, and the indices of the set with the lowest test error."""

    report: DataFrame
    best: FeatureSet


def _compute_test_errors(
    training: Samples,
    test: Samples,
    centers: np.ndarray,
    width_factor: float,
    feature_sets: Sequence[FeatureSet],
) -> dict[FeatureSet, float]:
    def compute_cluster_totals(block: Block) -> np.ndarray:
        assignments = (
            nearest(block.points[:, subset], centers[:, subset])
            for subset in feature_sets
        )
        return np.array(
            [
                [
                    np.bincount(unit_ids, weights, len(centers))
                    for weights in (None, sq_dist)
                ]
                for unit_ids, sq_dist in assignments
            ]
        )

    units_by_subset = {
        subset: Units.from_totals(centers[:, subset], *totals, width_factor)
        for subset, totals in zip(feature_sets, training.reduce(compute_cluster_totals))
    }
    designs = Designs(
        [units.n_units for units in units_by_subset.values()],
        lambda block: (
            np.column_stack([units.activations(block.points[:, subset]), block.labels])
            for subset, units in units_by_subset.items()
        ),
    )
    metrics = evaluate_weights(
        test,
        designs,
        [problem.weights() for problem in reduce_problems(training, designs)],
    )
    if metrics[0][0] == 0:
        raise EmptyInputError("there are no rows to test on")
    return {subset: rmse for subset, (_, rmse) in zip(feature_sets, metrics)}


def eliminate_features(
    training: Samples, test: Samples, centers: np.ndarray, width_factor: float
) -> Elimination:
    """Drop the feature whose removal gives the lowest test RMSE (the first on ties) until one remains.

    Each fit projects the rows and the fixed ``centers`` onto its feature subset and refits widths and weights.
    """
    remaining, rmse, report = tuple(range(centers.shape[1])), {}, []
    with training.cached() as training, test.cached() as test:
        for round_no in range(1, len(remaining)):
            subset_without = {
                feature: tuple(other for other in remaining if other != feature)
                for feature in remaining
            }
            unevaluated = [
                subset
                for subset in (remaining, *subset_without.values())
                if subset not in rmse
            ]
            rmse |= _compute_test_errors(
                training, test, centers, width_factor, unevaluated
            )
            dropped = min(remaining, key=lambda feature: rmse[subset_without[feature]])
            report += [
                (round_no, feature, rmse[remaining], rmse[subset], feature == dropped)
                for feature, subset in subset_without.items()
            ]
            remaining = subset_without[dropped]
    return Elimination(
        table_from_rows(training.spark, _REPORT_SCHEMA, report),
        min(rmse, key=rmse.get, default=remaining),
    )
