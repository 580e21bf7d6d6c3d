"""Model selection by held-out error. All candidates are evaluated in the same passes over the data."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from bellfield.errors import InvalidInputError, EmptyInputError
from bellfield.functions.blocks import Block
from bellfield.functions.kernels import gaussian, nearest, squared_distances
from bellfield.operators.clusters import measure_clusters
from bellfield.operators.least_squares import (
    Designs,
    activation_designs,
    evaluate_weights,
    reduce_problems,
)
from bellfield.operators.samples import Samples
from bellfield.operators.training import Fit, fit_weights
from bellfield.operators.units import Units
from bellfield.sources.tables import table_from_columns, table_from_rows


def held_out_rmse(test: Samples, fits: Sequence[Fit]) -> list[float]:
    """Compute the test RMSE of each fit in a single pass."""
    networks = [fit.network for fit in fits]
    metrics = evaluate_weights(
        test, activation_designs(networks), [network.weights for network in networks]
    )
    if metrics[0][0] == 0:
        raise EmptyInputError("there are no rows to test on")
    return [rmse for _, rmse in metrics]


@dataclass(eq=False)
class CrossValidation:
    """Cross-validation result: RMSE per width factor and fold, the best factor, and its refit on all rows."""

    report: DataFrame
    width_factor: float
    fit: Fit


def _fold_totals(
    samples: Samples, centers: np.ndarray, n_folds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row counts and sums of squared distances as ``folds x units`` arrays."""

    def summarize(block: Block) -> list[np.ndarray]:
        if not ((block.tags >= 0) & (block.tags < n_folds)).all():
            raise InvalidInputError(f"folds must be numbered from 0 to {n_folds - 1}")
        unit_ids, sq_dist = nearest(block.points, centers)
        bin_ids = block.tags * len(centers) + unit_ids
        n_bins = n_folds * len(centers)
        return [
            np.bincount(bin_ids, values, n_bins).reshape(n_folds, -1)
            for values in (None, sq_dist)
        ]

    return samples.reduce(summarize)


def _fold_designs(
    centers: np.ndarray, trials: Sequence[tuple[int, Units]], held_out: bool
) -> Designs:
    """Build a design matrix per ``(fold, units)``, from that fold if ``held_out`` and otherwise from the rest."""

    def build_matrices(block: Block) -> Iterator[np.ndarray]:
        sq_dist = squared_distances(block.points, centers)
        for fold, units in trials:
            mask = (block.tags == fold) == held_out
            activations = gaussian(
                sq_dist[mask].take(units.unit_ids, axis=1), units.sigma
            )
            yield np.column_stack([activations, block.labels[mask]])

    return Designs([units.n_units for _, units in trials], build_matrices)


def cross_validate(
    samples: Samples, centers: np.ndarray, width_factors: Sequence[float], n_folds: int
) -> CrossValidation:
    """Cross-validate the width factor for fixed centers in four passes, using each sample's tag as its fold.

    Both widths and weights are estimated on the training folds only. Selects the factor with the lowest mean RMSE,
    breaking ties by the smallest factor.
    """
    with samples.cached() as cached:
        counts, sum_sq_dist = _fold_totals(cached, centers, n_folds)
        non_empty_folds = np.flatnonzero(counts.any(axis=1))
        if len(non_empty_folds) < 2:
            raise InvalidInputError("cross-validation needs rows in at least two folds")

        def build_units(excluded_folds: list[int], factor: float) -> Units:
            totals = (
                np.delete(values, excluded_folds, axis=0).sum(axis=0)
                for values in (counts, sum_sq_dist)
            )
            return Units.from_totals(centers, *totals, factor)

        grid = list(product(width_factors, non_empty_folds))
        trials = [(fold, build_units([fold], factor)) for factor, fold in grid]
        weights = [
            problem.weights()
            for problem in reduce_problems(
                cached, _fold_designs(centers, trials, False)
            )
        ]
        metrics = evaluate_weights(
            cached, _fold_designs(centers, trials, True), weights
        )

        rmse_by_factor = np.reshape(
            [rmse for _, rmse in metrics], (len(width_factors), -1)
        )
        mean_rmse = dict(zip(width_factors, rmse_by_factor.mean(axis=1)))
        best_factor = min(width_factors, key=lambda factor: (mean_rmse[factor], factor))
        [fit] = fit_weights(cached, [build_units([], best_factor)])

    report = table_from_rows(
        samples.spark,
        "width_factor double, fold int, n_test bigint, rmse double, mean_rmse double, is_best boolean",
        [
            (f, fold, *fold_metrics, mean_rmse[f], f == best_factor)
            for (f, fold), fold_metrics in zip(grid, metrics)
        ],
    )
    return CrossValidation(report, best_factor, fit)


def against_baselines(
    training: Samples, test: Samples, centers: np.ndarray, width_factor: float
) -> DataFrame:
    """Compare the network's training and test RMSE with cluster-mean, linear and global-mean baselines.

    Each is a least squares fit on its own design matrix, so all four are fitted in one pass and evaluated in another.
    """
    units = Units.of(measure_clusters(training, centers), width_factor)
    origin = np.average(units.centers, axis=0, weights=units.counts)
    n_coefficients = {
        "network": units.n_units,
        "cluster_mean": units.n_units,
        "plane": 1 + len(origin),
        "mean": 1,
    }

    def build_matrices(block: Block) -> Iterator[np.ndarray]:
        ones = np.ones(len(block.points))
        membership = np.equal.outer(
            nearest(block.points, units.centers)[0], np.arange(units.n_units)
        )
        for columns in (
            [units.activations(block.points)],
            [membership],
            [ones, block.points - origin],
            [ones],
        ):
            yield np.column_stack([*columns, block.labels])

    designs = Designs(list(n_coefficients.values()), build_matrices)
    problems = reduce_problems(training, designs)
    weights = [problem.weights() for problem in problems]
    return table_from_columns(
        training.spark,
        "method string, train_rmse double, test_rmse double",
        method=list(n_coefficients),
        train_rmse=[
            problem.rmse(solution) for problem, solution in zip(problems, weights)
        ],
        test_rmse=[rmse for _, rmse in evaluate_weights(test, designs, weights)],
    )
