"""Refit output weights with fixed centers and widths, and analyze the underlying least squares problem."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from bellfield.errors import InvalidSettingsError
from bellfield.network import Network
from bellfield.operators.clusters import measure_clusters
from bellfield.operators.large_solver import WEIGHT_TOL, minimize_error
from bellfield.operators.least_squares import (
    RANK_TOLERANCE,
    RowWeightFn,
    activation_designs,
    factorize,
    reduce_problems,
    compute_gram_matrices,
)
from bellfield.operators.samples import Samples
from bellfield.operators.training import WeightSolver, solvable_directly
from bellfield.operators.units import Units
from bellfield.sources.tables import table_from_columns, table_from_rows


def refit_weights(
    samples: Samples,
    network: Network,
    tolerance: float = WEIGHT_TOL,
    trust: RowWeightFn | None = None,
) -> Network:
    """Refit a network of any size with minimum-norm least squares weights and no intercept."""
    return WeightSolver(samples, [network], trust).solve(network, tolerance)[0]


def _huber_weight_fn(weights: np.ndarray, threshold: float) -> RowWeightFn:
    def compute_row_weights(
        activations: np.ndarray, labels: np.ndarray, unit_ids: np.ndarray | slice
    ) -> np.ndarray:
        return threshold / np.maximum(
            np.abs(labels - activations @ weights[unit_ids]), threshold
        )

    return compute_row_weights


def refit_robustly(
    samples: Samples, network: Network, threshold: float, n_fits: int
) -> list[Network]:
    """Run Huber regression by iterative reweighting and return all ``n_fits`` fits, the unweighted one first.

    Rows whose absolute residual in the previous fit exceeds ``threshold`` are downweighted proportionally. Row
    weights are recomputed in each pass, so no per-row state is stored.
    """
    if not threshold > 0 or n_fits < 1:
        raise InvalidSettingsError(
            "a robust refit needs a positive threshold and at least one fit"
        )
    with samples.cached() as cached:
        fits = [refit_weights(cached, network)]
        while len(fits) < n_fits:
            fits.append(
                refit_weights(
                    cached, network, trust=_huber_weight_fn(fits[-1].weights, threshold)
                )
            )
    return fits


def normal_equations(samples: Samples, network: Network) -> DataFrame:
    """Return Gram matrix entries for ``unit_a <= unit_b``, with activation-label moments on the diagonal rows.

    Results from disjoint inputs are additive, so the weights can be solved for later without the source rows.
    """
    [(_, gram)] = compute_gram_matrices(
        samples, activation_designs([network]), allow_empty=True
    )
    unit_a, unit_b = np.triu_indices(network.n_units)
    return table_from_columns(
        samples.spark,
        "unit_a int, unit_b int, gram double, moment double",
        unit_a=unit_a,
        unit_b=unit_b,
        gram=gram[unit_a, unit_b],
        moment=np.where(unit_a == unit_b, gram[unit_a, -1], None),
    )


def select_units(samples: Samples, network: Network, n_steps: int) -> DataFrame:
    """Run forward selection, adding at each step the unit that reduces the error most after refitting all weights.

    This is orthogonal least squares (Chen, Cowan and Grant, 1991) on the reduced problem, so all steps
    together cost one fit.
    """
    [problem] = reduce_problems(samples, activation_designs([network]))
    column_scales = np.abs(problem.design).max(axis=0)
    columns = problem.design / np.where(column_scales > 0, column_scales, 1.0)
    residual = problem.target
    available = np.ones(network.n_units, bool)
    steps = []
    for step_no in range(1, min(n_steps, network.n_units) + 1):
        norms = np.linalg.norm(columns, axis=0)
        directions = columns / np.where(norms > RANK_TOLERANCE, norms, np.inf)
        scores = np.where(available, np.abs(residual @ directions), -1.0)
        # Treat scores that differ only by rounding error as tied, and break ties by lowest unit ID.
        unit_id = np.argmax(scores >= scores.max() * (1 - RANK_TOLERANCE))
        direction, available[unit_id] = directions[:, unit_id], False
        residual = residual - direction * (direction @ residual)
        columns = columns - np.outer(direction, direction @ columns)
        steps.append(
            (step_no, unit_id, np.linalg.norm(residual) / np.sqrt(problem.n_rows))
        )
    return table_from_rows(
        samples.spark, "step_no int, unit_id int, rmse double", steps
    )


def ridge_path(
    samples: Samples,
    centers: np.ndarray,
    width_factor: float,
    penalties: Sequence[float],
) -> DataFrame:
    """Compute the training RMSE and weight norm for each L2 penalty.

    All penalties share two passes. Networks too large for a direct solve get the same weights iteratively, per penalty.
    """
    units = Units.of(measure_clusters(samples, centers), width_factor)
    if solvable_directly(units.n_units):
        [problem] = factorize(samples, activation_designs([units]))
        solutions = [
            (weights, problem.rmse(weights))
            for weights in map(problem.weights, penalties)
        ]
    else:
        with samples.cached() as cached:
            initial_network = units.with_weights(np.zeros(units.n_units))
            fits = (
                minimize_error(cached, initial_network, penalty=penalty)
                for penalty in penalties
            )
            solutions = [(fit.network.weights, fit.rmse) for fit in fits]
    return table_from_columns(
        samples.spark,
        "penalty double, train_rmse double, weight_norm double",
        penalty=penalties,
        train_rmse=[rmse for _, rmse in solutions],
        weight_norm=[np.linalg.norm(weights) for weights, _ in solutions],
    )


def compute_condition_numbers(
    samples: Samples,
    centers: np.ndarray,
    width_factors: Sequence[float],
    warning_threshold: float = 1e4,
    max_reported_condition: float = 1e6,
) -> DataFrame:
    """Compute the design matrix's extreme singular values and condition number per width factor, in two passes.

    If the condition number exceeds ``max_reported_condition``, both it and the smallest singular value are null.
    """
    clusters = measure_clusters(samples, centers)
    problems = factorize(
        samples, activation_designs([Units.of(clusters, f) for f in width_factors])
    )
    report = []
    for width_factor, problem in zip(width_factors, problems):
        singular_values = np.linalg.svdvals(problem.design)
        largest = singular_values[0]
        smallest = singular_values[-1]
        details = (
            (smallest, largest / smallest)
            if largest <= max_reported_condition * smallest
            else (None, None)
        )
        report.append(
            (
                width_factor,
                len(singular_values),
                largest,
                *details,
                bool(largest > warning_threshold * smallest),
            )
        )
    return table_from_rows(
        samples.spark,
        "width_factor double, n_units int, max_singular double, min_singular double,"
        " condition_number double, ill_conditioned boolean",
        report,
    )
