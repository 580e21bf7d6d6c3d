"""Hybrid training (Moody and Darken, 1989): learn centers and widths from features, then weights from labels."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from bellfield.errors import BellfieldError, InvalidSettingsError
from bellfield.network import Network
from bellfield.operators.kmeans import CenterSearch, find_clusters
from bellfield.operators.large_solver import WEIGHT_TOL, minimize_error
from bellfield.operators.least_squares import (
    MAX_DIRECT_UNITS,
    RowWeightFn,
    activation_designs,
    reduce_problems,
)
from bellfield.operators.samples import Samples
from bellfield.operators.units import UNIT_FIELDS, Units, check_width_factor
from bellfield.sources.tables import table_from_columns


@dataclass(frozen=True)
class FitConfig:
    """Hyperparameters for one fit. A unit's sigma is ``width_factor`` times its cluster's RMS radius.

    ``weight_tol`` is the least squares convergence tolerance for networks too large for the direct solver.
    """

    search: CenterSearch
    width_factor: float = 1.0
    weight_tol: float = WEIGHT_TOL

    def __post_init__(self) -> None:
        check_width_factor(self.width_factor)
        if not 0 < self.weight_tol < 1:
            raise InvalidSettingsError(
                f"the weight tolerance must lie between 0 and 1, got {self.weight_tol}"
            )


@dataclass(eq=False)
class Fit:
    """A trained network with its units' cluster statistics and its training RMSE."""

    units: Units
    network: Network
    rmse: float

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per unit. ``unit_id`` is its index among all centers and ``slot`` its index in the network."""
        return table_from_columns(
            spark,
            f"{UNIT_FIELDS}, slot int, weight double, intercept double, train_rmse double",
            **self.units.columns(),
            slot=range(self.network.n_units),
            weight=self.network.weights,
            intercept=self.network.intercept,
            train_rmse=self.rmse,
        )


def solvable_directly(n_units: int) -> bool:
    """Return whether the least squares problem for ``n_units`` units fits in a single task."""
    return n_units <= MAX_DIRECT_UNITS


class WeightSolver:
    """Least squares solver for multiple unit sets on the same rows, without an intercept or regularization.

    Sets small enough to solve directly are batched into shared passes, as long as their summaries fit in one task.
    Larger sets use an iterative solver that converges to the same solution.
    """

    def __init__(
        self,
        samples: Samples,
        unit_sets: Sequence[Units | Network],
        trust: RowWeightFn | None = None,
    ) -> None:
        self._samples = samples
        self._trust = trust
        self._solved = {}
        pending = [units for units in unit_sets if solvable_directly(units.n_units)]
        while pending:
            batch_size = np.count_nonzero(
                np.cumsum([units.n_units**2 for units in pending])
                <= MAX_DIRECT_UNITS**2
            )
            batch, pending = pending[:batch_size], pending[batch_size:]
            for units, problem in zip(
                batch, reduce_problems(samples, activation_designs(batch, trust))
            ):
                weights = problem.weights()
                self._solved[units] = units.with_weights(weights), problem.rmse(weights)

    def solve(
        self, units: Units | Network, tolerance: float = WEIGHT_TOL
    ) -> tuple[Network, float]:
        """Return the fitted network and its RMSE for one of the unit sets."""
        if units in self._solved:
            return self._solved[units]
        fit = minimize_error(
            self._samples,
            units.with_weights(np.zeros(units.n_units)),
            tolerance,
            self._trust,
        )
        return fit.network, fit.rmse

    def fit(self, units: Units, tolerance: float = WEIGHT_TOL) -> Fit:
        return Fit(units, *self.solve(units, tolerance))


def fit_weights(samples: Samples, unit_sets: Sequence[Units]) -> list[Fit]:
    """Fit the output weights for each unit set."""
    return list(map(WeightSolver(samples, unit_sets).fit, unit_sets))


def train_each(
    samples: Samples, configs: Sequence[FitConfig]
) -> list[Fit | BellfieldError]:
    """Train one network per config, returning its fit or error. Raises only for input that no config could use.

    All configs share the same passes, and the input is cached so it is computed once. Caching is skipped for a plain
    scan with fixed centers, where two passes are cheaper than populating the cache.
    """
    failures: dict[FitConfig, BellfieldError] = {}

    def try_map[T, U](
        inputs: dict[FitConfig, T], step: Callable[[FitConfig, T], U]
    ) -> dict[FitConfig, U]:
        outputs = {}
        for config, value in inputs.items():
            try:
                outputs[config] = step(config, value)
            except BellfieldError as error:
                failures[config] = error
        return outputs

    has_fixed_centers = all(
        config.search.start is not None and config.search.max_iter == 0
        for config in configs
    )
    samples = samples.condensed()
    with (
        nullcontext(samples)
        if has_fixed_centers and samples.is_plain_scan
        else samples.cached()
    ) as source:
        searches, dimension = {
            config: config.search for config in configs
        }, source.dimension
        searches = try_map(searches, lambda _, search: search.checked_for(dimension))
        clusters_by_config = dict(
            zip(searches, find_clusters(source, list(searches.values())))
        )
        unit_sets = try_map(
            clusters_by_config,
            lambda config, clusters: Units.of(clusters, config.width_factor),
        )
        solver = WeightSolver(source, list(unit_sets.values()))
        results = (
            try_map(
                unit_sets, lambda config, units: solver.fit(units, config.weight_tol)
            )
            | failures
        )
    return [results[config] for config in configs]


def train(samples: Samples, configs: Sequence[FitConfig]) -> list[Fit]:
    """Train one network per config like ``train_each``, but raise the first error."""
    results = train_each(samples, configs)
    for result in results:
        if isinstance(result, BellfieldError):
            raise result
    return results


def train_with_sampled_centers(
    samples: Samples,
    config: FitConfig,
    fraction: float = 0.1,
    min_rows: int = 2000,
    max_gain: float = 0.05,
) -> Fit:
    """Fit centers on a uniform sample so that only the sample is cached, then fit widths and weights on all rows.

    The pass that computes widths also detects an unrepresentative sample. Centers are refined on the full dataset
    while an update would reduce the total squared distance by a fraction of at least ``max_gain``.
    """
    sample_fraction = min(1.0, max(fraction, min_rows / max(samples.rows.count(), 1)))
    sampled_rows = samples.rows.sample(
        fraction=sample_fraction, seed=config.search.seed
    )
    with Samples(sampled_rows, dimension=samples.dimension).cached() as sample:
        [initial_clusters] = find_clusters(sample, [config.search])
    [clusters] = find_clusters(
        samples,
        [replace(config.search, start=initial_clusters.means, min_gain=max_gain)],
    )
    units = Units.of(clusters, config.width_factor)
    return WeightSolver(samples, [units]).fit(units, config.weight_tol)
