"""Stagewise network construction, where each stage targets the residuals of the previous stages."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from bellfield.functions.blocks import Block
from bellfield.functions.kernels import nearest
from bellfield.functions.scoring import prediction
from bellfield.network import Network
from bellfield.operators.clusters import measure_center_sets, measure_clusters
from bellfield.operators.least_squares import (
    Designs,
    ReducedProblem,
    factorize,
    compute_gram_matrices,
)
from bellfield.operators.samples import Samples
from bellfield.operators.training import Fit, fit_weights, solvable_directly
from bellfield.operators.units import Units

# Unit index, squared distance, tag and coordinates of one cluster member per unit.
Members = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _fit_sequentially(samples: Samples, levels: Sequence[Units]) -> list[Fit]:
    """Fit each level in turn to the residuals of the previous levels."""
    fits, rows = fit_weights(samples, levels[:1]), samples.rows
    for units in levels[1:]:
        cumulative_prediction = prediction(
            rows["features"], combine_networks([fit.network for fit in fits])
        )
        residuals = rows.withColumn("label", rows["label"] - cumulative_prediction)
        fits += fit_weights(
            Samples(residuals, label="label", dimension=samples.dimension), [units]
        )
    return fits


def fit_levels(
    samples: Samples, center_sets: Sequence[np.ndarray], width_factor: float
) -> list[Fit]:
    """Fit each set of centres to the residuals of the previous levels; each RMSE is that of the cumulative model.

    Activations for all levels are aggregated jointly, so any number of levels takes two passes, or three if any
    level is ill-conditioned. If there are too many units for that, levels are fitted sequentially with the same result.
    """
    levels = [
        Units.of(clusters, width_factor)
        for clusters in measure_center_sets(samples, center_sets)
    ]
    level_ends = np.cumsum([units.n_units for units in levels])
    if not solvable_directly(level_ends[-1]):
        return _fit_sequentially(samples, levels)

    def build_matrices(block: Block) -> Iterator[np.ndarray]:
        yield np.column_stack(
            [*(units.activations(block.points) for units in levels), block.labels]
        )

    designs = Designs([int(level_ends[-1])], build_matrices)
    [(n_rows, gram)] = compute_gram_matrices(samples, designs)
    get_r_factor = cache(lambda: factorize(samples, designs)[0].triangle)

    # A level's activations and its residual target are linear combinations of the joint columns.
    *selectors, residual_coefs = np.hsplit(np.eye(len(gram)), level_ends)
    fits = []
    for units, selector in zip(levels, selectors):
        coefs = np.hstack([selector, residual_coefs])
        problem = ReducedProblem.from_products(
            n_rows, coefs.T @ gram @ coefs
        ) or ReducedProblem(n_rows, get_r_factor() @ coefs)
        weights = problem.weights()
        fits.append(Fit(units, units.with_weights(weights), problem.rmse(weights)))
        residual_coefs = residual_coefs - selector @ weights[:, None]
    return fits


def combine_networks(networks: Sequence[Network]) -> Network:
    """Combine networks into one whose prediction is the sum of their predictions."""
    return Network(
        np.concatenate([network.centers for network in networks]),
        np.concatenate([network.sigma for network in networks]),
        np.concatenate([network.weights for network in networks]),
        sum(network.intercept for network in networks),
    )


@dataclass(eq=False)
class GrowthStep:
    """The fit from one growth step and the centre added after it."""

    fit: Fit
    new_center: np.ndarray


def _farthest_per_unit(
    unit_ids: np.ndarray, sq_dist: np.ndarray, tags: np.ndarray, points: np.ndarray
) -> Members:
    """Return the farthest point assigned to each unit, breaking ties by lowest tag."""
    max_sq_dist = np.zeros(unit_ids.max() + 1)
    np.maximum.at(max_sq_dist, unit_ids, sq_dist)
    row_idx = np.flatnonzero(sq_dist == max_sq_dist[unit_ids])
    row_idx = row_idx[np.argsort(tags[row_idx])]
    row_idx = row_idx[np.unique(unit_ids[row_idx], return_index=True)[1]]
    return unit_ids[row_idx], sq_dist[row_idx], tags[row_idx], points[row_idx]


def _find_next_center(samples: Samples, network: Network) -> np.ndarray:
    """Return the farthest point in the cluster with the largest sum of squared prediction errors."""

    def summarize(block: Block) -> tuple[np.ndarray, Members]:
        unit, sq_dist = nearest(block.points, network.centers)
        sq_err = np.square(block.labels - network.predict(block.points))
        return np.bincount(unit, sq_err, network.n_units), _farthest_per_unit(
            unit, sq_dist, block.tags, block.points
        )

    def merge(
        left: tuple[np.ndarray, Members], right: tuple[np.ndarray, Members]
    ) -> tuple[np.ndarray, Members]:
        return left[0] + right[0], _farthest_per_unit(
            *map(np.concatenate, zip(left[1], right[1]))
        )

    unit_sse, (unit_ids, _, _, points) = samples.reduce(summarize, merge)
    return points[unit_ids == unit_sse.argmax()][0]


def grow_network(
    samples: Samples, centers: np.ndarray, width_factor: float, n_steps: int
) -> list[GrowthStep]:
    """Repeatedly fit the network and add a centre where the error is largest. Ties are broken by sample tag."""
    steps = []
    with samples.cached() as cached:
        for _ in range(n_steps):
            [fit] = fit_weights(
                cached, [Units.of(measure_clusters(cached, centers), width_factor)]
            )
            steps.append(GrowthStep(fit, _find_next_center(cached, fit.network)))
            centers = np.vstack([centers, steps[-1].new_center])
    return steps
