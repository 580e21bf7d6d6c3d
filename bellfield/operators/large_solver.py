"""Iterative solvers for the output weights of networks too large to solve directly.

Both use preconditioned conjugate gradients on the normal equations. Each step is one pass that aggregates a few
values per unit. Rows are evaluated only against nearby units, so the cost of a pass barely grows with the unit count.

``minimize_error`` converges to the least squares weights or raises. ``solve_iteratively`` warm-starts from given
weights and stops at a gradient tolerance, which is cheaper and keeps units with few rows near their initial weights.
"""

import logging
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from bellfield.errors import ConvergenceError
from bellfield.functions.blocks import Block
from bellfield.functions.kernels import gaussian, iter_tiles_within_radius
from bellfield.network import Network
from bellfield.operators.block_products import BlockCholeskySolver, BlockLayout
from bellfield.operators.least_squares import NEGLIGIBLE_ACTIVATION, RowWeightFn
from bellfield.operators.samples import Samples

log = logging.getLogger(__name__)

WEIGHT_TOL = 1e-7
MAX_STEPS = 300
# Memory budget for previous search directions, used to restore the conjugacy lost to rounding errors.
HISTORY_BYTES = 128 << 20
PRODUCT_TILE_ROWS = 256
# Convergence requires negligible total improvement over this many steps, or the last 10% of steps if that is more.
CONVERGENCE_WINDOW = 3

# Maps a tile's activations, labels and unit IDs to several values per row.
RowValues = Callable[[np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]]


@dataclass(eq=False)
class IterativeFit:
    """An iteratively fitted network, its training RMSE and the number of solver steps."""

    network: Network
    rmse: float
    n_steps: int


def _iter_activation_tiles(
    block: Block, network: Network, trust: RowWeightFn | None, min_rows: int = 32
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield activations, labels, unit IDs and row weights for each tile of rows, covering only nearby units."""
    sq_radius = network.sigma**2 * -np.log(NEGLIGIBLE_ACTIVATION)
    for row_idx, unit_ids, sq_dist in iter_tiles_within_radius(
        block.points, network.centers, sq_radius, min_rows
    ):
        activations = gaussian(sq_dist, network.sigma[unit_ids])
        labels = block.labels[row_idx]
        counts = np.ones(len(labels)) if block.copies is None else block.copies[row_idx]
        yield activations, labels, unit_ids, (
            counts if trust is None else counts * trust(activations, labels, unit_ids)
        )


def _project(
    samples: Samples,
    network: Network,
    n_values: int,
    row_values_fn: RowValues,
    trust: RowWeightFn | None = None,
) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute the weighted dot product of each ``row_values_fn`` output with each unit's activations in one pass.

    Returns the row count, the dot products, and the weighted sum of squares of each output.
    """

    def summarize(block: Block) -> tuple[int, np.ndarray, np.ndarray]:
        projections = np.zeros((n_values, network.n_units))
        sum_sq = np.zeros(n_values)
        for activations, labels, unit_ids, row_weights in _iter_activation_tiles(
            block, network, trust
        ):
            values = np.array(row_values_fn(activations, labels, unit_ids))
            projections[:, unit_ids] += (values * row_weights) @ activations
            sum_sq += (values * values) @ row_weights
        return block.n_rows, projections, sum_sq

    return samples.reduce(summarize, summary_bytes=8 * n_values * network.n_units)


def _build_preconditioner(
    samples: Samples, network: Network, trust: RowWeightFn | None, penalty: float
) -> BlockCholeskySolver:
    layout = BlockLayout.of(network.centers, network.sigma)

    def summarize(block: Block) -> tuple[int, np.ndarray]:
        gram_blocks = np.zeros(layout.ends[-1])
        strips = layout.strips(gram_blocks)
        for activations, _, unit_ids, row_weights in _iter_activation_tiles(
            block, network, trust, PRODUCT_TILE_ROWS
        ):
            layout.add_products(
                strips, activations * np.sqrt(row_weights)[:, None], unit_ids
            )
        return block.n_rows, gram_blocks

    n_rows, gram_blocks = samples.reduce(
        summarize, summary_bytes=8 * int(layout.ends[-1])
    )
    return BlockCholeskySolver(layout, gram_blocks, penalty * n_rows)


def minimize_error(
    samples: Samples,
    units: Network,
    tolerance: float = WEIGHT_TOL,
    trust: RowWeightFn | None = None,
    penalty: float = 0.0,
) -> IterativeFit:
    """Fit weights, without an intercept, that minimise the MSE plus ``penalty`` times their squared L2 norm.

    Stops once the last few steps and the estimated next step together change the predictions by at most ``tolerance``
    times the RMS of the labels. Raises ``ConvergenceError`` if that does not happen within ``MAX_STEPS``.
    """
    weights, direction = np.zeros((2, units.n_units))
    improvements = []
    history = deque(maxlen=1 + HISTORY_BYTES // (2 * weights.nbytes))

    def compute_step_values(
        activations: np.ndarray, labels: np.ndarray, unit_ids: np.ndarray
    ) -> list[np.ndarray]:
        return [
            labels - activations @ weights[unit_ids],
            activations @ direction[unit_ids],
            labels,
        ]

    with samples.cached() as cached:
        preconditioner = _build_preconditioner(cached, units, trust, penalty)
        for n_steps in range(MAX_STEPS + 1):
            n_rows, (residual_proj, hvp, _), (sse, data_curvature, label_sum_sq) = (
                _project(cached, units, 3, compute_step_values, trust)
            )
            neg_grad, hvp = (
                residual_proj - penalty * n_rows * weights,
                hvp + penalty * n_rows * direction,
            )
            curvature = data_curvature + penalty * n_rows * direction @ direction
            step = neg_grad @ direction / curvature if curvature else 0.0
            sse += step * (step * data_curvature - 2 * residual_proj @ direction)
            improvements.append(step * step * curvature)
            weights, neg_grad = weights + step * direction, neg_grad - step * hvp
            history.append((direction, hvp / (curvature or 1.0)))
            direction = preconditioner.solve(neg_grad)
            expected_improvement = neg_grad @ direction
            window_improvement = expected_improvement + sum(
                improvements[-max(CONVERGENCE_WINDOW, n_steps // 10) :]
            )
            if (
                expected_improvement <= 0
                or window_improvement <= tolerance**2 * label_sum_sq
            ):
                return IterativeFit(
                    units.with_weights(weights),
                    float(np.sqrt(max(sse, 0.0) / n_rows)),
                    n_steps,
                )
            for prev_direction, scaled_hvp in history:
                direction = direction - prev_direction * (direction @ scaled_hvp)
    raise ConvergenceError(
        f"the weights of {units.n_units} units did not converge in {MAX_STEPS} steps: predictions still move by"
        f" {np.sqrt(window_improvement / label_sum_sq):.3g} of the labels' size, but the tolerance is {tolerance}"
    )


def _curvature(
    samples: Samples, network: Network, direction: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the Hessian-vector product (Gram matrix times ``direction``) and the curvature along ``direction``."""
    _, projections, sum_sq = _project(
        samples, network, 1, lambda activations, _, ids: [activations @ direction[ids]]
    )
    return projections[0], sum_sq[0]


def solve_iteratively(
    samples: Samples, start: Network, tolerance: float = 0.002, max_steps: int = 200
) -> IterativeFit:
    """Refine the weights of ``start``, without an intercept, towards the least squares solution.

    Convergence requires ``norm(A.T @ residuals) <= tolerance * norm(A.T @ labels)``, where ``A`` is the
    activation matrix. Iteration also continues until the error is below that of ``start``, if possible.
    """

    def compute_initial_values(
        activations: np.ndarray, labels: np.ndarray, unit_ids: np.ndarray
    ) -> list[np.ndarray]:
        residual = labels - activations @ start.weights[unit_ids]
        return [residual, residual - start.intercept, labels, activations.sum(axis=1)]

    with samples.cached() as cached:
        n_rows, (neg_grad, _, rhs, overlap), (sse, start_sse, _, _) = _project(
            cached, start, 4, compute_initial_values
        )
        grad_tol = tolerance * np.linalg.norm(rhs)
        # Diagonal preconditioning by overlap makes dense and sparse regions converge at similar rates. Adding 1
        # prevents very large steps for units with almost no nearby rows.
        scale = 1.0 / (overlap + 1.0)
        weights, direction, n_steps = start.weights, scale * neg_grad, 0
        while n_steps < max_steps and (
            np.linalg.norm(neg_grad) > grad_tol or sse >= start_sse
        ):
            if np.linalg.norm(neg_grad) <= 1e-9 * grad_tol:
                break
            hvp, curvature = _curvature(cached, start, direction)
            scaled_grad_sq = neg_grad @ (scale * neg_grad)
            step = scaled_grad_sq / curvature
            weights, neg_grad, sse = (
                weights + step * direction,
                neg_grad - step * hvp,
                sse - step * scaled_grad_sq,
            )
            direction = (
                scale * neg_grad
                + direction * (neg_grad @ (scale * neg_grad)) / scaled_grad_sq
            )
            n_steps += 1
            log.info(
                "step %d: gradient %.3g, wanted at most %.3g",
                n_steps,
                np.linalg.norm(neg_grad),
                grad_tol,
            )

    if np.linalg.norm(neg_grad) > grad_tol:
        raise ConvergenceError(
            f"weights did not converge in {n_steps} steps: the gradient's length is"
            f" {np.linalg.norm(neg_grad):.3g}, but tolerance {tolerance} allows {grad_tol:.3g}"
        )
    if sse >= start_sse:
        log.warning(
            "the converged weights are no better than those of the starting network"
        )
    return IterativeFit(
        start.with_weights(weights), float(np.sqrt(max(sse, 0.0) / n_rows)), n_steps
    )
