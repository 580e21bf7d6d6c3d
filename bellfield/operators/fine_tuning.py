"""Joint supervised fine-tuning of centres, widths and weights.

Centres and widths are updated with Levenberg-Marquardt. The weights are solved exactly after every step (variable
projection, Golub and Pereyra, 1973), which needs no extra pass and greatly reduces the number of iterations.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from bellfield.functions.blocks import Block
from bellfield.functions.kernels import gaussian, squared_distances
from bellfield.network import Network
from bellfield.operators.least_squares import (
    MAX_PRODUCT_CONDITION,
    Designs,
    activation_designs,
    evaluate_weights,
    reduce_problems,
    compute_gram_matrices,
)
from bellfield.operators.samples import Samples

log = logging.getLogger(__name__)

INITIAL_DAMPING = 0.01
# Each pass tries these multiples of the current damping, so few passes are wasted on a rejected step.
DAMPING_MULTIPLIERS = (0.125, 1.0, 8.0)
PATIENCE = 3


@dataclass(eq=False)
class FineTuneResult:
    """The tuned network, the baseline RMSE (untuned units, optimal weights), the final RMSE and a convergence flag."""

    network: Network
    start_rmse: float
    final_rmse: float
    converged: bool


def _augmented_jacobian(network: Network, block: Block) -> np.ndarray:
    """Stack the activations, their derivatives w.r.t. log sigma and centre coordinates (in sigmas), and the residual."""
    sq_dist = squared_distances(block.points, network.centers)
    activations = gaussian(sq_dist, network.sigma)
    grad_scale = activations * (2.0 / network.sigma)
    center_grads = [
        grad_scale * np.subtract.outer(*coords)
        for coords in zip(block.points.T, network.centers.T)
    ]
    residual = block.labels - activations @ network.weights
    return np.column_stack(
        [activations, grad_scale * sq_dist / network.sigma, *center_grads, residual]
    )


@dataclass(eq=False)
class _Linearization:
    """A network, its RMSE, and the Gram matrix of its Jacobian and residual over all rows."""

    network: Network
    rmse: float
    products: np.ndarray

    @classmethod
    def with_best_weights(cls, network: Network, n_rows: int, gram: np.ndarray) -> Self:
        """Linearise at the optimal weights, using only a linear transform of the ``_augmented_jacobian`` Gram matrix."""
        k = network.n_units
        weight_delta = np.linalg.lstsq(
            gram[:k, :k], gram[:k, -1], rcond=1 / MAX_PRODUCT_CONDITION
        )[0]
        weights = network.weights + weight_delta
        transform = np.diag(
            np.r_[np.ones(k), np.tile(weights, 1 + network.dimension), 1.0]
        )
        transform[:k, -1] = -weight_delta
        updated_gram = transform.T @ gram @ transform
        return cls(
            network.with_weights(weights),
            float(np.sqrt(max(updated_gram[-1, -1], 0.0) / n_rows)),
            updated_gram,
        )

    def stepped(self, damping: float) -> Network:
        network = self.network
        hessian = self.products[:-1, :-1]
        neg_gradient = self.products[:-1, -1]
        diagonal = np.diag(hessian).reshape(-1, network.n_units)
        # Centre and width updates are both in units of sigma, so they share a damping term; weights are barely damped.
        damping_diag = np.full_like(diagonal, damping * np.median(diagonal[1:]))
        damping_diag[0] = diagonal[0].max() / MAX_PRODUCT_CONDITION
        step = np.linalg.lstsq(hessian + np.diag(damping_diag.ravel()), neg_gradient)[
            0
        ].reshape(diagonal.shape)
        # Clip the step because the linearisation is only valid within about one sigma.
        clipped_step = np.clip(step[1:], -1.0, 1.0)
        return Network(
            centers=network.centers + (clipped_step[1:] * network.sigma).T,
            sigma=network.sigma * np.exp(clipped_step[0]),
            weights=network.weights + step[0],
        )


def _linearize(samples: Samples, networks: Sequence[Network]) -> list[_Linearization]:
    designs = Designs(
        [network.n_units * (network.dimension + 2) for network in networks],
        lambda block: (_augmented_jacobian(network, block) for network in networks),
    )
    gram_results = compute_gram_matrices(samples, designs)
    return [
        _Linearization.with_best_weights(network, *result)
        for network, result in zip(networks, gram_results)
    ]


def fine_tune(
    samples: Samples, network: Network, max_passes: int = 10, min_gain: float = 0.01
) -> FineTuneResult:
    """Fine-tune a small network to reduce its RMSE, without fitting an intercept.

    Tuning converges when the relative improvement over the last ``PATIENCE`` accepted steps is below ``min_gain``.
    If ``max_passes`` is reached first, a warning is logged and the result is marked as not converged.
    """
    with samples.cached() as cached:
        [problem] = reduce_problems(cached, activation_designs([network]))
        initial_weights = problem.weights()
        [best] = _linearize(cached, [network.with_weights(initial_weights)])
        history, damping, converged = [best.rmse], INITIAL_DAMPING, False
        for _ in range(max_passes):
            trials = _linearize(
                cached,
                [best.stepped(damping * factor) for factor in DAMPING_MULTIPLIERS],
            )
            factor, trial = min(
                zip(DAMPING_MULTIPLIERS, trials), key=lambda pair: pair[1].rmse
            )
            if trial.rmse >= best.rmse:
                damping *= DAMPING_MULTIPLIERS[-1] ** len(DAMPING_MULTIPLIERS)
                continue
            best, damping = trial, damping * factor
            history.append(best.rmse)
            if (
                converged := len(history) > PATIENCE
                and best.rmse > (1 - min_gain) * history[-1 - PATIENCE]
            ):
                break
        [(_, final_rmse)] = evaluate_weights(
            cached, activation_designs([best.network]), [best.network.weights]
        )
    if not converged:
        log.warning(
            "fine-tuning used all %d passes without converging; its RMSE is %.6g",
            max_passes,
            final_rmse,
        )
    return FineTuneResult(
        best.network, problem.rmse(initial_weights), final_rmse, converged
    )
