"""Parameters and inference for a Gaussian radial basis function (RBF) network."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.typing import ArrayLike

from bellfield.errors import InvalidModel
from bellfield.functions.kernels import (
    gaussian,
    row_slices,
    squared_distances,
    iter_tiles_within_radius,
)

# Centres are sent to every task, so cap their size at 128 MB of coordinates.
MAX_COORDINATES = 1 << 24


def _validate_finite_array(values: ArrayLike, name: str, ndim: int) -> np.ndarray:
    try:
        array = np.array(values, dtype=np.float64)
    except (TypeError, ValueError) as error:
        raise InvalidModel(f"{name} must be numbers in lists of one length") from error
    if array.ndim != ndim or array.size == 0:
        raise InvalidModel(
            f"{name} must be non-empty with {ndim} axes, got shape {array.shape}"
        )
    if not np.isfinite(array).all():
        raise InvalidModel(f"{name} must be finite")
    return array


def validate_centers(centers: ArrayLike) -> np.ndarray:
    """Validate that the centres form a finite 2D array small enough to send to every task."""
    array = _validate_finite_array(centers, "centers", 2)
    if array.size > MAX_COORDINATES:
        raise InvalidModel(
            f"centers hold {array.size} coordinates; at most {MAX_COORDINATES} are supported"
        )
    return array


@dataclass(eq=False)
class Network:
    """Predicts ``intercept + sum(weight * exp(-d^2 / sigma^2))``, where d is the distance to each centre."""

    centers: np.ndarray
    sigma: np.ndarray
    weights: np.ndarray
    intercept: float = 0.0

    def __post_init__(self) -> None:
        self.centers = validate_centers(self.centers)
        self.sigma = _validate_finite_array(self.sigma, "sigma", 1)
        self.weights = _validate_finite_array(self.weights, "weights", 1)
        self.intercept = float(_validate_finite_array(self.intercept, "intercept", 0))
        if not len(self.centers) == len(self.sigma) == len(self.weights):
            raise InvalidModel(
                "centers, sigma and weights must have one entry per unit"
            )
        if (self.sigma <= 0).any():
            raise InvalidModel("sigma must be positive")

    @property
    def n_units(self) -> int:
        return self.centers.shape[0]

    @property
    def dimension(self) -> int:
        return self.centers.shape[1]

    def fields(self) -> tuple[float, list[list[float]], list[float], list[float]]:
        """Return the intercept, centres, sigmas and weights as Python values, in storage order."""
        return (
            self.intercept,
            self.centers.tolist(),
            self.sigma.tolist(),
            self.weights.tolist(),
        )

    def with_weights(self, weights: ArrayLike) -> Self:
        """Return a copy with the given weights and a zero intercept, as produced by a refit."""
        return type(self)(self.centers, self.sigma, weights)

    def activations(self, points: np.ndarray) -> np.ndarray:
        """Return the ``rows x units`` activation matrix."""
        return gaussian(squared_distances(points, self.centers), self.sigma)

    def predict(self, points: np.ndarray, tolerance: float = 0.0) -> np.ndarray:
        """Return one prediction per point. Equal points get bitwise-identical results regardless of batching.

        A positive ``tolerance`` drops that guarantee and skips distant units whose total contribution is below it.
        """
        sums = np.empty(len(points))
        if tolerance > 0:
            ratio = np.maximum(self.n_units * np.abs(self.weights) / tolerance, 1.0)
            for rows, units, sq_dist in iter_tiles_within_radius(
                points, self.centers, self.sigma**2 * np.log(ratio)
            ):
                sums[rows] = gaussian(sq_dist, self.sigma[units]) @ self.weights[units]
        else:
            for rows in row_slices(len(points), self.n_units):
                sums[rows] = np.einsum(
                    "ij,j->i", self.activations(points[rows]), self.weights
                )
        return sums + self.intercept
