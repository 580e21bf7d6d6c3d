"""Brute-force NumPy reference implementation of the network and its training, independent of the library."""

from typing import NamedTuple

import numpy as np


def sq_dists(points, centers):
    return np.column_stack([((points - center) ** 2).sum(axis=1) for center in centers])


def rmse(residuals):
    return np.sqrt(np.mean(np.square(residuals)))


def solve(design_matrix, labels):
    return np.linalg.lstsq(design_matrix, labels)[0]


class Model(NamedTuple):
    centers: np.ndarray
    sigma: np.ndarray
    weights: np.ndarray | None = None
    intercept: float = 0.0
    unit_ids: np.ndarray | None = None
    counts: np.ndarray | None = None

    def design(self, points):
        return np.exp(-sq_dists(points, self.centers) / self.sigma**2)

    def predict(self, points):
        return self.intercept + self.design(points) @ self.weights

    def refit(self, points, labels):
        return self._replace(weights=solve(self.design(points), labels), intercept=0.0)

    def rmse(self, points, labels):
        return rmse(labels - self.predict(points))


def units(points, centers, width_factor=3.0):
    distances = sq_dists(points, centers)
    assignments = distances.argmin(axis=1)
    unit_ids, counts = np.unique(assignments, return_counts=True)
    radii = np.sqrt(
        [distances[assignments == unit_id, unit_id].mean() for unit_id in unit_ids]
    )
    is_degenerate = radii <= 1e-12 * np.maximum(
        1, np.linalg.norm(centers[unit_ids], axis=1)
    )
    radii[is_degenerate] = radii[~is_degenerate].mean()
    return Model(
        centers[unit_ids], width_factor * radii, unit_ids=unit_ids, counts=counts
    )


def fit(points, labels, centers, width_factor=3.0):
    return units(points, centers, width_factor).refit(points, labels)


class KMeansStep(NamedTuple):
    owner: np.ndarray
    cost: float
    moved: np.ndarray


def kmeans_step(points, centers):
    distances = sq_dists(points, centers)
    assignments = distances.argmin(axis=1)
    new_centers = centers.copy()
    for unit_id in np.unique(assignments):
        new_centers[unit_id] = points[assignments == unit_id].mean(axis=0)
    return KMeansStep(assignments, distances.min(axis=1).sum(), new_centers)


def run_kmeans_steps(points, centers, max_iter=20):
    steps = []
    while len(steps) < max_iter:
        steps.append(kmeans_step(points, centers))
        if np.linalg.norm(steps[-1].moved - centers, axis=1).max() <= 1e-4:
            break
        centers = steps[-1].moved
    return steps


def compute_centroid_update_gain(points, centers):
    """Return the relative reduction in total squared distance from moving each center to its cluster mean."""
    step = kmeans_step(points, centers)
    return 1 - ((points - step.moved[step.owner]) ** 2).sum() / step.cost


def group_offsets(design_matrix, labels, group_ids):
    """Return per-group offsets and the RMSE, dummy-coding the groups with the first largest one as the baseline."""
    counts = np.bincount(group_ids)
    joint_design = np.hstack(
        [
            design_matrix,
            np.eye(len(counts))[group_ids]
            * (np.arange(len(counts)) != counts.argmax()),
        ]
    )
    solution = solve(joint_design, labels)
    return solution[design_matrix.shape[1] :], rmse(labels - joint_design @ solution)
