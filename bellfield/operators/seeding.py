"""K-means center initialization in two passes, regardless of the number of units.

As in scalable k-means++ (Bahmani et al., 2012), candidates are oversampled, weighted by the number of rows nearest
to them and then reduced. Here the candidates are the distinct points with the lowest seeded hashes, so the result
is independent of partitioning and row order, and a heavily duplicated point yields only one candidate.
"""

import math
from collections.abc import Sequence

import numpy as np

from bellfield.functions.blocks import Block
from bellfield.functions.kernels import nearest
from bellfield.operators.clusters import (
    Clusters,
    measure_center_sets,
    compute_cluster_stats,
)
from bellfield.operators.samples import Samples

CANDIDATES_PER_CENTER = 16
MAX_EXTRA_CANDIDATES = 8192
LOCAL_KMEANS_STEPS = 30
# Each round adds one extra center per this many already chosen, so the number of rounds grows logarithmically.
CHOSEN_PER_PICK = 32

# Group IDs, hashes and coordinates of the sampled points, sorted by group ID and hash.
CandidateSample = tuple[np.ndarray, np.ndarray, np.ndarray]


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function."""
    state = state + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> 31)


def _hash_points(points: np.ndarray, seed: int) -> np.ndarray:
    """Return a 64-bit hash of each point. Numerically equal points have equal hashes."""
    hashes = _splitmix64(np.array([seed % 2**64], np.uint64))
    for coords in points.T:
        # Adding zero normalizes -0.0 to 0.0.
        hashes = _splitmix64(hashes ^ (coords + 0.0).view(np.uint64))
    return hashes


def _bottom_k_by_hash(
    groups: np.ndarray, hashes: np.ndarray, points: np.ndarray, count: int
) -> CandidateSample:
    order = np.argsort(hashes)
    order = order[np.argsort(groups[order], kind="stable")]
    is_first = np.r_[
        True, (np.diff(groups[order]) != 0) | (np.diff(hashes[order]) != 0)
    ]
    order = order[is_first]
    rank = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
    order = order[rank < count]
    return groups[order], hashes[order], points[order]


def draw(
    points: np.ndarray, count: int, seed: int, groups: np.ndarray | None = None
) -> CandidateSample:
    """Sample up to ``count`` distinct points from each group."""
    groups = np.zeros(len(points), np.int64) if groups is None else groups
    return _bottom_k_by_hash(groups, _hash_points(points, seed), points, count)


def merge_draws(
    left: CandidateSample, right: CandidateSample, count: int
) -> CandidateSample:
    """Merge two samples, keeping the ``count`` distinct points with the lowest hashes in each group."""
    return _bottom_k_by_hash(
        *(np.concatenate(pair) for pair in zip(left, right)), count
    )


def weighted_candidates(
    samples: Samples, requests: Sequence[tuple[int, int]]
) -> list[Clusters]:
    """For each ``(unit count, seed)``, oversample candidate centers and compute their cluster stats on all rows."""
    sizes = [
        min(CANDIDATES_PER_CENTER * k, 2 * k + MAX_EXTRA_CANDIDATES)
        for k, _ in requests
    ]

    def summarize(block: Block) -> list[CandidateSample]:
        return [
            draw(block.points, size, seed) for size, (_, seed) in zip(sizes, requests)
        ]

    def merge(
        left: list[CandidateSample], right: list[CandidateSample]
    ) -> list[CandidateSample]:
        return list(map(merge_draws, left, right, sizes))

    candidate_samples = samples.reduce(
        summarize, merge, summary_bytes=8 * sum(sizes) * (samples.dimension + 2)
    )
    return measure_center_sets(samples, [points for _, _, points in candidate_samples])


def greedy_kmeans_plus_plus(
    points: np.ndarray, copies: np.ndarray, n_centers: int, seed: int
) -> np.ndarray:
    """Select up to ``n_centers`` distinct points, weighted by ``copies``, using greedy k-means++ in growing batches.

    Each new center is the best of a few sampled trials by cost reduction. A point contributes only to its nearest
    trial, which keeps the centers of one batch apart and avoids computing distances to distant trials.
    """
    rng = np.random.default_rng(seed % 2**64)
    n_trials = 2 + int(math.log(n_centers))
    center_ids = [rng.choice(len(points), p=copies / copies.sum())]
    _, sq_dist = nearest(points, points[center_ids])
    while len(center_ids) < n_centers and (costs := copies * sq_dist).any():
        batch_size = min(
            n_centers - len(center_ids), 1 + len(center_ids) // CHOSEN_PER_PICK
        )
        trials = rng.choice(len(points), batch_size * n_trials, p=costs / costs.sum())
        nearest_trial, trial_sq_dist = nearest(points, points[trials])
        gains = np.bincount(
            nearest_trial,
            copies * np.maximum(sq_dist - trial_sq_dist, 0.0),
            len(trials),
        )
        best_trials = gains.reshape(batch_size, n_trials).argmax(
            axis=1
        ) + n_trials * np.arange(batch_size)
        new_ids = trials[best_trials[gains[best_trials] > 0]]
        center_ids.extend(new_ids)
        sq_dist = np.minimum(sq_dist, nearest(points, points[new_ids])[1])
    return points[center_ids]


def run_weighted_kmeans(
    points: np.ndarray, copies: np.ndarray, centers: np.ndarray
) -> Clusters:
    """Run local k-means on ``points``, weighted by ``copies`` and initialized with ``centers``."""
    for _ in range(LOCAL_KMEANS_STEPS):
        clusters = Clusters(
            centers,
            *compute_cluster_stats(
                points, *nearest(points, centers), len(centers), copies
            ),
        )
        centers = clusters.means
        if clusters.shift == 0:
            break
    return clusters


def seed_centers(
    samples: Samples, requests: Sequence[tuple[int, int]]
) -> list[np.ndarray]:
    """Return initial centers for each ``(unit count, seed)``, capped at the number of distinct points."""
    initial_centers = []
    for candidates, (n_centers, seed) in zip(
        weighted_candidates(samples, requests), requests
    ):
        centers = greedy_kmeans_plus_plus(
            candidates.means, candidates.counts, n_centers, seed
        )
        initial_centers.append(
            run_weighted_kmeans(candidates.means, candidates.counts, centers).means
        )
    return initial_centers
