"""K-means clustering with one pass over the data per iteration.

Training needs four things that Spark ML's KMeans lacks: user-supplied initial centres, resuming from a
checkpoint, sharing passes between searches, and results that are independent of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from bellfield.errors import InvalidInputError, InvalidSettingsError
from bellfield.functions.blocks import Block
from bellfield.functions.kernels import nearest
from bellfield.network import MAX_COORDINATES, validate_centers
from bellfield.operators.clusters import (
    Clusters,
    ClusterStats,
    measure_center_sets,
    measure_clusters,
    merge_tallies,
    compute_cluster_stats,
)
from bellfield.operators.samples import Samples
from bellfield.operators.seeding import seed_centers
from bellfield.sources.storage import Journal
from bellfield.sources.tables import table_from_rows

MAX_ITER = 20
TOL = 1e-4


@dataclass(frozen=True)
class CenterSearch:
    """Settings for a k-means run, initialised from ``start`` if given, else with ``n_centers`` centres using ``seed``.

    The run stops after ``max_iter`` iterations or once the centres shift by at most ``tol``. If ``min_gain`` is set,
    it also stops before an update that would reduce the total squared distance by less than that fraction.
    """

    n_centers: int = 1
    seed: int = 0
    max_iter: int = MAX_ITER
    tol: float = TOL
    min_gain: float = 0.0
    start: Sequence[Sequence[float]] | None = None

    def __post_init__(self) -> None:
        if self.n_centers < 1:
            raise InvalidSettingsError(
                f"the unit count must be at least 1, got {self.n_centers}"
            )
        if not (self.max_iter >= 0 and self.tol >= 0 and self.min_gain >= 0):
            raise InvalidSettingsError(
                "the iteration limit, tolerance and minimum gain must not be negative"
            )
        if self.start is not None:
            object.__setattr__(
                self, "start", tuple(map(tuple, validate_centers(self.start).tolist()))
            )

    def checked_for(self, dimension: int) -> Self:
        """Validate the settings against the feature dimension and return ``self``."""
        if self.start is None and self.n_centers * dimension > MAX_COORDINATES:
            raise InvalidSettingsError(
                f"unit count times dimension must be at most {MAX_COORDINATES}"
            )
        if self.start is not None and len(self.start[0]) != dimension:
            raise InvalidInputError(
                f"centres have {len(self.start[0])} coordinates, but vectors {dimension}"
            )
        return self


def find_clusters(samples: Samples, searches: Sequence[CenterSearch]) -> list[Clusters]:
    """Run all searches in shared passes, deduplicating identical ones. Callers should cache the samples first."""
    centers = {
        search: np.array(search.start)
        for search in searches
        if search.start is not None
    }
    seeded = [
        search.checked_for(samples.dimension)
        for search in dict.fromkeys(searches)
        if search.start is None
    ]
    if seeded:
        initial_centers = seed_centers(
            samples, [(search.n_centers, search.seed) for search in seeded]
        )
        centers.update(zip(seeded, initial_centers))

    remaining_iters = {search: search.max_iter for search in centers}
    results = {}
    while centers:
        clusters_by_search = dict(
            zip(centers, measure_center_sets(samples, list(centers.values())))
        )
        centers = {}
        for search, clusters in clusters_by_search.items():
            if (
                remaining_iters[search] == 0
                or clusters.shift == 0
                or clusters.gain < search.min_gain
            ):
                results[search] = clusters
            else:
                centers[search] = clusters.means
                remaining_iters[search] = (
                    0 if clusters.shift <= search.tol else remaining_iters[search] - 1
                )
    return [results[search] for search in searches]


def refine_with_checkpoints(
    samples: Samples,
    initial_centers: np.ndarray,
    state_path: str,
    max_iter: int = MAX_ITER,
    tol: float = TOL,
) -> tuple[Clusters, int]:
    """Refine the given centres, checkpointing each iteration, and return the clusters and iteration count.

    If ``state_path`` holds an interrupted run, resume from its latest checkpoint.
    """
    journal = Journal(samples.spark, state_path)
    n_iter, state = journal.latest()
    if state is None:
        n_iter = 0
        state = {"centers": initial_centers.tolist(), "shift": None}
        journal.record(n_iter, state)
    elif journal.read(0)["centers"] != initial_centers.tolist():
        raise InvalidSettingsError(
            f"{state_path} holds a run that started from other centres"
        )

    with samples.cached() as cached:
        while True:
            clusters = measure_clusters(cached, np.array(state["centers"]))
            if n_iter >= max_iter or (n_iter > 0 and state["shift"] <= tol):
                return clusters, n_iter
            n_iter += 1
            state = {"centers": clusters.means.tolist(), "shift": float(clusters.shift)}
            journal.record(n_iter, state)


def _measure_reassignments(
    samples: Samples, centers: np.ndarray, prev_centers: np.ndarray | None
) -> tuple[Clusters, int]:
    """Return the clusters and reassigned row count. Previous assignments are recomputed to avoid storing them."""

    def summarize(block: Block) -> tuple[ClusterStats, int]:
        unit, sq_dist = nearest(block.points, centers)
        changed = (
            len(unit)
            if prev_centers is None
            else np.count_nonzero(unit != nearest(block.points, prev_centers)[0])
        )
        return compute_cluster_stats(block.points, unit, sq_dist, len(centers)), int(
            changed
        )

    stats, n_changed = samples.reduce(
        summarize, lambda a, b: (merge_tallies(a[0], b[0]), a[1] + b[1])
    )
    return Clusters(centers, *stats), n_changed


def compute_cost_history(
    samples: Samples,
    initial_centers: np.ndarray,
    max_iter: int = MAX_ITER,
    tol: float = TOL,
) -> DataFrame:
    """Return each iteration's cost, reassigned row count and empty cluster count, measured before its centre update."""
    history = []
    centers = initial_centers
    prev_centers = None
    with samples.cached() as cached:
        for iteration in range(1, max_iter + 1):
            clusters, n_changed = _measure_reassignments(cached, centers, prev_centers)
            history.append(
                (
                    iteration,
                    clusters.cost,
                    n_changed,
                    np.count_nonzero(clusters.counts == 0),
                )
            )
            if clusters.shift <= tol:
                break
            centers, prev_centers = clusters.means, centers
    return table_from_rows(
        samples.spark,
        "round_no int, cost double, n_changed bigint, n_empty int",
        history,
    )
