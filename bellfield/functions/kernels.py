"""Distance computations between a batch of points and a network's centres.

Points are ``rows x dimension`` arrays and centres are ``units x dimension``. Work is split into tiles of about
``MAX_TILE_CELLS`` row-unit pairs, so no task materializes a batch's full distance matrix.
"""

from collections.abc import Callable, Iterator

import numpy as np

from bellfield.errors import InvalidInputError

MAX_TILE_CELLS = 1 << 15
# Up to this dimension, per-axis subtraction outperforms dot products, and bounding-box pruning is effective.
LOW_DIMENSION = 8
FEW_UNITS_PER_AXIS = 16

UnitFilter = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
Tile = tuple[np.ndarray | slice, np.ndarray, np.ndarray]


def row_slices(n_rows: int, n_columns: int, min_rows: int = 1) -> list[slice]:
    """Split rows into slices whose ``n_columns``-wide matrix fits the CPU cache; empty input gives one empty slice."""
    step = max(min_rows, MAX_TILE_CELLS // max(n_columns, 1))
    return [slice(start, start + step) for start in range(0, max(n_rows, 1), step)]


def common_dimension(points: np.ndarray, centers: np.ndarray) -> int:
    """Return the dimension shared by points and centres, raising on a mismatch."""
    if points.shape[1] != centers.shape[1]:
        raise InvalidInputError(
            f"centres have {centers.shape[1]} coordinates, but vectors {points.shape[1]}"
        )
    return points.shape[1]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean norms along the last axis."""
    return np.einsum("...i,...i->...", vectors, vectors)


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute the ``rows x units`` squared distances. Numerically stable even for data far from the origin."""
    if common_dimension(points, centers) > LOW_DIMENSION:
        return _squared_distances_by_product(points, centers)
    sq_dist = None
    for point_axis, center_axis in zip(points.T, np.ascontiguousarray(centers.T)):
        diff = np.subtract.outer(point_axis, center_axis)
        diff *= diff
        sq_dist = diff if sq_dist is None else np.add(sq_dist, diff, out=sq_dist)
    return sq_dist


def _squared_distances_by_product(
    points: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Compute squared distances with dot products, falling back to subtraction for cancellation and near ties."""
    origin = np.median(centers[:: 1 + len(centers) // 16], axis=0)
    shifted_points = points - origin
    shifted_centers = centers - origin
    sq_norm_sums = np.add.outer(
        squared_norms(shifted_points), squared_norms(shifted_centers)
    )
    # Per-row products are bitwise reproducible regardless of row position; a single matrix product is not.
    sq_dist = sq_norm_sums - 2.0 * np.matvec(shifted_centers, shifted_points)
    rows, units = np.nonzero(
        sq_dist <= sq_dist.min(axis=1, keepdims=True) + 1e-4 * sq_norm_sums
    )
    for chunk in row_slices(len(rows), points.shape[1]):
        sq_dist[rows[chunk], units[chunk]] = squared_norms(
            points[rows[chunk]] - centers[units[chunk]]
        )
    return sq_dist


def gaussian(sq_dist: np.ndarray, sigma: np.ndarray) -> np.ndarray:
    """Compute ``exp(-sq_dist / sigma^2)``. Note that the denominator is not ``2 * sigma^2``."""
    exponent = sq_dist * (-1.0 / (sigma * sigma))
    return np.exp(exponent, out=exponent)


def iter_distance_tiles(
    points: np.ndarray, centers: np.ndarray, unit_filter: UnitFilter, min_rows: int = 32
) -> Iterator[Tile]:
    """Yield ``(rows, units, squared distances)`` tiles in which each row appears once, with its candidate units.

    The points' bounding box is recursively bisected. For each box, ``unit_filter(units, min_sq_dist, max_sq_dist)``
    selects units by their minimum and maximum squared distance to it. Pruning is ineffective in high dimensions
    or with few units, so in those cases distances to all units are computed.
    """
    all_units = np.arange(len(centers))
    dimension = common_dimension(points, centers)
    if (
        dimension > LOW_DIMENSION
        or len(centers) <= FEW_UNITS_PER_AXIS * dimension
        or not len(points)
    ):
        for rows in row_slices(len(points), len(centers), min_rows):
            yield rows, all_units, squared_distances(points[rows], centers)
        return

    center_coords = np.ascontiguousarray(centers.T)
    boxes = [(np.arange(len(points)), np.ascontiguousarray(points.T), all_units)]
    while boxes:
        rows, point_coords, units = boxes.pop()
        box_min = point_coords.min(axis=1)
        box_max = point_coords.max(axis=1)
        candidate_coords = center_coords.take(units, axis=1)
        dist_below = box_min[:, None] - candidate_coords
        dist_above = candidate_coords - box_max[:, None]
        min_sq_dist = np.square(
            np.maximum(np.maximum(dist_below, dist_above), 0.0)
        ).sum(axis=0)
        max_sq_dist = np.square(np.minimum(dist_below, dist_above)).sum(axis=0)
        units = units[unit_filter(units, min_sq_dist, max_sq_dist)]

        split_axis = np.argmax(box_max - box_min)
        midpoint = box_min[split_axis] / 2 + box_max[split_axis] / 2
        should_split = (
            len(rows) * len(units) > MAX_TILE_CELLS
            and len(rows) > min_rows
            and len(units) > 4
        )
        if should_split and box_min[split_axis] <= midpoint < box_max[split_axis]:
            in_lower_half = point_coords[split_axis] <= midpoint
            for child_indices in (
                np.flatnonzero(in_lower_half),
                np.flatnonzero(~in_lower_half),
            ):
                boxes.append(
                    (
                        rows.take(child_indices),
                        point_coords.take(child_indices, axis=1),
                        units,
                    )
                )
        else:
            for chunk in row_slices(len(rows), len(units), min_rows):
                yield rows[chunk], units, squared_distances(
                    point_coords[:, chunk].T, centers[units]
                )


def iter_tiles_within_radius(
    points: np.ndarray, centers: np.ndarray, sq_radii: np.ndarray, min_rows: int = 32
) -> Iterator[Tile]:
    """Yield tiles that include, for each row, at least the units whose radius covers it (given as ``sq_radii``)."""
    return iter_distance_tiles(
        points,
        centers,
        lambda units, min_sq_dist, _: min_sq_dist <= sq_radii[units],
        min_rows,
    )


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and squared distance to each point's nearest centre, breaking ties by lowest index."""

    def is_candidate(
        units: np.ndarray, min_sq_dist: np.ndarray, max_sq_dist: np.ndarray
    ) -> np.ndarray:
        return min_sq_dist <= max_sq_dist.min() * (1 + 1e-12)

    nearest_ids = np.empty(len(points), np.intp)
    sq_dist = np.empty(len(points))
    for rows, units, tile_sq_dist in iter_distance_tiles(points, centers, is_candidate):
        nearest_in_tile = tile_sq_dist.argmin(axis=1)
        nearest_ids[rows] = units[nearest_in_tile]
        sq_dist[rows] = tile_sq_dist[np.arange(len(nearest_in_tile)), nearest_in_tile]
    return nearest_ids, sq_dist
