"""Column expressions that evaluate a network on each row.

All are row-wise Arrow UDFs that capture the network in their closure, so they need no join or shuffle and work in
batch and streaming queries. They return null if a vector is null, has the wrong dimension or has a non-finite value.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from bellfield.functions.batches import (
    rebatch_vectors,
    to_list_array,
    to_point_matrix,
    scatter_with_nulls,
)
from bellfield.functions.kernels import nearest, row_slices, squared_distances
from bellfield.network import Network

PointFunction = Callable[[np.ndarray], pa.Array]


def apply_point_function(
    features: Column | str,
    dimension: int,
    return_type: str,
    compute: PointFunction,
    output_length: int = 1,
) -> Column:
    """Apply ``compute`` to matrices of valid vectors in an Arrow UDF, producing up to ``output_length`` values per row."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunks in rebatch_vectors(batches, max(dimension, output_length)):
            points, valid_mask = to_point_matrix(pa.concat_arrays(chunks), dimension)
            yield scatter_with_nulls(compute(points), valid_mask)

    return arrow_udf(evaluate, return_type)(features)


def with_row_slicing(n_units: int, compute: PointFunction) -> PointFunction:
    """Wrap ``compute`` to run on row slices, limiting the size of its ``rows x units`` matrix."""

    def compute_in_slices(points: np.ndarray) -> pa.Array:
        return pa.concat_arrays(
            [compute(points[rows]) for rows in row_slices(len(points), n_units)]
        )

    return compute_in_slices


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into one Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def prediction(
    features: Column | str, network: Network, tolerance: float = 0.0
) -> Column:
    """Return the network's prediction. A positive ``tolerance`` trades up to that much absolute error for speed."""
    return apply_point_function(
        features,
        network.dimension,
        "double",
        lambda points: pa.array(network.predict(points, tolerance)),
    )


def predictions(
    features: Column | str, networks: Sequence[Network], tolerance: float = 0.0
) -> Column:
    """Return an array column with one prediction per network."""

    def compute(points: np.ndarray) -> pa.Array:
        return to_list_array(
            np.column_stack(
                [network.predict(points, tolerance) for network in networks]
            )
        )

    return apply_point_function(
        features, networks[0].dimension, "array<double>", compute
    )


def nearest_center(
    features: Column | str, centers: np.ndarray, **unit_attributes: np.ndarray
) -> Column:
    """Return ``(unit_id, sq_dist)`` for the nearest centre, plus its scalar or vector from each of ``unit_attributes``.

    Ties are broken by lowest unit id.
    """

    def compute(points: np.ndarray) -> pa.Array:
        unit_id, sq_dist = nearest(points, centers)
        attributes = {name: values[unit_id] for name, values in unit_attributes.items()}
        attributes = {
            name: to_list_array(values) if values.ndim > 1 else values
            for name, values in attributes.items()
        }
        return to_struct_array(
            unit_id=unit_id.astype(np.int32), sq_dist=sq_dist, **attributes
        )

    extra_fields = [
        f"{name} {'array<double>' if values.ndim > 1 else 'double'}"
        for name, values in unit_attributes.items()
    ]
    return apply_point_function(
        features,
        centers.shape[1],
        ", ".join(["unit_id int, sq_dist double", *extra_fields]),
        compute,
    )


def most_active_unit(features: Column | str, network: Network) -> Column:
    """Return ``(unit_id, scaled_distance)`` for the unit with the smallest sigma-scaled distance.

    Distances are compared because activations all underflow to zero far from the centres.
    """

    def compute(points: np.ndarray) -> pa.Array:
        sq_dist = squared_distances(points, network.centers)
        unit_id = (sq_dist / network.sigma**2).argmin(axis=1)
        scaled_distance = (
            np.sqrt(sq_dist[np.arange(len(points)), unit_id]) / network.sigma[unit_id]
        )
        return to_struct_array(
            unit_id=unit_id.astype(np.int32), scaled_distance=scaled_distance
        )

    return_type = "unit_id int, scaled_distance double"
    return apply_point_function(
        features,
        network.dimension,
        return_type,
        with_row_slicing(network.n_units, compute),
    )


def gradient(features: Column | str, network: Network) -> Column:
    """Return the prediction's analytic gradient as an array with one partial derivative per feature."""
    coefficients = -2.0 * network.weights / network.sigma**2

    def compute(points: np.ndarray) -> pa.Array:
        scaled_activations = network.activations(points) * coefficients
        offsets = (
            np.subtract.outer(*axis) for axis in zip(points.T, network.centers.T)
        )
        return to_list_array(
            np.column_stack(
                [
                    np.einsum("ij,ij->i", scaled_activations, offset)
                    for offset in offsets
                ]
            )
        )

    return apply_point_function(
        features,
        network.dimension,
        "array<double>",
        with_row_slicing(network.n_units, compute),
    )


def largest_contributions(
    features: Column | str, network: Network, count: int, floor: float
) -> Column:
    """Return ``(unit_ids, contributions, prediction)`` with up to ``count`` terms of magnitude at least ``floor``.

    Terms are sorted by descending magnitude, with ties broken by lowest unit id. The prediction includes all units.
    """

    def compute(points: np.ndarray) -> pa.Array:
        contributions = network.activations(points) * network.weights
        magnitude = np.abs(contributions)
        top_unit_ids = np.empty((len(points), min(count, network.n_units)), np.int32)
        for rank in range(top_unit_ids.shape[1]):
            top_unit_ids[:, rank] = magnitude.argmax(axis=1)
            magnitude[np.arange(len(points)), top_unit_ids[:, rank]] = -1.0
        top_contributions = np.take_along_axis(contributions, top_unit_ids, axis=1)
        keep_mask = np.abs(top_contributions) >= floor
        return to_struct_array(
            unit_ids=to_list_array(top_unit_ids, keep_mask),
            contributions=to_list_array(top_contributions, keep_mask),
            prediction=contributions.sum(axis=1) + network.intercept,
        )

    return_type = "unit_ids array<int>, contributions array<double>, prediction double"
    return apply_point_function(
        features,
        network.dimension,
        return_type,
        with_row_slicing(network.n_units, compute),
    )
