"""Unit activations as DataFrames, for inspection or as input to a downstream estimator."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bellfield.functions.batches import to_list_array
from bellfield.functions.columns import (
    feature_vectors,
    gaussian_activation,
    unpack_struct,
)
from bellfield.functions.kernels import gaussian, squared_distances
from bellfield.functions.scoring import (
    nearest_center,
    apply_point_function,
    to_struct_array,
)
from bellfield.network import Network
from bellfield.operators.units import Units


def explode_activations(
    df: DataFrame, network: Network, features_col: str = "features"
) -> DataFrame:
    """Return one row per valid input row and unit, with ``unit_id``, ``weight``, ``sq_dist`` and ``activation``.

    The network is captured in the task closure and rows are exploded locally, so no join or shuffle is needed.
    """

    def compute_activations(points: np.ndarray) -> pa.Array:
        sq_dist = squared_distances(points, network.centers)
        return to_struct_array(
            weight=to_list_array(np.broadcast_to(network.weights, sq_dist.shape)),
            sq_dist=to_list_array(sq_dist),
            activation=to_list_array(gaussian(sq_dist, network.sigma)),
        )

    schema = "weight array<double>, sq_dist array<double>, activation array<double>"
    units = apply_point_function(
        feature_vectors(df, features_col),
        network.dimension,
        schema,
        compute_activations,
        network.n_units,
    )
    exploded_df = df.withColumn("_units", units).selectExpr(
        "*", "posexplode(_units.weight) AS (unit_id, weight)"
    )
    value_exprs = (
        f"_units.{name}[unit_id] AS {name}" for name in ("sq_dist", "activation")
    )
    return exploded_df.selectExpr("* EXCEPT (_units)", *value_exprs)


def with_assigned_activation(
    df: DataFrame, centers: np.ndarray, units: Units, features_col: str = "features"
) -> DataFrame:
    """Assign each row to its nearest centre and add that unit's ``sigma`` and ``activation``.

    Expects the rows that ``units`` was computed from.
    """
    sigma = np.zeros(len(centers))
    sigma[units.unit_ids] = units.sigma
    assignment = nearest_center(feature_vectors(df, features_col), centers, sigma=sigma)
    return df.select("*", unpack_struct(assignment)).withColumn(
        "activation", gaussian_activation("sq_dist", "sigma")
    )


def with_design_vectors(
    df: DataFrame, centers: np.ndarray, units: Units, features_col: str = "features"
) -> DataFrame:
    """Add an ``activations`` array with one element per centre (0 if it has no unit). Labels are preserved."""

    def compute_design_matrix(points: np.ndarray) -> pa.Array:
        design = np.zeros((len(points), len(centers)))
        design[:, units.unit_ids] = units.activations(points)
        return to_list_array(design)

    vectors, (n_centers, dimension) = feature_vectors(df, features_col), centers.shape
    return df.withColumn(
        "activations",
        apply_point_function(
            vectors, dimension, "array<double>", compute_design_matrix, n_centers
        ),
    )
