"""Build Gaussian units from clusters, dropping empty clusters and deriving each width from the cluster's radius."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from bellfield.errors import InvalidInputError, InvalidSettingsError
from bellfield.functions.kernels import gaussian, squared_distances
from bellfield.network import Network
from bellfield.operators.clusters import Clusters
from bellfield.sources.tables import table_from_columns

# A radius is degenerate if it is at most this fraction of its center's norm, or of 1 for a center near the origin.
DEGENERATE_RADIUS = 1e-12

UNIT_FIELDS = "unit_id int, center array<double>, n_points bigint, mean_sq_dist double, degenerate boolean, sigma double"


def check_width_factor(width_factor: float) -> None:
    """Raise ``InvalidSettingsError`` unless the width factor is finite and positive."""
    if not (math.isfinite(width_factor) and width_factor > 0):
        raise InvalidSettingsError(
            f"the width factor must be finite and positive, got {width_factor}"
        )


def impute_degenerate_radii(
    centers: np.ndarray, mean_sq_dist: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return RMS radii with degenerate values replaced by the mean of the rest, and a mask of the replaced values.

    The last axis of ``mean_sq_dist`` indexes the units.
    """
    radius = np.sqrt(mean_sq_dist)
    degenerate = radius <= DEGENERATE_RADIUS * np.maximum(
        1.0, np.linalg.norm(centers, axis=-1)
    )
    n_valid = np.maximum(np.count_nonzero(~degenerate, axis=-1, keepdims=True), 1)
    mean_radius = radius.sum(axis=-1, where=~degenerate, keepdims=True) / n_valid
    return np.where(degenerate, mean_radius, radius), degenerate


@dataclass(eq=False)
class Units:
    """Non-empty clusters and their widths, ordered by ``unit_ids`` (indices into the full set of centers)."""

    unit_ids: np.ndarray
    centers: np.ndarray
    counts: np.ndarray
    mean_sq_dist: np.ndarray
    degenerate: np.ndarray
    sigma: np.ndarray

    @classmethod
    def from_totals(
        cls,
        centers: np.ndarray,
        counts: np.ndarray,
        sum_sq_dist: np.ndarray,
        width_factor: float,
    ) -> Self:
        check_width_factor(width_factor)
        ids = np.flatnonzero(counts)
        mean_sq_dist = sum_sq_dist[ids] / counts[ids]
        radius, degenerate = impute_degenerate_radii(centers[ids], mean_sq_dist)
        if len(ids) and degenerate.all():
            raise InvalidInputError(
                "every radius vanishes: all rows lie on their centres, so no unit has a width"
            )
        return cls(
            ids,
            centers[ids],
            counts[ids],
            mean_sq_dist,
            degenerate,
            width_factor * radius,
        )

    @classmethod
    def of(cls, clusters: Clusters, width_factor: float) -> Self:
        return cls.from_totals(
            clusters.centers, clusters.counts, clusters.sum_sq_dist, width_factor
        )

    @property
    def n_units(self) -> int:
        return len(self.unit_ids)

    def activations(self, points: np.ndarray) -> np.ndarray:
        """Return the ``rows x units`` activation matrix."""
        return gaussian(squared_distances(points, self.centers), self.sigma)

    def with_weights(self, weights: np.ndarray) -> Network:
        return Network(self.centers, self.sigma, weights)

    def columns(self) -> dict[str, np.ndarray]:
        """Return the ``UNIT_FIELDS`` values, keyed by column name."""
        return {
            "unit_id": self.unit_ids,
            "center": self.centers,
            "n_points": self.counts,
            "mean_sq_dist": self.mean_sq_dist,
            "degenerate": self.degenerate,
            "sigma": self.sigma,
        }

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per unit, with the ``UNIT_FIELDS`` schema."""
        return table_from_columns(spark, UNIT_FIELDS, **self.columns())
