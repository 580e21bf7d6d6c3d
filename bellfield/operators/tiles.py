"""Model an arbitrarily large surface with one small network per overlapping square tile.

Tile midpoints lie on a square grid. A tile's blending weight (``share``) decreases linearly along each axis, from 1
at its midpoint to 0 at the next one, so each point's weights sum to 1 and the blended surface is continuous. Tiles
are stored in a DataFrame and joined to the points on the tile key.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, floor, getbit, greatest, lit, when

from bellfield.errors import InvalidSettingsError
from bellfield.functions.columns import is_finite, named
from bellfield.operators.features import with_features
from bellfield.operators.per_group import fit_per_group_with_centers
from bellfield.operators.stored_networks import explode_units
from bellfield.sources.storage import materialize, persisted

# A tile key packs two grid indices, so each must fit in 32 bits.
_KEY_BASE = 1 << 32
_MAX_STEPS = (1 << 31) - 2


def _tile_centers(spacing: float, units_per_side: int, tiles: np.ndarray) -> np.ndarray:
    """Return the ``tiles x units x 2`` centers for the given tile keys, ordered by x and then y."""
    x_indices = (tiles + _KEY_BASE // 2) // _KEY_BASE
    midpoints = spacing * np.column_stack([x_indices, tiles - x_indices * _KEY_BASE])
    unit_indices = np.indices((units_per_side, units_per_side)).reshape(2, -1).T
    return midpoints[:, None, :] + spacing * (
        (2 * unit_indices + 1) / units_per_side - 1
    )


@dataclass(frozen=True)
class Tiling:
    """A grid of tiles ``spacing`` apart and twice as wide, with ``units_per_side`` evenly spaced centers per axis."""

    spacing: float = 2000.0
    units_per_side: int = 4
    width_factor: float = 3.0
    min_points: int = 50

    def __post_init__(self) -> None:
        if not (0 < self.spacing < math.inf and self.units_per_side >= 1):
            raise InvalidSettingsError(
                "tiles need a finite, positive spacing and at least one unit"
            )

    def with_shares(self, points: DataFrame) -> DataFrame:
        """Return one row per point and ``tile`` with positive ``share``. The tile is null if x or y is not finite."""
        in_range = (F.abs("x") < _MAX_STEPS * self.spacing) & (
            F.abs("y") < _MAX_STEPS * self.spacing
        )
        corners = points.withColumn(
            "corner", explode_outer(when(in_range, lit([0, 1, 2, 3])))
        )
        indices = {
            axis: floor(col(axis) / self.spacing) + getbit("corner", lit(bit))
            for bit, axis in enumerate("xy")
        }
        weight_x, weight_y = (
            greatest(
                lit(0.0), 1 - F.abs(col(axis) - index * self.spacing) / self.spacing
            )
            for axis, index in indices.items()
        )
        weighted = corners.withColumns(
            {
                "tile": indices["x"] * _KEY_BASE + indices["y"],
                "share": weight_x * weight_y,
            }
        )
        return weighted.filter("share > 0 OR corner IS NULL").drop("corner")

    def fit(self, samples: DataFrame, limit: int | None = None) -> DataFrame:
        """Fit a network per tile on x, y and z, returning ``tile``, ``midpoint`` and the network parameters.

        Each tile uses all finite rows it covers, with z centered on their mean. It is dropped if it has fewer than
        ``min_points`` rows or they all lie on its centers. No task receives more than ``limit`` rows of one tile.
        """
        valid_rows = samples.filter(is_finite("x", "y", "z")).selectExpr(
            "x", "y", "z AS label"
        )
        centers_fn = partial(_tile_centers, self.spacing, self.units_per_side)
        # Persist so counting rows per tile and fitting share one scan. Use disk, as the cache grows with the input.
        with persisted(valid_rows, StorageLevel.DISK_ONLY):
            tile_rows = with_features(self.with_shares(valid_rows), ["x", "y"])
            networks = fit_per_group_with_centers(
                tile_rows,
                "tile",
                centers_fn,
                self.width_factor,
                self.min_points,
                2,
                limit,
            )
            fitted = materialize(networks.filter("status = 'fitted'"), "tile-networks")
        x_index = f"shiftright(tile + {_KEY_BASE // 2}L, 32)"
        midpoint = ", ".join(
            f"{float(self.spacing)!r}d * ({n})"
            for n in (x_index, f"tile - {x_index} * {_KEY_BASE}L")
        )
        return fitted.selectExpr(
            "tile",
            f"array({midpoint}) AS midpoint",
            "intercept",
            "centers",
            "sigma",
            "coefficients",
        )

    def blend(self, targets: DataFrame, id_col: str, tiles: DataFrame) -> DataFrame:
        """Return each target's covering ``n_tiles`` and their weighted ``prediction``. ``id_col`` must be unique."""
        joined = self.with_shares(targets.select(id_col, "x", "y")).join(
            explode_units(tiles), "tile", "left"
        )
        sq_dist = (
            "(x - center[0]) * (x - center[0]) + (y - center[1]) * (y - center[1])"
        )
        term = f"if(unit_id = 0, intercept, 0d) + weight * exp(-({sq_dist}) / (sigma * sigma))"
        blended = f"sum(share * ({term})) / sum(if(unit_id = 0, share, NULL))"
        return joined.groupBy(id_col).agg(
            *named(n_tiles="int(count_if(unit_id = 0))", prediction=blended)
        )
