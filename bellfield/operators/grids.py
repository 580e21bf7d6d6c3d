"""Evaluate a surface on regular grids defined by ``grid_id``, ``x0``, ``y0``, ``spacing``, ``nx``, ``ny``.

Grids are split into tiles so that a single large grid is distributed across the cluster. Only tile metadata
is shuffled; nodes are generated in the task that evaluates them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bellfield.errors import InvalidModel
from bellfield.functions.columns import finite_sql, named
from bellfield.functions.kernels import gaussian
from bellfield.network import Network
from bellfield.parallelism import task_count

TILE_SIZE = 64
BATCH_BYTES = 4 << 20


def grid_status() -> Column:
    """Return a column with each grid's validation failure reason, or 'ok' if the grid is valid."""
    return expr(f"""CASE
        WHEN NOT ({finite_sql("x0")} AND {finite_sql("y0")}) THEN 'bad_origin'
        WHEN NOT ({finite_sql("spacing")} AND spacing > 0) THEN 'bad_spacing'
        WHEN NOT coalesce(nx >= 1 AND ny >= 1, false) THEN 'bad_size'
        ELSE 'ok' END""")


@dataclass
class Tile:
    """A ``width`` by ``height`` block of grid nodes, starting at node ``(ix0, iy0)``."""

    grid_id: int
    x0: float
    y0: float
    spacing: float
    nx: int
    ny: int
    ix0: int
    iy0: int
    width: int
    height: int

    def axes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the node coordinates along the x and y axes."""
        return (
            self.x0 + (self.ix0 + np.arange(self.width)) * self.spacing,
            self.y0 + (self.iy0 + np.arange(self.height)) * self.spacing,
        )

    def heights(self, network: Network) -> np.ndarray:
        """Return the predictions as a ``width x height`` array.

        The Gaussian kernel is separable, so each unit needs only ``width + height`` exponentials.
        """
        x_factors, y_factors = (
            gaussian(np.square(np.subtract.outer(*axis)), network.sigma)
            for axis in zip(self.axes(), network.centers.T)
        )
        return (
            np.einsum("ik,jk->ij", x_factors * network.weights, y_factors)
            + network.intercept
        )


def require_2d_networks(*networks: Network) -> None:
    """Raise ``InvalidModel`` unless every network takes two-dimensional input."""
    if any(network.dimension != 2 for network in networks):
        raise InvalidModel("a grid needs a network over two coordinates")


def map_tiles(
    grids: DataFrame,
    tile_fn: Callable[[Tile], dict[str, ArrayLike]],
    fields_ddl: str,
    tile_size: int = TILE_SIZE,
    overlap: int = 0,
) -> DataFrame:
    """Apply ``tile_fn`` to each tile of the valid grids, returning ``grid_id`` and the columns in ``fields_ddl``.

    Adjacent tiles share ``overlap`` rows or columns of nodes.
    """
    schema = StructType.fromDDL(f"grid_id bigint, {fields_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for tile in (Tile(**row) for batch in batches for row in batch.to_pylist()):
            columns = tile_fn(tile)
            grid_id = np.full(len(next(iter(columns.values()))), tile.grid_id)
            buffer.append(
                pa.record_batch({"grid_id": grid_id, **columns}, schema=arrow_schema)
            )
            n_bytes += buffer[-1].get_total_buffer_size()
            if n_bytes >= BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    def tile_starts_sql(size_col: str) -> str:
        return f"explode(sequence(0, greatest({size_col} - {1 + overlap:d}, 0), {tile_size:d}))"

    span = tile_size + overlap
    return (
        grids.where(grid_status() == "ok")
        .selectExpr(
            "grid_id",
            "x0",
            "y0",
            "spacing",
            "nx",
            "ny",
            f"{tile_starts_sql('nx')} AS ix0",
        )
        .selectExpr("*", f"{tile_starts_sql('ny')} AS iy0")
        .repartition(task_count(grids.sparkSession), "grid_id", "ix0", "iy0")
        .selectExpr(
            "*",
            f"least({span}, nx - ix0) AS width",
            f"least({span}, ny - iy0) AS height",
        )
        .mapInArrow(process_partition, schema)
    )


def score_grids(
    grids: DataFrame, network: Network, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``grid_id``, ``ix``, ``iy``, ``x``, ``y`` and ``prediction`` for every node of each valid grid."""
    require_2d_networks(network)

    def score_tile(tile: Tile) -> dict[str, np.ndarray]:
        column, row = np.indices((tile.width, tile.height), np.int32).reshape(2, -1)
        xs, ys = tile.axes()
        position = {
            "ix": tile.ix0 + column,
            "iy": tile.iy0 + row,
            "x": xs[column],
            "y": ys[row],
        }
        return position | {"prediction": tile.heights(network).ravel()}

    return map_tiles(
        grids,
        score_tile,
        "ix int, iy int, x double, y double, prediction double",
        tile_size,
    )


def volume_change(
    grids: DataFrame, before: Network, after: Network, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each valid grid's node count, volume gained (fill) and lost (cut), and maximum absolute height change."""
    require_2d_networks(before, after)

    def aggregate_tile(tile: Tile) -> dict[str, list[float]]:
        delta = tile.heights(after) - tile.heights(before)
        cell_area = tile.spacing**2
        return {
            "n_nodes": [delta.size],
            "fill": [cell_area * np.maximum(delta, 0.0).sum()],
            "cut": [cell_area * np.maximum(-delta, 0.0).sum()],
            "largest": [np.abs(delta).max()],
        }

    per_tile = map_tiles(
        grids,
        aggregate_tile,
        "n_nodes bigint, fill double, cut double, largest double",
        tile_size,
    )
    return per_tile.groupBy("grid_id").agg(
        *named(
            n_nodes="sum(n_nodes)",
            fill_volume="sum(fill)",
            cut_volume="sum(cut)",
            max_abs_change="max(largest)",
        )
    )
