"""Contour lines of a surface over regular grids.

Contour pieces are traced per tile with marching squares. Each piece is directed from one grid edge (its head)
to another (its tail) with higher values on its left, and its successor is the piece whose head matches that
tail. Pieces are stitched hierarchically over growing blocks of tiles using only their endpoints, so no task
holds a whole grid or a whole line.

Edge ids are unique within a grid. Edges on the outer boundary, where lines end, are marked with the bitwise
complement of their id, which is negative.
"""

import math
from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bellfield.errors import InvalidSettingsError
from bellfield.network import Network
from bellfield.operators.grids import TILE_SIZE, Tile, map_tiles, require_2d_networks
from bellfield.parallelism import task_count
from bellfield.sources.storage import materialize

BLOCK_SIZE = 16

# Offset of the lower or left node of each cell side, counter-clockwise from the bottom.
_SIDE_X = np.array([0, 1, 0, 0])
_SIDE_Y = np.array([0, 0, 1, 0])

_PIECE_FIELDS = "level double, block_x int, block_y int, head bigint, tail bigint, x array<double>, y array<double>"
_PLACE_FIELDS = (
    "grid_id bigint, level double, block_x int, block_y int, head bigint,"
    " line_head bigint, line_tail bigint, line_vertices bigint, offset bigint"
)


def _iter_chains(
    heads: Sequence[Hashable], tails: Sequence[Hashable]
) -> Iterator[list[int]]:
    """Yield the segment indices of each chain in traversal order: open chains first, then cycles."""
    unvisited = {head: index for index, head in enumerate(heads)}
    for endpoint in sorted(unvisited.keys() - set(tails)) + sorted(unvisited):
        chain = []
        while endpoint in unvisited:
            chain.append(unvisited.pop(endpoint))
            endpoint = tails[chain[-1]]
        if chain:
            yield chain


def _find_cell_segments(heights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the level, cell x and y, entry side and exit side of every contour segment at an integer level."""
    corners = np.stack(
        [heights[:-1, :-1], heights[1:, :-1], heights[1:, 1:], heights[:-1, 1:]],
        axis=-1,
    ).reshape(-1, 4)
    min_level = np.floor(corners.min(axis=1)).astype(np.int64)
    n_levels = np.floor(corners.max(axis=1)).astype(np.int64) - min_level
    cell = np.repeat(np.arange(len(corners)), n_levels)
    level = min_level[cell] + 1 + np.arange(len(cell)) - np.searchsorted(cell, cell)

    above = corners[cell] >= level[:, None]
    next_above = np.roll(above, -1, axis=1)
    falling = above & ~next_above
    rising = ~above & next_above
    segment, entry_side = np.nonzero(falling)
    cell, level = cell[segment], level[segment]
    # A saddle cell has two segments; resolve the ambiguity using its mean height.
    turn = np.where(corners[cell].mean(axis=1) >= level, 1, -1)
    exit_side = np.where(
        falling[segment].sum(axis=1) == 2,
        (entry_side + turn) % 4,
        rising[segment].argmax(axis=1),
    )
    return level, *np.divmod(cell, max(heights.shape[1] - 1, 1)), entry_side, exit_side


def _trace_tile(
    tile: Tile, network: Network, interval: float, tile_size: int
) -> dict[str, list]:
    scaled_heights = tile.heights(network) / interval
    level, cell_x, cell_y, entry_side, exit_side = _find_cell_segments(scaled_heights)

    def interpolate_crossings(
        side: np.ndarray,
    ) -> tuple[list[int], np.ndarray, np.ndarray]:
        i = cell_x + _SIDE_X[side]
        j = cell_y + _SIDE_Y[side]
        vertical = side % 2
        fraction = (level - scaled_heights[i, j]) / (
            scaled_heights[i + 1 - vertical, j + vertical] - scaled_heights[i, j]
        )
        ix, iy = tile.ix0 + i, tile.iy0 + j
        edge_id = 2 * (iy * tile.nx + ix) + vertical
        on_boundary = np.where(
            vertical, (ix == 0) | (ix == tile.nx - 1), (iy == 0) | (iy == tile.ny - 1)
        )
        x = tile.x0 + (ix + fraction * (1 - vertical)) * tile.spacing
        y = tile.y0 + (iy + fraction * vertical) * tile.spacing
        return np.where(on_boundary, ~edge_id, edge_id).tolist(), x, y

    (heads, head_x, head_y), (tails, tail_x, tail_y) = interpolate_crossings(
        entry_side
    ), interpolate_crossings(exit_side)
    chains = list(
        _iter_chains(list(zip(level.tolist(), heads)), list(zip(level.tolist(), tails)))
    )
    # A piece's last vertex belongs to the next piece, unless the line ends there.
    line_ends = [chain[-1:] if tails[chain[-1]] < 0 else [] for chain in chains]
    return {
        "level": [level[chain[0]] * float(interval) for chain in chains],
        "block_x": [tile.ix0 // tile_size] * len(chains),
        "block_y": [tile.iy0 // tile_size] * len(chains),
        "head": [heads[chain[0]] for chain in chains],
        "tail": [tails[chain[-1]] for chain in chains],
        "x": [
            np.append(head_x[chain], tail_x[end])
            for chain, end in zip(chains, line_ends)
        ],
        "y": [
            np.append(head_y[chain], tail_y[end])
            for chain, end in zip(chains, line_ends)
        ],
    }


def _stitch_block(pieces: pa.Table) -> pa.Table:
    """Stitch the pieces of one level in one block, returning each piece's line endpoints and vertex offset."""
    heads, tails, sizes = (
        pieces[name].to_numpy() for name in ("head", "tail", "n_vertices")
    )
    line_head, line_tail, line_vertices, offset = np.empty((4, len(heads)), np.int64)
    for chain in _iter_chains(heads.tolist(), tails.tolist()):
        line_head[chain], line_tail[chain] = heads[chain[0]], tails[chain[-1]]
        line_vertices[chain], offset[chain] = (
            sizes[chain].sum(),
            np.cumsum(sizes[chain]) - sizes[chain],
        )
    key_cols = {
        name: pieces[name]
        for name in ("grid_id", "level", "block_x", "block_y", "head")
    }
    return pa.table(
        key_cols
        | {
            "line_head": line_head,
            "line_tail": line_tail,
            "line_vertices": line_vertices,
            "offset": offset,
        }
    )


def _filter_unfinished_lines(endpoints_df: DataFrame) -> DataFrame:
    return endpoints_df.filter("head != tail AND (head >= 0 OR tail >= 0)")


def _update_placements(pieces_df: DataFrame, placements_df: DataFrame) -> DataFrame:
    """Update ``line_head``, ``line_tail`` and ``offset`` for pieces whose line was merged into a longer one."""
    updates_df = placements_df.selectExpr(
        "grid_id",
        "level",
        "head AS line_head",
        "line_head AS new_head",
        "line_tail AS new_tail",
        "offset AS shift",
    )
    return pieces_df.join(
        updates_df, ["grid_id", "level", "line_head"], "left"
    ).selectExpr(
        "* EXCEPT (line_head, line_tail, offset, new_head, new_tail, shift)",
        "coalesce(new_head, line_head) AS line_head",
        "coalesce(new_tail, line_tail) AS line_tail",
        "offset + coalesce(shift, 0) AS offset",
    )


def _stitch_lines(
    endpoints_df: DataFrame, blocks_per_side: int, block_size: int
) -> DataFrame:
    """Recursively compute each unfinished piece's position in its full line, with one shuffle per block size."""
    parent_block_exprs = [
        f"int({axis} DIV {block_size:d}) AS {axis}" for axis in ("block_x", "block_y")
    ]
    blocks_df = endpoints_df.selectExpr(
        "grid_id", "level", *parent_block_exprs, "head", "tail", "n_vertices"
    )
    # Repartition explicitly: the endpoints are so small that AQE would coalesce all blocks into one task.
    keys = "grid_id", "level", "block_x", "block_y"
    repartitioned_df = blocks_df.repartition(
        task_count(endpoints_df.sparkSession), *keys
    )
    placements_df = repartitioned_df.groupBy(*keys).applyInArrow(
        _stitch_block, _PLACE_FIELDS
    )
    if blocks_per_side <= block_size:
        return placements_df
    placements_df = materialize(placements_df, "contour-blocks")
    lines_df = placements_df.filter("offset = 0").drop("head")
    lines_df = lines_df.withColumnsRenamed(
        {"line_head": "head", "line_tail": "tail", "line_vertices": "n_vertices"}
    )
    return _update_placements(
        placements_df,
        _stitch_lines(
            _filter_unfinished_lines(lines_df),
            math.ceil(blocks_per_side / block_size),
            block_size,
        ),
    )


def trace_contours(
    grids_df: DataFrame,
    network: Network,
    interval: float,
    tile_size: int = TILE_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Trace contour lines at all multiples of ``interval`` over each valid grid, returning one row per vertex.

    ``(grid_id, level, line_id)`` identifies a line, and ``vertex_no`` orders its vertices ``x``, ``y`` from 0,
    with higher values on the left. A ``closed`` line connects its last vertex to its first; an open line
    starts and ends on the grid boundary. Heights are interpolated linearly between nodes.
    """
    require_2d_networks(network)
    if not (math.isfinite(interval) and interval > 0) or block_size < 2:
        raise InvalidSettingsError(
            "contours need a finite, positive interval and blocks of at least two tiles"
        )
    traced_df = map_tiles(
        grids_df,
        lambda tile: _trace_tile(tile, network, interval, tile_size),
        _PIECE_FIELDS,
        tile_size,
        1,
    )
    pieces_df = materialize(traced_df, "contour-pieces")

    endpoints_df = _filter_unfinished_lines(
        pieces_df.selectExpr("* EXCEPT (x, y)", "bigint(size(x)) AS n_vertices")
    )
    [blocks_per_side] = endpoints_df.selectExpr(
        "coalesce(max(greatest(block_x, block_y)), 0) + 1"
    ).first()
    unstitched_df = pieces_df.selectExpr(
        "grid_id",
        "level",
        "x",
        "y",
        "head AS line_head",
        "tail AS line_tail",
        "0L AS offset",
    )
    return (
        _update_placements(
            unstitched_df, _stitch_lines(endpoints_df, blocks_per_side, block_size)
        )
        .selectExpr(
            "* EXCEPT (x, y)", "posexplode(arrays_zip(x, y)) AS (position, vertex)"
        )
        .selectExpr(
            "grid_id",
            "level",
            "if(line_head < 0, ~line_head, line_head) AS line_id",
            "line_head = line_tail AS closed",
            "offset + position AS vertex_no",
            "vertex.x",
            "vertex.y",
        )
    )
