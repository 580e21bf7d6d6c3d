"""Tests that contour lines are complete, correctly oriented and independent of grid tiling."""

import numpy as np
import pytest

from bellfield import Network
from bellfield.operators.contours import trace_contours
from tests.brute_force import Model
from tests.support import close, make_dataframe


def make_grid(spark, nx, ny, spacing):
    grid_df = make_dataframe(
        spark, 1, grid_id=[7], x0=[-5.0], y0=[-4.0], spacing=[spacing]
    )
    return grid_df.selectExpr("*", f"{nx} AS nx", f"{ny} AS ny")


def collect_contour_lines(vertices_df):
    """Return (level, closed, points) for each line, rotating closed lines to start at their smallest point."""
    lines = []
    for (level, _, closed), rows in vertices_df.toPandas().groupby(
        ["level", "line_id", "closed"]
    ):
        rows = rows.sort_values("vertex_no")
        assert rows.vertex_no.tolist() == list(range(len(rows)))
        points = list(zip(rows.x, rows.y))
        start = points.index(min(points)) if closed else 0
        lines.append((level, bool(closed), points[start:] + points[:start]))
    return sorted(lines)


def test_single_gaussian_produces_counter_clockwise_circles(spark):
    network = Network([[0.03, 0.01]], [1.5], [35.0], 1.0)
    lines = collect_contour_lines(
        trace_contours(make_grid(spark, 101, 81, 0.1), network, 10, tile_size=16)
    )
    assert [(level, closed) for level, closed, _ in lines] == [
        (10, True),
        (20, True),
        (30, True),
    ]
    for level, _, points in lines:
        x, y = (np.array(points) - network.centers[0]).T
        radius = 1.5 * np.sqrt(np.log(35 / (level - 1)))
        assert np.hypot(x, y) == close(radius, abs=0.005)
        assert (x @ np.roll(y, -1) - y @ np.roll(x, -1)) / 2 == close(
            np.pi * radius**2, rel=0.01
        )


@pytest.mark.parametrize(("tile_size", "block_size"), [(3, 3), (7, 16)])
def test_small_tiles_match_single_tile_contours(spark, tile_size, block_size):
    rng = np.random.default_rng(13)
    params = rng.uniform(-5, 5, (150, 2)), np.full(150, 0.5), rng.normal(0, 6, 150), 0.7
    grid_df = make_grid(spark, 29, 22, 0.35)
    single_tile_lines = collect_contour_lines(
        trace_contours(grid_df, Network(*params), 4)
    )
    assert (
        collect_contour_lines(
            trace_contours(grid_df, Network(*params), 4, tile_size, block_size)
        )
        == single_tile_lines
    )

    nodes = np.indices((29, 22)).reshape(2, -1).T * 0.35 + (-5, -4)
    bands = np.floor(Model(*params).predict(nodes).reshape(29, 22) / 4)
    n_crossings = sum(np.abs(np.diff(bands, axis=axis)).sum() for axis in (0, 1))
    assert sum(len(points) for _, _, points in single_tile_lines) == n_crossings
    assert {closed for _, closed, _ in single_tile_lines} == {True, False}
    for _, closed, points in single_tile_lines:
        assert np.abs(np.diff(points + points[:closed], axis=0)).max() <= 0.35 + 1e-9
        on_border = np.isclose(points, nodes[0]).any(axis=1) | np.isclose(
            points, nodes[-1]
        ).any(axis=1)
        assert closed or (on_border[0] and on_border[-1])
