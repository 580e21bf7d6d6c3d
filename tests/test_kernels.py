"""Tests that the optimized batch kernels match the brute-force reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bellfield import Network
from bellfield.errors import InvalidInputError, InvalidModel
from bellfield.functions.batches import (
    to_list_array,
    to_point_matrix,
    scatter_with_nulls,
)
from bellfield.functions.kernels import nearest, squared_distances
from bellfield.operators.clusters import merge_tallies, compute_cluster_stats
from bellfield.operators.seeding import draw, merge_draws
from tests.brute_force import Model, sq_dists
from tests.support import close

hypothesis_settings = settings(
    max_examples=40, deadline=None, database=None, derandomize=True
)


@st.composite
def scenes(draw_value):
    """Generate points and centers on a coarse, optionally offset grid, where ties and duplicates are common."""
    rng = np.random.default_rng(draw_value(st.integers(0, 2**32)))
    dimension = draw_value(st.sampled_from([1, 2, 3, 8, 9, 40]))
    spread = draw_value(st.sampled_from([2, 10, 1000]))
    offset = draw_value(st.sampled_from([0.0, 4.3e6, -9e8]))
    sizes = draw_value(st.sampled_from([0, 1, 50, 3000])), draw_value(
        st.sampled_from([1, 5, 30, 300])
    )
    return tuple(
        offset + rng.integers(spread, size=(size, dimension)) for size in sizes
    )


@hypothesis_settings
@given(scenes())
def test_distances_are_accurate_far_from_origin(inputs):
    np.testing.assert_allclose(
        squared_distances(*inputs), sq_dists(*inputs), rtol=1e-11
    )


@hypothesis_settings
@given(scenes())
def test_nearest_is_exact_and_breaks_ties_by_lowest_index(inputs):
    unit, sq_dist = nearest(*inputs)
    assert np.array_equal(unit, sq_dists(*inputs).argmin(axis=1))
    assert np.array_equal(sq_dist, sq_dists(*inputs).min(axis=1))


@hypothesis_settings
@given(scenes(), st.sampled_from([0.0, 1e-9, 1e-3, 5.0]))
def test_predictions_are_within_tolerance(inputs, tolerance):
    points, centers = inputs
    params = (
        centers,
        np.linspace(0.5, 20, len(centers)),
        np.linspace(-100, 300, len(centers)),
        1.5,
    )
    predicted = Network(*params).predict(points, tolerance)
    np.testing.assert_allclose(
        predicted, Model(*params).predict(points), rtol=1e-10, atol=tolerance + 1e-10
    )


@pytest.mark.parametrize("dimension", [2, 8, 256])
def test_predictions_are_bitwise_identical_across_batches(dimension):
    rng = np.random.default_rng(1)
    network = Network(
        rng.normal(size=(37, dimension)), np.full(37, 20.0), rng.normal(size=37)
    )
    points = rng.normal(size=(2001, dimension))
    expected = network.predict(points)
    for rows in (slice(0, 1), slice(3, 10), slice(1, 2001), slice(2000, 2001)):
        assert np.array_equal(network.predict(points[rows]), expected[rows])


def test_activation_is_one_at_center_and_scales_exponent_by_sigma_squared():
    network = Network([[1.0, 2.0]], [2.0], [1.0])
    assert network.activations(
        np.array([[1.0, 2.0], [3.0, 2.0], [1e8, 0.0]])
    ).ravel() == close([1, np.exp(-1), 0])


def test_rejects_dimension_mismatch():
    with pytest.raises(InvalidInputError, match="coordinates"):
        squared_distances(np.zeros((4, 3)), np.zeros((2, 2)))


@pytest.mark.parametrize(
    "numbers",
    [
        ([], [], []),
        ([[1.0], [1.0, 2.0]], [1.0, 1.0], [1.0, 1.0]),
        ([[1.0]], [1.0, 1.0], [1.0]),
        ([[None]], [1.0], [1.0]),
        ([[1.0]], [0.0], [1.0]),
        ([[1.0]], [1.0], [np.nan]),
        ([[1.0]], [1.0], [1.0], np.inf),
    ],
)
def test_rejects_invalid_network_parameters(numbers):
    with pytest.raises(InvalidModel):
        Network(*numbers)


def test_mean_of_duplicate_points_is_exact():
    def compute_duplicate_stats(n_rows):
        return compute_cluster_stats(
            np.full((n_rows, 1), 420_000.1), np.ones(n_rows, int), np.zeros(n_rows), 2
        )

    counts, means, _ = merge_tallies(
        compute_duplicate_stats(300_001), compute_duplicate_stats(77)
    )
    assert (counts[1], means[1, 0]) == (300_078, 420_000.1)


def test_sampling_depends_on_seed_but_not_order_or_duplicates():
    points = np.random.default_rng(2).normal(size=(500, 2))
    single_sample = draw(points, 20, seed=5)[2]
    merged_sample = merge_draws(
        draw(points[:99:-1], 20, 5), draw(np.tile(points[:150], (4, 1)), 20, 5), 20
    )[2]
    assert np.array_equal(single_sample, merged_sample)
    assert not np.array_equal(single_sample, draw(points, 20, seed=5 + 2**32)[2])
    assert len(draw(np.array([[0.0], [-0.0]]), 20, seed=-1)[2]) == 1


def test_invalid_vectors_become_nulls_at_original_positions():
    vectors = pa.array(
        [[9.0], [1.0, 2.0], None, [1.0], [None, 2.0], [3.0, 4.0], [np.inf, 0.0], []]
    )[1:]
    points, valid = to_point_matrix(vectors, 2)
    assert scatter_with_nulls(to_list_array(points), valid).to_pylist() == [
        [1, 2],
        None,
        None,
        None,
        [3, 4],
        None,
        None,
    ]
