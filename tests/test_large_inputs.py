"""Tests that the code paths for large or skewed input, forced by lowering thresholds, give the same exact results."""

from datetime import datetime, timedelta
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from bellfield import GaussianNetwork, Network
from bellfield.errors import InvalidInputError, ConvergenceError
from bellfield.functions.scoring import prediction
from bellfield.operators import (
    block_products,
    group_offsets,
    hot_groups,
    large_solver,
    least_squares,
    medians,
    per_group,
    samples,
    seeding,
    training,
)
from bellfield.operators.as_of import Timeline, join_as_of
from bellfield.operators.fine_tuning import fine_tune
from bellfield.operators.groups import estimate_distinct_locations, top_per_group
from bellfield.operators.growth import fit_levels
from bellfield.operators.large_solver import solve_iteratively
from bellfield.operators.refitting import refit_robustly, ridge_path
from bellfield.operators.samples import Samples
from bellfield.operators.tiles import Tiling
from tests import brute_force
from tests.support import assert_same_rows, close, make_dataframe, get_query_plan


def test_partition_summaries_are_tree_reduced(spark, monkeypatch):
    monkeypatch.setattr(samples, "MERGE_FAN_IN", 3)
    df = spark.range(1000, numPartitions=11).selectExpr("array(double(id)) AS features")
    assert Samples(df).reduce(
        lambda block: [len(block.points), block.points.sum()]
    ) == [1000, 499_500]
    with pytest.raises(InvalidInputError, match="label is null"):
        Samples(
            df.selectExpr("*", "nullif(features[0], 900) AS label"), label="label"
        ).reduce(len)


def test_task_retries_do_not_double_count(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up failure")

    df = spark.range(3000, numPartitions=3).selectExpr("array(double(id)) AS features")
    with Samples(
        df.mapInArrow(fail_first_attempt, df.schema), dimension=1
    ).cached() as cached:
        assert [cached.reduce(lambda block: block.n_rows) for _ in range(2)] == [
            3000,
            3000,
        ]


def test_predictions_stay_aligned_with_rows_across_blocks(spark):
    network = Network([[0.0]], [1e5], [2.0], 1.0)
    df = spark.range(600_000, numPartitions=1).selectExpr(
        "id", "array(nullif(double(id), 300000)) AS features"
    )
    scored_df = df.withColumn("prediction", prediction("features", network))
    mismatched_df = scored_df.filter(
        "NOT abs(prediction - 1 - 2 * exp(-pow(id / 1e5, 2))) < 1e-12 OR prediction IS NULL"
    )
    assert mismatched_df.select("id", "prediction").collect() == [(300_000, None)]


def test_cache_is_released_after_failure(spark):
    source = Samples(spark.range(10).selectExpr("array(double(id)) AS features"))
    with pytest.raises(ZeroDivisionError), source.cached() as cached:
        cached.reduce(lambda block: len(block.points)) / 0
    assert not cached._blocks.storageLevel.useMemory


@pytest.mark.parametrize(("limit", "broadcast"), [(10, True), (150, False)])
def test_medians_of_hot_groups_are_exact(spark, monkeypatch, limit, broadcast):
    monkeypatch.setattr(medians, "SAMPLE_SIZE", 4000)
    if not broadcast:
        monkeypatch.setattr(hot_groups, "MAX_BROADCAST_GROUPS", 0)
    rng = np.random.default_rng(7)
    groups = [
        rng.standard_cauchy(30_000),
        rng.exponential(size=5001),
        np.repeat([-1.0, 4.0], 1500),
        np.concatenate([np.full(2000, 0.25), rng.normal(size=3000)]),
        np.full(200, 7.0),
        rng.normal(size=11),
        rng.normal(size=4),
        np.array([3.0]),
    ]
    keys = np.repeat(np.arange(len(groups)), list(map(len, groups)))
    summary = medians.robust_summary(
        make_dataframe(spark, k=keys, v=np.concatenate(groups)), "k", "v", limit
    )
    for row, values in zip(sorted(summary.collect()), groups, strict=True):
        assert (row.n, row.median) == (len(values), np.median(values))
        assert row.mad == np.median(np.abs(values - np.median(values)))
        assert (row.mean, row.root_mean_square) == close(
            (values.mean(), brute_force.rmse(values))
        )


def test_top_per_group_applies_limit_before_first_shuffle(spark, capsys):
    df = spark.range(3000, numPartitions=4).selectExpr("if(id % 3 = 0, 5000, id) AS id")
    df = df.selectExpr("id", "if(id < 3, 0, 1) AS k", "id DIV 10 AS score")
    top_df = top_per_group(df, "k", col("score"), "id", 3)
    assert "Partial" in get_query_plan(top_df, capsys).partition("WindowGroupLimit")[2]
    expected = [(0, 1, 1), (0, 2, 2), (1, 1, 5000), (1, 2, 2990), (1, 3, 2992)]
    assert sorted(top_df.select("k", "rank_no", "id").collect()) == expected


def test_distinct_location_estimates_are_accurate_for_large_groups(spark):
    df = spark.range(300_000).selectExpr(
        "id % 2 AS k", "double(id % 100000) AS x", "1d AS y"
    )
    for row in estimate_distinct_locations(df, "k", ["x", "y"]).collect():
        assert (row.n_rows, row.n_locations) == (150_000, close(50_000, rel=0.04))


@pytest.mark.parametrize("slice_rows", [None, 100, 8])
def test_as_of_join_is_exact_for_any_slice_size(spark, slice_rows):
    rng = np.random.default_rng(8)

    def generate_events(n_rows, keys, hours):
        times = [
            datetime(1970, 1, 1) + timedelta(hours=int(hour))
            for hour in rng.choice(hours, n_rows)
        ]
        return {
            "k": rng.choice(keys, n_rows).tolist(),
            "t": [None, *times[1:]],
            "i": list(range(-9, n_rows - 9)),
        }

    requests = generate_events(
        1500, [2**40] * 5 + [-7, 0, 1, 2, None], [*range(-30, 30), *[5] * 30]
    )
    versions = generate_events(60, [2**40] * 3 + [-7, 0, 2, 3, None], range(-20, 20, 5))

    def get_latest_version(key, time):
        matches = [
            (t, i)
            for k, t, i in zip(*versions.values())
            if None not in (key, time, t) and k == key and t <= time
        ]
        return max(matches)[1] if matches else None

    timelines = (
        Timeline(make_dataframe(spark, **columns), "k", "t", "i")
        for columns in (requests, versions)
    )
    actual = join_as_of(*timelines, slice_rows).select("i", "version.i").collect()
    assert sorted(actual) == [
        (i, get_latest_version(key, time)) for key, time, i in zip(*requests.values())
    ]


def test_hot_group_fits_match_regular_fits(spark, monkeypatch):
    monkeypatch.setattr(per_group, "GROUPS_PER_WAVE", 3)
    rng = np.random.default_rng(9)
    groups = [
        rng.random((2500, 2)),
        np.vstack([np.zeros((900, 2)), 50 + rng.random((30, 2))]),
        np.tile(rng.random((19, 2)), (40, 1)),
        1e6 + 1e-8 * rng.random((400, 2)),
        rng.random((20, 2)),
        rng.random((1, 2)),
    ]
    points = np.vstack(groups)
    keys = np.repeat(np.arange(len(groups)) * 2**33 - 5, list(map(len, groups)))
    df = make_dataframe(
        spark, k=keys, features=points, label=np.sin(points).sum(axis=1)
    )
    config = GaussianNetwork(numGauss=4, widthFactor=3, seed=1).recipe()
    unsplit, split = (
        per_group.fit_per_group(df, "k", config, 20, limit=limit).toArrow()
        for limit in (None, 300)
    )
    statuses = ["fitted", "fitted", "too_few", "no_width", "fitted", "too_few"]
    assert unsplit.sort_by("k")["status"].to_pylist() == statuses
    assert_same_rows(split, unsplit)


@pytest.mark.parametrize("max_iter", [0, 1])
def test_merging_duplicate_points_does_not_change_fit(spark, max_iter):
    rng = np.random.default_rng(19)
    distinct = rng.random((500, 2))
    duplicates = rng.integers(6, size=(3000, 2)) / 6
    points = np.vstack([distinct, duplicates, np.full((2000, 2), 0.3)])
    labels = points.sum(axis=1) + rng.exponential(size=len(points))
    dfs = (
        make_dataframe(spark, 1, features=points[rows], label=labels[rows])
        for rows in (slice(500), slice(500, None))
    )
    model = GaussianNetwork(initialCenters=distinct[:9], maxIter=max_iter).fit(
        next(dfs).union(next(dfs))
    )
    centers = (
        brute_force.kmeans_step(points, distinct[:9]).moved
        if max_iter
        else distinct[:9]
    )
    expected = brute_force.fit(points, labels, centers, 1)
    assert model.summary.units.counts.tolist() == expected.counts.tolist()
    assert model.getCoefficients() == close(expected.weights)
    assert model.summary.rmse == close(expected.rmse(points, labels))


def test_skipping_distant_units_does_not_change_weights(spark):
    points = np.random.default_rng(20).random((9000, 2)) * [40, 1]
    labels = np.sin(points[:, 0])
    centers = points[:450]
    model = GaussianNetwork(initialCenters=centers, maxIter=0).fit(
        make_dataframe(spark, 1, features=points, label=labels)
    )
    assert model.getCoefficients() == close(
        brute_force.fit(points, labels, centers, 1).weights
    )


def make_rough_surface(n_centers):
    rng = np.random.default_rng(10)
    points = np.tile(rng.random((1500, 2)) * [8, 1], (2, 1))
    labels = 300 + 40 * np.sin(3 * points).sum(axis=1) + rng.normal(0, 5, len(points))
    return (
        points,
        labels,
        brute_force.run_kmeans_steps(points, points[:n_centers], 3)[-1].moved,
    )


@pytest.mark.parametrize("width_factor", [1, 3, 5])
def test_fit_above_direct_solver_limit_matches_least_squares(
    spark, monkeypatch, width_factor
):
    monkeypatch.setattr(training, "MAX_DIRECT_UNITS", 10)
    monkeypatch.setattr(block_products, "GROUP_SIZE", 16)
    points, labels, centers = make_rough_surface(200)
    estimator = GaussianNetwork(
        initialCenters=centers, maxIter=0, widthFactor=width_factor
    )
    model = estimator.fit(make_dataframe(spark, 1, features=points, label=labels))
    expected = brute_force.fit(points, labels, centers, width_factor)
    assert model.getWeightTol() == 1e-7
    assert model.summary.rmse == close(expected.rmse(points, labels), rel=1e-9)
    assert model.network.predict(points + 0.01) == close(
        expected.predict(points + 0.01), abs=1e-4
    )
    assert np.linalg.norm(
        model.network.weights - expected.weights
    ) < 1e-6 * np.linalg.norm(expected.weights)


def test_solver_converges_or_raises_when_block_products_exceed_memory_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(block_products, "MAX_BYTES", 25_000)
    points, labels, centers = make_rough_surface(100)
    source = Samples(
        make_dataframe(spark, features=points, label=labels), label="label"
    )
    narrow, wide = (
        brute_force.fit(points, labels, centers, width_factor)
        for width_factor in (1.2, 5)
    )
    fit = large_solver.minimize_error(source, Network(*narrow[:3]))
    assert fit.n_steps > 5 and fit.network.predict(points) == close(
        narrow.predict(points), abs=1e-4
    )
    monkeypatch.setattr(large_solver, "MAX_STEPS", 5)
    with pytest.raises(ConvergenceError, match="did not converge in 5 steps"):
        large_solver.minimize_error(source, Network(*wide[:3]))


def test_large_robust_refits_match_direct_solver_with_duplicate_and_inactive_units(
    spark, monkeypatch
):
    points, labels, centers = make_rough_surface(40)
    network = Network(
        [*centers, centers[0], [1e3, 1e3]], np.full(42, 0.5), np.zeros(42)
    )
    source = Samples(
        make_dataframe(spark, features=points, label=labels), label="label"
    )
    direct_fits = refit_robustly(source, network, threshold=3.0, n_fits=2)
    monkeypatch.setattr(training, "MAX_DIRECT_UNITS", 10)
    for actual, expected in zip(
        refit_robustly(source, network, threshold=3.0, n_fits=2),
        direct_fits,
        strict=True,
    ):
        assert actual.predict(points) == close(expected.predict(points))
        assert actual.weights == close(expected.weights, rel=1e-2, abs=1e-6)


def test_large_ridge_paths_match_direct_solver(spark, monkeypatch):
    points, labels, centers = make_rough_surface(40)
    source = Samples(
        make_dataframe(spark, 1, features=points, label=labels), label="label"
    )
    penalties = [0.0, 1e-5, 1.0]
    expected = ridge_path(source, centers, 5.0, penalties).collect()
    monkeypatch.setattr(training, "MAX_DIRECT_UNITS", 10)
    monkeypatch.setattr(least_squares, "MAX_DIRECT_UNITS", 10)
    assert np.array(ridge_path(source, centers, 5.0, penalties).collect()) == close(
        np.array(expected)
    )


def test_large_level_fits_match_jointly_aggregated_fits(spark, monkeypatch):
    points, labels, centers = make_rough_surface(40)
    source = Samples(
        make_dataframe(spark, 1, features=points, label=labels), label="label"
    )
    center_sets = [centers[:4], centers[4:13], centers]
    joint_fits = fit_levels(source, center_sets, 3.0)
    monkeypatch.setattr(training, "MAX_DIRECT_UNITS", 10)
    monkeypatch.setattr(least_squares, "MAX_DIRECT_UNITS", 10)
    for actual, expected in zip(
        fit_levels(source, center_sets, 3.0), joint_fits, strict=True
    ):
        assert actual.network.weights == close(
            expected.network.weights
        ) and actual.rmse == close(expected.rmse)


@pytest.mark.parametrize(
    "settings",
    [{"numGauss": 3, "maxIter": 2}, {"initialCenters": [[1.0], [9.0]], "maxIter": 0}],
)
def test_fit_computes_shuffled_input_once(spark, settings):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    df = spark.range(500).selectExpr("array(double(id)) AS features", "id AS label")
    shuffled_df = (
        df.mapInArrow(count_rows, df.schema)
        .repartition(2, "label")
        .mapInArrow(count_rows, df.schema)
    )
    GaussianNetwork(**settings).fit(shuffled_df)
    assert n_computed.value == 2 * 500


def test_reduce_limits_task_count_for_large_summaries(spark):
    source = Samples(
        spark.range(1000, numPartitions=40).selectExpr("array(double(id)) AS features")
    )
    partition_ids = source.reduce(
        lambda block: {TaskContext.get().partitionId()},
        set.union,
        summary_bytes=200 << 20,
    )
    assert (
        len(partition_ids)
        == samples.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )


def test_kmeans_plus_plus_selects_many_centers_in_few_rounds(monkeypatch):
    nearest_spy = Mock(wraps=seeding.nearest)
    monkeypatch.setattr(seeding, "nearest", nearest_spy)
    points = np.random.default_rng(21).random((9000, 2))
    assert (
        len(
            np.unique(
                seeding.greedy_kmeans_plus_plus(points, np.ones(9000), 4000, 0), axis=0
            )
        )
        == 4000
    )
    assert nearest_spy.call_count < 400
    assert (
        len(
            seeding.greedy_kmeans_plus_plus(
                np.tile(points[:70], (3, 1)), np.ones(210), 4000, 0
            )
        )
        == 70
    )


@pytest.mark.parametrize("limit", [None, 100])
def test_group_offsets_are_exact_with_partial_aggregation(spark, monkeypatch, limit):
    monkeypatch.setattr(group_offsets, "ROWS_PER_STEP", 250)
    points, labels, centers = make_rough_surface(20)
    group_ids = np.repeat([0, 1, 2, 3, 4], [1, 1200, 1200, 590, 9])
    base_model = brute_force.fit(points, labels, centers)
    labels = labels + 25 * group_ids
    df = make_dataframe(spark, k=group_ids - 2, features=points, label=labels)
    fit = group_offsets.fit_group_offsets(
        df, "k", Network(*base_model[:3]), limit=limit
    )
    offsets, rmse = brute_force.group_offsets(
        base_model.design(points), labels, group_ids
    )
    assert [row.offset for row in sorted(fit.offsets.collect())] == close(
        offsets
    ) and fit.rmse == close(rmse)


def test_hot_tile_fits_match_regular_fits_around_origin(spark):
    x, y = np.vstack(
        [np.random.default_rng(22).uniform(-2, 2, (1500, 2)), np.full((60, 2), 21.0)]
    ).T
    df = make_dataframe(spark, x=x, y=y, z=x * y)
    tiling = Tiling(spacing=2.0, units_per_side=2)
    unsplit, split = (tiling.fit(df, limit).toArrow() for limit in (None, 500))
    assert sorted(unsplit["midpoint"].to_pylist()) == [
        [i, j] for i in (-2, 0, 2) for j in (-2, 0, 2)
    ]
    assert_same_rows(split, unsplit)


def test_fine_tuning_logs_non_convergence_at_max_passes(spark, caplog):
    points, labels, centers = make_rough_surface(5)
    source = Samples(
        make_dataframe(spark, features=points, label=labels), label="label"
    )
    assert not fine_tune(
        source, Network(centers, np.ones(5), np.zeros(5)), max_passes=1
    ).converged
    assert "without converging" in caplog.text


def test_solver_raises_convergence_error_at_max_steps(spark):
    points = np.random.default_rng(10).random((200, 2))
    source = Samples(
        make_dataframe(spark, features=points, label=points[:, 0]), label="label"
    )
    with pytest.raises(ConvergenceError, match="did not converge in 1 steps"):
        solve_iteratively(
            source,
            Network(points[:30], np.full(30, 0.2), np.zeros(30)),
            1e-9,
            max_steps=1,
        )


def test_centers_from_unrepresentative_sample_are_refined_on_full_data(spark):
    points = np.vstack([np.random.default_rng(12).random((3000, 2)), [[500.0, 500.0]]])
    source = Samples(
        make_dataframe(spark, features=points, label=points[:, 0]), label="label"
    )
    fit = training.train_with_sampled_centers(
        source, GaussianNetwork(numGauss=6).recipe(), 0.01, min_rows=30
    )
    assert fit.units.counts.sum() == len(points)
    assert brute_force.compute_centroid_update_gain(points, fit.network.centers) <= 0.05
