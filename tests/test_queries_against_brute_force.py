"""Check queries with no SQL equivalent against NumPy reference implementations or expected invariants."""

import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from bellfield import GaussianNetworkModel
from bellfield.plans import (
    clustering,
    evaluation,
    files,
    grids,
    preparation,
    refitting,
    scoring,
    streams,
    surveys,
    training,
    tuning,
)
from tests import brute_force
from tests.brute_force import Model, rmse, solve, sq_dists
from tests.support import (
    assert_same_rows,
    close,
    column,
    get_latest_output_folder,
    stack_columns,
)


@pytest.fixture
def run(spark, tables):
    def run_query(query, *sort_cols):
        result = query(spark, tables.path).toArrow()
        return (
            result.sort_by([(name, "ascending") for name in sort_cols])
            if sort_cols
            else result
        )

    return run_query


def load_saved_model(spark, purpose, name="model"):
    return GaussianNetworkModel.load(
        str(get_latest_output_folder(spark, purpose) / name)
    )


def read_output_table(spark, purpose, name):
    return spark.read.parquet(
        str(get_latest_output_folder(spark, purpose) / name)
    ).toArrow()


def assert_saved_model_matches(spark, purpose, expected):
    network = load_saved_model(spark, purpose).network
    assert network.centers == close(expected.centers) and network.sigma == close(
        expected.sigma
    )
    assert_weights(network.weights, expected.weights)
    assert network.intercept == 0


def assert_invalid_points_quarantined(spark, tables, purpose):
    expected = tables.query(
        """SELECT point_id, if(isfinite(x) AND isfinite(y), 'bad_label', 'bad_feature') AS status
        FROM survey_points WHERE (isfinite(x) AND isfinite(y) AND isfinite(z)) IS NOT TRUE"""
    )
    quarantined = read_output_table(spark, purpose, "quarantine")
    assert_same_rows(
        quarantined.select([0, quarantined.num_columns - 1]).rename_columns(
            expected.column_names
        ),
        expected,
    )


def assert_weights(actual, expected):
    assert np.asarray(actual) == close(
        expected, rel=1e-6, abs=1e-8 * np.abs(expected).max()
    )


def assert_units(result, expected):
    assert result["unit_id"].to_pylist() == expected.unit_ids.tolist()
    assert column(result, "sigma") == close(expected.sigma)
    assert_weights(column(result, "weight"), expected.weights)
    if "n_points" in result.column_names:
        assert result["n_points"].to_pylist() == expected.counts.tolist()


def assert_trained(
    result, centers, points, labels, min_units, max_units, max_gain=0.03
):
    """Assert that the learned centers are near convergence and the units match a reference fit; return that fit."""
    assert min_units <= len(centers) <= max_units
    assert brute_force.compute_centroid_update_gain(points, centers) <= max_gain
    expected = brute_force.fit(points, labels, centers)
    assert_units(result, expected)
    return expected


def numbers_in(line):
    def parse_number(field):
        is_decimal = re.fullmatch(
            r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", field
        )
        return float(field) if is_decimal else np.nan

    return [parse_number(field) for field in line.split(" ")]


def get_file_samples(tables):
    lines = map(
        numbers_in,
        tables.query("FROM training_lines WHERE line_no > 1")["raw_line"].to_pylist(),
    )
    samples = np.array(
        [line for line in lines if len(line) == 3 and np.isfinite(line).all()]
    )
    return samples[:, :2], samples[:, 2]


def get_file_targets(tables):
    lines = map(numbers_in, tables.query("FROM resample_lines")["raw_line"].to_pylist())
    targets = np.array([(line + [np.nan] * 2)[:3] for line in lines])
    targets = targets[np.isfinite(targets[:, :2]).all(axis=1)]
    targets = targets[np.lexsort((targets[:, 1], targets[:, 0]))]
    return targets[:, :2], targets[:, 2]


def test_train_and_save_model(run, tables):
    result, (points, z) = run(files.train_and_save_model, "unit_id"), get_file_samples(
        tables
    )
    expected = assert_trained(
        result, stack_columns(result, "center_x", "center_y"), points, z, 180, 200
    )
    assert expected.rmse(points, z) < z.std() / 3
    assert set(result["intercept"].to_pylist()) == {0.0}


def test_resample_surface(spark, run, tables):
    result, (targets, target_z) = run(
        files.resample_surface, "x", "y"
    ), get_file_targets(tables)
    points, z = get_file_samples(tables)
    expected = brute_force.fit(
        points, z, load_saved_model(spark, "resample-surface").network.centers
    )
    assert np.array_equal(stack_columns(result, "x", "y"), targets)
    assert column(result, "prediction") == close(expected.predict(targets), abs=1e-6)
    assert (
        rmse((target_z - column(result, "prediction"))[np.isfinite(target_z)])
        < z.std() / 2
    )


def test_resample_surface_given_centers(run, tables):
    result, (targets, _) = run(
        files.resample_surface_given_centers, "x", "y"
    ), get_file_targets(tables)
    expected = brute_force.fit(*get_file_samples(tables), tables.centers("fine"))
    assert np.array_equal(stack_columns(result, "x", "y"), targets)
    assert column(result, "prediction") == close(expected.predict(targets))


def test_tag_row_ids(spark, tables):
    tagged_df = preparation.tag_row_ids(spark, tables.path)
    result = tagged_df.toArrow()
    assert_same_rows(
        result.drop(["row_id"]),
        tables.query("SELECT point_id, survey_id, x, y, z FROM survey_points"),
    )
    assert min(result["row_id"].to_pylist()) >= 0
    assert tagged_df.join(tagged_df.repartition(5), "row_id").count() == result.num_rows
    assert_same_rows(
        tagged_df.filter("survey_id > 3").toArrow(),
        result.filter(column(result, "survey_id") > 3),
    )


def test_distinct_locations_approx(run, tables):
    result = run(preparation.distinct_locations_approx, "survey_id")
    exact = tables.query(
        """SELECT survey_id, count(*) AS n_rows, count(DISTINCT (x, y)) AS n_locations
        FROM survey_points WHERE isfinite(x) AND isfinite(y) GROUP BY ALL ORDER BY ALL"""
    )
    assert_same_rows(result.drop(["n_locations"]), exact.drop(["n_locations"]))
    estimate = column(result, "n_locations")
    assert estimate == close(column(exact, "n_locations"), rel=0.05, abs=1)
    assert ((estimate >= 1) & (estimate <= column(result, "n_rows"))).all()


def test_kmeans_centers(run, tables):
    result = run(clustering.kmeans_centers, "unit_id")
    points = tables.positions()
    centers = stack_columns(result, "center_x", "center_y")
    distances = sq_dists(points, centers)
    assert 180 <= len(np.unique(centers, axis=0)) == len(centers) <= 200
    assert result["unit_id"].to_pylist() == list(range(len(centers)))
    assert (
        result["n_points"].to_pylist() == np.bincount(distances.argmin(axis=1)).tolist()
    )
    assert column(result, "sum_sq_dist") == close(
        np.bincount(distances.argmin(axis=1), distances.min(axis=1))
    )
    assert brute_force.compute_centroid_update_gain(points, centers) <= 0.003


def test_refine_centers(run, tables):
    result = run(clustering.refine_centers, "unit_id")
    points = tables.positions()
    steps = brute_force.run_kmeans_steps(points, tables.centers("medium"))
    final_centers = steps[-1].moved
    assert stack_columns(result, "center_x", "center_y") == close(
        final_centers, rel=1e-12
    )
    assignments = sq_dists(points, final_centers).argmin(axis=1)
    assert (
        result["n_points"].to_pylist()
        == np.bincount(assignments, minlength=len(final_centers)).tolist()
    )
    assert set(result["n_rounds"].to_pylist()) == {len(steps)}


def test_kmeans_cost_trace(run, tables):
    result, (points, _, _) = run(
        clustering.kmeans_cost_trace, "round_no"
    ), tables.vectors(labeled=False)
    centers = tables.centers("vector")
    steps = brute_force.run_kmeans_steps(points, centers)
    assignments = [-1, *(step.owner for step in steps)]
    assert result["round_no"].to_pylist() == list(range(1, len(steps) + 1))
    assert column(result, "cost") == close([step.cost for step in steps])
    assert result["n_changed"].to_pylist() == [
        np.sum(a != b) for a, b in zip(assignments, assignments[1:])
    ]
    assert result["n_empty"].to_pylist() == [
        len(centers) - len(set(step.owner)) for step in steps
    ]


def test_assign_clusters_approx(run, tables):
    result = run(clustering.assign_clusters_approx)
    distances = sq_dists(
        stack_columns(result, "x", "y"), tables.model("terrain_large").centers
    )
    assert result.num_rows == len(tables.positions("resample_points"))
    assert result["unit_id"].to_pylist() == distances.argmin(axis=1).tolist()
    assert np.array_equal(column(result, "sq_dist"), distances.min(axis=1))


def test_cluster_silhouette(run, tables):
    result, (points, _, _) = run(
        clustering.cluster_silhouette, "unit_id"
    ), tables.vectors(labeled=False)
    unit_ids, assignments, counts = np.unique(
        sq_dists(points, tables.centers("vector")).argmin(axis=1),
        return_inverse=True,
        return_counts=True,
    )

    def compute_silhouette(point, cluster):
        totals = np.bincount(assignments, ((points - point) ** 2).sum(axis=1))
        if counts[cluster] == 1:
            return 0.0
        intra_dist = totals[cluster] / (counts[cluster] - 1)
        inter_dist = np.delete(totals / counts, cluster).min()
        return (inter_dist - intra_dist) / max(intra_dist, inter_dist)

    scores = np.array(list(map(compute_silhouette, points, assignments)))
    assert (result["unit_id"].to_pylist(), result["n_points"].to_pylist()) == (
        unit_ids.tolist(),
        counts.tolist(),
    )
    assert column(result, "mean_silhouette") == close(
        np.bincount(assignments, scores) / counts
    )
    assert column(result, "min_silhouette") == close(
        [scores[assignments == i].min() for i in range(len(unit_ids))]
    )


def test_fit_feature_vectors(spark, run, tables):
    result, (points, labels, _) = (
        run(training.fit_feature_vectors, "unit_id"),
        tables.vectors(),
    )
    expected = assert_trained(result, column(result, "center"), points, labels, 28, 32)
    assert expected.rmse(points, labels) < 0.6 * labels.std()
    assert (
        load_saved_model(spark, "fit-feature-vectors").getCoefficients()
        == result["weight"].to_pylist()
    )
    quarantined_df = spark.read.parquet(
        str(get_latest_output_folder(spark, "fit-feature-vectors") / "quarantine")
    )
    assert (
        quarantined_df.count() + len(points)
        == tables.query("FROM feature_rows").num_rows
    )


def test_fit_sampled_centers(run, tables):
    result, (points, labels, _) = (
        run(training.fit_sampled_centers, "unit_id"),
        tables.vectors(),
    )
    expected = assert_trained(
        result, column(result, "center"), points, labels, 28, 32, max_gain=0.05
    )
    assert expected.rmse(points, labels) < 0.6 * labels.std()


def test_fit_embeddings(run, tables):
    result = run(training.fit_embeddings, "unit_id")
    points, labels, _ = tables.vectors("embeddings", "embedding", 64)
    expected = assert_trained(result, column(result, "center"), points, labels, 18, 20)
    assert column(result, "train_rmse") == close(expected.rmse(points, labels))


def test_fit_discrete_features(run, tables):
    result = run(training.fit_discrete_features, "unit_id")
    values = stack_columns(
        tables.query("FROM lineitem"), "l_quantity", "l_discount", "l_extendedprice"
    )
    values = values[np.isfinite(values).all(axis=1)]
    centers = stack_columns(result, "center_quantity", "center_discount")
    assert_trained(result, centers, values[:, :2], values[:, 2], 150, 200)


def test_fit_given_centers(spark, run, tables):
    result = run(training.fit_given_centers, "unit_id")
    expected = brute_force.fit(*tables.heights(), tables.centers("fine"))
    assert_units(result, expected)
    assert result["slot"].to_pylist() == list(range(result.num_rows))
    assert np.array_equal(
        stack_columns(result, "center_x", "center_y"), expected.centers
    )
    assert np.array_equal(
        load_saved_model(spark, "fit-given-centers").network.centers, expected.centers
    )
    assert_invalid_points_quarantined(spark, tables, "fit-given-centers")


def test_fit_sparse_vectors(spark, run, tables):
    def to_dense(vector):
        if (
            not vector
            or vector["dim"] != 256
            or vector["indices"] is None
            or vector["entries"] is None
        ):
            return None
        indices = vector["indices"]
        entries = np.array(vector["entries"], dtype=float)
        if indices != [i for i in range(256) if i in indices] or len(indices) != len(
            entries
        ):
            return None
        return np.bincount(np.array(indices, dtype=int), entries, 256)

    rows = [
        (to_dense(row["features"]), row["label"])
        for row in tables.query("FROM sparse_rows").to_pylist()
    ]
    values = np.array(
        [[*point, label] for point, label in rows if point is not None], dtype=float
    )
    values = values[np.isfinite(values).all(axis=1)]
    expected = brute_force.fit(values[:, :-1], values[:, -1], tables.centers("sparse"))
    assert_units(run(training.fit_sparse_vectors, "unit_id"), expected)
    assert_saved_model_matches(spark, "fit-sparse-vectors", expected)
    statuses = read_output_table(spark, "fit-sparse-vectors", "quarantine")[
        "status"
    ].to_pylist()
    assert len(statuses) == len(rows) - len(values)
    assert statuses.count("malformed_vector") == sum(
        point is None or not np.isfinite(point).all() for point, _ in rows
    )


def test_fit_standardized_features(run, tables):
    result, (points, labels, rows) = (
        run(training.fit_standardized_features, "row_id"),
        tables.vectors(),
    )
    mean = points.mean(axis=0)
    std = points.std(axis=0)
    order = np.argsort(rows["row_id"])
    scaled = (points - mean) / std
    expected = brute_force.fit(scaled, labels, (tables.centers("vector") - mean) / std)
    assert np.array_equal(column(result, "label"), labels[order])
    assert column(result, "prediction") == close(expected.predict(scaled)[order])


def test_resample_table(spark, run, tables):
    result, (points, z) = run(training.resample_table), tables.heights()
    assert_same_rows(
        result.drop(["height"]),
        tables.query("SELECT * EXCLUDE (requested_at) FROM resample_points"),
    )
    assembler, model = PipelineModel.load(
        str(get_latest_output_folder(spark, "resample-table") / "chain")
    ).stages
    assert assembler.getInputCols() == ["x", "y"]
    has_position = np.isfinite(stack_columns(result, "x", "y")).all(axis=1)
    assert result["height"].is_valid().to_pylist() == has_position.tolist()
    expected = brute_force.fit(points, z, model.network.centers).predict(
        stack_columns(result, "x", "y")[has_position]
    )
    assert column(result, "height")[has_position] == close(expected, abs=1e-6)
    residuals = column(result, "z") - column(result, "height")
    assert rmse(residuals[np.isfinite(residuals)]) < z.std() / 2
    assert_invalid_points_quarantined(spark, tables, "resample-table")


def test_fit_with_settings(run, tables):
    result, (points, z) = (
        run(training.fit_with_settings, "setting_name"),
        tables.heights(),
    )
    settings = tables.query("""SELECT setting_name, coalesce(num_gauss, 1) AS num_gauss,
        coalesce(width_factor, 1) AS width_factor, coalesce(random_state, 0) AS random_state
        FROM fit_settings ORDER BY setting_name""")
    for row, setting in zip(result.to_pylist(), settings.to_pylist(), strict=True):
        if setting["num_gauss"] < 1 or not 0 < setting["width_factor"] < np.inf:
            assert list(row.values()) == [
                setting["setting_name"],
                "invalid",
                *[None] * 7,
            ]
            continue
        assert row == row | setting | {"status": "fitted"}
        centers = np.array(row["centers"])
        assert 0.9 * row["num_gauss"] <= len(centers) <= row["num_gauss"]
        assert brute_force.compute_centroid_update_gain(points, centers) <= (
            0.03 if len(centers) > 1 else 1e-12
        )
        expected = brute_force.fit(points, z, centers, row["width_factor"])
        assert row["sigma"] == close(expected.sigma)
        assert_weights(row["weights"], expected.weights)
        assert row["train_rmse"] == close(expected.rmse(points, z))
    center_sets = [
        str(row["centers"]) for row in result.to_pylist() if (row["num_gauss"] or 0) > 1
    ]
    assert len(set(center_sets)) == len(center_sets)


def test_fit_per_survey(spark, run, tables):
    result, (all_points, all_z) = run(training.fit_per_survey), tables.heights()
    survey_ids = tables.measured()["survey_id"].to_numpy()
    assert dict(
        zip(result["survey_id"].to_pylist(), result["n_points"].to_pylist())
    ) == Counter(survey_ids.tolist())
    fitted = result.filter(result["centers"].is_valid()).select(
        ["survey_id", "centers", "sigma", "weights"]
    )
    saved_networks = read_output_table(
        spark, "fit-per-survey", "networks"
    ).drop_columns("intercept")
    assert_same_rows(saved_networks, fitted.rename_columns({"weights": "coefficients"}))
    for row in result.to_pylist():
        points = all_points[survey_ids == row["survey_id"]]
        z = all_z[survey_ids == row["survey_id"]]
        if len(np.unique(points, axis=0)) < 20:
            assert list(row.values())[2:] == ["too_few", None, None, None, None]
            continue
        centers = np.array(row["centers"])
        assert row["status"] == "fitted" and 2 <= len(centers) <= 4
        assert brute_force.compute_centroid_update_gain(points, centers) <= 0.03
        expected = brute_force.fit(points, z, centers)
        assert row["sigma"] == close(expected.sigma)
        assert_weights(row["weights"], expected.weights)
        assert row["train_rmse"] == close(expected.rmse(points, z))


def test_seed_ensemble_predictions(run, tables):
    result = run(training.seed_ensemble_predictions, "target_id")
    requests = tables.query(
        "FROM resample_points WHERE isfinite(x) AND isfinite(y) ORDER BY target_id"
    )
    member_predictions = column(result, "predictions")
    assert result["target_id"].to_pylist() == requests["target_id"].to_pylist()
    assert member_predictions.shape[1] == 3 and member_predictions.std(axis=1).max() > 0
    assert column(result, "mean_prediction") == close(member_predictions.mean(axis=1))
    assert column(result, "spread") == close(member_predictions.std(axis=1))
    locations = stack_columns(requests, "x", "y")
    assert len(np.unique(np.hstack([locations, member_predictions]), axis=0)) == len(
        np.unique(locations, axis=0)
    )
    residuals = column(requests, "z") - member_predictions.mean(axis=1)
    assert rmse(residuals[np.isfinite(residuals)]) < tables.heights()[1].std() / 2


def test_solve_weights(run, tables):
    result = run(refitting.solve_weights, "unit_id")
    model = tables.model("terrain")
    assert np.array_equal(
        stack_columns(result, "center_x", "center_y", "sigma"),
        np.c_[model.centers, model.sigma],
    )
    assert_weights(column(result, "weight"), model.refit(*tables.heights()).weights)


def test_solve_weights_large(spark, run, tables):
    result, (points, z) = (
        run(refitting.solve_weights_large, "unit_id"),
        tables.heights(),
    )
    model = tables.model("terrain_large")
    design = model.design(points)
    residuals = z - design @ column(result, "weight")
    assert np.linalg.norm(residuals @ design) <= 0.002 * np.linalg.norm(z @ design)
    assert column(result, "train_rmse") == close(rmse(residuals))
    assert rmse(residuals) < rmse(z - model.intercept - design @ model.weights)
    assert (
        load_saved_model(spark, "solve-weights-large").getCoefficients()
        == result["weight"].to_pylist()
    )


def test_robust_weight_refit(run, tables):
    result, (points, z) = (
        run(refitting.robust_weight_refit, "unit_id"),
        tables.heights(),
    )
    design = tables.model("terrain").design(points)
    weight_history = [solve(design, z)]
    while len(weight_history) < 5:
        abs_residuals = np.abs(z - design @ weight_history[-1])
        sqrt_huber_weights = np.sqrt(
            np.where(abs_residuals <= 10, 1, 10 / abs_residuals)
        )
        weight_history.append(
            solve(design * sqrt_huber_weights[:, None], z * sqrt_huber_weights)
        )
    assert_weights(column(result, "first_weight"), weight_history[0])
    assert_weights(column(result, "weight"), weight_history[-1])


def test_incremental_weight_refit(spark, run, tables):
    result, (points, z) = (
        run(refitting.incremental_weight_refit, "delivery_month", "unit_id"),
        tables.heights(),
    )
    months = tables.measured()["received_at"].to_numpy().astype("datetime64[M]")
    design = tables.model("terrain_medium").design(points)
    assert result.num_rows == len(np.unique(months)) * design.shape[1]
    for month in np.unique(months):
        version = result.filter(result["delivery_month"].to_numpy() == month)
        cumulative_mask = months <= month
        assert set(version["n_rows"].to_pylist()) == {cumulative_mask.sum()}
        assert_weights(
            column(version, "weight"),
            solve(design[cumulative_mask], z[cumulative_mask]),
        )
        model = load_saved_model(
            spark, "incremental-weight-refit", f"models/{month.item():%Y%m}"
        )
        assert model.getCoefficients() == version["weight"].to_pylist()


def test_warm_start_refit(spark, run, tables):
    result, (points, z) = run(refitting.warm_start_refit, "unit_id"), tables.heights()
    centers = brute_force.run_kmeans_steps(points, tables.model("terrain_old").centers)[
        -1
    ].moved
    expected = brute_force.fit(points, z, centers)
    assert_units(result, expected)
    assert stack_columns(result, "center_x", "center_y") == close(
        expected.centers, rel=1e-12
    )
    assert_saved_model_matches(spark, "warm-start-refit", expected)


def test_select_units_greedily(run, tables):
    result, (points, z) = (
        run(refitting.select_units_greedily, "step_no"),
        tables.heights(),
    )
    design = tables.model("terrain").design(points)
    gram, moments = design.T @ design, z @ design

    def compute_explained_sum_sq(units):
        return moments[units] @ solve(gram[np.ix_(units, units)], moments[units])

    selected_units, errors = [], []
    for _ in range(20):
        candidates = [
            unit for unit in range(design.shape[1]) if unit not in selected_units
        ]
        selected_units.append(
            max(
                candidates,
                key=lambda unit: compute_explained_sum_sq([*selected_units, unit]),
            )
        )
        errors.append(
            rmse(z - design[:, selected_units] @ solve(design[:, selected_units], z))
        )
    assert result["unit_id"].to_pylist() == selected_units
    assert column(result, "rmse") == close(errors)


def test_multilevel_fit(spark, run, tables):
    result, (points, z) = (
        run(refitting.multilevel_fit, "level_no", "unit_id"),
        tables.heights(),
    )
    residuals = z
    for level_no, name in enumerate(["coarse", "medium", "fine"], start=1):
        level = result.filter(column(result, "level_no") == level_no)
        expected = brute_force.fit(points, residuals, tables.centers(name))
        residuals = residuals - expected.predict(points)
        assert_units(level, expected)
        assert column(level, "rmse") == close(rmse(residuals))
    assert load_saved_model(spark, "multilevel-fit").network.predict(points) == close(
        z - residuals
    )


def test_grow_network_adaptively(run, tables):
    result, (points, z) = (
        run(refitting.grow_network_adaptively, "round_no"),
        tables.heights(),
    )
    centers = tables.centers("coarse")
    point_ids = tables.measured()["point_id"].to_numpy()
    assert result["round_no"].to_pylist() == [1, 2, 3, 4, 5, 6]
    for row in result.to_pylist():
        model, distances = brute_force.fit(points, z, centers), sq_dists(
            points, centers
        )
        assignments = distances.argmin(axis=1)
        worst_unit = np.bincount(assignments, (z - model.predict(points)) ** 2).argmax()
        farthest = min(
            np.flatnonzero(assignments == worst_unit),
            key=lambda i: (-distances[i, worst_unit], point_ids[i]),
        )
        assert (row["n_units"], row["new_x"], row["new_y"]) == (
            len(model.centers),
            *points[farthest],
        )
        assert row["rmse"] == close(model.rmse(points, z))
        centers = np.vstack([centers, points[farthest]])


def test_fine_tune_network(spark, run, tables):
    result, (points, z) = run(refitting.fine_tune_network, "unit_id"), tables.heights()
    tuned = Model(
        stack_columns(result, "center_x", "center_y"),
        column(result, "sigma"),
        column(result, "weight"),
    )
    start_rmse = tables.model("terrain_small").refit(points, z).rmse(points, z)
    assert (tuned.sigma > 0).all()
    assert column(result, "start_rmse") == close(start_rmse)
    assert column(result, "final_rmse") == close(tuned.rmse(points, z))
    assert tuned.rmse(points, z) <= 0.9 * start_rmse
    assert_saved_model_matches(spark, "fine-tune-network", tuned)


def test_width_factor_sweep(spark, run, tables):
    result = run(tuning.width_factor_sweep, "width_factor")
    samples = tables.heights()
    factors = [0.5, 1, 2, 3, 4]
    models = [
        brute_force.fit(*samples, tables.centers("medium"), factor)
        for factor in factors
    ]
    test_rmse = [model.rmse(*tables.heights("resample_points")) for model in models]
    assert result["width_factor"].to_pylist() == factors
    assert result["n_units"].to_pylist() == [len(model.centers) for model in models]
    assert column(result, "train_rmse") == close(
        [model.rmse(*samples) for model in models]
    )
    assert column(result, "test_rmse") == close(test_rmse)
    assert result["is_best"].to_pylist() == [
        error == min(test_rmse) for error in test_rmse
    ]
    assert (
        load_saved_model(spark, "width-factor-sweep").getWidthFactor()
        == factors[np.argmin(test_rmse)]
    )


def test_tune_units_and_width(spark, run, tables):
    rows, (points, z) = (
        run(tuning.tune_units_and_width, "test_rmse").to_pylist(),
        tables.heights(),
    )
    assert [row["is_best"] for row in rows] == [True] + [False] * 8
    for row in rows:
        centers = np.array(row["centers"])
        assert 0.9 * row["num_gauss"] <= len(centers) <= row["num_gauss"]
        assert brute_force.compute_centroid_update_gain(points, centers) <= 0.03
        expected = brute_force.fit(points, z, centers, row["width_factor"])
        assert row["train_rmse"] == close(expected.rmse(points, z))
        assert row["test_rmse"] == close(
            expected.rmse(*tables.heights("resample_points"))
        )
    best_model = load_saved_model(spark, "tune-units-and-width")
    assert (best_model.getNumGauss(), best_model.getWidthFactor()) == (
        rows[0]["num_gauss"],
        rows[0]["width_factor"],
    )


def test_cross_validate_width_factor(spark, run, tables):
    result = run(tuning.cross_validate_width_factor, "width_factor", "fold")
    (points, labels, rows), centers = tables.vectors(), tables.centers("vector")
    folds = rows["row_id"].to_numpy() % 5

    def compute_fold_rmse(factor, is_test):
        return brute_force.fit(
            points[~is_test], labels[~is_test], centers, factor
        ).rmse(points[is_test], labels[is_test])

    errors = np.array(
        [
            [compute_fold_rmse(factor, folds == fold) for fold in range(5)]
            for factor in (1, 2, 3)
        ]
    )
    best_factor = 1 + errors.mean(axis=1).argmin()
    assert result["n_test"].to_pylist() == np.bincount(folds).tolist() * 3
    assert column(result, "rmse") == close(errors.ravel())
    assert column(result, "mean_rmse") == close(errors.mean(axis=1).repeat(5))
    assert (
        result["is_best"].to_pylist()
        == (column(result, "width_factor") == best_factor).tolist()
    )
    model = load_saved_model(spark, "cross-validate-width-factor")
    assert_weights(
        model.getCoefficients(),
        brute_force.fit(points, labels, centers, best_factor).weights,
    )


def test_compare_with_baselines(run, tables):
    result, (points, z) = run(tuning.compare_with_baselines), tables.heights()
    network = brute_force.fit(points, z, tables.centers("medium"))
    cluster_means = (
        np.bincount(sq_dists(points, network.centers).argmin(axis=1), z)
        / network.counts
    )
    slopes = solve(points - points.mean(axis=0), z - z.mean())
    predictors = {
        "network": network.predict,
        "cluster_mean": lambda targets: cluster_means[
            sq_dists(targets, network.centers).argmin(axis=1)
        ],
        "plane": lambda targets: z.mean() + (targets - points.mean(axis=0)) @ slopes,
        "mean": lambda targets: z.mean(),
    }
    test_points, test_z = tables.heights("resample_points")
    assert sorted(result["method"].to_pylist()) == sorted(predictors)
    for row in result.to_pylist():
        assert row["train_rmse"] == close(rmse(z - predictors[row["method"]](points)))
        assert row["test_rmse"] == close(
            rmse(test_z - predictors[row["method"]](test_points))
        )


def test_design_conditioning(run, tables):
    result = run(tuning.design_conditioning, "width_factor")
    points = tables.positions()
    for factor, row in zip([1, 2, 3, 4, 5], result.to_pylist(), strict=True):
        singular_values = np.linalg.svdvals(
            brute_force.units(points, tables.centers("medium"), factor).design(points)
        )
        cond = singular_values[0] / singular_values[-1]
        details = [singular_values[-1], cond] if cond <= 1e6 else [None, None]
        assert list(row.values()) == close(
            [
                factor,
                len(singular_values),
                singular_values[0],
                *details,
                bool(cond > 1e4),
            ]
        )


def test_ridge_weight_path(run, tables):
    result, (points, z) = run(tuning.ridge_weight_path, "penalty"), tables.heights()
    design = brute_force.units(points, tables.centers("medium"), 10).design(points)
    u, singular_values, vt = np.linalg.svd(design, full_matrices=False)
    for penalty, row in zip([1e-8, 1e-6, 1e-4, 1e-2], result.to_pylist(), strict=True):
        weights = vt.T @ (
            singular_values / (singular_values**2 + penalty * len(z)) * (z @ u)
        )
        assert list(row.values()) == close(
            [penalty, rmse(z - design @ weights), np.linalg.norm(weights)]
        )


def test_score_large_model_approx(run, tables):
    result = run(scoring.score_large_model_approx)
    exact = tables.model("terrain_large").predict(stack_columns(result, "x", "y"))
    assert result.num_rows == len(tables.positions("resample_points"))
    assert column(result, "prediction") == close(exact, rel=0, abs=0.001)


def test_residual_quantiles(run, tables):
    result, (points, z) = (
        run(evaluation.residual_quantiles, "probability"),
        tables.heights(),
    )
    errors = np.sort(np.abs(z - tables.model("terrain").predict(points)))
    assert result["probability"].to_pylist() == [0.5, 0.68, 0.9, 0.95, 0.99]
    for probability, n, estimate in zip(*result.to_pydict().values()):
        min_rank = int(np.floor((probability - 0.001) * n))
        max_rank = int(np.ceil((probability + 0.001) * n))
        assert n == len(errors)
        assert errors[min_rank - 1] - 1e-9 <= estimate <= errors[max_rank - 1] + 1e-9


def test_prediction_standard_errors(run, tables):
    result, (points, z) = (
        run(evaluation.prediction_standard_errors, "target_id"),
        tables.heights(),
    )
    requests = tables.query(
        "FROM resample_points WHERE isfinite(x) AND isfinite(y) ORDER BY target_id"
    )
    model = tables.model("terrain").refit(points, z)
    design = model.design(points)
    request_design = model.design(stack_columns(requests, "x", "y"))
    noise_variance = np.sum((z - model.predict(points)) ** 2) / (
        len(z) - design.shape[1]
    )
    variance = noise_variance * np.sum(
        request_design @ np.linalg.inv(design.T @ design) * request_design, axis=1
    )
    assert column(result, "prediction") == close(request_design @ model.weights)
    assert column(result, "standard_error") == close(np.sqrt(variance))


def test_leave_one_out_residuals(run, tables):
    result, (points, z) = (
        run(evaluation.leave_one_out_residuals, "leverage"),
        tables.heights(),
    )
    design = tables.model("terrain").design(points)
    point_ids = tables.measured()["point_id"].to_pylist()
    assert result.num_rows == len(z) and column(result, "leverage").sum() == close(
        design.shape[1]
    )
    for row in result.take([0, len(z) // 2, len(z) - 1]).to_pylist():
        i = point_ids.index(row["point_id"])
        assert row["residual"] == close(z[i] - design[i] @ solve(design, z))
        loo_weights = solve(np.delete(design, i, axis=0), np.delete(z, i))
        assert row["left_out_residual"] == close(z[i] - design[i] @ loo_weights)


def test_surface_contours(run, tables):
    result = run(grids.surface_contours)
    heights = tables.model("terrain").predict(stack_columns(result, "x", "y"))
    assert result.num_rows > 0
    assert heights == close(column(result, "level"), rel=0, abs=1.0)
    keys = (
        result.select(["grid_id", "level", "line_id", "vertex_no"]).to_pydict().values()
    )
    assert len(set(zip(*keys))) == result.num_rows


def test_stream_refit_weights(spark, run, tables):
    result, (points, labels, _) = (
        run(streams.stream_refit_weights, "unit_id"),
        tables.vectors(),
    )
    assert set(result["n_rows"].to_pylist()) == {len(points)}
    assert_weights(
        column(result, "weight"), tables.model("vector").refit(points, labels).weights
    )
    versions = [
        load_saved_model(spark, "stream-refit-weights", f"models/{batch}")
        for batch in range(3)
    ]
    assert (
        versions[0].getCoefficients()
        != versions[2].getCoefficients()
        == result["weight"].to_pylist()
    )


def test_stream_online_centers(run, tables):
    result, (points, _, _) = run(
        streams.stream_online_centers, "unit_id"
    ), tables.vectors(labeled=False)
    centers = column(result, "center")
    counts = column(result, "n_absorbed")
    assert (
        result["unit_id"].to_pylist() == list(range(len(centers)))
        and len(centers) <= 16
    )
    assert counts.min() > 0 and counts.sum() == len(points)
    assert counts @ centers / len(points) == close(points.mean(axis=0), rel=1e-11)
    assert sq_dists(points, centers).min(axis=1).mean() < 0.3 * points.var(axis=0).sum()


def test_survey_height_offsets(spark, run, tables):
    result, (points, z) = (
        run(surveys.survey_height_offsets, "survey_id"),
        tables.heights(),
    )
    survey_ids, survey_idx, counts = np.unique(
        tables.measured()["survey_id"], return_inverse=True, return_counts=True
    )
    offsets, train_rmse = brute_force.group_offsets(
        tables.model("terrain").design(points), z, survey_idx
    )
    assert (result["survey_id"].to_pylist(), result["n_points"].to_pylist()) == (
        survey_ids.tolist(),
        counts.tolist(),
    )
    assert np.flatnonzero(result["is_anchor"]).tolist() == [counts.argmax()]
    assert column(result, "height_offset") == close(offsets, abs=1e-6)
    assert column(result, "train_rmse") == close(train_rmse)
    corrected = read_output_table(spark, "survey-height-offsets", "corrected")
    assert np.sort(column(corrected, "corrected_z")) == close(
        np.sort(z - offsets[survey_idx])
    )


def test_repair_survey_heights(spark, run, tables):
    result = run(surveys.repair_survey_heights)
    model = tables.model("terrain")
    distinct_rows = tables.query(
        "SELECT DISTINCT point_id, survey_id, x, y, z FROM survey_points"
    )
    assert_same_rows(result.select(distinct_rows.column_names), distinct_rows)
    points = stack_columns(result, "x", "y")
    z = column(result, "z")
    is_covered = (sq_dists(points, model.centers) <= model.sigma**2).any(axis=1)
    is_valid = is_covered & np.isfinite(z)
    abs_residuals = np.abs(
        z - model.refit(points[is_valid], z[is_valid]).predict(points)
    )
    is_inlier = is_valid & (abs_residuals <= 3 * rmse(abs_residuals[is_valid]))
    has_position = np.isfinite(points).all(axis=1)
    status_masks = {
        "no_position": ~has_position,
        "uncovered": ~is_covered,
        "filled": ~is_valid,
        "spike": ~is_inlier,
    }
    assert (
        result["status"].to_pylist()
        == np.select(list(status_masks.values()), list(status_masks), "kept").tolist()
    )
    heights = np.select(
        [is_inlier, is_covered],
        [z, model.refit(points[is_inlier], z[is_inlier]).predict(points)],
        np.nan,
    )
    assert column(result, "height") == close(heights)
    assert_same_rows(
        read_output_table(spark, "repair-survey-heights", "repaired"),
        result.filter(is_covered),
    )
    assert_same_rows(
        read_output_table(spark, "repair-survey-heights", "quarantine"),
        result.filter(~is_covered),
    )


def test_resample_tiled_surface(spark, run, tables):
    def iter_tile_weights(point):
        for offset in product((0, 1), repeat=2) if np.isfinite(point).all() else ():
            midpoint = 2000 * (np.floor(point / 2000) + offset)
            if weight := np.maximum(0, 1 - np.abs(point - midpoint) / 2000).prod():
                yield tuple(midpoint), weight

    result, (points, z) = (
        run(surveys.resample_tiled_surface, "target_id"),
        tables.heights(),
    )
    rows_by_tile, tiles = defaultdict(list), {}
    for row, point in enumerate(points):
        for midpoint, _ in iter_tile_weights(point):
            rows_by_tile[midpoint].append(row)
    for midpoint, rows in rows_by_tile.items():
        if len(rows) >= 50:
            centers = (
                np.array(list(product((-1500, -500, 500, 1500), repeat=2))) + midpoint
            )
            mean = z[rows].mean()
            tiles[midpoint] = brute_force.fit(
                points[rows], z[rows] - mean, centers
            )._replace(intercept=mean)

    targets = tables.query("FROM resample_points ORDER BY target_id")
    for row, point in zip(
        result.to_pylist(), stack_columns(targets, "x", "y"), strict=True
    ):
        terms = np.array(
            [
                (tiles[key].predict(point[None])[0], w)
                for key, w in iter_tile_weights(point)
                if key in tiles
            ]
        )
        assert row["n_tiles"] == len(terms)
        assert row["prediction"] == (
            close(np.average(terms[:, 0], weights=terms[:, 1])) if len(terms) else None
        )
    assert set(
        map(
            tuple,
            read_output_table(spark, "resample-tiled-surface", "tiles")[
                "midpoint"
            ].to_pylist(),
        )
    ) == set(tiles)
    assert_same_rows(
        read_output_table(spark, "resample-tiled-surface", "scored"), result
    )


def test_select_feature_columns(spark, run, tables):
    result, (points, labels, rows) = (
        run(tuning.select_feature_columns, "round_no", "feature_no"),
        tables.vectors(),
    )
    is_test = rows["row_id"].to_numpy() % 5 == 0
    trials = {}

    def evaluate_subset(subset):
        model = brute_force.fit(
            points[~is_test][:, subset],
            labels[~is_test],
            tables.centers("vector")[:, subset],
        )
        return trials.setdefault(
            tuple(subset),
            (model.rmse(points[is_test][:, subset], labels[is_test]), model),
        )[0]

    remaining, expected = list(range(8)), []
    for round_no in range(1, 8):
        ablation_rmse = {
            feature: evaluate_subset([i for i in remaining if i != feature])
            for feature in remaining
        }
        dropped, base_rmse = min(ablation_rmse, key=ablation_rmse.get), evaluate_subset(
            remaining
        )
        expected += [
            [round_no, i, close(base_rmse), close(error), i == dropped]
            for i, error in ablation_rmse.items()
        ]
        remaining.remove(dropped)
    assert [list(row.values()) for row in result.to_pylist()] == expected
    best_subset = min(trials, key=lambda subset: trials[subset][0])
    assembler, model = PipelineModel.load(
        str(get_latest_output_folder(spark, "select-feature-columns") / "chain")
    ).stages
    assert assembler.getInputCols() == [
        f"feature_{position}" for position in best_subset
    ]
    assert_weights(model.getCoefficients(), trials[best_subset][1].weights)


def test_feature_response_curves(run, tables):
    result = run(evaluation.feature_response_curves, "feature_no", "step_no")
    (points, *_), model, expected = (
        tables.vectors(labeled=False),
        tables.model("vector"),
        [],
    )
    for feature, step in product(range(8), range(21)):
        value = points[:, feature].min() + step * np.ptp(points[:, feature]) / 20
        predictions = model.predict(np.where(np.arange(8) == feature, value, points))
        expected.append([feature, step, value, predictions.mean(), predictions.std()])
    assert stack_columns(result, *result.column_names) == close(np.array(expected))


def test_resample_grids_quarantines_invalid_requests(spark, run, tables):
    scored_ids = set(run(grids.resample_grids)["grid_id"].to_pylist())
    invalid = tables.query(
        """FROM grid_requests
        WHERE (isfinite(x0 + y0 + spacing) AND spacing > 0 AND nx > 0 AND ny > 0) IS NOT TRUE"""
    )
    quarantined = read_output_table(spark, "resample-grids", "quarantine")
    assert_same_rows(quarantined.drop_columns("status"), invalid)
    assert "ok" not in quarantined["status"].to_pylist() and scored_ids.isdisjoint(
        invalid["grid_id"].to_pylist()
    )


def test_read_resample_files_quarantines_invalid_lines(spark, run, tables):
    run(files.read_resample_files)
    lines = tables.query(
        "SELECT file_name, raw_line FROM resample_lines WHERE raw_line != ''"
    )
    is_valid = [
        np.isfinite(numbers_in(line)[:2]).sum() == 2
        for line in lines["raw_line"].to_pylist()
    ]
    quarantined = read_output_table(spark, "read-resample-files", "quarantine")
    assert_same_rows(
        quarantined.select(lines.column_names), lines.filter(~np.array(is_valid))
    )
