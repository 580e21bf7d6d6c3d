"""Tests for reports on empty, constant and degenerate input."""

from functools import partial

import numpy as np
import pytest

from bellfield import Network
from bellfield.errors import InvalidInputError
from bellfield.functions import scoring
from bellfield.operators import refitting, residuals
from bellfield.operators.activations import explode_activations
from bellfield.operators.clusters import measure_clusters
from bellfield.operators.features import feature_distance_contributions, infer_dimension
from bellfield.operators.fine_tuning import fine_tune
from bellfield.operators.growth import fit_levels
from bellfield.operators.samples import Samples
from bellfield.operators.selection import cross_validate
from bellfield.operators.silhouette import compute_silhouettes
from bellfield.operators.stored_networks import with_load_status
from bellfield.operators.units import Units
from bellfield.sources.keyed_table import KeyedTable
from bellfield.sources.point_files import read_predictions
from bellfield.sources.tables import table_from_rows
from bellfield.streaming.learning import unit_widths
from bellfield.streaming.running import replay_files, replay_table
from bellfield.streaming.scoring import resample_arriving_lines
from tests.brute_force import Model, fit, rmse
from tests.support import close, make_dataframe

POINTS = np.random.default_rng(17).random((60, 2))
# The second unit duplicates the first, and the last is too far away for any row to activate it.
NETWORK = Network(
    [[0.2, 0.2], [0.2, 0.2], [0.8, 0.6], [1e5, 0.0]],
    [0.5] * 4,
    [1.0, 2.0, 3.0, 4.0],
    0.5,
)


@pytest.fixture(scope="module")
def rows(spark):
    return make_dataframe(spark, features=POINTS, label=1 - POINTS[:, 0])


def test_reports_handle_empty_input(rows):
    empty_df = rows.filter("label > 5")
    empty_samples = Samples(empty_df, label="label", dimension=2)
    assert residuals.overall_errors(empty_df, NETWORK, "label").collect() == [
        (0, *[None] * 5)
    ]
    scored_df = residuals.with_residuals(empty_df, NETWORK, "label")
    assert residuals.error_quantiles(scored_df, [0.5]).collect() == [(0.5, 0, None)]
    assert residuals.rank_networks(empty_df, {"a": NETWORK}, "label").collect() == [
        ("a", 4, 0, None, None, 1)
    ]
    assert residuals.errors_by_unit(empty_df, NETWORK, "label").collect() == [
        (i, 0, None, None, 0) for i in range(4)
    ]
    assert residuals.unit_importance(empty_samples, NETWORK).collect() == [
        (i, 0, None, None, None) for i in range(4)
    ]
    assert compute_silhouettes(empty_samples, NETWORK.centers).collect() == []
    units = Units.of(
        measure_clusters(empty_samples, NETWORK.centers, allow_empty=True), 3.0
    )
    assert units.table(rows.sparkSession).collect() == []
    products = refitting.normal_equations(empty_samples, NETWORK).collect()
    assert products == [
        (a, b, 0, 0 if a == b else None) for a in range(4) for b in range(a, 4)
    ]


def test_scoring_columns_are_null_when_all_vectors_are_invalid(spark):
    columns = [
        scoring.prediction("features", NETWORK, tolerance=0.1),
        scoring.predictions("features", [NETWORK]),
        scoring.nearest_center("features", NETWORK.centers),
        scoring.most_active_unit("features", NETWORK),
        scoring.gradient("features", NETWORK),
        scoring.largest_contributions("features", NETWORK, 3, 0.0),
    ]
    invalid_df = make_dataframe(spark, 1, features=[None, [1.0], [np.nan, 1.0]])
    assert invalid_df.select(*columns).collect() == [(None,) * len(columns)] * 3


def test_replaying_empty_input_produces_empty_results(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "units"), ["unit_id"])
    job = partial(unit_widths, centers=NETWORK.centers, width_factor=1.0, table=table)
    replay_table(rows.limit(0), "label", job)
    assert table.read().collect() == []

    lines_df = table_from_rows(
        spark, "file_name string, line_no bigint, raw_line string", []
    )
    paths = {
        "output_path": str(tmp_path / "output"),
        "quarantine_path": str(tmp_path / "rejects"),
    }
    replay_files(lines_df, partial(resample_arriving_lines, surface=NETWORK, **paths))
    assert read_predictions(spark, paths["output_path"]).collect() == []


def test_fine_tuning_recovers_known_network_despite_inactive_units(spark):
    expected = Network([[0.3, 0.25], [0.7, 0.7]], [0.4, 0.6], [2.0, -1.0])
    samples = Samples(
        make_dataframe(spark, features=POINTS, label=expected.predict(POINTS)),
        label="label",
    )
    tuned = fine_tune(
        samples,
        Network(NETWORK.centers[1:], NETWORK.sigma[1:], NETWORK.weights[1:]),
        max_passes=6,
    )
    assert tuned.final_rmse < 1e-6 * tuned.start_rmse
    assert tuned.network.centers[:2] == close(expected.centers, rel=1e-5)


def test_constant_columns_have_no_correlation_distance_share_or_r2(rows):
    constant_df = rows.selectExpr(
        "array(0.1d, features[1]) AS features", "0.3d AS label"
    )
    assert residuals.overall_errors(constant_df, NETWORK, "label").first().r2 is None
    shares_df = feature_distance_contributions(constant_df).select(
        "feature_no", "distance_share", "label_correlation"
    )
    assert sorted(shares_df.collect()) == [(0, 0, None), (1, 1, None)]
    assert feature_distance_contributions(
        rows.selectExpr("array(0.1d) AS features", "label")
    ).first()[-2:] == (None, None)


def test_duplicate_and_inactive_units_get_minimum_norm_weights(rows):
    weights = refitting.refit_weights(Samples(rows, label="label"), NETWORK).weights
    assert weights == close(
        Model(NETWORK.centers, NETWORK.sigma).refit(POINTS, 1 - POINTS[:, 0]).weights
    )
    assert (weights[0], weights[3]) == close((weights[1], 0))


def test_redundant_units_are_selected_last_in_id_order(rows):
    steps = refitting.select_units(
        Samples(rows, label="label"), NETWORK, n_steps=9
    ).collect()
    assert [step.unit_id for step in steps] == [0, 2, 1, 3]
    assert steps[0].rmse > steps[1].rmse == steps[3].rmse


def test_condition_number_is_null_when_ill_conditioned(rows):
    narrow, wide = refitting.compute_condition_numbers(
        Samples(rows), POINTS[:12], [1.0, 300.0]
    ).collect()
    assert narrow.condition_number < 100 and not narrow.ill_conditioned
    assert (wide.min_singular, wide.condition_number, wide.ill_conditioned) == (
        None,
        None,
        True,
    )


def test_ill_conditioned_level_is_fitted_accurately(rows):
    residual = 1 - POINTS[:, 0]
    center_sets = [POINTS[:2], POINTS[2:14]]
    for level, centers in zip(
        fit_levels(Samples(rows, label="label"), center_sets, 20.0),
        center_sets,
        strict=True,
    ):
        residual = residual - fit(POINTS, residual, centers, 20.0).predict(POINTS)
        assert level.rmse == close(rmse(residual), rel=1e-6, abs=0)


def test_cross_validation_skips_empty_folds_and_requires_at_least_two(rows):
    def run_cross_validation(fold_expr):
        samples = Samples(
            rows.selectExpr("*", f"{fold_expr} AS fold"),
            label="label",
            tag="fold",
            dimension=2,
        )
        return cross_validate(samples, POINTS[:3], [2.0], n_folds=5)

    assert [
        row.fold
        for row in run_cross_validation("if(features[1] < 0.5, 1, 4)").report.collect()
    ] == [1, 4]
    with pytest.raises(InvalidInputError, match="two folds"):
        run_cross_validation("3")
    with pytest.raises(InvalidInputError, match="numbered from 0 to 4"):
        run_cross_validation("5")


def test_single_cluster_has_zero_silhouette(rows):
    assert compute_silhouettes(Samples(rows), NETWORK.centers[[3, 0]]).collect() == [
        (1, 60, 0, 0)
    ]


def test_infer_dimension_ignores_empty_arrays_and_prefers_smaller_on_ties(spark):
    df = make_dataframe(
        spark,
        features=[
            None,
            None,
            None,
            [],
            [],
            [],
            [1.0] * 3,
            [1.0] * 3,
            [None] * 2,
            [1.0] * 2,
            [1.0],
        ],
    )
    assert infer_dimension(df) == 2
    assert infer_dimension(df.filter("features IS NULL")) == 0


def test_metadata_must_be_strict_json(spark):
    # Synthetic metadata, deliberately malformed for this test.
    payloads = [
        '{"class": "M",}',
        '{"class": "M", "x": NaN}',
        "null",
        "",
        '{"class": ["M"]}',
        ' {"class": "M"} ',
    ]
    models_df = make_dataframe(spark, 1, metadata=payloads).selectExpr(
        "*",
        "0d AS intercept",
        "array(array(1d)) AS centers",
        "array(1d) AS sigma",
        "array(1d) AS coefficients",
    )
    statuses = dict(
        with_load_status(models_df, "M").select("metadata", "status").collect()
    )
    assert [statuses[payload] for payload in payloads] == ["bad_metadata"] * 4 + [
        "wrong_class",
        "ok",
    ]


@pytest.mark.parametrize("dimension", [3, 40])
def test_weighted_sum_of_exploded_activations_matches_prediction(spark, dimension):
    points = np.random.default_rng(18).random((9, dimension))
    network = Network(points[:3], [0.5, 1.0, 2.0], [1.0, -2.0, 3.0])
    exploded_df = explode_activations(
        make_dataframe(spark, i=np.arange(9), features=points), network
    )
    totals_df = (
        exploded_df.selectExpr("i", "weight * activation AS term")
        .groupBy("i")
        .sum("term")
    )
    assert [total for _, total in sorted(totals_df.collect())] == close(
        network.predict(points)
    )
