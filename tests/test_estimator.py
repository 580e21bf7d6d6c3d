"""Tests for the estimator and its model as Spark ML pipeline stages."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from bellfield import (
    FeatureAssembler,
    FeatureStandardizer,
    GaussianNetwork,
    GaussianNetworkModel,
    Network,
)
from bellfield.errors import (
    InvalidInputError,
    InvalidModel,
    InvalidSettingsError,
    EmptyInputError,
)
from tests import brute_force
from tests.support import close, column, make_dataframe, get_query_plan

# Two cross-shaped clusters of four points, centred at (0, 0) with radius 1 and at (10, 0) with radius 2.
POINTS = np.array(
    [[-1, 0], [1, 0], [0, -1], [0, 1], [8, 0], [12, 0], [10, -2], [10, 2]], dtype=float
)
LABELS = np.arange(1.0, 9.0)
CENTERS = [[0.0, 0.0], [10.0, 0.0]]
# Derived from the model definition, keyed by width factor: weights, predictions at PROBE_POINTS, training RMSE.
PROBE_POINTS = [(0, 0), (10, 0), (5, 0), (1000, 1000)]
EXPECTED_WEIGHTS = {1: [6.7957045516, 17.6688318835], 3: [2.2637636794, 7.2625562804]}
EXPECTED_PREDICTIONS = {
    1: [6.7957045519, 17.6688318835, 0.0341088697, 0],
    3: [2.7153241844, 7.2625901131, 3.7673234252, 0],
}
EXPECTED_ERRORS = {1: 1.1180339903, 3: 1.1128115067}


@pytest.fixture(scope="module")
def crosses(spark):
    return make_dataframe(spark, features=POINTS, label=LABELS)


@pytest.fixture
def model(spark):
    return GaussianNetworkModel(
        Network(CENTERS, [0.1 + 0.2, 2], [1 / 3, 1e-300], -0.25), labelCol="yükseklik"
    )


def make_fixed_center_estimator(centers=CENTERS, **params):
    return GaussianNetwork(**params).setInitialCenters(centers).setMaxIter(0)


def test_fit_with_param_grid_matches_expected_values(crosses):
    estimator = GaussianNetwork().setNumGauss(2).setSeed(1995)
    models = estimator.fit(
        crosses, [{estimator.widthFactor: factor} for factor in EXPECTED_WEIGHTS]
    )
    for factor, fitted in zip(EXPECTED_WEIGHTS, models, strict=True):
        order = np.argsort([center[0] for center in fitted.getCenters()])
        assert (fitted.getWidthFactor(), fitted.getSeed(), fitted.getIntercept()) == (
            factor,
            1995,
            0,
        )
        assert fitted.network.centers[order].tolist() == CENTERS
        assert np.take(fitted.getSigma(), order) == close([factor, 2 * factor])
        assert np.take(fitted.getCoefficients(), order) == close(
            EXPECTED_WEIGHTS[factor]
        )
        assert [
            fitted.predict(Vectors.dense(probe)) for probe in PROBE_POINTS
        ] == close(EXPECTED_PREDICTIONS[factor])
        assert fitted.summary.rmse == close(EXPECTED_ERRORS[factor])


def test_defaults_to_single_unit_at_mean(crosses):
    fitted = GaussianNetwork().fit(crosses)
    assert fitted.network.centers[0] == close([5, 0])
    assert fitted.getSigma() == close([27.5**0.5])


@pytest.mark.parametrize(
    ("n_partitions", "copies", "shift", "scale"), [(1, 1, 0, 1), (8, 2, 1e8, -3)]
)
def test_fit_is_invariant_to_partitioning_duplication_and_translation(
    spark, n_partitions, copies, shift, scale
):
    points = np.tile(POINTS + shift, (copies, 1))
    labels = np.tile(LABELS * scale, copies)
    fitted = make_fixed_center_estimator(np.add(CENTERS, shift)).fit(
        make_dataframe(spark, n_partitions, features=points, label=labels)
    )
    assert fitted.getCoefficients() == close(np.multiply(EXPECTED_WEIGHTS[1], scale))
    assert fitted.summary.units.counts.tolist() == [4 * copies] * 2


def test_learned_centers_do_not_depend_on_partitioning_or_labels(spark):
    points = np.random.default_rng(3).random((2000, 2))
    first, second = (
        GaussianNetwork(numGauss=12, seed=4).fit(
            make_dataframe(
                spark, n_partitions, features=rows, label=rows[:, n_partitions % 2]
            )
        )
        for n_partitions, rows in ((2, points), (5, points[::-1]))
    )
    assert first.network.centers == close(second.network.centers, rel=1e-12)


def test_empty_clusters_are_dropped_and_singletons_use_fallback_width(spark):
    df = make_dataframe(
        spark, features=np.vstack([POINTS, [100, 100]]), label=np.append(LABELS, 9)
    )
    fitted = make_fixed_center_estimator(
        [CENTERS[0], [500, 500], CENTERS[0], CENTERS[1], [100, 100]]
    ).fit(df)
    assert fitted.summary.units.unit_ids.tolist() == [0, 3, 4]
    assert fitted.getSigma() == close([1, 2, 1.5])
    assert fitted.getCoefficients() == close([*EXPECTED_WEIGHTS[1], 9])


def test_all_vector_types_produce_same_model(spark):
    def make_row(point, label):
        indices = np.flatnonzero(point).tolist()
        sparse = Vectors.sparse(2, indices, point[indices])
        return (
            sparse,
            point.astype(int).tolist(),
            indices,
            point[indices].tolist(),
            int(label),
        )

    df = spark.createDataFrame(
        list(map(make_row, POINTS, LABELS)),
        ["ml", "whole", "indices", "entries", "label"],
    )
    df = df.selectExpr("*", "struct(2 AS dim, indices, entries) AS listed")
    estimator = make_fixed_center_estimator()
    for fitted in estimator.fit(
        df, [{estimator.featuresCol: name} for name in ("ml", "whole", "listed")]
    ):
        assert fitted.getCoefficients() == close(EXPECTED_WEIGHTS[1])
        assert fitted.transform(df).first().prediction == fitted.predict(POINTS[0])


def test_supports_arbitrary_input_column_names(spark):
    df = make_dataframe(
        spark,
        **{
            "my.`features`": POINTS,
            "id": LABELS,
            "prediction": LABELS,
            "label": ["text"] * 8,
        },
    )
    fitted = make_fixed_center_estimator(
        featuresCol="my.`features`", labelCol="id", predictionCol="p"
    ).fit(df)
    assert fitted.transform(df).toArrow().column_names == [*df.columns, "p"]
    with pytest.raises(InvalidSettingsError, match="already exists"):
        fitted.transform(df, {fitted.predictionCol: "prediction"})


def test_ill_conditioned_fit_with_wide_units_is_accurate(spark):
    points = np.random.default_rng(5).random((1500, 2))
    labels = np.sin(4 * points[:, 0]) * points[:, 1]
    centers = points[:30]
    expected = brute_force.fit(points, labels, centers, 12)
    assert np.linalg.cond(expected.design(points)) > 1e6
    fitted = make_fixed_center_estimator(centers, widthFactor=12).fit(
        make_dataframe(spark, features=points, label=labels)
    )
    assert fitted.summary.rmse == close(expected.rmse(points, labels), rel=1e-5)
    assert fitted.network.predict(points) == close(expected.predict(points), abs=1e-7)


@pytest.mark.parametrize(
    ("vector", "label", "message"),
    [
        (None, 1.0, "null, empty"),
        ([1.0, None], 1.0, "feature is null"),
        ([1.0, np.inf], 1.0, "feature is null"),
        ([1.0, 2.0, 3.0], 1.0, "differ in length"),
        ([1.0, 2.0], None, "label is null"),
    ],
)
def test_rejects_invalid_rows(spark, vector, label, message):
    df = make_dataframe(
        spark, features=[*POINTS.tolist(), vector], label=[*LABELS, label]
    )
    with pytest.raises(InvalidInputError, match=message):
        GaussianNetwork(numGauss=2).fit(df)


def test_rejects_empty_zero_variance_or_incompatible_input(spark, crosses):
    with pytest.raises(EmptyInputError):
        GaussianNetwork().fit(crosses.filter("label < 0"))
    with pytest.raises(InvalidInputError, match="every radius vanishes"):
        GaussianNetwork(numGauss=3).fit(
            make_dataframe(spark, features=np.full((8, 2), 0.1), label=LABELS)
        )
    with pytest.raises(InvalidInputError, match="must hold ML vectors"):
        GaussianNetwork(featuresCol="label").fit(crosses)
    with pytest.raises(InvalidInputError, match="coordinates"):
        make_fixed_center_estimator([[1.0, 2.0, 3.0]]).fit(crosses)


@pytest.mark.parametrize(
    "params",
    [
        {"numGauss": 0},
        {"numGauss": 2**30},
        {"maxIter": -1},
        *({"widthFactor": f} for f in (0, -1, np.nan, np.inf)),
    ],
)
def test_rejects_invalid_params(crosses, params):
    with pytest.raises(InvalidSettingsError):
        GaussianNetwork(**params).fit(crosses)


def test_copy_save_and_load_preserve_estimator_params(spark, tmp_path):
    estimator = (
        make_fixed_center_estimator(
            numGauss=7, widthFactor=2.5, seed=2**40 + 7, labelCol="z"
        )
        .setTol(0.5)
        .setMinGain(0)
    )
    estimator.copy().save(str(tmp_path / "estimator"))
    loaded = GaussianNetwork.load(str(tmp_path / "estimator"))
    assert (loaded.uid, loaded.getLabelCol(), loaded.recipe()) == (
        estimator.uid,
        "z",
        estimator.recipe(),
    )


def test_copy_save_and_load_preserve_model_exactly(spark, model, tmp_path):
    model.copy().save(str(tmp_path / "model"))
    loaded = GaussianNetworkModel.load(str(tmp_path / "model"))
    assert (loaded.uid, loaded.getLabelCol()) == (model.uid, "yükseklik")
    assert loaded.network.fields() == model.network.fields()
    stored_df = spark.read.parquet(str(tmp_path / "model" / "data"))
    assert (
        stored_df.columns == ["intercept", "centers", "sigma", "coefficients"]
        and stored_df.count() == 1
    )


def test_overwrite_must_be_explicit_and_preserves_unrelated_files(model, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        model.save(str(tmp_path))
    model.write().overwrite().save(str(tmp_path))
    model.withNetwork(Network([[1.0]], [2.0], [3.0])).write().overwrite().save(
        str(tmp_path)
    )
    assert GaussianNetworkModel.load(str(tmp_path)).getCoefficients() == [3.0]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_load_rejects_wrong_class_and_missing_path(spark, tmp_path):
    GaussianNetwork().save(str(tmp_path / "estimator"))
    with pytest.raises(InvalidModel, match="has class"):
        GaussianNetworkModel.load(str(tmp_path / "estimator"))
    with pytest.raises(InvalidModel, match="nothing is saved"):
        GaussianNetworkModel.load(str(tmp_path / "absent"))


def test_pipeline_with_vector_assembler_round_trips(spark, tmp_path):
    df = make_dataframe(spark, 1, x=POINTS[:, 0], y=POINTS[:, 1], z=LABELS)
    stages = [
        VectorAssembler(inputCols=["x", "y"], outputCol="features"),
        GaussianNetwork(numGauss=2, labelCol="z"),
    ]
    Pipeline(stages=stages).fit(df).save(str(tmp_path / "chain"))
    scored_df = PipelineModel.load(str(tmp_path / "chain")).transform(df)
    assert RegressionEvaluator(labelCol="z").evaluate(scored_df) == close(
        EXPECTED_ERRORS[1]
    )


def test_cross_validator_can_tune_the_estimator(spark):
    points = np.random.default_rng(6).random((400, 2))
    estimator = make_fixed_center_estimator(points[:12])
    grid = ParamGridBuilder().addGrid(estimator.widthFactor, [0.3, 3.0]).build()
    cv = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(),
        numFolds=2,
    )
    assert (
        cv.fit(
            make_dataframe(spark, features=points, label=points.sum(axis=1))
        ).bestModel.getWidthFactor()
        == 3
    )


def test_scoring_avoids_shuffle_and_preserves_pushdown(
    spark, sample_tables, model, capsys
):
    points_df = spark.read.parquet(f"{sample_tables.path}/survey_points.parquet")
    scored_df = model.transform(
        FeatureAssembler(inputCols=["x", "y"]).transform(points_df)
    )
    plan = get_query_plan(
        scored_df.filter("survey_id = 5").select("prediction"), capsys
    )
    assert "Exchange" not in plan and "EqualTo(survey_id,5)" in plan
    assert "ReadSchema: struct<survey_id:bigint,x:double,y:double>" in plan


def test_max_error_enables_approximation_within_tolerance(spark):
    points = np.random.default_rng(21).random((2000, 2))
    network = Network(points[:900], np.full(900, 0.05), np.ones(900))
    scored = (
        GaussianNetworkModel(network)
        .setMaxError(0.01)
        .transform(make_dataframe(spark, 1, features=points))
        .toArrow()
    )
    assert (
        1e-9
        < np.abs(
            column(scored, "prediction") - network.predict(column(scored, "features"))
        ).max()
        <= 0.01
    )


def test_fitted_surface_predicts_held_out_heights(spark, sample_tables):
    (points, z), (holdout_points, holdout_z) = (
        sample_tables.heights(),
        sample_tables.heights("resample_points"),
    )
    fitted = GaussianNetwork(numGauss=200, widthFactor=3, seed=1995).fit(
        make_dataframe(spark, features=points, label=z)
    )
    assert (
        brute_force.rmse(holdout_z - fitted.network.predict(holdout_points))
        < z.std() / 2
    )


def test_standardizer_leaves_constant_features_unscaled(spark, tmp_path):
    train_df = make_dataframe(spark, 1, features=[[-1e-7, 0.1], [-3e-7, 0.1]])
    scaler = FeatureStandardizer().fit(train_df)
    scaler.save(str(tmp_path / "scaler"))
    test_df = make_dataframe(spark, 1, features=[[0.0, 2.1], [1.0], None])
    scaled = (
        type(scaler)
        .load(str(tmp_path / "scaler"))
        .transform(test_df)
        .toArrow()["scaled_features"]
    )
    assert scaled.to_pylist() == [close([2, 2]), None, None]
    with pytest.raises(InvalidInputError):
        FeatureStandardizer().fit(test_df)


def test_assembler_preserves_column_order_and_rejects_strings(spark):
    df = make_dataframe(spark, 1, a=[1], b=[0.0], c=["2"])
    assert FeatureAssembler(inputCols=["b", "a"]).transform(df).first().features == [
        0.0,
        1.0,
    ]
    with pytest.raises(InvalidSettingsError):
        FeatureAssembler(inputCols=["a", "c"]).transform(df)
