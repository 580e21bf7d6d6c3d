"""Tests for model persistence, bulk export and fitting, and the stages' standard Spark ML interfaces."""

import numpy as np
import pytest
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.ml.regression import RegressionModel, Regressor

from bellfield import FeatureAssembler, GaussianNetwork, GaussianNetworkModel, Network
from bellfield.errors import InvalidInputError, InvalidModel
from bellfield.jobs import model_export, requested_fits
from bellfield.sources.tables import NETWORK_FIELDS, SCHEMAS, table_from_rows
from tests.support import make_dataframe

NETWORK = Network(
    [[0.0, -0.0, 0.0, 0.1], [0.0, 0.0, 1 / 3, 2.0]], [1.0, 2.0], [3.0, 4.0], 0.5
)


def test_stages_implement_spark_ml_regression_interfaces(spark):
    df = make_dataframe(spark, a=[0.0, 1.0, 3.0], label=[1, 2, 3], text=["1", "2", "3"])
    assembled_df = (
        FeatureAssembler().setInputCols(["a"]).setOutputCol("vector").transform(df)
    )
    estimator = GaussianNetwork().setFeaturesCol("vector")
    assert isinstance(estimator, Regressor) and isinstance(
        estimator.fit(assembled_df), RegressionModel
    )
    with pytest.raises(InvalidInputError, match="must be numeric"):
        estimator.setLabelCol("text").fit(assembled_df)


def test_centers_saved_as_vectors_round_trip_exactly(spark, tmp_path):
    GaussianNetworkModel(NETWORK).write().option("centers", "vectors").save(
        str(tmp_path / "model")
    )
    stored = spark.read.parquet(str(tmp_path / "model" / "data")).first()
    assert list(map(type, stored.centers)) == [SparseVector, DenseVector]
    loaded = GaussianNetworkModel.load(str(tmp_path / "model"))
    assert repr(loaded.network.fields()) == repr(NETWORK.fields())
    assert (loaded.numFeatures, loaded.predict(stored.centers[0])) == (
        4,
        NETWORK.predict(NETWORK.centers)[0],
    )


def test_load_rejects_partially_overwritten_model(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "model")
    save_data = GaussianNetworkModel._save_data
    new_model = GaussianNetworkModel(
        NETWORK.with_weights([7.0, 8.0]), featuresCol="new"
    )

    def save_then_interrupt(*args):
        save_data(*args)
        raise InterruptedError

    GaussianNetworkModel(NETWORK, featuresCol="old").save(path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(GaussianNetworkModel, "_save_data", save_then_interrupt)
        new_model.write().overwrite().save(path)
    with pytest.raises(InvalidModel, match="interrupted"):
        GaussianNetworkModel.load(path)
    new_model.write().overwrite().save(path)
    assert GaussianNetworkModel.load(path).getFeaturesCol() == "new"


def test_multi_batch_export_round_trips_and_validates_model_class(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(model_export, "MODELS_PER_WAVE", 2)
    names = ["plain", "a b+c/%41", "_ü=*", ""]
    folder = str(tmp_path / "export")
    rows = [
        (name, '{"class": "GaussianNetworkModel"}', *NETWORK.fields()) for name in names
    ]
    catalog_df = table_from_rows(
        spark, f"model_name string, metadata string, {NETWORK_FIELDS}", rows
    )
    assert model_export.read_exported_models(spark, folder).count() == 0
    assert model_export.export_models(catalog_df, folder) == len(names)
    loaded_df = model_export.read_exported_models(spark, folder).drop("metadata")
    assert sorted(loaded_df.collect()) == sorted(catalog_df.drop("metadata").collect())
    with pytest.raises(FileExistsError):
        model_export.export_models(catalog_df, folder)
    GaussianNetwork().save(f"{folder}/model-unfitted")
    with pytest.raises(Exception, match="unfitted cannot be loaded: wrong_class"):
        model_export.read_exported_models(spark, folder).collect()


def test_failed_or_invalid_fits_do_not_affect_other_fits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(requested_fits, "SETTINGS_PER_WAVE", 3)
    unit_counts = {"a": 4, "b": 5000, "c": 10_000_000, "d": 0, "e": None}
    settings_df = table_from_rows(
        spark,
        SCHEMAS["fit_settings"],
        [(*pair, None, None) for pair in unit_counts.items()],
    )
    points = np.random.default_rng(23).random((200, 2))
    df = make_dataframe(spark, features=points, label=points[:, 0])
    results = sorted(
        requested_fits.fit_requested_models(
            settings_df, df, GaussianNetwork(maxIter=2), str(tmp_path)
        ).collect()
    )
    assert [row.status for row in results] == [
        "fitted",
        "failed",
        "failed",
        "invalid",
        "fitted",
    ]
    assert [len(row.centers or []) for row in results] == [4, 0, 0, 0, 1]
    assert "every radius vanishes" in results[1].reason
