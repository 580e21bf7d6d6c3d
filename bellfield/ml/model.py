"""Spark ML model for a fitted Gaussian RBF network."""

from typing import Any, Self

import numpy as np
from numpy.typing import ArrayLike
from pyspark.ml.linalg import Vector, Vectors, VectorUDT
from pyspark.ml.regression import RegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, StructType

from bellfield.errors import InvalidInputError, InvalidModel, InvalidSettingsError
from bellfield.functions.columns import feature_vectors
from bellfield.functions.scoring import prediction
from bellfield.ml.params import NetworkParams
from bellfield.ml.persistence import Persistent
from bellfield.network import Network
from bellfield.operators.training import Fit
from bellfield.sources.tables import NETWORK_FIELDS, table_from_rows, unit_table

_VECTOR_MODEL_SCHEMA = (
    StructType()
    .add("intercept", DoubleType())
    .add("centers", ArrayType(VectorUDT()))
    .add("sigma", ArrayType(DoubleType()))
    .add("coefficients", ArrayType(DoubleType()))
)


def _row_to_network(row: Row) -> Network:
    centers = [
        center.toArray() if isinstance(center, Vector) else center
        for center in row.centers or []
    ]
    return Network(centers, row.sigma, row.coefficients, row.intercept)


def _as_vector(center: np.ndarray) -> Vector:
    """Convert to an ML vector, sparse if over half the values are zero. Stores -0.0 explicitly to preserve its sign."""
    if 2 * np.count_nonzero(center) >= len(center):
        return Vectors.dense(center)
    indices = np.flatnonzero((center != 0) | np.signbit(center))
    return Vectors.sparse(len(center), indices, center[indices])


class GaussianNetworkModel(RegressionModel, NetworkParams, Persistent):
    """Appends a prediction column to a batch or streaming DataFrame, without a shuffle.

    The prediction is null if the feature vector is null, has the wrong dimension or is not finite. ``summary``
    describes the training run, and is None for a model that was loaded or constructed directly.

    Centres are saved as arrays, or as ML vectors with ``write().option("centers", "vectors")``. Either can be loaded.
    """

    def __init__(
        self, network: Network, summary: Fit | None = None, **params: Any
    ) -> None:
        super().__init__()
        self.network = network
        self.summary = summary
        self._has_uid = True
        self._set(**params)

    @classmethod
    def fromRow(cls, row: Row, source: str = "the row") -> Self:
        """Build a model from a row with ``metadata``, ``intercept``, ``centers``, ``sigma`` and ``coefficients``."""
        metadata = cls._checked_metadata(row.metadata, source)
        return cls(_row_to_network(row))._restore(metadata)

    def withNetwork(self, network: Network) -> Self:
        """Return a new model for ``network`` with a fresh uid and this model's column names."""
        column_params = (self.featuresCol, self.labelCol, self.predictionCol)
        return type(self)(
            network, **{param.name: self.getOrDefault(param) for param in column_params}
        )

    @property
    def numFeatures(self) -> int:
        return self.network.dimension

    @property
    def storedUid(self) -> str | None:
        """The uid under which the model is saved, or None if it was restored from metadata without one."""
        return self.uid if self._has_uid else None

    def getCenters(self) -> list[Vector]:
        return [Vectors.dense(center.copy()) for center in self.network.centers]

    def getSigma(self) -> list[float]:
        return self.network.sigma.tolist()

    def getCoefficients(self) -> list[float]:
        return self.network.weights.tolist()

    def getIntercept(self) -> float:
        return self.network.intercept

    def unitTable(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per unit, in model order."""
        return unit_table(spark, self.network)

    def predict(self, value: Vector | ArrayLike) -> float:
        """Predict the label for a single feature vector."""
        point = np.asarray(
            value.toArray() if isinstance(value, Vector) else value, dtype=np.float64
        )
        if point.shape != (self.numFeatures,) or not np.isfinite(point).all():
            raise InvalidInputError(
                f"expected {self.numFeatures} finite features, got {value}"
            )
        return float(self.network.predict(point[None, :])[0])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.getPredictionCol() in dataset.columns:
            raise InvalidSettingsError(
                f"column {self.getPredictionCol()} already exists; set another predictionCol"
            )
        features = feature_vectors(dataset, self.getFeaturesCol())
        return dataset.withColumn(
            self.getPredictionCol(),
            prediction(features, self.network, self.getMaxError()),
        )

    def _metadata(self) -> dict[str, Any]:
        return super()._metadata() | {"uid": self.storedUid}

    def _restore(self, metadata: dict[str, Any]) -> Self:
        self._has_uid = metadata.get("uid") is not None
        return super()._restore(metadata)

    def _save_data(
        self, spark: SparkSession, path: str, options: dict[str, str]
    ) -> None:
        intercept, _, sigma, weights = fields = self.network.fields()
        if options.get("centers") == "vectors":
            vector_row = (
                intercept,
                list(map(_as_vector, self.network.centers)),
                sigma,
                weights,
            )
            model_df = spark.createDataFrame(
                spark.sparkContext.parallelize([vector_row], 1), _VECTOR_MODEL_SCHEMA
            )
        else:
            model_df = table_from_rows(spark, NETWORK_FIELDS, [fields])
        model_df.write.parquet(path, mode="overwrite")

    @classmethod
    def _load_data(cls, spark: SparkSession, path: str) -> Self:
        model_df = spark.read.parquet(path)
        if missing := set(_VECTOR_MODEL_SCHEMA.names) - set(model_df.columns):
            raise InvalidModel(f"{path} lacks the columns {sorted(missing)}")
        rows = model_df.take(2)
        if len(rows) != 1:
            raise InvalidModel(f"{path} must hold exactly one row")
        return cls(_row_to_network(rows[0]))


def load_model(spark: SparkSession, path: str) -> GaussianNetworkModel:
    """Load a saved model using the given session, validating its class."""
    return GaussianNetworkModel.read().session(spark).load(path)


def save_model(spark: SparkSession, model: GaussianNetworkModel, path: str) -> None:
    """Save a model using the given session, overwriting any existing model at ``path``."""
    model.write().session(spark).overwrite().save(path)
