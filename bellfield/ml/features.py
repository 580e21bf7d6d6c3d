"""Pipeline stages that prepare feature vectors with native expressions."""

from collections.abc import Sequence
from typing import Any, Self

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bellfield.errors import InvalidInputError, EmptyInputError
from bellfield.functions.columns import feature_vectors, quoted
from bellfield.ml.persistence import Persistent
from bellfield.operators.features import feature_statistics, with_features


class FeatureAssembler(Transformer, HasInputCols, HasOutputCol, Persistent):
    """Assembles numeric ``inputCols``, in order, into an ``array<double>``.

    Unlike VectorAssembler it never fails on a null, so an invalid row gets a null prediction instead of failing
    the job, and it runs within whole-stage codegen.
    """

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**params)

    def setInputCols(self, value: Sequence[str]) -> Self:
        return self._set(inputCols=list(value))

    def setOutputCol(self, value: str) -> Self:
        return self._set(outputCol=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_features(dataset, self.getInputCols(), self.getOutputCol())


class _ScalingParams(HasInputCol, HasOutputCol, Persistent):
    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(inputCol="features", outputCol="scaled_features")
        self._set(**params)


class FeatureStandardizerModel(_ScalingParams, Model):
    """Subtracts ``mean`` from each vector and divides by ``scale``. Vectors of the wrong length become null."""

    mean = Param(
        Params._dummy(), "mean", "mean of each feature", TypeConverters.toListFloat
    )
    scale = Param(
        Params._dummy(), "scale", "divisor of each feature", TypeConverters.toListFloat
    )

    def getMean(self) -> list[float]:
        return self.getOrDefault(self.mean)

    def getScale(self) -> list[float]:
        return self.getOrDefault(self.scale)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getOutputCol()
        elements = [
            f"({quoted(output_col)}[{i}] - ({mean!r}d)) / {scale!r}d"
            for i, (mean, scale) in enumerate(zip(self.getMean(), self.getScale()))
        ]
        scaled = expr(
            f"if(size({quoted(output_col)}) = {len(elements)}, array({', '.join(elements)}), NULL)"
        )
        return dataset.withColumn(
            output_col, feature_vectors(dataset, self.getInputCol())
        ).withColumn(output_col, scaled)


class FeatureStandardizer(_ScalingParams, Estimator):
    """Learns the mean and population standard deviation of each feature of dense vectors.

    A constant feature is divided by 1. StandardScaler would set it to 0, which erases a supplied centre's
    offset along that feature.
    """

    def _fit(self, dataset: DataFrame) -> FeatureStandardizerModel:
        statistics = sorted(feature_statistics(dataset, self.getInputCol()).collect())
        if not statistics:
            raise EmptyInputError
        if any(feature.n_finite != statistics[0].n_values for feature in statistics):
            raise InvalidInputError("feature vectors must be finite and of one length")
        model = FeatureStandardizerModel(
            mean=[feature.mean_value for feature in statistics],
            scale=[feature.std_value or 1.0 for feature in statistics],
        )
        return self._copyValues(model)
