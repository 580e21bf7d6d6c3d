"""Spark ML estimator for hybrid training of Gaussian RBF networks."""

from collections.abc import Iterator, Sequence
from typing import Any, Self

from numpy.typing import ArrayLike
from pyspark.ml.param import Param
from pyspark.ml.regression import Regressor
from pyspark.sql import DataFrame

from bellfield.ml.model import GaussianNetworkModel
from bellfield.ml.params import NetworkParams
from bellfield.ml.persistence import Persistent
from bellfield.operators.kmeans import CenterSearch
from bellfield.operators.samples import Samples
from bellfield.operators.training import Fit, FitConfig, train


class GaussianNetwork(Regressor, NetworkParams, Persistent):
    """Regression with Gaussian units: k-means centres, widths from cluster radii, least squares weights.

    Features may be ML vectors, numeric arrays or ``(dim, indices, entries)`` structs, and are not scaled.
    The label must be numeric. Empty clusters are dropped, and no intercept is fitted. Parameters can be passed as
    keywords::

        model = GaussianNetwork(numGauss=200, widthFactor=3, seed=1995, labelCol="z").fit(points)
    """

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self.setParams(**params)

    def setParams(self, **params: Any) -> Self:
        return self._set(**params)

    def setNumGauss(self, value: int) -> Self:
        return self._set(numGauss=value)

    def setWidthFactor(self, value: float) -> Self:
        return self._set(widthFactor=value)

    def setSeed(self, value: int) -> Self:
        return self._set(seed=value)

    def setMaxIter(self, value: int) -> Self:
        return self._set(maxIter=value)

    def setTol(self, value: float) -> Self:
        return self._set(tol=value)

    def setMinGain(self, value: float) -> Self:
        return self._set(minGain=value)

    def setWeightTol(self, value: float) -> Self:
        return self._set(weightTol=value)

    def setInitialCenters(self, value: ArrayLike) -> Self:
        return self._set(initialCenters=value)

    def recipe(self) -> FitConfig:
        """Build the training config. Raises ``InvalidSettingsError`` if a parameter is out of range."""
        search = CenterSearch(
            n_centers=self.getNumGauss(),
            seed=self.getSeed(),
            max_iter=self.getMaxIter(),
            tol=self.getTol(),
            min_gain=self.getMinGain(),
            start=self.getInitialCenters(),
        )
        return FitConfig(search, self.getWidthFactor(), self.getWeightTol())

    def validated(self) -> Self:
        """Validate the parameters and return this estimator, so a job can fail fast before writing any output."""
        self.recipe()
        return self

    def modelOf(self, fit: Fit) -> GaussianNetworkModel:
        """Create a model from a training result and copy this estimator's parameters to it."""
        return self._copyValues(GaussianNetworkModel(fit.network, fit))

    def _fit(self, dataset: DataFrame) -> GaussianNetworkModel:
        return fit_estimators([self], dataset)[0]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict[Param, Any]]
    ) -> Iterator[tuple[int, GaussianNetworkModel]]:
        """Fit a parameter grid in shared passes over the data; CrossValidator and TrainValidationSplit call this."""
        return enumerate(
            fit_estimators([self.copy(params) for params in paramMaps], dataset)
        )


def fit_estimators(
    estimators: Sequence[GaussianNetwork], dataset: DataFrame
) -> list[GaussianNetworkModel]:
    """Fit one model per estimator. Estimators that read the same columns share all passes over the data."""
    configs = [estimator.recipe() for estimator in estimators]
    indices_by_columns: dict[tuple[str, str], list[int]] = {}
    for index, estimator in enumerate(estimators):
        indices_by_columns.setdefault(
            (estimator.getFeaturesCol(), estimator.getLabelCol()), []
        ).append(index)

    fits = {}
    for (features_col, label_col), indices in indices_by_columns.items():
        samples = Samples(dataset, features_col, label_col)
        fits.update(zip(indices, train(samples, [configs[index] for index in indices])))
    return [
        estimator.modelOf(fits[index]) for index, estimator in enumerate(estimators)
    ]
