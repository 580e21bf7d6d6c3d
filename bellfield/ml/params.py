"""Parameters shared by the estimator and its fitted model."""

from typing import Self

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
    HasTol,
)

from bellfield.operators.kmeans import MAX_ITER, TOL
from bellfield.operators.large_solver import WEIGHT_TOL


class NetworkParams(
    HasLabelCol, HasFeaturesCol, HasPredictionCol, HasSeed, HasMaxIter, HasTol
):
    """Column names and training parameters; ``seed``, ``maxIter`` and ``tol`` control the k-means step."""

    numGauss = Param(
        Params._dummy(),
        "numGauss",
        "number of centres to look for (>= 1)",
        TypeConverters.toInt,
    )
    widthFactor = Param(
        Params._dummy(),
        "widthFactor",
        "a unit's sigma as a multiple of its members' root mean square distance (> 0)",
        TypeConverters.toFloat,
    )
    minGain = Param(
        Params._dummy(),
        "minGain",
        "stop moving centres once that would lower the total squared distance by less than this share",
        TypeConverters.toFloat,
    )
    initialCenters = Param(
        Params._dummy(),
        "initialCenters",
        "centres to start from, in place of numGauss and seed; with maxIter 0 they do not move",
        TypeConverters.toListListFloat,
    )
    weightTol = Param(
        Params._dummy(),
        "weightTol",
        "how far, relative to the labels, an iteratively solved network may predict from the least squares fit",
        TypeConverters.toFloat,
    )
    maxError = Param(
        Params._dummy(),
        "maxError",
        "absolute error allowed in a prediction; above 0, remote units are skipped, which large networks need",
        TypeConverters.toFloat,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            numGauss=1, widthFactor=1.0, seed=0, maxIter=MAX_ITER, tol=TOL, minGain=0.0
        )
        self._setDefault(weightTol=WEIGHT_TOL, maxError=0.0)

    def getNumGauss(self) -> int:
        return self.getOrDefault(self.numGauss)

    def getWidthFactor(self) -> float:
        return self.getOrDefault(self.widthFactor)

    def getMinGain(self) -> float:
        return self.getOrDefault(self.minGain)

    def getInitialCenters(self) -> list[list[float]] | None:
        return (
            self.getOrDefault(self.initialCenters)
            if self.isDefined(self.initialCenters)
            else None
        )

    def getWeightTol(self) -> float:
        return self.getOrDefault(self.weightTol)

    def getMaxError(self) -> float:
        return self.getOrDefault(self.maxError)

    def setMaxError(self, value: float) -> Self:
        return self._set(maxError=value)

    def setLabelCol(self, value: str) -> Self:
        return self._set(labelCol=value)
