"""Leverage-based uncertainty estimates for a refitted network.

Leverage is a quadratic form of a row's activations with a matrix whose size depends only on the network. Standard
errors and exact leave-one-out residuals therefore need one map-only pass after the fit, and no refits.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bellfield.errors import InvalidInputError
from bellfield.functions.columns import feature_vectors, quoted, unpack_struct
from bellfield.functions.kernels import squared_norms
from bellfield.functions.scoring import (
    with_row_slicing,
    apply_point_function,
    to_struct_array,
)
from bellfield.network import Network
from bellfield.operators.least_squares import (
    RANK_TOLERANCE,
    activation_designs,
    reduce_problems,
)
from bellfield.operators.samples import Samples

# A row with leverage this close to 1 fully determines some weight, so its leave-one-out residual is undefined.
LEVERAGE_MARGIN = 1e-9


@dataclass(eq=False)
class LeverageFit:
    """A least squares refit, its residual standard error, and the pseudo-inverse of its reduced design matrix."""

    network: Network
    noise: float
    inverse: np.ndarray

    @classmethod
    def of(cls, samples: Samples, network: Network) -> Self:
        """Refit the weights of ``network`` on the samples."""
        [problem] = reduce_problems(samples, activation_designs([network]))
        residual_dof = problem.n_rows - np.linalg.matrix_rank(
            problem.design, rtol=RANK_TOLERANCE
        )
        if residual_dof < 1:
            raise InvalidInputError("estimating the noise needs more rows than units")
        weights = problem.weights()
        noise_std = np.linalg.norm(problem.residual(weights)) / np.sqrt(residual_dof)
        return cls(
            network.with_weights(weights),
            float(noise_std),
            np.linalg.pinv(problem.design, RANK_TOLERANCE),
        )

    def _scored(self, df: DataFrame, features: str) -> DataFrame:
        network, inverse = self.network, self.inverse

        def score_points(points: np.ndarray) -> pa.Array:
            activations = network.activations(points)
            prediction = np.einsum("ij,j->i", activations, network.weights)
            return to_struct_array(
                prediction=prediction, leverage=squared_norms(activations @ inverse)
            )

        fields = "prediction double, leverage double"
        vectors = feature_vectors(df, features)
        scores = apply_point_function(
            vectors,
            network.dimension,
            fields,
            with_row_slicing(network.n_units, score_points),
        )
        return df.select("*", unpack_struct(scores))

    def with_standard_errors(
        self, df: DataFrame, features: str = "features"
    ) -> DataFrame:
        """Add ``prediction`` and its ``standard_error``, assuming independent label noise.

        The estimate is not meaningful far from all units, where the prediction and its error both decay to zero.
        """
        scored_df = self._scored(df, features)
        return scored_df.selectExpr(
            "* EXCEPT (leverage)", f"{self.noise!r}d * sqrt(leverage) AS standard_error"
        )

    def with_left_out_residuals(
        self, df: DataFrame, label: str, features: str = "features"
    ) -> DataFrame:
        """Add ``leverage``, ``residual`` and the leave-one-out residual to the training rows."""
        loo_sql = f"if(leverage < 1 - {LEVERAGE_MARGIN}d, residual / (1 - leverage), NULL) AS left_out_residual"
        scored_df = self._scored(df, features)
        return scored_df.selectExpr(
            "*", f"{quoted(label)} - prediction AS residual"
        ).selectExpr("*", loo_sql)
