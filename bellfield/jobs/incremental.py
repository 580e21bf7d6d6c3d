"""Incrementally refit a network's weights as batches arrive, reading each batch only once."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from bellfield.errors import InvalidSettingsError
from bellfield.functions.columns import has_usable_vector, is_finite
from bellfield.ml.model import GaussianNetworkModel, save_model
from bellfield.operators.least_squares import (
    ReducedProblem,
    activation_designs,
    factorize,
)
from bellfield.operators.samples import Samples
from bellfield.sources.storage import Journal


@dataclass(eq=False)
class WeightsVersion:
    """Weights fitted to the ``n_rows`` rows of all batches up to and including batch ``number``."""

    number: int
    n_rows: int
    weights: np.ndarray


class IncrementalRefit:
    """Incremental least squares fit over all batches so far, with the model's units held fixed.

    The state under ``path`` stores the reduced least squares problem, whose size depends only on the unit count.
    Batches must have increasing ids and contain the model's features and label columns. Each saves a model version.
    Invalid rows are skipped, since a single bad record would otherwise block all later batches.
    """

    def __init__(
        self, spark: SparkSession, model: GaussianNetworkModel, path: str
    ) -> None:
        self._spark = spark
        self._model = model
        self._path = path
        self._journal = Journal(spark, f"{path}/state")
        self._units = {
            "centers": model.network.centers.tolist(),
            "sigma": model.getSigma(),
        }

    def model_path(self, batch_id: int) -> str:
        """Return the path of the model version saved for the given batch."""
        return f"{self._path}/models/{batch_id}"

    def apply(self, batch_id: int, batch_df: DataFrame) -> bool:
        """Merge a batch into the state. If it was already applied, return False without reading it."""
        last_batch_id, state = self._journal.latest()
        if state and state["units"] != self._units:
            raise InvalidSettingsError(
                f"{self._path} holds the state of a network with other units"
            )
        if batch_id <= last_batch_id:
            if batch_id not in self._journal.numbers():
                raise InvalidSettingsError(
                    f"delivery {batch_id} comes after delivery {last_batch_id}; they must ascend"
                )
            return False

        network = self._model.network
        features_col = self._model.getFeaturesCol()
        label_col = self._model.getLabelCol()
        valid_df = batch_df.filter(
            has_usable_vector(batch_df, features_col, network.dimension)
            & is_finite(label_col)
        )
        samples = Samples(
            valid_df, features_col, label_col, dimension=network.dimension
        )
        [problem] = factorize(samples, activation_designs([network]), allow_empty=True)
        if state:
            problem = ReducedProblem.from_json(state).merged(problem)
        new_model = self._model.withNetwork(network.with_weights(problem.weights()))
        # A failure between these two steps is safe: the next run just saves the same version again.
        save_model(self._spark, new_model, self.model_path(batch_id))
        self._journal.record(
            batch_id,
            problem.to_json()
            | {"units": self._units, "weights": new_model.getCoefficients()},
        )
        return True

    def versions(self, last: int | None = None) -> list[WeightsVersion]:
        """Return the weights version for each applied batch, optionally limited to the ``last`` most recent."""
        states = {
            batch_id: self._journal.read(batch_id)
            for batch_id in self._journal.numbers(last)
        }
        return [
            WeightsVersion(batch_id, state["n_rows"], np.array(state["weights"]))
            for batch_id, state in states.items()
        ]
