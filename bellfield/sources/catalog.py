"""Load networks and centre sets by name from small catalog tables."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from bellfield.errors import InvalidModel
from bellfield.ml.model import GaussianNetworkModel
from bellfield.network import validate_centers


def _collect_rows_by_name(
    table: DataFrame, column: str, names: Sequence[str]
) -> list[Row]:
    rows = table.filter(col(column).isin(*names)).take(len(set(names)) + 1)
    for name in names:
        n_matches = sum(row[column] == name for row in rows)
        if n_matches != 1:
            raise InvalidModel(
                f"expected one row with {column} {name!r}, found {n_matches}"
            )
    rows_by_name = {row[column]: row for row in rows}
    return [rows_by_name[name] for name in names]


def load_named_models(
    table: DataFrame, names: Sequence[str]
) -> list[GaussianNetworkModel]:
    """Load models by ``model_name``, validating their class and numeric parameters."""
    rows = _collect_rows_by_name(table, "model_name", names)
    return [
        GaussianNetworkModel.fromRow(row, f"model {row.model_name!r}") for row in rows
    ]


def load_named_centers(table: DataFrame, names: Sequence[str]) -> list[np.ndarray]:
    """Load and validate centre sets by ``set_name``."""
    return [
        validate_centers(row.centers)
        for row in _collect_rows_by_name(table, "set_name", names)
    ]
