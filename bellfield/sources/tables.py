"""Parquet input tables for the built-in queries, and helpers that build small DataFrames from fitted parameters."""

from collections.abc import Iterable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bellfield.errors import InvalidInputError
from bellfield.network import Network

NETWORK_FIELDS = "intercept double, centers array<array<double>>, sigma array<double>, coefficients array<double>"
_LINES_SCHEMA = "file_name string, line_no bigint, raw_line string"

# Explicit schemas for the columns in use avoid a schema inference job on every read.
SCHEMAS = {
    "survey_points": "point_id bigint, survey_id bigint, x double, y double, z double,"
    " measured_at timestamp_ntz, received_at timestamp_ntz",
    "resample_points": "target_id bigint, survey_id bigint, x double, y double, z double,"
    " requested_at timestamp_ntz",
    "training_lines": _LINES_SCHEMA,
    "resample_lines": _LINES_SCHEMA,
    "feature_rows": "row_id bigint, features array<double>, label double",
    "sparse_rows": "row_id bigint, features struct<dim: int, indices: array<int>, entries: array<double>>,"
    " label double",
    "grid_requests": "grid_id bigint, x0 double, y0 double, spacing double, nx int, ny int",
    "survey_models": f"model_id bigint, survey_id bigint, saved_at timestamp_ntz, {NETWORK_FIELDS}",
    "saved_models": f"model_name string, metadata string, {NETWORK_FIELDS}",
    "center_sets": "set_name string, centers array<array<double>>",
    "fit_settings": "setting_name string, num_gauss int, width_factor double, random_state bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "lineitem": "l_orderkey bigint, l_quantity double, l_discount double, l_extendedprice double",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small settings or model table to the driver, raising if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise InvalidInputError(
            f"more than {limit} {description}; handle them in several runs"
        )
    return rows


def table_from_columns(spark: SparkSession, schema: str, **columns: Any) -> DataFrame:
    """Create a small DataFrame from lists or arrays keyed by column name. Scalars are repeated on every row."""
    struct_type = StructType.fromDDL(schema)
    list_columns = {
        name: list(values)
        for name, values in columns.items()
        if isinstance(values, (np.ndarray, list, tuple, range))
    }
    n_rows = max(map(len, list_columns.values()), default=1)
    scalar_columns = {
        name: [value] * n_rows
        for name, value in columns.items()
        if name not in list_columns
    }
    return spark.createDataFrame(
        pa.table(list_columns | scalar_columns, schema=to_arrow_schema(struct_type)),
        struct_type,
    )


def table_from_rows(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame from tuples in the schema's column order."""
    rows = list(rows)
    names = StructType.fromDDL(schema).names
    return table_from_columns(
        spark,
        schema,
        **{name: [row[i] for row in rows] for i, name in enumerate(names)},
    )


def write_in_batches(
    spark: SparkSession, batches: Iterable[DataFrame], schema: str, path: str
) -> DataFrame:
    """Append each batch to a new Parquet table before computing the next, then return the full table."""
    written = False
    for batch_df in batches:
        batch_df.write.parquet(path, mode="append")
        written = True
    return (
        spark.read.schema(schema).parquet(path)
        if written
        else table_from_rows(spark, schema, [])
    )


def unit_table(
    spark: SparkSession, network: Network, **extra_columns: float | np.ndarray
) -> DataFrame:
    """Return one row per unit, in order: ``unit_id``, ``center``, ``sigma``, ``weight``, ``intercept`` and extras."""
    columns = {
        "sigma": network.sigma,
        "weight": network.weights,
        "intercept": network.intercept,
    } | extra_columns
    schema = "unit_id int, center array<double>, " + ", ".join(
        f"{name} double" for name in columns
    )
    return table_from_columns(
        spark, schema, unit_id=range(network.n_units), center=network.centers, **columns
    )
