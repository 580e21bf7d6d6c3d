"""Test helpers for reading tables without Spark and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force


class Tables:
    """A directory of Parquet tables exposed as DuckDB views."""

    def __init__(self, directory):
        self.path = str(directory)
        self._database = duckdb.connect()
        for table_path in Path(directory).glob("*.parquet"):
            self._database.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
            )

    def query(self, sql):
        return pa.table(self._database.sql(sql))

    def positions(self, table="survey_points"):
        return stack_columns(
            self.query(f"FROM {table} WHERE isfinite(x) AND isfinite(y)"), "x", "y"
        )

    def measured(self, table="survey_points"):
        return self.query(
            f"FROM {table} WHERE isfinite(x) AND isfinite(y) AND isfinite(z)"
        )

    def heights(self, table="survey_points"):
        rows = self.measured(table)
        return stack_columns(rows, "x", "y"), column(rows, "z")

    def vectors(
        self, table="feature_rows", features_col="features", dimension=8, labeled=True
    ):
        rows = self.query(f"FROM {table} WHERE len({features_col}) = {dimension}")
        points = column(rows, features_col)
        labels = column(rows, "label")
        valid_mask = np.isfinite(points).all(axis=1) & (
            np.isfinite(labels) | (not labeled)
        )
        return points[valid_mask], labels[valid_mask], rows.filter(valid_mask)

    def centers(self, name):
        return column(
            self.query(f"FROM center_sets WHERE set_name = '{name}'"), "centers"
        )[0]

    def model(self, name):
        row = self.query(f"FROM saved_models WHERE model_name = '{name}'")
        fields = ("centers", "sigma", "coefficients", "intercept")
        return brute_force.Model(*(column(row, field)[0] for field in fields))


def column(table, name):
    """Convert a column of numbers or equal-length numeric lists to a float array. Nulls become NaN."""
    return np.array(table[name].to_pylist(), dtype=float)


def stack_columns(table, *names):
    return np.column_stack([column(table, name) for name in names])


def close(expected, rel=1e-7, abs=1e-9):
    return pytest.approx(expected, rel=rel, abs=abs, nan_ok=True)


def _sort_key(value):
    if value is None or value != value:
        return (0, value is None)
    if isinstance(value, list):
        return (1, [_sort_key(element) for element in value])
    return (1, float(f"{value:.9g}") if isinstance(value, float) else value)


def _values_equal(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    left, right = (
        sorted((list(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    assert [pair for pair in zip(left, right) if not _values_equal(*pair)][:3] == []


def make_dataframe(spark, n_partitions=3, **columns):
    """Create a DataFrame from NumPy arrays or lists. A 2D array becomes an array column."""
    data = {
        name: values.tolist() if isinstance(values, np.ndarray) else values
        for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(data)).repartition(n_partitions)


def get_latest_output_folder(spark, prefix):
    """Return the most recently modified query output directory with the given prefix."""
    output_dirs = Path(spark.conf.get("spark.checkpoint.dir")).glob(
        f"bellfield/{prefix}-{'?' * 32}"
    )
    return max(output_dirs, key=lambda path: path.stat().st_mtime_ns)


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def snapshot_folder(directory):
    """Return the contents of every file under a directory, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }
