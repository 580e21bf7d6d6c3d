"""Native column expressions that run in the JVM and allow predicate pushdown where the source supports it."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    col,
    expr,
    inline,
    isnotnull,
    size,
    when,
)
from pyspark.sql.types import ArrayType, NumericType, StructType

from bellfield.errors import InvalidInputError

SPARSE_FIELDS = ["dim", "indices", "entries"]


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names, for ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def unpack_struct(struct: Column) -> Column:
    """Expand a struct into columns, evaluating it only once even if a downstream filter references them."""
    return inline(array(struct))


def finite_sql(value_expr: str) -> str:
    """Build a null-safe SQL predicate that is true for a finite number and false otherwise."""
    return f"({value_expr} IS NOT NULL AND {value_expr} > double('-inf') AND {value_expr} < double('inf'))"


def all_finite_sql(array_expr: str) -> str:
    """Build an SQL predicate that is true for a non-null array of finite numbers and false otherwise.

    Higher-order functions are avoided because they disable code generation. Null elements are still detected,
    since ``array_contains`` returns null when it finds no match in an array containing a null.
    """
    return (
        f"(array_contains({array_expr}, double('nan')) <=> false"
        f" AND NOT array_contains({array_expr}, double('inf')) AND NOT array_contains({array_expr}, double('-inf')))"
    )


def is_finite(*names: str) -> Column:
    """Check that none of the named columns is null, NaN or infinite."""
    return expr(" AND ".join(finite_sql(quoted(name)) for name in names))


def finite_or_null(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinities with null."""
    return expr(f"if({finite_sql(quoted(name))}, double({quoted(name)}), NULL)")


def is_dense_vector(name: str, dimension: int) -> Column:
    """Check that an array column contains exactly ``dimension`` finite numbers."""
    return expr(
        f"{all_finite_sql(quoted(name))} AND size({quoted(name)}) = {dimension:d}"
    )


def is_sparse_vector(name: str, dimension: int | None = None) -> Column:
    """Check that a ``(dim, indices, entries)`` struct has ascending in-range indices and finite entries."""
    dim, indices, entries = (f"{quoted(name)}.{field}" for field in SPARSE_FIELDS)
    dim_predicate = f"{dim} > 0" if dimension is None else f"{dim} = {dimension:d}"
    return expr(
        f"""coalesce(
        {dim_predicate} AND size({indices}) = size({entries}) AND {all_finite_sql(entries)}
        AND array_contains({indices}, -1) <=> false AND {indices} = sort_array(array_distinct({indices}))
        AND (size({indices}) = 0 OR array_min({indices}) >= 0 AND array_max({indices}) < {dim}), false)"""
    )


def assemble_features(names: Sequence[str]) -> Column:
    """Combine numeric columns, in order, into one ``array<double>`` column."""
    return expr("array(" + ", ".join(f"double({quoted(name)})" for name in names) + ")")


def numeric_label(df: DataFrame, name: str) -> Column:
    """Cast a numeric label column to double. Other types fail schema validation before any row is read."""
    data_type = df.select(quoted(name)).schema[0].dataType
    if not isinstance(data_type, NumericType):
        raise InvalidInputError(
            f"label column {name} must be numeric, not {data_type.simpleString()}"
        )
    return expr(f"double({quoted(name)})")


def feature_vectors(df: DataFrame, name: str) -> Column:
    """Convert a features column to one of the two formats supported by the kernels.

    ML vectors and numeric arrays become ``array<double>``. A ``(dim, indices, entries)`` struct stays
    sparse, and becomes null if it is malformed.
    """
    column = quoted(name)
    data_type = df.select(column).schema[0].dataType
    if isinstance(data_type, VectorUDT):
        return when(isnotnull(column), vector_to_array(col(column)))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return expr(f"CAST({column} AS array<double>)")
    if isinstance(data_type, StructType) and data_type.names == SPARSE_FIELDS:
        sparse_vector = expr(
            f"CAST({column} AS struct<dim: int, indices: array<int>, entries: array<double>>)"
        )
        return when(is_sparse_vector(name), sparse_vector)
    raise InvalidInputError(
        f"column {name} must hold ML vectors, numeric arrays or (dim, indices, entries) structs,"
        f" not {data_type.simpleString()}"
    )


def has_usable_vector(df: DataFrame, name: str, dimension: int) -> Column:
    """Check that a features column in any supported format contains exactly ``dimension`` finite numbers."""
    vectors = feature_vectors(df, name)
    if isinstance(df.select(quoted(name)).schema[0].dataType, StructType):
        return is_sparse_vector(name, dimension)
    has_finite_bounds = (array_min(vectors) > float("-inf")) & (
        array_max(vectors) < float("inf")
    )
    return (
        (size(vectors) == dimension)
        & array_contains(vectors, float("nan")).eqNullSafe(False)
        & has_finite_bounds
    )


def gaussian_activation(sq_dist_col: str, sigma_col: str) -> Column:
    """Compute ``exp(-sq_dist / sigma^2)`` from the two named columns."""
    return expr(
        f"exp(-{quoted(sq_dist_col)} / ({quoted(sigma_col)} * {quoted(sigma_col)}))"
    )
