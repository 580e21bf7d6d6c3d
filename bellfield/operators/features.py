"""Assemble, validate and profile feature vectors before training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    desc,
    expr,
    monotonically_increasing_id,
    posexplode,
    when,
)
from pyspark.sql.types import NumericType

from bellfield.errors import InvalidSettingsError
from bellfield.functions.columns import (
    all_finite_sql,
    assemble_features,
    feature_vectors,
    finite_or_null,
    finite_sql,
    is_finite,
    is_sparse_vector,
    named,
    quoted,
)
from bellfield.sources.storage import materialize

# Detect constant features with min = max, since the variance is subject to rounding error.
_STATISTICS = {
    "min_value": "min(value)",
    "max_value": "max(value)",
    "mean_value": "if(min(value) = max(value), min(value), avg(value))",
    "std_value": "if(min(value) = max(value), 0d, stddev_pop(value))",
}


def with_features(
    df: DataFrame, columns: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble the numeric ``columns``, in order, into an ``array<double>`` column."""
    schema = df.select(*map(quoted, columns)).schema
    if not columns or not all(
        isinstance(field.dataType, NumericType) for field in schema
    ):
        raise InvalidSettingsError(
            f"features must be one or more numeric columns, got {schema.simpleString()}"
        )
    return df.withColumn(output_col, assemble_features(columns))


def build_labeled_vectors(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Filter to rows with finite ``columns`` and add ``features`` and ``label``. Non-finite labels become null."""
    valid_df = df.filter(is_finite(*columns))
    return valid_df.withColumns(
        {"features": assemble_features(columns), "label": finite_or_null(label_col)}
    )


def with_row_ids(df: DataFrame, output_col: str = "row_id") -> DataFrame:
    """Add a unique, non-negative 64-bit id to every row, including duplicates.

    Generated ids can change when the plan is re-evaluated, so the result is materialised to shared storage.
    """
    return materialize(
        df.select(monotonically_increasing_id().alias(output_col), "*"), "row-ids"
    )


def infer_dimension(df: DataFrame, features_col: str = "features") -> int:
    """Return the most frequent length of the non-empty vectors (the smallest on ties), or 0 if there are none."""
    lengths_df = df.selectExpr(f"array_size({quoted(features_col)}) AS length").filter(
        "length > 0"
    )
    most_common = (
        lengths_df.groupBy("length").count().orderBy(desc("count"), "length").first()
    )
    return most_common.length if most_common else 0


def column_status(columns: Sequence[str], label_col: str) -> Column:
    """Return a status column: 'bad_feature' or 'bad_label' for a non-finite feature or label, otherwise 'ok'."""
    features_ok = " AND ".join(finite_sql(quoted(column)) for column in columns)
    return expr(f"""CASE
        WHEN NOT ({features_ok}) THEN 'bad_feature'
        WHEN NOT {finite_sql(quoted(label_col))} THEN 'bad_label'
        ELSE 'ok' END""")


def dense_status(
    dimension: int, features_col: str = "features", label_col: str = "label"
) -> Column:
    """Return a status column for dense training rows: the first failed validation check, or 'ok'."""
    return expr(f"""CASE
        WHEN coalesce(array_size({quoted(features_col)}), 0) = 0 THEN 'no_features'
        WHEN array_size({quoted(features_col)}) != {dimension:d} THEN 'wrong_dimension'
        WHEN NOT {all_finite_sql(quoted(features_col))} THEN 'bad_feature'
        WHEN NOT {finite_sql(quoted(label_col))} THEN 'bad_label'
        ELSE 'ok' END""")


def sparse_status(
    dimension: int, features_col: str = "features", label_col: str = "label"
) -> Column:
    """Return a status column for sparse training rows: 'malformed_vector', 'bad_label' or 'ok'."""
    malformed = when(~is_sparse_vector(features_col, dimension), "malformed_vector")
    return malformed.when(is_finite(label_col), "ok").otherwise("bad_label")


def feature_statistics(df: DataFrame, features_col: str = "features") -> DataFrame:
    """Return the value count, finite count, min, max, mean and standard deviation per ``feature_no``."""
    values_df = df.select(
        posexplode(feature_vectors(df, features_col)).alias("feature_no", "value")
    )
    count_exprs = {
        "n_values": "count(*)",
        "n_finite": f"count_if({finite_sql('value')})",
    }
    return values_df.groupBy("feature_no").agg(*named(**count_exprs, **_STATISTICS))


def feature_distance_contributions(
    df: DataFrame, features_col: str = "features", label_col: str = "label"
) -> DataFrame:
    """Return each feature's summary statistics, share of the squared distance between rows and label correlation."""
    values_df = df.select(
        posexplode(feature_vectors(df, features_col)).alias("feature_no", "value"),
        *named(label=quoted(label_col)),
    )
    correlation_sql = """if(min(value) < max(value) AND min(label) < max(label),
        try_divide(covar_pop(value, label), stddev_pop(value) * stddev_pop(label)), NULL)"""
    stats_df = values_df.groupBy("feature_no").agg(
        *named(**_STATISTICS, label_correlation=correlation_sql)
    )
    summary_df = stats_df.agg(
        *named(features="collect_list(struct(*))", total="sum(std_value * std_value)")
    )
    return summary_df.selectExpr("inline(features)", "total").selectExpr(
        "feature_no",
        *_STATISTICS,
        "try_divide(std_value * std_value, total) AS distance_share",
        "label_correlation",
    )
