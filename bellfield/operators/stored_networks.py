"""Tables that store one network per row in ``intercept``, ``centers``, ``sigma`` and ``coefficients`` columns.

These tables can be as large as the input data, so networks are validated and evaluated on the executors.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr

from bellfield.functions.columns import all_finite_sql, finite_sql, quoted
from bellfield.sources.storage import parse_json_object


def network_status() -> Column:
    """Return the first validation error in each row's network parameters, or 'ok'."""
    return expr(f"""CASE
        WHEN NOT (array_size(centers) <=> array_size(sigma) AND array_size(sigma) <=> array_size(coefficients))
            THEN 'length_mismatch'
        WHEN coalesce(array_size(centers), 0) = 0 THEN 'no_units'
        WHEN exists(centers, c -> coalesce(array_size(c), 0) = 0 OR array_size(c) != array_size(centers[0]))
            THEN 'bad_dimension'
        WHEN NOT ({finite_sql("intercept")} AND {all_finite_sql("concat(flatten(centers), sigma, coefficients)")})
            THEN 'not_finite'
        WHEN array_min(sigma) <= 0 THEN 'bad_sigma'
        ELSE 'ok' END""")


def _metadata_error(class_name: str) -> Column:
    """Validate metadata with the loader's parser, as Spark's JSON functions accept trailing text and single quotes."""

    def validate_metadata(text: str | None) -> str | None:
        metadata = parse_json_object(text)
        if metadata is None:
            return "bad_metadata"
        return None if metadata.get("class") == class_name else "wrong_class"

    def validate_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(validate_metadata, batch.to_pylist()), pa.string())

    return arrow_udf(validate_batch, "string")("metadata")


def with_load_status(models: DataFrame, class_name: str) -> DataFrame:
    """Add a ``status`` column: 'ok', or why the row cannot be loaded as ``class_name``. Requires JSON ``metadata``."""
    return models.withColumn(
        "status", coalesce(_metadata_error(class_name), network_status())
    )


def filter_valid_networks(models: DataFrame, dimension: int) -> DataFrame:
    """Keep rows whose parameters form a valid network of the given dimension."""
    return models.filter(network_status() == "ok").filter(
        f"array_size(get(centers, 0)) = {dimension:d}"
    )


def filter_well_shaped_networks(models: DataFrame, dimension: int) -> DataFrame:
    """Keep rows with equal-length parameter arrays and centers of the given dimension. Values are not validated."""
    lengths_match = "array_size(centers) = array_size(sigma) AND array_size(sigma) = array_size(coefficients)"
    return models.filter(
        f"{lengths_match} AND forall(centers, c -> array_size(c) <=> {dimension:d})"
    )


def explode_units(models: DataFrame) -> DataFrame:
    """Explode the parameter arrays into one row per unit, with ``unit_id``, ``center``, ``sigma`` and ``weight``."""
    explode_expr = (
        "posexplode(arrays_zip(centers, sigma, coefficients)) AS (unit_id, unit)"
    )
    return models.selectExpr(
        "* EXCEPT (centers, sigma, coefficients)", explode_expr
    ).selectExpr(
        "* EXCEPT (unit)",
        "unit.centers AS center",
        "unit.sigma",
        "unit.coefficients AS weight",
    )


def predict_with_row_network(network_col: str, feature_cols: list[str]) -> Column:
    """Evaluate the network in each row's ``network_col`` struct on its ``feature_cols``. The network must be valid."""
    model = quoted(network_col)
    diffs = [f"({quoted(name)} - c[{axis}])" for axis, name in enumerate(feature_cols)]
    exponent = (
        "("
        + " + ".join(f"{diff} * {diff}" for diff in diffs)
        + f") / {model}.sigma[i] / {model}.sigma[i]"
    )
    terms = f"transform({model}.centers, (c, i) -> {model}.coefficients[i] * exp(-{exponent}))"
    return expr(
        f"{model}.intercept + aggregate({terms}, 0d, (total, term) -> total + term)"
    )
