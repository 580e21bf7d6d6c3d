"""Queries that prepare, validate and profile training data."""

from pyspark.sql import DataFrame, SparkSession

from bellfield.operators.features import (
    dense_status,
    feature_distance_contributions,
    build_labeled_vectors,
    infer_dimension,
    with_row_ids,
)
from bellfield.operators.groups import estimate_distinct_locations
from bellfield.plans import sql_parts as sql
from bellfield.plans.inputs import read_located_points, read_labeled_vectors
from bellfield.sources.storage import new_folder, overwrite_table
from bellfield.sources.tables import read_table


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble ``features`` for survey points with finite x and y, using z as ``label`` (null if not finite)."""
    points = read_table(spark, sf_dir, "survey_points")
    return build_labeled_vectors(points, ["x", "y"], "z").select(
        "point_id", "features", "label"
    )


ASSEMBLE_FEATURES_SQL = f"""
SELECT point_id, features, if(isfinite(z), z, NULL) AS label FROM {sql.with_finite_xy("survey_points")}"""


def tag_row_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a stable ID to every survey row, including duplicates and invalid rows, as a downstream join key."""
    return with_row_ids(
        read_table(spark, sf_dir, "survey_points").select(
            "point_id", "survey_id", "x", "y", "z"
        )
    )


def validate_training_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the feature rows into clean and quarantine tables, and return each row's validation status.

    The expected dimension is inferred from the most common vector length, so it need not be known in advance.
    """
    feature_rows = read_table(spark, sf_dir, "feature_rows")
    folder = new_folder(spark, "validate-training-rows")
    validated = feature_rows.withColumn(
        "status", dense_status(infer_dimension(feature_rows))
    )
    clean = overwrite_table(validated.filter("status = 'ok'"), f"{folder}/clean")
    rejected = overwrite_table(
        validated.filter("status != 'ok'"), f"{folder}/quarantine"
    )
    return clean.unionByName(rejected).selectExpr(
        "row_id", "array_size(features) AS n_features", "status"
    )


VALIDATE_TRAINING_ROWS_SQL = f"""
SELECT row_id, len(features)::INT AS n_features, CASE
    WHEN coalesce(len(features), 0) = 0 THEN 'no_features'
    WHEN len(features) != (SELECT len(features) AS length FROM feature_rows WHERE length > 0
                           GROUP BY length ORDER BY count(*) DESC, length LIMIT 1) THEN 'wrong_dimension'
    WHEN NOT {sql.all_finite("features")} THEN 'bad_feature'
    WHEN isfinite(label) THEN 'ok'
    ELSE 'bad_label' END AS status
FROM feature_rows"""


def feature_distance_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each feature's share of squared distance and its correlation with the label.

    Features that dominate distances also dominate the network.
    """
    return feature_distance_contributions(read_labeled_vectors(spark, sf_dir))


FEATURE_DISTANCE_SHARES_SQL = f"""
SELECT feature_no, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_pop(value) AS std_value, var_pop(value) / nullif(sum(var_pop(value)) OVER (), 0) AS distance_share,
       if(min(value) < max(value) AND min(label) < max(label), corr(value, label), NULL) AS label_correlation
FROM (SELECT (generate_subscripts(features, 1) - 1)::INT AS feature_no, unnest(features) AS value, label
      FROM {sql.LABELED_VECTORS})
GROUP BY feature_no"""


def distinct_locations_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each survey's number of distinct locations, which limits how many units it can support."""
    return estimate_distinct_locations(
        read_located_points(spark, sf_dir, "survey_points"), "survey_id", ["x", "y"]
    )
