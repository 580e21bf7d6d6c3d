"""Queries that validate, flatten, save and load stored networks."""

from pyspark.sql import DataFrame, SparkSession

from bellfield.jobs.model_export import (
    describe_exported_models,
    export_models,
    read_exported_models,
)
from bellfield.ml.model import GaussianNetworkModel
from bellfield.operators.stored_networks import (
    filter_well_shaped_networks,
    explode_units,
    with_load_status,
)
from bellfield.plans import sql_parts as sql
from bellfield.plans.inputs import CENTER_XY
from bellfield.sources.storage import new_folder
from bellfield.sources.tables import read_table

_COLUMN_PARAMS = {
    "features_col": "featuresCol",
    "label_col": "labelCol",
    "prediction_col": "predictionCol",
}


def validate_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each saved model's load status: 'ok' or the first validation failure."""
    validated = with_load_status(
        read_table(spark, sf_dir, "saved_models"), GaussianNetworkModel.__name__
    )
    return validated.selectExpr(
        "model_name",
        "status",
        "array_size(centers) AS n_units",
        "if(status = 'ok', array_size(get(centers, 0)), NULL) AS dimension",
    )


VALIDATE_SAVED_MODELS_SQL = f"""
SELECT model_name, status, len(centers)::INT AS n_units, if(status = 'ok', len(centers[1]), NULL)::INT AS dimension
FROM (SELECT *, CASE
          WHEN json_type(try_cast(metadata AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_metadata'
          WHEN (try_cast(metadata AS JSON) ->> 'class') IS DISTINCT FROM 'GaussianNetworkModel' THEN 'wrong_class'
          WHEN len(centers) != len(sigma) OR len(sigma) != len(coefficients) THEN 'length_mismatch'
          WHEN len(centers) = 0 THEN 'no_units'
          WHEN len(list_filter(centers, lambda c: len(c) > 0 AND len(c) = len(centers[1]))) < len(centers)
              THEN 'bad_dimension'
          WHEN NOT {sql.all_finite("flatten(centers) || sigma || coefficients || [intercept]")} THEN 'not_finite'
          WHEN list_min(sigma) <= 0 THEN 'bad_sigma'
          ELSE 'ok' END AS status
      FROM saved_models)"""


def model_save_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each valid model to its own folder, reload it and return the loaded parameters and metadata."""
    folder = new_folder(spark, "model-save-load")
    export_models(read_table(spark, sf_dir, "saved_models"), folder)
    json_paths = {"uid": "uid"} | {
        name: f"paramMap.{param}" for name, param in _COLUMN_PARAMS.items()
    }
    metadata_exprs = (
        f"get_json_object(metadata, '$.{path}') AS {name}"
        for name, path in json_paths.items()
    )
    models = read_exported_models(spark, folder).selectExpr(
        "* EXCEPT (metadata)", *metadata_exprs
    )
    coordinates_expr = "posexplode(center) AS (coordinate, center_value)"
    return explode_units(models).selectExpr(
        "model_name",
        "unit_id",
        coordinates_expr,
        "sigma",
        "weight",
        "intercept",
        "uid",
        *_COLUMN_PARAMS,
    )


MODEL_SAVE_LOAD_SQL = f"""
SELECT model_name, unit_id, (generate_subscripts(center, 1) - 1)::INT AS coordinate,
       unnest(center) AS center_value, sigma, weight, intercept, metadata ->> 'uid' AS uid,
       {", ".join(f"metadata ->> '$.paramMap.{param}' AS {name}" for name, param in _COLUMN_PARAMS.items())}
FROM (SELECT model_name, metadata, intercept, (generate_subscripts(centers, 1) - 1)::INT AS unit_id,
             unnest(centers) AS center, unnest(sigma) AS sigma, unnest(coefficients) AS weight
      FROM saved_models JOIN ({VALIDATE_SAVED_MODELS_SQL}) USING (model_name) WHERE status = 'ok')"""


def import_vector_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each valid model with centers stored as ML vectors, reload it and predict at each of its centers."""

    def score_centers(model: GaussianNetworkModel) -> DataFrame:
        units = (
            model.unitTable(spark)
            .coalesce(1)
            .selectExpr("*", f"{model.numFeatures:d} AS n_features")
        )
        return (
            model.setFeaturesCol("center")
            .setPredictionCol("prediction")
            .setMaxError(0.0)
            .transform(units)
        )

    folder = new_folder(spark, "import-vector-models")
    export_models(read_table(spark, sf_dir, "saved_models"), folder, centers="vectors")
    unit_schema = "unit_id int, center array<double>, sigma double, weight double, intercept double, n_features int"
    return describe_exported_models(
        spark, folder, score_centers, f"{unit_schema}, prediction double"
    )


IMPORT_VECTOR_MODELS_SQL = f"""
WITH units AS (
    SELECT model_name, (generate_subscripts(centers, 1) - 1)::INT AS unit_id, unnest(centers) AS center,
           unnest(sigma) AS sigma, unnest(coefficients) AS weight, intercept, len(centers[1])::INT AS n_features
    FROM saved_models JOIN ({VALIDATE_SAVED_MODELS_SQL}) USING (model_name) WHERE status = 'ok'),
sums AS (
    SELECT model_name, a.unit_id, sum(b.weight * exp(-pow(list_distance(a.center, b.center) / b.sigma, 2))) AS total
    FROM units a JOIN units b USING (model_name) GROUP BY model_name, a.unit_id)
SELECT units.*, intercept + total AS prediction FROM units JOIN sums USING (model_name, unit_id)"""


def model_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode all versions of the per-survey networks into one row per unit for querying."""
    units = explode_units(
        filter_well_shaped_networks(
            read_table(spark, sf_dir, "survey_models"), dimension=2
        )
    )
    return units.selectExpr(
        "model_id", "unit_id", "survey_id", *CENTER_XY, "sigma", "weight", "intercept"
    )


MODEL_TABLE_SQL = """
SELECT model_id, (generate_subscripts(centers, 1) - 1)::INT AS unit_id, survey_id, unnest(centers)[1] AS center_x,
       unnest(centers)[2] AS center_y, unnest(sigma) AS sigma, unnest(coefficients) AS weight, intercept
FROM survey_models
WHERE len(centers) = len(sigma) AND len(sigma) = len(coefficients)
  AND len(list_filter(centers, lambda c: len(c) = 2)) = len(centers)"""
