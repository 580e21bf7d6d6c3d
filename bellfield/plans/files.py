"""Jobs on space-delimited text files. Input files are first exported from the tables of raw lines."""

from pyspark.sql import DataFrame, SparkSession

from bellfield.jobs.resumable import read_manifest, resample_pending_files
from bellfield.jobs.surface import predict_files, train_and_resample, train_from_files
from bellfield.ml.estimator import GaussianNetwork
from bellfield.ml.model import save_model
from bellfield.plans import sql_parts as sql
from bellfield.plans.inputs import (
    CENTER_XY,
    SURFACE_UNITS,
    make_fixed_center_estimator,
    export_as_files,
    load_center_set,
    measured,
    make_kmeans_estimator,
    load_stored_model,
    load_stored_network,
)
from bellfield.sources.point_files import (
    infer_column_types,
    parse_targets,
    read_delimited,
    read_samples,
    write_samples,
)
from bellfield.sources.storage import new_folder, overwrite_table, persisted, quarantine
from bellfield.sources.tables import read_table
from bellfield.sources.text_files import read_lines

FILES_IN_FIRST_RUN = 3


def read_training_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the training files into a typed table, quarantine invalid lines and return each data line's status."""
    folder = new_folder(spark, "read-training-files")
    with persisted(
        read_samples(spark, export_as_files(spark, sf_dir, "training_lines"))
    ) as parsed:
        samples = overwrite_table(
            parsed.filter("status = 'ok'").drop("raw_line"), f"{folder}/samples"
        )
        rejected = overwrite_table(
            parsed.filter("status != 'ok'"), f"{folder}/quarantine"
        )
    return samples.unionByName(rejected.drop("raw_line"))


READ_TRAINING_FILES_SQL = f"""
SELECT file_name, status, if(status = 'ok', x, NULL) AS x, if(status = 'ok', y, NULL) AS y,
       if(status = 'ok', z, NULL) AS z
FROM (SELECT *, CASE WHEN len(fields) != 3 THEN 'field_count'
                     WHEN x IS NULL OR y IS NULL OR z IS NULL THEN 'not_numeric' ELSE 'ok' END AS status
      FROM {sql.parsed("training_lines")} WHERE line_no > 1 AND raw_line != '')"""


def read_resample_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse headerless files with two or three columns as x, y and z, and quarantine invalid lines."""
    parsed = parse_targets(
        read_lines(spark, export_as_files(spark, sf_dir, "resample_lines"))
    )
    targets = quarantine(
        parsed, f"{new_folder(spark, 'read-resample-files')}/quarantine"
    )
    return targets.select("file_name", "x", "y", "z")


READ_RESAMPLE_FILES_SQL = (
    f"SELECT file_name, x, y, z FROM {sql.with_finite_xy(sql.parsed('resample_lines'))}"
)


def export_training_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the measured survey points as training files and read them back with headers and schema inference."""
    folder = new_folder(spark, "export-training-files")
    write_samples(measured(spark, sf_dir, "survey_points"), folder)
    return read_delimited(spark, folder, header=True)


EXPORT_TRAINING_FILES_SQL = f"SELECT x, y, z FROM {sql.measured('survey_points')}"


def infer_file_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each file's schema from all its data lines to identify files with non-numeric columns."""
    training = (
        read_table(spark, sf_dir, "training_lines")
        .filter("line_no != 1")
        .selectExpr("'training' AS source", "*")
    )
    targets = read_table(spark, sf_dir, "resample_lines").selectExpr(
        "'resample' AS source", "*"
    )
    return infer_column_types(training.unionByName(targets), ["source", "file_name"])


INFER_FILE_SCHEMAS_SQL = f"""
WITH lines AS (
    SELECT 'training' AS source, * FROM training_lines WHERE line_no > 1
    UNION ALL SELECT 'resample', * FROM resample_lines),
fields AS (
    SELECT source, file_name, unnest(['x', 'y', 'z']) AS column_name,
           unnest(string_split(raw_line, ' ')[1:3]) AS field
    FROM lines)
SELECT source, file_name, column_name, CASE
    WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS INT) IS NOT NULL) THEN 'int'
    WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and(regexp_full_match(field, '{sql.DECIMAL}|NaN|-?Inf|-?Infinity')) THEN 'double'
    ELSE 'string' END AS inferred_type, count(*) AS n_values
FROM fields WHERE field != '' GROUP BY source, file_name, column_name"""


def train_and_save_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a 200-unit surface model on the training files, save it and return the reloaded model's units."""
    folder = new_folder(spark, "train-and-save-model")
    training_path = export_as_files(spark, sf_dir, "training_lines")
    model = train_from_files(
        spark,
        make_kmeans_estimator(SURFACE_UNITS),
        training_path,
        f"{folder}/model",
        f"{folder}/quarantine",
    )
    return model.unitTable(spark).selectExpr(
        "unit_id", *CENTER_XY, "sigma", "weight", "intercept"
    )


def _run_file_pipeline(
    spark: SparkSession, sf_dir: str, estimator: GaussianNetwork, job_name: str
) -> DataFrame:
    folder = new_folder(spark, job_name)
    return train_and_resample(
        spark,
        estimator,
        training_path=export_as_files(spark, sf_dir, "training_lines"),
        targets_path=export_as_files(spark, sf_dir, "resample_lines"),
        output_path=f"{folder}/predictions",
        model_path=f"{folder}/model",
        quarantine_path=f"{folder}/quarantine",
    )


def resample_surface(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a 200-unit surface model on the training files, save it and write predictions for the target files."""
    return _run_file_pipeline(
        spark, sf_dir, make_kmeans_estimator(SURFACE_UNITS), "resample-surface"
    )


def resample_surface_given_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the train-and-resample pipeline with the fixed 'fine' centers, so the result does not depend on a seed."""
    estimator = make_fixed_center_estimator(load_center_set(spark, sf_dir, "fine"))
    return _run_file_pipeline(
        spark, sf_dir, estimator, "resample-surface-given-centers"
    )


def resample_with_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and reload the 'terrain' model, then write its predictions for the target files."""
    folder = new_folder(spark, "resample-with-saved-model")
    targets_path = export_as_files(spark, sf_dir, "resample_lines")
    save_model(spark, load_stored_model(spark, sf_dir, "terrain"), f"{folder}/model")
    return predict_files(
        spark,
        f"{folder}/model",
        targets_path,
        f"{folder}/predictions",
        f"{folder}/quarantine",
    )


RESAMPLE_WITH_SAVED_MODEL_SQL = f"""
SELECT x, y, prediction FROM {sql.scored(sql.with_finite_xy(sql.parsed("resample_lines")))}"""


def resample_files_resumable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the target files with 'terrain' in a partial run and a resumed run, then return the manifest."""
    folder = new_folder(spark, "resample-files-resumable")
    targets_path = export_as_files(spark, sf_dir, "resample_lines")
    network = load_stored_network(spark, sf_dir, "terrain")
    resample_pending_files(
        spark, network, targets_path, folder, max_files=FILES_IN_FIRST_RUN
    )
    resample_pending_files(spark, network, targets_path, folder)
    return read_manifest(spark, folder)


RESAMPLE_FILES_RESUMABLE_SQL = f"""
SELECT file_name, count(prediction) AS n_scored, count(*) FILTER (raw_line != '') - n_scored AS n_rejected,
       min(prediction) AS min_prediction, avg(prediction) AS mean_prediction, max(prediction) AS max_prediction
FROM resample_lines
LEFT JOIN (SELECT file_name, line_no, prediction FROM {sql.scored(sql.with_finite_xy(sql.parsed("resample_lines")))})
    USING (file_name, line_no)
GROUP BY file_name"""
