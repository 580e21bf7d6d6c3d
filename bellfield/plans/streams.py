"""Streaming jobs backfilled from tables: raw rows are replayed in several batches, restarting the query for each."""

from pyspark.sql import DataFrame, SparkSession

from bellfield.jobs.incremental import IncrementalRefit
from bellfield.operators.features import with_features
from bellfield.plans import sql_parts as sql
from bellfield.plans.inputs import (
    SEED,
    VECTOR_DIMENSION,
    WIDTH_FACTOR,
    load_center_set,
    load_stored_model,
    load_stored_network,
)
from bellfield.sources.keyed_table import KeyedTable
from bellfield.sources.point_files import read_predictions
from bellfield.sources.storage import new_folder
from bellfield.sources.tables import read_table, table_from_columns
from bellfield.streaming.learning import OnlineCenters, refit_weights, unit_widths
from bellfield.streaming.monitoring import daily_errors, survey_alerts
from bellfield.streaming.running import replay_files, replay_table
from bellfield.streaming.scoring import resample_arriving_lines, upsert_predictions


def _survey_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_features(read_table(spark, sf_dir, "survey_points"), ["x", "y"])


def stream_resample_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score incoming target files with the 'terrain' model, appending each line's predicted height exactly once."""
    output_dir = new_folder(spark, "stream-resample-files")
    network = load_stored_network(spark, sf_dir, "terrain")
    predictions_path = f"{output_dir}/predictions"
    quarantine_path = f"{output_dir}/quarantine"
    lines = read_table(spark, sf_dir, "resample_lines")
    replay_files(
        lines,
        lambda stream: resample_arriving_lines(
            stream, network, predictions_path, quarantine_path
        ),
    )
    return read_predictions(spark, predictions_path)


STREAM_RESAMPLE_FILES_SQL = f"""
SELECT x, y, prediction FROM {sql.scored(sql.with_finite_xy(sql.parsed("resample_lines")))}"""


def stream_upsert_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the predicted height, request count and latest request for each requested location."""
    output_dir = new_folder(spark, "stream-upsert-predictions")
    network = load_stored_network(spark, sf_dir, "terrain")
    table = KeyedTable(spark, f"{output_dir}/locations", ["x", "y"])
    requests = read_table(spark, sf_dir, "resample_points")
    replay_table(
        requests,
        "requested_at",
        lambda stream: upsert_predictions(stream, network, table),
    )
    return table.read()


STREAM_UPSERT_PREDICTIONS_SQL = f"""
SELECT target_id AS last_target_id, x, y, count(*) OVER (PARTITION BY x, y) AS n_requests,
       if(isfinite(z), z, NULL) AS last_z, prediction
FROM {sql.scored(sql.with_finite_xy("resample_points"))}
QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY requested_at DESC, target_id DESC) = 1"""


def stream_daily_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a table of daily error metrics for the 'terrain' model on incoming measurements."""
    output_dir = new_folder(spark, "stream-daily-errors")
    network = load_stored_network(spark, sf_dir, "terrain")
    table = KeyedTable(spark, f"{output_dir}/days", ["measured_day"])
    points = _survey_points(spark, sf_dir).select(
        "features", "z", "measured_at", "received_at"
    )
    replay_table(
        points, "received_at", lambda stream: daily_errors(stream, network, table)
    )
    return table.read()


STREAM_DAILY_ERRORS_SQL = f"""
SELECT measured_at::DATE AS measured_day, count(*) AS n, avg(residual) AS bias, sqrt(avg(residual ** 2)) AS rmse,
       max(abs(residual)) AS max_abs_error
FROM {sql.with_residuals("survey_points")} WHERE measured_at IS NOT NULL GROUP BY measured_day"""


def stream_survey_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a table of each survey's bias against the 'terrain' model, flagging systematic errors."""
    output_dir = new_folder(spark, "stream-survey-alerts")
    network = load_stored_network(spark, sf_dir, "terrain")
    table = KeyedTable(spark, f"{output_dir}/surveys", ["survey_id"])
    points = _survey_points(spark, sf_dir).select(
        "point_id", "survey_id", "features", "z", "received_at"
    )
    replay_table(
        points, "received_at", lambda stream: survey_alerts(stream, network, table)
    )
    return table.read()


STREAM_SURVEY_ALERTS_SQL = f"""
SELECT survey_id, count(*) AS n_points, avg(residual) AS bias, n_points >= 10 AND abs(bias) > 25 AS alert
FROM {sql.with_residuals("(SELECT DISTINCT * FROM survey_points)")} GROUP BY survey_id"""


def stream_unit_widths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the point count and width of each 'medium' unit as samples arrive."""
    output_dir = new_folder(spark, "stream-unit-widths")
    centers = load_center_set(spark, sf_dir, "medium")
    table = KeyedTable(spark, f"{output_dir}/units", ["unit_id"])
    points = _survey_points(spark, sf_dir).select("features", "received_at")
    replay_table(
        points,
        "received_at",
        lambda stream: unit_widths(stream, centers, WIDTH_FACTOR, table),
    )
    return table.read()


STREAM_UNIT_WIDTHS_SQL = f"""
SELECT unit_id, n_points, mean_sq_dist, sigma FROM {sql.widths(sql.with_finite_xy("survey_points"), "medium")}"""


def stream_refit_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally refit the 'vector' model's weights on incoming feature rows, saving a model after every batch."""
    output_dir = new_folder(spark, "stream-refit-weights")
    model = (
        load_stored_model(spark, sf_dir, "vector")
        .setFeaturesCol("features")
        .setLabelCol("label")
    )
    refit = IncrementalRefit(spark, model, output_dir)
    df = read_table(spark, sf_dir, "feature_rows")
    replay_table(df, "row_id", lambda stream: refit_weights(stream, refit))
    [latest_version] = refit.versions(last=1)
    return table_from_columns(
        spark,
        "unit_id int, n_rows bigint, weight double",
        unit_id=range(len(latest_version.weights)),
        n_rows=latest_version.n_rows,
        weight=latest_version.weights,
    )


def stream_online_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn 16 centres online from incoming feature vectors without storing the vectors."""
    output_dir = new_folder(spark, "stream-online-centers")
    centers = OnlineCenters(
        spark,
        f"{output_dir}/centers",
        n_centers=16,
        dimension=VECTOR_DIMENSION,
        seed=SEED,
    )
    replay_table(
        read_table(spark, sf_dir, "feature_rows"), "row_id", centers.learn_from
    )
    return centers.table()
