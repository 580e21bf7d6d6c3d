"""Correction of raw survey points and tiled resampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bellfield.jobs.repair import repair_heights
from bellfield.operators.group_offsets import fit_group_offsets
from bellfield.operators.tiles import Tiling
from bellfield.plans.inputs import WIDTH_FACTOR, measured, load_stored_network
from bellfield.sources.storage import new_folder, overwrite_table
from bellfield.sources.tables import read_table


def survey_height_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Jointly fit per-survey height offsets and the 'terrain' model's weights, then write the corrected samples."""
    points = measured(spark, sf_dir, "survey_points")
    fit = fit_group_offsets(
        points, "survey_id", load_stored_network(spark, sf_dir, "terrain"), label="z"
    )
    offsets = fit.offsets.withColumnRenamed("offset", "height_offset")
    corrected_df = points.drop("features").join(
        offsets.select("survey_id", "height_offset"), "survey_id"
    )
    corrected_df = corrected_df.selectExpr("*", "z - height_offset AS corrected_z")
    corrected_df.write.parquet(
        f"{new_folder(spark, 'survey-height-offsets')}/corrected"
    )
    return offsets.withColumn("train_rmse", lit(fit.rmse))


def repair_survey_heights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate points, quarantine invalid coordinates, and impute outlier and missing heights from a refit."""
    output_dir = new_folder(spark, "repair-survey-heights")
    network = load_stored_network(spark, sf_dir, "terrain")
    points = read_table(spark, sf_dir, "survey_points").select(
        "point_id", "survey_id", "x", "y", "z"
    )
    return repair_heights(
        points, network, f"{output_dir}/repaired", f"{output_dir}/quarantine"
    )


def resample_tiled_surface(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train 16 units per 4 km tile, with 50% tile overlap, and blend the tiles' predictions for every request."""
    output_dir = new_folder(spark, "resample-tiled-surface")
    tiling = Tiling(
        spacing=2000.0, units_per_side=4, width_factor=WIDTH_FACTOR, min_points=50
    )
    tiles = overwrite_table(
        tiling.fit(read_table(spark, sf_dir, "survey_points")), f"{output_dir}/tiles"
    )
    scored_df = tiling.blend(
        read_table(spark, sf_dir, "resample_points"), "target_id", tiles
    )
    return overwrite_table(scored_df, f"{output_dir}/scored")
