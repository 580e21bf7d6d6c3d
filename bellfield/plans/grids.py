"""Queries that evaluate stored surface models on the requested regular grids."""

from pyspark.sql import DataFrame, SparkSession

from bellfield.operators.contours import trace_contours
from bellfield.operators.grids import grid_status, score_grids, volume_change
from bellfield.plans import sql_parts as sql
from bellfield.plans.inputs import load_stored_network
from bellfield.sources.catalog import load_named_models
from bellfield.sources.storage import new_folder, overwrite_table, quarantine
from bellfield.sources.tables import read_table

CONTOUR_INTERVAL = 5.0


def resample_grids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write 'terrain' predictions for every node of each valid grid, and quarantine invalid grid requests."""
    folder = new_folder(spark, "resample-grids")
    validated = read_table(spark, sf_dir, "grid_requests").withColumn(
        "status", grid_status()
    )
    nodes = score_grids(
        quarantine(validated, f"{folder}/quarantine"),
        load_stored_network(spark, sf_dir, "terrain"),
    )
    return overwrite_table(nodes, f"{folder}/nodes")


RESAMPLE_GRIDS_SQL = (
    f"SELECT grid_id, ix, iy, x, y, prediction FROM {sql.scored(sql.GRID_NODES)}"
)


def surface_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cut and fill volumes from 'terrain_old' to 'terrain' for each valid grid."""
    old_model, new_model = load_named_models(
        read_table(spark, sf_dir, "saved_models"), ["terrain_old", "terrain"]
    )
    return volume_change(
        read_table(spark, sf_dir, "grid_requests"), old_model.network, new_model.network
    )


SURFACE_CHANGE_SQL = f"""
SELECT grid_id, count(*) AS n_nodes,
       sum(spacing ** 2 * greatest(prediction - earlier, 0)) AS fill_volume,
       sum(spacing ** 2 * greatest(earlier - prediction, 0)) AS cut_volume,
       max(abs(prediction - earlier)) AS max_abs_change
FROM {sql.scored(sql.scored(sql.GRID_NODES), "terrain_old", name="earlier")} GROUP BY grid_id"""


def surface_contours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace 'terrain' contour polylines at 5 m intervals over each valid grid, returning one row per vertex."""
    network = load_stored_network(spark, sf_dir, "terrain")
    return trace_contours(
        read_table(spark, sf_dir, "grid_requests"), network, CONTOUR_INTERVAL
    )
