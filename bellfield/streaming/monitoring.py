"""Streaming jobs that monitor a deployed surface model against incoming measurements with ``features`` and ``z``.

Rows where either column is not finite are skipped. The jobs use no watermark, because late measurements must
never be dropped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bellfield.functions.columns import has_usable_vector, is_finite, named
from bellfield.network import Network
from bellfield.operators.residuals import measures, with_residuals
from bellfield.sources.keyed_table import KeyedTable
from bellfield.streaming.running import StreamJob


def _filter_valid_points(points: DataFrame, surface: Network) -> DataFrame:
    return points.filter(
        has_usable_vector(points, "features", surface.dimension) & is_finite("z")
    )


def daily_errors(points: DataFrame, surface: Network, table: KeyedTable) -> StreamJob:
    """Upsert daily error metrics into a table keyed by ``measured_day``. Late rows update their measurement day."""
    daily_metrics_df = (
        with_residuals(
            _filter_valid_points(points, surface).filter("measured_at IS NOT NULL"),
            surface,
            "z",
        )
        .groupBy(*named(measured_day="to_date(measured_at)"))
        .agg(*measures("n", "bias", "rmse", "max_abs_error"))
    )
    return StreamJob(daily_metrics_df, table.upsert, "update", state="small")


def survey_alerts(
    points: DataFrame,
    surface: Network,
    table: KeyedTable,
    min_points: int = 10,
    max_bias: float = 25.0,
) -> StreamJob:
    """Upsert each survey's bias into a table keyed by ``survey_id``, with an ``alert`` flag for excessive bias.

    Rows are deduplicated by ``point_id``, so the state holds every id seen, distributed evenly across executors.
    """
    # Unlike an aggregation, streaming deduplication has no map-side combine before its shuffle.
    valid_df = _filter_valid_points(points, surface).select(
        "point_id", "survey_id", "features", "z"
    )
    batch_deduped_df = _deduplicate_within_batches(valid_df, "point_id")
    survey_metrics_df = (
        with_residuals(batch_deduped_df.dropDuplicates(["point_id"]), surface, "z")
        .groupBy("survey_id")
        .agg(*named(n_points="count(*)"), *measures("bias"))
        .selectExpr(
            "*",
            f"n_points >= {min_points:d} AND abs(bias) > {float(max_bias)}d AS alert",
        )
    )
    return StreamJob(survey_metrics_df, table.upsert, "update", state="large")


def _deduplicate_within_batches(df: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate each Arrow batch by ``key_col`` so that a hot key cannot overload a single task."""

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key_col], return_index=True)[1])

    return df.mapInArrow(drop_duplicates, df.schema)
