"""Streaming jobs that predict heights for incoming requests."""

from pyspark.sql import DataFrame

from bellfield.functions.columns import finite_or_null, is_finite, named
from bellfield.jobs.surface import resample_lines, with_predicted_heights
from bellfield.network import Network
from bellfield.sources.keyed_table import KeyedTable
from bellfield.sources.storage import require_disjoint_paths
from bellfield.streaming.running import StreamJob


def resample_arriving_lines(
    lines: DataFrame, surface: Network, output_path: str, quarantine_path: str
) -> StreamJob:
    """Append predicted heights for a stream of target lines as text, and quarantine invalid lines.

    Writes are idempotent: each micro-batch has its own subdirectory under both paths and overwrites it on retry.
    """
    require_disjoint_paths(
        lines.sparkSession, output=output_path, quarantine=quarantine_path
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"batch={batch_id}"
        resample_lines(
            batch_df,
            surface,
            f"{output_path}/{batch_dir}",
            f"{quarantine_path}/{batch_dir}",
        )

    return StreamJob(lines, process_batch)


def upsert_predictions(
    requests: DataFrame, surface: Network, table: KeyedTable
) -> StreamJob:
    """Upsert one row per requested location into a table keyed by x and y, skipping non-finite coordinates.

    Each row holds the request count, the id and z of the latest request, and the predicted height. There is no
    watermark: late requests are always counted, but never overwrite a more recent one.
    """
    locations_df = (
        requests.filter(is_finite("x", "y"))
        .select(
            *named(x="x + 0d", y="y + 0d"),
            finite_or_null("z").alias("z"),
            "requested_at",
            "target_id",
        )
        .groupBy("x", "y")
        .agg(
            *named(
                n_requests="count(*)", latest="max(struct(requested_at, target_id, z))"
            )
        )
        .selectExpr(
            "latest.target_id AS last_target_id",
            "x",
            "y",
            "n_requests",
            "latest.z AS last_z",
        )
    )
    return StreamJob(
        with_predicted_heights(locations_df, surface),
        table.upsert,
        "update",
        state="large",
    )
