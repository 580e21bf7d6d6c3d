"""Resample a large directory of point files in batches, so an interrupted run loses at most one batch."""

from itertools import batched, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bellfield.functions.columns import named
from bellfield.jobs.surface import with_predicted_heights
from bellfield.network import Network
from bellfield.sources.point_files import parse_targets, write_predictions
from bellfield.sources.storage import StoragePath, persisted, require_disjoint_paths
from bellfield.sources.tables import table_from_rows
from bellfield.sources.text_files import list_files, read_lines

FILES_PER_BATCH = 5000
MANIFEST_FIELDS = (
    "file_name string, n_scored bigint, n_rejected bigint,"
    " min_prediction double, mean_prediction double, max_prediction double"
)


def read_manifest(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the manifest, which has one ``MANIFEST_FIELDS`` row per processed file."""
    manifest = StoragePath(spark, f"{output_path}/manifest")
    if not manifest.exists():
        return table_from_rows(spark, MANIFEST_FIELDS, [])
    return spark.read.schema(MANIFEST_FIELDS).parquet(manifest.path)


def _finish_wave(
    lines_df: DataFrame, names: tuple[str, ...], surface: Network, output_path: str
) -> None:
    """Score a batch of files, overwriting any earlier output, and only then record them in the manifest."""
    batch_df = lines_df.filter(col("file_name").isin(*names))
    # A file with only empty lines has no parsed rows but still needs a manifest entry.
    file_names_df = table_from_rows(
        lines_df.sparkSession, "file_name string", zip(names)
    )
    agg_exprs = named(
        n_scored="count_if(status = 'ok')",
        n_rejected="count_if(status != 'ok')",
        min_prediction="min(prediction)",
        mean_prediction="avg(prediction)",
        max_prediction="max(prediction)",
    )
    with persisted(
        with_predicted_heights(parse_targets(batch_df), surface).drop("z", "raw_line")
    ) as scored_df:
        write_predictions(
            scored_df.filter("status = 'ok'"),
            f"{output_path}/predictions",
            by_file=True,
        )
        manifest_df = (
            scored_df.unionByName(file_names_df, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(*agg_exprs)
        )
        manifest_df.write.parquet(f"{output_path}/manifest", mode="append")


def resample_pending_files(
    spark: SparkSession,
    surface: Network,
    targets_path: str,
    output_path: str,
    max_files: int | None = None,
    files_per_wave: int = FILES_PER_BATCH,
) -> int:
    """Resample up to ``max_files`` files that are not yet in the manifest, and return the number processed.

    Predictions are written to ``<output_path>/predictions/file_name=<name>`` and per-file statistics to
    ``<output_path>/manifest``. Files are ordered by bundle, so each batch of ``files_per_wave`` files reads only
    the bundles it needs.
    """
    require_disjoint_paths(spark, targets=targets_path, output=output_path)
    files_df = list_files(spark, targets_path, with_bundle=True)
    pending_df = files_df.join(
        read_manifest(spark, output_path), "file_name", "left_anti"
    ).orderBy("bundle", "file_name")
    lines_df = read_lines(spark, targets_path, with_bundle=True)
    n_processed = 0
    for batch in batched(
        islice(pending_df.toLocalIterator(), max_files), files_per_wave
    ):
        names, bundles = zip(*batch)
        bundle_filter = col("bundle").isNull() | col("bundle").isin(*set(bundles))
        _finish_wave(
            lines_df.filter(bundle_filter).drop("bundle"), names, surface, output_path
        )
        n_processed += len(batch)
    return n_processed
