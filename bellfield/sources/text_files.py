"""Read and write directories of text files as DataFrames of ``file_name`` and ``raw_line``.

A directory holds either plain files or chunked files: ``file_name=<name>/piece=<n>/...``. Chunking lets many
tasks write one large file in parallel. Plain files may be in subdirectories and are named by their relative path.

In the chunked layout, small files are compacted into bundles, since creating, listing and opening a small file costs
far more than processing its lines. A bundle, ``file_name=<number>/piece=bundle/...``, concatenates whole files. Each
line is prefixed with its file's URL-encoded name and a tab, and a ``>`` before the name marks the start of a file.
"""

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, concat, expr, when

from bellfield.parallelism import task_count
from bellfield.sources.storage import StoragePath

LINES_PER_CHUNK = 100_000
_CHUNK_FIELDS = "file_name string, piece string"
_BUNDLE = "bundle"
_IS_BUNDLE = f"piece <=> '{_BUNDLE}'"
_NO_BUNDLE = "string(NULL) AS bundle"

# SQL expressions that parse a bundle line. As with a standalone file, a leading byte order mark is stripped.
_IS_FILE_START = "startswith(value, '>')"
_ENCODED_NAME = rf"substr(substring_index(value, '\t', 1), if({_IS_FILE_START}, 2, 1))"
_HAS_BOM = rf"{_IS_FILE_START} AND substr(value, instr(value, '\t') + 1, 1) = '\ufeff'"
_BUNDLED_TEXT = rf"substr(value, instr(value, '\t') + if({_HAS_BOM}, 2, 1))"


def _encode_bundle_line(is_file_start: Column) -> Column:
    """Encode a row's text in the bundle format. An embedded line break starts a new line of the same file."""
    prefix_sql = r"coalesce(url_encode(file_name), '') || '\t'"
    text_sql = rf"""if(contains(raw_line, '\n') OR contains(raw_line, '\r'),
        regexp_replace(raw_line, r'\r?\n|\r(?!\z)', '\n' || {prefix_sql}), coalesce(raw_line, ''))"""
    return concat(
        when(is_file_start, ">").otherwise(""), expr(prefix_sql), expr(text_sql)
    )


def export_lines(
    lines_df: DataFrame,
    output_dir: str,
    lines_per_piece: int = LINES_PER_CHUNK,
    under: Sequence[str] = (),
) -> None:
    """Write a DataFrame of ``file_name``, ``line_no`` and ``raw_line`` to a new directory as text files.

    Files with more than ``lines_per_piece`` lines are chunked, and the rest are compacted into bundles of about that
    size. Columns listed in ``under`` become the leading partition columns. The input is scanned two extra times to
    count lines, so persist it if it is expensive to compute.
    """
    spark = lines_df.sparkSession
    n_bundles = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(lines_df.count() / lines_per_piece),
    )
    line_counts_df = lines_df.groupBy(col("file_name").alias("long_name")).count()
    large_files_df = line_counts_df.filter(f"count > {lines_per_piece:d}").selectExpr(
        "long_name", "true AS is_long"
    )
    chunk_sql = f"(line_no - 1) DIV {lines_per_piece:d}"
    assigned_df = lines_df.join(
        broadcast(large_files_df), expr("file_name <=> long_name"), "left"
    ).selectExpr(
        *under,
        f"if(is_long, string(file_name), string(pmod(xxhash64(file_name), {n_bundles:d}))) AS holder",
        f"if(is_long, string({chunk_sql}), '{_BUNDLE}') AS piece",
        "file_name",
        "line_no",
        "raw_line",
    )
    partition_cols = [*under, "holder", "piece"]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols, "file_name").orderBy("line_no")
    )
    bundle_line = _encode_bundle_line((row_number == 1) & expr(f"{chunk_sql} = 0"))
    (
        assigned_df.repartition(task_count(spark), *partition_cols)
        .withColumn(
            "value", when(expr(_IS_BUNDLE), bundle_line).otherwise(col("raw_line"))
        )
        .sortWithinPartitions(*partition_cols, "file_name", "line_no")
        .selectExpr(*under, "holder AS file_name", "piece", "value")
        .write.partitionBy(*under, "file_name", "piece")
        .text(output_dir)
    )


def _is_chunked(spark: SparkSession, path: str) -> bool:
    return StoragePath(spark, path).contains("file_name=*")


def _decoded_file_name_sql(spark: SparkSession, path: str) -> str:
    """Return SQL for ``file_name`` relative to ``path``. Spark percent-encodes paths but leaves ``+`` unescaped."""
    depth = len(re.findall("[^/]+", StoragePath(spark, path).qualified()))
    relative_path_sql = (
        f"regexp_replace(_metadata.file_path, '^([^/]++/++){{1,{depth}}}', '')"
    )
    return f"url_decode(replace({relative_path_sql}, '+', '%2B')) AS file_name"


def _is_split_start(split_id: Column) -> Column:
    """Flag the first row of each input split that a task scans.

    The text source has no line numbers, and the CSV source, which can skip headers, also drops blank lines.
    """

    def flag_split_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = None
        for batch in batches:
            split_ids = batch.to_numpy()
            yield pa.array(
                np.r_[split_ids[0] != previous_id, split_ids[1:] != split_ids[:-1]]
            )
            previous_id = split_ids[-1]

    # Mark the UDF nondeterministic so that downstream filters are not pushed down past it.
    return arrow_udf(flag_split_starts, "boolean").asNondeterministic()(split_id)


def _unpack_bundles(chunks_df: DataFrame) -> DataFrame:
    """Decode the bundled lines of a chunked scan, adding their ``bundle`` and a ``begins_file`` flag."""
    return chunks_df.filter(_IS_BUNDLE).selectExpr(
        f"url_decode(nullif({_ENCODED_NAME}, '')) AS file_name",
        f"{_BUNDLED_TEXT} AS raw_line",
        "file_name AS bundle",
        f"{_IS_FILE_START} AS begins_file",
    )


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"value string, {_CHUNK_FIELDS}").text(path)


def _scan(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame | None]:
    """Return the lines of standalone files and the lines of bundled files (None if the layout is not chunked).

    Standalone lines include their input ``split`` and an ``opens_file`` flag for the first split of a file.
    """
    if _is_chunked(spark, path):
        chunks_df = _read_chunks(spark, path)
        text_df = chunks_df.filter(f"NOT {_IS_BUNDLE}")
        bundled_df = _unpack_bundles(chunks_df)
        name_sql = "file_name"
        chunk_sql = "piece"
    else:
        text_df = spark.read.text(path, recursiveFileLookup=True)
        bundled_df = None
        name_sql = _decoded_file_name_sql(spark, path)
        chunk_sql = "'0'"
    standalone_df = text_df.selectExpr(
        name_sql,
        "value AS raw_line",
        _NO_BUNDLE,
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        f"_metadata.file_block_start = 0 AND {chunk_sql} = '0' AS opens_file",
    )
    return standalone_df, bundled_df


def read_lines(spark: SparkSession, path: str, with_bundle: bool = False) -> DataFrame:
    """Read every line under ``path`` without trimming.

    ``with_bundle`` adds a ``bundle`` column, null for standalone files. Filtering on it prunes the other bundles.
    """
    columns = ["file_name", "raw_line", *(["bundle"] if with_bundle else [])]
    standalone_df, bundled_df = _scan(spark, path)
    return (
        standalone_df.select(columns)
        if bundled_df is None
        else standalone_df.select(columns).union(bundled_df.select(columns))
    )


def split_off_headers(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Split the files under ``path`` into their first lines and all remaining lines, without a shuffle."""
    (lines_df, bundled_df), is_first, columns = (
        _scan(spark, path),
        _is_split_start(col("split")),
        ["file_name", "raw_line"],
    )
    headers_df = (
        lines_df.filter("opens_file")
        .withColumn("is_first", is_first)
        .filter("is_first")
        .select(columns)
    )
    body_df = (
        lines_df.withColumn("is_first", is_first)
        .filter("NOT (is_first AND opens_file)")
        .select(columns)
    )
    if bundled_df is not None:
        headers_df = headers_df.union(bundled_df.filter("begins_file").select(columns))
        body_df = body_df.union(bundled_df.filter("NOT begins_file").select(columns))
    return headers_df, body_df


def list_files(spark: SparkSession, path: str, with_bundle: bool = False) -> DataFrame:
    """List the ``file_name`` of each non-empty file under ``path``. Only bundles have their content read.

    ``with_bundle`` adds a ``bundle`` column, null for standalone files.
    """
    reader = spark.read.format("binaryFile")
    if _is_chunked(spark, path):
        schema = f"path string, modificationTime timestamp, length bigint, content binary, {_CHUNK_FIELDS}"
        standalone_df = (
            reader.schema(schema)
            .load(path)
            .filter(f"NOT {_IS_BUNDLE}")
            .selectExpr("file_name", _NO_BUNDLE)
        )
        files_df = standalone_df.union(
            _unpack_bundles(_read_chunks(spark, path)).select("file_name", "bundle")
        )
    else:
        files_df = reader.load(path, recursiveFileLookup=True).selectExpr(
            _decoded_file_name_sql(spark, path), _NO_BUNDLE
        )
    return (files_df if with_bundle else files_df.drop("bundle")).distinct()


def lines_with_paths(text_df: DataFrame) -> DataFrame:
    """Select ``file_path`` and ``raw_line`` from a text scan or stream. Bundled file paths are ``<bundle>#<name>``."""
    in_bundle = f"contains(_metadata.file_path, '/piece={_BUNDLE}/')"
    return text_df.selectExpr(
        f"if({in_bundle}, _metadata.file_path || '#' || {_ENCODED_NAME}, _metadata.file_path) AS file_path",
        f"if({in_bundle}, {_BUNDLED_TEXT}, value) AS raw_line",
    )
