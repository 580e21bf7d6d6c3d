"""Turning the rows of a table of named networks into model folders, and such folders back into tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from bellfield.ml.model import GaussianNetworkModel, load_model
from bellfield.operators.stored_networks import with_load_status
from bellfield.sources.storage import StoragePath, new_folder
from bellfield.sources.tables import NETWORK_FIELDS, table_from_rows, write_in_batches

MODELS_PER_WAVE = 16
# The name is percent-encoded in the folder's name, and Spark encodes the path once more.
_MODEL_NAME_SQL = "url_decode(url_decode(regexp_extract(_metadata.file_path, '/model-([^/]*)/[^/]+/[^/]+$'))) AS model_name"


def _model_path(folder: str, name: str) -> str:
    return f"{folder}/model-{quote(name, safe='')}"


def _map_concurrently[T](
    rows: DataFrame, handle: Callable[[Row], T]
) -> Iterator[list[T]]:
    """Handle rows concurrently, holding only one wave of them and of their results at a time."""
    handle = inheritable_thread_target(rows.sparkSession)(handle)
    with ThreadPoolExecutor(MODELS_PER_WAVE) as pool:
        for wave in batched(rows.toLocalIterator(), MODELS_PER_WAVE):
            yield list(pool.map(handle, wave))


def export_models(
    catalog: DataFrame, folder: str, overwrite: bool = False, centers: str = "lists"
) -> int:
    """Save each sound row to ``<folder>/model-<name>``, with centres as 'lists' or 'vectors'; returns how many."""
    spark = catalog.sparkSession

    def export(row: Row) -> None:
        writer = (
            GaussianNetworkModel.fromRow(row)
            .write()
            .session(spark)
            .option("centers", centers)
        )
        (writer.overwrite() if overwrite else writer).save(
            _model_path(folder, row.model_name)
        )

    sound = with_load_status(catalog, GaussianNetworkModel.__name__).filter(
        "status = 'ok'"
    )
    return sum(map(len, _map_concurrently(sound, export)))


def _read_metadata(spark: SparkSession, folder: str) -> DataFrame:
    if not StoragePath(spark, folder).contains("model-*"):
        return table_from_rows(spark, "model_name string, metadata string", [])
    texts = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="part-00000"
    )
    return texts.selectExpr(_MODEL_NAME_SQL, "value AS metadata")


def read_exported_models(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog again, from an export with centres as lists. Executors read the folders, however many there are.

    A folder of another class or with broken numbers fails the read.
    """
    if StoragePath(spark, folder).contains("model-*"):
        reader = spark.read.schema(NETWORK_FIELDS).options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        numbers = reader.parquet(folder).selectExpr(_MODEL_NAME_SQL, "*")
    else:
        numbers = table_from_rows(spark, f"model_name string, {NETWORK_FIELDS}", [])
    models = _read_metadata(spark, folder).join(numbers, "model_name", "full")
    checked = with_load_status(
        models, f"{GaussianNetworkModel.__module__}.{GaussianNetworkModel.__name__}"
    )
    refusal = raise_error(
        format_string("model %s cannot be loaded: %s", "model_name", "status")
    )
    return checked.filter(when(col("status") == "ok", True).otherwise(refusal)).drop(
        "status"
    )


def describe_exported_models(
    spark: SparkSession,
    folder: str,
    describe: Callable[[GaussianNetworkModel], DataFrame],
    schema: str,
) -> DataFrame:
    """Load each model of an export, and gather the tables that ``describe`` makes of them, after ``model_name``."""

    def described(row: Row) -> DataFrame:
        table = describe(load_model(spark, _model_path(folder, row.model_name)))
        return table.select(lit(row.model_name).alias("model_name"), "*")

    waves = _map_concurrently(
        _read_metadata(spark, folder).select("model_name"), described
    )
    tables = (reduce(DataFrame.union, wave) for wave in waves)
    return write_in_batches(
        spark,
        tables,
        f"model_name string, {schema}",
        new_folder(spark, "described-models"),
    )
