"""Start streaming jobs, and backfill them by replaying a table as a series of file deliveries."""

import threading
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from bellfield.functions.columns import quoted
from bellfield.settings import overriding
from bellfield.sources.storage import StoragePath, scratch_folder
from bellfield.sources.text_files import export_lines, lines_with_paths

N_DELIVERIES = 3
BATCH_BYTES_PER_CORE = 128 << 20
# Each state partition adds a commit per micro-batch, which is not worth the overhead for a few thousand keys.
SMALL_STATE_PARTITIONS = 2
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_start_lock = threading.Lock()


@dataclass
class StreamJob:
    """A streaming DataFrame and its ``foreachBatch`` handler.

    The last batch may be replayed after a restart, so ``handle`` must be idempotent per batch id. ``state`` describes
    the state Spark keeps for the job: none, small, or large (growing with the data).
    """

    rows: DataFrame
    handle: Callable[[DataFrame, int], None]
    output_mode: str = "append"
    state: Literal["none", "small", "large"] = "none"

    def start(
        self, checkpoint_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, with a ``trigger_interval`` such as '1 minute' or else with ``availableNow``.

        Batch ids come from the checkpoint, so keep or reset the checkpoint and the job's output together.
        Large state is stored in RocksDB rather than on the heap, unless the session configures its own state store.
        """
        spark = self.rows.sparkSession
        conf_by_state_size = {
            "none": {},
            "small": {"spark.sql.shuffle.partitions": str(SMALL_STATE_PARTITIONS)},
            "large": {_STATE_STORE: spark.conf.get(_STATE_STORE, _ROCKSDB)},
        }
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.handle)
            .trigger(**trigger)
        )
        # A streaming query copies the session config when it starts.
        with _start_lock, overriding(spark, conf_by_state_size[self.state]):
            return writer.start(checkpointLocation=checkpoint_path)


def _bounded_reader(
    spark: SparkSession, max_bytes_per_batch: int | None
) -> DataStreamReader:
    """Return a reader that batches whole files up to a byte limit, by default ``BATCH_BYTES_PER_CORE`` per core."""
    max_bytes = (
        max_bytes_per_batch
        or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    )


def read_line_stream(
    spark: SparkSession, input_dir: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_path`` and ``raw_line`` from text files that arrive anywhere under ``input_dir``."""
    return lines_with_paths(_bounded_reader(spark, max_bytes_per_batch).text(input_dir))


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files that arrive anywhere under ``input_dir``."""
    return _bounded_reader(spark, max_bytes_per_batch).schema(schema).parquet(input_dir)


def _with_delivery(df: DataFrame, key_col: str, n_deliveries: int) -> DataFrame:
    return df.withColumn(
        "delivery", expr(f"pmod(xxhash64({quoted(key_col)}), {n_deliveries:d})")
    )


def _replay_deliveries(
    spark: SparkSession,
    work_dir: str,
    empty_writer: DataFrameWriter,
    create_job: Callable[[str], StreamJob],
) -> None:
    """Move the staged deliveries into the inbox one by one, restarting the job from its checkpoint for each.

    If none are staged, ``empty_writer`` writes an empty delivery so that the job still publishes an empty result.
    """
    staging_dir = StoragePath(spark, f"{work_dir}/staged")
    inbox_dir = StoragePath(spark, f"{work_dir}/inbox")
    if not staging_dir.contains("delivery=*"):
        empty_writer.save(f"{staging_dir.path}/delivery=0")
    job = None
    for name in staging_dir.names("delivery=*"):
        (staging_dir / name).move_to(inbox_dir / name)
        job = job or create_job(inbox_dir.path)
        job.start(f"{work_dir}/checkpoint").awaitTermination()


def replay_table(
    df: DataFrame,
    key_col: str,
    job_factory: Callable[[DataFrame], StreamJob],
    n_deliveries: int = N_DELIVERIES,
    max_bytes_per_batch: int | None = None,
) -> None:
    """Backfill a streaming job with all rows of a table. The deliveries and their checkpoint are deleted afterwards.

    Rows with the same ``key_col`` value arrive in the same delivery; no ordering is guaranteed.
    A large delivery is processed in several micro-batches.
    """
    spark = df.sparkSession

    def create_job(inbox_dir: str) -> StreamJob:
        return job_factory(
            read_table_stream(spark, inbox_dir, df.schema, max_bytes_per_batch)
        )

    with scratch_folder(spark, "replay") as work_dir:
        _with_delivery(df, key_col, n_deliveries).write.partitionBy("delivery").parquet(
            f"{work_dir}/staged"
        )
        _replay_deliveries(
            spark, work_dir, df.limit(0).write.format("parquet"), create_job
        )


def replay_files(
    lines_df: DataFrame,
    job_factory: Callable[[DataFrame], StreamJob],
    n_deliveries: int = N_DELIVERIES,
) -> None:
    """Backfill a streaming job like ``replay_table``, delivering a table of lines as text files."""
    spark = lines_df.sparkSession
    empty_writer = lines_df.select("raw_line").limit(0).write.format("text")
    with scratch_folder(spark, "replay") as work_dir:
        export_lines(
            _with_delivery(lines_df, "file_name", n_deliveries),
            f"{work_dir}/staged",
            under=["delivery"],
        )
        _replay_deliveries(
            spark,
            work_dir,
            empty_writer,
            lambda inbox_dir: job_factory(read_line_stream(spark, inbox_dir)),
        )
