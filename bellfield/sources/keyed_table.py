"""A Parquet table that supports idempotent batch upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, row_number
from pyspark.sql.types import StructType

from bellfield.sources.storage import Journal, StoragePath

# An older part is compacted only if its size is at most this multiple of the combined size of the newer parts.
TIER_RATIO = 2


class KeyedTable:
    """A merge-on-read table: upserts write only the incoming rows, and reads return the latest row per key.

    Once there are ``max_parts`` parts, the next upsert runs size-tiered compaction on the newest ones, so a large part
    is rewritten only when later changes reach a comparable size. Each batch is committed atomically.
    Superseded parts stay on disk because a reader may still be using them; ``parts`` lists the active directories.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_parts: int = 16
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = keys
        self._max_parts = max_parts
        self._journal = Journal(spark, f"{path}/commits")

    def parts(self) -> list[str]:
        """Return the part directories referenced by the latest commit."""
        _, commit = self._journal.latest()
        return (
            [self._part(batch_id) for batch_id in commit["batches"]] if commit else []
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        _, commit = self._journal.latest()
        if commit is None:
            raise FileNotFoundError(f"no batch has been written to {self._path} yet")
        df = self._read_parts(commit, commit["batches"])
        return (df if len(commit["batches"]) == 1 else self._newest(df)).drop("_batch")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have at most one row per key. Replaying a committed batch changes nothing."""
        self._commit(df, batch_id, keep_others=True)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df``. Replaying a committed batch changes nothing."""
        self._commit(df, batch_id, keep_others=False)

    def _commit(self, df: DataFrame, batch_id: int, keep_others: bool) -> None:
        last_batch_id, commit = self._journal.latest()
        if batch_id <= last_batch_id:
            # Force evaluation: a stateful stream only saves its state when the batch is evaluated.
            df.write.format("noop").mode("overwrite").save()
            return
        part_df = df.withColumn("_batch", expr(f"{batch_id:d}L"))
        active_batch_ids = commit["batches"] if commit and keep_others else []
        if len(active_batch_ids) >= self._max_parts:
            n_retained = self._count_large_parts(active_batch_ids)
            part_df = self._newest(
                self._read_parts(commit, active_batch_ids[n_retained:]).unionByName(
                    part_df
                )
            )
            active_batch_ids = active_batch_ids[:n_retained]
        part_df.write.parquet(self._part(batch_id), mode="overwrite")
        self._journal.record(
            batch_id,
            {
                "batches": [*active_batch_ids, batch_id],
                "schema": part_df.schema.jsonValue(),
            },
        )

    def _part(self, batch_id: int) -> str:
        return f"{self._path}/parts/{batch_id:012d}"

    def _count_large_parts(self, batch_ids: list[int]) -> int:
        """Count the oldest parts to exclude from compaction. The newest two are always compacted."""
        sizes = [
            StoragePath(self._spark, self._part(batch_id)).size()
            for batch_id in batch_ids
        ]
        n_retained = max(len(sizes) - 2, 0)
        while n_retained and sizes[n_retained - 1] <= TIER_RATIO * sum(
            sizes[n_retained:]
        ):
            n_retained -= 1
        return n_retained

    def _read_parts(self, commit: dict, batch_ids: list[int]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(*map(self._part, batch_ids))

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("_batch"))
        )
        return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
