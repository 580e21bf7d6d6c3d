"""A sort-based as-of join that splits skewed keys across tasks.

Requests and versions are unioned into one timeline, and versions are forward-filled onto requests. Sampled
boundaries range-partition the timeline into slices, splitting a key or even a single timestamp if needed. The
version in effect at a boundary is replicated into the following slices, so each can be filled independently.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, struct

from bellfield.functions.columns import named, quoted
from bellfield.parallelism import group_limit

# Range boundaries are sent to every task, so cap their size at 8 MB.
MAX_RANGE_BOUNDARIES = 1 << 18
_SORT_COLUMNS = ["key", "time", "kind", "id"]
_VERSION, _REQUEST = 0, 1


@dataclass
class Timeline:
    """A DataFrame with the names of its integer join key, time and unique integer id columns."""

    rows: DataFrame
    key: str
    time: str
    id: str

    def events(self, kind: int, payload_col: str) -> DataFrame:
        sort_cols = named(
            key=quoted(self.key),
            time=quoted(self.time),
            kind=str(kind),
            id=quoted(self.id),
        )
        return self.rows.select(*sort_cols, struct("*").alias(payload_col))


def _encode_sort_keys(columns: Sequence[pa.Array]) -> np.ndarray:
    """Encode each row of the integer and time columns as an order-preserving byte string."""
    signed = np.column_stack(
        [column.cast(pa.int64()).fill_null(0).to_numpy() for column in columns]
    )
    unsigned = signed.view(np.uint64) ^ np.uint64(1 << 63)
    return np.ascontiguousarray(unsigned, ">u8").view(f"S{8 * len(columns)}").ravel()


def _make_range_partitioner(boundaries: np.ndarray) -> Callable[..., Column]:
    """Return a UDF that counts the boundaries at or before each row, comparing only the sort key prefix passed in."""

    def find_slice_ids(*columns: pa.Array) -> pa.Array:
        sort_keys = _encode_sort_keys(columns)
        return pa.array(
            np.searchsorted(
                boundaries.astype(sort_keys.dtype, copy=False), sort_keys, side="right"
            )
        )

    return arrow_udf(find_slice_ids, "bigint")


def _range_partition_events(
    versions_df: DataFrame, requests_df: DataFrame, slice_rows: int | None
) -> DataFrame:
    """Return all events with their ``slice`` id, plus at most one carried-forward version per slice."""
    events_df = versions_df.unionByName(requests_df, allowMissingColumns=True)
    n_events = events_df.count()
    slice_rows = slice_rows or group_limit(events_df.sparkSession, n_events)
    if n_events <= 2 * slice_rows:
        return events_df.withColumn("slice", lit(0))

    # Sampled boundaries give uneven slices, so target a fraction of the per-task row limit.
    fraction = min(1.0, 8 / slice_rows, MAX_RANGE_BOUNDARIES / 2 / n_events)
    sampled_keys = (
        events_df.select(*_SORT_COLUMNS)
        .sample(fraction=fraction, seed=0)
        .limit(MAX_RANGE_BOUNDARIES)
        .toArrow()
    )
    partitioner = _make_range_partitioner(
        np.sort(_encode_sort_keys(sampled_keys.columns))
    )
    carryover_df = (
        versions_df.withColumn("slice", partitioner(*_SORT_COLUMNS))
        .groupBy("slice")
        .agg(
            *named(
                last="max_by(struct(key, time, kind, id, version), struct(key, time, id))"
            )
        )
        .select("slice", "last.*")
        .withColumn("key_end", partitioner("key"))
        .selectExpr(
            "*",
            "coalesce(lead(slice) OVER (PARTITION BY key ORDER BY slice), key_end) AS reach",
        )
        .filter("reach > slice")
        .selectExpr(
            *_SORT_COLUMNS, "version", "explode(sequence(slice + 1, reach)) AS slice"
        )
    )
    return events_df.withColumn("slice", partitioner(*_SORT_COLUMNS)).unionByName(
        carryover_df, allowMissingColumns=True
    )


def join_as_of(
    requests: Timeline, versions: Timeline, slice_rows: int | None = None
) -> DataFrame:
    """Add a ``version`` struct to each request: the latest row with the same key at or before the request time.

    Ties on time are broken by highest id. ``version`` is null if there is no match or the key or time is null.
    """
    valid_versions_df = versions.events(_VERSION, "version").filter(
        "key IS NOT NULL AND time IS NOT NULL"
    )
    forward_fill_sql = """last(version, true) OVER (
        PARTITION BY key, slice ORDER BY time, kind, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
    return (
        _range_partition_events(
            valid_versions_df, requests.events(_REQUEST, "request"), slice_rows
        )
        .selectExpr("kind", "request", f"{forward_fill_sql} AS version")
        .filter(f"kind = {_REQUEST}")
        .select("request.*", "version")
    )
