"""Detect groups that are too large for a single task, so that operators can handle data skew."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from bellfield.functions.columns import named
from bellfield.parallelism import group_limit
from bellfield.sources.storage import materialize, persisted

# With a key and a few numeric columns per hot group, this caps broadcast tables at tens of megabytes.
MAX_BROADCAST_GROUPS = 500_000
N_SALT_BUCKETS = 1024


@dataclass
class HotGroups:
    """Groups with more than ``limit`` rows; ``sizes`` holds each group's key and ``n_rows``."""

    key: str
    limit: int
    largest: int
    n_groups: int
    sizes: DataFrame

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join rows to a narrow lookup table of hot groups, using a broadcast or salted join to avoid skew."""
        if self.n_groups <= MAX_BROADCAST_GROUPS:
            return rows.join(broadcast(lookup), self.key, how)
        # Salt by partition ID, which unlike a random number is stable across task retries.
        salted = rows.withColumn(
            "_salt", expr(f"pmod(spark_partition_id(), {N_SALT_BUCKETS})")
        )
        replicated = lookup.withColumn(
            "_salt", expr(f"explode(sequence(0, {N_SALT_BUCKETS - 1}))")
        )
        return salted.join(
            replicated.hint("shuffle_hash"), [self.key, "_salt"], how
        ).drop("_salt")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those from regular groups and those from hot groups."""
        hot_keys = self.sizes.select(self.key)
        return self.join(rows, hot_keys, "left_anti"), self.join(
            rows, hot_keys, "left_semi"
        )


def find_hot_groups(
    rows: DataFrame, key: str, limit: int | None = None
) -> HotGroups | None:
    """Return the hot groups for a non-null key, or None if there are none. Only partial counts are shuffled."""
    with persisted(rows.groupBy(key).agg(*named(n_rows="count(*)"))) as sizes:
        n_rows, max_size = sizes.selectExpr(
            "coalesce(sum(n_rows), 0)", "coalesce(max(n_rows), 0)"
        ).first()
        limit = limit or group_limit(rows.sparkSession, n_rows)
        if max_size <= limit:
            return None
        hot_sizes = materialize(sizes.filter(f"n_rows > {limit:d}"), "hot-groups")
    return HotGroups(key, limit, max_size, hot_sizes.count(), hot_sizes)
