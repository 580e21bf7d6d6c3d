"""Exact per-group medians that tolerate heavy key skew.

A regular group is sorted in one task. For a hot group, fixed-size samples first bracket the median.
Clamping every value to that bracket preserves the median but leaves so few distinct values that Spark's exact
median, which keeps a count per distinct value, can merge them across tasks. Sampling only determines the
bracket, which is then validated with counts over all values.
"""

import math

from pyspark.sql import DataFrame

from bellfield.functions.columns import named, quoted
from bellfield.operators.hot_groups import HotGroups, find_hot_groups
from bellfield.sources.storage import materialize, persisted, scratch_tables

SAMPLE_SIZE = 250_000
QUANTILE_STEPS = 1000
# For a sample of m values, the relative rank error exceeds MARGIN / sqrt(m) with probability below exp(-2 * MARGIN^2).
BRACKET_MARGIN = 4
# A bracket spans both margins and up to five quantile steps, which is less than this fraction of the previous bracket.
NARROWING_FACTOR = 1 / 40

_MOMENTS = {
    "n": "count(*)",
    "mean": "avg(value)",
    "root_mean_square": "sqrt(avg(value * value))",
}


def _median_sql(ascending: str) -> str:
    return f"({ascending}[int((size({ascending}) - 1) / 2)] + {ascending}[int(size({ascending}) / 2)]) / 2"


def _summarize_regular_groups(values_df: DataFrame) -> DataFrame:
    return (
        values_df.repartition("key")
        .groupBy("key")
        .agg(*named(**_MOMENTS, ascending="sort_array(collect_list(value))"))
        .selectExpr("*", f"{_median_sql('ascending')} AS median")
        .selectExpr(
            "*", "sort_array(transform(ascending, v -> abs(v - median))) AS deviations"
        )
        .selectExpr("key", *_MOMENTS, "median", f"{_median_sql('deviations')} AS mad")
    )


def _narrow_brackets(
    values_df: DataFrame, brackets_df: DataFrame, hot: HotGroups, iteration: int
) -> DataFrame:
    """Narrow each bracket around the median, using evenly spaced quantiles of a sample of the values inside it."""
    fraction_sql = f"{SAMPLE_SIZE} / (n_rows * {NARROWING_FACTOR**iteration}d)"
    flagged_df = hot.join(values_df, brackets_df).selectExpr(
        "*",
        "value > low AND value < high AS inside",
        f"rand({iteration << 32}) < {fraction_sql} AS drawn",
    )
    probabilities = ", ".join(
        f"{step / QUANTILE_STEPS}d" for step in range(QUANTILE_STEPS + 1)
    )
    agg_exprs = named(
        n_below="count_if(value <= low)",
        n_inside="greatest(count_if(inside), 1)",
        margin=f"{BRACKET_MARGIN} / sqrt(greatest(count_if(inside AND drawn), 1))",
        ladder=f"percentile_approx(if(inside AND drawn, value, NULL), array({probabilities}), {4 * QUANTILE_STEPS})",
    )
    low_index = f"floor((((n_rows - 1) DIV 2 - n_below) / n_inside - margin) * {QUANTILE_STEPS}) - 1"
    high_index = f"ceil(((n_rows DIV 2 + 1 - n_below) / n_inside + margin) * {QUANTILE_STEPS}) + 1"
    quantiles_df = flagged_df.groupBy("key", "n_rows", "low", "high").agg(*agg_exprs)
    return quantiles_df.selectExpr(
        "key",
        "n_rows",
        f"coalesce(get(ladder, int(greatest(-1, least({low_index}, {QUANTILE_STEPS})))), low) AS low",
        f"coalesce(get(ladder, int(greatest(0, least({high_index}, {QUANTILE_STEPS + 1})))), high) AS high",
    )


def _compute_hot_medians(values_df: DataFrame, hot: HotGroups) -> DataFrame:
    brackets_df = hot.sizes.selectExpr(
        "key", "n_rows", "double('-inf') AS low", "double('inf') AS high"
    )
    median_sql = """if(2 * greatest(count_if(value < low), count_if(value > high)) < count(*),
        median(greatest(low, least(high, value))), raise_error('a bracket missed the median'))"""
    with scratch_tables(values_df.sparkSession, "median-brackets") as checkpoint:
        for iteration in range(
            math.ceil(math.log(hot.limit / hot.largest, NARROWING_FACTOR))
        ):
            brackets_df = checkpoint(
                _narrow_brackets(values_df, brackets_df, hot, iteration)
            )
        return materialize(
            hot.join(values_df, brackets_df)
            .groupBy("key")
            .agg(*named(**_MOMENTS, median=median_sql)),
            "medians",
        )


def _summarize_hot_groups(values_df: DataFrame, hot: HotGroups) -> DataFrame:
    with persisted(values_df):
        summary_df = _compute_hot_medians(values_df, hot)
        with_median_df = hot.join(values_df, summary_df.select("key", "median"))
        mad_df = _compute_hot_medians(
            with_median_df.selectExpr("key", "abs(value - median) AS value"), hot
        )
    return summary_df.join(mad_df.selectExpr("key", "median AS mad"), "key")


def robust_summary(
    df: DataFrame, key: str, value: str, limit: int | None = None
) -> DataFrame:
    """Compute ``n``, ``mean``, ``root_mean_square``, exact ``median`` and ``mad`` of finite values per non-null key.

    ``mad`` is the unscaled median absolute deviation. No task sorts more than ``limit`` values of a group.
    """
    values_df = df.select(*named(key=quoted(key), value=f"double({quoted(value)})"))
    hot = find_hot_groups(values_df, "key", limit)
    if hot is None:
        summary_df = _summarize_regular_groups(values_df)
    else:
        regular_df, hot_df = hot.split(values_df)
        summary_df = _summarize_regular_groups(regular_df).unionByName(
            _summarize_hot_groups(hot_df, hot)
        )
    return summary_df.withColumnRenamed("key", key)
