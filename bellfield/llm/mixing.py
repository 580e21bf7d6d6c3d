"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's token target, those closest in relative entropy to a uniform rate of 1
are ``min(max_copies, exp(tilt * size))``, with one exponential tilt per source. The tilts minimize a convex dual.
Each Newton step runs one Spark aggregation, and the driver holds only a few numbers per source.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    greatest,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from bellfield.errors import InvalidSettingsError, ConvergenceError
from bellfield.llm.batches import split_batches_by_bytes, flatten_binary_array
from bellfield.llm.frames import to_utf8_bytes
from bellfield.sources.storage import materialize, scratch_tables
from bellfield.sources.tables import collect_at_most, table_from_columns

# Tables with one row per source are broadcast, so the number of sources is capped.
MAX_SOURCES = 1_000_000
MAX_STEPS = 200
BATCH_BYTES = 1 << 20
# Rounding is retried up to this many times while a stratum's relative token error exceeds the tolerance.
MAX_ROUNDING_RETRIES = 8
TOKEN_TOLERANCE = 1e-3

type Weights = Mapping[str | None, float] | Callable[
    [list[str | None]], Sequence[float]
]


def word_count(text_col: str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = [np.zeros(0, dtype=np.int64)]
        for batch in split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", BATCH_BYTES
        ):
            data, offsets = flatten_binary_array(batch["text"])
            after_separator = np.append(
                True, (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
            )
            in_word = ~after_separator[1:]
            after_separator[offsets] = True
            counts.append(
                np.diff(
                    np.searchsorted(
                        np.flatnonzero(in_word & after_separator[:-1]), offsets
                    )
                )
            )
        return pa.array(np.concatenate(counts))

    return count(to_utf8_bytes(text_col))


def allocate_budget(
    budget: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate a budget by weight, capping each allocation at its limit and redistributing the excess."""
    is_capped = np.zeros(len(weights), dtype=bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        shares = np.where(
            is_capped,
            limits,
            weights * (budget - limits[is_capped].sum()) / (uncapped_weight or 1.0),
        )
        if not (shares > limits).any():
            return shares
        is_capped |= shares > limits


def _sampling_rate(max_copies: int) -> Column:
    exponent = when(col("size") > 0, col("tilt") * col("size")).otherwise(0.0)
    return least(exp(exponent), lit(float(max_copies)))


def _join_source_stats(rows: DataFrame, stats: DataFrame) -> DataFrame:
    stats = stats.withColumnRenamed("source", "known_source")
    return rows.join(
        broadcast(stats), col("source").eqNullSafe(col("known_source"))
    ).drop("known_source")


def _compute_expected_tokens(
    histogram: DataFrame, sources: np.ndarray, tilts: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each source's expected token count and its derivative with respect to the tilt in one aggregation."""
    schema = "number long, source string, tilt double"
    tilts_df = table_from_columns(
        histogram.sparkSession,
        schema,
        number=range(len(tilts)),
        source=sources,
        tilt=tilts,
    )
    tokens = col("count") * col("size") * _sampling_rate(max_copies)
    slope = when(
        col("tilt") * col("size") <= math.log(max_copies), tokens * col("size")
    ).otherwise(0.0)
    sums = (
        _join_source_stats(histogram, tilts_df)
        .groupBy("number")
        .agg(F.sum(tokens), F.sum(slope))
    )
    _, expected, slopes = sums.toArrow().sort_by("number").columns
    return expected.to_numpy(), slopes.to_numpy()


def _solve_tilts(
    histogram: DataFrame,
    sources: np.ndarray,
    sizes: np.ndarray,
    targets: np.ndarray,
    max_copies: int,
) -> np.ndarray:
    """Solve for the tilts at which the dual's gradient (expected tokens minus target) is zero.

    Newton's method is applied to the log of the expected token count, which is nearly linear. The root is bracketed
    by 0 and the tilt that one-token documents would need; a step outside the current bracket falls back to
    bisection. A source whose target is zero or its maximum supply gets an infinite tilt.
    """
    tilts = np.where(targets > 0, np.inf, -np.inf)
    unsolved = np.flatnonzero((targets > 0) & (targets < max_copies * sizes))
    tilts[unsolved] = 0.0
    low, high = np.sort(
        [tilts[unsolved], np.log(targets[unsolved] / sizes[unsolved])], axis=0
    )
    for _ in range(MAX_STEPS):
        if not len(unsolved):
            return tilts
        current = tilts[unsolved]
        target = targets[unsolved]
        expected, slopes = _compute_expected_tokens(
            histogram, sources[unsolved], current, max_copies
        )
        low = np.where(expected < target, current, low)
        high = np.where(expected > target, current, high)
        with np.errstate(divide="ignore", invalid="ignore"):
            newton = current + np.log(target / expected) * expected / slopes
        next_tilts = np.where(
            (low <= newton) & (newton <= high), newton, (low + high) / 2
        )
        unconverged = ~np.isclose(expected, target, rtol=1e-6, atol=0.01)
        unsolved = unsolved[unconverged]
        low = low[unconverged]
        high = high[unconverged]
        tilts[unsolved] = next_tilts[unconverged]
    raise ConvergenceError(
        f"the rates of {len(unsolved)} sources had not settled after {MAX_STEPS} steps"
    )


def round_sampling_rates(
    rates: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Round sampling rates to integer copy counts, keeping the token total close to its expected value.

    Documents are rounded up greedily in Pareto sampling order (Rosén, 1997). With uniform ``draws``, each inclusion
    probability is roughly the rate's fractional part. Documents that exceed the remaining budget are skipped. This can
    leave a shortfall only a large document can fill, so retries preselect each of the first few skipped documents.
    """
    copies, fractions = np.divmod(rates, 1.0)
    eligible = np.flatnonzero(fractions > 0)
    log_odds = (
        np.log(draws / (1 - draws))[eligible]
        - np.log(fractions[eligible])
        + np.log1p(-fractions[eligible])
    )
    pareto_order = eligible[np.argsort(log_odds, kind="stable")].tolist()
    row_sizes = sizes.tolist()

    def select_greedily(selected: set[int]) -> tuple[float, set[int]]:
        remaining = float(fractions @ sizes) - sum(row_sizes[row] for row in selected)
        for row in pareto_order:
            if row_sizes[row] <= remaining and row not in selected:
                selected.add(row)
                remaining -= row_sizes[row]
        return abs(remaining), selected

    error, selected = select_greedily(set())
    for skipped_row in [row for row in pareto_order if row not in selected][
        :MAX_ROUNDING_RETRIES
    ]:
        if error > TOKEN_TOLERANCE * (rates @ sizes):
            error, selected = min(
                (error, selected), select_greedily({skipped_row}), key=itemgetter(0)
            )
    copies[list(selected)] += 1
    return copies.astype(np.int64)


def _round_stratum(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("doc_id", "ascending"), ("size", "ascending")])
    copies = round_sampling_rates(
        *(rows[name].to_numpy() for name in ("rate", "size", "draw"))
    )
    return rows.drop_columns(["stratum", "draw"]).append_column(
        "copies", pa.array(copies)
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
    stratum_size: int = 1024,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Compute per-document copy counts for a corpus of ``budget`` times the input tokens, split by ``weights``.

    ``weights`` maps sources to weights (0 if absent), or is a function of the sources in code point order, nulls last.
    ``size`` is a row's token count and defaults to the word count of ``text``. Documents are capped at ``max_copies``,
    and a source's shortfall is redistributed to the others. Rates are rounded within random strata of each source, so
    a large source is never shuffled to a single task. The result depends on the seed but not on the partitioning.

    Returns per row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate``, ``copies`` and ``taken``.
    Null is treated as its own source. Null or negative sizes become 0, and zero-token rows get one copy. Duplicate rows
    are counted and returned separately; rows with a null id are dropped. Empty input returns no rows. Rounding ties
    go to the smaller id. Texts are never truncated, and other columns are ignored.
    """
    if not 0 <= budget < math.inf or max_copies < 1 or stratum_size < 1:
        raise InvalidSettingsError(
            "budget must be finite and not negative, max_copies and stratum_size at least 1"
        )
    spark = documents.sparkSession
    doc_sizes = documents.filter(col(id_col).isNotNull()).select(
        col(id_col).cast("long").alias("doc_id"),
        col(source_col).cast("string").alias("source"),
        greatest(
            (word_count("text") if size is None else size).cast("long"), lit(0)
        ).alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    with scratch_tables(spark, "mixing") as materialize_scratch:
        histogram = materialize_scratch(doc_sizes.groupBy("source", "size").count())
        totals = histogram.groupBy("source").agg(
            F.sum(col("size") * col("count")), F.sum("count")
        )
        totals = sorted(
            collect_at_most(totals, MAX_SOURCES, "sources"),
            key=lambda row: (row[0] is None, row[0]),
        )
        sources = [row[0] for row in totals]
        sizes = np.array([row[1] for row in totals], dtype=np.int64)
        shares = np.array(
            (
                weights(sources)
                if callable(weights)
                else [weights.get(name, 0) for name in sources]
            ),
            float,
        )
        if (
            len(shares) != len(sources)
            or not (np.isfinite(shares) & (shares >= 0)).all()
        ):
            raise InvalidSettingsError(
                "each source needs a finite weight that is not negative"
            )
        targets = allocate_budget(
            budget * sizes.sum(), shares, max_copies * sizes.astype(float)
        )
        tilts = _solve_tilts(
            histogram, np.array(sources, dtype=object), sizes, targets, max_copies
        )
    source_stats = table_from_columns(
        spark,
        "source string, source_size long, target double, tilt double, n_strata long",
        source=sources,
        source_size=sizes,
        target=targets,
        tilt=tilts,
        n_strata=[-(-row[2] // stratum_size) for row in totals],
    )
    doc_rates = _join_source_stats(doc_sizes, source_stats).select(
        *doc_sizes.columns,
        "source_size",
        "target",
        _sampling_rate(max_copies).alias("rate"),
        pmod(xxhash64("doc_id"), col("n_strata")).alias("stratum"),
        (
            (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2.0**52
        ).alias("draw"),
    )
    schema = "doc_id long, source string, size long, source_size long, target double, rate double, copies long"
    doc_copies = doc_rates.groupBy("source", "stratum").applyInArrow(
        _round_stratum, schema
    )
    return doc_copies.withColumn("taken", col("size") * col("copies"))
