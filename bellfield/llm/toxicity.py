"""Score texts for toxicity with a weighted lexicon, and learn such a lexicon from labelled texts."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    broadcast,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    log,
    max_by,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from bellfield.llm.frames import map_rows, spread, to_utf8_bytes
from bellfield.llm.lexicon import Lexicon, Matcher, fold, length_factor
from bellfield.sources.storage import scratch_tables

STEM_LENGTHS = (4, 5, 6, 7, 8)
MAX_TERM_LENGTH = 64
MAX_BUFFERED_WORDS = 1 << 18
# Term selection thresholds: minimum number of toxic texts (support) and toxic-to-clean frequency ratio (lift).
MIN_SUPPORT = 3
MIN_LIFT = 12.0
SKETCH_SIZE = 4
SKETCH_SHINGLE_LENGTH = 5
GRADIENT_STEPS = 600
L2_PENALTY = 0.002
L1_PENALTY = 0.02
_EXAMPLES_SCHEMA = (
    "toxic boolean, weight double, words string, n_distinct long, sketch array<long>"
)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def toxicity(text_col: str, lexicon: Lexicon = Lexicon()) -> Column:
    """Return the probability, from 0 to 1, that each text is toxic. Texts are scored without truncation.

    Null and empty texts are scored on the bias alone. The score depends only on the text, so duplicates score the same.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon.weights, lexicon.exceptions)
        weights = list(lexicon.weights.values())

        def score_terms(text: pa.Scalar) -> float:
            normalised = fold(text.as_py().decode(errors="replace"))
            return sum(
                weights[term] for term in matcher.find(normalised)
            ) * length_factor(normalised, lexicon.pivot)

        for texts in batches:
            yield pa.array(
                _sigmoid(lexicon.bias + np.fromiter(map(score_terms, texts), float))
            )

    return score(to_utf8_bytes(text_col))


def _sample_labels(labels: DataFrame, max_per_class: int) -> DataFrame | None:
    """Sample up to ``max_per_class`` ids per ``toxic`` class by hash, with the inverse sampling rate as ``weight``."""
    class_sizes = dict(labels.groupBy("toxic").count().collect())
    if len(class_sizes) < 2:
        return None
    uniform_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    clean, toxic = (
        labels.filter(
            (col("toxic") == label) & (uniform_hash < 2 * max_per_class / size)
        )
        .orderBy(uniform_hash)
        .limit(max_per_class)
        .withColumn("weight", lit(max(1.0, size / max_per_class)))
        for label, size in sorted(class_sizes.items())
    )
    return clean.union(toxic)


def _compute_minhash_sketch(words: list[bytes]) -> list[int]:
    """Compute a one-permutation MinHash sketch of a text's shingles, using ``SKETCH_SIZE`` buckets."""
    shingles = map(
        b" ".join,
        zip(
            *(
                words[offset:]
                for offset in range(min(SKETCH_SHINGLE_LENGTH, len(words)))
            )
        ),
    )
    hashes = np.sort(
        np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64).view(np.int64)
    )
    return hashes[np.unique(hashes % SKETCH_SIZE, return_index=True)[1]].tolist() or [0]


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep only the examples that have the smallest key in their class for every one of their MinHash values.

    Otherwise every word of one toxic text with many variants would look toxic, and crowd out the real terms.
    """
    hashes = examples.select(
        "key",
        "toxic",
        F.size("sketch").alias("n_values"),
        explode("sketch").alias("value"),
    )
    min_keys = hashes.groupBy("toxic", "value").agg(
        F.min(struct("key", "n_values")).alias("winner")
    )
    retained_keys = (
        min_keys.groupBy("winner")
        .count()
        .filter("count = winner.n_values")
        .select("winner.key")
    )
    return examples.join(broadcast(retained_keys), "key", "left_semi").drop("sketch")


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select the words and stems most strongly associated with the toxic class.

    Among terms that match the same words only the most specific is kept, so "pathetic" does not make "path" toxic.
    """

    def count_words(rows: Iterator[tuple]) -> Iterator[tuple]:
        while True:
            clean, toxic = Counter(), Counter()
            for is_toxic, words in rows:
                (toxic if is_toxic else clean).update(set(words.split()))
                if len(clean) + len(toxic) > MAX_BUFFERED_WORDS:
                    break
            if not clean and not toxic:
                return
            yield from (
                (word, toxic.get(word, 0), clean.get(word, 0))
                for word in clean.keys() | toxic.keys()
            )

    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    class_totals = dict(
        examples.groupBy("toxic").agg(F.sum("n_distinct") + 1).collect()
    )
    counts = map_rows(
        spread(examples.select("toxic", "words")),
        count_words,
        "word string, toxic long, clean long",
    )
    stems = (
        when(length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in STEM_LENGTHS
    )
    terms = (
        counts.groupBy("word")
        .agg(*sum_exprs)
        .withColumn("term", explode(array("word", *stems)))
    )
    word_set_hash = bit_xor(xxhash64("word")).alias("covered")
    terms = (
        terms.filter(length("term") <= MAX_TERM_LENGTH)
        .groupBy("term")
        .agg(*sum_exprs, word_set_hash)
    )
    lift = (
        col("toxic")
        / (col("clean") + 1)
        * (class_totals.get(False, 1) / class_totals.get(True, 1))
    )
    specificity = struct(~col("term").endswith("*"), length("term"))
    candidates = terms.filter((col("toxic") >= MIN_SUPPORT) & (lift >= MIN_LIFT))
    candidates = candidates.groupBy("covered", "toxic", "clean").agg(
        max_by("term", specificity).alias("term")
    )
    return [
        row.term
        for row in candidates.orderBy(-col("toxic") * log(lift), "term").take(max_terms)
    ]


def _collect_term_features(examples: DataFrame, lexicon: Lexicon) -> pa.Table:
    """Collect each example's label, weight, matched ``terms`` and their length-normalised counts (``amounts``)."""

    def match_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        matcher = Matcher(lexicon.weights, lexicon.exceptions)
        for key, toxic, weight, words in rows:
            counts, factor = Counter(matcher.find(words)), length_factor(
                words, lexicon.pivot
            )
            yield key, toxic, weight, list(counts), [
                count * factor for count in counts.values()
            ]

    keyed_examples = spread(examples.select("key", "toxic", "weight", "words"))
    schema = "key long, toxic boolean, weight double, terms array<int>, amounts array<double>"
    return map_rows(keyed_examples, match_terms, schema).toArrow().sort_by("key")


def _fit_weights(features: pa.Table, prior: Lexicon) -> Lexicon:
    """Fit a logistic regression with non-negative term weights, regularised towards the prior.

    Uses accelerated projected gradient descent with a diagonal upper bound on the Hessian.
    """
    labels, sample_weights = (
        features[name].to_numpy().astype(float) for name in ("toxic", "weight")
    )
    terms, frequencies = (
        features[name].combine_chunks() for name in ("terms", "amounts")
    )
    row_ids = np.arange(len(features))
    prior_coef = np.array([*prior.weights.values(), prior.bias])
    rows = np.append(np.repeat(row_ids, terms.value_lengths().to_numpy()), row_ids)
    columns = np.append(
        terms.flatten().to_numpy(), np.full(len(features), len(prior.weights))
    )
    values = np.append(frequencies.flatten().to_numpy(), np.ones(len(features)))
    is_term = np.arange(len(prior_coef)) < len(prior.weights)

    def sum_by_column(row_factors: np.ndarray) -> np.ndarray:
        return np.bincount(
            columns, values * (sample_weights * row_factors)[rows], len(prior_coef)
        )

    curvature = sum_by_column(np.bincount(rows, values)) / 4 + L2_PENALTY
    coef = lookahead = prior_coef
    for step in range(GRADIENT_STEPS):
        errors = _sigmoid(np.bincount(rows, values * lookahead[columns])) - labels
        next_coef = (
            lookahead
            - (
                sum_by_column(errors)
                + L2_PENALTY * (lookahead - prior_coef)
                + L1_PENALTY * (prior_coef == 0)
            )
            / curvature
        )
        next_coef[is_term & (next_coef < 0)] = 0
        coef, lookahead = next_coef, next_coef + step / (step + 3) * (next_coef - coef)
    term_weights = {
        term: weight for term, weight in zip(prior.weights, coef.tolist()) if weight > 0
    }
    return replace(prior, weights=term_weights, bias=float(coef[-1]))


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    prior: Lexicon = Lexicon(weights={}),
    max_examples: int = 40_000,
    max_terms: int = 4000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Extend ``prior`` with up to ``max_terms`` words and stems that indicate toxicity, and fit all weights.

    Samples at most ``max_examples`` labelled rows, up to half per class; only term matches are collected to the driver.
    Duplicates and near-duplicates count once per label. Null labels and ids are ignored; null text is treated as empty.
    Returns the prior if the labels do not cover both classes or no documents match them.
    """
    labels = labels.select(
        col(id_col).alias("doc_id"), col(label_col).cast("boolean").alias("toxic")
    ).dropna()
    if (sample := _sample_labels(labels, max_examples // 2)) is None:
        return prior

    def build_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, toxic, weight in rows:
            normalised = fold(text.decode(errors="replace"))
            words = normalised.encode().split()
            yield toxic, weight, normalised, len(set(words)), _compute_minhash_sketch(
                words
            )

    texts = spread(
        documents.select(
            col(id_col).alias("doc_id"), to_utf8_bytes(text_col).alias("text")
        )
    )
    labelled = texts.join(broadcast(sample), "doc_id").drop("doc_id")
    with scratch_tables(documents.sparkSession, "lexicon") as checkpoint:
        examples = (
            map_rows(labelled, build_examples, _EXAMPLES_SCHEMA)
            .distinct()
            .withColumn("key", xxhash64("toxic", "words"))
        )
        examples = checkpoint(_drop_near_duplicates(checkpoint(examples)))
        if examples.isEmpty():
            return prior
        prior = replace(
            prior,
            weights=dict.fromkeys(
                _select_discriminative_terms(examples, max_terms), 0.0
            )
            | dict(prior.weights),
        )
        return _fit_weights(_collect_term_features(examples, prior), prior)
