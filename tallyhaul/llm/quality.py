"""Document quality scoring with a Bradley-Terry model trained on preference pairs.

A document's raw score (the `merit` column) is a weighted sum of features of its full text. The
probability that one document is preferred to another is the logistic function of their raw score
difference, so the weights are fitted by logistic regression on feature differences. Raw scores
only rank documents; the pass threshold is then set to an exact quantile of those scores.
"""

import string
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
    zip_with,
)

from tallyhaul.llm.expressions import sanitize_text
from tallyhaul.operators.quantiles import Distribution
from tallyhaul.workspace import materialize_with_metrics, scratch_table

# Normalized score of a document exactly at the threshold. Lower scores are rejected.
PASS_SCORE = 0.3

# Maximum number of training pairs. Raw scores and the threshold are computed without sampling.
MAX_PAIRS = 40_000

# Number of pair sampling rounds, so that each labelled document is compared with several others.
PAIRING_ROUNDS = 16

L2_PENALTY = 1e-4
NEWTON_STEPS = 50

# Pseudo-count of words added to ratio denominators to smooth the features of very short texts.
PRIOR_WORDS = 2

_SENTENCE_PUNCTUATION = b".,;:?'\"()-"
_SYMBOLS = string.punctuation.encode().translate(None, _SENTENCE_PUNCTUATION)
_BYTE_CLASSES = [
    np.frombuffer(chars, np.uint8)
    for chars in (
        string.ascii_uppercase.encode(),
        string.digits.encode(),
        _SYMBOLS,
        b"!",
    )
]


def text_features(utf8: bytes) -> np.ndarray | None:
    """Return noise, list and repetition ratios and their square roots, or None for blank text."""
    words = utf8.split()
    if not words:
        return None
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, utf8.splitlines()) if line]
    byte_counts = np.bincount(np.frombuffer(utf8, np.uint8), minlength=256)

    word_stats = [
        sum(count for word, count in word_counts.items() if word[-1] in _SYMBOLS),
        sum(count for word, count in word_counts.items() if word[0] in _SYMBOLS),
        sum(count for word, count in word_counts.items() if word[1:].isupper()),
        max(word_counts.values()) - 1,
        sum(map(eq, words, words[1:])),
        sum(map(eq, words, words[2:])),
        len(words) - 1 - len(set(zip(words, words[1:]))),
        sum(line[-1] not in _SENTENCE_PUNCTUATION for line in lines),
    ]
    byte_stats = [
        *(byte_counts[byte_class].sum() for byte_class in _BYTE_CLASSES),
        sum(len(word) * count for word, count in word_counts.items() if len(word) > 40),
        sum(map(len, lines)) - sum(map(len, set(lines))),
    ]
    ratios = np.append(
        np.divide(word_stats, len(words) + PRIOR_WORDS),
        np.divide(byte_stats, len(utf8) + 6 * PRIOR_WORDS),
    )
    return np.append(ratios, np.sqrt(ratios))


def features(text: Column) -> Column:
    """Compute `text_features` for a non-null text column."""

    @arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text_features(utf8.as_py()) for utf8 in texts], pa.list_(pa.float64())
        )

    return features_udf(text.cast("binary"))


def extract_features(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Materialize `doc_id` and `features` for each row, so fitting and scoring share one pass.

    Duplicate rows are preserved. Null or blank text produces null features. Other columns are
    ignored regardless of name, and empty input returns no rows.
    """
    features_df = docs.select(id_column, features(sanitize_text(text_column))).toDF(
        "doc_id", "features"
    )
    return scratch_table(features_df, "quality-features")


def _linear_score(values: Column, weights: tuple[float, ...]) -> Column:
    terms = zip_with(
        values, lit(list(weights)).cast("array<double>"), lambda a, b: a * b
    )
    return aggregate(
        terms, lit(0.0), lambda total, term: total + coalesce(term, lit(0.0))
    )


@dataclass(frozen=True)
class QualityModel:
    """Linear quality model with feature `weights` and a raw score threshold, `cut`.

    Blank or null text scores 0. The default model is untrained and passes all other text.
    """

    weights: tuple[float, ...] = ()
    cut: float = -1.0

    def score(self, values: Column) -> Column:
        """Return a 0-to-1 score that increases with the raw score and is `PASS_SCORE` at `cut`."""
        margin = _linear_score(values, self.weights) - self.cut
        score = PASS_SCORE / (PASS_SCORE + (1 - PASS_SCORE) * exp(-margin))
        return coalesce(score, lit(0.0))

    def classify(self, features_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` and `predicted` (1 pass, 0 fail) per `extract_features` row."""
        scored = features_df.select(
            "doc_id", self.score(col("features")).alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= PASS_SCORE).cast("int"))

    def keep_passing(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Filter `docs` to rows scoring at least `PASS_SCORE`, leaving all columns unchanged."""
        return docs.filter(
            self.score(features(sanitize_text(text_column))) >= PASS_SCORE
        )


def fit_to_preferences(
    features_df: DataFrame,
    pairs: DataFrame,
    reject_share: float,
    max_pairs: int = MAX_PAIRS,
) -> QualityModel:
    """Fit a model on preference `pairs` (`preferred_id`, `rejected_id`).

    `features_df` is the output of `extract_features`. If there are more than `max_pairs` distinct
    pairs, a deterministic sample is used. Pairs that reference an unknown or blank document are
    dropped. The threshold rejects the lowest-scoring `reject_share` of all documents; documents
    exactly at the threshold pass.
    """
    sampled = pairs.select("preferred_id", "rejected_id").distinct()
    sampled = sampled.orderBy(xxhash64(*sampled.columns), *sampled.columns).limit(
        max_pairs
    )
    for side in ("preferred", "rejected"):
        sampled = sampled.join(
            _deduplicate_by_id(features_df).toDF(f"{side}_id", side), f"{side}_id"
        )
    weights = _fit_weights(sampled)
    return (
        _build_model_with_threshold(features_df, weights, Fraction(reject_share))
        if weights
        else QualityModel()
    )


def fit_to_labels(
    features_df: DataFrame, labels: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityModel:
    """Fit a model on binary `labels` (`doc_id`, `quality`), preferring label 1 to label 0.

    `features_df` is the output of `extract_features`. At most `max_pairs` pairs are sampled. The
    threshold is the raw score quantile, over all labelled documents, at the fraction labelled 0.
    Null ids and labels, conflicting labels and blank texts are dropped, and duplicates count once.
    Returns an untrained model unless both classes are present.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    examples, metrics = materialize_with_metrics(
        _deduplicate_by_id(features_df).join(valid_labels, "doc_id"),
        "quality-examples",
        all=F.count("*"),
        bad=count_if(col("quality") == 0),
    )
    minority_count = min(metrics["bad"], metrics["all"] - metrics["bad"])
    if not minority_count:
        return QualityModel()
    weights = _fit_weights(
        _sample_preference_pairs(examples, minority_count, max_pairs)
    )
    # Subtract half a rank to put the threshold midway between the last reject and the first pass.
    return _build_model_with_threshold(
        examples, weights, Fraction(2 * metrics["bad"] - 1, 2 * (metrics["all"] - 1))
    )


def _deduplicate_by_id(features_df: DataFrame) -> DataFrame:
    deduplicated = features_df.groupBy("doc_id").agg(
        F.min("features").alias("features")
    )
    return deduplicated.filter("features IS NOT NULL")


def _sample_preference_pairs(
    examples: DataFrame, minority_count: int, max_pairs: int
) -> DataFrame:
    """Hash examples into buckets and pair one positive with one negative example per bucket."""
    num_rounds = min(PAIRING_ROUNDS, max_pairs)
    replicated = examples.withColumn("deal", explode(sequence(lit(1), lit(num_rounds))))
    sample_hash = xxhash64("doc_id", "deal")

    def sample_features(label: int) -> Column:
        return min_by("features", when(col("quality") == label, sample_hash))

    buckets = replicated.groupBy(
        "deal", pmod(sample_hash, lit(min(minority_count, max_pairs // num_rounds)))
    )
    return buckets.agg(
        sample_features(1).alias("preferred"), sample_features(0).alias("rejected")
    ).dropna()


def _fit_weights(pairs: DataFrame) -> tuple[float, ...]:
    arrow_diffs = pairs.select(
        zip_with("preferred", "rejected", lambda a, b: a - b)
    ).toArrow()[0]
    if not len(arrow_diffs):
        return ()
    differences = (
        arrow_diffs.combine_chunks().flatten().to_numpy().reshape(len(arrow_diffs), -1)
    )
    # Sort the rows so that the sums, and therefore the weights, do not depend on partitioning.
    return tuple(fit_bradley_terry(differences[np.lexsort(differences.T)]).tolist())


def fit_bradley_terry(
    differences: np.ndarray, l2_penalty: float = L2_PENALTY
) -> np.ndarray:
    """Fit weights by L2-regularized logistic regression on preferred minus rejected features."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + l2_penalty / 2 * weights @ weights
        )

    num_pairs, num_features = differences.shape
    weights = np.zeros(num_features)
    for _ in range(NEWTON_STEPS):
        misrank_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - misrank_prob @ differences / num_pairs
        hessian = (
            (differences.T * misrank_prob * (1 - misrank_prob))
            @ differences
            / num_pairs
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(num_features), gradient)
        if gradient @ step < 1e-14:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _build_model_with_threshold(
    features_df: DataFrame, weights: tuple[float, ...], quantile: Fraction
) -> QualityModel:
    raw_scores = features_df.select(
        _linear_score(col("features"), weights).alias("merit")
    )
    (threshold,) = Distribution(scratch_table(raw_scores, "merits"), "merit").quantiles(
        [quantile]
    )
    return QualityModel(weights, threshold)
