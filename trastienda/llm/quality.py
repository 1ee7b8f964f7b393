"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristics vote on every document. Their accuracies are estimated from their agreement,
as in Ratner et al., "Data Programming" (2016). The resulting labels train a linear classifier on
hashed features, which can also score documents on which all heuristics abstain.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.llm.arrays import (
    from_lists,
    mix64,
    bounds_to_segment_ids,
    sum_by_group,
    to_lists,
)
from trastienda.llm.heuristics import (
    LABELLING_FUNCTIONS,
    PUNCTUATION,
    LabellingFunction,
    WordFeatures,
)
from trastienda.llm.logistic import fit_logistic, sigmoid
from trastienda.llm.tasks import Columns, map_slices, apply_text_udf, select_texts
from trastienda.llm.words import count_pairs

NUM_BUCKETS = 1 << 10
L2_PENALTY = 0.01
# Limits the vote pattern histogram to 2**MAX_LABELLERS rows.
MAX_LABELLERS = 16
# Prior on each labeller's accuracy, as pseudo-counts: 8 correct votes out of 10.
PRIOR_RIGHT, PRIOR_VOTES = 8, 10
MAX_EM_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each labeller's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good) for each row of `votes`, where 1 is good, -1 is bad and 0 is abstain."""
        return sigmoid(_logit(self.good_share) + votes @ _logit(self.accuracies))


@dataclass(frozen=True)
class QualityModel:
    """The label model and classifier weights fitted by `fit_quality_model`."""

    labels: LabelModel
    weights: np.ndarray

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return `doc_id`, P(good) as `score`, and a `keep` flag for each document.

        The output has one row per input row, including duplicates and rows with a null id. Text
        that is null or has no words scores 0. The `threshold` is inclusive. Texts are scored in
        full, and other columns are ignored.
        """
        scored = docs.select("doc_id", self._score(docs.sparkSession).alias("score"))
        return scored.withColumn("keep", F.col("score") >= threshold)

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that `classify` keeps, preserving all columns, without a shuffle."""
        return docs.filter(self._score(docs.sparkSession) >= threshold)

    def _score(self, spark: SparkSession) -> Column:
        def score(texts: pa.Array) -> pa.Array:
            word_features = WordFeatures(texts)
            rows = word_features.words.rows
            counts = word_features.words.counts
            total = sum_by_group(
                rows,
                self.weights[_hash_word_features(word_features)].sum(axis=0),
                len(texts),
            )
            margins = total / np.maximum(counts, 1) + self.weights[-1]
            return pa.array(np.where(counts > 0, sigmoid(margins), 0))

        return apply_text_udf(spark, score, "double")


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_examples: int = 10_000,
) -> QualityModel:
    """Fit the label model on all of `docs`, and the classifier on at most `max_examples` rows.

    Training examples are sampled by a hash of their id. If `docs` is empty, the classifier scores
    0.5 for any text that contains words.
    """
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"At most {MAX_LABELLERS} labellers are supported")

    def apply_labellers(batch: pa.RecordBatch) -> Columns:
        return {"pattern": _labeller_bitmasks(WordFeatures(batch["text"]), labellers)}

    def extract_features(batch: pa.RecordBatch) -> Columns:
        word_features = WordFeatures(batch["text"])
        rows, buckets, counts = count_pairs(
            word_features.words.rows, _hash_word_features(word_features)
        )
        bounds = np.searchsorted(rows, np.arange(len(batch) + 1))
        return {
            "lot": batch["lot"],
            "pattern": _labeller_bitmasks(word_features, labellers),
            "buckets": to_lists(buckets, bounds),
            "shares": to_lists(
                (counts / word_features.words.counts[rows]).astype(np.float32), bounds
            ),
        }

    histogram = (
        map_slices(select_texts(docs), apply_labellers, "pattern int")
        .groupBy("pattern")
        .count()
        .toArrow()
    )
    patterns, counts = (
        column.to_numpy() for column in histogram.sort_by("pattern").columns
    )
    label_model = estimate_accuracies(_votes(patterns, labellers), counts)

    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    sampled = select_texts(docs, sample_key.alias("lot")).filter(
        F.col("lot") * int(counts.sum()) < max_examples
    )
    schema = "lot double, pattern int, buckets array<short>, shares array<float>"
    examples = (
        map_slices(sampled, extract_features, schema)
        .orderBy("lot")
        .limit(max_examples)
        .toArrow()
    )
    buckets, bounds = from_lists(examples["buckets"].combine_chunks())
    features = np.zeros((len(examples), NUM_BUCKETS), np.float32)
    features[bounds_to_segment_ids(bounds), buckets] = (
        examples["shares"].combine_chunks().flatten()
    )
    targets = label_model.posterior(_votes(examples["pattern"].to_numpy(), labellers))
    return QualityModel(label_model, fit_logistic(features, targets, L2_PENALTY))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation on the distinct rows of `votes`, weighted by `counts`."""
    model = LabelModel(0.5, np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES))
    for _ in range(MAX_EM_ITERATIONS):
        expected_good = counts * model.posterior(votes)
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        accuracies = (expected_correct + PRIOR_RIGHT) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        class_prior = (expected_good.sum() + 1) / (counts.sum() + 2)
        # Flipping all labels fits equally well, so assume no labeller is worse than chance.
        previous = model
        model = LabelModel(class_prior, accuracies.clip(0.5))
        if np.allclose(model.accuracies, previous.accuracies, rtol=0, atol=1e-9):
            break
    return model


def _labeller_bitmasks(
    word_features: WordFeatures, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return a bitmask per text, with one bit set for each labeller that fires."""
    profile = word_features.profile()
    return sum(
        rule.fires(profile).astype(np.int32) << bit
        for bit, rule in enumerate(labellers)
    )


def _votes(patterns: np.ndarray, labellers: Sequence[LabellingFunction]) -> np.ndarray:
    return (patterns[:, None] >> np.arange(len(labellers)) & 1) * [
        rule.vote for rule in labellers
    ]


def _hash_word_features(word_features: WordFeatures) -> np.ndarray:
    """Hash three features of each word into buckets: shape, length and trailing punctuation."""
    words = word_features.words
    repeat_flags = word_features.repeats_word + 2 * word_features.repeats_pair
    trailing_punct = np.where(
        word_features.last_kind >= PUNCTUATION, words.data[words.ends - 1], 0
    )
    features = (
        (word_features.kinds, word_features.first_kind, repeat_flags),
        (
            word_features.kinds,
            np.minimum(words.lengths // 2, 6),
            word_features.repeats_word,
        ),
        (trailing_punct, word_features.last_kind, word_features.repeats_word),
    )
    codes = [
        np.ravel_multi_index((n, *parts), (256,) * 4)
        for n, parts in enumerate(features)
    ]
    return (mix64(np.array(codes)) & np.uint64(NUM_BUCKETS - 1)).astype(np.intp)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
