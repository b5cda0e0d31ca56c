"""Train the PII span classifier from labeler votes using weak supervision.

Expectation-maximisation estimates each labeler's reliability from the agreement between labelers
(Dawid and Skene, 1979). The weighted votes then serve as soft labels for a logistic regression
that also uses each span's shape and context features (Ratner et al., 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.llm.pii.labelers import (
    FEATURE_SLOTS,
    LABELERS,
    Labeler,
    Mention,
    features_of,
    extract_mentions,
    apply_labelers,
)
from tallyfleet.llm.pii.spans import scan
from tallyfleet.llm.support.rows import text_or_empty
from tallyfleet.llm.support.slices import map_slices
from tallyfleet.sources.scratch import Scratch

MAX_EXAMPLES = 50_000
# Weight of a labeler's prior reliability, as a pseudo-count of observed votes.
PRIOR_VOTE_COUNT = 50
# Assume every labeler is better than chance and none is perfect.
RELIABILITY_RANGE = (0.55, 0.995)
EM_ROUNDS = 30
DESCENT_STEPS = 200
RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class SpanModel:
    """The labelers with their estimated reliabilities, and the classifier's weights."""

    labelers: tuple[Labeler, ...]
    reliabilities: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def probability(self, mention: Mention) -> float:
        """Return the predicted probability that the mention is PII."""
        vote_logit = self.vote_weights @ apply_labelers(mention, self.labelers)
        return _sigmoid(vote_logit + self.feature_weights[features_of(mention)].sum())


def learn_span_model(
    docs: DataFrame,
    labelers: tuple[Labeler, ...] = LABELERS,
    max_examples: int = MAX_EXAMPLES,
) -> SpanModel:
    """Train on the candidate spans in `text`, or use the prior reliabilities if there are none.

    Candidates are deduplicated by votes and features, so duplicate texts add no weight.
    Reliabilities are estimated from all vote patterns, of which there are at most
    `2 ** len(labelers)`. The classifier is fitted on a hash-based sample of up to `max_examples`.
    """

    def featurise_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        mentions = [
            mention
            for scan_result in scan(batch["text"])
            for mention in extract_mentions(scan_result)
        ]
        yield [apply_labelers(mention, labelers) for mention in mentions], list(
            map(features_of, mentions)
        )

    texts = docs.select(text_or_empty().alias("text"))
    candidates = map_slices(
        texts, featurise_batch, "votes array<int>, features array<int>"
    )
    with Scratch(docs.sparkSession) as scratch:
        distinct_candidates, metrics = scratch.keep_and_measure(
            candidates.distinct(), rows=F.count("*")
        )
        vote_patterns = sorted(distinct_candidates.groupBy("votes").count().collect())
        sample_key = F.pmod(
            F.xxhash64("votes", "features"), F.lit(max(metrics["rows"], 1))
        )
        sampled = distinct_candidates.filter(sample_key < max_examples).orderBy(
            sample_key, "votes", "features"
        )
        examples = sampled.limit(max_examples).collect()

    def to_vote_matrix(rows: list) -> np.ndarray:
        return np.array([row["votes"] for row in rows], float).reshape(
            -1, len(labelers)
        )

    priors = np.array([labeler.reliability for labeler in labelers])
    counts = np.array([row["count"] for row in vote_patterns], float)
    reliabilities = estimate_reliabilities(
        to_vote_matrix(vote_patterns), counts, priors
    )
    if not examples:
        return SpanModel(
            labelers, reliabilities, _log_odds(reliabilities), np.zeros(FEATURE_SLOTS)
        )
    features = np.array([row["features"] for row in examples])
    return SpanModel(
        labelers,
        reliabilities,
        *_fit(to_vote_matrix(examples), features, reliabilities),
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate labeler reliabilities from vote pattern counts using expectation-maximisation."""
    reliabilities = priors
    for _ in range(EM_ROUNDS):
        posteriors = _sigmoid(votes @ _log_odds(reliabilities))
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        estimates = (expected_correct + PRIOR_VOTE_COUNT * priors) / (
            counts @ (votes != 0) + PRIOR_VOTE_COUNT
        )
        reliabilities = np.clip(estimates, *RELIABILITY_RANGE)
    return reliabilities


def _fit(votes: np.ndarray, features: np.ndarray, reliabilities: np.ndarray):
    """Fit ridge logistic regression to the soft labels using curvature-scaled gradient descent.

    Each example is used twice: at full weight with its votes and at quarter weight without them.
    Otherwise the votes would fully explain the labels, and the model would learn nothing from the
    shape and context features.
    """
    prior_weights = _log_odds(reliabilities)
    labels = np.tile(_sigmoid(votes @ prior_weights), 2)
    sample_weights = np.repeat([1.0, 0.25], len(votes))
    votes, features = np.vstack([votes, np.zeros_like(votes)]), np.vstack(
        [features, features]
    )

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(), np.repeat(values, features.shape[1]), FEATURE_SLOTS
        )

    curvature = sample_weights * (np.abs(votes).sum(axis=1) + features.shape[1]) / 4
    vote_curvature = curvature @ np.abs(votes) + RIDGE_PENALTY
    feature_curvature = sum_by_feature(curvature) + RIDGE_PENALTY
    vote_weights = prior_weights.copy()
    feature_weights = np.zeros(FEATURE_SLOTS)
    for _ in range(DESCENT_STEPS):
        predicted = _sigmoid(
            votes @ vote_weights + feature_weights[features].sum(axis=1)
        )
        errors = sample_weights * (predicted - labels)
        vote_weights -= (
            errors @ votes + RIDGE_PENALTY * (vote_weights - prior_weights)
        ) / vote_curvature
        feature_weights -= (
            sum_by_feature(errors) + RIDGE_PENALTY * feature_weights
        ) / feature_curvature
    return vote_weights, feature_weights


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2
