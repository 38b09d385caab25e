"""Detect PII using weak supervision, without labelled examples.

Regex, gazetteer and context labelers vote on every candidate span. Spark counts how often each
combination of votes occurs in the whole corpus. From those counts, expectation-maximisation
estimates how reliable each labeler is, as in Dawid and Skene (1979), and the resulting soft labels
train a logistic span classifier. The corpus is read by DataFrame expressions only and is never
shuffled; the table of combinations is bounded at a few thousand rows.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    exp,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from wicketlake.llm.corpus import text_or_empty
from wicketlake.llm.expressions import let, prefix_scan
from wicketlake.llm.logistic import fit_logistic, sigmoid
from wicketlake.llm.pii_labelers import (
    DETECTORS,
    KINDS,
    LABELERS,
    FEATURES,
    find_candidates,
)

MIN_PROBABILITY = 0.6

# The prior on each labeler's accuracy is equivalent to 17 correct votes out of 20.
_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20
_RELIABILITY_RANGE = (0.55, 0.99)
_EM_STEPS = 200
# Maximum cardinality of each vote and span feature.
_VALUES_PER_FEATURE = 3


@dataclass(frozen=True)
class PiiModel:
    reliabilities: list[dict[str, float]]
    """Estimated accuracy of each labeler, per detector."""
    weights: list[list[float]]
    """Classifier weights for the one-hot encoded votes and span features, per detector."""


def fit_pii_model(docs: DataFrame) -> PiiModel:
    """Fit on all candidate spans in the corpus. Detectors without candidates keep their priors."""
    candidates = docs.select(inline(find_candidates(text_or_empty())))
    combinations = sorted(
        candidates.groupBy("detector", "votes", "traits").count().collect()
    )
    model = PiiModel([], [])
    for detector_index in range(len(DETECTORS)):
        detector_rows = [row for row in combinations if row.detector == detector_index]
        votes = np.array([row.votes for row in detector_rows], int).reshape(
            -1, len(LABELERS)
        )
        span_features = np.array([row.traits for row in detector_rows], int).reshape(
            -1, len(FEATURES)
        )
        counts = np.array([row["count"] for row in detector_rows], float)
        reliability = estimate_reliabilities(votes, counts)
        model.reliabilities.append(dict(zip(LABELERS, reliability.tolist())))
        model.weights.append(
            _fit_classifier(votes, span_features, counts, reliability).tolist()
        )
    return model


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy from rows of votes (1, -1 or 0) weighted by ``counts``."""
    reliability = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    n_votes = counts @ np.abs(votes) + _PRIOR_VOTES
    for _ in range(_EM_STEPS):
        pii_probs = sigmoid(votes @ _log_odds(reliability))
        n_correct = (counts * pii_probs) @ (votes > 0) + (counts * (1 - pii_probs)) @ (
            votes < 0
        )
        reliability = ((n_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / n_votes).clip(
            *_RELIABILITY_RANGE
        )
    return reliability


def find_pii(
    docs: DataFrame, model: PiiModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add ``spans``, sorted by start and then ``KINDS`` order; empty for null or PII-free text.

    Each span has ``kind``, ``start`` and ``end`` (code points, end exclusive), the classifier's
    ``probability``, and ``by_rule``. Spans that pass a strict rule are always reported. Others are
    reported only if they reach ``min_probability`` and are not nested in another span.
    """
    weights = lit(model.weights)
    kind_indices = lit([KINDS.index(detector.kind) for detector in DETECTORS])

    def score_candidate(candidate: Column) -> Column:
        features = concat(
            transform(candidate.votes, lambda vote: vote + 1), candidate.traits
        )
        terms = transform(
            features,
            lambda value, i: weights[candidate.detector][
                i * _VALUES_PER_FEATURE + value
            ],
        )
        log_odds = aggregate(terms, lit(0.0), lambda total, term: total + term)
        return struct(
            candidate.start.alias("start"),
            kind_indices[candidate.detector].alias("kind"),
            candidate.end.alias("end"),
            (candidate.votes[LABELERS.index("rule")] == 1).alias("by_rule"),
            (1 / (1 + exp(-log_odds))).alias("probability"),
        )

    accepted_spans = F.filter(
        transform(find_candidates(text_or_empty()), score_candidate),
        lambda span: span.by_rule | (span.probability >= min_probability),
    )
    labelled_spans = transform(
        sort_array(_drop_nested_spans(accepted_spans)),
        lambda span: span.withField("kind", lit(list(KINDS))[span.kind]),
    )
    return docs.withColumn("spans", labelled_spans)


def _drop_nested_spans(spans: Column) -> Column:
    def filter_nested(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans.end, greatest),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: span.by_rule | (span.end > max_ends[i])
            ),
        )

    keyed_spans = transform(
        spans,
        lambda span: struct(span.start, -span.end, ~span.by_rule, span.alias("span")),
    )
    return let(sort_array(keyed_spans).span, filter_nested)


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _fit_classifier(
    votes: np.ndarray,
    span_features: np.ndarray,
    counts: np.ndarray,
    reliability: np.ndarray,
) -> np.ndarray:
    """Fit weights to soft labels, treating candidates with no positive vote as negatives."""
    labeler_weights = _log_odds(reliability)
    soft_labels = sigmoid(votes @ labeler_weights) * (votes > 0).any(axis=1)
    prior = np.concatenate(
        [
            np.outer(labeler_weights, [-1, 0, 1]).ravel(),
            np.zeros(len(FEATURES) * _VALUES_PER_FEATURE),
        ]
    )
    features = np.eye(_VALUES_PER_FEATURE)[
        np.hstack([votes + 1, span_features])
    ].reshape(len(votes), len(prior))
    return fit_logistic(features, soft_labels, counts, prior, pull=1.0)
