"""Weak supervision: training a classifier from noisy labelers without ground truth.

Each labeler votes 1 (positive), -1 (negative) or 0 (abstain) and has its own reliability.
Expectation-maximisation alternates between estimating the posterior probability that each example is positive
and fitting the reliabilities and a logistic classifier on the examples' features to those posteriors
(Raykar et al., "Learning from crowds", 2010).
"""

import logging
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorsight.llm.fitting import log_loss, minimise, sigmoid

log = logging.getLogger(__name__)

# Prior on labeler reliability, as pseudo-counts: 18 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 18, 20
# Clip reliabilities so that no labeler is worse than chance or can outvote all the others on its own.
_RELIABILITY_RANGE = (0.5, 0.99)
# The L2 penalty scales with the number of examples, so small and large corpora are regularized equally.
_PENALTY_PER_CASE = 0.05
# Cap the features' log odds in the final classifier, so that patterns that are merely common in the corpus
# cannot outvote a labeler with the prior reliability.
_MAX_FEATURE_LOG_ODDS = 2.0
_MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class LabelModel:
    """Fitted labeler reliabilities, in vote order, and feature weights."""

    reliabilities: tuple[float, ...]
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, n_labelers: int) -> Self:
        """Fit on all rows, using ``votes`` and ``features`` (an array of names from a small fixed set).

        Spark counts each distinct combination of votes and features. The fit uses only these counts, whose
        number does not grow with the data. On empty input, labelers keep their prior reliability.
        """
        patterns = sorted(examples.groupBy("votes", "features").count().collect())
        feature_names = sorted(
            {name for pattern in patterns for name in pattern.features}
        )
        votes = np.array([pattern.votes for pattern in patterns], float).reshape(
            len(patterns), n_labelers
        )
        features = np.array(
            [
                [name in pattern.features for name in feature_names]
                for pattern in patterns
            ],
            float,
        )
        counts = np.array([pattern["count"] for pattern in patterns], float)
        reliabilities, weights = _run_expectation_maximisation(
            votes, features.reshape(len(patterns), len(feature_names)), counts
        )
        return cls(
            tuple(reliabilities.tolist()),
            dict(zip(feature_names, weights.tolist(), strict=True)),
        )

    def probability(self, votes: Column, features: Column) -> Column:
        """Return the positive-class probability from the feature weights and the votes weighted by labeler log odds."""
        vote_weights = _log_odds(np.array(self.reliabilities)).tolist()
        feature_weights = F.map_from_arrays(
            F.lit(["", *self.weights]), F.lit([0.0, *self.weights.values()])
        )
        vote_logit = sum(votes[i] * weight for i, weight in enumerate(vote_weights))
        feature_logit = F.aggregate(
            features,
            F.lit(0.0),
            lambda acc, name: acc + F.coalesce(feature_weights[name], F.lit(0.0)),
        )
        clipped_feature_logit = F.greatest(
            F.least(feature_logit, F.lit(_MAX_FEATURE_LOG_ODDS)),
            F.lit(-_MAX_FEATURE_LOG_ODDS),
        )
        return 1 / (1 + F.exp(-vote_logit - clipped_feature_logit))


def _run_expectation_maximisation(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    weights = np.zeros(features.shape[1])
    posteriors = np.full(len(counts), np.inf)
    for _ in range(_MAX_ITERATIONS):
        previous_posteriors = posteriors
        posteriors = sigmoid(features @ weights + votes @ _log_odds(reliabilities))
        if np.abs(posteriors - previous_posteriors).max(initial=0) < 1e-6:
            break
        n_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        reliabilities = (
            (n_correct + _PRIOR_RIGHT) / (counts @ np.abs(votes) + _PRIOR_VOTES)
        ).clip(*_RELIABILITY_RANGE)
        weights = _fit_classifier(features, posteriors, counts, weights)
    else:
        log.warning(
            "The reliabilities were still moving after %d rounds", _MAX_ITERATIONS
        )
    return reliabilities, weights


def _fit_classifier(
    features: np.ndarray,
    posteriors: np.ndarray,
    counts: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    penalty = _PENALTY_PER_CASE * counts.sum() + 1

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = counts @ log_loss(logits, posteriors) + penalty * (weights @ weights) / 2
        return (
            loss,
            (counts * (sigmoid(logits) - posteriors)) @ features + penalty * weights,
        )

    return minimise(objective, initial_weights, tolerance=1e-12)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
