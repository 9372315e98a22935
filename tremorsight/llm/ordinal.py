"""Cumulative-link ordinal regression on sparse features (McCullagh, "Regression models for ordinal data", 1980)."""

from typing import NamedTuple

import numpy as np

from tremorsight.llm.fitting import minimise, sigmoid


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def fit_cumulative_link(
    features: SparseMatrix, n_features: int, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds of ``P(level > k) = sigmoid(features @ weights - thresholds[k])``.

    ``levels`` must contain every value from 0 to K. All K thresholds share the weights, which have a ridge
    ``penalty``. The gaps between thresholds are fitted in log space, which keeps the thresholds ordered.
    """
    n_thresholds = int(levels.max(initial=0))
    if not n_thresholds:
        return np.zeros(n_features), np.zeros(0)
    interior_counts = np.bincount(levels)[1:-1]

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features], np.cumsum(
            np.append(params[n_features], np.exp(params[n_features + 1 :]))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = np.bincount(
            features.rows, features.values * weights[features.columns], len(levels)
        )
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        gaps = np.diff(thresholds)
        # P(level = k) = P(level <= k) * P(level >= k) * (1 - exp(-gap)), which avoids subtracting probabilities.
        logit_above = scores - bounds[levels + 1]
        logit_below = bounds[levels] - scores
        loss = (
            np.logaddexp(0, logit_above) + np.logaddexp(0, logit_below)
        ).sum() - interior_counts @ np.log(-np.expm1(-gaps))
        p_above = sigmoid(logit_above)
        p_below = sigmoid(logit_below)
        weight_grad = np.bincount(
            features.columns,
            features.values * (p_above - p_below)[features.rows],
            n_features,
        )
        threshold_grad = (
            np.bincount(levels, p_below)[1:] - np.bincount(levels, p_above)[:-1]
        )
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1]
        log_gap_grad = gaps * (
            increment_grad[1:] + interior_counts * np.exp(-gaps) / np.expm1(-gaps)
        )
        gradient = np.concatenate(
            [weight_grad + penalty * weights, increment_grad[:1], log_gap_grad]
        )
        return loss + penalty * (weights @ weights) / 2, gradient

    return unpack_params(minimise(objective, np.zeros(n_features + n_thresholds)))


def level_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of every level for each score."""
    return np.diff(sigmoid(thresholds - scores[:, None]), axis=1, prepend=0, append=1)
