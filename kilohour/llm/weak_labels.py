"""Weak supervision: train a classifier from noisy labeler votes instead of ground-truth labels.

Reliability estimation and training both use a table of counts, with one row per combination of
votes and features. Its size depends on the labelers, not on the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from kilohour.llm.logistic import logit, sigmoid

PRIOR_ACCURACY = 0.85
PRIOR_VOTES = 20

_MAX_ITERATIONS = 100
_L2_PENALTY = 5.0


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression model with one weight per labeler and per categorical feature value."""

    reliabilities: np.ndarray
    vote_weights: np.ndarray
    feature_weights: list[np.ndarray]


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Votes are 1, -1 or 0 (abstain) and are assumed conditionally independent given the true label.
    A labeler that never overlaps with another keeps the prior accuracy.
    """
    accuracy = np.full(votes.shape[1], PRIOR_ACCURACY)
    n_votes = counts @ (votes != 0)
    for _ in range(_MAX_ITERATIONS):
        p_positive = posterior(votes, accuracy)
        n_correct = (counts * p_positive) @ (votes > 0) + (
            counts * (1 - p_positive)
        ) @ (votes < 0)
        accuracy = np.clip(
            (n_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (n_votes + PRIOR_VOTES),
            0.5,
            0.99,
        )
    return accuracy


def posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each candidate is positive, given its votes."""
    return sigmoid(votes @ logit(reliabilities))


def train_classifier(
    votes: np.ndarray,
    features: np.ndarray,
    cardinalities: Sequence[int],
    counts: np.ndarray,
) -> SpanClassifier:
    """Fit a classifier on votes and categorical features, using the posteriors as soft labels.

    `cardinalities` gives the number of values per feature. Candidates with no votes get zero
    sample weight. The rest are included a second time at a tenth of their weight with the votes
    masked, so the model learns to predict from features alone when all labelers abstain.
    """
    reliabilities = estimate_reliabilities(votes, counts)
    counts = counts * votes.any(axis=1)
    weights = np.concatenate([counts, counts / 10])
    targets = np.tile(posterior(votes, reliabilities), 2)
    votes, features = np.vstack([votes, 0 * votes]), np.vstack([features, features])

    # Encode each labeler's vote as a signed feature with a single weight.
    inputs = [(np.zeros_like(col), col, 1) for col in votes.T]
    inputs += [
        (col, np.ones_like(col), size) for col, size in zip(features.T, cardinalities)
    ]
    coef_deltas = [np.zeros(size) for _, _, size in inputs]
    margins = votes @ logit(reliabilities)
    for _ in range(_MAX_ITERATIONS):
        for (codes, values, size), delta in zip(inputs, coef_deltas):
            gradient = np.bincount(
                codes, weights * values * (targets - sigmoid(margins)), size
            )
            hessian_bound = np.bincount(codes, weights * values**2 / 4, size)
            step = (gradient - _L2_PENALTY * delta) / (hessian_bound + _L2_PENALTY)
            delta += step
            margins += step[codes] * values
    n_labelers = len(reliabilities)
    vote_weights = logit(reliabilities) + np.concatenate(coef_deltas[:n_labelers])
    return SpanClassifier(reliabilities, vote_weights, coef_deltas[n_labelers:])
