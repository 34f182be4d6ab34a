"""Weak supervision: train a classifier from noisy labeler votes, without hand-labelled spans.

Both the label model and the classifier need only the counts of distinct feature vectors.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.logistic import logit, sigmoid

# Prior probability that a candidate is positive. It is not identifiable from votes alone.
PRIOR = 0.2

# Each labeler's prior reliability, and the strength of that prior in pseudo-votes.
_PRIOR_RELIABILITY = 0.9
_PRIOR_VOTES = 50
_ITERATIONS = 500
_TOLERANCE = 1e-8
_RIDGE_PENALTY = 1.0


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each row is positive, assuming independent labeler errors."""
    return sigmoid(logit(PRIOR) + votes @ logit(reliabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Only rows with multiple votes are used, since a single vote gives no evidence of agreement.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    n_votes = counts @ (votes != 0) + _PRIOR_VOTES
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_ITERATIONS):
        posteriors = compute_posteriors(votes, reliabilities)
        n_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        previous = reliabilities
        reliabilities = (
            (n_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / n_votes
        ).clip(0.5, 0.999)
        if abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def fit_soft_labels(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft labels, with L2 regularisation towards `start`.

    The update uses the 1/4 upper bound on the loss curvature, so it never overshoots.
    """
    hessian_bound = (features.T * counts) @ features / 4 + _RIDGE_PENALTY * np.eye(
        len(start)
    )
    inverse = np.linalg.inv(hessian_bound)
    weights = start.copy()
    for _ in range(_ITERATIONS):
        errors = counts * (sigmoid(features @ weights) - labels)
        step = inverse @ (errors @ features + _RIDGE_PENALTY * (weights - start))
        weights -= step
        if abs(step).max() < _TOLERANCE:
            break
    return weights
