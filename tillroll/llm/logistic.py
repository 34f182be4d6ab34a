"""Conversions between probabilities and log-odds."""

from __future__ import annotations

import numpy as np


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Return the log-odds of a probability."""
    return np.log(probability / (1 - probability))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the inverse of `logit`, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2
