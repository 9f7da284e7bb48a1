"""Logistic regression on a small table of count-weighted examples."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Return the MAP weights under a Gaussian prior with mean ``prior`` and precision ``pull``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + pull / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + pull * (weights - prior)
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + pull * np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
