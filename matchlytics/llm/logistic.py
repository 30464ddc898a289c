"""Logistic regression on a small table of counts aggregated by Spark."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit L2-regularised weights to the probabilities ``targets`` using Newton's method.

    ``counts`` holds the sample weight of each row of ``features``. Empty input gives zero weights.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        cross_entropy = counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return cross_entropy + ridge * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    while True:
        predictions = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predictions - targets)) + ridge * weights
        hessian = (features.T * (counts * predictions * (1 - predictions))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        best_weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(weights) - loss(best_weights) < 1e-9:
            return weights
        weights = best_weights
