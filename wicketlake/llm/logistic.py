"""Logistic regression on a small in-memory feature matrix."""

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit weights to ``targets`` in [0, 1] using Newton's method with step halving.

    ``counts`` gives the number of examples each row represents. ``pull`` is the strength of the L2
    regularisation towards the ``prior`` weights, which are returned if there are no rows.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        cross_entropy = counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return cross_entropy + pull * np.square(weights - prior).sum() / 2

    weights = prior.astype(float)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + pull * (weights - prior)
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + pull * np.eye(len(prior)), gradient)
        while np.abs(step).max() > 1e-6 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() <= 1e-6:
            break
    return weights
