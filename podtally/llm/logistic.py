"""Logistic regression on a sample that fits in memory."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression with damped Newton steps and return the weights."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probabilities = sigmoid(features @ weights)
        current_loss = compute_loss(weights)
        gradient = features.T @ (probabilities - targets) + penalty * weights
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        if step @ gradient < 1e-8:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
