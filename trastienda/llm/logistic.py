"""Ridge-penalised logistic regression on a sample that fits in memory."""

import numpy as np

MAX_STEPS = 30


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic(features: np.ndarray, targets: np.ndarray, ridge: float) -> np.ndarray:
    """Return the fitted feature weights, then the intercept. `targets` may be probabilities."""
    is_active = np.append(features.any(axis=0), True)
    design = np.column_stack([features[:, is_active[:-1]], np.ones(len(features))])
    weights = np.zeros(design.shape[1])

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        penalty = ridge / 2 * candidate @ candidate
        return np.logaddexp(0, logits).sum() - targets @ logits + penalty

    for _ in range(MAX_STEPS):
        predicted = sigmoid(design @ weights)
        gradient = design.T @ (predicted - targets) + ridge * weights
        scaled = design * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + ridge * np.eye(len(weights)), gradient
        )
        if step @ gradient < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    result = np.zeros(len(is_active))
    result[is_active] = weights
    return result
