"""Softmax regression on a bounded sample of dense feature rows."""

from __future__ import annotations

import numpy as np


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(features: np.ndarray, targets: np.ndarray, steps: int = 400, rate: float = 0.05, penalty: float = 1e-5) -> np.ndarray:
    """Weights (features + 1 for the constant, classes) for target probabilities, by Adam on the whole sample."""
    x = np.concatenate([features, np.ones((len(features), 1), features.dtype)], axis=1).astype(np.float32)
    weights = np.zeros((x.shape[1], targets.shape[1]), np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        gradient = x.T @ (softmax(x @ weights) - targets).astype(np.float32) / max(len(x), 1) + penalty * weights
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient ** 2 - second)
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights


def predict(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return softmax(features.astype(np.float32) @ weights[:-1] + weights[-1])
