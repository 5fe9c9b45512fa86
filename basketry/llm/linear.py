"""Logistic regression with a lasso penalty, fitted with numpy on a bounded sample."""

from __future__ import annotations

import numpy as np


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 250) -> tuple[np.ndarray, float]:
    """Weights and intercept by accelerated proximal gradient steps.

    ``penalty`` is per row and weighs the sum of absolute weights.  With labels of one
    kind only, all weights are 0 and the intercept gives that label.
    """
    n, width = x.shape
    x, y = x.astype(np.float32, copy=False), y.astype(np.float32)
    share = min(max(float(y.mean()) if n else 0.0, 1e-3), 1 - 1e-3)
    weights, intercept = np.zeros(width, np.float32), float(np.log(share / (1 - share)))
    if not n or y.min() == y.max():
        return weights, intercept
    vector = np.ones(width, np.float32)
    for _ in range(20):  # the largest eigenvalue bounds the step
        vector = x.T @ (x @ vector)
        vector /= np.linalg.norm(vector) + 1e-12
    rate = 1 / (0.25 * (np.linalg.norm(x @ vector) ** 2 / n + 1) + 1e-9)
    ahead, ahead_intercept, momentum = weights, intercept, 1.0
    for _ in range(steps):
        error = (logistic(x @ ahead + ahead_intercept) - y).astype(np.float32)
        moved = ahead - rate * (x.T @ error) / n
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        moved = moved.astype(np.float32)
        moved_intercept = ahead_intercept - rate * float(error.mean())
        grown = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / grown * (moved - weights)
        ahead_intercept = moved_intercept + (momentum - 1) / grown * (moved_intercept - intercept)
        weights, intercept, momentum = moved, moved_intercept, grown
    return weights, intercept
