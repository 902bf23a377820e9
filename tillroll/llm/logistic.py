"""Logistic regression on a few features, for turning raw scores into probabilities."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, importance: np.ndarray | None = None,
                 ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights, bias last, by Newton's method with a small ridge penalty.

    ``importance`` weights the rows, for classes that were sampled unevenly.
    Without rows of both classes the model answers the share of ones (one half
    without any row).
    """
    x = np.column_stack([features, np.ones(len(features))])
    each = np.ones(len(x)) if importance is None else importance
    each = each / max(each.sum(), 1e-12)
    if len(set(labels.tolist())) < 2:
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        return np.append(np.zeros(x.shape[1] - 1), np.log(share / (1 - share)))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = logistic(x @ weights)
        slope = x.T @ (each * (p - labels)) + ridge * weights
        curve = (x * (each * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        move = np.linalg.solve(curve, slope)
        weights -= move
        if np.abs(move).max() < 1e-8:
            break
    return weights


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
