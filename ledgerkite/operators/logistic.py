"""Logistic regression on grouped counts."""

from __future__ import annotations

import numpy as np


def fit_grouped_logistic(features: np.ndarray, successes: np.ndarray, trials: np.ndarray, penalty: float, max_steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """(coefficients, standard errors) that maximise log-likelihood minus ``penalty`` times their squared length.

    Row i stands for ``trials[i]`` observations with the same ``features[i]``, so the cost depends on
    how many combinations of features there are, not on how many observations. The penalty keeps
    coefficients finite when an outcome is certain, and the problem has exactly one solution.
    """
    features, successes, trials = (np.asarray(a, float) for a in (features, successes, trials))
    terms = features.shape[1]

    def value(b: np.ndarray) -> float:
        odds = features @ b
        return float(successes @ odds - trials @ np.logaddexp(0, odds) - penalty * b @ b)

    def curvature(b: np.ndarray) -> np.ndarray:
        chance = 1 / (1 + np.exp(-np.clip(features @ b, -700, 700)))
        return features.T @ (features * (trials * chance * (1 - chance))[:, None]) + 2 * penalty * np.eye(terms)

    b = np.zeros(terms)
    for _ in range(max_steps):
        chance = 1 / (1 + np.exp(-np.clip(features @ b, -700, 700)))
        step = np.linalg.solve(curvature(b), features.T @ (successes - trials * chance) - 2 * penalty * b)
        size = 1.0
        while size > 1e-8 and value(b + size * step) < value(b) - 1e-12 * abs(value(b)):
            size /= 2
        b = b + size * step
        if np.abs(size * step).max(initial=0) < 1e-12 * max(1.0, np.abs(b).max(initial=0)):
            break
    return b, np.sqrt(np.diag(np.linalg.inv(curvature(b))))
