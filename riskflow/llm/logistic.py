"""A small logistic regression on 0/1 features, for models fitted on bounded samples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(
    rows: np.ndarray,
    columns: np.ndarray,
    labels: np.ndarray,
    width: int,
    ridge: float = 0.0,
    lasso: float = 0.0,
    pairs: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None,
    fairness: float = 0.0,
    rounds: int = 400,
) -> tuple[float, np.ndarray]:
    """Intercept and weights that minimise the mean log loss plus penalties.

    The features that are 1 are given as (row, column) places. `pairs` holds (pair, column,
    sign) places of differences between two versions of a text; `fairness` times the mean
    squared change of the score over the pairs is added to the loss. Accelerated proximal
    gradient steps; the same input gives the same model.
    """
    n = len(labels)
    weights, ahead, momentum = np.zeros(width + 1), np.zeros(width + 1), 1.0
    rows, columns = np.append(rows, np.arange(n)), np.append(columns, np.full(n, width))  # the intercept
    many = len(np.unique(pairs[0])) if pairs is not None and len(pairs[0]) else 0
    # no step may exceed the curvature: a row's count of features bounds that of the log loss
    curve = 0.25 * np.bincount(rows, np.bincount(columns, minlength=width + 1)[columns]).max() / n + ridge
    if many:
        curve += 2 * fairness / many * np.bincount(pairs[0], np.bincount(pairs[1], minlength=width + 1)[pairs[1]]).max()
    for _ in range(rounds):
        error = sigmoid(np.bincount(rows, ahead[columns], n)) - labels
        slope = np.bincount(columns, error[rows], width + 1) / n
        slope[:-1] += ridge * ahead[:-1]
        if many:
            change = np.bincount(pairs[0], ahead[pairs[1]] * pairs[2])
            slope += 2 * fairness / many * np.bincount(pairs[1], change[pairs[0]] * pairs[2], width + 1)
        new = ahead - slope / curve
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - lasso / curve, 0)
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / faster * (new - weights)
        weights, momentum = new, faster
    return float(weights[-1]), weights[:-1]
