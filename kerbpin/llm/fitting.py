"""Utilities for fitting small models on the driver from bounded-size samples or counts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NEWTON_STEPS = 60
_OVERSAMPLE_ROWS = 100


def bounded_sample(df: DataFrame, n_rows: int, limit: int, key: Column) -> pa.Table:
    """Collect up to ``limit`` of the ``n_rows`` rows by lowest ``key`` hash, independent of partitioning."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64(key), 1) / 2.0**63
    candidates_df = df.filter(
        hash_fraction < (1.25 * limit + _OVERSAMPLE_ROWS) / max(n_rows, 1)
    )
    return candidates_df.orderBy(hash_fraction).limit(limit).toArrow()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit logistic regression by Newton's method, with an L2 penalty of strength ``ridge`` centred on ``prior``.

    ``counts`` holds the frequency weight of each row of ``features``. Labels may be probabilities.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return counts @ (
            np.logaddexp(0.0, log_odds) - labels * log_odds
        ) + ridge / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + ridge * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + ridge * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights
