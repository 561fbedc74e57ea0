"""Shared training utilities for small models: bounded sampling, activation functions and an optimizer."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from citelake.sources.scratch import Snapshot


def uniform_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic value in [0, 1), so a retried task samples the same rows."""
    return shiftrightunsigned(xxhash64(lit("lottery"), *columns), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, max_rows: int, key: str, population: int | None = None
) -> Snapshot:
    """Materialize a uniform sample of at most ``max_rows`` rows by hashing ``key``, keeping all rows if they fit.

    Sampling is a filter applied during the scan, so the sample is never collected into a single task.
    """
    population = df.count() if population is None else population
    fraction = (
        1.0
        if population <= max_rows
        else max(max_rows - 3 * math.sqrt(max_rows), max_rows / 2) / population
    )
    sample = Snapshot(df.filter(uniform_hash(key) < fraction))
    while sample.count > max_rows:
        fraction *= 0.9 * max_rows / sample.count
        with sample:
            sample = Snapshot(sample.rows.filter(uniform_hash(key) < fraction))
    return sample


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step to each parameter array."""
        self._steps += 1
        learning_rate *= math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
