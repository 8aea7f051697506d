"""A linear sequence forecaster trained in epochs over windows spread on the cluster.

Each epoch is one pass over all windows and one conjugate-gradient step on
the squared error.  Tasks add up their own windows first, so what reaches the
driver has the size of the model, however many windows there are.  Training
starts from "the next value is the last one" and the epoch with the smallest
validation loss wins, so a series without signal keeps that forecast.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effcast.tasks import ship_by_value

ship_by_value(__name__)


@dataclass
class SequenceModel:
    """Weights of a window's features, and the validation loss before training and after each epoch."""

    weights: np.ndarray
    intercept: float
    losses: list[float]

    def predict(self, features: str) -> Column:
        weights, intercept = self.weights, self.intercept

        def values(x: pd.Series) -> pd.Series:
            return pd.Series(np.vstack(x.to_numpy()) @ weights + intercept if len(x) else [], dtype=float)

        return F.pandas_udf(values, "double")(features)


def _total(windows: DataFrame, measure: Callable) -> np.ndarray:
    """Sum of ``measure(features, labels, is_train)``, an array, over all batches of windows."""
    def add(batches):
        sums = None
        for pdf in batches:
            if len(pdf):
                part = measure(np.vstack(pdf.features.to_numpy()), pdf.label.to_numpy(dtype=float),
                               (pdf.split == "train").to_numpy())
                sums = part if sums is None else sums + part
        if sums is not None:
            yield pd.DataFrame({"place": np.arange(len(sums), dtype="int32"), "value": sums})

    rows = (windows.select("split", "features", "label").mapInPandas(add, "place int, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).collect())
    return np.array([row.value for row in sorted(rows, key=lambda row: row.place)])


def fit_sequence_model(windows: DataFrame, last: int, epochs: int = 8, ridge: float = 1e-3) -> SequenceModel | None:
    """Fit on the 'train' windows, validate on the 'validation' windows; None without training windows.

    ``windows`` has ``split``, ``features`` (equally long arrays without
    nulls) and ``label``; ``last`` is the place of the latest target value in
    ``features``.  ``ridge`` holds the standardised weights near the start.
    """
    windows = windows.where(F.col("split").isin("train", "validation") & F.col("label").isNotNull())
    sums = _total(windows, lambda x, y, train: np.concatenate(
        [[train.sum(), (~train).sum()], x[train].sum(axis=0), (x[train] ** 2).sum(axis=0)]))
    if not len(sums) or not sums[0]:
        return None
    n, n_validation = sums[:2]
    mean, square = np.split(sums[2:] / n, 2)
    spread = np.sqrt(np.clip(square - mean ** 2, 0, None))
    scale = np.where(spread > 1e-6, 1 / np.maximum(spread, 1e-6), 0.0)

    def standard(x):
        return np.hstack([(x - mean) * scale, np.ones((len(x), 1))])

    weights = np.zeros(len(mean) + 1)
    weights[last], weights[-1] = spread[last] * (scale[last] > 0), mean[last]
    slope = _total(windows, lambda x, y, train: standard(x[train]).T @ (y[train] - standard(x[train]) @ weights))
    direction, tried, losses = slope, [weights], []
    for _ in range(epochs):
        def step_sums(x, y, train, weights=weights, direction=direction):
            z = standard(x)
            miss, change = (y - z @ weights), z @ direction
            held = ~train
            return np.concatenate([z[train].T @ change[train], [
                miss[held] @ miss[held], miss[held] @ change[held], change[held] @ change[held]]])

        sums = _total(windows, step_sums)
        curve, (before, mixed, moved) = sums[:-3] + ridge * n * direction, sums[-3:]
        if direction @ curve <= 1e-12 * n:
            break
        step = (slope @ slope) / (direction @ curve)
        weights = weights + step * direction
        losses = losses or [before / max(n_validation, 1)]
        losses.append((before - 2 * step * mixed + step ** 2 * moved) / max(n_validation, 1))
        tried.append(weights)
        left = slope - step * curve
        direction, slope = left + (left @ left) / (slope @ slope) * direction, left
    best = tried[int(np.argmin(losses)) if losses and n_validation else -1]
    weights = best[:-1] * scale
    return SequenceModel(weights, float(best[-1] - weights @ mean), [float(loss) for loss in losses] if n_validation else [])
