"""Random search over training settings with early stopping of weak candidates.

All candidates of a job train side by side in one task on the job's examples,
whose number is bounded by the trace's time span; jobs spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from effcast.tasks import ship_by_value

ship_by_value(__name__)

#: Most epochs of a candidate, and the epochs after which only the better half continues.
EPOCHS, RUNGS = 30, (5, 10, 20)
FOUND = ("job_id long, trial int, lr double, batch_size int, epochs int, validation_loss double, best boolean, "
         "test_loss double, losses array<double>, weights array<double>, intercept double")


def candidates(n_trials: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Learning rates between 0.0001 and 0.1 (log-uniform) and batch sizes 16, 24 ... 120."""
    rng = np.random.default_rng(seed)
    return 10 ** rng.uniform(-4, -1, n_trials), 8 * rng.integers(2, 16, n_trials)


class Learners:
    """Linear models trained under squared error with Adam, one column of weights each."""

    def __init__(self, n_inputs: int, rates: np.ndarray, sizes: np.ndarray, seed: int):
        start = np.random.default_rng(seed).normal(scale=0.01, size=(n_inputs, len(rates)))
        self.weights, self.mean, self.spread = start, np.zeros_like(start), np.zeros_like(start)
        self.steps, self.rates, self.sizes = np.zeros(len(rates), dtype=int), rates, sizes

    def train_epoch(self, x: np.ndarray, y: np.ndarray, chosen: np.ndarray) -> None:
        """One pass over the rows in time order; models of one batch size step together."""
        for size in np.unique(self.sizes[chosen]):
            own = chosen[self.sizes[chosen] == size]
            w, m, v, t = self.weights[:, own], self.mean[:, own], self.spread[:, own], self.steps[own[0]]
            for start in range(0, len(x), size):
                xb = x[start:start + size]
                slope = 2 * xb.T @ (xb @ w - y[start:start + size, None]) / len(xb)
                t += 1
                m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
                w = w - self.rates[own] * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
            self.weights[:, own], self.mean[:, own], self.spread[:, own], self.steps[own] = w, m, v, t

    def losses(self, x: np.ndarray, y: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        return np.mean((x @ self.weights[:, chosen] - y[:, None]) ** 2, axis=0)


def search_job(examples: pd.DataFrame, n_trials: int, seed: int) -> pd.DataFrame:
    """All trials of one job; none if it lacks training, validation or test examples."""
    parts = {name: (np.column_stack([np.vstack(p.features), np.ones(len(p))]), p.label.to_numpy(dtype=float))
             for name, p in examples.sort_values("end_time").groupby("split")}
    if len(parts) < 3:
        return pd.DataFrame(columns=[field.split()[0] for field in FOUND.split(", ")])
    rates, sizes = candidates(n_trials, seed)
    models = Learners(parts["train"][0].shape[1], rates, sizes, seed)
    history: list[list[float]] = [[] for _ in range(n_trials)]
    going, last = np.arange(n_trials), np.full(n_trials, np.nan)
    for epoch in range(1, EPOCHS + 1):
        models.train_epoch(*parts["train"], going)
        last[going] = models.losses(*parts["validation"], going)
        for trial in going:
            history[trial].append(float(last[trial]))
        if epoch in RUNGS:
            order = going[np.argsort(last[going], kind="stable")]  # NaN sorts last
            going = np.sort(order[:max(1, len(going) // 2)])
    best = int(np.argsort(last, kind="stable")[0])
    is_best = np.arange(n_trials) == best
    only_best = lambda value: [value if i == best else None for i in range(n_trials)]
    return pd.DataFrame({
        "job_id": int(examples.job_id.iloc[0]), "trial": np.arange(n_trials), "lr": rates, "batch_size": sizes,
        "epochs": [len(h) for h in history], "validation_loss": last, "best": is_best,
        "test_loss": only_best(float(models.losses(*parts["test"], np.array([best]))[0])), "losses": history,
        "weights": only_best(models.weights[:-1, best].tolist()), "intercept": only_best(float(models.weights[-1, best]))})


def search(examples: DataFrame, n_trials: int = 100, seed: int = 0) -> DataFrame:
    """One row per job and trial, from examples with ``features``, ``label`` and a three-way ``split``.

    ``losses`` holds the validation loss after each epoch; weights, intercept
    and test loss are those of the job's best trial, null for the others.
    """
    cols = examples.select("job_id", "end_time", "split", "features", "label")
    return cols.groupBy("job_id").applyInPandas(lambda job: search_job(job, n_trials, seed), FOUND)
