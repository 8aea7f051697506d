"""Limits that follow each job's use from interval to interval.

A limit is a forecast of a high quantile of the next use, not of its mean.  It
is learnt per job and resource by quantile regression on what is known before
an interval: the latest uses, the use a day earlier and the time of day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from effcast.tasks import ship_by_value

ship_by_value(__name__)

#: A day in the trace's microseconds, and how many intervals count as recent.
DAY, RECENT = 86_400_000_000, 12
#: Known training uses from which on a job's own regression is tried.
LEAST_USES = 48
FEATURES = ["last", "recent_mean", "recent_max", "day_ago", "sin_day", "cos_day", "sin_half_day", "cos_half_day"]
RECENT_INPUTS = 3
LIMITS = ("job_id long, resource string, kind string, feature_names array<string>, weights array<double>, intercept double, "
          "lows array<double>, highs array<double>, constant double, limits array<struct<end_time: long, used: double, use_limit: double>>")


def pinball(use: np.ndarray, limit: np.ndarray | float, q: float) -> np.ndarray:
    """Loss that the ``q`` quantile keeps lowest: ``q`` per unit above the limit, ``1 - q`` per unit below."""
    gap = use - limit
    return np.maximum(q * gap, (q - 1) * gap)


def known_before(times: np.ndarray, use: np.ndarray) -> np.ndarray:
    """Inputs of each interval (``FEATURES``), from earlier intervals only; NaN before the first known use."""
    series = pd.Series(use)
    recent = series.rolling(RECENT, min_periods=1)
    last = series.ffill().to_numpy()
    at = np.searchsorted(times, times - DAY, side="right") - 1
    before = pd.Series(last).shift().to_numpy()
    day_ago = np.where((at >= 0) & ~np.isnan(last[at]), last[at], before)
    angle = 2 * np.pi * (times % DAY) / DAY
    return np.column_stack([before, recent.mean().ffill().shift(), recent.max().ffill().shift(), day_ago,
                            np.sin(angle), np.cos(angle), np.sin(2 * angle), np.cos(2 * angle)])


def quantile_regression(x: np.ndarray, y: np.ndarray, q: float, rounds: int = 60) -> np.ndarray:
    """Weights, the intercept last, that bring the pinball loss down: least squares, weighted anew by each residual."""
    shift, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale == 0] = 1.0
    unit = y.std() or 1.0
    design = np.hstack([(x - shift) / scale, np.ones((len(x), 1))])
    goal, weights = y / unit, np.zeros(design.shape[1])
    weight = np.ones(len(y))
    penalty = np.diag([1e-3] * x.shape[1] + [1e-9]) * len(y)
    for _ in range(rounds):
        weights = np.linalg.solve(design.T @ (design * weight[:, None]) + penalty, design.T @ (goal * weight))
        gap = goal - design @ weights
        weight = np.where(gap > 0, q, 1 - q) / np.maximum(np.abs(gap), 1e-3)
    slopes = weights[:-1] * unit / scale
    return np.append(slopes, weights[-1] * unit - slopes @ shift)


def apply_weights(x: np.ndarray, weights: np.ndarray, learnt: np.ndarray) -> np.ndarray:
    """Limits by these weights, never negative; inputs beyond those learnt from count as the nearest of them."""
    return np.maximum(np.clip(x, learnt.min(axis=0), learnt.max(axis=0)) @ weights[:-1] + weights[-1], 0.0)


def learn_limits(series: DataFrame, q: float = 0.95) -> DataFrame:
    """Per job and resource: a model learnt from 'train' steps, and the limit of every known 'test' use.

    ``series`` holds ``job_id``, ``resource``, ``end_time``, ``split`` and
    ``use``.  The regression must beat one constant limit on the last quarter of
    the training uses, else the constant stays; series with few uses keep it
    too.  Groups without uses in both parts are left out.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("end_time")
        times, use = pdf.end_time.to_numpy(dtype="int64"), pdf.use.to_numpy(dtype=float)
        known, early = ~np.isnan(use), (pdf.split == "train").to_numpy()
        test = known & ~early
        if not test.any() or not (known & early).any():
            return pd.DataFrame(columns=["job_id", "resource", "kind", "feature_names", "weights", "intercept", "lows",
                                         "highs", "constant", "limits"])
        constant = float(np.quantile(use[known & early], q))
        x = known_before(times, use)
        learn = np.flatnonzero(known & early & ~np.isnan(x).any(axis=1))
        if times[early][-1] - times[0] < 2 * DAY:
            x[:, RECENT_INPUTS:] = 0.0  # a rhythm shows from its second day on
        weights = np.append(np.zeros(x.shape[1]), constant)
        kind = "constant"
        if len(learn) >= LEAST_USES:
            first, last = np.split(learn, [len(learn) * 3 // 4])
            tried = apply_weights(x[last], quantile_regression(x[first], use[first], q), x[first])
            if pinball(use[last], tried, q).mean() < pinball(use[last], np.quantile(use[first], q), q).mean():
                weights, kind = quantile_regression(x[learn], use[learn], q), "quantile_regression"
        limit = apply_weights(x[test], weights, x[learn]) if kind != "constant" else np.full(test.sum(), constant)
        lows, highs = (x[learn].min(axis=0).tolist(), x[learn].max(axis=0).tolist()) if len(learn) else ([], [])
        limits = [{"end_time": int(t), "used": float(u), "use_limit": float(m)} for t, u, m in zip(times[test], use[test], limit)]
        return pd.DataFrame({"job_id": [pdf.job_id.iloc[0]], "resource": [pdf.resource.iloc[0]], "kind": [kind],
                             "feature_names": [FEATURES], "weights": [weights[:-1].tolist()], "intercept": [float(weights[-1])],
                             "lows": [lows], "highs": [highs], "constant": [constant], "limits": [limits]})

    return series.select("job_id", "resource", "end_time", "split", "use").groupBy("job_id", "resource").applyInPandas(run, LIMITS)
