"""Series diagnostics: correlations, kernel densities, quantile sketches, unit roots."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effcast.functions.exprs import rank_quantile
from effcast.operators.joins import broadcast_if_small
from effcast.tasks import ship_by_value

ship_by_value(__name__)


def _pair_stats(x: np.ndarray, y: np.ndarray) -> tuple[int, float | None]:
    """Pairwise-complete count and Pearson coefficient (None when undefined)."""
    ok = ~(np.isnan(x) | np.isnan(y))
    n = int(ok.sum())
    if n < 2:
        return n, None
    a, b = x[ok], y[ok]
    if a.min() == a.max() or b.min() == b.max():
        return n, None
    da, db = a - a.mean(), b - b.mean()
    return n, float((da @ db) / math.sqrt((da @ da) * (db @ db)))


def correlation_matrix(series: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` per job, long form.

    Each group is one job's interval series (bounded by the trace's time
    span); the pairwise-complete statistics of all pairs are computed there
    with NumPy and mirrored, so the plan holds one grouping instead of
    hundreds of aggregate expressions.  A pair with fewer than two rows or a
    constant column on those rows has a null correlation.
    """
    def per_job(pdf: pd.DataFrame) -> pd.DataFrame:
        job = int(pdf["job_id"].iloc[0])
        vals = {c: pdf[c].to_numpy(dtype=float) for c in cols}
        rows = []
        for i, a in enumerate(cols):
            for b in cols[i:]:
                n, r = _pair_stats(vals[a], vals[b])
                rows.append((job, a, b, n, r))
                if a != b:
                    rows.append((job, b, a, n, r))
        return pd.DataFrame(rows, columns=["job_id", "column_a", "column_b", "n_pairs", "correlation"])

    schema = "job_id long, column_a string, column_b string, n_pairs long, correlation double"
    return series.select("job_id", *cols).groupBy("job_id").applyInPandas(per_job, schema)


def target_density(values: DataFrame, col: str = "efficiency", grid: int = 200) -> DataFrame:
    """Gaussian kernel density of each job's values on a ``grid``-point line.

    Bandwidth is Scott's rule ``s * n^(-1/5)``; the grid runs from three
    bandwidths below the minimum to three above the maximum.  Each value
    adds its kernel to every grid point (``grid`` rows per value, summed by
    a partial aggregation), so work grows linearly with the series.
    """
    v = values.where(F.col(col).isNotNull()).select("job_id", F.col(col).alias("v"))
    stats = v.groupBy("job_id").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                                    F.min("v").alias("lo_v"), F.max("v").alias("hi_v"))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).select(
        "job_id", "n", h.alias("h"), (F.col("lo_v") - 3 * h).alias("lo"), (F.col("hi_v") + 3 * h).alias("hi"))
    points = v.join(broadcast_if_small(stats), "job_id").select(
        "job_id", "v", "n", "h", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("grid_index"))
    x = F.col("lo") + F.col("grid_index") * (F.col("hi") - F.col("lo")) / (grid - 1)
    kernel = F.exp(-F.pow((x - F.col("v")) / F.col("h"), 2) / 2) / (
        F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    dens = points.select("job_id", "grid_index", x.alias("x"), kernel.alias("k")).groupBy(
        "job_id", "grid_index").agg(F.first("x").alias("x"), F.sum("k").alias("density"))
    return dens.select("job_id", F.col("grid_index").cast("int"), "x", "density")


def approx_quantiles(rows: DataFrame, col: str = "efficiency", qs=(0.5, 0.95)) -> DataFrame:
    """Per job, values at ranks within 1% of ``floor(q (n - 1))`` (exact for small jobs).

    A mergeable sketch per job: partial aggregation keeps a job holding a
    third of all rows from landing in one task.
    """
    n = F.count(col)
    agg = rows.groupBy("job_id").agg(n.alias("n_values"), *[
        rank_quantile(col, q, n).alias(f"q{int(round(q * 100))}") for q in qs])
    return agg.where(F.col("n_values") > 0)


# Augmented Dickey-Fuller ----------------------------------------------------

# MacKinnon (1994) response-surface coefficients for the constant-only
# test with one variable: bounds, the switch point and the two polynomials
# (small-p and large-p regions) in the test statistic.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALLP = [2.1659, 1.4412, 0.038269]
ADF_LARGEP = [1.7339, 0.93202, -0.12745, -0.010368]


def mackinnon_p(stat: float) -> float:
    """Approximate p-value of an ADF statistic (constant, no trend)."""
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALLP if stat <= ADF_TAU_STAR else ADF_LARGEP
    z = sum(c * stat ** i for i, c in enumerate(coef))
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def _design(y: np.ndarray, p: int, maxlag: int):
    """Rows usable at ``maxlag``: dy_t on const, y_(t-1), dy_(t-1..t-p)."""
    dy = np.diff(y)
    rows = len(dy) - maxlag
    target = dy[maxlag:]
    cols = [np.ones(rows), y[maxlag:-1]]
    for i in range(1, p + 1):
        cols.append(dy[maxlag - i:len(dy) - i])
    return np.column_stack(cols), target


def _ols(x: np.ndarray, t: np.ndarray):
    beta, *_ = np.linalg.lstsq(x, t, rcond=None)
    resid = t - x @ beta
    return beta, float(resid @ resid)


def adf_test(y: np.ndarray) -> tuple[int, float, float]:
    """``(used_lag, statistic, p_value)`` with the lag chosen by AIC."""
    n = len(y)
    maxlag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)
    best = None
    for p in range(0, maxlag + 1):
        x, t = _design(y, p, maxlag)
        _, ssr = _ols(x, t)
        m = len(t)
        llf = -m / 2.0 * (math.log(2 * math.pi) + math.log(ssr / m) + 1) if ssr > 0 else math.inf
        aic = -2 * llf + 2 * x.shape[1]
        if best is None or aic < best[0]:
            best = (aic, p)
    p = best[1]
    x, t = _design(y, p, p)
    beta, ssr = _ols(x, t)
    dof = len(t) - x.shape[1]
    if dof <= 0 or ssr <= 0:
        return p, float("nan"), float("nan")
    cov = ssr / dof * np.linalg.pinv(x.T @ x)
    stat = float(beta[1] / math.sqrt(cov[1, 1]))
    return p, stat, mackinnon_p(stat)


ADF_SCHEMA = "job_id long, n long, used_lag int, adf_stat double, p_value double"


def _adf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    y = pdf.sort_values("end_time")["efficiency"].dropna().to_numpy(dtype=float)
    if len(y) < 10:
        return pd.DataFrame(columns=["job_id", "n", "used_lag", "adf_stat", "p_value"])
    lag, stat, pv = adf_test(y)
    return pd.DataFrame({"job_id": [int(pdf["job_id"].iloc[0])], "n": [len(y)], "used_lag": [lag],
                         "adf_stat": [stat], "p_value": [pv]})


def stationarity_test(series: DataFrame, col: str = "efficiency") -> DataFrame:
    """ADF unit-root test per job on its interval series (one group per job).

    A group is one job's aggregated series, whose length is bounded by the
    trace's time span, so it fits a task however many task rows fed it.
    """
    rows = series.select("job_id", "end_time", F.col(col).alias("efficiency"))
    return rows.groupBy("job_id").applyInPandas(_adf_group, ADF_SCHEMA)
