"""Quantile sketches, unit-root tests and their building blocks."""

import math

import numpy as np
import pandas as pd
import pytest

from effcast.operators import diagnostics as dg
from effcast.plans import diagnostics
from effcast.plans.oracles import load_sql
from tests.helpers import duck


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, data_root, dataset):
    root = f"{data_root}/{dataset}"
    got = diagnostics.approx_efficiency_quantiles(spark, root).toPandas().set_index("job_id")
    sql = "WITH\n" + load_sql("_enriched_rows") + "\nSELECT job_id, efficiency FROM enriched WHERE efficiency IS NOT NULL"
    vals = duck(root).execute(sql).fetchdf()
    assert set(got.index) == set(vals.job_id)
    for job, grp in vals.groupby("job_id"):
        v = np.sort(grp.efficiency.to_numpy())
        n = len(v)
        assert got.loc[job, "n_values"] == n
        for q, col in ((0.5, "q50"), (0.95, "q95")):
            k = math.floor(q * (n - 1))
            x = got.loc[job, col]
            lo, hi = np.searchsorted(v, x, "left"), np.searchsorted(v, x, "right") - 1
            assert lo <= hi, "returned value is not in the multiset"
            assert lo - 0.01 * n <= k <= hi + 0.01 * n


def test_approx_quantiles_exact_on_small_groups(spark):
    # made-up values: groups of every size from 1 to 120
    rows = [(g, float((g * 7919 + i * 104729) % 1000)) for g in range(1, 121) for i in range(g)]
    df = spark.createDataFrame(rows, "job_id long, efficiency double")
    got = dg.approx_quantiles(df).toPandas().set_index("job_id")
    for g in range(1, 101):
        v = sorted(x for j, x in rows if j == g)
        assert got.loc[g, "q95"] == v[math.floor(0.95 * (g - 1))]
        assert got.loc[g, "q50"] == v[math.floor(0.5 * (g - 1))]


def test_mackinnon_p_is_monotone_and_bounded():
    stats = np.linspace(-20, 3, 200)
    ps = [dg.mackinnon_p(s) for s in stats]
    assert all(0 <= p <= 1 for p in ps)
    assert all(a <= b + 1e-12 for a, b in zip(ps, ps[1:]))
    assert dg.mackinnon_p(-3.43) == pytest.approx(0.01, abs=0.003)
    assert dg.mackinnon_p(-2.86) == pytest.approx(0.05, abs=0.01)


def test_adf_separates_noise_from_random_walk(spark):
    rng = np.random.default_rng(7)
    noise = rng.normal(size=400)
    walk = np.cumsum(rng.normal(size=400))
    rows = [(1, i, float(v)) for i, v in enumerate(noise)] + [(2, i, float(v)) for i, v in enumerate(walk)]
    rows += [(3, i, float(v)) for i, v in enumerate(noise[:9])]
    series = spark.createDataFrame(rows, "job_id long, end_time long, efficiency double")
    out = dg.stationarity_test(series).toPandas().set_index("job_id")
    assert 3 not in out.index
    assert out.loc[1, "p_value"] < 0.01
    assert out.loc[2, "p_value"] > 0.1
    assert out.loc[1, "n"] == 400


def test_adf_lag_search_matches_direct_regression():
    rng = np.random.default_rng(3)
    e = rng.normal(size=300)
    y = np.zeros(300)
    for t in range(2, 300):
        y[t] = 0.5 * y[t - 1] + 0.3 * (y[t - 1] - y[t - 2]) + e[t]
    lag, stat, p = dg.adf_test(y)
    x, t = dg._design(y, lag, lag)
    beta = np.linalg.lstsq(x, t, rcond=None)[0]
    assert beta[1] < 0 and stat < -3 and p < 0.05
    assert 0 <= lag <= min(math.ceil(12 * 3 ** 0.25), 300 // 2 - 2)


def test_stationarity_job_runs_on_trace(spark, data_root):
    out = diagnostics.stationarity_test(spark, f"{data_root}/sf0.01").toPandas()
    assert (out.n >= 10).all() and out.p_value.between(0, 1).all()
    assert isinstance(out, pd.DataFrame)
