"""Forecasts of whole jobs on usage tables with a planted signal, and objectives kept over a stream."""

import numpy as np
import pytest

from effcast.columns import EVENT_SCHEMA
from effcast.operators.features import filled_lags, latest_lags
from effcast.operators.violations import violations
from effcast.plans import forecasting, streams
from effcast.plans.oracles import load_sql
from tests.helpers import assert_frames_match, run_sql
from tests.test_hand_cases import usage


@pytest.fixture()
def planted(spark, tiny, tmp_path):
    """Writes tables in which each job's Efficiency follows a given series (made up for the test)."""

    def write(name, series):
        root = str(tmp_path / name)
        rows = [(300 * t, 300 * t + 300, job, task, None if np.isnan(v) else float(v), None, None)
                for job, values in series.items() for t, v in enumerate(values) for task in (0, 1)]
        usage(spark, rows).write.parquet(f"{root}/task_usage.parquet")
        spark.createDataFrame([(0, 0, job, 0, 1, 0, "u", 0, 0, 1.0, 1.0, None, False) for job in series],
                              EVENT_SCHEMA).write.parquet(f"{root}/task_events.parquet")
        for table in ("trace_schema", "feature_sets"):
            spark.read.parquet(f"{tiny}/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
        return root

    return write


def rhythm(job, n):
    return 0.5 + 0.3 * np.sin(np.arange(n) / 5 + job) + np.random.default_rng(job).normal(scale=0.02, size=n)


def test_forecasts_of_jobs_too_short_to_learn_from(spark, planted):
    out = forecasting.forecast_ahead(spark, planted("short", {1: np.array([0.4, 0.6]), 2: np.array([0.3, np.nan])})).collect()
    assert {(r.job_id, r.horizon): r.yhat for r in out} == {(j, h): y for j, y in ((1, 0.6), (2, 0.3)) for h in (3, 6, 12)}


def test_latest_inputs_equal_those_of_the_next_recorded_step(spark):
    values = [(1, t, float(t * t % 7), None if t % 3 else float(t)) for t in range(20)]
    rows = lambda n: spark.createDataFrame(values[:n], "job_id long, end_time long, a double, b double")
    next_step = filled_lags(rows(16), ["a"], 4, "x").where("end_time = 15").first().x
    assert latest_lags(rows(15), ["a"], 4, "x").first().x == next_step == [float(t * t % 7) for t in range(11, 15)]
    one = latest_lags(rows(2), ["a", "b"], 3, "x").first().x
    assert one == [0.0, 0.0, 0.0, 0.0, 1.0, 0.0]


def test_saved_regressors_carry_over_to_unseen_jobs(spark, planted, scratch):
    root = planted("unseen", {job: rhythm(job, 150) for job in range(1, 6)} | {7: rhythm(7, 5), 8: rhythm(8, 2)})
    out = forecasting.score_unseen_jobs(spark, root, out=scratch).collect()
    got = {(r.job_id, r.horizon): r for r in out}
    assert set(got) == {(job, h) for job in range(1, 6) for h in (3, 6, 12)} | {(7, 3)}
    assert all(r.rmse < r.naive_rmse for r in out if r.job_id < 7)
    assert [got[1, h].n for h in (3, 6, 12)] == [147, 144, 138] and got[7, 3].n == 2


def test_all_aggregations_beat_the_previous_value(spark, planted):
    def noisy(job):
        y, rng = [0.5], np.random.default_rng(job)
        for _ in range(499):
            y.append(0.5 + 0.3 * (y[-1] - 0.5) + rng.normal(scale=0.05))
        return np.array(y)

    root = planted("noisy", {1: noisy(1), 2: noisy(2), 3: noisy(3)[:1]})
    out = forecasting.compare_aggregations(spark, root).collect()
    assert {(r.job_id, r.aggregation) for r in out} == {(j, a) for j in (1, 2) for a in ("mean", "q95", "max")}
    assert all(r.rmse < r.naive_rmse and r.n_train == 350 and r.n_test == 150 and abs(r.mean_y - 0.5) < 0.05 for r in out)


def test_violations_are_unbroken_runs(spark):
    values = [0.1, 0.3, 0.1, None, 0.1, 0.2, 0.05]
    series = spark.createDataFrame([(1, t, v) for t, v in enumerate(values)] + [(2, 0, 0.9), (3, 0, None)],
                                   "job_id long, end_time long, efficiency double")
    got = sorted(tuple(r) for r in violations(series).collect())
    assert got == [(1, 0, 0, 1, 0.1, False), (1, 2, 4, 2, 0.1, False), (1, 6, 6, 1, 0.05, True)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_violations_over_a_stream_equal_the_batch_result(spark, data_root, dataset):
    root = f"{data_root}/{dataset}"
    assert_frames_match(streams.track_slo_violations(spark, root).toPandas(), run_sql(root, load_sql("track_slo_violations")))
