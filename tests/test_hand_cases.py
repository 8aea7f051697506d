"""Small hand-computed cases for the operators, including nulls and edge rows."""

import math

import pytest
from pyspark.sql import functions as F

from effcast.columns import ENRICHED_COLUMNS, EVENT_SCHEMA, USAGE_COLUMNS, USAGE_SCHEMA
from effcast.operators import efficiency as eff
from effcast.operators import features as fe
from effcast.operators import metrics as m
from effcast.operators import series as ser
from effcast.operators import splits as spl


def events(spark, rows):
    full = [(t, 0, j, ti, 1, 0, "u", 0, 0, c, mem, d, False) for t, j, ti, c, mem, d in rows]
    return spark.createDataFrame(full, EVENT_SCHEMA)


def usage(spark, rows):
    full = []
    for start, end, job, task, cpu, mem, disk in rows:
        r = [None] * len(USAGE_COLUMNS)
        r[:5] = [start, end, job, task, 7]
        r[USAGE_COLUMNS.index("cpu_rate")] = cpu
        r[USAGE_COLUMNS.index("canonical_memory_usage")] = mem
        r[USAGE_COLUMNS.index("local_disk_space_usage")] = disk
        full.append(tuple(r))
    return spark.createDataFrame(full, USAGE_SCHEMA)


def test_first_request_takes_one_row(spark):
    ev = events(spark, [(3, 1, 0, None, 0.2, 0.1), (5, 1, 0, 0.5, 0.25, None), (9, 1, 0, 1.0, 1.0, 1.0),
                        (5, 1, 0, 0.5, 0.25, None),
                        (0, 2, 4, 0.3, 0.1, None), (0, 2, 4, 0.3, 0.1, 0.5), (0, 2, 3, 0.9, 0.9, 0.9),
                        (1, 3, 0, None, None, 1.0)])
    got = {r.job_id: (r.cpu_request, r.memory_request, r.disk_space_request)
           for r in eff.first_request(ev).collect()}
    assert got == {1: (0.5, 0.25, None), 2: (0.9, 0.9, 0.9)}


def test_ratios_and_efficiency(spark):
    us = usage(spark, [(0, 300, 1, 0, 0.25, 0.25, 0.1), (0, 300, 1, 1, None, None, None),
                       (0, 300, 2, 0, 0.5, 0.5, 0.5), (0, 300, 9, 0, 0.1, 0.1, 0.1)])
    reqs = spark.createDataFrame([(1, 0.5, 0.25, None), (2, 0.0, 0.5, 0.25)],
                                 "job_id long, cpu_request double, memory_request double, disk_space_request double")
    rows = {(r.job_id, r.task_index): r for r in eff.enrich(us, reqs).collect()}
    a = rows[(1, 0)]
    assert (a.cpu_ratio_usage, a.memory_ratio_usage, a.disk_ratio_usage, a.efficiency) == (0.5, 1.0, None, 0.75)
    assert rows[(1, 1)].efficiency is None
    b = rows[(2, 0)]
    assert b.cpu_ratio_usage is None and b.disk_ratio_usage == 2.0 and b.efficiency == 1.5
    assert rows[(9, 0)].efficiency is None and len(rows) == 4
    assert eff.enrich(us, reqs).columns == ENRICHED_COLUMNS


def test_interval_aggregates(spark):
    df = spark.createDataFrame([(1, 10, 1.0), (1, 10, 2.0), (1, 10, 4.0), (1, 10, None), (1, 20, None)],
                               "job_id long, end_time long, x double")
    mean = {r.end_time: (r.n_rows, r.x) for r in ser.aggregate_mean(df, ["x"]).collect()}
    q95 = {r.end_time: r.x for r in ser.aggregate_q95(df, ["x"]).collect()}
    mx = {r.end_time: r.x for r in ser.aggregate_max(df, ["x"]).collect()}
    assert mean[10][0] == 4 and mean[10][1] == pytest.approx(7 / 3) and mean[20] == (1, None)
    assert q95[10] == pytest.approx(3.8) and q95[20] is None
    assert mx[10] == 4.0 and mx[20] is None
    with pytest.raises(ValueError):
        ser.aggregate(df, "median", ["x"])


def test_minmax_scale_and_inverse(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (1, 2, 2.0), (1, 3, 5.0), (1, 4, None), (2, 1, 3.0), (2, 2, 3.0)],
                               "job_id long, end_time long, efficiency double")
    scaled = {(r.job_id, r.end_time): r.efficiency for r in ser.minmax_scale(df, ["efficiency"]).collect()}
    assert [scaled[(1, t)] for t in (1, 2, 3, 4)] == [0.0, 0.25, 1.0, None]
    assert scaled[(2, 1)] == 0.0 and scaled[(2, 2)] == 0.0
    stats = ser.fit_minmax(df, ["efficiency"])
    z = ser.minmax_scale(df, ["efficiency"]).select("job_id", "end_time", F.col("efficiency").alias("y"))
    back = {(r.job_id, r.end_time): r.y for r in ser.inverse_scale(z, stats, ["y"]).collect()}
    assert back[(1, 3)] == 5.0 and back[(2, 2)] == 3.0 and back[(1, 4)] is None


def test_lag_lead_and_impute(spark):
    df = spark.createDataFrame([(1, t, v) for t, v in zip(range(4), [1.0, 2.0, 4.0, 8.0])],
                               "job_id long, end_time long, x double")
    frame = fe.lag_lead_frame(df, ["x"], 1, 2)
    filled = fe.impute_mean(frame, ["x_lag1", "x_lead0", "x_lead1"]).orderBy("end_time").collect()
    assert [r.x_lag1 for r in filled] == pytest.approx([7 / 3, 1, 2, 4])
    assert [r.x_lead1 for r in filled] == pytest.approx([2, 4, 8, 14 / 3])


def test_splits_on_hand_lengths(spark):
    def indexed(n):
        return ser.index_steps(spark.createDataFrame([(1, t, 0.0) for t in range(n)],
                                                     "job_id long, end_time long, efficiency double"))

    def counts(df):
        return {r.split: r["count"] for r in df.groupBy("split").count().collect()}

    assert counts(spl.split_by_count(indexed(57), 4032)) == {"train": 57}
    assert counts(spl.split_by_fraction(indexed(57), 0.7)) == {"train": 39, "test": 18}
    assert counts(spl.split_batch_aligned(indexed(57), 0.7, 32)) == {"train": 32, "test": 25}
    assert counts(spl.split_three_way(indexed(16))) == {"train": 10, "validation": 3, "test": 3}
    assert counts(spl.split_three_way(indexed(4))) == {"train": 3, "validation": 1}
    assert counts(spl.split_by_fraction(indexed(720), 0.7)) == {"train": 503, "test": 217}
    folds = spl.expanding_folds(indexed(150), 72).groupBy("fold").agg(
        F.min("step").alias("a"), F.max("step").alias("b"), F.first("history_rows").alias("h")).collect()
    assert sorted((r.fold, r.a, r.b, r.h) for r in folds) == [(0, 0, 71, 0), (1, 72, 143, 72), (2, 144, 149, 144)]


def test_metrics_hand_case(spark):
    rows = [("m", 1, t, 0, y, yh) for t, (y, yh) in enumerate([(1.0, 1.0), (2.0, 3.0), (4.0, 3.0), (8.0, 6.0)])]
    rows += [("m", 1, 9, 0, None, 1.0), ("m", 1, 2, 0, 4.0, 3.0), ("m", 2, 0, 0, None, None)]
    df = spark.createDataFrame(rows, "model_id string, job_id long, end_time long, horizon int, y double, yhat double")
    out = m.forecast_scores(df).collect()
    assert len(out) == 1
    s = out[0]
    assert s.n == 4
    expected = {"mae": 1, "mse": 1.5, "rmse": 1.224745, "nrmse": 0.326599, "rmspe": 0.306186, "rmsse": 0.524891,
                "rmsse_sqrt_scale": 0.801784, "rmsse_multilag": 0.088536, "scaled_sse": 1.102041,
                "naive_rmse": 2.645751, "naive_nrmse": 0.705534, "abs_bias": 0.5}
    for k, v in expected.items():
        assert getattr(s, k) == pytest.approx(v, abs=1e-6), k


def test_metrics_zero_actuals_and_short_groups(spark):
    rows = [("m", 1, 0, 0, 0.0, 1.0), ("m", 1, 1, 0, 0.0, 0.5), ("m", 2, 0, 0, 2.0, 1.0)]
    df = spark.createDataFrame(rows, "model_id string, job_id long, end_time long, horizon int, y double, yhat double")
    got = {r.job_id: r for r in m.forecast_scores(df).collect()}
    assert got[1].rmspe is None and got[1].n_skipped == 2 and got[1].nrmse is None
    assert got[1].rmsse is None  # d_1 = 0
    assert got[2].naive_rmse is None and got[2].rmsse is None and got[2].rmsse_multilag is None
    blocks = m.block_loss(df, size=1).where("job_id = 1").orderBy("block").collect()
    assert [(b.block, b.n, b.loss) for b in blocks] == [(0, 1, 1.0), (1, 1, 0.5)]


def test_quantile_ranks_on_four_values(spark):
    from effcast.operators.diagnostics import approx_quantiles

    df = spark.createDataFrame([(1, float(v)) for v in [5, 1, 4, 2]] + [(2, None)], "job_id long, efficiency double")
    out = approx_quantiles(df).collect()
    assert len(out) == 1
    assert out[0].n_values == 4 and out[0].q50 == 2.0 and out[0].q95 == 4.0


def test_efficiency_by_user_pools_each_users_jobs(spark, tiny, scratch):
    from effcast.plans import fleet

    def event(job, user, cpu, mem):
        return (0, 0, job, 0, 1, 0, user, 0, 0, cpu, mem, None, False)

    ev = spark.createDataFrame([event(1, "b", 1.0, 1.0), event(1, "a", 1.0, 1.0), event(2, "a", 0.5, 0.5),
                                event(3, None, 1.0, 1.0), event(4, "c", None, 1.0)], EVENT_SCHEMA)
    us = usage(spark, [(0, 300, 1, 0, 0.5, 0.5, None), (0, 300, 1, 1, 0.5, 0.5, None),
                       (300, 600, 1, 0, 1.0, 1.0, None),
                       (0, 300, 2, 0, 0.25, 0.25, None), (300, 600, 2, 0, 0.5, 0.0, None),
                       (600, 900, 2, 0, None, None, None),
                       (0, 300, 3, 0, 0.1, 0.1, None), (0, 300, 4, 0, 0.1, 0.1, None)])
    ev.write.parquet(f"{scratch}/task_events.parquet")
    us.write.parquet(f"{scratch}/task_usage.parquet")
    spark.read.parquet(f"{tiny}/trace_schema.parquet").write.parquet(f"{scratch}/trace_schema.parquet")
    got = {r.user: r for r in fleet.efficiency_by_user(spark, scratch).collect()}
    assert set(got) == {"a", None}
    a = got["a"]
    assert (a.n_jobs, a.n_rows) == (2, 6)
    assert math.isclose(a.mean_efficiency, 0.6) and math.isclose(a.mean_job_efficiency, 0.625)
    assert math.isclose(a.naive_rmse, math.sqrt(0.125))
    none = got[None]
    assert (none.n_jobs, none.n_rows, none.naive_rmse) == (1, 1, None)
    assert math.isclose(none.mean_efficiency, 0.1)


def test_request_drift_follows_the_latest_update(spark):
    def event(t, job, kind, cpu, mem, task=0):
        return (t, 0, job, task, 1, kind, "u", 0, 0, cpu, mem, None, False)

    ev = spark.createDataFrame([
        event(0, 1, 0, 0.5, 0.25), event(10, 1, 8, 0.75, 0.25), event(20, 1, 8, 0.25, 0.5),
        event(30, 1, 8, None, 1.0),
        event(0, 2, 0, 0.5, 0.5), event(5, 2, 4, 0.9, 0.9),
        event(0, 3, 8, 0.2, 0.2), event(7, 3, 8, 0.4, 0.1, task=1), event(7, 3, 8, 0.3, 0.1, task=1),
        event(0, 4, 8, None, 0.3)], EVENT_SCHEMA)
    got = {r.job_id: r for r in eff.request_drift(ev).collect()}
    assert set(got) == {1, 2, 3}
    one = got[1]
    assert (one.cpu_request, one.memory_request, one.n_updates) == (0.5, 0.25, 2)
    assert (one.final_cpu_request, one.final_memory_request) == (0.25, 0.5)
    assert (one.max_cpu_change, one.max_memory_change) == (0.25, 0.25)
    two = got[2]
    assert (two.n_updates, two.final_cpu_request, two.max_cpu_change, two.max_memory_change) == (0, 0.5, 0.0, 0.0)
    three = got[3]
    assert (three.cpu_request, three.n_updates, three.final_cpu_request, three.final_memory_request) == (0.2, 3, 0.4, 0.1)
    assert math.isclose(three.max_cpu_change, 0.2) and math.isclose(three.max_memory_change, 0.1)


def test_block_losses_on_two_horizons(spark):
    from effcast.operators.metrics import block_loss

    rows = [("m", 1, t, h, float(t), float(t + error)) for t, errors in enumerate([(1, -2), (3, 0), (0, 4)])
            for h, error in enumerate(errors)]
    forecasts = spark.createDataFrame(rows, "model_id string, job_id long, end_time long, horizon int, y double, yhat double")
    plain = {(r.horizon, r.block): r.loss for r in block_loss(forecasts, 2).collect()}
    assert plain == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 4}
    squared = {(r.horizon, r.block): r.loss for r in block_loss(forecasts, 1, "squared").collect()}
    assert squared == {(0, 0): 1, (0, 1): 9, (0, 2): 0, (1, 0): 4, (1, 1): 0, (1, 2): 16}
    summed = block_loss(forecasts, 2, over_horizons=True).collect()
    assert sorted((r.block, r.n, r.first_end_time, r.loss) for r in summed) == [(0, 2, 0, 3), (1, 1, 2, 4)]


def test_sequence_series_scales_with_the_range_of_task_rows(spark):
    from effcast.plans.examples import sequence_series
    from effcast.sources.feature_sets import FeatureSet

    rows = [(1, 10, 0.0, 5.0), (1, 10, 4.0, 5.0), (1, 20, 8.0, 5.0), (1, 20, None, 99.0), (2, 10, 3.0, None)]
    usage = spark.createDataFrame(rows, "job_id long, end_time long, cpu_rate double, efficiency double")
    out = sequence_series(usage, FeatureSet("small", "end_time", ("cpu_rate",), "efficiency")).collect()
    assert sorted(tuple(r) for r in out) == [(1, 10, 0.25, 0.0), (1, 20, 1.0, 0.0)]
