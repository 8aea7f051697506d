"""Seeded window sampling and sequence windows."""

import pytest

from effcast.operators import scoring
from effcast.operators import splits as spl
from effcast.operators.features import filled_lags, latest_lags
from effcast.operators.series import aggregate, minmax_scale
from effcast.plans import examples
from effcast.plans.fleet import enriched


def test_sample_windows_counts_range_and_repeat(spark, data_root):
    root = f"{data_root}/sf0.01"
    a = examples.sample_windows(spark, root, seed=7).toPandas()
    b = examples.sample_windows(spark, root, seed=7).toPandas()
    c = examples.sample_windows(spark, root, seed=8).toPandas()
    key = ["job_id", "split", "epoch", "draw"]
    a, b = a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True)
    assert a.equals(b)
    assert not a.window_start.equals(c.sort_values(key).reset_index(drop=True).window_start)
    windows = examples.sequence_windows(spark, root).groupBy("job_id", "split").count().toPandas()
    k = {(r.job_id, r.split): r["count"] for _, r in windows.iterrows()}
    assert set(a.split) <= {"train", "validation"}
    for (job, split, epoch), grp in a.groupby(["job_id", "split", "epoch"]):
        n = k[(job, split)]
        assert sorted(grp.draw) == list(range(n))
        assert grp.window_start.between(0, max(n - 2, 0)).all()
    assert set(a.epoch) == {1, 2, 3}


def test_sample_windows_single_window_and_uniformity(spark):
    counts = spark.createDataFrame([(1, "train", 1), (2, "train", 5), (3, "validation", 4000), (4, "test", 9)],
                                   "job_id long, split string, k long")
    out = spl.sample_windows(counts, seed=1, epochs=2).toPandas()
    assert (out[out.job_id == 1].window_start == 0).all()
    assert 4 not in set(out.job_id)
    big = out[out.job_id == 3].window_start
    assert big.between(0, 3998).all()
    assert abs(big.mean() - 3998 / 2) < 100


def test_sequence_windows_hand_case(spark):
    rows = [(1, "train", t, float(t), float(t + 1)) for t in range(5)]
    df = spark.createDataFrame(rows, "job_id long, split string, end_time long, a double, efficiency double")
    out = spl.sequence_windows(df, ["a"], L=2, P=1).orderBy("window_start").collect()
    assert [r.decoder for r in out] == [[1.0, 2.0], [2.0, 3.0], [3.0, 4.0]]
    assert [r.target for r in out] == [[3.0], [4.0], [5.0]]
    assert [r.encoder for r in out][0] == [[0.0], [1.0]]


@pytest.mark.parametrize("agg", ["q95", "max"])
def test_examples_from_other_interval_aggregations(spark, tiny, scratch, agg):
    """The label is the chosen aggregate of Efficiency, scaled by its own range in the job."""
    found = examples.prepare_one_step_examples(spark, tiny, out=scratch, agg=agg).where("not label_imputed")
    series = aggregate(enriched(spark, tiny), agg, ["efficiency"])
    scaled = minmax_scale(series, ["efficiency"]).where("efficiency is not null")
    both = found.join(scaled, ["job_id", "end_time"])
    assert found.count() == scaled.count() == both.where("abs(label - efficiency) < 1e-9").count() > 0


def scaled_and_sorts(spark):
    """A small scaled series, and how often a plan over it sorts rows."""
    rows = [(job, t, float(t % 5), float(t * job % 7)) for job in (1, 2) for t in range(20)]
    series = spark.createDataFrame(rows, "job_id long, end_time long, a double, efficiency double")
    return minmax_scale(series, ["a", "efficiency"]), lambda df: df._jdf.queryExecution().executedPlan().toString().count("Sort [")


def test_lags_need_one_sort(spark):
    scaled, sorts = scaled_and_sorts(spark)
    assert sorts(filled_lags(scaled, ["a", "efficiency"], 3, "x")) == 1
    assert sorts(latest_lags(scaled, ["a", "efficiency"], 3, "x")) == 1


def test_scoring_frame_needs_one_sort(spark):
    scaled, sorts = scaled_and_sorts(spark)
    assert sorts(scoring.scoring_frame(scaled, ["a", "efficiency"], "efficiency", 3, [0, 2])) == 1


def test_multi_horizon_examples_need_one_sort(spark):
    scaled, sorts = scaled_and_sorts(spark)
    assert sorts(examples.multi_horizon_frame(scaled, ["a", "efficiency"], "efficiency", 3, [0, 2])) == 1
