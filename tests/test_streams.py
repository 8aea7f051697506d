"""Streaming jobs equal their batch results, also across restarts and late files."""

import os

import pytest
from pyspark.sql import functions as F

from effcast.columns import FULL_SET, USAGE_COLUMNS
from effcast.operators.efficiency import first_request
from effcast.operators.series import aggregate_mean
from effcast.plans import streams
from effcast.plans.fleet import enriched
from effcast.plans.oracles import load_sql
from effcast.sources.tables import read_table, task_events, task_usage
from effcast.streaming import scoring as ss
from effcast.streaming import usage_stream as us
from tests.helpers import assert_frames_match, run_sql


@pytest.fixture()
def shards(spark, odd, scratch):
    """The odd usage table cut into four files, the last one holding rows of early intervals."""
    usage = task_usage(spark, odd).withColumn("part", F.pmod(F.xxhash64(*USAGE_COLUMNS), F.lit(4)))
    folder = f"{scratch}/usage"
    for i in range(4):
        usage.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{folder}/p{i}")
    return folder


def _stage_files(src, dst, parts):
    os.makedirs(dst, exist_ok=True)
    for i in parts:
        for f in os.listdir(f"{src}/p{i}"):
            if f.endswith(".parquet"):
                os.link(f"{src}/p{i}/{f}", f"{dst}/p{i}-{f}")


def test_interval_stream_resumes_without_loss_or_copies(spark, odd, shards, scratch):
    reqs = first_request(task_events(spark, odd))
    src, out = f"{scratch}/arriving", f"{scratch}/state"
    _stage_files(shards, src, [0, 1])
    us.interval_efficiency(spark, src, reqs, out)
    _stage_files(shards, src, [2, 3])
    us.interval_efficiency(spark, src, reqs, out)
    final = us.interval_efficiency(spark, src, reqs, out).toPandas()
    assert_frames_match(final, run_sql(odd, load_sql("stream_interval_efficiency")))


def test_score_stream_equals_batch_scoring(spark, odd, shards, scratch):
    intercept, weights = streams.stream_model(read_table(spark, odd, "linear_models"), None)
    stats = ss.job_statistics(aggregate_mean(enriched(spark, odd), FULL_SET, with_count=False), FULL_SET)
    reqs = first_request(task_events(spark, odd))
    src, out = f"{scratch}/arriving", f"{scratch}/scores"
    _stage_files(shards, src, [0, 1, 2])
    ss.score_stream(spark, src, reqs, stats, FULL_SET, intercept, weights, out)
    _stage_files(shards, src, [3])
    got = ss.score_stream(spark, src, reqs, stats, FULL_SET, intercept, weights, out).toPandas()
    from effcast.operators.efficiency import build_job_efficiency
    batch_means = aggregate_mean(build_job_efficiency(task_usage(spark, odd), task_events(spark, odd)),
                                 FULL_SET, with_count=False)
    expected = ss.forecast_intervals(batch_means, stats, FULL_SET, intercept, weights).toPandas()
    assert_frames_match(got[["job_id", "end_time", "yhat"]], expected)


def test_stream_refuses_models_it_cannot_apply(spark):
    rows = [("a", None, ["x_lag1", "y_lag1"], [1.0]), ("b", None, ["x_lag1", "x_lag2"], [1.0, 2.0]),
            ("c", None, ["x_lag1", "y_lag1"], [3.0, 4.0]), ("d", 7, ["x_lag1"], [5.0])]
    models = spark.createDataFrame(rows, "model_id string, job_id long, feature_names array<string>, weights array<double>")
    models = models.selectExpr("*", "0.5D AS intercept", "'one_step' AS kind", "'full' AS feature_set")
    assert streams.stream_model(models, None) == (0.5, {"x": 3.0, "y": 4.0})
    assert streams.stream_model(models, "d") == (0.5, {"x": 5.0})
    for name in ("a", "b", "missing"):
        with pytest.raises(ValueError):
            streams.stream_model(models, name)
