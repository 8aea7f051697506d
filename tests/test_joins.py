"""The shuffle-join path for request tables too large to broadcast."""

import re
from contextlib import contextmanager

import pytest

from effcast.plans import fleet
from effcast.plans.oracles import load_sql
from tests.helpers import assert_frames_match, run_sql

NO_BROADCAST = {
    "effcast.broadcast.maxRows": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["attach_requests", "aggregate_mean", "fleet_efficiency_summary"])
def test_shuffle_join_matches_reference_sql(spark, odd, name):
    with settings(spark, NO_BROADCAST):
        actual = getattr(fleet, name)(spark, odd).toPandas()
    assert_frames_match(actual, run_sql(odd, load_sql(name)))


def test_interval_aggregation_shuffles_after_its_partial_step(spark, odd):
    with settings(spark, NO_BROADCAST):
        series = fleet.interval_series(spark, odd, ["efficiency"])
        plan = series._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert re.search(r"hashpartitioning\(job_id#\d+L?, end_time#\d+L?", plan)
