"""Workload profiles and recommendations: hand-computed cases and what must not change them."""

import pytest
from pyspark.sql import functions as F

from effcast.columns import JOB_EVENT_SCHEMA
from effcast.operators import capacity, lifecycle
from effcast.operators.ranking import exact_quantile
from tests.test_hand_cases import usage

REQUESTS = "job_id long, cpu_request double, memory_request double, disk_space_request double"


def job_events(spark, rows):
    return spark.createDataFrame([(t, None, job, kind, "u", 0, "name", program) for t, job, kind, program in rows],
                                 JOB_EVENT_SCHEMA)


def test_quantiles_of_groups_of_any_size(spark):
    rows = [("big", float(v % 997)) for v in range(5000)] + [("two", 1.0), ("two", 2.0), ("one", 7.0), ("none", None), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    got = {r.g: r.q for r in exact_quantile(df, ["g"], "x", 0.95, "q").collect()}
    expected = {r.g: r.q for r in df.groupBy("g").agg(F.percentile("x", F.lit(0.95)).alias("q")).collect() if r.q is not None}
    assert got == pytest.approx(expected) and got["two"] == pytest.approx(1.95)


def test_recommendations_come_from_early_use_only(spark):
    rows = [(300 * t, 300 * t + 300, 1, 0, float(t), None, 0.0) for t in range(10)] + [(0, 300, 2, 0, 1.0, 1.0, 1.0)]
    asked = spark.createDataFrame([(1, 5.0, 2.0, None)], REQUESTS)
    key = lambda r: (r.job_id, r.resource)
    got = {key(r): tuple(r)[2:] for r in capacity.recommend_requests(usage(spark, rows), asked).collect()}
    assert got[1, "cpu"] == (5.0, pytest.approx(5.7), 3, 3, 8.0)  # steps 0 to 6 hold 0 to 6
    assert got[1, "memory"] == (2.0, None, 0, None, None) and got[1, "disk"] == (None, 0.0, 3, 0, 0.0)
    assert got[2, "cpu"] == (None, None, 1, None, 1.0) and len(got) == 6  # a single interval tests
    late = [(a, b, j, task, 100.0 if a >= 2100 else cpu, m, d) for a, b, j, task, cpu, m, d in rows]
    again = {key(r): r.recommended for r in capacity.recommend_requests(usage(spark, late), asked).collect()}
    assert again == {k: v[1] for k, v in got.items()}


def test_lifecycle_of_restarted_waiting_and_unknown_jobs(spark):
    rows = [(10, 1, 0, None), (15, 1, 1, None), (18, 1, 8, None), (20, 1, 2, None), (20, 1, 0, None), (30, 1, 1, None), (45, 1, 4, None),
            (0, 2, 0, None), (5, 2, 5, None), (7, 3, 7, None), (1, 4, 0, None), (3, 4, 1, None), (3, 4, 1, None), (9, 4, 1, None)]
    expected = {1: (2, 5 + 0, 5 + 15, 4, True), 2: (0, 5, 0, 5, False), 3: (0, 0, 0, None, False), 4: (1, 2, 6, None, False)}
    for order in (rows, rows[::-1], rows + rows[3:9]):
        got = {r.job_id: tuple(r)[1:] for r in lifecycle.job_lifecycle(job_events(spark, order)).collect()}
        # ties go by type: the submission at 20 comes before the eviction at 20, which then ends the job until 30
        assert got == expected


def test_profiles_count_jobs_without_usage(spark):
    events = job_events(spark, [(1, 1, 0, "b"), (2, 1, 1, "a"), (4, 1, 4, None), (1, 2, 0, "a"), (1, 3, 0, None), (1, 4, 0, "A ")])
    summary = spark.createDataFrame([(1, 0.5), (3, 0.9)], "job_id long, mean_efficiency double")
    rows = usage(spark, [(0, 300, 1, 0, 1.0, None, None), (0, 300, 1, 1, 2.0, None, None), (0, 300, 3, 0, 9.0, 9.0, None)])
    out = capacity.profile_programs(rows, lifecycle.job_programs(events), lifecycle.job_lifecycle(events), summary).collect()
    assert {r.program: tuple(r)[1:] for r in out} == {
        "a": (2, 1, 1.0, 2.0, 0.5, pytest.approx(1.95), None), "A ": (1, 0, None, None, None, None, None)}


def test_cutting_a_window_in_two_changes_no_cell(spark):
    cell = capacity.CELL
    asked = spark.createDataFrame([(1, 2.0, 4.0, None)], REQUESTS)
    whole = [(cell // 2, 2 * cell + cell // 4, 1, 0, 1.0, None, 1.0), (0, cell, 1, 1, 0.5, 1.0, None), (5, 5, 1, 2, 9.0, 9.0, 9.0),
             (0, cell, 3, 0, 1.0, 1.0, 1.0)]
    cut = [(cell // 2, cell + 7, *whole[0][2:]), (cell + 7, *whole[0][1:]), *whole[1:]]
    read = lambda rows: {r.cell_start: tuple(r)[1:] for r in capacity.capacity_timeline(usage(spark, rows), asked).collect()}
    got = read(whole + whole[:2])  # repeated rows count once
    assert got == {0: (3, 1.0, 3.0, 1.0, 4.0, 0.0, 0.0), cell: (1, 1.0, 2.0, 0.0, 0.0, 0.0, 0.0),
                   2 * cell: (1, 0.25, 0.5, 0.0, 0.0, 0.0, 0.0)}
    for start, values in read(cut).items():
        assert values == pytest.approx(got[start])


def test_spread_between_tasks(spark):
    rows = [(1, 10, 0, 1.0), (1, 10, 0, 3.0), (1, 10, 1, 0.5), (1, 10, 2, 3.5), (1, 10, 3, None), (1, 20, 0, 2.0), (2, 10, 0, None)]
    df = spark.createDataFrame(rows, "job_id long, end_time long, task_index long, efficiency double")
    got = {(r.job_id, r.end_time): tuple(r)[2:] for r in capacity.task_spread(df).collect()}
    assert got[1, 10] == (3, 2.0, pytest.approx(3.35 - 2.0), pytest.approx(1 / 3))
    assert got[1, 20] == (1, 2.0, 0.0, 0.0) and got[2, 10] == (0, None, None, None)
    scaled = capacity.task_spread(df.withColumn("efficiency", F.col("efficiency") * 8)).collect()
    assert {(r.job_id, r.end_time): r.idle_share for r in scaled} == {k: v[3] for k, v in got.items()}
