"""Limits that follow use, and forecasts of jobs that haven't run: planted patterns and hand-computed cases."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from effcast.columns import EVENT_SCHEMA, JOB_EVENT_SCHEMA
from effcast.operators import autoscale, group_effects
from effcast.plans import workload
from tests.test_hand_cases import usage

STEP = 300_000_000


def write(spark, root, use, asked=(), submitted=()):
    """Tables of a made-up trace: usage rows, requests (time, job, cpu, memory) and job events (time, job, user, program)."""
    usage(spark, use).write.parquet(f"{root}/task_usage.parquet")
    place = {name: i for i, name in enumerate(EVENT_SCHEMA.names)}
    events = []
    for time, job, cpu, memory in asked:
        row = [None] * len(place)
        for name, value in {"time": time, "job_id": job, "task_index": 0, "event_type": 0, "scheduling_class": 0, "priority": 1,
                            "cpu_request": cpu, "memory_request": memory}.items():
            row[place[name]] = value
        events.append(tuple(row))
    spark.createDataFrame(events, EVENT_SCHEMA).write.parquet(f"{root}/task_events.parquet")
    spark.createDataFrame([(time, None, job, 0, user, 0, "name", program) for time, job, user, program in submitted],
                          JOB_EVENT_SCHEMA).write.parquet(f"{root}/job_events.parquet")


def test_limits_follow_a_daily_rhythm(spark, scratch):
    rnd = random.Random(5)
    wave = lambda t: 0.5 + 0.4 * math.sin(2 * math.pi * t / 288)
    rows = [(t * STEP, (t + 1) * STEP, 1, 0, wave(t) + rnd.uniform(0, 0.05), 0.25, None) for t in range(288 * 5)]
    rows += [(t * STEP, (t + 1) * STEP, 2, 0, float(t), None, None) for t in range(10)] + [(0, STEP, 3, 0, 1.0, 1.0, 1.0)]
    write(spark, scratch, rows, [(0, 1, 2.0, 3.0)])
    got = {(r.job_id, r.resource): r for r in workload.autoscale_requests(spark, scratch, out=f"{scratch}/out").collect()}
    assert set(got) == {(1, "cpu"), (1, "memory"), (2, "cpu")}
    cpu, memory, short = got[1, "cpu"], got[1, "memory"], got[2, "cpu"]
    assert cpu.loss < 0.2 * cpu.constant_loss and 0.01 < cpu.n_exceeded / cpu.n_test < 0.12 and cpu.request == 2.0
    assert (memory.mean_limit, memory.loss, memory.n_exceeded, memory.request) == (0.25, 0.0, 0, 3.0)
    # steps 0 to 6 teach the limit 5.7, which 7, 8 and 9 exceed
    assert tuple(short)[2:] == (None, 3, 8.0, pytest.approx(5.7), 3, pytest.approx(0.95 * 2.3), pytest.approx(0.95 * 2.3))
    assert spark.read.parquet(f"{scratch}/out/limits").count() == cpu.n_test + memory.n_test + 3
    assert {r.kind for r in spark.read.parquet(f"{scratch}/out/models").where("resource = 'cpu' and job_id = 1").collect()} == {
        "quantile_regression"}


def test_a_limit_never_sees_its_own_or_later_uses():
    times, use = np.arange(600) * STEP, np.random.default_rng(1).random(600)
    changed = use.copy()
    changed[400:] = 9.0
    assert np.array_equal(autoscale.known_before(times, use)[1:401], autoscale.known_before(times, changed)[1:401])


def test_effects_of_equal_runs_are_exact_and_noise_has_none(spark):
    rows = [("a", "x", 0.2), ("a", "y", 0.2), ("b", "x", 0.6), ("b", "y", 0.6), (None, "x", 0.4), ("c", "y", None)]
    past = spark.createDataFrame(rows, "program string, user string, e double")
    mean, effects = group_effects.fit_effects(past, ["program", "user"], "e")
    assert mean == pytest.approx(0.4) and {r.level for r in effects.collect()} == {"program"}
    new = spark.createDataFrame([("a", "y"), ("b", None), ("z", "x"), (None, None)], "program string, user string")
    got = [r.yhat for r in group_effects.apply_effects(new, mean, effects, ["program", "user"]).orderBy(F.col("yhat")).collect()]
    assert got == pytest.approx([0.2, 0.4, 0.4, 0.6])
    assert group_effects.fit_effects(past.where("e is null"), ["program"], "e")[0] is None


def test_new_jobs_are_forecast_from_earlier_runs_of_their_program(spark, scratch):
    level = {0: 0.2, 1: 0.5, 2: 0.9}
    rows = lambda late: [(job * STEP + k, (job + 1) * STEP + k, job, 0, late if job * STEP + STEP + k > 14 * STEP else level[job % 3],
                          None, None) for job in range(20) for k in (0, 1)]
    asked = [(job * STEP, job, 1.0, 1.0) for job in range(20) if job != 17]
    submitted = [(job * STEP, job, f"u{job % 2}", f"p{job % 3}") for job in range(18)] + [(19 * STEP + 1, 19, "u1", "p1")]
    seen = []
    for name, late in (("a", 0.3), ("b", 77.0)):
        write(spark, f"{scratch}/{name}", rows(late), asked, submitted)
        seen.append({r.job_id: r for r in workload.forecast_new_jobs(spark, f"{scratch}/{name}").collect()})
    first, second = seen
    assert set(first) == {14, 15, 16, 18, 19}  # 17 never asked for anything, so it has no Efficiency
    assert {j: r.yhat for j, r in first.items()} == {j: r.yhat for j, r in second.items()}
    assert [first[j].yhat for j in (14, 15, 16)] == pytest.approx([level[2], level[0], level[1]])  # only CPU is known
    assert first[19].yhat == pytest.approx(first[19].baseline)  # its only event comes after its start
