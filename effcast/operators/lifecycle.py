"""What a job went through: queueing, running, and how it ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The trace's event types: a job is submitted, scheduled, and ends in one of five ways; later types only update it.
SUBMIT, SCHEDULE, FINISH, LAST_END = 0, 1, 4, 6


def job_lifecycle(events: DataFrame) -> DataFrame:
    """Per job: how often it started to run, time queued and run over all attempts, and its outcome.

    Events are ordered by time, then type.  A submission queues the job, a
    scheduling runs it, an end ends it, each until the next such event; the last
    state has no length.  ``outcome`` is the type of the last event if it is an end.
    ``complete`` means that the record starts with a submission after the trace
    began and ends with an outcome.  Repeated rows change nothing.  A job with
    updates only keeps a row of zeros.
    """
    kind = F.when(F.col("event_type").between(SUBMIT, LAST_END), F.col("event_type"))
    states = events.select("job_id", F.when(kind.isNotNull(), F.col("time")).alias("time"), kind.alias("kind")).distinct()
    in_order = Window.partitionBy("job_id").orderBy(F.col("kind").isNull(), "time", "kind")
    is_state = F.col("kind").isNotNull()
    steps = states.select(
        "job_id", "time", "kind", F.lag("kind").over(in_order).alias("before"),
        (F.lead("time").over(in_order) - F.col("time")).alias("length"))  # null before updates, as their time is null
    total = lambda state: F.coalesce(F.sum(F.when(F.col("kind") == state, F.col("length"))), F.lit(0))
    starts = is_state & (F.col("kind") == SCHEDULE) & ~F.coalesce(F.col("before") == SCHEDULE, F.lit(False))
    event = F.when(is_state, F.struct("time", "kind"))
    jobs = steps.groupBy("job_id").agg(
        F.count_if(starts).alias("n_runs"), total(SUBMIT).alias("queue_us"), total(SCHEDULE).alias("run_us"),
        F.min(event).alias("first"), F.max(event).alias("last"))
    outcome = F.when(F.col("last.kind") > SCHEDULE, F.col("last.kind")).cast("int")
    submitted = (F.col("first.kind") == SUBMIT) & (F.col("first.time") > 0)
    return jobs.select("job_id", "n_runs", "queue_us", "run_us", outcome.alias("outcome"),
                       F.coalesce(submitted & outcome.isNotNull(), F.lit(False)).alias("complete"))


def job_programs(events: DataFrame) -> DataFrame:
    """Each job's program: the smallest logical name on its events; jobs without one are left out."""
    return (events.where(F.col("logical_job_name").isNotNull()).groupBy("job_id")
            .agg(F.min("logical_job_name").alias("program")))
