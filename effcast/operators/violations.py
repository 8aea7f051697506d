"""Runs of intervals in which a job stays below its service-level objective."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effcast.operators.series import job_window, step_window


def violations(series: DataFrame, objective: float = 0.2) -> DataFrame:
    """Per job, each longest unbroken run of intervals whose Efficiency is strictly below ``objective``.

    ``series`` has ``job_id``, ``end_time`` and ``efficiency``; intervals without
    one are ignored.  A run is ``ongoing`` if no later interval of the job follows.
    """
    known, below = series.where(F.col("efficiency").isNotNull()), F.col("efficiency") < objective
    so_far = step_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = known.select("job_id", "end_time", "efficiency", F.count_if(~below).over(so_far).alias("run"),
                        F.max("end_time").over(job_window()).alias("latest"))
    return runs.where(below).groupBy("job_id", "run").agg(
        F.min("end_time").alias("first_end_time"), F.max("end_time").alias("last_end_time"), F.count("*").alias("n_steps"),
        F.avg("efficiency").alias("mean_efficiency"), (F.max("end_time") == F.max("latest")).alias("ongoing")).drop("run")
