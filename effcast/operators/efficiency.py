"""Requests, used-over-requested ratios and row Efficiency.

Efficiency of a usage row is the mean of its CPU, memory and disk ratios,
each ratio being the used amount over the job's requested amount.  A job's
request is taken once, from its first valid task event, and given to every
task and interval of the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effcast.columns import ENRICHED_COLUMNS, RATIO_COLUMNS, REQUEST_COLUMNS, USAGE_COLUMNS
from effcast.functions.exprs import mean_of_present, ratio
from effcast.operators.joins import broadcast_if_small, sized


def filter_jobs(df: DataFrame, job_ids: Iterable[int]) -> DataFrame:
    """Rows whose ``job_id`` value is in ``job_ids`` (a pushed-down IN filter)."""
    ids = [int(j) for j in job_ids]
    return df.where(F.col("job_id").isin(ids)) if ids else df.where(F.lit(False))


def busiest_jobs(usage: DataFrame, k: int) -> list[int]:
    """The ``k`` job ids with the most rows, ties to the smaller id.

    A top-k: partial counts per job, then only ``k`` ids reach the driver.
    """
    top = (usage.groupBy("job_id").count()
           .orderBy(F.col("count").desc(), F.col("job_id").asc()).limit(k))
    return [int(r.job_id) for r in top.collect()]


def valid_requests(events: DataFrame) -> DataFrame:
    """Events that state both a CPU and a memory request (disk may be missing)."""
    return events.where(F.col("cpu_request").isNotNull() & F.col("memory_request").isNotNull())


def first_request(events: DataFrame) -> DataFrame:
    """Each job's first valid request triple, all three values from one event.

    "First" orders by time, task index, then the CPU, memory and disk
    requests ascending with a missing disk request after any value.  A
    ``min`` over a struct does this in one partial-then-final aggregation,
    so a job with very many events costs no more than a counter.
    """
    order_key = F.struct(
        F.col("time"),
        F.col("task_index"),
        F.col("cpu_request"),
        F.col("memory_request"),
        F.col("disk_space_request").isNull().alias("disk_missing"),
        F.col("disk_space_request"),
    )
    first = valid_requests(events).groupBy("job_id").agg(F.min(order_key).alias("r"))
    return first.select(
        "job_id",
        F.col("r.cpu_request").alias("cpu_request"),
        F.col("r.memory_request").alias("memory_request"),
        F.col("r.disk_space_request").alias("disk_space_request"),
    )


def job_owners(events: DataFrame) -> DataFrame:
    """Each job's user: the one on the event row that gives its first valid request.

    The row is chosen by ``first_request``'s ordering, then by user (a
    missing user last), so rows tied on everything else resolve the same way
    in every run.  Jobs without a valid request have no owner.
    """
    order_key = F.struct(
        F.col("time"), F.col("task_index"), F.col("cpu_request"), F.col("memory_request"),
        F.col("disk_space_request").isNull().alias("disk_missing"), F.col("disk_space_request"),
        F.col("user").isNull().alias("user_missing"), F.col("user"),
    )
    first = valid_requests(events).groupBy("job_id").agg(F.min(order_key).alias("r"))
    return first.select("job_id", F.col("r.user").alias("user"))


UPDATE_EVENT = 8  # the trace's event type for a changed request


def request_drift(events: DataFrame) -> DataFrame:
    """How far later update events move each job's request from its first valid one.

    For every job with a first valid request: the number of update events
    stating both a CPU and a memory request (repeated rows count each time),
    the request in force after the latest update (by time, task index, then
    larger requests; the first request when there is none), and the largest
    absolute change of each request over the updates (0 without updates).
    Updates are reduced per job first (count, latest, smallest and largest
    request; the largest change is at one of the extremes), so both sides
    are one row per job before they meet.
    """
    first = first_request(events)
    latest = F.struct("time", "task_index", "cpu_request", "memory_request")
    updates = valid_requests(events).where(F.col("event_type") == UPDATE_EVENT)
    stats = updates.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_updates"), F.max(latest).alias("last"),
        F.min("cpu_request").alias("cpu_lo"), F.max("cpu_request").alias("cpu_hi"),
        F.min("memory_request").alias("mem_lo"), F.max("memory_request").alias("mem_hi"))
    joined = first.join(broadcast_if_small(stats), "job_id", "left")

    def largest_change(c: str, lo: str, hi: str) -> Column:
        return F.coalesce(F.greatest(F.col(hi) - F.col(c), F.col(c) - F.col(lo)), F.lit(0.0))

    return joined.select(
        "job_id", "cpu_request", "memory_request",
        F.coalesce("n_updates", F.lit(0)).cast("bigint").alias("n_updates"),
        F.coalesce(F.col("last.cpu_request"), F.col("cpu_request")).alias("final_cpu_request"),
        F.coalesce(F.col("last.memory_request"), F.col("memory_request")).alias("final_memory_request"),
        largest_change("cpu_request", "cpu_lo", "cpu_hi").alias("max_cpu_change"),
        largest_change("memory_request", "mem_lo", "mem_hi").alias("max_memory_change"))


# Copies of each job's request in the shuffle join used when the request
# table is too large to broadcast.
REQUEST_COPIES = 8


def attach_requests(usage: DataFrame, requests: DataFrame) -> DataFrame:
    """Every usage row with its job's request triple (nulls for jobs without one).

    ``requests`` holds one row per job; it is broadcast when its size is
    proven small.  Otherwise the join shuffles on (job, copy): each usage
    row takes one of ``REQUEST_COPIES`` copies of its job's request, chosen
    by a hash of task and time.  A job with very many rows then lands in
    several partitions, AQE's skew join may split those further, and the
    interval aggregation that follows shuffles again after its partial step
    rather than inheriting one partition per job.
    """
    kept, small = sized(requests)
    if small:
        joined = usage.join(F.broadcast(kept), "job_id", "left")
    else:
        copies = int(usage.sparkSession.conf.get("effcast.join.requestCopies", str(REQUEST_COPIES)))
        pick = F.pmod(F.xxhash64("task_index", "end_time", "machine_id"), F.lit(copies)).cast("int")
        spread = kept.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("_copy"))
        joined = usage.withColumn("_copy", pick).join(spread, ["job_id", "_copy"], "left")
    return joined.select(*USAGE_COLUMNS, *REQUEST_COLUMNS)


def add_ratios(df: DataFrame) -> DataFrame:
    """Add the CPU, memory and disk used-over-requested ratios."""
    return df.select(
        "*",
        ratio("cpu_rate", "cpu_request").alias("cpu_ratio_usage"),
        ratio("canonical_memory_usage", "memory_request").alias("memory_ratio_usage"),
        ratio("local_disk_space_usage", "disk_space_request").alias("disk_ratio_usage"),
    )


def add_efficiency(df: DataFrame) -> DataFrame:
    """Add ``efficiency``: the mean of the row's non-null ratios."""
    return df.withColumn("efficiency", mean_of_present(RATIO_COLUMNS))


def enrich(usage: DataFrame, requests: DataFrame) -> DataFrame:
    """Usage rows with requests attached, ratios and Efficiency (24 columns)."""
    return add_efficiency(add_ratios(attach_requests(usage, requests))).select(*ENRICHED_COLUMNS)


def build_job_efficiency(usage: DataFrame, events: DataFrame,
                         job_ids: Iterable[int] | None = None) -> DataFrame:
    """The enriched usage table: requests, ratios and Efficiency for each row."""
    if job_ids is not None:
        ids = list(job_ids)
        usage, events = filter_jobs(usage, ids), filter_jobs(events, ids)
    return enrich(usage, first_request(events))
