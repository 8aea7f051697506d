"""What tasks use of what they reserve: over time, between tasks, and against better requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effcast.columns import REQUEST_COLUMNS, USAGE_COLUMNS
from effcast.operators import splits as spl
from effcast.operators.joins import broadcast_if_small
from effcast.operators.ranking import exact_quantile
from effcast.operators.series import index_steps

# Each resource's use in the usage table, and its request in the events table.
USES = {"cpu": "cpu_rate", "memory": "canonical_memory_usage", "disk": "local_disk_space_usage"}
REQUESTS = dict(zip(USES, REQUEST_COLUMNS))
#: Five minutes in the trace's microseconds.
CELL = 300_000_000


def long_uses(usage: DataFrame, keys: list[str], resources: list[str] = list(USES)) -> DataFrame:
    """``keys``, ``resource`` and ``use``, a row for each resource of each usage row."""
    pairs = ", ".join(f"'{r}', {USES[r]}" for r in resources)
    return usage.selectExpr(*keys, f"stack({len(resources)}, {pairs}) as (resource, use)")


def recommend_requests(usage: DataFrame, requests: DataFrame, p: float = 0.7, q: float = 0.95) -> DataFrame:
    """Per job and resource: the quantile ``q`` of early use as the request to ask for, and how late use compares with it.

    The first ``p`` of a job's intervals recommend, the rest test.  Every usage
    row counts; missing uses are skipped.  Jobs without early use get no
    recommendation.
    """
    steps = spl.split_by_fraction(index_steps(usage.select("job_id", "end_time").distinct()), p)
    first_test = steps.groupBy("job_id").agg(F.min(F.when(F.col("split") == "test", F.col("end_time"))).alias("test_from"))
    split = usage.select("job_id", "end_time", *USES.values()).join(broadcast_if_small(first_test), "job_id")
    tests = F.coalesce(F.col("end_time") >= F.col("test_from"), F.lit(False))
    early = exact_quantile(long_uses(split.where(~tests), ["job_id"]), ["job_id", "resource"], "use", q, "recommended")
    wanted = early.groupBy("job_id").agg(*[
        F.max(F.when(F.col("resource") == r, F.col("recommended"))).alias(f"{r}_wanted") for r in USES])
    late = split.withColumns({use: F.when(tests, F.col(use)) for use in USES.values()})
    counted = late.join(broadcast_if_small(wanted), "job_id", "left").groupBy("job_id").agg(*[
        F.struct(F.lit(r).alias("resource"), F.first(f"{r}_wanted").alias("recommended"), F.count(use).alias("n_test"),
                 F.count_if(F.col(use) > F.col(f"{r}_wanted")).alias("n_exceeded"), F.avg(use).alias("mean_used")).alias(r)
        for r, use in USES.items()])
    asked = F.coalesce(*[F.when(F.col("u.resource") == r, F.col(c)) for r, c in REQUESTS.items()])
    each = counted.select("job_id", F.explode(F.array(*USES)).alias("u")).join(broadcast_if_small(requests), "job_id", "left")
    return each.select("job_id", "u.resource", asked.alias("request"), "u.recommended", "u.n_test",
                       F.when(F.col("u.recommended").isNotNull(), F.col("u.n_exceeded")).alias("n_exceeded"), "u.mean_used")


def distinct_rows(usage: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of the usage rows, with exact repeats of whole rows left out.

    Rows meet by a hash of all columns beside the kept ones, so only those are shuffled.
    """
    gaps = [F.col(c).isNull() for c in USAGE_COLUMNS]  # the hash itself skips nulls
    return usage.select(*keep, F.xxhash64(*USAGE_COLUMNS, *gaps).alias("_row")).distinct().drop("_row")


def capacity_timeline(usage: DataFrame, requests: DataFrame, cell: int = CELL) -> DataFrame:
    """Per time cell: running tasks, and what they used and reserved of each resource.

    A usage row counts in each cell by the share of the cell that its window
    covers; a window of no length counts nowhere.  Use and request are summed only
    where both are known.
    """
    rows = distinct_rows(usage, ["job_id", "task_index", "start_time", "end_time", *USES.values()]).where("end_time > start_time")
    first, last = F.floor(F.col("start_time") / cell), F.floor((F.col("end_time") - 1) / cell)
    spread = rows.select("*", F.explode(F.sequence(first, last)).alias("cell"))
    begin = F.col("cell") * cell
    weight = (F.least("end_time", begin + cell) - F.greatest("start_time", begin)) / F.lit(float(cell))
    weighted = spread.withColumn("weight", weight)
    sums = [c for r, use in USES.items() for c in (
        F.sum(F.col("weight") * F.col(use)).alias(f"{r}_used"),
        F.sum(F.when(F.col(use).isNotNull(), F.col("weight"))).alias(f"{r}_weight"))]
    tasks = weighted.groupBy("cell", "job_id", "task_index").agg(*sums)
    jobs = tasks.groupBy("cell", "job_id").agg(
        F.count("*").alias("n_tasks"), *[F.sum(c).alias(c) for r in USES for c in (f"{r}_used", f"{r}_weight")])
    known = jobs.join(broadcast_if_small(requests), "job_id", "left")

    def total(resource: str, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col(REQUESTS[resource]).isNotNull(), amount)), F.lit(0.0))

    totals = [c for r in USES for c in (
        total(r, F.col(f"{r}_used")).alias(f"{r}_used"),
        total(r, F.col(f"{r}_weight") * F.col(REQUESTS[r])).alias(f"{r}_requested"))]
    return known.groupBy((F.col("cell") * cell).alias("cell_start")).agg(F.sum("n_tasks").alias("n_tasks"), *totals)


def task_spread(enriched: DataFrame) -> DataFrame:
    """Per job and interval: how far the Efficiency of its tasks spreads, and the share of nearly idle tasks.

    A task's value is the mean over its rows.  ``spread`` is the 0.95 quantile
    minus the median; idle tasks stay below half of the interval's mean.  A group
    is one interval of one job, so its task values fit in memory.
    """
    tasks = enriched.groupBy("job_id", "end_time", "task_index").agg(F.avg("efficiency").alias("value"))
    groups = tasks.groupBy("job_id", "end_time").agg(
        F.count("value").alias("n_tasks"), F.avg("value").alias("mean_efficiency"),
        F.percentile("value", F.array(F.lit(0.5), F.lit(0.95))).alias("q"), F.collect_list("value").alias("values"))
    idle = F.size(F.filter("values", lambda value: value < F.col("mean_efficiency") / 2))
    return groups.select("job_id", "end_time", "n_tasks", "mean_efficiency", (F.col("q")[1] - F.col("q")[0]).alias("spread"),
                         F.when(F.col("n_tasks") > 0, idle / F.col("n_tasks")).alias("idle_share"))


def profile_programs(usage: DataFrame, programs: DataFrame, lifecycles: DataFrame, summary: DataFrame,
                     q: float = 0.95) -> DataFrame:
    """Per program: its jobs, how they fared, how efficient they are and how much they use.

    ``programs`` names each job's program, ``lifecycles`` and ``summary`` hold a
    row per job.  Times count complete jobs only; quantiles are taken over all
    usage rows of all the program's jobs.
    """
    uses = long_uses(usage.join(broadcast_if_small(programs), "job_id"), ["program"], ["cpu", "memory"])
    high = exact_quantile(uses, ["program", "resource"], "use", q, "high").groupBy("program").agg(*[
        F.max(F.when(F.col("resource") == r, F.col("high"))).alias(f"{r}_q95") for r in ("cpu", "memory")])
    complete = lambda c: F.avg(F.when(F.col("complete"), F.col(c)))
    jobs = programs.join(lifecycles, "job_id", "left").join(summary.select("job_id", "mean_efficiency"), "job_id", "left")
    return jobs.groupBy("program").agg(
        F.count("*").alias("n_jobs"), F.count_if(F.col("outcome") == 4).alias("n_finished"),
        complete("queue_us").alias("mean_queue_us"), complete("run_us").alias("mean_run_us"),
        F.avg("mean_efficiency").alias("mean_efficiency")).join(high, "program", "left")
