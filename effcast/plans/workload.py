"""Workload profiles and resource recommendations over the whole fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effcast.operators import autoscale, capacity, group_effects, lifecycle
from effcast.operators import series as ser
from effcast.operators import splits as spl
from effcast.operators.efficiency import first_request
from effcast.operators.joins import broadcast_if_small
from effcast.operators.ranking import rank_within
from effcast.plans import fleet
from effcast.session import work_dir
from effcast.sources.tables import job_events, task_events, task_usage

#: What groups jobs before they run, in the order in which a forecast draws on it.
JOB_GROUPS = ["program", "user", "scheduling_class", "priority", "request_size"]


def recommend_requests(spark: SparkSession, root: str, p: float = 0.7) -> DataFrame:
    """Requests that each job's earlier use suggests, tested on its later use."""
    return capacity.recommend_requests(task_usage(spark, root), first_request(task_events(spark, root)), p)


def job_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Queueing and running time of each job over all attempts, and how it ended."""
    return lifecycle.job_lifecycle(job_events(spark, root))


def profile_programs(spark: SparkSession, root: str) -> DataFrame:
    """All runs of each program: times, outcomes, Efficiency and high use."""
    events = job_events(spark, root)
    return capacity.profile_programs(task_usage(spark, root), lifecycle.job_programs(events), lifecycle.job_lifecycle(events),
                                     fleet.fleet_efficiency_summary(spark, root))


def cluster_capacity_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every five minutes: what all running tasks reserve, and what they use of it."""
    return capacity.capacity_timeline(task_usage(spark, root), first_request(task_events(spark, root)))


def task_efficiency_spread(spark: SparkSession, root: str) -> DataFrame:
    """How unevenly the tasks of a job use their requests in each interval."""
    return capacity.task_spread(fleet.enriched(spark, root))


def autoscale_requests(spark: SparkSession, root: str, p: float = 0.7, q: float = 0.95, out: str | None = None) -> DataFrame:
    """Limits set anew for every interval, and how they fare against one constant limit.

    The first ``p`` of a job's intervals teach, the rest test.  A good limit is
    exceeded by ``1 - q`` of the uses and wastes little, which ``loss`` measures.
    Writes every test interval's limit to ``out/limits`` and the models with
    their settings to ``out/models``.
    """
    base = out or work_dir(spark, "autoscale_requests")
    highest = ser.aggregate_max(task_usage(spark, root), list(capacity.USES.values()))
    steps = spl.split_by_fraction(ser.index_steps(highest), p)
    autoscale.learn_limits(capacity.long_uses(steps, ["job_id", "end_time", "split"]), q).write.parquet(f"{base}/learnt")
    learnt = spark.read.parquet(f"{base}/learnt")
    learnt.drop("limits").withColumns({"p": F.lit(p), "q": F.lit(q)}).write.parquet(f"{base}/models")
    learnt.select("job_id", "resource", "constant", F.inline("limits")).write.parquet(f"{base}/limits")

    def loss(limit: str):
        gap = F.col("used") - F.col(limit)
        return F.avg(F.greatest(gap * q, gap * (q - 1)))

    scores = spark.read.parquet(f"{base}/limits").groupBy("job_id", "resource").agg(
        F.count("*").alias("n_test"), F.avg("used").alias("mean_used"), F.avg("use_limit").alias("mean_limit"),
        F.count_if(F.col("used") > F.col("use_limit")).alias("n_exceeded"), loss("use_limit").alias("loss"),
        loss("constant").alias("constant_loss"))
    request = F.coalesce(*[F.when(F.col("resource") == r, F.col(c)) for r, c in capacity.REQUESTS.items()])
    return scores.join(broadcast_if_small(first_request(task_events(spark, root))), "job_id", "left").select(
        "job_id", "resource", request.alias("request"), "n_test", "mean_used", "mean_limit", "n_exceeded", "loss", "constant_loss")


def known_at_start(starts: DataFrame, jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """``JOB_GROUPS`` of every job, from its job and task events up to its ``start_time``; null where unknown.

    Jobs of one request size ask for the same CPU and memory up to a factor of two.
    """
    early = lambda events: events.join(broadcast_if_small(starts), "job_id").where("time <= start_time")
    submitted = early(jobs).groupBy("job_id").agg(
        F.min("logical_job_name").alias("program"), F.min("user").alias("job_user"), F.min("scheduling_class").alias("job_class"))
    asked = early(tasks)
    placed = asked.groupBy("job_id").agg(
        F.min("user").alias("task_user"), F.min("scheduling_class").alias("task_class"), F.min("priority").alias("priority"))
    size = F.concat_ws(":", *[F.floor(F.log2(F.greatest(c, F.lit(2.0 ** -30)))) for c in ("cpu_request", "memory_request")])
    requests = first_request(asked).select("job_id", size.alias("request_size"))
    known = starts.join(submitted, "job_id", "left").join(placed, "job_id", "left").join(requests, "job_id", "left")
    return known.select(*starts.columns, "program", F.coalesce("job_user", "task_user").alias("user"),
                        F.coalesce("job_class", "task_class").cast("string").alias("scheduling_class"),
                        F.col("priority").cast("string").alias("priority"), "request_size")


def forecast_new_jobs(spark: SparkSession, root: str, p: float = 0.7, out: str | None = None) -> DataFrame:
    """Mean Efficiency of the latest jobs, forecast from what is known when they start.

    The first ``p`` of all jobs by start are past; what they did until the first
    new job starts teaches the effects of programs, users, classes, priorities and
    request sizes.  ``baseline`` is the past jobs' mean.  Writes the effects with
    their settings to ``out/model``.
    """
    base = out or work_dir(spark, "forecast_new_jobs")
    usage, tasks = task_usage(spark, root), task_events(spark, root)
    starts = usage.groupBy("job_id").agg(F.min("start_time").alias("start_time"))
    turns = rank_within(starts, [], [F.col("start_time"), F.col("job_id")], "turn", "n", "long")
    dealt = turns.withColumn("past", F.col("turn") <= F.floor(F.col("n").cast("double") * F.lit(p))).drop("turn", "n")
    known_at_start(dealt, job_events(spark, root), tasks).write.parquet(f"{base}/jobs")
    jobs = spark.read.parquet(f"{base}/jobs")
    now = jobs.where("not past").agg(F.min("start_time")).first()[0]

    series = fleet.interval_series(spark, root, [ser.TARGET])
    seen = F.when(F.col("end_time") <= F.lit(now), F.col(ser.TARGET))
    series.groupBy("job_id").agg(F.avg(ser.TARGET).alias("y"), F.avg(seen).alias("seen")).write.parquet(f"{base}/efficiency")
    known = jobs.join(spark.read.parquet(f"{base}/efficiency"), "job_id")
    mean, effects = group_effects.fit_effects(known.where("past"), JOB_GROUPS, "seen")
    effects.withColumns({"mean": F.lit(mean).cast("double"), "p": F.lit(p), "learnt_until": F.lit(now).cast("long")}).write.parquet(
        f"{base}/model")
    new = known.where("not past and y is not null")
    return group_effects.apply_effects(new, mean, spark.read.parquet(f"{base}/model"), JOB_GROUPS).select(
        "job_id", "start_time", "y", "yhat", F.lit(mean).cast("double").alias("baseline"))
