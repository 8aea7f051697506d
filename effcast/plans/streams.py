"""Streaming jobs over the usage table, read as a stream of files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effcast.columns import FULL_SET
from effcast.operators.efficiency import first_request
from effcast.operators.series import aggregate_mean
from effcast.operators.violations import violations
from effcast.plans.fleet import enriched
from effcast.session import work_dir
from effcast.sources.tables import read_table, task_events
from effcast.streaming import scoring as ss
from effcast.streaming import usage_stream as us


def _source(root: str) -> str:
    return f"{root.rstrip('/')}/task_usage.parquet"


def stream_interval_efficiency(spark: SparkSession, root: str, out: str | None = None,
                               files_per_batch: int = 100) -> DataFrame:
    target = out or work_dir(spark, "stream_interval_efficiency")
    return us.interval_efficiency(spark, _source(root), first_request(task_events(spark, root)), target,
                                  files_per_batch)


def track_slo_violations(spark: SparkSession, root: str, objective: float = 0.2, out: str | None = None,
                         files_per_batch: int = 100) -> DataFrame:
    """When and for how long each job stayed below its objective, from all usage that has arrived.

    The stream keeps each interval's Efficiency current, however late its rows
    come; runs are read from those, so none outlives a correction.
    """
    current = stream_interval_efficiency(spark, root, out or work_dir(spark, "track_slo_violations"), files_per_batch)
    return violations(current.withColumnRenamed("mean_efficiency", "efficiency"), objective)


def stream_enrich_usage(spark: SparkSession, root: str, out: str | None = None,
                        files_per_batch: int = 100) -> DataFrame:
    target = out or work_dir(spark, "stream_enrich_usage")
    table, _ = us.enrich_stream(spark, _source(root), first_request(task_events(spark, root)),
                                read_table(spark, root, "trace_schema"), target, files_per_batch)
    return table


def default_fleet_model(models: DataFrame):
    """The usable fleet one-step model on the full set with the smallest id."""
    fleet = F.col("job_id").isNull() & (F.col("kind") == "one_step") & (F.col("feature_set") == "full")
    return models.where(fleet & usable()).orderBy("model_id").first()


def usable() -> Column:
    """Whether a model has one weight per feature and reads the latest interval alone."""
    return (F.size("feature_names") == F.size("weights")) & F.forall("feature_names", lambda n: F.endswith(n, F.lit("_lag1")))


def stream_model(models: DataFrame, model_id: str | None):
    """Intercept and weight per column of the chosen model, or of the default one; unusable models are an error."""
    row = (default_fleet_model(models) if model_id is None
           else models.where((F.col("model_id") == model_id) & usable()).first())
    if row is None:
        raise ValueError(f"no model to score the stream with (asked for: {model_id or 'any fleet model'}); it needs "
                         "one weight per feature, and features of the latest interval only")
    return float(row.intercept), {n.removesuffix("_lag1"): float(w) for n, w in zip(row.feature_names, row.weights)}


def score_usage_stream(spark: SparkSession, root: str, model_id: str | None = None, out: str | None = None,
                       files_per_batch: int = 100) -> DataFrame:
    """Next-interval Efficiency forecasts from a stream of usage files and a stored model."""
    intercept, weights = stream_model(read_table(spark, root, "linear_models"), model_id)
    stats = ss.job_statistics(aggregate_mean(enriched(spark, root), FULL_SET, with_count=False), FULL_SET)
    target = out or work_dir(spark, "score_usage_stream")
    return ss.score_stream(spark, _source(root), first_request(task_events(spark, root)), stats, FULL_SET,
                           intercept, weights, target, files_per_batch)
