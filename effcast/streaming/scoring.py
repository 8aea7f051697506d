"""Streaming next-interval forecasts with a stored fleet model.

Static inputs: requests, and per-job statistics from the batch series (the
minimum and maximum of each full-set column, and the mean of each scaled
column for filling gaps).  A streaming aggregation keeps every interval's
running sums and counts in the state store (checkpointed, so it survives
restarts and lost executors); in update mode each micro-batch hands on
only the intervals it changed, with their totals so far, and those are
re-scored and appended, tagged with the batch id, to the forecast table.
Work per batch follows the batch's size, not the stream's history.  The
latest forecast of every interval is the one a batch run would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effcast.operators.efficiency import enrich
from effcast.operators.joins import broadcast_if_small
from effcast.operators.series import scale_expr
from effcast.sources import staged
from effcast.streaming.usage_stream import partial_aggregates, read_stages, run_batches, usage_stream


def job_statistics(series: DataFrame, cols: list[str]) -> DataFrame:
    """Per job: ``<c>__min``, ``<c>__max`` and ``<c>__fill`` (mean of the scaled column)."""
    stats = series.groupBy("job_id").agg(*[F.min(c).alias(f"{c}__min") for c in cols],
                                         *[F.max(c).alias(f"{c}__max") for c in cols])
    scaled = series.join(stats, "job_id").select(
        "job_id", *[scale_expr(c, F.col(f"{c}__min"), F.col(f"{c}__max")).alias(c) for c in cols])
    fills = scaled.groupBy("job_id").agg(*[F.avg(c).alias(f"{c}__fill") for c in cols])
    return stats.join(fills, "job_id")


def forecast_intervals(means: DataFrame, stats: DataFrame, cols: list[str], intercept: float,
                       weights: dict[str, float]) -> DataFrame:
    """Scaled, filled interval means and the model's next-interval forecast."""
    j = means.join(broadcast_if_small(stats), "job_id", "left")
    value = {c: F.coalesce(scale_expr(c, F.col(f"{c}__min"), F.col(f"{c}__max")), F.col(f"{c}__fill"), F.lit(0.0))
             for c in cols}
    yhat = F.lit(float(intercept))
    for c, wt in weights.items():
        yhat = yhat + F.lit(float(wt)) * value[c]
    return j.select("job_id", "end_time", yhat.alias("yhat"))


def score_stream(spark: SparkSession, source: str, requests: DataFrame, stats: DataFrame, cols: list[str],
                 intercept: float, weights: dict[str, float], out: str, files_per_batch: int = 100) -> DataFrame:
    """Run the stream to the end of its input and return the latest forecast per interval."""
    stats = stats.cache()
    running = partial_aggregates(enrich(usage_stream(spark, source, files_per_batch), requests.cache()), cols)

    def handle(updated: DataFrame, batch_id: int) -> None:
        means = updated.select("job_id", "end_time", *[
            F.try_divide(F.col(f"{c}__sum"), F.col(f"{c}__cnt").cast("double")).alias(c) for c in cols])
        scored = forecast_intervals(means, stats, cols, intercept, weights).withColumn(
            "batch_id", F.lit(batch_id).cast("long"))
        staged.run_stage(spark, f"{out}/forecasts/batch-{batch_id:010d}", lambda p: scored.write.parquet(p))

    run_batches(running, f"{out}/checkpoint", handle, mode="update")
    done = read_stages(spark, f"{out}/forecasts")
    if not done:
        return spark.createDataFrame([], "job_id long, end_time long, yhat double")
    sink = spark.read.parquet(*done)
    latest = sink.groupBy("job_id", "end_time").agg(F.max_by("yhat", "batch_id").alias("yhat"))
    return latest
