"""Scoring stored linear forecasters over every job's interval series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effcast.columns import FULL_SET, TARGET
from effcast.operators import scoring as sc
from effcast.operators import series as ser
from effcast.operators.metrics import rmse_by
from effcast.plans.fleet import enriched
from effcast.session import work_dir
from effcast.sources.tables import read_table


def stored_series(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The mean interval series of all jobs, written once so that every later branch reads it instead of the trace."""
    ser.aggregate_mean(enriched(spark, root), FULL_SET, with_count=False).write.parquet(f"{out}/series")
    return spark.read.parquet(f"{out}/series")


def _scored(spark: SparkSession, root: str, series: DataFrame, models: DataFrame):
    scaled = ser.minmax_scale(series, FULL_SET)
    sets = sc.feature_set_table(read_table(spark, root, "feature_sets"))
    whole = (F.size("feature_names") == F.size("weights")) & (F.size("weights") >= F.col("lookback"))
    bounds = models.where(whole).agg(F.max("lookback").alias("L"), F.collect_set("horizon").alias("H")).first()
    max_l = max(int(bounds.L or 1), 1)
    horizons = sorted(int(h) for h in (bounds.H or [0]))
    names = sc.canonical_names(FULL_SET, max_l)
    ok, quarantine = sc.resolve_models(models, sets, names)
    frame = sc.scoring_frame(scaled, FULL_SET, TARGET, max_l, horizons)
    scored = sc.score_job_models(frame, ok, horizons).unionByName(sc.score_fleet_models(frame, ok, horizons))
    return scored, quarantine


def score_linear_models(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Scaled forecasts ``yhat`` and actuals ``y`` of every valid model at every step.

    Models with inconsistent weights or unknown features go to
    ``out/quarantine`` with a reason.
    """
    out = out or work_dir(spark, "score_linear_models")
    scored, rejected = _scored(spark, root, stored_series(spark, root, out), read_table(spark, root, "linear_models"))
    rejected.write.parquet(f"{out}/quarantine")
    return scored


def transfer_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Fleet one-step models on every job, errors in the job's original Efficiency units."""
    models = read_table(spark, root, "linear_models").where(
        F.col("job_id").isNull() & (F.col("kind") == "one_step") & (F.col("horizon") == 0))
    series = stored_series(spark, root, work_dir(spark, "transfer_scoring"))
    scored, _ = _scored(spark, root, series, models)
    original = ser.inverse_scale(scored, ser.fit_minmax(series, [TARGET]), ["y", "yhat"])
    return rmse_by(original, ["model_id", "job_id"])
