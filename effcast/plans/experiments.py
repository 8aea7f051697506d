"""Tuning experiment reports over ``trial_params``, ``trial_progress``,
``trial_test_losses`` and ``batch_losses``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effcast.operators import trials as tr
from effcast.session import work_dir
from effcast.sources import trials as src
from effcast.sources.tables import read_table


def _params(spark, root):
    return src.parse_trial_params(read_table(spark, root, "trial_params"))


def _progress(spark, root):
    return read_table(spark, root, "trial_progress")


def _losses(spark, root):
    return read_table(spark, root, "trial_test_losses")


def read_trial_params(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed trial configurations; malformed ones go to ``out/quarantine`` with a reason."""
    valid, malformed = _params(spark, root)
    malformed.write.parquet(f"{out or work_dir(spark, 'read_trial_params')}/quarantine")
    return valid


def read_trial_progress(spark: SparkSession, root: str) -> DataFrame:
    return src.read_trial_progress(_progress(spark, root))


def summarize_trials(spark: SparkSession, root: str) -> DataFrame:
    return tr.summarize_trials(_progress(spark, root))


def filter_trials(spark: SparkSession, root: str, threshold: float = 0.001) -> DataFrame:
    return tr.filter_trials(tr.summarize_trials(_progress(spark, root)), threshold)


def write_trial_losses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export test losses as one JSON object in a single text file and return it."""
    path = out or work_dir(spark, "trial_losses")
    src.write_trial_losses(_losses(spark, root), path)
    return spark.read.text(path, wholetext=True).select(F.col("value").alias("losses_json"))


def join_trial_results(spark: SparkSession, root: str) -> DataFrame:
    return tr.join_trial_results(read_trial_params(spark, root), _losses(spark, root))


def trial_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Trials ranked per experiment by test loss, with only the searched settings."""
    joined = join_trial_results(spark, root)
    ranked = tr.rank_by_loss(joined, ["experiment"], "test_loss")
    return ranked.select("experiment", "rank", "trial_id", "job_id", "decoder_layers", "dim_att", "dim_val",
                         "encoder_layers", "n_heads", "random_seed", "test_loss")


def best_trial(spark: SparkSession, root: str) -> DataFrame:
    return tr.best_trial(_progress(spark, root), read_table(spark, root, "trial_params"))


def loss_history(spark: SparkSession, root: str) -> DataFrame:
    return tr.loss_history(read_table(spark, root, "batch_losses"))


def prune_trials(spark: SparkSession, root: str, grace: int = 5, factor: int = 2, max_t: int = 30) -> DataFrame:
    return tr.prune_trials(_progress(spark, root), read_table(spark, root, "trial_params"), grace, factor, max_t)


def trial_report(spark: SparkSession, root: str, threshold: float = 0.001, out: str | None = None) -> DataFrame:
    """Trials worth testing with their test losses; the losses are also exported.

    Valid configurations only (malformed ones are quarantined); trials need
    at least one log row.  The reported trials' losses are written as one
    JSON object under ``out``.
    """
    valid, quarantine = _params(spark, root)
    summary = tr.summarize_trials(_progress(spark, root))
    chosen = tr.filter_trials(summary, threshold).join(valid.select("trial_id", "experiment"), "trial_id")
    report = tr.join_trial_results(chosen, _losses(spark, root)).select(
        "trial_id", "experiment", "mean_loss", "last_iteration", "checkpoint", "test_loss")
    base = out or work_dir(spark, "trial_report")
    quarantine.write.mode("errorifexists").parquet(f"{base}/quarantine")
    report.write.mode("errorifexists").parquet(f"{base}/report")
    written = spark.read.parquet(f"{base}/report")
    src.write_trial_losses(written.where(F.col("test_loss").isNotNull()), f"{base}/test_losses")
    return written
