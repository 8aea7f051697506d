"""Tuning experiment logs: per-trial summaries, selection, ranking and pruning.

Trials are rows keyed by ``trial_id``; their per-epoch validation logs are
``trial_progress`` rows.  Per-trial summaries are aggregations (``max`` over
an ordering struct picks a trial's last row), so a trial with a long log
is one more partial aggregate, never a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effcast.operators.joins import broadcast_if_small
from effcast.operators.ranking import rank_within


def last_rows(progress: DataFrame) -> DataFrame:
    """Each trial's last log row: latest timestamp, then larger iteration, then larger loss.

    Spark orders NaN above every number, so a NaN loss wins the last tie-break.
    """
    key = F.struct("timestamp", "training_iteration", "loss")
    return progress.groupBy("trial_id").agg(F.max(key).alias("last"), F.count(F.lit(1)).alias("n_rows"),
                                            F.avg("loss").alias("mean_loss"))


def summarize_trials(progress: DataFrame) -> DataFrame:
    """Rows, mean loss over every row (NaN if any is NaN), last iteration and checkpoint."""
    s = last_rows(progress)
    return s.select(
        "trial_id", F.col("n_rows").cast("bigint"), "mean_loss",
        F.col("last.training_iteration").alias("last_iteration"),
        (F.col("last.training_iteration") - 1).alias("checkpoint"),
        F.col("last.loss").alias("last_loss"),
    )


def filter_trials(summary: DataFrame, below: float = 0.001, metric: str = "mean_loss") -> DataFrame:
    """Trials whose metric is strictly below ``below``; NaN never passes."""
    c = F.col(metric)
    return summary.where(~F.isnan(c) & (c < F.lit(below)))


def join_trial_results(params: DataFrame, losses: DataFrame) -> DataFrame:
    """Each trial's configuration with its test loss; untested trials keep null."""
    return params.join(broadcast_if_small(losses.select("trial_id", "test_loss")), "trial_id", "left")


def _missing(c):
    return F.col(c).isNull() | F.isnan(c)


def rank_by_loss(df: DataFrame, group: list[str], loss: str, size: str | None = None) -> DataFrame:
    """1-based rank within ``group`` by ``loss`` ascending, null and NaN last, ties by trial.

    The ranking spreads a large group over many tasks (see ``rank_within``).
    """
    order = [_missing(loss).asc(), F.when(~_missing(loss), F.col(loss)).asc_nulls_last(), F.col("trial_id").asc()]
    return rank_within(df, group, order, "rank", size)


def best_trial(progress: DataFrame, trials: DataFrame) -> DataFrame:
    """Per experiment, the trial whose last reported loss is lowest (NaN skipped)."""
    last = last_rows(progress).select("trial_id", F.col("last.training_iteration").alias("last_iteration"),
                                      F.col("last.loss").alias("last_loss"))
    cand = last.join(trials.select("trial_id", "experiment"), "trial_id").where(~F.isnan("last_loss"))
    best = cand.groupBy("experiment").agg(F.min(F.struct("last_loss", "trial_id", "last_iteration")).alias("b"))
    return best.select("experiment", F.col("b.trial_id").alias("trial_id"),
                       F.col("b.last_iteration").alias("last_iteration"), F.col("b.last_loss").alias("last_loss"))


def loss_history(batch_losses: DataFrame) -> DataFrame:
    """Loss per trial, epoch and split: summed batch loss over summed rows."""
    agg = batch_losses.groupBy("trial_id", "epoch", "split").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum("loss_sum").alias("loss_sum"))
    return agg.select("trial_id", "epoch", "split", "n_rows",
                      F.try_divide(F.col("loss_sum"), F.when(F.col("n_rows") != 0, F.col("n_rows"))).alias("loss"))


def rungs(grace: int = 5, factor: int = 2, max_t: int = 30) -> list[int]:
    """Early-stopping milestones ``grace * factor^k`` up to ``max_t``."""
    out, r = [], grace
    while r <= max_t:
        out.append(r)
        r *= factor
    return out


def prune_trials(progress: DataFrame, trials: DataFrame, grace: int = 5, factor: int = 2,
                 max_t: int = 30) -> DataFrame:
    """Which trials survive each rung: the best ``1 / factor`` of those reaching it."""
    at = progress.where(F.col("training_iteration").isin(rungs(grace, factor, max_t)))
    reached = at.groupBy("trial_id", F.col("training_iteration").alias("rung")).agg(
        F.max(F.struct("timestamp", "loss")).alias("r"))
    rows = reached.join(trials.select("trial_id", "experiment"), "trial_id").select(
        "experiment", F.col("rung").cast("int"), "trial_id", F.col("r.loss").alias("loss"))
    ranked = rank_by_loss(rows, ["experiment", "rung"], "loss", size="reaching")
    keep = F.greatest(F.lit(1), F.floor(F.col("reaching") / factor))
    return ranked.select("experiment", "rung", "trial_id", "loss", "rank", (F.col("rank") <= keep).alias("kept"))
