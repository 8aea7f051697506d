"""Efficiency jobs over the whole fleet: enrichment, interval series and slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effcast.columns import ENRICHED_COLUMNS, FULL_SET, KEY_COLUMNS, RATIO_COLUMNS, REDUCED_SET
from effcast.operators import efficiency as eff
from effcast.operators import series as ser
from effcast.operators import splits as spl
from effcast.operators.joins import broadcast_if_small
from effcast.operators.features import lag_lead_frame, next_target as _next_target
from effcast.sources.feature_sets import load_feature_set
from effcast.sources.tables import read_table, task_events, task_usage


def enriched(spark: SparkSession, root: str, job_ids=None) -> DataFrame:
    """Every usage row, as delivered, with requests, ratios and Efficiency."""
    return eff.build_job_efficiency(task_usage(spark, root), task_events(spark, root), job_ids)


def interval_series(spark: SparkSession, root: str, cols: list[str] = FULL_SET) -> DataFrame:
    """Mean interval series per job and exact end time."""
    return ser.aggregate_mean(enriched(spark, root), cols, with_count=False)


def reduced_series(spark: SparkSession, root: str) -> DataFrame:
    return interval_series(spark, root, REDUCED_SET).select("job_id", "end_time", *REDUCED_SET)


def indexed_series(spark: SparkSession, root: str, cols: list[str] = (ser.TARGET,)) -> DataFrame:
    return ser.index_steps(interval_series(spark, root, list(cols)))


# Enrichment ---------------------------------------------------------------

def filter_jobs(spark: SparkSession, root: str, job_ids=None, top: int = 5) -> DataFrame:
    """Usage rows of the given jobs (default: the ``top`` busiest jobs)."""
    usage = task_usage(spark, root)
    ids = eff.busiest_jobs(usage, top) if job_ids is None else job_ids
    return eff.filter_jobs(usage, ids)


def valid_requests(spark: SparkSession, root: str) -> DataFrame:
    return eff.valid_requests(task_events(spark, root))


def first_request(spark: SparkSession, root: str) -> DataFrame:
    return eff.first_request(task_events(spark, root))


def attach_requests(spark: SparkSession, root: str) -> DataFrame:
    return eff.attach_requests(task_usage(spark, root), eff.first_request(task_events(spark, root)))


def usage_ratios(spark: SparkSession, root: str) -> DataFrame:
    return enriched(spark, root).select(*KEY_COLUMNS, *RATIO_COLUMNS)


def row_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return enriched(spark, root).select(*KEY_COLUMNS, "efficiency")


# Interval series ----------------------------------------------------------

def aggregate_mean(spark: SparkSession, root: str) -> DataFrame:
    return ser.aggregate_mean(enriched(spark, root), FULL_SET)


def aggregate_q95(spark: SparkSession, root: str) -> DataFrame:
    return ser.aggregate_q95(enriched(spark, root), FULL_SET)


def aggregate_max(spark: SparkSession, root: str) -> DataFrame:
    return ser.aggregate_max(enriched(spark, root), FULL_SET)


def select_feature_set(spark: SparkSession, root: str, set_name: str = "reduced") -> DataFrame:
    fs = load_feature_set(read_table(spark, root, "feature_sets"), set_name)
    return ser.select_feature_set(enriched(spark, root), fs.columns)


def drop_incomplete(spark: SparkSession, root: str, set_name: str = "reduced") -> DataFrame:
    fs = load_feature_set(read_table(spark, root, "feature_sets"), set_name)
    return ser.drop_incomplete(ser.select_feature_set(enriched(spark, root), fs.columns), fs.columns)


def index_steps(spark: SparkSession, root: str) -> DataFrame:
    return indexed_series(spark, root).select("job_id", "end_time", "step", "n_steps")


def fit_minmax(spark: SparkSession, root: str) -> DataFrame:
    return ser.fit_minmax(interval_series(spark, root), FULL_SET)


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    return ser.minmax_scale(reduced_series(spark, root), REDUCED_SET)


def cast_measures(spark: SparkSession, root: str) -> DataFrame:
    return ser.cast_measures(reduced_series(spark, root), REDUCED_SET)


def lag_lead(spark: SparkSession, root: str) -> DataFrame:
    return lag_lead_frame(reduced_series(spark, root), REDUCED_SET, 1, 1)


def next_target(spark: SparkSession, root: str) -> DataFrame:
    return _next_target(interval_series(spark, root, [ser.TARGET]))


def fleet_efficiency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per job: series length, mean interval Efficiency, and the naive forecast's error.

    The naive forecast repeats the previous interval's Efficiency; its RMSE
    over consecutive interval pairs (both present) and that RMSE over the
    mean answer "how well does the last interval predict the next?".
    """
    series = interval_series(spark, root, [ser.TARGET])
    e = F.col("efficiency")
    prev = F.lag("efficiency", 1).over(ser.step_window())
    diffs = series.select("job_id", "end_time", e, (e - prev).alias("d"))
    agg = diffs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.avg(e).alias("mean_efficiency"),
        F.avg(F.col("d") * F.col("d")).alias("naive_mse"),
    )
    rmse = F.sqrt("naive_mse")
    mean = F.col("mean_efficiency")
    return agg.select(
        "job_id", F.col("n_steps").cast("bigint"), mean, rmse.alias("naive_rmse"),
        F.try_divide(rmse, F.when(mean != 0, mean)).alias("naive_nrmse"),
    )


def efficiency_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Per user: how much of their requests their jobs use, and how predictable that is.

    A job belongs to the user on the event row that gives its first valid
    request (``job_owners``); jobs without one have no requests, hence no
    Efficiency, and are left out.  ``mean_efficiency`` weights every usage
    row with an Efficiency equally, ``mean_job_efficiency`` averages the
    jobs' mean interval Efficiency, and ``naive_rmse`` pools the squared
    previous-interval errors over all consecutive interval pairs of the
    user's jobs.  Rows are reduced per job and interval, then per job, before
    the owner lookup, so a user or job holding most rows costs partial
    aggregates, never one task's worth of rows.
    """
    events = task_events(spark, root)  # the same rows that give the requests behind Efficiency
    intervals = enriched(spark, root).groupBy("job_id", "end_time").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("efficiency").alias("n_eff"),
        F.sum("efficiency").alias("s_eff"), F.avg("efficiency").alias("efficiency"))
    d = F.col("efficiency") - F.lag("efficiency", 1).over(ser.step_window())
    per_job = intervals.select("*", d.alias("d")).groupBy("job_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_eff").alias("n_eff"), F.sum("s_eff").alias("s_eff"),
        F.avg("efficiency").alias("job_efficiency"), F.sum(F.col("d") * F.col("d")).alias("sse"),
        F.count("d").alias("n_pairs"))
    owned = per_job.join(broadcast_if_small(eff.job_owners(events)), "job_id")
    by_user = owned.groupBy("user").agg(
        F.count(F.lit(1)).alias("n_jobs"), F.sum("n_rows").alias("n_rows"), F.sum("n_eff").alias("n_eff"),
        F.sum("s_eff").alias("s_eff"), F.avg("job_efficiency").alias("mean_job_efficiency"),
        F.sum("sse").alias("sse"), F.sum("n_pairs").alias("n_pairs"))
    return by_user.select(
        "user", F.col("n_jobs").cast("bigint"), F.col("n_rows").cast("bigint"),
        F.try_divide(F.col("s_eff"), F.when(F.col("n_eff") > 0, F.col("n_eff"))).alias("mean_efficiency"),
        "mean_job_efficiency",
        F.sqrt(F.try_divide(F.col("sse"), F.when(F.col("n_pairs") > 0, F.col("n_pairs")))).alias("naive_rmse"))


def request_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per job: its first valid request, the updates to it, and how far they moved it."""
    return eff.request_drift(task_events(spark, root))


# Splits and slices --------------------------------------------------------

def _split_out(df: DataFrame) -> DataFrame:
    return df.select("job_id", "end_time", "step", "split")


def split_by_count(spark: SparkSession, root: str, n_train: int = 4032) -> DataFrame:
    return _split_out(spl.split_by_count(indexed_series(spark, root), n_train))


def split_by_fraction(spark: SparkSession, root: str, p: float = 0.7) -> DataFrame:
    return _split_out(spl.split_by_fraction(indexed_series(spark, root), p))


def split_batch_aligned(spark: SparkSession, root: str, p: float = 0.7, batch: int = 32) -> DataFrame:
    return _split_out(spl.split_batch_aligned(indexed_series(spark, root), p, batch))


def split_three_way(spark: SparkSession, root: str) -> DataFrame:
    return _split_out(spl.split_three_way(indexed_series(spark, root)))


def expanding_folds(spark: SparkSession, root: str, every: int = 72) -> DataFrame:
    return spl.expanding_folds(indexed_series(spark, root), every).select(
        "job_id", "end_time", "step", "fold", "history_rows")


def head_steps(spark: SparkSession, root: str, k: int = 32) -> DataFrame:
    return spl.head_steps(indexed_series(spark, root), k).select("job_id", "end_time", "step", "efficiency")


def tail_steps(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return spl.tail_steps(indexed_series(spark, root), k).select("job_id", "end_time", "step", "efficiency")


# Supervised frames --------------------------------------------------------

def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    from effcast.operators.features import impute_mean as _impute, lag_name, lead_name

    frame = lag_lead_frame(reduced_series(spark, root), REDUCED_SET, 1, 1)
    cols = [lag_name(c, 1) for c in REDUCED_SET] + [lead_name(c, 0) for c in REDUCED_SET]
    return _impute(frame, cols, label=lead_name(ser.TARGET, 0))


def keep_target_only(spark: SparkSession, root: str) -> DataFrame:
    from effcast.operators.features import keep_target_only as _keep

    return _keep(impute_mean(spark, root), REDUCED_SET)


def assemble_examples(spark: SparkSession, root: str) -> DataFrame:
    from effcast.operators.features import assemble_examples as _assemble, lag_name, lead_name

    frame = keep_target_only(spark, root)
    return _assemble(frame, [lag_name(c, 1) for c in REDUCED_SET], lead_name(ser.TARGET, 0))


def horizon_frame(spark: SparkSession, root: str, horizons=(3, 6, 12), lookback: int = 1) -> DataFrame:
    from effcast.operators.features import horizon_frame as _horizon

    return _horizon(reduced_series(spark, root), REDUCED_SET, list(horizons), lookback)
