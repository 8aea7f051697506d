"""Training-example preparation: the three preparation paths of the forecasters.

* one-step: aggregate, scale, lag 1, fill, keep the target, split by count, pack;
* multi-horizon: aggregate, scale, twelve lags of every column, target leads, fill;
* sequence: drop incomplete task rows, scale task rows, average per interval,
  split three ways and cut into windows.

Scaling statistics are fit per job over all its steps and kept as a table
beside the examples, so scores can be mapped back to original units.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effcast.operators import series as ser
from effcast.operators import splits as spl
from effcast.operators.features import filled_lags, lag_name
from effcast.operators.series import job_window, step_window
from effcast.plans.fleet import enriched
from effcast.session import work_dir
from effcast.sources.feature_sets import FeatureSet, load_feature_set
from effcast.sources.tables import read_table


def feature_set(spark: SparkSession, root: str, name: str) -> FeatureSet:
    return load_feature_set(read_table(spark, root, "feature_sets"), name)


def scaled_series(spark: SparkSession, root: str, fs: FeatureSet, agg: str = "mean") -> tuple[DataFrame, DataFrame]:
    """The job's interval series (``agg``: mean, q95 or max) scaled with its own statistics, and those statistics.

    The series is persisted because both the statistics and the scaled rows
    read it; it holds one row per job and interval.
    """
    cols = fs.measures
    series = ser.aggregate(enriched(spark, root), agg, cols).persist(
        StorageLevel.MEMORY_AND_DISK)
    stats = ser.fit_minmax(series, cols)
    scaled = ser.scale_with(series, ser.minmax_stats_wide(series, cols), cols)
    return scaled, stats


def one_step_frame(scaled: DataFrame, cols: list[str], target: str, n_train: int,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Lag-1 inputs and the current target, filled per job, with step and split; columns in ``keep`` stay."""
    w = step_window()
    lags = {c: F.lag(c, 1).over(w) for c in cols}
    shifted = scaled.select("job_id", "end_time", (F.row_number().over(w) - 1).cast("int").alias("step"),
                            *[lags[c].alias(lag_name(c, 1)) for c in cols], F.col(target).alias("label"), *keep)
    fill = {c: F.coalesce(F.col(c), F.avg(c).over(job_window()), F.lit(0.0))
            for c in [lag_name(x, 1) for x in cols] + ["label"]}
    return shifted.select(
        "job_id", "end_time", "step",
        F.when(F.col("step") < n_train, "train").otherwise("test").alias("split"),
        F.array(*[fill[lag_name(c, 1)] for c in cols]).alias("features"),
        fill["label"].alias("label"), F.col("label").isNull().alias("label_imputed"), *keep)


def prepare_one_step_examples(spark: SparkSession, root: str, n_train: int = 4032, set_name: str = "full",
                              out: str | None = None, agg: str = "mean") -> DataFrame:
    """One-step examples per job, written partitioned by split beside the scaler table."""
    fs = feature_set(spark, root, set_name)
    scaled, stats = scaled_series(spark, root, fs, agg)
    examples = one_step_frame(scaled, fs.measures, fs.target, n_train)
    base = out or work_dir(spark, "one_step_examples")
    stats.write.parquet(f"{base}/scaler")
    examples.write.partitionBy("split").parquet(f"{base}/examples")
    back = spark.read.parquet(f"{base}/examples")
    return back.select("job_id", "end_time", "step", "split", "features", "label", "label_imputed")


def multi_horizon_frame(scaled: DataFrame, cols: list[str], target: str, lookback: int,
                        horizons: list[int], keep: Sequence[str] = ()) -> DataFrame:
    """``lookback`` lags of every column (oldest first) and target leads, filled per job; columns in ``keep`` stay."""
    framed = filled_lags(scaled, cols, lookback, "features", target, horizons)
    filled = F.zip_with("leads", "lead_means", lambda value, mean: F.coalesce(value, mean, F.lit(0.0)))
    return framed.select("job_id", "end_time", "step", "features", filled.alias("labels"),
                         F.transform("leads", lambda value: value.isNull()).alias("labels_imputed"), *keep)


def prepare_multi_horizon_examples(spark: SparkSession, root: str, lookback: int = 12,
                                   horizons=(3, 6, 12), set_name: str = "full",
                                   out: str | None = None, agg: str = "mean") -> DataFrame:
    """Multi-horizon examples per job with the scaler table kept beside them."""
    fs = feature_set(spark, root, set_name)
    scaled, stats = scaled_series(spark, root, fs, agg)
    base = out or work_dir(spark, "multi_horizon_examples")
    stats.write.parquet(f"{base}/scaler")
    return multi_horizon_frame(scaled, fs.measures, fs.target, lookback, list(horizons))


def sequence_series(rows: DataFrame, fs: FeatureSet) -> DataFrame:
    """Complete task rows scaled per job over those rows, then averaged per interval.

    Scaling is linear, so the mean of an interval's scaled rows is its scaled
    mean: one aggregation over task rows gives each interval's means and
    extremes, and the job's range comes from those.
    """
    cols = fs.measures
    complete = ser.drop_incomplete(rows.select("job_id", fs.order, *cols), [fs.order, *cols])
    series = complete.groupBy("job_id", fs.order).agg(
        *[F.avg(c).alias(c) for c in cols], *[F.min(c).alias(f"{c}__min") for c in cols],
        *[F.max(c).alias(f"{c}__max") for c in cols])
    ranged = series.select("job_id", fs.order, *cols,
                           *[F.min(f"{c}__min").over(job_window()).alias(f"{c}__lo") for c in cols],
                           *[F.max(f"{c}__max").over(job_window()).alias(f"{c}__hi") for c in cols])
    lo, hi = (lambda c: F.col(f"{c}__lo")), (lambda c: F.col(f"{c}__hi"))
    return ranged.select("job_id", fs.order, *[
        F.when(lo(c) == hi(c), 0.0).otherwise((F.col(c) - lo(c)) / (hi(c) - lo(c))).alias(c) for c in cols])


def prepare_sequence_series(spark: SparkSession, root: str, set_name: str = "full") -> DataFrame:
    fs = feature_set(spark, root, set_name)
    return sequence_series(enriched(spark, root), fs)


def sequence_windows(spark: SparkSession, root: str, L: int = 64, P: int = 1, set_name: str = "full") -> DataFrame:
    """Stride-one windows of the sequence series inside each job's three-way split."""
    fs = feature_set(spark, root, set_name)
    series = spl.split_three_way(ser.index_steps(sequence_series(enriched(spark, root), fs)))
    return spl.sequence_windows(series, list(fs.features), L, P, fs.target)


def sample_windows(spark: SparkSession, root: str, seed: int = 42, epochs: int = 3, L: int = 64, P: int = 1,
                   set_name: str = "full") -> DataFrame:
    """Seeded draws of each epoch's training and validation windows."""
    fs = feature_set(spark, root, set_name)
    series = spl.split_three_way(ser.index_steps(sequence_series(enriched(spark, root), fs)))
    return spl.sample_windows(spl.window_counts(series, L, P), seed, epochs)
