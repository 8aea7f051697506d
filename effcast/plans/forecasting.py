"""Forecaster training and evaluation jobs over every job's series."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effcast.operators import forecasting as fc
from effcast.operators import search
from effcast.operators import series as ser
from effcast.operators import splits as spl
from effcast.operators.features import lag_name, latest_lags
from effcast.operators.joins import broadcast_if_small
from effcast.operators.ranking import rank_within
from effcast.operators.sequence import fit_sequence_model
from effcast.operators.series import step_window
from effcast.plans.examples import feature_set, multi_horizon_frame, one_step_frame, scaled_series, sequence_series
from effcast.plans.fleet import enriched
from effcast.session import checkpoint_root, work_dir
from effcast.sources.feature_sets import FeatureSet
from effcast.sources.models import save_models, write_results


def known_series(series: DataFrame, fs: FeatureSet) -> tuple[DataFrame, list[str], str]:
    """The scaled series with ``prev_efficiency``, ``lo`` and ``hi`` in original units, its columns and its target."""
    known = series.select("*", F.lag(fs.target).over(step_window()).alias("prev_efficiency"),
                          F.min(fs.target).over(ser.job_window()).alias("lo"),
                          F.max(fs.target).over(ser.job_window()).alias("hi"))
    return ser.minmax_scale(known, fs.measures), fs.measures, fs.target


def one_step_examples(spark: SparkSession, root: str, n_train: int = 4032, set_name: str = "full") -> DataFrame:
    """One-step examples with the previous original Efficiency and the job's target range."""
    fs = feature_set(spark, root, set_name)
    series = ser.aggregate_mean(enriched(spark, root), fs.measures, with_count=False)
    return one_step_frame(*known_series(series, fs), n_train, ["prev_efficiency", "lo", "hi"])


def train_one_step_forecasters(spark: SparkSession, root: str, n_train: int = 4032, epochs: int = 200,
                               seed: int = 0, out: str | None = None) -> DataFrame:
    """Per job: fit on the training steps, score the test steps in original units.

    Writes the model table (one row per job), the per-epoch training loss
    history and the results table under ``out``.
    """
    fs = feature_set(spark, root, "full")
    base = out or work_dir(spark, "one_step_forecasters")
    checkpoint_root(spark)
    fitted = fc.train_one_step(one_step_examples(spark, root, n_train), epochs, seed).checkpoint()
    save_models(fc.one_step_model_rows(fitted, [lag_name(c, 1) for c in fs.measures], fs.name), f"{base}/models")
    fitted.select("job_id", F.posexplode("losses").alias("epoch", "train_loss")).write.parquet(f"{base}/loss_history")
    results = fitted.select("job_id", "n_train", "n_test", "rmse", "naive_rmse")
    write_results(results, f"{base}/results")
    return results


def search_hyperparameters(spark: SparkSession, root: str, n_trials: int = 100, seed: int = 0,
                           out: str | None = None) -> DataFrame:
    """Try random training settings for every job's one-step forecaster and score each job's winner.

    Writes the validation loss of every candidate and epoch to
    ``out/loss_history`` and the winners with their settings to ``out/models``.
    """
    fs = feature_set(spark, root, "full")
    base = out or work_dir(spark, "search_hyperparameters")
    frame = one_step_frame(scaled_series(spark, root, fs)[0], fs.measures, fs.target, 0)
    split = spl.split_three_way(frame.withColumn("n_steps", F.count(F.lit(1)).over(ser.job_window())))
    search.search(split.where("not label_imputed"), n_trials, seed).write.parquet(f"{base}/trials")
    found = spark.read.parquet(f"{base}/trials")
    found.select("job_id", "trial", F.posexplode("losses").alias("epoch", "validation_loss")).write.parquet(
        f"{base}/loss_history")
    names = F.array(*[F.lit(lag_name(c, 1)) for c in fs.measures])
    found.where("best").select("job_id", "trial", "lr", "batch_size", "epochs", names.alias("feature_names"), "weights",
                               "intercept").write.parquet(f"{base}/models")
    return found.drop("losses", "weights", "intercept")


def repeat_experiment(spark: SparkSession, root: str, n_rep: int = 3, n_train: int = 4032, epochs: int = 200,
                      seed: int = 0, out: str | None = None) -> DataFrame:
    """Independent refits of the one-step experiment, a result row per repetition."""
    base = out or work_dir(spark, "repeat_experiment")
    res = fc.repeat_one_step(one_step_examples(spark, root, n_train), n_rep, epochs, seed)
    write_results(res, f"{base}/results")
    return spark.read.option("header", True).schema(
        "job_id long, repetition int, n_test long, rmse double").csv(f"{base}/results")


def walk_forward(spark: SparkSession, root: str, n_train: int = 4032, every: int = 72, epochs: int = 200,
                 more_epochs: int = 5, seed: int = 0) -> DataFrame:
    return fc.walk_forward(one_step_examples(spark, root, n_train), every, epochs, more_epochs, seed)


def fit_multi_horizon(spark: SparkSession, root: str, p: float = 0.7, lookback: int = 12,
                      horizons=(3, 6, 12), out: str | None = None) -> DataFrame:
    """One linear regressor per horizon across all jobs' training rows; test rows scored."""
    fs = feature_set(spark, root, "full")
    cols = fs.measures
    series = ser.aggregate_mean(enriched(spark, root), cols, with_count=False)
    scaled = ser.minmax_scale(series, cols)
    frame = multi_horizon_frame(scaled, cols, fs.target, lookback, list(horizons))
    split = spl.split_by_fraction(frame.withColumn("n_steps", F.count(F.lit(1)).over(ser.job_window())), p)
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    names = [lag_name(c, k) for k in range(lookback, 0, -1) for c in cols]
    base = out or work_dir(spark, "multi_horizon_regressors")
    return fc.fit_fleet_regressors(split.where(F.col("split") == "train"), split.where(F.col("split") == "test"),
                                   list(horizons), base, names)


def multi_horizon_examples(series: DataFrame, fs: FeatureSet, lookback: int, horizons: list[int]) -> DataFrame:
    """Scaled examples of every job, with its Efficiency one step before (``previous``) and its range ``lo``, ``hi``."""
    known = series.select("*", F.lag(fs.target).over(step_window()).alias("previous"),
                          F.min(fs.target).over(ser.job_window()).alias("lo"), F.max(fs.target).over(ser.job_window()).alias("hi"))
    return multi_horizon_frame(ser.minmax_scale(known, fs.measures), fs.measures, fs.target, lookback, horizons,
                               ["previous", "lo", "hi"])


def width() -> Column:
    """What a scaled Efficiency counts in original units; 1 for a constant series."""
    return F.when(F.col("lo") == F.col("hi"), 1.0).otherwise(F.col("hi") - F.col("lo"))


def forecast_ahead(spark: SparkSession, root: str, lookback: int = 12, horizons=(3, 6, 12), out: str | None = None) -> DataFrame:
    """Efficiency of every job after its last interval, forecast from all history so far.

    A regressor per horizon learns from every known label of all jobs.  Jobs of
    any length are forecast; where no job is long enough to teach a horizon, the
    last known Efficiency is repeated.  Writes the regressors to ``out/models``
    and the forecasts to ``out/forecasts``.
    """
    fs, horizons = feature_set(spark, root, "full"), list(horizons)
    base = out or work_dir(spark, "forecast_ahead")
    series = ser.aggregate_mean(enriched(spark, root), fs.measures, with_count=False).persist(StorageLevel.MEMORY_AND_DISK)
    examples = multi_horizon_examples(series, fs, lookback, horizons).persist(StorageLevel.MEMORY_AND_DISK)
    names = [lag_name(c, k) for k in range(lookback, 0, -1) for c in fs.measures]
    fc.save_regressors(examples, horizons, f"{base}/models", names)
    examples.unpersist()
    models, y = fc.load_regressors(spark, f"{base}/models"), F.col(fs.target)
    jobs = series.groupBy("job_id").agg(
        F.max("end_time").alias("last_end_time"), F.min(y).alias("lo"), F.max(y).alias("hi"),
        F.max_by(y, F.when(y.isNotNull(), F.col("end_time"))).alias("latest")).where("lo is not null")
    inputs = latest_lags(ser.minmax_scale(series, fs.measures), fs.measures, lookback, "features").join(jobs, "job_id")
    forecasts = reduce(DataFrame.unionByName, [fc.predict(models.get(h), inputs).select(
        "job_id", F.lit(h).alias("horizon"), "last_end_time",
        F.coalesce(F.col("yhat") * width() + F.col("lo"), "latest").alias("yhat")) for h in horizons])
    forecasts.write.parquet(f"{base}/forecasts")
    series.unpersist()
    return spark.read.parquet(f"{base}/forecasts")


def score_unseen_jobs(spark: SparkSession, root: str, lookback: int = 12, horizons=(3, 6, 12), out: str | None = None) -> DataFrame:
    """Error of saved regressors on jobs they never learnt from, beside repeating the last Efficiency.

    Jobs are dealt into two halves, longest first in turn, so that each half has
    as many jobs for every horizon; each is forecast by the regressors of the
    other.  Writes them to ``out/half=<n>`` and the results to ``out/results``.
    """
    fs, horizons = feature_set(spark, root, "full"), list(horizons)
    base = out or work_dir(spark, "score_unseen_jobs")
    series = ser.aggregate_mean(enriched(spark, root), fs.measures, with_count=False)
    examples = multi_horizon_examples(series, fs, lookback, horizons)
    last = ser.index_steps(series.select("job_id", "end_time", fs.target)).groupBy("job_id").agg(
        F.max(F.when(F.col(fs.target).isNotNull(), F.col("step"))).alias("last"))
    turns = rank_within(last, [], [F.col("last").desc_nulls_last(), F.col("job_id")], "turn")
    halves = turns.select("job_id", (F.col("turn") % 2).alias("half"))
    dealt = examples.join(broadcast_if_small(halves), "job_id").persist(StorageLevel.MEMORY_AND_DISK)
    names = [lag_name(c, k) for k in range(lookback, 0, -1) for c in fs.measures]
    scored = []
    for half in (0, 1):
        fc.save_regressors(dealt.where(F.col("half") != half), horizons, f"{base}/half={half}", names)
        models = fc.load_regressors(spark, f"{base}/half={half}")
        own = dealt.where(F.col("half") == half)
        scored += [fc.predict(models.get(h), fc.known_label(own, i)).withColumn("horizon", F.lit(h)) for i, h in enumerate(horizons)]
    error = (F.col("yhat") - F.col("label")) * width()
    naive = F.col("previous") - F.col("label") * width() - F.col("lo")
    results = reduce(DataFrame.unionByName, scored).groupBy("job_id", "horizon").agg(
        F.count("*").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.sqrt(F.avg(naive * naive)).alias("naive_rmse"))
    results.write.parquet(f"{base}/results")
    dealt.unpersist()
    return spark.read.parquet(f"{base}/results")


def compare_aggregations(spark: SparkSession, root: str, p: float = 0.7, epochs: int = 200, seed: int = 0,
                         out: str | None = None) -> DataFrame:
    """The one-step experiment on each job's mean, 0.95-quantile and maximum series; writes ``out/results``."""
    fs = feature_set(spark, root, "full")
    base = out or work_dir(spark, "compare_aggregations")
    usage, fitted = enriched(spark, root), []
    for how in ser.AGGREGATIONS:
        frame = one_step_frame(*known_series(ser.aggregate(usage, how, fs.measures), fs), 0, ["prev_efficiency", "lo", "hi"])
        split = spl.split_by_fraction(frame.withColumn("n_steps", F.count(F.lit(1)).over(ser.job_window())), p)
        scores = fc.train_one_step(split.where("not label_imputed"), epochs, seed).where("n_train > 0")
        fitted.append(scores.select("job_id", F.lit(how).alias("aggregation"), "n_train", "n_test", "mean_y", "rmse", "naive_rmse"))
    reduce(DataFrame.unionByName, fitted).write.parquet(f"{base}/results")
    return spark.read.parquet(f"{base}/results")


def fit_sequence(spark: SparkSession, root: str, L: int = 64, P: int = 1, epochs: int = 8,
                 out: str | None = None) -> DataFrame:
    """A linear sequence forecaster over flattened windows, one model per offset.

    Trained on 'train' windows under squared error; predicts every 'test'
    window.  Writes the models to ``out/models`` and the validation loss before
    training (epoch 0) and after each epoch to ``out/validation_loss``.
    """
    fs = feature_set(spark, root, "full")
    series = spl.split_three_way(ser.index_steps(sequence_series(enriched(spark, root), fs)))
    windows = spl.sequence_windows(series, list(fs.features), L, P, fs.target)
    flat = windows.select("job_id", "split", "window_start", F.concat(F.flatten("encoder"), F.col("decoder")).alias("features"),
                          "target").persist(StorageLevel.MEMORY_AND_DISK)
    models, losses = [], []
    result = spark.createDataFrame([], "job_id long, window_start int, offset int, y double, yhat double")
    for offset in range(P):
        rows = flat.withColumn("label", F.element_at("target", offset + 1))
        model = fit_sequence_model(rows, L * (len(fs.features) + 1) - 1, epochs)
        if model is None:
            break
        models.append((offset, model.intercept, model.weights.tolist()))
        losses += [(offset, epoch, loss) for epoch, loss in enumerate(model.losses)]
        result = result.unionByName(rows.where(F.col("split") == "test").select(
            "job_id", "window_start", F.lit(offset).alias("offset"), F.col("label").alias("y"),
            model.predict("features").alias("yhat")))
    base = out or work_dir(spark, "sequence_forecaster")
    spark.createDataFrame(models, "offset int, intercept double, weights array<double>").write.parquet(f"{base}/models")
    spark.createDataFrame(losses, "offset int, epoch int, validation_mse double").write.parquet(f"{base}/validation_loss")
    return result


def arima_forecast(spark: SparkSession, root: str, n_train: int = 8000, max_p: int = 3, max_d: int = 2,
                   max_q: int = 3) -> DataFrame:
    """Forecasts of every job's steps after ``n_train``; the order search goes up to the given orders."""
    series = ser.aggregate_mean(enriched(spark, root), [ser.TARGET], with_count=False)
    return fc.arima_holdout(series, n_train, (max_p, max_d, max_q))
