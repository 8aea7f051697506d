"""Forecast evaluation jobs over the ``forecasts`` table.

Each job scores every (model, job, horizon) group of the table; see
:mod:`effcast.operators.metrics` for the shared definition of the
evaluated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effcast.operators import metrics as m
from effcast.sources.tables import read_table

KEYS = ["model_id", "job_id", "horizon", "n"]


def forecasts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecasts").select(*m.FORECAST_COLUMNS)


def scores(spark: SparkSession, root: str) -> DataFrame:
    return m.forecast_scores(forecasts(spark, root))


def mae(spark, root):
    return scores(spark, root).select(*KEYS, "mae")


def mse(spark, root):
    return scores(spark, root).select(*KEYS, "mse")


def rmse(spark, root):
    return scores(spark, root).select(*KEYS, "rmse")


def nrmse(spark, root):
    return scores(spark, root).select(*KEYS, "nrmse")


def rmspe(spark, root):
    return scores(spark, root).select(*KEYS, "n_skipped", "rmspe")


def rmsse(spark, root):
    return scores(spark, root).select(*KEYS, "rmsse")


def rmsse_sqrt_scale(spark, root):
    return scores(spark, root).select(*KEYS, "rmsse_sqrt_scale")


def rmsse_multilag(spark, root):
    return scores(spark, root).select(*KEYS, "rmsse_multilag")


def scaled_sse(spark, root):
    return scores(spark, root).select(*KEYS, "scaled_sse")


def abs_bias(spark, root):
    return scores(spark, root).select(*KEYS, "abs_bias")


def naive_baseline(spark, root):
    return scores(spark, root).select(*KEYS, "naive_rmse", "naive_nrmse")


def block_loss(spark, root, size: int = 32, loss: str = "absolute", over_horizons: bool = False):
    return m.block_loss(forecasts(spark, root), size, loss, over_horizons)


def forecast_series(spark, root):
    return m.forecast_series(forecasts(spark, root))


def compare_to_naive(spark, root):
    return m.compare_to_naive(forecasts(spark, root))


def results_table(spark, root):
    """Scores of every model, job and horizon with the model's settings."""
    from pyspark.sql import functions as F

    from effcast.operators.joins import broadcast_if_small

    s = m.forecast_scores(forecasts(spark, root)).select(*KEYS, "rmse", "nrmse", "rmsse")
    models = read_table(spark, root, "linear_models").select("model_id", "kind", "feature_set", "lookback")
    joined = s.join(broadcast_if_small(models), "model_id", "left")
    return joined.select("model_id", "job_id", "horizon", "kind", "feature_set",
                         F.col("lookback").cast("int"), "n", "rmse", "nrmse", "rmsse")


RESULTS_SCHEMA = "model_id string, job_id bigint, horizon int, kind string, feature_set string, lookback int, " \
                 "n bigint, rmse double, nrmse double, rmsse double"


def write_results(spark, root, out=None):
    """Write the results table as a headed CSV folder and read it back."""
    from pyspark.sql.types import _parse_datatype_string

    from effcast.session import work_dir
    from effcast.sources.models import read_results, write_results as _write

    path = out or work_dir(spark, "results")
    _write(results_table(spark, root), path)
    return read_results(spark, path, _parse_datatype_string(RESULTS_SCHEMA))


def save_load_models(spark, root, out=None):
    """Store the linear model table and load it back."""
    from effcast.session import work_dir
    from effcast.sources.models import load_models, save_models

    path = out or work_dir(spark, "models")
    save_models(read_table(spark, root, "linear_models"), path)
    return load_models(spark, path)
