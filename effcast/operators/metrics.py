"""Forecast-error scores per model, job and horizon.

A forecast table holds ``(model_id, job_id, end_time, horizon, y, yhat)``.
The evaluated rows of a group are its distinct rows with both ``y`` and
``yhat`` present, ordered by ``end_time`` (ties by ``y``, then ``yhat``).
Scale terms ``d_k`` are mean absolute changes of ``y`` at lag ``k`` taken
over those rows, so they never mix horizons.

The table is hash partitioned once on the group key; de-duplication and
the ordered windows then reuse that partitioning, and each group is as long
as one forecast series, however many rows a single model holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["model_id", "job_id", "horizon"]
FORECAST_COLUMNS = ["model_id", "job_id", "end_time", "horizon", "y", "yhat"]


def _ordered() -> Window:
    return Window.partitionBy(*GROUP).orderBy("end_time", "y", "yhat")


def distinct_forecasts(forecasts: DataFrame) -> DataFrame:
    """Forecast rows with exact repeats counted once, partitioned by group."""
    return forecasts.select(*FORECAST_COLUMNS).repartition(*GROUP).dropDuplicates()


def evaluated_rows(forecasts: DataFrame) -> DataFrame:
    """Distinct rows with ``y`` and ``yhat`` present, with position, error and lags of ``y``."""
    w = _ordered()
    rows = distinct_forecasts(forecasts).where(F.col("y").isNotNull() & F.col("yhat").isNotNull())
    return rows.select(
        *FORECAST_COLUMNS,
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        (F.col("y") - F.col("yhat")).alias("e"),
        F.lag("y", 1).over(w).alias("y_lag1"),
        F.lag("y", 2).over(w).alias("y_lag2"),
        F.lag("y", 3).over(w).alias("y_lag3"),
    )


def score_forecasts(evaluated: DataFrame, by: list[str] = GROUP) -> DataFrame:
    """Every score in one aggregation over the evaluated rows.

    Columns: n, mae, mse, rmse, nrmse, rmspe, n_skipped, d1, d2, d3, rmsse,
    rmsse_sqrt_scale, rmsse_multilag, scaled_sse, abs_bias, naive_rmse,
    naive_nrmse.
    """
    e, y = F.col("e"), F.col("y")
    agg = evaluated.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.avg(y).alias("mean_y"),
        F.avg(F.when(y != 0, F.pow(e / y, 2))).alias("mspe"),
        F.sum(F.when(y == 0, 1).otherwise(0)).cast("bigint").alias("n_skipped"),
        F.avg(F.abs(y - F.col("y_lag1"))).alias("d1"),
        F.avg(F.abs(y - F.col("y_lag2"))).alias("d2"),
        F.avg(F.abs(y - F.col("y_lag3"))).alias("d3"),
        F.avg(F.pow(y - F.col("y_lag1"), 2)).alias("naive_mse"),
        F.sum(e * e).alias("sse"),
        F.avg(e).alias("mean_e"),
    )
    rmse = F.sqrt("mse")
    d1, d2, d3 = F.col("d1"), F.col("d2"), F.col("d3")
    def nz(c):
        return F.when(c != 0, c)

    naive_rmse = F.sqrt("naive_mse")
    return agg.select(
        *by, "n", "mae", "mse", rmse.alias("rmse"),
        F.try_divide(rmse, nz(F.col("mean_y"))).alias("nrmse"),
        F.sqrt("mspe").alias("rmspe"), "n_skipped", "d1", "d2", "d3",
        F.try_divide(rmse, nz(d1)).alias("rmsse"),
        F.try_divide(rmse, F.sqrt(nz(d1))).alias("rmsse_sqrt_scale"),
        F.try_divide(rmse, nz(d1 + d2 + d3)).alias("rmsse_multilag"),
        F.try_divide(F.col("sse"), F.pow(nz(d1), 2)).alias("scaled_sse"),
        F.abs("mean_e").alias("abs_bias"),
        naive_rmse.alias("naive_rmse"),
        F.try_divide(naive_rmse, nz(F.col("mean_y"))).alias("naive_nrmse"),
    )


def forecast_scores(forecasts: DataFrame) -> DataFrame:
    return score_forecasts(evaluated_rows(forecasts))


#: What a block's loss averages, from the error ``e``.
LOSSES = {"absolute": lambda e: F.abs(e), "squared": lambda e: e * e}


def block_loss(forecasts: DataFrame, size: int = 32, loss: str = "absolute", over_horizons: bool = False) -> DataFrame:
    """Mean loss (``absolute`` or ``squared`` error) per consecutive block of ``size`` evaluated rows.

    With ``over_horizons``, the losses of all horizons forecast at one time
    are summed first, and blocks are runs of ``size`` such times per model and job.
    """
    rows = evaluated_rows(forecasts).withColumn("e", LOSSES[loss](F.col("e")))
    group = GROUP
    if over_horizons:
        group = [c for c in GROUP if c != "horizon"]
        in_time = Window.partitionBy(*group).orderBy("end_time")
        rows = (rows.groupBy(*group, "end_time").agg(F.sum("e").alias("e"))
                .withColumn("position", F.row_number().over(in_time) - 1))
    return rows.groupBy(*group, F.floor(F.col("position") / size).cast("int").alias("block")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("end_time").alias("first_end_time"),
        F.avg("e").alias("loss"),
    )


def forecast_series(forecasts: DataFrame) -> DataFrame:
    """Distinct forecast rows positioned within their group (nulls first)."""
    w = Window.partitionBy(*GROUP).orderBy(F.col("end_time").asc(), F.col("y").asc_nulls_first(),
                                           F.col("yhat").asc_nulls_first())
    rows = distinct_forecasts(forecasts)
    return rows.select("model_id", "job_id", "horizon",
                       (F.row_number().over(w) - 1).cast("int").alias("position"),
                       "end_time", "y", "yhat")


def compare_to_naive(forecasts: DataFrame) -> DataFrame:
    """Model scores next to the naive forecast's on the same evaluated rows."""
    s = forecast_scores(forecasts)
    return s.select(*GROUP, "n", "rmse", "nrmse", "rmsse", "naive_rmse",
                    F.try_divide(F.col("rmse"), F.when(F.col("naive_rmse") != 0, F.col("naive_rmse")))
                    .alias("ratio_to_naive"))


def rmse_by(df: DataFrame, by: list[str], y: str = "y", yhat: str = "yhat") -> DataFrame:
    """``n``, ``rmse`` and ``nrmse`` of paired columns per group, rows with both present."""
    rows = df.where(F.col(y).isNotNull() & F.col(yhat).isNotNull())
    agg = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                F.avg(F.pow(F.col(y) - F.col(yhat), 2)).alias("mse"),
                                F.avg(y).alias("mean_y"))
    rmse = F.sqrt("mse")
    return agg.select(*by, "n", rmse.alias("rmse"),
                      F.try_divide(rmse, F.when(F.col("mean_y") != 0, F.col("mean_y"))).alias("nrmse"))
