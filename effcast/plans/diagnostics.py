"""Diagnostic jobs over the interval series and the enriched rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effcast.columns import FULL_SET
from effcast.operators import diagnostics as dg
from effcast.operators.features import next_target
from effcast.operators.series import step_window
from effcast.plans.fleet import enriched, interval_series


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise correlations of the 16 full-set columns and next-step Efficiency."""
    from pyspark.sql import functions as F

    series = interval_series(spark, root, FULL_SET)
    with_next = series.withColumn("efficiency_next", F.lead("efficiency", 1).over(step_window()))
    return dg.correlation_matrix(with_next, FULL_SET + ["efficiency_next"])


def target_density(spark: SparkSession, root: str, grid: int = 200) -> DataFrame:
    return dg.target_density(interval_series(spark, root, ["efficiency"]), "efficiency", grid)


def approx_efficiency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return dg.approx_quantiles(enriched(spark, root), "efficiency")


def stationarity_test(spark: SparkSession, root: str) -> DataFrame:
    return dg.stationarity_test(interval_series(spark, root, ["efficiency"]))


__all__ = ["correlation_matrix", "target_density", "approx_efficiency_quantiles", "stationarity_test",
           "next_target"]
