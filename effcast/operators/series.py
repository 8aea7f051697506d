"""Per-job interval series and their scaling statistics.

Task rows are first aggregated to one row per job and exact end time (a
partial-then-final aggregation, so a job with very many tasks costs no
more than one with few).  All windows below run over this series, whose
length per job is bounded by the trace's time span, never over task rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effcast.columns import FULL_SET, ORDER, TARGET


def job_window() -> Window:
    """The whole series of a job, in time order as in ``step_window``, so that one sort serves both."""
    return step_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def step_window() -> Window:
    """A job's series in time order."""
    return Window.partitionBy("job_id").orderBy(ORDER)


def _aggregate(df: DataFrame, cols: list[str], fn) -> DataFrame:
    return df.groupBy("job_id", ORDER).agg(*[fn(c).alias(c) for c in cols])


def aggregate_mean(enriched: DataFrame, cols: list[str] = FULL_SET, with_count: bool = True) -> DataFrame:
    """Unweighted mean over a job's tasks per exact end time, nulls skipped."""
    aggs = ([F.count(F.lit(1)).alias("n_rows")] if with_count else []) + [F.avg(c).alias(c) for c in cols]
    return enriched.groupBy("job_id", ORDER).agg(*aggs)


def aggregate_q95(enriched: DataFrame, cols: list[str] = FULL_SET) -> DataFrame:
    """Exact, linearly interpolated 0.95 quantile of each column per interval."""
    return _aggregate(enriched, cols, lambda c: F.percentile(c, F.lit(0.95)))


def aggregate_max(enriched: DataFrame, cols: list[str] = FULL_SET) -> DataFrame:
    """Largest non-null value of each column per interval."""
    return _aggregate(enriched, cols, F.max)


AGGREGATIONS = {"mean": aggregate_mean, "q95": aggregate_q95, "max": aggregate_max}


def aggregate(enriched: DataFrame, how: str = "mean", cols: list[str] = FULL_SET) -> DataFrame:
    """Interval series by a named aggregation; unknown names are an error."""
    if how not in AGGREGATIONS:
        raise ValueError(f"unknown aggregation {how!r}; expected one of {sorted(AGGREGATIONS)}")
    if how == "mean":
        return aggregate_mean(enriched, cols, with_count=False)
    return AGGREGATIONS[how](enriched, cols)


def index_steps(series: DataFrame) -> DataFrame:
    """Add ``step`` (0-based position in time) and ``n_steps`` (series length)."""
    return series.select(
        "*",
        (F.row_number().over(step_window()) - 1).cast("int").alias("step"),
        F.count(F.lit(1)).over(job_window()).cast("int").alias("n_steps"),
    )


def fit_minmax(series: DataFrame, cols: list[str] = FULL_SET) -> DataFrame:
    """Per job and column: minimum and maximum of the non-null values (long form)."""
    wide = series.groupBy("job_id").agg(
        *[F.min(c).alias(f"{c}__min") for c in cols], *[F.max(c).alias(f"{c}__max") for c in cols]
    )
    pairs = ", ".join(f"'{c}', `{c}__min`, `{c}__max`" for c in cols)
    return wide.selectExpr("job_id", f"stack({len(cols)}, {pairs}) as (column_name, min_value, max_value)")


def _divisor(lo: Column, hi: Column) -> Column:
    """Range of a column, 1 when it is constant so the column scales to 0."""
    return F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)


def scale_expr(c: str, lo: Column, hi: Column) -> Column:
    return (F.col(c) - lo) / _divisor(lo, hi)


def minmax_scale(series: DataFrame, cols: list[str]) -> DataFrame:
    """Min-max scale each column with the job's own range over all steps.

    The statistics are window aggregates over the job, which share the
    series' partitioning on ``job_id`` with the lag windows that follow.
    """
    scaled = {c: scale_expr(c, F.min(c).over(job_window()), F.max(c).over(job_window())).alias(c) for c in cols}
    return series.select(*[scaled.get(c, F.col(c)) for c in series.columns])


def scale_with(df: DataFrame, stats_wide: DataFrame, cols: list[str]) -> DataFrame:
    """Scale columns with stored per-job statistics (``<c>__min``, ``<c>__max``)."""
    from effcast.operators.joins import broadcast_if_small

    joined = df.join(broadcast_if_small(stats_wide), "job_id", "left")
    out = []
    for c in df.columns:
        if c in cols:
            out.append(scale_expr(c, F.col(f"{c}__min"), F.col(f"{c}__max")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def minmax_stats_wide(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per job with ``<c>__min`` and ``<c>__max`` for each column."""
    return df.groupBy("job_id").agg(
        *[F.min(c).alias(f"{c}__min") for c in cols], *[F.max(c).alias(f"{c}__max") for c in cols]
    )


def inverse_scale(scaled: DataFrame, stats: DataFrame, cols: list[str] = ("y", "yhat"),
                  target: str = TARGET) -> DataFrame:
    """Map scaled values back to original units with the job's target statistics.

    ``stats`` is the long table of :func:`fit_minmax`; only the target's row
    is used: ``value * range + min``, with range 1 for a constant target.
    """
    from effcast.operators.joins import broadcast_if_small

    t = stats.where(F.col("column_name") == target).select(
        "job_id", F.col("min_value").alias("__lo"), F.col("max_value").alias("__hi"))
    joined = scaled.join(broadcast_if_small(t), "job_id", "left")
    lo, hi = F.col("__lo"), F.col("__hi")
    return joined.select(*[(F.col(c) * _divisor(lo, hi) + lo).alias(c) if c in cols else F.col(c)
                           for c in scaled.columns])


def cast_measures(series: DataFrame, cols: list[str], to: str = "float") -> DataFrame:
    """Narrow measures to single precision (nearest float); keys unchanged."""
    return series.select(*[F.col(c).cast(to).alias(c) if c in cols else F.col(c) for c in series.columns])


def select_feature_set(df: DataFrame, columns: list[str]) -> DataFrame:
    """``job_id`` and the set's columns in order (order column first, target last)."""
    return df.select("job_id", *columns)


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with every one of ``cols`` present."""
    return df.dropna(how="any", subset=list(cols))
