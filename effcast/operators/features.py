"""Supervised frames: lags, leads, mean imputation and example packing.

All shifts count rows of the job's interval series, never time, and never
cross jobs.  They run as window functions over ``job_id`` ordered by
``end_time`` on the already aggregated series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from effcast.columns import ORDER, TARGET
from effcast.operators.ranking import rank_within
from effcast.operators.series import job_window, step_window

#: Steps of a job's series that are shifted together.
CHUNK = 4000


def lag_name(c: str, k: int) -> str:
    return f"{c}_lag{k}"


def lead_name(c: str, k: int) -> str:
    return f"{c}_lead{k}"


def lag_lead_frame(series: DataFrame, cols: list[str], n_in: int = 1, n_out: int = 1,
                   keys: tuple[str, ...] = ("job_id", "end_time")) -> DataFrame:
    """Columns at ``t-n_in .. t-1`` (oldest first) then at ``t .. t+n_out-1``.

    Every row is kept; edges are null and nothing is filled here.
    """
    lags = [F.lag(c, k).over(step_window()).alias(lag_name(c, k)) for k in range(n_in, 0, -1) for c in cols]
    leads = [(F.col(c) if k == 0 else F.lead(c, k).over(step_window())).alias(lead_name(c, k))
             for k in range(n_out) for c in cols]
    return series.select(*keys, *lags, *leads)


def so_far() -> WindowSpec:
    """A job's series up to the current step."""
    return step_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def steps_left() -> Column:
    """How many steps of its job follow a step."""
    return F.count(F.lit(1)).over(job_window()) - F.row_number().over(step_window())


def shifted_means(numbered: DataFrame, cols: list[str], lookback: int, target: str | None,
                  horizons: Sequence[int]) -> DataFrame:
    """Per job: ``__n`` steps, and ``__means``, by lag ``k`` the means of ``cols`` over all but the last ``k`` steps.

    Entry 0 also has, as ``leads``, the target's mean over all but the first
    ``h`` steps for each horizon ``h``.  Sums are taken first by how many steps
    follow (``lookback`` or more count as one), so no task needs a job's series.
    """
    values = {f"__{c}": F.col(c).cast("double") for c in cols}
    ahead = {f"__lead{h}": F.when(F.col("__at") >= h, F.col(target).cast("double")) for h in horizons}
    left = F.least(F.col("__n") - 1 - F.col("__at"), F.lit(lookback)).alias("__left")
    sums = numbered.groupBy("job_id", "__n", left).agg(
        *[fn(v).alias(f"{name}_{fn.__name__}") for name, v in (values | ahead).items() for fn in (F.sum, F.count)])
    by_lag = sums.withColumn("__k", F.explode(F.sequence(F.lit(0), F.col("__left").cast("int")))).groupBy(
        "job_id", "__n", "__k").agg(*[F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
                                      for name in values | ahead])
    entry = F.struct("__k", F.struct(F.array(*values).alias("lags"),
                                     F.array(*ahead).cast("array<double>").alias("leads")))
    return by_lag.groupBy("job_id", "__n").agg(F.map_from_entries(F.collect_list(entry)).alias("__means"))


def filled_lags(series: DataFrame, cols: list[str], lookback: int, into: str, target: str | None = None,
                horizons: Sequence[int] = (), chunk: int = CHUNK) -> DataFrame:
    """Add an array of ``cols`` at the last ``lookback`` steps, oldest first.

    A missing value becomes the job's mean of that column at that lag, else 0.
    With ``horizons``, also add ``step``, ``leads`` (the target so many steps
    later, null where missing) and ``lead_means`` (the job's mean of each).

    A job's series is cut into chunks of so many steps, each with the few steps
    around it that its rows look at and, in front, the job's means.  A task
    holds one chunk at a time, however long the series is.
    """
    numbered = rank_within(series, ["job_id"], [F.col(ORDER).asc()], "__at", "__n", "long").withColumn(
        "__at", F.col("__at") - 1)
    chunk_of = lambda at: F.floor(at / F.lit(chunk))
    at, last = F.col("__at"), F.col("__n") - 1
    seen_by = F.sequence(chunk_of(F.greatest(at - max(horizons, default=0), F.lit(0))),
                         chunk_of(F.least(at + lookback, last)))
    rows = numbered.withColumns({"__now": F.array(*[F.col(c).cast("double") for c in cols]), "__chunk": F.explode(seen_by)})
    means = shifted_means(numbered, cols, lookback, target, horizons).select(
        "job_id", "__means", F.lit(-1).cast("long").alias("__at"), F.explode(F.sequence(chunk_of(F.lit(0)), chunk_of(last))).alias("__chunk"))
    w = Window.partitionBy("job_id", "__chunk").orderBy("__at")
    missing = F.array(*[F.lit(None).cast("double")] * len(cols))
    shifted = rows.unionByName(means, allowMissingColumns=True).withColumns({
        "__means": F.first("__means", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        **{f"__lag{k}": F.lag("__now", k).over(w) for k in range(1, lookback + 1)},
        **{f"__lead{h}": F.lead(target, h).over(w) for h in horizons}}).where((at >= 0) & (chunk_of(at) == F.col("__chunk")))

    def filled(k):
        return F.zip_with(F.coalesce(f"__lag{k}", missing), F.coalesce(F.try_element_at("__means", F.lit(k))["lags"], missing),
                          lambda value, mean: F.coalesce(value, mean, F.lit(0.0)))

    added = {into: F.flatten(F.array(*[filled(k) for k in range(lookback, 0, -1)]))}
    if horizons:
        added |= {"step": at.cast("int"), "leads": F.array(*[f"__lead{h}" for h in horizons]),
                  "lead_means": F.try_element_at("__means", F.lit(0))["leads"]}
    return shifted.select(*series.columns, *[value.alias(name) for name, value in added.items()])


def latest_lags(series: DataFrame, cols: list[str], lookback: int, into: str) -> DataFrame:
    """Per job, the inputs of the step after its last one, as ``filled_lags`` gives them for recorded steps."""
    missing = F.array(*[F.lit(None).cast("double")] * len(cols))
    recent = series.select("job_id", (steps_left() + 1).cast("int").alias("back"), F.struct(
        F.array(*[F.col(c).cast("double") for c in cols]).alias("now"),
        F.array(*[F.avg(c).over(so_far()) for c in cols]).alias("mean")).alias("step")).where(F.col("back") <= lookback + 1)
    by_age = F.map_from_entries(F.collect_list(F.struct("back", "step"))).alias("steps")
    step = lambda k: F.try_element_at("steps", F.lit(k))

    def at(k):
        return F.zip_with(F.coalesce(step(k)["now"], missing), F.coalesce(step(k + 1)["mean"], missing),
                          lambda value, mean: F.coalesce(value, mean, F.lit(0.0)))

    return recent.groupBy("job_id").agg(by_age).select(
        "job_id", F.flatten(F.array(*[at(k) for k in range(lookback, 0, -1)])).alias(into))


def impute_mean(frame: DataFrame, cols: list[str], label: str | None = None) -> DataFrame:
    """Fill nulls with the column's own per-job mean (taken after shifting), else 0.

    With ``label`` given, ``label_imputed`` marks rows whose label was filled.
    """
    out = []
    for c in frame.columns:
        if c in cols:
            out.append(F.coalesce(F.col(c), F.avg(c).over(job_window()), F.lit(0.0)).alias(c))
        else:
            out.append(F.col(c))
    if label is not None:
        out.append(F.col(label).isNull().alias("label_imputed"))
    return frame.select(*out)


def horizon_frame(series: DataFrame, cols: list[str], horizons: list[int], lookback: int = 1,
                  target: str = TARGET, target_as_input: bool = True,
                  keys: tuple[str, ...] = ("job_id", "end_time")) -> DataFrame:
    """Lagged inputs and target-only leads for direct multi-horizon forecasting.

    Inputs stop at ``t-1``, so horizon ``h`` is the target at step ``t+h``
    (horizon 0 is the next step after the last input).
    """
    inputs = [c for c in cols if target_as_input or c != target]
    lags = [F.lag(c, k).over(step_window()).alias(lag_name(c, k)) for k in range(lookback, 0, -1) for c in inputs]
    leads = [(F.col(target) if h == 0 else F.lead(target, h).over(step_window())).alias(f"{target}_h{h}")
             for h in horizons]
    return series.select(*keys, *lags, *leads)


def next_target(series: DataFrame, target: str = TARGET) -> DataFrame:
    """Each interval's target and the next interval's (null at the last step)."""
    return series.select("job_id", "end_time", target,
                         F.lead(target, 1).over(step_window()).alias(f"{target}_next"))


def keep_target_only(frame: DataFrame, cols: list[str], target: str = TARGET) -> DataFrame:
    """Drop the current-step columns other than the target's."""
    drop = [lead_name(c, 0) for c in cols if c != target] + (
        ["label_imputed"] if "label_imputed" in frame.columns else [])
    return frame.drop(*drop)


def assemble_examples(frame: DataFrame, feature_cols: list[str], label_col: str,
                      keys: tuple[str, ...] = ("job_id", "end_time")) -> DataFrame:
    """Pack inputs into a ``features`` array and the label into ``label``."""
    return frame.select(*keys, F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("features"),
                        F.col(label_col).alias("label"))
