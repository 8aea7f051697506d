"""Applying stored linear forecasters to interval series.

The scoring frame holds, per job and step, the scaled value of every
column of the full set at lags ``1..max_lookback`` (a canonical order:
oldest lag first, set order within a lag), each filled with the job's mean
of that shifted position or 0.  A model names its inputs as ``<column>_lag<k>``;
the names are resolved to positions in that canonical array once per model,
so scoring a row is an indexed dot product that stays on the JVM.

Job models join their job's rows on ``job_id``.  Fleet models (null
``job_id``) apply to every job: their table is size-checked, broadcast to
the tasks and applied to each partition of the frame as one matrix product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effcast.operators.features import filled_lags, lag_name
from effcast.operators.joins import broadcast_if_small
from effcast.tasks import ship_by_value

ship_by_value(__name__)

#: Fleet models whose weights are broadcast at a time.
FLEET_CHUNK = 10_000


def canonical_names(cols: list[str], max_lookback: int) -> list[str]:
    return [lag_name(c, k) for k in range(max_lookback, 0, -1) for c in cols]


def scoring_frame(scaled: DataFrame, cols: list[str], target: str, max_lookback: int,
                  horizons: list[int]) -> DataFrame:
    """Filled lag array ``x`` and raw future targets ``y_h<h>`` per job and step."""
    return filled_lags(scaled, cols, max_lookback, "x", target, horizons).select(
        "job_id", "end_time", "x", F.col("leads").alias("y_by_horizon"))


def resolve_models(models: DataFrame, sets: DataFrame, names: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split models into scorable ones (with input positions) and a quarantine.

    ``sets`` has one row per feature set name with its ordered ``measures``
    and ``target``.  A model is quarantined when its weights and names differ
    in length or it names an input its frame (set, lookback, target as
    input or not) does not have.
    """
    canon = F.array(*[F.lit(n) for n in names])
    sets = broadcast_if_small(sets)
    m = models.join(sets, models.feature_set == sets.set_name, "left")
    inputs = F.filter("measures", lambda c: F.col("target_as_input") | (c != F.col("target")))
    frame_names = F.flatten(F.transform(F.sequence(F.lit(1), F.greatest(F.col("lookback"), F.lit(1))),
                                        lambda k: F.transform(inputs, lambda c: F.concat(c, F.lit("_lag"), k))))
    reason = (F.when(F.col("measures").isNull(), F.lit("unknown feature set"))
              .when(F.size("weights") != F.size("feature_names"), F.lit("weights and feature names differ in length"))
              .when(F.col("lookback") < 1, F.lit("lookback below 1"))
              .when(F.size(F.array_except("feature_names", frame_names)) > 0, F.lit("names a feature the frame lacks")))
    checked = m.withColumn("reason", reason)
    ok = checked.where(F.col("reason").isNull()).select(
        "model_id", "job_id", "horizon", "intercept", "weights",
        F.transform("feature_names", lambda n: F.array_position(canon, n).cast("int")).alias("idx"))
    return ok, checked.where(F.col("reason").isNotNull()).select(*models.columns, "reason")


def _dot(models_idx: str = "idx") -> F.Column:
    terms = F.zip_with("weights", models_idx, lambda wt, i: wt * F.element_at("x", i))
    return F.col("intercept") + F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)


def score_job_models(frame: DataFrame, models: DataFrame, horizons: list[int]) -> DataFrame:
    """Models bound to one job, joined to that job's rows."""
    hs = F.array(*[F.lit(h) for h in horizons])
    joined = frame.join(models.where(F.col("job_id").isNotNull()), "job_id")
    return joined.select("model_id", "job_id", "end_time", "horizon",
                         F.element_at("y_by_horizon", F.array_position(hs, F.col("horizon")).cast("int")).alias("y"),
                         _dot().alias("yhat"))


SCORED_SCHEMA = "model_id string, job_id long, end_time long, horizon int, y double, yhat double"


def score_fleet_models(frame: DataFrame, models: DataFrame, horizons: list[int]) -> DataFrame:
    """Fleet models applied to every row, some ``FLEET_CHUNK`` at a time: each chunk's weights are broadcast."""
    fleet = models.where(F.col("job_id").isNull())
    chunks = -(-fleet.count() // FLEET_CHUNK)
    scored = frame.sparkSession.createDataFrame([], SCORED_SCHEMA)
    for k in range(chunks):
        some = fleet.where(F.pmod(F.xxhash64("model_id", "horizon"), F.lit(chunks)) == k).collect()
        if some:
            scored = scored.unionByName(_score_chunk(frame, some, horizons))
    return scored


def _score_chunk(frame: DataFrame, fleet: list, horizons: list[int]) -> DataFrame:
    ids = [r.model_id for r in fleet]
    hz = [int(r.horizon) for r in fleet]
    pos = [horizons.index(h) for h in hz]
    b = frame.sparkSession.sparkContext.broadcast(
        {"ids": ids, "hz": hz, "pos": pos, "icpt": [float(r.intercept) for r in fleet],
         "w": [(list(r.idx), list(r.weights)) for r in fleet]})

    def apply(batches):
        spec = b.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["x"].to_numpy())
            ys = np.vstack(pdf["y_by_horizon"].to_numpy()) if len(pdf) else np.empty((0, 0))
            mat = np.zeros((x.shape[1], len(spec["ids"])))
            for m, (idx, wts) in enumerate(spec["w"]):
                for i, wt in zip(idx, wts):
                    mat[i - 1, m] += wt
            yhat = x @ mat + np.asarray(spec["icpt"])
            n, k = yhat.shape
            yield pd.DataFrame({
                "model_id": np.tile(np.asarray(spec["ids"], dtype=object), n),
                "job_id": np.repeat(pdf["job_id"].to_numpy(), k),
                "end_time": np.repeat(pdf["end_time"].to_numpy(), k),
                "horizon": np.tile(np.asarray(spec["hz"], dtype="int32"), n),
                "y": ys[:, spec["pos"]].astype(float).reshape(-1),
                "yhat": yhat.reshape(-1),
            })

    return frame.select("job_id", "end_time", "x", "y_by_horizon").mapInPandas(apply, SCORED_SCHEMA)


def feature_set_table(feature_sets: DataFrame) -> DataFrame:
    """One row per set: ordered ``measures`` (features then target) and ``target``."""
    rows = feature_sets.where(F.col("role").isin("feature", "target")).select(
        "set_name", "position", "column_name", "role").distinct()
    return rows.groupBy("set_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "column_name"))),
                    lambda s: s["column_name"]).alias("measures"),
        F.max(F.when(F.col("role") == "target", F.col("column_name"))).alias("target"))

