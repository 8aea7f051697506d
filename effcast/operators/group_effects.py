"""Forecasts for rows that are known by their groups only.

Each group of past rows (a program, a user, ...) shifts the forecast by the mean
of what the groups before it left unexplained.  Small groups count for less:
their mean is shrunk by how much rows differ within groups, compared with how
much groups differ from each other.  A grouping that explains nothing changes
nothing; where no group has a second row, each counts half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effcast.operators.joins import broadcast_if_small

EFFECTS = "place int, level string, key string, effect double, n long"


def spread_ratio(groups: DataFrame) -> float | None:
    """Variance within groups over variance between them; None if groups show no difference of their own.

    ``groups`` holds each group's ``n``, ``mean`` and ``squares``, the sum of its squared values.
    """
    rows, count, within, between, squared, centre = groups.agg(
        F.sum("n"), F.count("*"), F.sum(F.col("squares") - F.col("n") * F.col("mean") * F.col("mean")),
        F.sum(F.col("n") * F.col("mean") * F.col("mean")), F.sum(F.col("n") * F.col("n")), F.sum(F.col("n") * F.col("mean"))).first()
    if count < 2:
        return None
    if rows == count:
        return 1.0
    inside = max(within, 0.0) / (rows - count)
    usual = (rows - squared / rows) / (count - 1)
    outside = ((between - centre * centre / rows) / (count - 1) - inside) / usual
    return inside / outside if outside > 1e-12 else None


def fit_effects(past: DataFrame, levels: list[str], value: str) -> tuple[float | None, DataFrame]:
    """The mean of ``value`` over past rows, and the effect of every group of every level, in their order.

    Rows without a value teach nothing; a null group has no effect.
    """
    spark = past.sparkSession
    mean = past.agg(F.avg(value)).first()[0]
    effects = spark.createDataFrame([], EFFECTS)
    if mean is None:
        return None, effects
    rest = past.where(F.col(value).isNotNull()).select(*levels, (F.col(value) - mean).alias("_rest"))
    for place, level in enumerate(levels):
        groups = rest.where(F.col(level).isNotNull()).groupBy(F.col(level).alias("_key")).agg(
            F.count("*").alias("n"), F.avg("_rest").alias("mean"), F.sum(F.col("_rest") * F.col("_rest")).alias("squares"))
        ratio = spread_ratio(groups)
        if ratio is None:
            continue
        found = groups.select("_key", (F.col("mean") * F.col("n") / (F.col("n") + ratio)).alias("effect"), "n")
        effects = effects.unionByName(found.select(F.lit(place).alias("place"), F.lit(level).alias("level"),
                                                   F.col("_key").alias("key"), "effect", "n"))
        rest = rest.join(broadcast_if_small(found.drop("n")), F.col(level) == F.col("_key"), "left").select(
            *levels, (F.col("_rest") - F.coalesce("effect", F.lit(0.0))).alias("_rest"))
    return mean, effects


def apply_effects(rows: DataFrame, mean: float | None, effects: DataFrame, levels: list[str], into: str = "yhat") -> DataFrame:
    """Add ``into``: the mean and the effects of the groups that a row belongs to; null without a mean."""
    out = rows.withColumn(into, F.lit(mean).cast("double"))
    for level in levels:
        own = effects.where(F.col("level") == level).select(F.col("key").alias("_key"), F.col("effect").alias("_effect"))
        out = out.join(broadcast_if_small(own), F.col(level) == F.col("_key"), "left").withColumn(
            into, F.col(into) + F.coalesce("_effect", F.lit(0.0))).drop("_key", "_effect")
    return out
