"""Shifted frames of series that are longer than what one task should hold."""

import pytest
from pyspark.sql import functions as F

from effcast.operators.features import filled_lags


def series(spark, steps):
    """Two jobs with some missing values; the second has a tenth of the steps."""
    t = F.col("id")
    rows = spark.range(steps).select(F.explode(F.sequence(F.lit(1).cast("long"), F.lit(2).cast("long"))).alias("job_id"), t.alias("end_time"),
                                     F.when(t % 3 != 0, t % 11).cast("double").alias("a"))
    return rows.where((F.col("job_id") == 1) | (F.col("end_time") < steps / 10))


def test_a_long_series_spreads_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lags = filled_lags(series(spark, 30_000).where("job_id = 1"), ["a"], 3, "x")
        assert lags.groupBy(F.spark_partition_id()).count().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("chunk", [2, 7, 1000])
def test_chunks_do_not_show(spark, chunk):
    """Lags, leads and their means are those of the whole series, also where it is cut."""
    steps, lookback, horizons = 60, 4, [0, 2, 5]
    found = filled_lags(series(spark, steps), ["a"], lookback, "x", "a", horizons, chunk).collect()
    assert len(found) == steps + steps // 10
    mean = lambda values: sum(v for v in values if v is not None) / sum(v is not None for v in values)
    for r in found:
        n, t = steps if r.job_id == 1 else steps // 10, r.end_time
        a = [float(i % 11) if i % 3 else None for i in range(n)]
        lag = lambda k: a[t - k] if t >= k and a[t - k] is not None else mean(a[:n - k])
        assert r.x == pytest.approx([lag(k) for k in range(lookback, 0, -1)])
        assert r.step == t and r.leads == [a[t + h] if t + h < n else None for h in horizons]
        assert r.lead_means == pytest.approx([mean(a[h:]) for h in horizons])
