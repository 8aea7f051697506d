"""Ranks within groups, with one group holding most rows, against a brute-force rank."""

import math
from contextlib import contextmanager

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from effcast.operators.ranking import rank_within
from effcast.operators.trials import rank_by_loss


@contextmanager
def many_tasks(spark):
    """Keep every range partition, so small test data still spans several tasks."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, "true")


def _rows():
    rows = [("hot", f"t{i:05d}", float((i * 7919) % 1000)) for i in range(3000)]
    rows += [(None, f"n{i:03d}", float(i % 5)) for i in range(40)]
    rows += [("small", "s1", 2.0), ("small", "s0", 2.0), ("small", "s2", float("nan")), ("small", "s3", None)]
    rows += [("single", "only", None)]
    return rows


def _brute(rows):
    out = {}
    by_group = {}
    for g, t, v in rows:
        by_group.setdefault(g, []).append((t, v))
    for g, items in by_group.items():
        def key(item):
            t, v = item
            missing = v is None or math.isnan(v)
            return (missing, 0.0 if missing else v, t)
        for r, (t, _) in enumerate(sorted(items, key=key), start=1):
            out[t] = (r, len(items))
    return out


def test_rank_by_loss_matches_brute_force_with_a_hot_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "experiment string, trial_id string, loss double").repartition(7)
    with many_tasks(spark):
        got = rank_by_loss(df, ["experiment"], "loss", size="n").toPandas()
    want = _brute(rows)
    assert len(got) == len(rows)
    assert {t: (int(r), int(n)) for t, r, n in zip(got.trial_id, got["rank"], got.n)} == want


def test_rank_within_spreads_a_hot_group_over_tasks(spark):
    with many_tasks(spark):
        df = spark.range(20000).select(F.lit("hot").alias("g"), (F.col("id") * 37 % 20011).alias("k"))
        ranked = rank_within(df, ["g"], [F.col("k").asc()]).select(
            "*", F.spark_partition_id().alias("task")).toPandas()
    assert ranked.task.nunique() > 1
    ranked = ranked.sort_values("k")
    assert list(ranked["rank"]) == list(range(1, 20001))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), min_size=1, max_size=400),
       st.randoms(use_true_random=False))
def test_rank_within_equals_a_sorted_count_for_random_groups(spark, groups, rnd):
    keys = list(range(len(groups)))
    rnd.shuffle(keys)
    df = spark.createDataFrame(list(zip(groups, keys)), "g string, k long").repartition(5)
    with many_tasks(spark):
        got = rank_within(df, ["g"], [F.col("k").desc()], size="n").collect()
    expected = {}
    for g in set(groups):
        ks = sorted((k for gg, k in zip(groups, keys) if gg == g), reverse=True)
        expected.update({k: (r, len(ks)) for r, k in enumerate(ks, start=1)})
    assert {row.k: (row["rank"], row.n) for row in got} == expected
