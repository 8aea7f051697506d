"""Ranks within groups that stay spread over many tasks.

A window ``row_number() over (partition by g order by k)`` sorts each group
in one task, so a group holding a third of all rows is one task's work.
Here rows are range partitioned on the group and the order instead: a large
group spans as many tasks as its size needs.  Each task numbers its sorted
rows, the numbered rows are persisted while they are checkpointed (so they
are computed once, and every later read sees the same numbers, even after
an executor is lost), and a small table with one row per task and group
slice turns task-local numbers into ranks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effcast.operators.joins import broadcast_if_small
from effcast.session import checkpoint_root


def rank_within(df: DataFrame, group: list[str], order: list[Column], rank: str = "rank",
                size: str | None = None, kind: str = "int") -> DataFrame:
    """Add ``rank`` (1, 2, ... within ``group`` under ``order``, of type ``kind``) and optionally the group's ``size``.

    ``order`` must order a group's rows totally (end it with a unique key),
    which makes the ranks independent of how rows arrive.  Null group values
    form a group of their own.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    staged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_pos"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    numbered = staged.checkpoint()
    staged.unpersist()
    names = [f"_g{i}" for i in range(len(group))]
    slices = numbered.groupBy(F.col("_task").alias("_t"), *[F.col(g).alias(n) for g, n in zip(group, names)]).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    in_group = Window.partitionBy(*names)
    before = in_group.orderBy("_t").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_t", *names, "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                           F.sum("_n").over(in_group).alias("_size")).checkpoint()
    cond = [numbered["_task"] == slices["_t"]] + [numbered[g].eqNullSafe(slices[n]) for g, n in zip(group, names)]
    joined = numbered.join(broadcast_if_small(slices), cond)
    out = [numbered[c] for c in df.columns]
    out.append((numbered["_pos"] - slices["_first"] + slices["_before"] + 1).cast(kind).alias(rank))
    if size:
        out.append(slices["_size"].alias(size))
    return joined.select(*out)


def exact_quantile(df: DataFrame, group: list[str], value: str, q: float, into: str) -> DataFrame:
    """One row per group with values: their exact quantile ``q``, interpolated between neighbours; nulls are skipped.

    Spark's ``percentile`` keeps every distinct value of a group in one task's
    memory.  Here a group's values are ranked over many tasks, and only the one
    or two rows next to the wanted rank are picked.
    """
    ranked = rank_within(df.where(F.col(value).isNotNull()).select(*group, value), group, [F.col(value).asc()],
                         "_rank", "_size", "long")
    place = (F.col("_size") - 1) * F.lit(float(q)) + 1
    near = ranked.where((F.col("_rank") == F.floor(place)) | (F.col("_rank") == F.ceil(place)))
    low, high = F.min(value), F.max(value)
    share = F.max(place - F.floor(place))
    return near.groupBy(*group).agg((low + (high - low) * share).alias(into))
