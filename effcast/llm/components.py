"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effcast.session import checkpoint_root


def settle(df: DataFrame) -> DataFrame:
    """Cut a table's lineage in the shared checkpoint folder, so a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _towards_minimum(pairs: DataFrame, keep: str) -> DataFrame:
    """Link neighbours of every node ``a`` to the smallest node among ``a`` and them."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
    return pairs.join(least, "a").where(keep)


def components(edges: DataFrame) -> DataFrame:
    """Node and root (its component's smallest node) for every node that has an edge.

    ``edges`` has two long columns ``a`` and ``b``, in any order and with
    repeats; null ends are dropped.  Alternating large-star and small-star
    rounds turn every component into a star; the number of rounds grows with
    the logarithm of its size, and each row that a round writes replaces one
    that it read, so a hub with many neighbours never yields pairs of them.
    """
    pairs = settle(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        seen = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select(F.col("b"), F.col("b")).distinct())
        state = seen
        both = pairs.union(pairs.select("b", "a"))
        larger = _towards_minimum(both, "b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        smaller = _towards_minimum(larger, "true")
        pairs = settle(smaller.select(F.explode(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a <> b").distinct())
