"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a word budget.  Whole epochs of the source come first; the
rest of the budget is filled by documents in Efraimidis-Spirakis order, where
a document's exponential key is divided by its quality weight, so better
documents tend to come earlier.  Keys are hashes, hence reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from effcast.llm.components import settle
from effcast.llm.prefix import running_totals
from effcast.llm.quality import unused_name
from effcast.llm.text import WORD_PATTERN

#: Most epochs of one source, and the slices of a source whose documents are sorted together.
MOST_EPOCHS, SLICES = 3, 256


def n_words(text: str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cleanness(text: str) -> Column:
    """Quality weight between 0.1 and 1: the share of a text's characters that aren't markup or currency signs."""
    left = F.length(F.translate(text, "#*$%&|<>", "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(left, F.lit(1.0)), F.lit(0.1))


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weigh the sources 1, 2, 3 and again, by code point with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (place - 1) % 3 + 1)


def targets(sources: DataFrame, most: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of ``source_size`` and ``weight`` per source.

    The sum of all sizes is shared by weight.  No target exceeds ``most``
    times its source's size; what is cut goes to the others by weight.  A
    source is cut when its limit per weight is at most the common share per
    weight that remains for it and all sources with higher limits.
    """
    limit = (most * F.col("source_size")).cast("double")
    order = Window.orderBy(limit / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    earlier, everyone = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    weights = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    share = left / weights
    shared = sources.withColumn("share", share).withColumn("cut", limit / F.col("weight") <= F.col("share"))
    common = F.min(F.when(~F.col("cut"), F.struct(limit / F.col("weight"), "weight", F.col("source").isNull(), "source", "share"))).over(everyone)
    return shared.withColumn("target", F.when(F.col("cut"), limit).otherwise(common["share"] * F.col("weight"))).drop("share", "cut")


def mix(docs: DataFrame, size: Column, quality: Column, identity: list[str], source: str = "source",
        weigh=cyclic_weights, most: int = MOST_EPOCHS, seed: int = 7,
        into: str = "mix") -> DataFrame:
    """Add a struct ``into`` of ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the document.  ``identity`` names
    the columns that tell documents apart; rows alike in them share a key and
    are taken alike.  ``weigh`` adds ``weight`` to a table of sources, where
    null is a source too.  Documents without words count nothing and come
    with every epoch.  A column named ``into`` is replaced.
    """
    uniform = (F.xxhash64(F.lit(seed), *identity).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    key = -F.log(uniform) / quality
    slim = settle(docs.select(F.col(source).alias("source"), size.alias("size"), key.alias("key")))
    sources = targets(weigh(slim.groupBy("source").agg(F.sum("size").alias("source_size"))), most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = settle(sources.withColumn("epochs", epochs).withColumn("rest", F.col("target") - epochs * F.col("source_size"))
                     .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))

    same = lambda left: left["source"].eqNullSafe(sources["source"])
    placed = slim.join(sources, same(slim)).select("place", "size", "key", "rest",
                                                  F.floor((1 - F.exp(-F.col("key"))) * SLICES).alias("slice"))
    summed = running_totals(placed, ["place"], "slice", ["key"], {"earlier": "size"})
    last = (summed.where((F.col("rest") > 0) & (F.col("earlier") + F.col("size") / 2 <= F.col("rest")))
            .groupBy("place").agg(F.max("key").alias("last_key")))
    plan = sources.join(last, "place", "left").select(
        F.struct("source", "source_size", "target", "epochs", "last_key").alias("plan"))
    name = unused_name(docs, "plan")
    copies = F.col(name)["epochs"] + F.coalesce(key <= F.col(name)["last_key"], F.lit(False)).cast("int")
    joined = docs.join(plan.withColumnRenamed("plan", name), docs[source].eqNullSafe(F.col(name)["source"]))
    return joined.withColumn(into, F.struct(
        size.alias("size"), F.col(name)["source_size"].alias("source_size"), F.col(name)["target"].alias("target"),
        copies.alias("copies"))).drop(name)


def take(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns."""
    name = unused_name(docs, "mix")
    chosen = mix(docs, n_words(text), cleanness(text), [doc_id, text], source, into=name)
    passes = F.explode(F.sequence(F.lit(1), F.col(name)["copies"]))
    return chosen.where(F.col(name)["copies"] > 0).withColumn(name, passes).drop(name)
