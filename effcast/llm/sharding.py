"""Contiguous shards of near equal bytes.

Documents are range partitioned by id.  The byte totals of the partitions
give each partition its place in the whole corpus, a running sum inside the
partition gives each document its own, and shards are cut where that place
passes equal targets.  A shard is then a contiguous range of ids whose size is
off its target by less than one document at either end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effcast.llm.components import settle
from effcast.llm.prefix import running_totals
from effcast.llm.quality import unused_name

#: Bytes that a document takes besides its text.
OVERHEAD = 8


def document_bytes(text: str) -> Column:
    """UTF-8 bytes of a text (none for null) and its overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def place(rows: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` (place within the shard, from 0) to a table of small rows.

    Rows are ordered by the columns ``order``, nulls first; rows alike in them may
    swap places.  Sizes must be positive.  An empty table stays empty.
    Columns named ``shard`` and ``slot`` are replaced; all others stay.
    """
    part, one, start, row, first = (unused_name(rows, n) for n in ("part", "one", "start", "row", "first"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.drop("shard", "slot").repartitionByRange(parts, *order)
    placed = settle(spread.withColumn(part, F.spark_partition_id()).withColumn(one, F.lit(1).cast("long")))
    summed = running_totals(placed, [], part, order, {start: size, row: one})
    total = placed.agg(F.sum(size)).first()[0] or 1
    cut = settle(summed.withColumn("shard", F.expr(f"cast(cast({start} as decimal(38,0)) * {shards} div {total} as int)")))
    firsts = cut.groupBy("shard").agg(F.min(row).alias(first))
    return cut.join(F.broadcast(firsts), "shard").withColumn("slot", F.col(row) - F.col(first)).drop(part, one, start, row, first)


def shard(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``shard`` to whole documents; a column of that name is replaced.

    Texts stay where they are: only ids, hashes and sizes are sorted, and the
    documents compare themselves with the first row of each shard.  Rows alike
    in id and text go to one shard.
    """
    mark = F.xxhash64(text)
    slim = docs.select(F.col(doc_id).alias("id"), mark.alias("hash"), document_bytes(text).alias("size"))
    firsts = place(slim, ["id", "hash"], "size", shards).groupBy("shard").agg(
        F.min(F.struct("id", "hash")).alias("first")).orderBy("shard").collect()
    own = F.struct(F.col(doc_id).alias("id"), mark.alias("hash"))
    kind = docs.schema[doc_id].dataType
    bound = lambda row: F.struct(F.lit(row.first.id).cast(kind).alias("id"), F.lit(row.first.hash).alias("hash"))
    return docs.withColumn("shard", reduce(
        lambda found, row: F.when(own >= bound(row), row.shard).otherwise(found), firsts, F.lit(0)))
