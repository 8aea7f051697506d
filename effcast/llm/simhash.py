"""Near duplicates by SimHash: fingerprints within a few bits of each other.

A text's 64-bit fingerprint holds, bit by bit, the majority over the hashes of
its word shingles.  Two steps find all links without comparing pairs:

1. *Pigeonring filter.*  Split the fingerprint into a ring of ``m`` equal
   segments.  If two fingerprints differ in at most ``k`` bits, some chain of
   consecutive segments differs, over each of its first ``l`` segments, in at
   most ``l * k / m`` bits.  While that budget is below one the segments are
   equal; while it is below two, one half of the segments that follow is equal
   as well.  Fingerprints that share no such chain with another one go.
2. *Hamming check.*  Two fingerprints differ in at most ``k`` bits just when
   some word lies within ``k // 2`` bits of one and ``k - k // 2`` of the other.
   Each survivor is written under every such word and linked to the smallest
   fingerprint there, after counting the bits that differ.  A word has a fixed
   number of neighbours, so groups stay small however many copies there are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from effcast.llm.components import components, settle
from effcast.llm.quality import unused_name
from effcast.llm.text import value_function

BITS, SEED, SEGMENTS = 64, 42, 8
#: Hashes turned into bits at a time, which bounds memory on very long texts.
BLOCK = 16_384


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority bits over the XXH64 hashes of all word shingles, as a signed integer; 0 without words."""
    tokens = text.encode().lower().split() if text else []
    if not tokens:
        return 0
    joined, ends, at = b" ".join(tokens), [], -1
    for token in tokens:
        at += len(token) + 1
        ends.append(at)
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    last = ends[min(shingle, len(ends)) - 1:]
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        block = hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def signed(word: int) -> int:
    """A 64-bit word as Spark's long."""
    return word - (1 << BITS) if word >> (BITS - 1) else word


def chain_masks(distance: int, segments: int = SEGMENTS) -> list[int]:
    """Bits that two fingerprints within ``distance`` share for at least one of these masks."""
    width = BITS // segments
    budget = lambda n: n * distance // segments
    equal = max(n for n in range(segments + 1) if budget(n) == 0)
    nearly = max(n for n in range(segments + 1) if budget(n) <= 1)
    half = (nearly - equal) // 2
    masks = set()
    for start in range(segments):
        for tail in (range(equal, equal + half), range(equal + half, equal + 2 * half)):
            ring = [(start + i) % segments for i in (*range(equal), *tail)]
            masks.add(signed(sum(((1 << width) - 1) << (width * s) for s in ring)))
    return sorted(masks)


def flips(most: int) -> list[int]:
    """Words with at most ``most`` bits set."""
    return [signed(sum(1 << b for b in bits)) for n in range(most + 1) for bits in combinations(range(BITS), n)]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints ``f`` within ``distance`` bits."""
    if not 0 < distance <= 4:
        raise ValueError("the largest distance must lie between 1 and 4 bits")
    f = F.col("f")
    keys = [F.struct(F.lit(i).alias("chain"), f.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(chain_masks(distance))]
    chains = prints.select("f", F.explode(F.array(*keys)).alias("key")).select("f", "key.chain", "key.bits")
    shared = chains.groupBy("chain", "bits").agg(F.min("f").alias("low"), F.max("f").alias("high")).where("low < high")
    near = settle(chains.join(shared.select("chain", "bits"), ["chain", "bits"], "left_semi").select("f").distinct())

    inner, outer = distance // 2, distance - distance // 2
    masks = F.array(*map(F.lit, flips(outer)))
    words = near.select("f", F.explode(masks).alias("flip")).select("f", f.bitwiseXOR(F.col("flip")).alias("word"),
                                                                  (F.bit_count("flip") <= inner).alias("centre"))
    hub = F.min(F.when(F.col("centre"), f)).over(Window.partitionBy("word"))
    return (words.withColumn("hub", hub).where(F.bit_count(f.bitwiseXOR(F.col("hub"))).between(1, distance))
            .select(f.alias("a"), F.col("hub").alias("b")).distinct())


def classes(prints: DataFrame, distance: int) -> DataFrame:
    """Fingerprint ``f`` and root: the smallest fingerprint reachable over links, for those that have one."""
    if distance == 0:
        return prints.select("f", F.col("f").alias("root")).where("false")
    return components(links(prints.select("f"), distance)).select(F.col("node").alias("f"), "root")


def signed_texts(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """Columns ``id``, ``text_hash`` and fingerprint ``f`` of every document."""
    sign = value_function(lambda value: fingerprint(value, shingle), "long")
    return settle(docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), sign(text).alias("f")))


def with_root(prints: DataFrame, distance: int) -> DataFrame:
    """Distinct fingerprints with the root of their component, themselves if nothing is near."""
    return prints.join(classes(prints, distance), "f", "left").withColumn("root", F.coalesce("root", "f"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint``, ``component_id`` and ``text_hash``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked, and ``component_id`` is the smallest id among all that links
    reach.  Null and empty texts have fingerprint zero and are linked like any
    other; ids that are null take part but never name a component, unless all
    of its ids are null.  Repeated rows stay.  ``text_hash`` tells texts with
    one id apart.
    """
    marked = signed_texts(docs, doc_id, text, shingle)
    rooted = with_root(settle(marked.groupBy("f").agg(F.min("id").alias("first_id"))), distance)
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return marked.join(named.select("f", "component_id"), "f").select(
        F.col("id").alias(doc_id), hexadecimal(F.col("f")).alias("fingerprint"), "component_id", "text_hash")


def hexadecimal(word: Column) -> Column:
    return F.lower(F.lpad(F.hex(word), 16, "0"))


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
             distance: int = 2) -> DataFrame:
    """One whole document of every group of near duplicates, with its own columns.

    The document with the smallest id stays, one without an id only if the
    whole group has none.  Where several rows of a group have that id, the one
    with the smallest text hash stays, and one of equal rows.  Groups are told
    apart by their fingerprints, so missing or shared ids never merge them.
    """
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")).alias("first")
    prints = settle(signed_texts(docs, doc_id, text, shingle).groupBy("f").agg(first))
    chosen = with_root(prints, distance).groupBy("root").agg(F.min("first").alias("first")).select("first.id", "first.text_hash")
    mark, rank = unused_name(docs, "text_hash"), unused_name(docs, "copy")
    marked = docs.withColumn(mark, F.xxhash64(text))
    same = marked[doc_id].eqNullSafe(chosen["id"]) & (marked[mark] == chosen["text_hash"])
    copies = Window.partitionBy(doc_id, mark).orderBy(F.lit(1))
    return (marked.join(chosen, same, "left_semi").withColumn(rank, F.row_number().over(copies))
            .where(F.col(rank) == 1).drop(mark, rank))
