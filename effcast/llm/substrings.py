"""Remove word sequences that the corpus repeats.

A window is a run of ``size`` consecutive words.  A word goes if any window
that covers it also starts somewhere else, in the same text or another; all
windows are judged on the input.  Finding them takes three steps:

1. Neighbouring windows mostly share the smallest hash among their short word
   grams, so windows fall into runs with one *anchor* each, and equal windows
   have equal anchors.  Anchors that occur once rule out nearly all text.  The
   others go into a bitmap of fixed size; a full bitmap would only let more
   windows through to the next step.
2. Runs are compared whole first: copies of a passage collapse into one row with
   a count, however many there are.  The windows of the distinct runs are then
   counted one by one by 64-bit hash.
3. The spans found return to their texts, which drop those words.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effcast.llm.components import settle
from effcast.llm.quality import unused_name
from effcast.llm.text import value_function, words

#: Words of a window and of a gram; bits of the anchor bitmap (16 MB) as a power of two.
WINDOW, GRAM, BITMAP_BITS = 35, 16, 27
BASE = 0x9E3779B97F4A7C15
RUNS = "array<struct<start: int, windows: array<bigint>>>"
CLEANED = "n_words long, n_removed long, kept string"


def rolled(single: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, from the hashes of single words."""
    power = lambda n: np.uint64(pow(BASE, n, 1 << 64))
    out, done, block, length = np.zeros(len(single), dtype=np.uint64), 0, single, 1
    while True:
        if size & length:
            n = len(single) - done - length + 1
            out = out[:n] * power(length) + block[done:done + n]
            done += length
        if 2 * length > size:
            return out
        block = block[:-length] * power(length) + block[length:]
        length *= 2


def smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of the ``size`` values from each place on."""
    length = 1
    while 2 * length <= size:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = size - length
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchored(tokens: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Anchor and hash of every window; None for a text shorter than a window."""
    if len(tokens) < size:
        return None
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), dtype=np.uint64, count=len(tokens))
    gram = min(GRAM, size)
    return smallest(rolled(single, gram), size - gram + 1), rolled(single, size)


def run_starts(anchors: np.ndarray) -> np.ndarray:
    """Places where the anchor changes, the first included."""
    return np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))


def shared_anchors(docs: DataFrame, text: str, size: int) -> bytearray:
    """Bitmap of the anchors that occur in two runs or more, or in a text that repeats itself."""

    def anchors(value):
        if (found := anchored(words(value), size)) is None:
            return []
        own, windows = found
        places = own[run_starts(own)].view(np.int64).tolist()
        return places if len(np.unique(windows)) == len(windows) else places + places

    each = docs.select(F.explode(value_function(anchors, "array<bigint>")(text)).alias("anchor"))
    place = F.col("anchor").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)) + 1  # bitmap places count from 1
    pieces = (each.groupBy("anchor").count().where("count > 1")
              .groupBy(F.bitmap_bucket_number(place).alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    bitmap = bytearray(1 << (BITMAP_BITS - 3))
    for row in pieces.toLocalIterator():
        at = (row.piece - 1) * len(row.bits)
        bitmap[at:at + len(row.bits)] = row.bits
    return bitmap


def repeated_spans(docs: DataFrame, text: str = "text", size: int = WINDOW) -> DataFrame:
    """For each distinct text with repeated windows: its ``hash``, ``bytes`` and the ``starts`` of those windows."""
    shared = docs.sparkSession.sparkContext.broadcast(bytes(shared_anchors(docs, text, size)))

    def runs(value):
        if (found := anchored(words(value), size)) is None:
            return []
        own, windows = found
        starts = run_starts(own)
        place = own[starts] & np.uint64((1 << BITMAP_BITS) - 1)
        bits = np.frombuffer(shared.value, dtype=np.uint8)
        known = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
        ends, windows = np.append(starts[1:], len(own)), windows.view(np.int64)
        return [{"start": int(starts[i]), "windows": windows[starts[i]:ends[i]].tolist()} for i in np.flatnonzero(known)]

    found = (docs.select(F.xxhash64(text).alias("hash"), F.octet_length(text).alias("bytes"),
                         F.explode(value_function(runs, RUNS)(text)).alias("run"))
             .select("hash", "bytes", "run.start", "run.windows", F.xxhash64("run.windows").alias("content")))
    distinct = settle(found.groupBy("content").agg(F.count("*").alias("n"), F.first("windows").alias("windows")))
    windows = distinct.select("n", F.explode("windows").alias("window"))
    repeated = windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    single = distinct.where("n = 1").select("content", F.posexplode("windows").alias("place", "window"))
    places = (single.join(repeated, "window", "left_semi").groupBy("content").agg(F.collect_list("place").alias("places"))
              .union(distinct.where("n > 1").select("content", F.sequence(F.lit(0), F.size("windows") - 1))))
    return (found.select("hash", "bytes", "start", "content").distinct().join(places, "content")
            .groupBy("hash", "bytes").agg(F.flatten(F.collect_list(
                F.transform("places", lambda p: p + F.col("start")))).alias("starts")))


def remove_repeats(docs: DataFrame, text: str = "text", size: int = WINDOW, into: str = "cleaned") -> DataFrame:
    """Add a struct with ``n_words``, ``n_removed`` and ``kept``, the words left joined by one space.

    Every row stays.  Null and empty texts have no words and keep an empty
    text; a text of fewer than ``size`` words stays whole.  Equal texts repeat
    each other, so repeated rows of ``size`` words or more lose all words.  A column
    named ``into`` is replaced.
    """

    def clean(value, starts):
        tokens = words(value)
        gone = np.zeros(len(tokens) + 1, dtype=np.int64)
        if starts:
            np.add.at(gone, starts, 1)
            np.add.at(gone, np.array(starts) + size, -1)
        left = [t for t, covered in zip(tokens, np.cumsum(gone).tolist()) if not covered]
        return {"n_words": len(tokens), "n_removed": len(tokens) - len(left), "kept": b" ".join(left).decode()}

    spans = repeated_spans(docs, text, size).select(F.struct("hash", "bytes", "starts").alias("spans"))
    name = unused_name(docs, "spans")
    spans = spans.withColumnRenamed("spans", name)
    same = (F.xxhash64(docs[text]) == F.col(name)["hash"]) & (F.octet_length(docs[text]) == F.col(name)["bytes"])
    return (docs.join(spans, same, "left")
            .withColumn(into, value_function(clean, CLEANED, 2)(F.col(text), F.col(name)["starts"])).drop(name))
