"""Remove benchmark passages from training text.

All tasks get the benchmark's words and keep a hash of every run of ``size``
consecutive words of an item.  A scan hashes the word windows of each document,
looks them up, and compares the words of every find, so equal hashes alone
never count.  A word takes some 30 bytes there, so benchmarks up to
``PASS_BYTES`` take one scan; a larger one is scanned in several passes that
add to each other's finds.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effcast.llm.components import settle
from effcast.llm.quality import unused_name
from effcast.llm.text import value_function

#: Words of an item in one window, and benchmark text bytes that one pass broadcasts.
WINDOW, PASS_BYTES = 10, 24_000_000
#: Lower-cases A-Z and turns the other ASCII characters but digits into spaces.
NORMAL = bytes(b | 0x20 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
FOUND = "n_words long, spans array<struct<start: int, end: int>>, items array<string>"
MIX = np.uint64(0x9E3779B97F4A7C15)


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of digits, ASCII letters and all characters beyond ASCII."""
    return text.encode().translate(NORMAL).split() if text else []


def window_hashes(tokens: list[bytes], sizes: list[int]) -> dict[int, np.ndarray]:
    """For each size, a hash of the window that starts at each word."""
    single = np.fromiter(map(hash, tokens), dtype=np.int64, count=len(tokens)).view(np.uint64)
    rolled, out = np.zeros(len(tokens), dtype=np.uint64), {}
    for n in range(1, min(max(sizes, default=0), len(tokens)) + 1):
        rolled = rolled[:len(tokens) - n + 1] * MIX + single[n - 1:]
        if n in sizes:
            out[n] = rolled
    return out


class Windows:
    """Word windows of items, found by hash; made where it is used, as word hashes differ between processes.

    Windows are places in one long list of words, kept as bytes.  A window that
    an item repeats is kept once.
    """

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        """``items``: names and plain words, joined by spaces."""
        self.names = [name for name, _ in items]
        self.text = b" ".join(words for _, words in items)
        tokens = self.text.split()
        lengths = np.array([words.count(b" ") + 1 for _, words in items], dtype=np.int64)
        ends = np.cumsum(lengths)
        self.offsets = np.concatenate(([0], np.cumsum(np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)) + 1)))
        owner = np.repeat(np.arange(len(items)), lengths)
        sizes = np.minimum(lengths, size)
        self.by_size = {}
        for n, hashes in window_hashes(tokens, sorted(set(sizes.tolist()))).items():
            at = np.arange(len(hashes))
            own = owner[:len(hashes)]
            at = at[(sizes[own] == n) & (at + n <= ends[own])]
            at = at[np.lexsort((owner[at], hashes[at]))]
            again = (hashes[at][1:] == hashes[at][:-1]) & (owner[at][1:] == owner[at][:-1])
            at = at[np.concatenate(([True], ~again))[:len(at)]]
            self.by_size[n] = hashes[at], at.astype(np.int32), owner[at].astype(np.int32)

    def find(self, tokens: list[bytes]) -> list[tuple[int, int, set[str]]]:
        """Start, end and items of every window that occurs in the words."""
        found = []
        for n, hashes in window_hashes(tokens, list(self.by_size)).items():
            known, places, owners = self.by_size[n]
            first = np.searchsorted(known, hashes)
            for i in np.flatnonzero(known[np.minimum(first, len(known) - 1)] == hashes):
                window, last = b" ".join(tokens[i:i + n]), np.searchsorted(known, hashes[i], "right")
                same = {self.names[owners[k]] for k in range(first[i], last)
                        if self.text[self.offsets[places[k]]:self.offsets[places[k] + n] - 1] == window}
                if same:
                    found.append((int(i), int(i) + n, same))
        return found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans joined where they overlap or touch, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def scan(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
         item_text: str = "text", size: int = WINDOW, into: str = "leak") -> DataFrame:
    """Add a struct with ``n_words``, the word ``spans`` of benchmark passages and their ``items``.

    An item of fewer than ``size`` words is one window; items and documents
    without words, null ones among them, never match.  Item ids are compared
    as strings, a null id as the empty one.  A column named ``into`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text"))
    items = items.where("text is not null")
    passes = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PASS_BYTES))
    found = docs.withColumn(into, F.lit(None).cast(f"struct<{FOUND.replace(' long', ': long').replace(' array', ': array')}>"))
    for k in range(passes):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k) if passes > 1 else items
        plain = [(r.item, b" ".join(plain_words(r.text))) for r in some.collect()]
        shared = spark.sparkContext.broadcast([item for item in plain if item[1]])

        def look(value, before, shared=shared, ready=[]):
            if not ready:
                ready.append(Windows(shared.value, size))
            tokens = plain_words(value)
            new = ready[0].find(tokens)
            spans, owners = [(a, b) for a, b, _ in new], set().union(*(o for _, _, o in new))
            if before:
                spans += [(s["start"], s["end"]) for s in before["spans"]]
                owners |= set(before["items"])
            return {"n_words": len(tokens), "spans": [{"start": a, "end": b} for a, b in merged(spans)],
                    "items": sorted(owners)}

        found = found.withColumn(into, value_function(look, FOUND, 2)(F.col(text), F.col(into)))
        if passes > 1:
            found = settle(found)
    return found


def keep_clean(docs: DataFrame, benchmark: DataFrame, text: str = "text", size: int = WINDOW) -> DataFrame:
    """The documents without any benchmark passage, with their own columns only."""
    name = unused_name(docs, "leak")
    found = scan(docs, benchmark, text, size=size, into=name)
    return found.where(F.size(F.col(name)["spans"]) == 0).drop(name)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", size: int = WINDOW) -> DataFrame:
    """All documents, their texts without the words of benchmark passages.

    What is left of a text keeps its characters; each passage, from its first
    to its last word, becomes one space.
    """
    name = unused_name(docs, "leak")

    def cut(value, leak):
        if not leak or not leak["spans"]:
            return value
        data, at, bounds = value.encode(), 0, []
        spaced = data.translate(NORMAL)
        for token in spaced.split():
            at = spaced.index(token, at)
            bounds.append((at, at + len(token)))
            at += len(token)
        kept, last = [], 0
        for span in leak["spans"]:
            kept.append(data[last:bounds[span["start"]][0]])
            last = bounds[span["end"] - 1][1]
        return b" ".join([*kept, data[last:]]).decode()

    found = scan(docs, benchmark, text, size=size, into=name)
    return found.withColumn(text, value_function(cut, "string", 2)(F.col(text), F.col(name))).drop(name)
