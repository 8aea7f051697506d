"""Alignment of the tokens that two tokenizers cut a text into.

Both sequences spell the same bytes.  For the start of each token an as-of join
finds the other side's token that covers it; both directions together give all
overlaps.  Where two overlapping tokens end at the same byte, a group closes:
groups are the smallest runs that both sides can translate into each other.
Every token of a group is linked with every token of its other side.

Neither tokenizer merges from another character into a space, so groups end
there.  Texts are aligned word by word, and a word that returns is aligned once.

How many documents link a pair of ids is counted per block of documents first, so
common pairs cost one row a block, and brought back to the blocks the same way.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from effcast.llm.encode import ByteLevelEncoder, PieceEncoder, distinct_pieces, kept_by_worker, remembered

#: Characters of text that are aligned at once; they make a block.
BLOCK = 500_000
#: An id pair is the first id times this, plus the second; it takes so many bits.
SIDE, PAIR_BITS = 1 << 20, 40
#: What is kept of a word before its pairs.
HEAD = ("n_a", "n_b", "n_groups", "n_pairs", "size of the text")
#: For each byte, whether a word may start with it, and whether one may end with it: no white space ends with that byte.
SPACE_ENDS = {char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()}
STARTS_WORD, ENDS_WORD = bytes(byte == 32 for byte in range(256)), bytes(byte not in SPACE_ENDS for byte in range(256))
ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups string, block long, pairs array<bigint>, "
           "times array<bigint>, block_pairs array<bigint>, block_docs array<bigint>")


def blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts, empty for null, of about ``BLOCK`` characters together, and the place of the first."""
    own, size = [], 0
    for place, text in enumerate(texts):
        own.append(text.as_py() or "")
        size += len(own[-1])
        if size > BLOCK or place + 1 == len(texts):
            yield place + 1 - len(own), own
            own, size = [], 0


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all overlapping tokens, in order, from the bytes at which the tokens of either side start."""
    covers_a, covers_b = np.searchsorted(b, a, side="right") - 1, np.searchsorted(a, b, side="right") - 1
    places = np.sort(np.concatenate([np.arange(len(a)) * len(b) + covers_a, covers_b * len(b) + np.arange(len(b))]))
    return np.divmod(places[np.diff(places, prepend=-1) > 0], len(b))


class Side:
    """A tokenizer, the bytes that its ids cover, and how they are written."""

    def __init__(self, encoder, number: int):
        self.encoder, self.spelled = encoder, encoder.token_bytes()
        self.sizes = np.array([len(token) for token in self.spelled])
        ends = b",|" if number == 0 else b",;"
        self.written = [b"%d%c" % (i, end) for i in range(len(self.spelled)) for end in ends]

    def misspelled(self, ids: list[bytes], words: list[bytes]) -> list[int]:
        """Places of words whose ids stand for other bytes."""
        spell = lambda own: b"".join(map(self.spelled.__getitem__, np.frombuffer(own, dtype=np.uint32).tolist()))
        if spell(b"".join(ids)) == b"".join(words):  # no token stands for more bytes than it was made from
            return []
        return [place for place, (own, word) in enumerate(zip(ids, words)) if spell(own) != word]


def tokens(ids: list[bytes], side: Side) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and the bytes at which they start and end, counted through all texts."""
    joined = np.frombuffer(b"".join(ids), dtype=np.uint32).astype(np.int64)
    sizes = side.sizes[joined]
    ends = np.cumsum(sizes)
    return joined, ends - sizes, ends


def counted(ids: list[bytes]) -> np.ndarray:
    return np.array(list(map(len, ids)), dtype=np.int64) // 4


def edges(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes, one after another, start and end."""
    return np.append(0, np.cumsum(sizes))


class Aligner:
    """Aligns texts word by word, and remembers the words."""

    def __init__(self, one: Side, two: Side):
        self.one, self.two = one, two
        self.written = one.written + two.written
        self.written_sizes = np.array(list(map(len, self.written)))
        self.known: dict[bytes, bytes] = {}
        # Some vocabularies have tokens of several words; texts are aligned whole then.
        self.splits = not any(re.search(rb"[^ ] ", token) for token in two.spelled)

    def words(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Words of all texts with the spaces before them, and how many each text has."""
        encoded = [b" " + text.encode() if text else b"" for text in texts]
        data, ends = b"".join(encoded), np.cumsum([0, *map(len, encoded)])
        cuts = np.zeros(len(data) + 1, dtype=bool)
        if self.splits:
            cuts[1:-1] = np.frombuffer(data.translate(STARTS_WORD), dtype=bool)[1:]
            cuts[1:-1] &= np.frombuffer(data.translate(ENDS_WORD), dtype=bool)[:-1]
            cuts[ends - 1] = False  # a single space at the end stays with its word
        cuts[ends] = True
        bounds = np.flatnonzero(cuts)
        return distinct_pieces(data, bounds), np.diff(np.searchsorted(bounds, ends))

    def align_words(self, words: list[str]) -> list[bytes]:
        """What each word is aligned to, as 64-bit integers and a text that is filled up to their size.

        The integers are ``HEAD`` and the linked pairs, the text lists the groups.
        Words that either side spells otherwise have none.
        """
        one, two = self.one, self.two
        ids_a, ids_b = one.encoder.encode_new(words), two.encoder.encode([word[1:] for word in words])
        encoded = list(map(str.encode, words))
        for place in one.misspelled(ids_a, encoded) + two.misspelled(ids_b, encoded):
            ids_a[place] = ids_b[place] = b""
        (a, starts_a, ends_a), (b, starts_b, ends_b) = tokens(ids_a, one), tokens(ids_b, two)
        at_a, at_b = overlaps(starts_a, starts_b) if len(a) else (a, b)
        closes = ends_a[at_a] == ends_b[at_b]
        group = np.cumsum(closes) - closes
        group_a, group_b = np.zeros_like(a), np.zeros_like(b)
        group_a[at_a], group_b[at_b] = group, group
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        first_a, first_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b

        links = size_a * size_b
        of = np.repeat(np.arange(len(links)), links)
        place = np.arange(len(of)) - np.repeat(np.cumsum(links) - links, links)
        pairs = a[first_a[of] + place // size_b[of]] * SIDE + b[first_b[of] + place % size_b[of]]

        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        text_of = np.empty(len(a) + len(b), dtype=np.int64)
        text_of[np.arange(len(a)) + first_b[group_a]] = 2 * a + last_a
        text_of[np.arange(len(b)) + first_a[group_b] + size_a[group_b]] = 2 * b + last_b + len(one.written)
        text = b"".join(map(self.written.__getitem__, text_of.tolist()))
        n_a, n_b = counted(ids_a), counted(ids_b)
        text_cuts = edges(self.written_sizes[text_of])[edges(n_a + n_b)]
        text_sizes = np.maximum(np.diff(text_cuts) - 1, 0)
        word_of = np.repeat(np.arange(len(words)), n_a)[first_a]
        n_pairs = np.bincount(word_of, links, len(words)).astype(np.int64)
        heads = np.stack([n_a, n_b, np.bincount(word_of, minlength=len(words)), n_pairs, text_sizes], axis=1).tobytes()
        pair_cuts, listed, head = (8 * edges(n_pairs)).tolist(), pairs.tobytes(), 8 * len(HEAD)
        return [heads[head * n:head * n + head] + listed[pair_cuts[n]:pair_cuts[n + 1]]
                + text[start:start + size] + bytes(-size % 8)
                for n, (start, size) in enumerate(zip(text_cuts.tolist(), text_sizes.tolist()))]

    def align(self, texts: list[str]) -> dict[str, list]:
        """Groups and links of each text, as columns of ``ALIGNED``."""
        words, n_words = self.words(texts)
        found = remembered(self.known, words, self.align_words)
        data = b"".join(found)
        numbers = np.frombuffer(data, dtype=np.int64)
        first = np.cumsum([0, *map(len, found)])[:-1] // 8
        n_a, n_b, n_groups, n_pairs, text_sizes = (numbers[first + place] for place in range(len(HEAD)))
        n, at = len(texts), words.indices.to_numpy()
        doc = np.repeat(np.arange(n), n_words)
        spelled = np.bincount(doc, n_groups[at] == 0, n)[doc] == 0  # all words of the text have groups
        at, doc = at[spelled], doc[spelled]
        total = lambda values: np.bincount(doc, values[at], n).astype(np.int64)

        own = n_pairs[at]
        place = np.arange(own.sum()) + np.repeat(first[at] + len(HEAD) - np.cumsum(own) + own, own)
        linked = np.sort((np.repeat(doc, own) << PAIR_BITS) + numbers[place])
        new = np.flatnonzero(np.diff(linked, prepend=-1))
        times, pairs = np.diff(new, append=len(linked)), linked[new] & ((1 << PAIR_BITS) - 1)
        per_doc = np.searchsorted(linked[new] >> PAIR_BITS, np.arange(n + 1)).tolist()
        in_block = np.unique(pairs, return_counts=True, sorted=False)
        text_starts = 8 * (first + len(HEAD) + n_pairs)
        text_bounds = np.append(np.stack([text_starts, text_starts + text_sizes], axis=1), len(data))
        listed = pa.Array.from_buffers(pa.large_binary(), 2 * len(found), [  # every other one is a text
            None, pa.py_buffer(text_bounds), pa.py_buffer(data)]).take(pa.array(2 * at.astype(np.int64)))
        groups = pa.LargeListArray.from_arrays(np.searchsorted(doc, np.arange(n + 1)), listed)
        return {"n_a": total(n_a), "n_b": total(n_b), "n_groups": total(n_groups), "n_links": total(n_pairs),
                "groups": pc.binary_join(groups, pa.scalar(b";", pa.large_binary())).cast(pa.string()),
                "block": [uuid.uuid4().int >> 65] * n,
                "pairs": [pairs[x:y] for x, y in zip(per_doc, per_doc[1:])],
                "times": [times[x:y] for x, y in zip(per_doc, per_doc[1:])],
                "block_pairs": [in_block[0]] + [None] * (n - 1), "block_docs": [in_block[1]] + [None] * (n - 1)}


def align(docs: DataFrame, keep: list[str], byte_level: bytes, sentence_piece: bytes, text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, and how two tokenizers' ids of its text match (the columns ``ALIGNED``).

    A is a byte-level BPE tokenizer, B a sentence-piece one, both given as the
    contents of their files; A gets a space before the text, as B adds one itself.
    ``groups`` reads ``a1,a2|b1;a3|b2,b3``; ``pairs`` are the distinct linked ids
    (see ``SIDE``) with the ``times`` each is linked.  Texts that are null, empty, or
    spelled otherwise by either side have no tokens.  Documents aligned together
    share a ``block``, whose first row lists its pairs and how many documents link
    each.  Blocks are numbered at random, so write the table before reading it twice.
    """
    slim = docs.select(*keep, F.col(text).alias("_text"))
    own = T._parse_datatype_string(ALIGNED)
    kinds = to_arrow_type(own)
    kept = kept_by_worker(docs.sparkSession, lambda: Aligner(Side(ByteLevelEncoder(byte_level, plain=True), 0),
                                                             Side(PieceEncoder(sentence_piece), 1)))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept()
        for batch in batches:
            for start, texts in blocks(batch["_text"]):
                own_columns = [batch[name].slice(start, len(texts)) for name in keep]
                columns = aligner.align(texts)
                yield pa.record_batch([*own_columns, *(pa.array(columns[kind.name], kind.type) for kind in kinds)],
                                      names=[*keep, *(kind.name for kind in kinds)])

    return slim.mapInArrow(aligned, T.StructType([*slim.select(*keep).schema.fields, *own.fields]))


def link_counts(aligned: DataFrame, keep: list[str]) -> DataFrame:
    """Judge each document's links by how many documents link the same ids.

    ``aligned`` is a written table of what ``align`` adds.  The
    columns ``keep`` stay; ``n_best`` counts links whose ids no other partner of
    the first id beats, ``count_sum`` adds up the documents over all links.
    """
    listed = F.explode(F.arrays_zip("block_pairs", "block_docs"))
    in_blocks = aligned.select("block", listed.alias("p")).select(F.col("block").alias("of"), F.col("p.block_pairs").alias("pair"),
                                                                  F.col("p.block_docs").alias("n"))
    totals = in_blocks.groupBy("pair").agg(F.sum("n").alias("n_docs"))
    first = F.floor(F.col("pair") / SIDE)
    highest = totals.groupBy(first.alias("a")).agg(F.max("n_docs").alias("highest"))  # as many rows as A has tokens, at most
    judged = (in_blocks.select("of", "pair", first.alias("a")).join(totals, "pair").join(F.broadcast(highest), "a")
              .select("of", "pair", "n_docs", (F.col("n_docs") == F.col("highest")).cast("long").alias("best")))
    slim = aligned.select(*keep, "block", "pairs", "times")
    schema = slim.select(*keep).schema.add("n_best", "long").add("count_sum", "long")

    def judge(docs: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        column = lambda name: known[name].to_numpy()
        lists = docs["pairs"].combine_chunks()
        at = np.searchsorted(column("pair"), lists.flatten().to_numpy())
        times = docs["times"].combine_chunks().flatten().to_numpy()
        ends = np.cumsum(lists.value_lengths().to_numpy())

        def total(values):
            running = np.concatenate(([0], np.cumsum(values[at] * times)))
            return np.diff(running[ends], prepend=0)

        return docs.select(keep).append_column("n_best", [total(column("best"))]).append_column(
            "count_sum", [total(column("n_docs"))])

    return slim.groupBy("block").cogroup(judged.groupBy("of")).applyInArrow(judge, schema)
