"""Token counts that follow edits without encoding whole texts again.

Byte-pair encoding never merges across pre-tokens, and a pre-token starts
wherever white space follows a visible character.  A text is cut at such
places into leaves of a few hundred characters; a segment tree over their token
counts gives the total.  An edit touches some leaves: only they, and
neighbours whose cut an edit has undone, are encoded again, and the sums above
them are updated.  The leaves' lengths and counts come back as a column, from
which a later round of edits rebuilds the tree without encoding anything.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_right
from itertools import accumulate

import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effcast.llm.text import value_function

#: How byte-level BPE vocabularies of this family split text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a leaf ends at the next cut.
LEAF = 512
CUT = re.compile(r"(?<=\S)(?=\s)")
COUNTS = ("n_tokens long, n_tokens_after long, n_leaves long, n_encoded_again long, "
          "tree array<struct<chars: int, tokens: int>>")


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of base64 tokens and their ranks; its size is fixed, so every task may hold it."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def leaves(text: str) -> list[str]:
    """The text in pieces that end where a pre-token does."""
    out, start = [], 0
    while start < len(text):
        cut = CUT.search(text, start + LEAF)
        end = cut.start() if cut else len(text)
        out.append(text[start:end])
        start = end
    return out


class CountTree:
    """Token counts of a text's leaves, with the sum of every subtree."""

    def __init__(self, text: str, count, kept: list[tuple[int, int]] | None = None):
        """``kept``: characters and tokens of the text's leaves, if known; ignored if they don't add up to the text."""
        self.count, self.encoded = count, 0
        if kept and sum(chars for chars, _ in kept) == len(text):
            ends = list(accumulate(chars for chars, _ in kept))
            self.leaves, counts = [text[a:b] for a, b in zip([0, *ends], ends)], [n for _, n in kept]
        else:
            self.leaves = leaves(text)
            counts = [count(leaf) for leaf in self.leaves]
        self.size = 1 << max(len(self.leaves) - 1, 0).bit_length()
        self.sums = [0] * self.size + counts
        self.sums += [0] * (2 * self.size - len(self.sums))
        for node in range(self.size - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    @property
    def total(self) -> int:
        return self.sums[1]

    def kept(self) -> list[tuple[int, int]]:
        """Characters and tokens of every leaf with text."""
        return [(len(leaf), n) for leaf, n in zip(self.leaves, self.sums[self.size:]) if leaf]

    def set_leaf(self, place: int, text: str) -> None:
        """Encode one leaf anew and update the sums above it."""
        node, self.leaves[place] = self.size + place, text
        change = self.count(text) - self.sums[node]
        self.encoded += 1
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace spans of the original text, given in order and without overlap.

        New text goes to the leaf where its span starts.  Where the border
        between two leaves is no longer a cut, the second joins the first.
        """
        old, starts = self.leaves or [""], [0]
        for leaf in old:
            starts.append(starts[-1] + len(leaf))
        new, touched, at = [""] * len(old), set(), 0
        where = lambda offset: min(bisect_right(starts, offset) - 1, len(old) - 1)

        def copy(upto):
            """Copy text that no edit changes to its own leaf."""
            nonlocal at
            while at < upto:
                leaf = where(at)
                end = min(upto, starts[leaf + 1])
                new[leaf] += old[leaf][at - starts[leaf]:end - starts[leaf]]
                at = end

        for start, end, text in edits:
            copy(start)
            first, last = where(start), where(max(start, end - 1))
            new[first] += text
            touched.update(range(first, last + 1))
            at = max(at, end)
        copy(starts[-1])

        last = None
        for place, text in enumerate(new):
            if text and last is not None and not (text[0].isspace() and not new[last][-1].isspace()):
                new[last], new[place] = new[last] + text, ""
                touched |= {last, place}
            elif text:
                last = place
        self.leaves = old
        for place in sorted(touched):
            self.set_leaf(place, new[place])


def in_order(edits) -> list[tuple[int, int, str]]:
    return [(e["start"], e["end"], e["text"] or "") for e in edits or []]


def edited(text: Column | str, edits: Column) -> Column:
    """The text after its edits; null stays null."""

    def replace(value, changes):
        if value is None:
            return None
        parts, at = [], 0
        for start, end, new in in_order(changes):
            parts += [value[at:start], new]
            at = end
        return "".join([*parts, value[at:]])

    return value_function(replace, "string", 2)(text, edits)


def recount(docs: DataFrame, edits: Column, ranks: dict[bytes, int], text: str = "text",
            pattern: str = PATTERN, into: str = "tokens", tree: Column | None = None) -> DataFrame:
    """Add a struct of token counts before and after edits, how many leaves they touched, and the edited text's ``tree``.

    ``edits`` is an array of ``start``, ``end`` and ``text`` per row, in order
    and without overlap, in characters of the text.  ``tree`` is what an earlier
    round returned for the present text; without it the whole text is encoded
    first.  Null and empty texts have no tokens; null edits change nothing.  A
    column named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    known = F.lit(None).cast("array<struct<chars: int, tokens: int>>") if tree is None else tree

    def measure(value, given, ready=[]):
        if not ready:
            ready.append(tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=shared.value, special_tokens={}))
        kept = [(leaf["chars"], leaf["tokens"]) for leaf in given["tree"] or []]
        counted = CountTree(value or "", lambda piece: len(ready[0].encode_ordinary(piece)), kept)
        before, n = counted.total, len(counted.leaves)
        if given["edits"]:
            counted.edit(in_order(given["edits"]))
        return {"n_tokens": before, "n_tokens_after": counted.total, "n_leaves": n, "n_encoded_again": counted.encoded,
                "tree": [{"chars": chars, "tokens": found} for chars, found in counted.kept()]}

    given = F.struct(edits.alias("edits"), known.alias("tree"))
    return docs.withColumn(into, value_function(measure, COUNTS, 2)(F.col(text), given))
