"""Quality rules: compression bands over whole texts and fixed chunks.

Repetitive text shrinks far more under zstandard than prose does, and random
or encoded text hardly shrinks.  Short texts compress worse than long ones,
so each length has its own band of accepted ratios (compressed size over
size).  A text is rejected when its own ratio leaves the band of its length,
or when over half of its chunks leave the chunk band, which finds junk that
a long text dilutes.  Prose of one corpus keeps to a much narrower range than
prose at large, so texts labelled good can set the limits.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effcast.llm.text import value_function, words

#: (bytes up to, smallest and largest accepted ratio); the last band has no upper length.
BANDS = ((512, 0.40, 0.84), (1_024, 0.38, 0.76), (4_096, 0.33, 0.70), (65_536, 0.28, 0.68), (None, 0.22, 0.68))
#: Chunk size in bytes and the band for chunks; a last piece under half a chunk is left out.
CHUNK_BYTES, CHUNK_BAND = 4_096, (0.30, 0.70)
LEVEL = 3
#: Lengths up to which texts labelled good set limits of their own, and the least number of such texts or chunks.
LENGTHS, ENOUGH = (512, 1_024, 2_048, 4_096, 8_192, 16_384, 32_768, 65_536, None), 50
#: Share of good ratios left out at either end, and how far the limits lie beyond the rest.
OUTLIERS, BELOW, ABOVE = 0.002, 0.97, 1.10

SYMBOLS = re.compile(r"[^#*$%&|<>]+")
REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ratio double, n_chunks long, n_bad_chunks long")


class Limits(NamedTuple):
    """Bands of accepted ratios: for whole texts by length, and for chunks."""

    texts: tuple[tuple[int | None, float, float], ...] = BANDS
    chunks: tuple[float, float] = CHUNK_BAND


def ratios(data: bytes) -> tuple[float | None, list[float]]:
    """Compressed size over size of the whole text (null if empty) and of its chunks."""
    if not data:
        return None, []
    pack = zstandard.ZstdCompressor(level=LEVEL).compress
    chunks = (data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES))
    return len(pack(data)) / len(data), [len(pack(c)) / len(c) for c in chunks if 2 * len(c) >= CHUNK_BYTES]


def compression(data: bytes, band: tuple[float, float] = CHUNK_BAND) -> tuple[float | None, int, int]:
    """Ratio of the whole text (null if empty), number of chunks, and chunks outside their band."""
    whole, chunks = ratios(data)
    return whole, len(chunks), sum(not band[0] <= c <= band[1] for c in chunks)


def repeated_words(tokens: list[bytes], size: int = 3) -> int:
    """Words covered by windows of ``size`` words that occur twice or more."""
    windows = list(zip(*(tokens[i:] for i in range(size))))
    found = Counter(windows)
    if len(found) == len(windows):
        return 0
    covered, upto = 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered += i + size - max(i, upto)
            upto = i + size
    return covered


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.encode().split()]
    return len(lines) - len(set(lines))


def measure(text: str | None, band: tuple[float, float] = CHUNK_BAND) -> dict:
    """Counts and compression ratios of one text; a null text counts as empty."""
    text = text or ""
    data, tokens = text.encode(), words(text)
    ratio, n_chunks, n_bad = compression(data, band)
    return {
        "n_words": len(tokens),
        "word_chars": len(text) - (len(data) - sum(map(len, tokens))),
        "n_symbols": len(SYMBOLS.sub("", text)),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": repeated_words(tokens),
        "ratio": ratio, "n_chunks": n_chunks, "n_bad_chunks": n_bad,
    }


def fails_base(n_words, n_repeat_words):
    """Whether a text has fewer than 50 words, or over half of them in repeated windows."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def good_ratios(text: str | None) -> list[dict]:
    """Ratios of a text and its chunks with their length class, -1 for chunks; none if it fails the base rules."""
    data = (text or "").encode()
    tokens = data.split()
    if fails_base(len(tokens), repeated_words(tokens)):
        return []
    whole, chunks = ratios(data)
    place = next(i for i, upto in enumerate(LENGTHS) if upto is None or len(data) <= upto)
    return [{"place": place, "ratio": whole}, *({"place": -1, "ratio": c} for c in chunks)]


def learn_limits(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Limits:
    """Limits just beyond the ratios of texts that ``labels`` gives quality 1.

    Where there are too few of them, the general limits hold.  Texts are
    measured before the join, so only their ratios are shuffled.
    """
    measured = docs.select(doc_id, value_function(good_ratios, "array<struct<place: int, ratio: double>>")(text).alias("r"))
    good = labels.where("quality = 1").select(doc_id)
    found = measured.where(F.size("r") > 0).join(good, doc_id, "left_semi").select(F.explode("r").alias("r"))
    ends = F.percentile_approx("r.ratio", [OUTLIERS, 1 - OUTLIERS], 10_000)
    rows = found.groupBy("r.place").agg(F.count("*").alias("n"), ends.alias("ends")).where(F.col("n") >= ENOUGH).collect()
    learnt = {row.place: (BELOW * row.ends[0], ABOVE * row.ends[1]) for row in rows}
    general = lambda length: next(band[1:] for band in BANDS if band[0] is None or length and length <= band[0])
    return Limits(tuple((length, *learnt.get(i, general(length))) for i, length in enumerate(LENGTHS)),
                  learnt.get(-1, CHUNK_BAND))


def in_band(ratio: Column, n_bytes: Column, bands=BANDS) -> Column:
    """Whether a ratio lies in the band of a text of so many bytes."""
    rule = F.lit(None).cast("boolean")
    for upto, low, high in reversed(bands):
        inside = ratio.between(low, high)
        rule = inside if upto is None else F.when(n_bytes <= upto, inside).otherwise(rule)
    return rule


def judge(docs: DataFrame, text: str = "text", into: str = "quality", limits: Limits = Limits()) -> DataFrame:
    """Add a struct with the counts of each text, ``base_failed`` and ``kept``.

    All input rows and columns stay; a column named ``into`` is replaced.
    ``base_failed``: fewer than 50 words, or over half of the words in
    repeated 3-word windows.  ``kept``: not ``base_failed`` and inside the
    compression bands.  Null and empty texts have no words, so they fail.
    """
    report = value_function(lambda value: measure(value, limits.chunks), REPORT)
    judged = docs.withColumn(into, report(F.col(text)))
    found = lambda name: F.col(into)[name]
    failed = fails_base(found("n_words"), found("n_repeat_words"))
    fits = in_band(found("ratio"), F.octet_length(F.col(text)), limits.texts) & (2 * found("n_bad_chunks") <= found("n_chunks"))
    return judged.withColumn(into, F.col(into).withField("base_failed", failed)
                             .withField("kept", F.coalesce(~failed & fits, F.lit(False))))


def keep_good(docs: DataFrame, text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """The documents that pass every rule, with their own columns only."""
    flag = unused_name(docs, "quality")
    return judge(docs, text, flag, limits).where(F.col(flag)["kept"]).drop(flag)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
