"""Find personal identifiers by form, then by the words that introduce them.

Four kinds have a strict form: e-mail and IP addresses, card and phone
numbers.  These seeds teach lexical patterns: the word in front of a seed
("phone:", "card") is a pattern for its kind.  Patterns and the values they
introduce form a graph.  In each round a pattern's confidence is the sum of
scores over all places where it introduces a value, divided by all uses of its
word in the same texts, and a looser value scores by the patterns that
introduce it.  Equal texts count once.  Values of loose form behind
patterns of high confidence count as identifiers too.

Keys and passwords are a fifth kind.  Their seeds are long strings that look
random, but those alone may be names of files or versions, so only what confident
patterns introduce counts, and keys in the published formats of large services.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effcast.llm.components import settle
from effcast.llm.quality import unused_name
from effcast.llm.text import value_function
from effcast.operators.joins import broadcast_if_small

KINDS = ("email", "ip", "card", "phone", "secret")
SECRET = KINDS.index("secret")
#: Rounds of scoring, least confidence of a pattern, and least number of distinct values behind it.
ROUNDS, CONFIDENCE, SUPPORT = 3, 0.8, 10

LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Looser forms of each kind, for values that a pattern introduces.
LOOSE = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64}(?:@| ?[(\[]at[)\]] ?)[\w.-]{1,64}"),
    "ip": re.compile(r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9]){11,18}(?![0-9])"),
    "phone": re.compile(r"[(0-9][0-9().\x20-]{5,18}[0-9](?![0-9])"),
    "secret": re.compile(r"(?<![\w+/.-])(?=[A-Za-z_+/-]*[0-9])(?=[0-9_+/-]*[A-Za-z])[\w+/-]{8,128}(?![\w+/-])", re.A),
}
#: Published formats of access keys and tokens: AWS, GitHub, Slack, Google, Stripe.
KEY = re.compile(r"(?<![A-Za-z0-9])(?:A[KS]IA[A-Z2-7][A-Z0-9]{15}|gh[oprsu]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{20,80}"
                 r"|AIza[\w-]{35}|[rs]k_live_[A-Za-z0-9]{24,64})(?![A-Za-z0-9])", re.A)
#: Least length of a random-looking string, and how often it changes between letters and digits.
RANDOM_LENGTH, CHANGES = 16, 5
CHANGE = re.compile("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")
AT = re.compile(r"@|[(\[]at[)\]]")
#: The word in front of a value, with what may stand between them.
CUE = re.compile(r"([^\W\d_]{2,30})[\s:=#.\"'(]{1,4}$")
CUE_REACH = 36
WORD = re.compile(r"[^\W\d_]{2,30}")

SPAN = "struct<kind: int, start: int, end: int>"
FOUND = (f"base array<{SPAN}>, keys array<{SPAN}>, "
         "cues array<struct<kind: int, start: int, end: int, cue: string, value: string, uses: int, known: boolean>>")


def digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def ip_part(value: str) -> bool:
    """Whether digits make a number of at most 255, however many there are."""
    value = value.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right, in time proportional to the text however long its words are."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        before = text[last:at]
        start = last + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            spans.append((start, last))
        at = text.find("@", last)
    return spans


def strict(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of all identifiers of strict form, by kind and place."""
    spans = [(0, *span) for span in emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(map(ip_part, m.group().split(".")))]
    spans += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(n := digits(m.group())) <= 19 and luhn(n)]
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m.group())) <= 15]
    return spans


def looks_random(value: str) -> bool:
    return len(value) >= RANDOM_LENGTH and len(CHANGE.findall(value)) >= CHANGES


def find(text: str | None) -> dict:
    """Strict identifiers of a text, keys of known format, and all values that follow a word, with that word.

    The first value of a kind behind a word carries how often the text uses
    that word, later ones carry 0, so that a sum counts every use once.
    """
    text = text or ""
    base = strict(text)
    values = [(kind, a, b, True) for kind, a, b in base]
    starts, ends = [], []
    for a, b in sorted((a, b) for _, a, b in base):
        starts.append(a)
        ends.append(max(b, ends[-1] if ends else 0))
    for kind, name in enumerate(KINDS):
        if name == "email" and not AT.search(text):
            continue
        for m in LOOSE[name].finditer(text):
            before = bisect_left(starts, m.end())
            free = not before or ends[before - 1] <= m.start()
            if free and (name != "phone" or 7 <= len(digits(m.group())) <= 15):
                values.append((kind, *m.span(), kind == SECRET and looks_random(m.group())))
    uses, cues, counted = None, [], set()
    for kind, start, end, known in values:
        if cue := CUE.search(text[max(0, start - CUE_REACH):start]):
            uses = uses or Counter(map(str.lower, WORD.findall(text)))
            word = cue.group(1).lower()
            cues.append({"kind": kind, "start": start, "end": end, "cue": word, "value": text[start:end],
                         "uses": 0 if (kind, word) in counted else max(1, uses[word]), "known": known})
            counted.add((kind, word))
    spans = lambda found: [dict(zip(("kind", "start", "end"), span)) for span in found]
    return {"base": spans(base), "keys": spans((SECRET, *m.span()) for m in KEY.finditer(text)), "cues": cues}


def masks(text: str | None) -> list[dict]:
    """Edits that put ``<kind>`` in place of identifiers of strict form; overlapping ones share one mask."""
    edits: list[dict] = []
    for start, end, kind in sorted((a, b, kind) for kind, a, b in strict(text or "")):
        if edits and start < edits[-1]["end"]:
            edits[-1]["end"] = max(end, edits[-1]["end"])
        else:
            edits.append({"start": start, "end": end, "text": f"<{KINDS[kind]}>"})
    return edits


def patterns(cues: DataFrame, rounds: int = ROUNDS, confidence: float = CONFIDENCE,
             support: int = SUPPORT) -> DataFrame:
    """Pairs of ``kind`` and ``cue`` that introduce identifiers, learnt from all cues found.

    ``text_hash`` tells which cues stand in equal texts.
    """
    once = cues.select("text_hash", "kind", "start", "cue", "value", "uses", "known").distinct()
    edges = settle(once.groupBy("kind", "cue", "value").agg(
        F.count("*").alias("places"), F.sum("uses").alias("uses"), F.max("known").alias("known")))
    scored = edges.withColumn("score", F.col("known").cast("double"))
    for _ in range(rounds):
        strong = scored.groupBy("kind", "cue").agg(
            (F.sum(F.col("score") * F.col("places")) / F.sum("uses")).alias("confidence"), F.sum((F.col("score") >= 0.5).cast("int")).alias("support"))
        strong = settle(strong.where((F.col("confidence") >= confidence) & (F.col("support") >= support)))
        miss = F.log(1 - F.least(F.col("confidence"), F.lit(0.999)))
        led = edges.join(broadcast_if_small(strong), ["kind", "cue"]).groupBy("kind", "value").agg((1 - F.exp(F.sum(miss))).alias("led"))
        scored = edges.join(led, ["kind", "value"], "left").withColumn(
            "score", F.when(F.col("known"), 1.0).otherwise(F.coalesce("led", F.lit(0.0))))
    return strong.select("kind", "cue")


def identifiers(docs: DataFrame, keep: list[str], text: str = "text", **limits) -> DataFrame:
    """The columns ``keep`` of every row with ``base`` and ``spans``: identifiers of strict form, and all.

    Spans have ``kind`` (a place in ``KINDS``), ``start`` and ``end`` in
    characters, end exclusive, and are sorted.  Spans that patterns add never
    overlap those of strict form.  Null and empty texts have none; repeated rows stay.
    """
    row, found, same = (unused_name(docs, name) for name in ("row", "found", "text_hash"))
    marked = settle(docs.select(*keep, value_function(find, FOUND)(text).alias(found), F.xxhash64(text).alias(same))
                    .withColumn(row, F.monotonically_increasing_id()))
    cues = marked.select(F.col(row).alias("row"), F.col(same).alias("text_hash"),
                         F.explode(F.col(found)["cues"]).alias("c")).select("row", "text_hash", "c.*")
    learnt = patterns(cues, **limits)
    more = (cues.where((F.col("kind") == SECRET) | ~F.col("known")).join(learnt, ["kind", "cue"], "left_semi").groupBy("row")
            .agg(F.collect_set(F.struct("kind", "start", "end")).alias("more")))
    joined = marked.join(more, marked[row] == more["row"], "left")
    base, keys = F.col(found)["base"], F.col(found)["keys"]
    spans = F.array_sort(F.array_union(F.concat(base, keys), F.coalesce(more["more"], F.array().cast(f"array<{SPAN}>"))))
    return joined.select(*(marked[c] for c in keep), base.alias("base"), spans.alias("spans"))
