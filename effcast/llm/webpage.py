"""Main text of web pages: the best-scoring run of words and tags.

A page becomes a sequence of words and tags.  Words score positive and tags
negative, and one linear scan finds the contiguous run with the highest sum:
long text with few tags.  The weights come from labelled pages, those whose own
markup names the article: what mostly stands inside it scores high, what mostly
stands outside scores low.  Within the run, menus, notices, adverts, forms,
comments and the like are left out, unless one of them wraps the page's text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effcast.llm.text import value_function

#: A comment, a declaration or a tag; text lies between them.
MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)|<[!?][^>]*+>?|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^<>]*+)/?(?:>|\Z)", re.S)
#: Elements whose content is no text of the page.
SILENT = frozenset("script style template noscript svg math iframe object canvas head title".split())
#: Those of them that have no content if their tag ends in a slash.
DRAWN = frozenset(("svg", "math"))
#: Elements that start and end a block.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section summary table tbody tfoot thead tr ul""".split())
#: Those of them that hold an article, not just a block of it.
CONTAINERS = frozenset("article center details div fieldset form main section td".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words of class, id and role, that mark what isn't the article.
ASIDE = frozenset("nav header footer aside form menu button select textarea dialog".split())
ASIDE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie
cookies consent disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted
related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Those that never wrap the article, however much text they have.
APART = frozenset("""hidden nav navbar navigation menu breadcrumb breadcrumbs pagination select textarea button comment comments disqus replies
related cookie cookies consent""".split())
#: Words that may follow such a name in a longer one ("ad-slot", "footer-links"); others make it something else ("share-price").
PLACES = frozenset("""area banner bar block body box button buttons col column container content feed form frame group icon icons inner item
items left link links list main outer panel post posts region right row section slot space strip text thread title top bottom unit widget
wrap wrapper""".split())
#: First words of names that tell what else the page has ("has-sidebar"), not what the element is.
LAYOUT = frozenset("has with without no".split())
#: Words of a block that can't be a mere link or label.
SENTENCE = 8
ATTRIBUTE = re.compile(r"(?:^|[\s\"'])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|[\s\"'])hidden(?=$|[\s=/])|display\s*:\s*none", re.I)
#: Elements that name the article of a labelled page.
ARTICLE = frozenset(("article", "main"))
#: Scores of words and tags that labelled pages don't have, and the largest score.
WORD_SCORE, TAG_SCORE, MOST = 2.0, -0.5, 4.0


def holder(tag: str, attributes: str) -> str | None:
    """What makes an element no part of the article, if anything does."""
    if tag in ASIDE:
        return tag
    if not attributes or tag in ("html", "body"):
        return None
    if HIDDEN.search(attributes):
        return "hidden"
    for match in ATTRIBUTE.finditer(attributes):
        for name in next(filter(None, match.groups()), "").lower().split():
            first, *rest = re.split("[_-]+", name)
            if first in ASIDE_NAMES and all(part in PLACES or part in ASIDE_NAMES or any(map(str.isdigit, part)) for part in rest):
                return first
            if rest and first not in LAYOUT and rest[-1] in ASIDE_NAMES:
                return rest[-1]
    return None


def parse(html: str, holders: list[tuple[int, str | None]], elements: list[list[int]]):
    """Yield ``(tag, text, held, inside)`` from left to right.

    For a tag, ``text`` is None; for text, ``tag`` is the nearest open block.
    ``held`` is the place in ``holders`` of the nearest open element that marks
    what isn't the article; each is added there with the place of the one
    around it and its own name.  The first entry stands for the page.
    ``inside`` says whether an element names this part the article.
    ``elements`` gets the first part of every element that may hold others, the
    part after its last one, and the place of the element around it.
    """
    open_tags: list[tuple[str, int, bool, str, int]] = [("", 0, False, "", 0)]
    elements.append([0, 0, 0])
    at, length, n = 0, len(html), 0

    def close(depth):
        for *_, element in open_tags[depth:]:
            elements[element][1] = n
        del open_tags[depth:]

    while at < length:
        mark = MARKUP.search(html, at)
        upto = mark.start() if mark else length
        _, aside, inside, block, _ = open_tags[-1]
        if upto > at:
            n += 1
            yield block, html[at:upto], aside, inside
        if not mark:
            break
        at = max(mark.end(), upto + 1)
        tag = (mark.group(2) or "").lower()
        if not tag:
            continue
        if tag in SILENT and not mark.group(1):
            if tag != "head" and not (tag in DRAWN and mark.group().endswith("/>")):
                end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = end.end() if end else length
            continue
        if mark.group(1):
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            n += 1
            if depth:
                close(depth)
            yield tag, None, aside, inside
            continue
        if tag == "p" and block == "p":  # a paragraph ends where the next one starts
            depth = max(i for i, entry in enumerate(open_tags) if entry[0] == "p")
            close(depth)
            _, aside, inside, block, _ = open_tags[-1]
        own = aside
        if name := holder(tag, mark.group(3) or ""):
            own = len(holders)
            holders.append((aside, name))
        if tag not in EMPTY:
            elements.append([n, n, open_tags[-1][4]])
            open_tags.append((tag, own, inside or tag in ARTICLE, tag if tag in BLOCKS else block, len(elements) - 1))
        n += 1
        yield tag, None, own, inside
    close(0)


def page_parts(html: str, elements: list[list[int]] | None = None) -> list[tuple[str, str | None, str | None, bool]]:
    """The parts of a page, each with the name of what holds it apart from the article, if anything does.

    An element that holds the article itself wraps it, whatever its name is, and
    holds nothing apart.  That is one around the ``main`` element or, if no text
    outside marked elements reads like an article, the one with most words.
    """
    holders: list[tuple[int, str | None]] = [(0, None)]
    parts = list(parse(html, holders, [] if elements is None else elements))
    if len(holders) == 1:
        return [(tag, text, None, inside) for tag, text, _, inside in parts]
    apart = [False]
    for around, name in holders[1:]:
        apart.append(apart[around] or name in APART)
    words, wraps, reads = [0] * len(holders), [False] * len(holders), [False] * len(holders)
    for tag, text, held, _ in parts:
        if text is None:
            wraps[held] |= tag == "main"
        elif not apart[held] and (n := len(text.split())):
            words[held] += n
            reads[held] |= n >= SENTENCE or tag == "p"
    for place in range(len(holders) - 1, 0, -1):
        around, name = holders[place]
        wraps[around] |= wraps[place]
        wraps[place] &= name != "hidden"
    inner = [[] for _ in holders]
    for place, (around, _) in enumerate(holders[1:], 1):
        inner[around].append(place)
    total = words.copy()
    for place in range(len(holders) - 1, 0, -1):
        total[holders[place][0]] += total[place]
    here, free = 0, reads[0] or any(reads[place] and wraps[place] for place in range(1, len(holders)))
    while not free and (largest := max((p for p in inner[here] if not apart[p]), key=total.__getitem__, default=0)):
        if not total[largest]:
            break
        wraps[largest], here, free = True, largest, reads[largest]
    names: list[str | None] = ["outside" if here else None]  # what the chosen element doesn't have is no article either
    for place, (around, name) in enumerate(holders[1:], 1):
        names.append(None if place == here else names[around] or (None if wraps[place] else name))
    return [(tag, text, names[held], inside) for tag, text, held, inside in parts]


def feature(tag: str, text: str | None, aside: str | None) -> str:
    """What a word or tag is scored by: its element, and what holds it apart from the article."""
    return f"{'word' if text is not None else 'tag'} {aside or ''} {tag if tag in BLOCKS or tag in EMPTY else 'other'}"


def tally(html: str | None) -> list[dict]:
    """Counts of each feature inside and outside the article of a labelled page; nothing for other pages."""
    counts: dict[str, list[int]] = {}
    labelled = False
    for tag, text, aside, inside in page_parts(html or ""):
        n = 1 if text is None else len(text.split())
        if n:
            counts.setdefault(feature(tag, text, aside), [0, 0])[not inside] += n
            labelled |= inside
    return [{"feature": k, "inside": a, "outside": b} for k, (a, b) in counts.items()] if labelled else []


def learn_weights(pages: DataFrame, html: str = "html") -> dict[str, float]:
    """Scores of all features, from every labelled page; features are combinations of fixed names."""
    counted = value_function(tally, "array<struct<feature: string, inside: bigint, outside: bigint>>")
    sums = (pages.select(F.explode(counted(html)).alias("c")).groupBy("c.feature")
            .agg(F.sum("c.inside").alias("inside"), F.sum("c.outside").alias("outside")).collect())
    weights = {}
    for row in sums:
        odds = (row.inside + 1) / (row.outside + 1)
        score = math.log1p(odds) if row.feature.startswith("word") else -math.log1p(1 / odds)
        weights[row.feature] = max(-MOST, min(MOST, score))
    return weights


def extended(region: tuple[int, int], elements: list[list[int]], parts: list[tuple]) -> tuple[int, int]:
    """The parts of the smallest element around a run, or the run itself if only the page's body holds it."""
    start, end = region
    around = [(first, last) for first, last, _ in elements[1:]
              if first < start and end <= last and parts[first][0] in CONTAINERS]
    return max(around, default=region) if end else region


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The blocks of the article, one per line; empty if the page has none.

    The best run is extended to the whole element that holds it, short of the
    page itself, so tags between parts of an article cost none of them.
    """
    elements: list[list[int]] = []
    parts = page_parts(html or "", elements)
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for i, (tag, text, aside, _) in enumerate(parts):
        if aside is not None:
            continue
        score = weights.get(feature(tag, text, aside), TAG_SCORE if text is None else WORD_SCORE)
        total += score if text is None else score * len(text.split())
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    region = extended(region, elements, parts)
    blocks: list[list[str]] = [[]]
    for tag, text, aside, _ in parts[slice(*region)]:
        if text is None:
            if tag in BLOCKS:
                blocks.append([])
            elif tag in ("br", "td", "th"):
                blocks[-1].append(" ")
        elif aside is None:
            blocks[-1].append(unescape(text))
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of every page; null and empty pages have an empty one.

    All rows stay, repeated ones too.  A column named ``into`` is replaced.
    """
    weights = learn_weights(pages, html)
    return pages.withColumn(into, value_function(lambda page: main_text(page, weights), "string")(html))
