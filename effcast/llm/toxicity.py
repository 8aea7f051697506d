"""Toxicity scores from weak supervision.

Many noisy voters each look for the words and word stems of one lexicon, or for
one pattern of shouting.  Lexicons overlap and mix languages, so each voter
sees a part of every kind of toxic text.  A generative model sees only how often voters fire, alone and
together, over all documents: the covariance of two voters that err on their
own is the product of their accuracies, so one rank-one fit gives every
accuracy, and what the fit leaves over shows which voters are correlated and
must share their weight.  Its posteriors label a sample of texts, on which a
linear classifier over word stems is trained; that classifier scores all texts.

Labels serve for two things only: to fill the lexicons, and to set the share of
toxic texts.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effcast.llm.components import settle
from effcast.llm.text import value_function

#: Most labelled texts that fill the lexicons and train the classifier, and most stems in all lexicons.
LABELLED, STEMS = 8_000, 2_048
LEXICONS = 16
#: Standard errors by which over half of the labelled texts with a stem must be toxic.
SURENESS = 2.0
#: Lengths of word beginnings that count as stems, besides whole words.
LENGTHS = (4, 5, 6, 7, 8)
WORD = re.compile(r"[^\W\d_]+")
SHOUTING = (re.compile(r"[!?]{3}"), re.compile(r"(?:\b[^\W\d_a-z]{3,}\b\W+){4}"))


def stems(text: str | None) -> set[str]:
    """Words of a text in lower case, and their beginnings (with a trailing ``*``)."""
    found = set(WORD.findall((text or "").lower()))
    return found | {word[:n] + "*" for word in found for n in LENGTHS if len(word) >= n}


def known_stems(text: str | None, known: Collection[str], heads: set[str]) -> set[str]:
    """The stems of a text that are ``known``; ``heads`` are their first letters, which rule out most words."""
    words = {word for word in set(WORD.findall((text or "").lower())) if word[:LENGTHS[0]] in heads}
    return {stem for word in words for stem in (word, *(word[:n] + "*" for n in LENGTHS if len(word) >= n)) if stem in known}


def heads_of(known: Collection[str]) -> set[str]:
    return {stem[:LENGTHS[0]] for stem in known}


@dataclass
class LabelModel:
    """Weight of each voter that fires in the log odds of toxicity, and of silence from all of them."""

    fires: np.ndarray
    silence: float
    prior: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that each row of votes (0 or 1) comes from a toxic text."""
        odds = self.prior + votes @ self.fires + self.silence * (votes.sum(axis=1) == 0)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_label_model(together: np.ndarray, n: int, share: float) -> LabelModel:
    """Accuracies and correlations from the number of texts in which two voters fire together.

    ``together`` holds single counts on its diagonal; ``share`` is the share of
    toxic texts.
    """
    rate = np.diag(together) / max(n, 1)
    cov = together / max(n, 1) - np.outer(rate, rate)
    off = ~np.eye(len(together), dtype=bool)
    strength = np.sqrt(np.clip(rate * (1 - rate), 1e-9, None)) * 0.5
    for _ in range(200):
        fitted = (cov * off) @ strength / np.maximum((strength ** 2).sum() - strength ** 2, 1e-12)
        strength = np.clip(0.5 * strength + 0.5 * fitted, 0, None)
    gap = strength / np.sqrt(max(share * (1 - share), 1e-6))
    toxic = np.clip(rate + (1 - share) * gap, 1e-4, 1 - 1e-4)
    clean = np.clip(rate - share * gap, 1e-4, 1 - 1e-4)
    spread = np.sqrt(np.clip(np.outer(toxic * (1 - toxic), toxic * (1 - toxic)), 1e-12, None)) * share
    extra = np.clip((cov - np.outer(strength, strength)) / spread, 0, 1) * off
    weight = 1 / (1 + extra.sum(axis=1))
    return LabelModel(weight * np.log(toxic / clean), float((weight * np.log((1 - toxic) / (1 - clean))).sum()),
                      float(np.log(share / (1 - share))))


def train_linear(features: np.ndarray, goal: np.ndarray, steps: int = 300, rate: float = 1.0, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the intercept last."""
    x = np.hstack([features, np.ones((len(features), 1), dtype=features.dtype)])
    weights, speed = np.zeros(x.shape[1], dtype=np.float32), np.full(x.shape[1], 1e-8, dtype=np.float32)
    for _ in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - goal) / max(len(x), 1) + decay * weights
        speed += slope ** 2
        weights -= rate * slope / np.sqrt(speed)
    return weights


def lexicons(chosen: list[str]) -> dict[str, set[int]]:
    """The lexicons of each stem: four of them, or fewer, by its rank."""
    return {stem: {(rank * step + step // 2) % LEXICONS for step in (1, 3, 5, 7)} for rank, stem in enumerate(chosen)}


def fires(text: str | None, members: dict[str, set[int]], heads: set[str]) -> list[int]:
    """Places of the voters that fire on a text: lexicons first, then patterns."""
    votes = set().union(*(members[stem] for stem in known_stems(text, members, heads)))
    return sorted(votes) + [LEXICONS + i for i, pattern in enumerate(SHOUTING) if pattern.search(text or "")]


def choose_stems(sample: DataFrame, text: str, toxic: str, most: int) -> tuple[list[str], float]:
    """At most so many stems that surely lean towards toxic texts of a labelled sample, commonest first, and the toxic share."""
    n, bad = sample.agg(F.count("*"), F.sum(toxic)).first()
    bad = bad or 0
    each = sample.select(F.col(toxic).alias("toxic"), F.explode(value_function(lambda t: list(stems(t)), "array<string>")(text)).alias("stem"))
    counts = each.groupBy("stem").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    part, z = F.col("bad") / F.col("n"), SURENESS
    least = (part + z * z / (2 * F.col("n")) - z * F.sqrt((part * (1 - part) + z * z / (4 * F.col("n"))) / F.col("n"))) / (
        1 + z * z / F.col("n"))
    rows = counts.where(least > 0.5).orderBy(F.desc("bad"), "n", "stem").limit(most)
    return [r.stem for r in rows.collect()], min(max(bad / max(n, 1), 0.01), 0.5)


def sampled(df: DataFrame, key: str, most: int) -> DataFrame:
    """At most so many rows, chosen by a hash of the key."""
    return df.orderBy(F.xxhash64(F.lit(11), key), key).limit(most)


def score(docs: DataFrame, labels: DataFrame, may_learn: Column, doc_id: str = "doc_id", text: str = "text",
          toxic: str = "toxic", into: str = "toxicity", labelled: int = LABELLED, most_stems: int = STEMS) -> DataFrame:
    """Add ``into``, the probability that a text is toxic.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1); rows for which
    ``may_learn`` (over ``doc_id``) is false or null teach nothing.  At most
    ``labelled`` labelled texts fill the lexicons and train the classifier, whose
    vocabulary is the ``most_stems`` stems found in most toxic ones; votes are counted over all documents.
    Null and empty texts get the score of a text without any known stem.  A
    column named ``into`` is replaced.  Without toxic labels every score is low.
    """
    known = labels.where(may_learn & F.col(toxic).isNotNull()).groupBy(doc_id).agg(F.max(toxic).alias("toxic"))
    lessons = settle(docs.select(doc_id, F.col(text).alias("text")).join(F.broadcast(sampled(known, doc_id, labelled)), doc_id))
    chosen, share = choose_stems(lessons, "text", "toxic", most_stems)
    members, heads, voters = lexicons(chosen), heads_of(chosen), LEXICONS + len(SHOUTING)

    vote = value_function(lambda t: fires(t, members, heads), "array<int>")
    votes = settle(docs.select(vote(text).alias("votes")).groupBy("votes").count())
    pairs = votes.select("count", F.explode("votes").alias("a"), "votes").select("count", "a", F.explode("votes").alias("b"))
    together = np.zeros((voters, voters))
    for row in pairs.groupBy("a", "b").agg(F.sum("count").alias("n")).collect():
        together[row.a, row.b] = row.n
    model = fit_label_model(together, votes.agg(F.sum("count")).first()[0] or 0, share)

    place = {stem: i for i, stem in enumerate(chosen)}
    seen_stems = value_function(lambda t: sorted(place[s] for s in known_stems(t, place, heads)), "array<int>")
    rows = lessons.select(seen_stems("text").alias("stems"), vote("text").alias("votes")).collect()
    features, seen = np.zeros((len(rows), len(chosen)), dtype=np.float32), np.zeros((len(rows), voters))
    for i, row in enumerate(rows):
        features[i, row.stems] = 1
        seen[i, row.votes] = 1
    weights = train_linear(features, model.posterior(seen).astype(np.float32))
    known_weights, base = dict(zip(chosen, weights.tolist())), float(weights[-1])

    def rate(value):
        odds = base + sum(known_weights[s] for s in known_stems(value, known_weights, heads))
        return float(1 / (1 + np.exp(-min(max(odds, -30.0), 30.0))))

    return docs.withColumn(into, value_function(rate, "double")(text))
