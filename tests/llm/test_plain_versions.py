"""Operators against plain versions that compare everything, on small rows made up for the tests."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from effcast.llm import decontaminate, sharding, tokens, toxicity


@pytest.mark.parametrize("pass_bytes", [24_000_000, 300])
def test_benchmark_words_equal_a_search_for_every_window(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", pass_bytes)
    rnd = random.Random(3)
    prose = lambda n: " ".join(rnd.choices(["a", "b", "É", "c1"], k=n))
    items = [(f"i{k}", prose(rnd.choice([0, 1, 3, 5, 9, 30]))) for k in range(30)] + [("i4", "a a a a a a a a"), ("n", None), ("i2", "b b a")]
    docs = [(k, prose(rnd.randint(0, 60))) for k in range(60)] + [(60, None), (61, "-")]
    found = decontaminate.scan(spark.createDataFrame(docs, "id int, text string"),
                               spark.createDataFrame(items, "item_id string, text string"), size=5)
    for row in found.select("id", "text", "leak.*").collect():
        words, hit, owners = decontaminate.plain_words(row.text), set(), set()
        for name, text in items:
            item = decontaminate.plain_words(text)
            n = min(5, len(item))
            windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
            places = [i for i in range(len(words) - n + 1) if tuple(words[i:i + n]) in windows]
            hit |= {i + k for i in places for k in range(n)}
            owners |= {name} if places else set()
        assert {i for s in row.spans for i in range(s.start, s.end)} == hit
        assert (row["items"], row.n_words) == (sorted(owners), len(words))


def test_later_edits_encode_only_what_they_touch(spark):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("ranks", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(8)
    texts = [" ".join(rnd.choices(["some", "words,", "naïve", "1234", "\n\n"], k=4000)), "short text", "", None]
    edit = "array<struct<start: int, end: int, text: string>>"
    docs = spark.createDataFrame([(i, t, [(3, 9, "new text"), (9, 9, " ")] if t and len(t) > 20 else None, [(0, 1, None)])
                                  for i, t in enumerate(texts)], f"id int, text string, first {edit}, second {edit}")
    once = tokens.recount(docs, F.col("first"), ranks)
    once = once.withColumn("text", tokens.edited(F.col("text"), F.col("first"))).withColumnRenamed("tokens", "before")
    twice = tokens.recount(once, F.col("second"), ranks, tree=F.col("before.tree"))
    for row in twice.withColumn("last", tokens.edited(F.col("text"), F.col("second"))).collect():
        count = lambda text: len(whole.encode_ordinary(text or ""))
        assert row.before.n_tokens == count(texts[row.id]) and row.before.n_tokens_after == row.tokens.n_tokens == count(row.text)
        assert row.tokens.n_tokens_after == count(row["last"]) and row.tokens.n_encoded_again <= 2
        assert sum(leaf.tokens for leaf in row.tokens.tree) == row.tokens.n_tokens_after


def test_a_kept_tree_is_not_encoded_again():
    calls = []
    count = lambda text: calls.append(text) or len(text.split())
    kept = tokens.CountTree("one two " * 600, count).kept()
    calls.clear()
    assert tokens.CountTree("one two " * 600, count, kept).total == 1200 and not calls
    assert tokens.CountTree("another text", count, kept).total == 2 and calls


def test_shards_keep_columns_of_any_name(spark):
    rows = [(i, 10 + i % 3, "p", "o", "s", "r", "f", -1) for i in range(50)]
    df = spark.createDataFrame(rows, "id int, size long, part string, one string, start string, row string, first string, slot int")
    placed = sharding.place(df, ["id"], "size", 5)
    assert {tuple(r)[:] for r in placed.select(*df.columns[:-1]).collect()} == {r[:-1] for r in rows}
    assert placed.where("slot < 0").count() == 0 and placed.select("shard").distinct().count() == 5


def test_toxicity_learns_from_bounded_samples(spark):
    clean, vile = ["tree", "river", "cloud", "stone", "field"], ["grolk", "snarv", "blemp"]  # made-up insults
    rnd = random.Random(2)
    rows = [(i, " ".join(rnd.choices(clean, k=9) + (rnd.choices(vile, k=3) if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    scored = toxicity.score(df.select("doc_id", "text"), df.select("doc_id", "toxic"), F.col("doc_id") < 300, labelled=200, most_stems=12)
    late = scored.join(df.select("doc_id", "toxic"), "doc_id").where("doc_id >= 300").collect()
    assert min(r.toxicity for r in late if r.toxic) > max(r.toxicity for r in late if not r.toxic)
