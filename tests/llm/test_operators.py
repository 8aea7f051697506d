"""Each training-data operator against a plain version on small rows made up for the test."""

import base64
import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from effcast.llm import decontaminate, mixing, pii, quality, sharding, simhash, substrings, tokens, toxicity, webpage

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, quality int, spans string"


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and odd texts, repeated rows, copies, a shared passage and columns with clashing names."""
    rnd = random.Random(1)
    vocabulary = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rnd.choices(vocabulary, k=n))
    passage = prose(60)
    texts = [prose(rnd.randint(1, 200)) for _ in range(40)]
    texts += [None, "", " \n\t", "É x y Z", "same " * 90, texts[3], texts[3], texts[4].upper()]
    texts += [f"{prose(30)} {passage} {prose(20)}" for _ in range(6)] + [prose(4000)]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5], (None, texts[6], "s1", 0, None)], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_and_verdicts(docs, nothing):
    for row in quality.judge(docs).select("text", "quality.*").collect():
        found = WORDS.findall(row.text or "")
        windows = Counter(zip(found, found[1:], found[2:]))
        covered = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(found), sum(map(len, found)), len(covered))
        assert row.base_failed == (len(found) < 50 or len(covered) > len(found) / 2)
        assert row.kept == (not row.base_failed)
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(nothing).count() == 0


def test_encoded_text_leaves_the_band():
    noise = random.Random(2).randbytes(6000).hex()  # random digits, made up for the test
    ratio, chunks, bad = quality.compression(noise.encode())
    assert chunks == 3 and bad == 0 and ratio < 0.7
    assert quality.compression(b"ab " * 3000)[2] == 2


@pytest.mark.parametrize("size", [600, 3_000, 12_000, 80_000])
def test_encoded_and_monotonous_texts_are_rejected(spark, size):
    # base64 of random bytes and a text of few words, both made up for the test
    rnd = random.Random(size)
    encoded = base64.b64encode(rnd.randbytes(size)).decode()
    lines = "\n".join(encoded[i:i + 12] for i in range(0, len(encoded), 12))
    few = " ".join(rnd.choices(["lorem", "ipsum", "dolor", "sit", "amet", "elit", "sed", "quis", "nunc", "erat", "odio", "urna"], k=size // 5))
    rows = quality.judge(spark.createDataFrame([(lines,), (few[:900],)], "text string")).select("quality.*").collect()
    assert [(r.base_failed, r.kept) for r in rows] == [(False, False)] * 2


def test_limits_of_good_texts_keep_others_that_are_good(spark, data_root):
    root = f"{data_root}/sf0.1"
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.col("doc_id") % 2 == 1
    limits = quality.learn_limits(docs.where(~held_out), labels)
    rows = (quality.judge(docs.where(held_out), into="q", limits=limits).where("not q.base_failed").join(labels, "doc_id")
            .select("quality", "q.kept", (F.octet_length("text") > 4096).alias("long")).collect())
    good, bad = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0 and r.long]
    assert sum(good) >= 0.995 * len(good) > 0 and sum(bad) <= 0.2 * len(bad)


def test_near_duplicates_equal_pairwise_comparison(docs, nothing):
    rows = simhash.near_duplicates(docs).collect()
    prints = [int(r.fingerprint, 16) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    for i, row in enumerate(rows):
        assert row.component_id == min(r.doc_id for r, g in zip(rows, group) if g == group[i] and r.doc_id is not None)
    assert simhash.keep_one(docs).count() == len(set(group))
    assert simhash.keep_one(nothing).count() == 0


def test_missing_and_shared_ids_do_not_merge_groups(spark):
    rnd = random.Random(4)
    texts = [" ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(8)]
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:]] + [(None, texts[0]), (7, texts[4]), (9, texts[1])]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert {r.doc_id for r in kept if r.text == texts[1]} == {9}


def test_fingerprint_is_a_majority_of_shingle_hashes():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b é", "b é c")]
    assert simhash.fingerprint("A b  é\nC") & (2 ** 64 - 1) == hashes[0] & hashes[1]
    assert simhash.fingerprint(" ") == simhash.fingerprint(None) == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_find_all_chains_of_near_fingerprints(spark, distance):
    rnd = random.Random(distance)
    seeds = [rnd.getrandbits(64) for _ in range(20)]
    near = {simhash.signed(s ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 4)))) for s in seeds for _ in range(6)}
    found = dict(simhash.classes(spark.createDataFrame([(n,) for n in near], "f long"), distance).collect())
    group = {n: n for n in near}
    for a in near:
        for b in near:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {n: new if g == old else g for n, g in group.items()}
    assert {n: found.get(n, n) for n in near} == group


def test_repeated_passages_equal_a_count_of_all_windows(docs, nothing):
    rows = substrings.remove_repeats(docs).select("text", "cleaned.*").collect()
    texts = [WORDS.findall(r.text or "") for r in rows]
    count = Counter(tuple(t[i:i + 35]) for t in texts for i in range(len(t) - 34))
    for row, found in zip(rows, texts):
        gone = {i + k for i in range(len(found) - 34) if count[tuple(found[i:i + 35])] > 1 for k in range(35)}
        assert row.n_removed == len(gone)
        assert row.kept == " ".join(w for i, w in enumerate(found) if i not in gone)
    assert substrings.remove_repeats(nothing).count() == 0


def test_mix_meets_its_targets(docs, nothing):
    rows = mixing.mix(docs, mixing.n_words("text"), mixing.cleanness("text"), ["doc_id", "text"]).select("source", "mix.*").collect()
    taken, target = Counter(), {}
    for row in rows:
        taken[row.source] += row.size * row.copies
        target[row.source] = row.target
        assert 0 <= row.copies <= 3
    assert len(rows) == docs.count()
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(taken[s] - target[s]) <= 4000 for s in target)
    assert mixing.take(docs).columns == docs.columns and mixing.take(nothing).count() == 0


def test_targets_share_what_capped_sources_leave(spark):
    sources = spark.createDataFrame([("a", 10, 3), ("b", 100, 1), (None, 100, 2)], "source string, source_size long, weight int")
    assert {r.source: round(r.target, 6) for r in mixing.targets(sources).collect()} == {"a": 30, "b": 60, None: 120}


def test_shards_are_even_and_gapless(docs, nothing):
    rows = sharding.place(docs.select("doc_id", sharding.document_bytes("text").alias("size")), ["doc_id"], "size", 4).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row["size"]
    largest = max(r["size"] for r in rows)
    assert len(rows) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 2 * largest
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert sharding.shard(docs, 4).count() == docs.count() and sharding.shard(nothing, 4).count() == 0


def test_benchmark_passages_are_found_and_cut(spark, docs, nothing):
    items = spark.createDataFrame([(1, "One two, three"), (2, None), (3, "?!"), (4, "w " * 9 + "x y z")], "item_id int, text string")
    rows = spark.createDataFrame([(1, "a ONE-two  three! b one two"), (2, "w " * 10 + "x"), (3, None)], "id int, text string")
    found = {r.id: r for r in decontaminate.scan(rows, items).select("id", "leak.*").collect()}
    assert [tuple(s) for s in found[1].spans] == [(1, 4)] and found[1]["items"] == ["1"]
    assert [tuple(s) for s in found[2].spans] == [(1, 11)] and found[3].spans == []
    assert {r.id: r.text for r in decontaminate.cut_passages(rows, items).collect()}[1] == "a  ! b one two"
    assert decontaminate.keep_clean(docs, items).count() == docs.count()
    assert decontaminate.keep_clean(nothing, items).count() == 0


def test_patterns_reveal_identifiers_of_looser_form(spark):
    # numbers and addresses made up for the test
    known = [(i, f"so phone: +1 (555) 555-{1000 + i} and the page") for i in range(20)]
    rows = known + [(90, "my phone: 555-123-4567 ok"), (91, "the page 555-123-4567 ok"), (92, None), (93, "")]
    found = {r.id: r for r in pii.identifiers(spark.createDataFrame(rows, "id int, text string"), ["id"]).collect()}
    assert [tuple(s) for s in found[90].spans] == [(3, 10, 22)] and found[90].base == []
    assert found[91].spans == found[92].spans == found[93].spans == []
    assert len(found[0].base) == len(found[0].spans) == 1


def test_patterns_survive_lists_and_copies(spark):
    # numbers made up for the test
    listed = [(i, f"phone: +1 (555) 555-{1000 + i} or phone: +1 (555) 556-{1000 + i}") for i in range(12)]
    copied = [(20 + i, f"mobile: +1 (555) 557-{1000 + i % 12}") for i in range(60)]
    rare = [(200 + i, f"page +1 (555) 558-{1000 + i} of this page") for i in range(12)]
    loose = [(90, "phone: 555-123-4567"), (91, "mobile: 555-123-4568"), (92, "page 555-123-4569")]
    found = pii.identifiers(spark.createDataFrame(listed + copied + rare + loose, "id int, text string"), ["id"])
    assert {r.id: len(r.spans) for r in found.where("id between 90 and 92").collect()} == {90: 1, 91: 1, 92: 0}


def test_secrets_are_learnt_from_random_looking_strings(spark):
    secret = lambda n, size: hashlib.sha256(str(n).encode()).hexdigest()[:size]  # made up
    texts = [f'some text token = "{secret(n, 40)}" more' for n in range(12)]
    texts += ["login token=a1b2c3d4e5 end", "see version 4f5e6d7c8b9a and file build20240101x", "token", "key AKIA" + "Z4" * 8]
    texts += [f"commit {secret(n, 40)} made a commit, and that commit was fine" for n in range(20, 34)]
    rows = pii.identifiers(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), ["id"], confidence=0.8).collect()
    found = {r.id: [texts[r.id][s.start:s.end] for s in r.spans if s.kind == pii.SECRET] for r in rows}
    assert found == {n: [secret(n, 40)] if n < 12 else ["a1b2c3d4e5"] if n == 12 else ["AKIA" + "Z4" * 8] if n == 15 else []
                     for n in range(len(texts))}
    assert not any(r.base for r in rows)


def test_addresses_are_found_from_left_to_right():
    text = "a@b.com_x@d.e @x.y a@b é@b.c q.w@x-y.z.. 1.2.3.4 1.2.3.400"
    assert [text[a:b] for kind, a, b in pii.strict(text)] == ["a@b.com", "_x@d.e", "q.w@x-y.z", "1.2.3.4"]


def test_address_parts_of_any_length():
    assert pii.strict("9" * 5000 + ".1.1.1 or 1.1.1.256") == []
    assert pii.strict("0" * 5000 + "1.2.3.255") == [(1, 0, 5009)]


def test_token_counts_after_edits_equal_a_full_count(monkeypatch):
    monkeypatch.setattr(tokens, "LEAF", 10)
    pretoken = re.compile(r" ?\w+| ?[^\s\w]+|\s+(?!\S)|\s+")
    count = lambda text: len(pretoken.findall(text))
    rnd = random.Random(5)
    for _ in range(400):
        text = "".join(rnd.choices(["a", "word", " ", "  ", "\n", ".", "é", " "], k=rnd.randint(0, 60)))
        cuts = sorted(rnd.randint(0, len(text)) for _ in range(6))
        edits = [(a, b, rnd.choice(["", " ", "new", "\n\n"])) for a, b in zip(cuts[::2], cuts[1::2])]
        tree = tokens.CountTree(text, count)
        assert tree.total == count(text)
        tree.edit(edits)
        for a, b, new in reversed(edits):
            text = text[:a] + new + text[b:]
        assert tree.total == count(text)


def test_main_text_of_a_page_without_article_element(spark):
    page = ("<html><title>T</title><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies</div><div><h1>Title</h1>"
            "<p>Some &amp; more\n text<p>and <em>a</em> list<ul><li>one</li></ul></div><section id=comments><p>Nice!</section></html>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, "plain text")], "id int, html string")
    found = {r.id: r.text for r in webpage.extract(rows).collect()}
    assert found == {1: "Title\nSome & more text\nand a list\none", 2: "", 3: "", 4: "", 5: "plain text"}


@pytest.mark.parametrize("wrapper", ["<form id=main-form>", "<div class='content has-sidebar'>", "<div class=widget>", "<div class=header><main>"])
def test_an_element_around_the_page_keeps_its_article(wrapper):
    page = (f"<body>{wrapper}<nav>Home</nav><h1>Title</h1><p>The article has a few words.</p>"
            f"<div class=sidebar>Other news</div><div class=comments><p>{'So true! ' * 50}</p></div>")
    assert webpage.main_text(page, {}) == "Title\nThe article has a few words."


def test_long_comments_and_notices_are_no_article():
    page = f"<h1>Title</h1><p>Some words</p><div class=comments>{'So true! ' * 50}</div><div id=cookie-bar>{'We store ' * 50}</div>"
    assert webpage.main_text(page, {}) == "Title\nSome words"


def test_text_after_an_empty_drawing_stays():
    page = "<p>One <svg class='icon' /> two <svg><text>no</text></svg>three</p><math/><p>four</p>"
    assert webpage.main_text(page, {}) == "One two three\nfour"


def test_toxicity_finds_held_out_texts(spark, data_root):
    root = f"{data_root}/sf0.1"  # the smaller tables have some 40 toxic labels, too few for rare stems
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.col("doc_id") % 4 == 1
    rows = toxicity.score(docs, labels, ~held_out).join(labels, "doc_id").where(held_out).select("toxic", "toxicity").collect()
    toxic, clean = [r.toxicity for r in rows if r.toxic], [r.toxicity for r in rows if not r.toxic]
    assert sum(s >= 0.3 for s in toxic) >= 0.8 * len(toxic) and sum(s >= 0.3 for s in clean) <= 0.05 * len(clean)
    assert toxicity.score(docs.limit(0), labels, ~held_out).count() == 0
