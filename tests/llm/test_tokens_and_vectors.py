"""Token records, token alignment and hard negatives against plain versions of what they compute."""

import os
import struct
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby, product
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from effcast.llm import alignment, encode, negatives, queries, records

FOLDER = Path(os.environ["TOKENIZER_DIR"])
BYTE_LEVEL, PIECES = (FOLDER / "byte_bpe_50k.json").read_bytes(), (FOLDER / "piece_bpe_32k.model").read_bytes()
# Made up for the tests: scripts, odd white space, control characters and token names inside texts.
TEXTS = ["It's a  test,\n\n don't   panic. ", "naïve café   x\x1c!y 　z", "日本語 テキスト です", "a<|endoftext|> b </s>", "▁ x▁y",
         "", None, "word " * 3000, "x" * 5000, "\r\n\t tab\t\ttab", "１２３ ½ ²5", "🙂🙂 é é", " ", "!!'s 's ''ll"]


@pytest.fixture(scope="module")
def byte_level():
    return encode.ByteLevelEncoder(BYTE_LEVEL)


@pytest.fixture(scope="module")
def sentence_piece():
    return encode.PieceEncoder(PIECES)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(" \t\n\r\x1c  aZé1½'!.,<|>_²日\U0001f642s") | st.characters(codec="utf-8"), max_size=40))
def test_texts_encoded_by_piece_equal_texts_encoded_whole(byte_level, sentence_piece, text):
    ids = lambda encoder: np.frombuffer(encoder.encode([text])[0], np.uint32).tolist()
    assert ids(byte_level) == byte_level.tokenizer.encode(text, add_special_tokens=False).ids
    assert ids(sentence_piece) == sentence_piece.processor.encode(text)


def plain_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked(data: bytes) -> int:
    crc = plain_crc32c(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksums_of_pieces_of_any_length():
    assert plain_crc32c(b"123456789") == 0xE3069283  # the published check value
    rng = np.random.default_rng(1)
    pieces = [rng.bytes(n) for n in (0, 1, 2, 3, 4, 5, 0, 4095, 4096, 4097, 8192, 9000, 7, 0)]
    found = records.Checksums()(b"".join(pieces), np.array([len(p) for p in pieces]))
    assert found.tolist() == [masked(p) for p in pieces]


def record_rows(spark):
    rows = [(i, text, "kept out") for i, text in enumerate(TEXTS)] + [(None, "no id", ""), (3, TEXTS[3], ""), (3, "same id", "")]
    return spark.createDataFrame(rows[::-1], "doc_id long, text string, file string").repartition(4)


def test_record_files_hold_all_documents_in_order(spark, scratch, byte_level):
    docs = record_rows(spark)
    records.write(docs, "doc_id", "text", encode.token_serializer(spark, BYTE_LEVEL, 2), scratch)
    ids = lambda text: np.array(byte_level.tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
    rows = records.read(spark, scratch).orderBy("before").collect()
    expected = Counter((row.doc_id, ids(row.text)) for row in docs.collect())
    assert Counter((row.doc_id, bytes(row.data)) for row in rows) == expected
    assert [row.doc_id for row in rows] == sorted((r.doc_id for r in rows), key=lambda i: -1 if i is None else i)
    before = 0
    for row in rows:
        assert row.before == before
        before += row.length
    by_file = lambda row: row.file
    for name, own in groupby(sorted(rows, key=lambda r: (r.file, r.offset)), by_file):  # read without the index
        content, at = (Path(scratch) / "records" / name).read_bytes(), 0
        for row in own:
            size, head = struct.unpack_from("<QI", content, at)
            data = content[at + 12:at + 12 + size]
            assert (head, data) == (masked(content[at:at + 8]), bytes(row.data))
            assert struct.unpack_from("<I", content, at + 12 + size)[0] == masked(data)
            at += size + 16
        assert at == len(content)


def test_records_are_read_in_one_random_order_per_seed(spark, scratch):
    records.write(record_rows(spark), "doc_id", "text", encode.token_serializer(spark, BYTE_LEVEL, 2), scratch)
    order = lambda seed: [(r.before, bytes(r.data)) for r in records.shuffled(spark, scratch, seed, 3).collect()]
    assert order(1) == order(1) != order(2)
    assert sorted(order(1)) == sorted((r.before, bytes(r.data)) for r in records.read(spark, scratch).collect())


def test_damaged_records_are_noticed(spark, scratch):
    checksums = records.Checksums()
    block = bytearray(records.framed([b"one", b"two"], checksums))
    assert records.unframed(bytes(block), np.array([3, 3]), checksums) == [b"one", b"two"]
    block[13] ^= 1
    with pytest.raises(ValueError):
        records.unframed(bytes(block), np.array([3, 3]), checksums)


def test_empty_table_gives_no_records(spark, scratch):
    docs = spark.createDataFrame([], "doc_id string, text string")
    records.write(docs, "doc_id", "text", encode.token_serializer(spark, BYTE_LEVEL, 2), scratch)
    assert records.read(spark, scratch).count() == 0


def plain_alignment(texts):
    """Groups, links and counts of each text, token by token."""
    one, two = Tokenizer.from_buffer(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_proto=PIECES)
    one.encode_special_tokens = True
    spelled = encode.ByteLevelEncoder(BYTE_LEVEL).token_bytes(), encode.PieceEncoder(PIECES).token_bytes()
    links, groups_of = [], []
    for text in texts:
        ids = (one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)) if text else ([], [])
        joined = [b"".join(s[i] for i in own) for s, own in zip(spelled, ids)]
        groups, sides, ends = [], ([], []), [0, 0]
        if text and joined == [(" " + text).encode()] * 2:
            queues = [list(own) for own in ids]
            while queues[0] or queues[1]:
                side = 0 if ends[0] <= ends[1] and queues[0] else 1
                token = queues[side].pop(0)
                sides[side].append(token)
                ends[side] += len(spelled[side][token])
                if ends[0] == ends[1]:
                    groups.append(sides)
                    sides = ([], [])
        groups_of.append(groups)
        links.append([pair for group in groups for pair in product(*group)])
    documents = Counter(pair for own in links for pair in set(own))
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    out = []
    for groups, own in zip(groups_of, links):
        listed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        out.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(own),
                    sum(documents[p] == highest[p[0]] for p in own), sum(documents[p] for p in own),
                    sha256(listed.encode()).hexdigest() if groups else ""))
    return out


def test_alignment_equals_a_token_by_token_walk(spark, odd, scratch):
    texts = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()] + TEXTS + TEXTS[:3]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).write.parquet(
        f"{scratch}/documents.parquet")
    rows = queries.token_alignment(spark, scratch).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in rows] == plain_alignment(texts)


@pytest.fixture
def aligner():
    return alignment.Aligner(alignment.Side(encode.ByteLevelEncoder(BYTE_LEVEL, plain=True), 0),
                             alignment.Side(encode.PieceEncoder(PIECES), 1))


def test_texts_aligned_by_word_equal_texts_aligned_whole(aligner):
    # Made up for the test: random runs of white space, symbols and token names.
    parts = [*"    \t\n\r\x1c\x85\xa0\u2028\u3000 aZ\xe91\xbd'!.,<|>_\u2581\u65e5\u044f\U0001f642s\0", " the", "ing", "</s>", "<|endoftext|>",
             ");\r\n"]
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(parts, size)) for size in rng.integers(0, 25, 2000)] + ["x ", " ", "  ", ""]
    found = aligner.align(texts)
    digests = [sha256(groups.encode()).hexdigest() if groups else "" for groups in found["groups"].to_pylist()]
    expected = [(*row[:4], row[-1]) for row in plain_alignment(texts)]
    assert list(zip(*(found[name].tolist() for name in ("n_a", "n_b", "n_groups", "n_links")), digests)) == expected


def test_a_word_is_aligned_once_for_many_texts(aligner, monkeypatch):
    asked, align_words = [], aligner.align_words
    monkeypatch.setattr(aligner, "align_words", lambda words: asked.extend(words) or align_words(words))
    for _ in range(3):
        aligner.align(["one word and one more word and one"] * 20)
    assert sorted(asked) == [" and", " more", " one", " word"]


def test_texts_stay_whole_if_tokens_hold_several_words(aligner):
    aligner.two.spelled.append(b"of the")
    words, _ = alignment.Aligner(aligner.one, aligner.two).words(["end of the day"])
    assert words.to_pylist() == [b" end of the day"]


def test_alignment_of_empty_tables_and_of_texts_without_tokens(spark, scratch):
    for name, rows in (("none", []), ("blank", [(1, None), (2, "")])):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/{name}/documents.parquet")
        found = queries.token_alignment(spark, f"{scratch}/{name}").collect()
        assert sorted(tuple(row) for row in found) == [(i, 0, 0, 0, 0, 0, 0, "") for i, _ in rows]


def plain_negatives(rows, every, positives=5, negatives=3):
    """All anchors against all rows, by integer products."""
    rows = [(i, label, [int(np.floor(256 * float(x))) for x in vector]) for i, label, vector in rows
            if label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector)]
    out = []
    for i, label, vector in rows:
        if i % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), j, other == label) for j, other, v in rows if j != i)
        for score, j, _ in [s for s in scored if s[2]][:positives]:
            inside = [s for s in scored if not s[2] and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            out += [(i, j, rank, n, -score, -s) for rank, (s, n, _) in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_hard_negatives_equal_brute_force(spark, data_root, dataset):
    root = f"{data_root}/{dataset}"
    rows = [(r.vec_id, r.label if r.label is None or r.vec_id % 7 else (r.label + 1) % 10, r.embedding)
            for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    assert sorted(map(tuple, queries.hard_negatives(spark, root).collect())) == plain_negatives(rows, 50)


def test_hard_negatives_with_ties_gaps_and_large_components(spark, monkeypatch):
    rng, bad = np.random.default_rng(5), float("nan")
    for scale in (0.01, 1e3, 1e6):
        rows = [(i, int(rng.integers(3)), [float(x) for x in rng.integers(-3, 4, 4) * scale]) for i in range(300)]
        rows += [(300, None, [1.0] * 4), (301, 1, None), (302, 1, [1.0, None, 1.0, 1.0]), (303, 1, [1.0, bad, 1.0, 1.0]),
                 (310, 1, [0.0] * 4), (320, 2, [float("inf")] * 4), (330, 2, [scale])]
        table = spark.createDataFrame(rows + [rows[10], rows[20]], "vec_id long, label int, embedding array<double>")
        found = negatives.mine(table.withColumn("id", F.lit("clash")), F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 10)
    monkeypatch.setattr(negatives, "ROWS", 20)
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    again = negatives.mine(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, again.collect())) == plain_negatives(rows, 10)
    assert negatives.mine(table.limit(0), F.lit(True)).count() == 0


def test_anchors_meet_every_block_when_tasks_are_not_merged(spark):
    rng = np.random.default_rng(8)
    rows = [(i, int(rng.integers(3)), rng.normal(size=4).tolist()) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        assert sorted(map(tuple, negatives.mine(table, F.col("vec_id") % 10 == 0).collect())) == plain_negatives(rows, 10)
    finally:
        spark.conf.set(merging, before)


def test_search_stops_before_it_has_seen_every_row():
    rows = np.zeros((1000, 2), dtype=np.float32)
    rows[:, 0] = np.arange(1000)
    block = negatives.Block(np.arange(1000), np.zeros(1000, dtype=int), rows)
    scored = []
    allowed = np.ones(1000, dtype=bool)

    class Counting(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, np.ndarray):
                scored.append(len(key))
            return super().__getitem__(key)

    block.rows = rows.view(Counting)
    ids, scores = block.search(np.array([1, 0], dtype=np.float32), allowed, np.array([-1e9]), np.array([1e9]), 5)[0]
    assert ids.tolist() == [999, 998, 997, 996, 995] and sum(scored) < 100


def test_texts_with_other_white_space_are_found():
    spaces = {char for char in map(chr, range(0x110000)) if char.isspace()}
    assert {char for char in map(chr, range(0x110000)) if encode.OTHER_SPACE.search(char)} == spaces - encode.SPACE


def test_symbols_and_punctuation_after_them_stay_together(byte_level):
    # Made up for the test: symbols, names of special tokens and control characters next to punctuation.
    for text in ("x\u2014\"y", "so\u2026.\" he", "\u2026) a", "Name\u2122: b\u00ae, c", "a'b's<|endoftext|>'s",
                 "a\x1c  b\x1f.\x1d \n c"):
        expected = byte_level.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(byte_level.encode([text])[0], np.uint32).tolist() == expected


class CountingLookups(dict):
    lookups = 0

    def get(self, key, default=None):
        self.lookups += 1
        return super().get(key, default)


def test_a_piece_is_looked_up_once_for_many_texts():
    encoder = encode.ByteLevelEncoder(BYTE_LEVEL)
    encoder.known = CountingLookups()
    texts = ["one word, and one more word. " * 100] * 20
    assert encoder.encode(texts) == [encoder._ids(encoder.tokenizer.encode(texts[0]))] * 20
    assert 0 < encoder.known.lookups < 20


def test_only_older_pieces_are_forgotten(monkeypatch):
    encoder = encode.ByteLevelEncoder(BYTE_LEVEL)
    monkeypatch.setattr(encode, "REMEMBERED", 10)
    sizes = []
    for number in range(100):
        text = f"a{number} b{number} c{number}"
        assert encoder.encode([text, "", text]) == [encoder._ids(encoder.tokenizer.encode(t)) for t in (text, "", text)]
        sizes.append(len(encoder.known))
    assert 10 < max(sizes) < 20 and min(sizes[2:]) > 5
