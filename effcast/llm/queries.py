"""Each operator applied, with production settings, to whole tables.

Every function takes the session and a folder of Parquet tables.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effcast.llm import (alignment, decontaminate, mixing, negatives, pii, quality, records, sharding, simhash, substrings,
                         tokens, toxicity, webpage)
from effcast.llm.components import settle
from effcast.llm.encode import token_serializer, widened
from effcast.llm.text import value_function
from effcast.session import work_dir
from effcast.sources.tables import read_table

SHARDS = 24


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 2 bits apart."""
    return simhash.near_duplicates(read_table(spark, root, "documents")).drop("text_hash")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, compression ratios and verdict of every document, by the limits of those labelled good."""
    docs = read_table(spark, root, "documents")
    limits = quality.learn_limits(docs, read_table(spark, root, "labels"))
    judged = quality.judge(docs, limits=limits)
    return judged.select("doc_id", "quality.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix weighing the sources 1, 2, 3 and again takes from every document."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", mixing.n_words("text").alias("size"), mixing.cleanness("text").alias("quality"),
        F.xxhash64("text").alias("text_hash"))
    mixed = mixing.mix(settle(docs), F.col("size"), F.col("quality"), ["doc_id", "text_hash"])
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "source")


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in 24 contiguous shards of near equal bytes."""
    rows = read_table(spark, root, "documents").select(
        "doc_id", sharding.document_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.place(rows, ["doc_id", "text_crc32"], "size", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def digest(parts: Column) -> Column:
    """SHA-256 of the strings, joined by commas."""
    return F.sha2(F.concat_ws(",", parts), 256)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a passage of ten words from a benchmark item, and those items."""
    found = decontaminate.scan(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hit = F.aggregate("leak.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "leak.n_words", hit.alias("n_hit"), F.size("leak.items").cast("long").alias("n_items"),
                        digest(F.col("leak.items")).alias("items_sha256"), (hit > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a run of 35 words found elsewhere, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    cleaned = substrings.remove_repeats(docs)
    return cleaned.select("doc_id", "cleaned.n_words", "cleaned.n_removed", F.sha2("cleaned.kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal identifiers of every document: counts by kind, and all places as ``kind:start:end``."""
    found = pii.identifiers(read_table(spark, root, "documents"), ["doc_id"])
    kinds = F.array(*map(F.lit, pii.KINDS))
    listed = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"]))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(pii.KINDS[:pii.SECRET])),
                        digest(listed(F.col("base"))).alias("base_sha256"),
                        F.concat_ws(",", listed(F.col("spans"))).alias("spans"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs, labels = read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "labels")
    scored = toxicity.score(docs, labels, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    texts = webpage.extract(read_table(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_counts(spark: SparkSession, root: str, vocabulary: str | None = None, out: str | None = None) -> DataFrame:
    """Tokens of every document before and after masking personal data, and how much was encoded again.

    The masked texts' segment trees go to ``out``, where later edits find them.
    ``vocabulary``: a file of token ranks; by default one in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = tokens.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    masks = value_function(pii.masks, "array<struct<start: int, end: int, text: string>>")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    out = out or work_dir(spark, "token_trees")
    tokens.recount(docs, masks("text"), ranks).select("doc_id", "tokens.*").write.parquet(out)
    return spark.read.parquet(out).drop("tree")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def token_records(spark: SparkSession, root: str, folder: str | None = None, out: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the record files written.

    Each document ends with id 2.  Files and index go to ``out``.
    """
    out = out or work_dir(spark, "token_records")
    serializer = token_serializer(spark, tokenizer_file("byte_bpe_50k.json", folder), end=2, kind="<u2")
    records.write(read_table(spark, root, "documents"), "doc_id", "text", serializer, out)
    ids = lambda size: F.floor(F.col(size) / 2).cast("long")  # an id takes two bytes
    return records.read(spark, out, widened).select("doc_id", ids("before").alias("start"), ids("length").alias("n_tokens"),
                                           F.crc32("data").alias("ids_crc32"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Three hard negatives for each of the five positives of every fiftieth vector.

    Every seventh vector is given the next label first, so that labels and
    neighbourhoods disagree in places, as noisy labels do.
    """
    vectors, vec_id = read_table(spark, root, "embeddings"), F.col("vec_id")
    label = F.when(vec_id % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine(vectors.withColumn("label", label), vec_id % 50 == 0)


def token_alignment(spark: SparkSession, root: str, folder: str | None = None, out: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual their links are in the corpus.

    Per document: tokens of either side, groups, links, links whose partner is
    the commonest of their first id, the documents that share each link, added
    up, and a digest of the groups.  The alignment itself is written to ``out``.
    """
    out = out or work_dir(spark, "token_alignment")
    aligned = alignment.align(read_table(spark, root, "documents"), ["doc_id"], tokenizer_file("byte_bpe_50k.json", folder),
                              tokenizer_file("piece_bpe_32k.model", folder))
    digest_of_groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned.withColumn("groups_sha256", digest_of_groups).drop("groups").write.parquet(out)
    counts = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    return alignment.link_counts(spark.read.parquet(out), counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
