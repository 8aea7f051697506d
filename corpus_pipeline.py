"""From raw documents to training shards.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns the documents that stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effcast.llm import decontaminate, mixing, quality, sharding, simhash
from effcast.session import work_dir
from effcast.sources.tables import read_table

SHARDS = 24


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop short, repetitive and incompressible documents, by the limits of those labelled good."""
    limits = quality.learn_limits(docs, read_table(spark, root, "labels"))
    return quality.keep_good(docs, limits=limits)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash.keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.keep_clean(docs, read_table(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents until each source has its share of words."""
    return mixing.take(docs)


def balanced_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard that each document goes to."""
    return sharding.shard(docs, SHARDS)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("source mix", mixed_sources),
    ("sharding", balanced_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table of documents, writing what each one keeps."""
    docs, out = read_table(spark, root, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
