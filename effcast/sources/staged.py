"""Restartable writes: a stage is committed once, and a rerun skips it.

A stage folder holds attempts; an attempt counts once Spark's job commit
has written its ``_SUCCESS`` marker.  A rerun after a stop reuses the
committed attempt of every finished stage and writes the unfinished ones
to a fresh attempt folder, so no output is lost or written twice and
nothing is ever deleted.  Readers only ever see committed attempts.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed_attempt(spark: SparkSession, stage: str) -> str | None:
    for name in children(spark, stage):
        if name.startswith("attempt-") and exists(spark, f"{stage}/{name}/_SUCCESS"):
            return f"{stage}/{name}"
    return None


def run_stage(spark: SparkSession, stage: str, write: Callable[[str], None]) -> str:
    """Return the stage's committed attempt, writing one first if there is none."""
    done = committed_attempt(spark, stage)
    if done is not None:
        return done
    attempt = f"{stage}/attempt-{uuid.uuid4().hex}"
    write(attempt)
    return attempt


def stage_name(kind: str, *contents: object) -> str:
    """Name of a stage that holds exactly these contents, so a rerun over others never takes it for its own."""
    return f"{kind}-{hashlib.sha256(repr(contents).encode()).hexdigest()[:24]}"


def shard_ranges(files: list[str], shards_per_range: int | None) -> list[list[str]]:
    """Input files in name order, cut into consecutive ranges."""
    ordered = sorted(files)
    if not shards_per_range or shards_per_range >= len(ordered):
        return [ordered] if ordered else []
    return [ordered[i:i + shards_per_range] for i in range(0, len(ordered), shards_per_range)]
