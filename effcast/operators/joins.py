"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest per-key lookup table (rows) that is broadcast; beyond it the join
# shuffles both sides and relies on adaptive skew handling.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def max_broadcast_rows(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("effcast.broadcast.maxRows", None)
    return int(conf) if conf else DEFAULT_MAX_BROADCAST_ROWS


def sized(df: DataFrame, max_rows: int | None = None) -> tuple[DataFrame, bool]:
    """``df`` persisted, and whether its row count is proven at most ``max_rows``.

    The table is persisted (memory and disk, recomputable from its short
    lineage if an executor is lost) and counted once.
    """
    limit = max_broadcast_rows(df) if max_rows is None else max_rows
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    return kept, kept.count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven below ``max_rows``.

    A large table is returned as is, so the join falls back to a shuffle join.
    """
    kept, small = sized(df, max_rows)
    return F.broadcast(kept) if small else kept
