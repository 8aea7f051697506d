"""Chronological splits, folds, head/tail slices and sequence windows.

Every rule works on ``step`` (0-based position) and ``n_steps`` of the
job's series as :func:`effcast.operators.series.index_steps` adds them.
Cuts multiply in binary double arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effcast.columns import TARGET


def split_by_count(indexed: DataFrame, n_train: int = 4032) -> DataFrame:
    """The first ``n_train`` steps train, the rest test."""
    return indexed.withColumn("split", F.when(F.col("step") < n_train, "train").otherwise("test"))


def fraction_cut(n: str = "n_steps", p: float = 0.7):
    return F.floor(F.col(n).cast("double") * F.lit(float(p))).cast("int")


def split_by_fraction(indexed: DataFrame, p: float = 0.7) -> DataFrame:
    """Train below ``floor(n * p)``, test from there on."""
    return indexed.withColumn("split", F.when(F.col("step") < fraction_cut(p=p), "train").otherwise("test"))


def split_batch_aligned(indexed: DataFrame, p: float = 0.7, batch: int = 32) -> DataFrame:
    """The fraction cut rounded down to a whole number of batches."""
    cut = fraction_cut(p=p)
    aligned = cut - F.pmod(cut, F.lit(batch))
    return indexed.withColumn("split", F.when(F.col("step") < aligned, "train").otherwise("test"))


def split_three_way(indexed: DataFrame, test: float = 0.2, validation: float = 0.4) -> DataFrame:
    """The last ``floor(0.2 n)`` steps test, the ones before up to ``floor(0.4 n)`` validate."""
    n = F.col("n_steps")
    t = F.floor(n.cast("double") * F.lit(test))
    v = F.floor(n.cast("double") * F.lit(validation))
    step = F.col("step")
    return indexed.withColumn(
        "split",
        F.when(step >= n - t, "test").when(step >= n - v, "validation").otherwise("train"),
    )


def expanding_folds(indexed: DataFrame, every: int = 72) -> DataFrame:
    """Walk-forward blocks of ``every`` steps; history is every earlier step."""
    fold = F.floor(F.col("step") / F.lit(every)).cast("int")
    return indexed.withColumn("fold", fold).withColumn("history_rows", (F.col("fold") * every).cast("int"))


def head_steps(indexed: DataFrame, k: int = 32) -> DataFrame:
    return indexed.where(F.col("step") < k)


def tail_steps(indexed: DataFrame, k: int = 100) -> DataFrame:
    return indexed.where(F.col("step") >= F.col("n_steps") - k)


def sequence_windows(split_series: DataFrame, inputs: list[str], L: int = 64, P: int = 1,
                     target: str = TARGET) -> DataFrame:
    """Stride-one windows of ``L`` input rows and the next ``P`` targets.

    ``split_series`` has ``job_id``, ``split``, ``end_time`` and the columns.
    Windows stay inside one split of one job; splits shorter than ``L + P``
    give none.  Each row is wrapped in a struct before ``collect_list`` so a
    null never shortens a window.
    """
    pos_w = Window.partitionBy("job_id", "split").orderBy("end_time")
    by_pos = Window.partitionBy("job_id", "split").orderBy("window_start")
    rows = split_series.select(
        "job_id", "split", "end_time",
        (F.row_number().over(pos_w) - 1).cast("int").alias("window_start"),
        F.count(F.lit(1)).over(Window.partitionBy("job_id", "split")).alias("m"),
        F.struct(F.array(*[F.col(c).cast("double") for c in inputs]).alias("x"),
                 F.col(target).cast("double").alias("y")).alias("r"),
    )
    enc = F.collect_list("r").over(by_pos.rowsBetween(0, L - 1))
    tgt = F.collect_list("r").over(by_pos.rowsBetween(L, L + P - 1))
    framed = rows.select("job_id", "split", "window_start", "m", enc.alias("enc"), tgt.alias("tgt"))
    return framed.where(F.col("window_start") <= F.col("m") - L - P).select(
        "job_id", "split", "window_start",
        F.transform("enc", lambda r: r["x"]).alias("encoder"),
        F.transform("enc", lambda r: r["y"]).alias("decoder"),
        F.transform("tgt", lambda r: r["y"]).alias("target"),
    )


def window_counts(split_series: DataFrame, L: int = 64, P: int = 1) -> DataFrame:
    """Number of full windows per job and split: ``max(m - L - P + 1, 0)``."""
    return (split_series.groupBy("job_id", "split").agg(F.count(F.lit(1)).alias("m"))
            .select("job_id", "split", F.greatest(F.col("m") - L - P + 1, F.lit(0)).alias("k")))


def sample_windows(counts: DataFrame, seed: int, epochs: int = 3,
                   splits: tuple[str, ...] = ("train", "validation")) -> DataFrame:
    """Seeded draws with replacement of each epoch's windows.

    A split with ``k`` windows gets ``k`` draws per epoch; each draw is a
    64-bit hash of (seed, job, split, epoch, draw) reduced into
    ``[0, k - 1)`` -- never the last window -- except that ``k = 1`` draws 0.
    The draws repeat exactly for a seed and need no shuffle.
    """
    base = counts.where(F.col("split").isin(list(splits)) & (F.col("k") >= 1))
    per_epoch = base.select("job_id", "split", "k", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    draws = per_epoch.select("job_id", "split", "k", "epoch",
                             F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("draw"))
    h = F.xxhash64(F.lit(int(seed)), F.col("job_id"), F.col("split"), F.col("epoch"), F.col("draw"))
    start = F.when(F.col("k") == 1, F.lit(0)).otherwise(F.pmod(h, F.col("k") - 1))
    return draws.select("job_id", "split", F.col("epoch").cast("int"), F.col("draw").cast("int"),
                        start.cast("int").alias("window_start"))
