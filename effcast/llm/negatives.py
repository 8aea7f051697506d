"""Hard negatives for contrastive training, found by the threshold algorithm.

Rows are dealt into blocks.  A block keeps, for every vector component, the list
of its rows in order of that component.  For an anchor the lists are read from
the end that its component's sign favours; a row that turns up anywhere is scored
whole.  No row that is still unseen can score more than the last components read
would give together; once that falls below what a search already holds, it stops.

Blocks answer for themselves and their answers are merged: first each anchor's
best rows of its own label, then, for each of those, the best rows of other labels
whose scores lie in a window below it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from effcast.llm.components import settle

#: Rows of a block, and anchors that search a block in one task.
ROWS, ANCHORS = 32_768, 8_192
#: Entries first read from every list; each further step reads up to four times as deep.
DEPTH = 16
FOUND = "anchor long, target long, target_score long, id long, score long"


def vectors(lists: pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    """Components times ``scale``, rounded down, as rows of a matrix; short vectors are filled with 0."""
    lengths, flat = pa.compute.list_value_length(lists).to_numpy(), pa.compute.list_flatten(lists).to_numpy()
    out = np.zeros((len(lengths), width))
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.floor(scale * flat.astype(float))
    return out


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type that holds every sum on the way to a product of these rows exactly."""
    largest = np.sqrt((a * a).sum(axis=1).max(initial=0)) * np.sqrt((b * b).sum(axis=1).max(initial=0))
    return np.float32 if largest < 2 ** 23 else np.float64 if largest < 2 ** 52 else np.int64


class Block:
    """Rows in order of id, with a sorted list of them for each component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        order = np.lexsort((*rows.T[::-1], labels, ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]  # an id counts once
        self.ids, self.labels, self.rows = ids[order], labels[order], np.ascontiguousarray(rows[order])
        self.rising = np.ascontiguousarray(np.argsort(self.rows, axis=0, kind="stable").T.astype(np.int32))
        self.falling = self.rising[:, ::-1]

    def search(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
               k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the first ``k`` allowed rows whose score lies between each ``low`` and ``high``."""
        up, down, n = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0), len(self.ids)
        seen, places, scores = np.zeros(n, dtype=bool), np.empty(0, dtype=np.int64), np.empty(0, dtype=anchor.dtype)
        read, depth, wide = 0, min(DEPTH, n), np.int64 if anchor.dtype == np.int64 else np.float64
        while True:
            fresh = np.full(n, depth == n)
            fresh[self.falling[up, read:depth]] = True
            fresh[self.rising[down, read:depth]] = True
            fresh &= ~seen
            seen |= fresh
            new = np.flatnonzero(fresh & allowed)
            places, scores = np.concatenate((places, new)), np.concatenate((scores, self.rows[new] @ anchor))
            last = np.concatenate((self.rows[self.falling[up, depth - 1], up], self.rows[self.rising[down, depth - 1], down]))
            threshold = last.astype(wide) @ np.concatenate((anchor[up], anchor[down])).astype(wide)
            if depth == n or threshold < high.min() and all(
                    threshold < self.least(scores, *ends, k) for ends in zip(low, high)):
                break
            read, depth = depth, min(4 * depth, n)
        found = []
        for ends in zip(low, high):
            own = np.flatnonzero((scores >= self.least(scores, *ends, k)) & (scores <= ends[1]))
            own = own[np.lexsort((places[own], -scores[own]))][:k]
            found.append((self.ids[places[own]], scores[own].astype(np.int64)))
        return found

    @staticmethod
    def least(scores: np.ndarray, low: float, high: float, k: int) -> float:
        """The score that a further row must reach: the ``k``-th so far, or ``low``."""
        inside = scores[(scores >= low) & (scores <= high)]
        return np.partition(inside, -k)[-k] if len(inside) >= k else low


def _search_all(anchors: DataFrame, rows: DataFrame, blocks: int, groups: int, same: bool, k: int, scale: float) -> DataFrame:
    """Let every block answer every anchor's ``targets``, for rows of the same or of other labels."""

    def answer(asked: pa.Table, own: pa.Table) -> pa.Table:
        out = {"anchor": [], "target": [], "target_score": [], "id": [], "score": []}
        if len(asked) and len(own):
            width = max(pa.compute.max(pa.compute.list_value_length(t["vector"])).as_py() for t in (asked, own))
            a, b = vectors(asked["vector"], width, scale), vectors(own["vector"], width, scale)
            kind = exact_type(a, b)
            block = Block(own["id"].to_numpy(), own["label"].to_numpy(), b.astype(kind))
            for anchor, row in zip(asked.drop_columns(["vector"]).to_pylist(), a.astype(kind)):
                allowed = ((block.labels == anchor["label"]) == same) & (block.ids != anchor["anchor"])
                targets = anchor["targets"]
                found = block.search(row, allowed, *(np.array([t[end] for t in targets]) for end in ("low", "high")), k)
                for target, (ids, scores) in zip(targets, found):
                    out["anchor"] += [anchor["anchor"]] * len(ids)
                    out["target"] += [target["id"]] * len(ids)
                    out["target_score"] += [target["score"]] * len(ids)
                    out["id"] += ids.tolist()
                    out["score"] += scores.tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    # Both sides number blocks and groups as int: equal numbers of different types would go to different tasks.
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    asked = anchors.select("*", dealt("anchor", groups).alias("group"), each(blocks).alias("block"))
    own = rows.select("*", dealt("id", blocks).alias("block"), each(groups).alias("group"))
    answers = asked.groupBy("block", "group").cogroup(own.groupBy("block", "group")).applyInArrow(answer, FOUND)
    first = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id")
    return answers.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         scale: float = 256, vec_id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """For each anchor and positive, the best-scoring rows of other labels within a window of scores.

    A score is the product of two vectors whose components were multiplied by
    ``scale`` and rounded down; it must fit 64 bits.  An anchor's positives are
    its ``positives`` best other rows of the same label.  A negative scores
    between ``low`` and ``high`` percent of the positive.  Ties go to the smaller
    id.  Rows without id, label or vector, or with a component that is null or not
    finite, take no part; of rows that share an id the one with the least label,
    then vector, counts.  Anchors without positives or negatives yield no rows.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    n, n_anchors = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, n // ROWS + 1)
    groups = n_anchors // ANCHORS + 1
    anchors = settle(usable.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own"))
                     .select(F.col("id").alias("anchor"), "own.*"))
    usable = usable.drop("asks")

    limit = (1 << 63) - 1
    any_score = F.array(F.struct(F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("score"),
                                 F.lit(-limit).alias("low"), F.lit(limit).alias("high")))
    best = _search_all(anchors.withColumn("targets", any_score), usable, blocks, groups, True, positives, scale)
    share = lambda percent: F.col("score").cast("decimal(20,0)") * percent / 100
    window = F.struct("id", "score", F.ceil(share(low)).cast("long").alias("low"), F.floor(share(high)).cast("long").alias("high"))
    targets = best.groupBy("anchor").agg(F.collect_list(window).alias("targets"))
    found = _search_all(settle(anchors.join(targets, "anchor")), usable, blocks, groups, False, negatives, scale)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("target").alias("positive_id"), "rank",
                        F.col("id").alias("negative_id"), F.col("target_score").alias("positive_score"),
                        F.col("score").alias("negative_score"))
