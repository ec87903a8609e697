"""Hard negatives for contrastive training, found with an R-tree.

A hard negative of an anchor has another label, yet scores nearly as high as one of the anchor's
positives. Vectors are packed into boxes by sort-tile-recursive (STR): sorted by one coordinate and
cut into slabs, each slab sorted by the next coordinate and cut again. A box bounds every
coordinate, so it also bounds the inner product with an anchor from both sides. The search opens
boxes from a queue, the highest possible score first, and leaves out those whose interval lies outside the
wanted window of scores or strictly below the k-th best found.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window as W, functions as F

from cardiolake.llm.common import ready, stored

SHARD_ROWS = 50_000
BLOCK_ROWS = 5_000
LEAF_ROWS = 128
FANOUT = 16
TILED = 3


def packed_order(x: np.ndarray, leaf: int) -> np.ndarray:
    """An order of the rows in which every ``leaf`` of them lie close together (STR)."""
    coordinates = np.argsort(-x.var(axis=0), kind="stable")[:TILED]

    def tile(rows: np.ndarray, level: int) -> list[np.ndarray]:
        rows = rows[np.argsort(x[rows, coordinates[level]], kind="stable")]
        if level == len(coordinates) - 1 or len(rows) <= leaf:
            return [rows]
        slabs = math.ceil((len(rows) / leaf) ** (1 / (len(coordinates) - level)))
        size = math.ceil(len(rows) / slabs / leaf) * leaf
        return [part for at in range(0, len(rows), size) for part in tile(rows[at : at + size], level + 1)]

    return np.concatenate(tile(np.arange(len(x)), 0))


class RTree:
    """Boxes over integer vectors, packed bottom-up; searches are exact."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, leaf: int = LEAF_ROWS):
        order = packed_order(x, leaf)
        self.ids, self.labels, self.x, self.leaf = ids[order], labels[order], x[order], leaf
        cuts = np.arange(0, len(x), leaf)
        self.levels = [(np.minimum.reduceat(self.x, cuts), np.maximum.reduceat(self.x, cuts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            cuts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))

    def bounds(self, q: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Least and greatest possible inner product of every box of every level."""
        up, down = np.maximum(q, 0), np.minimum(q, 0)
        return [(low @ up + high @ down, high @ up + low @ down) for low, high in self.levels]

    def best(self, q: np.ndarray, wanted, n: int, least: float = -math.inf, most: float = math.inf, bounds=None, seen: dict | None = None) -> list[tuple[int, int]]:
        """The ``n`` first ``(score, id)`` with ``least <= score <= most`` among the rows for which ``wanted(ids, labels)`` holds."""
        bounds = bounds or self.bounds(q)
        seen = {} if seen is None else seen
        top = len(bounds) - 1
        queue = [(-int(bounds[top][1][0]), top, 0)]
        found: list[tuple[int, int]] = []  # a heap: the worst of the best is first
        while queue:
            high, level, box = heapq.heappop(queue)
            if -high < least or (len(found) == n and -high < found[0][0]):
                break
            if bounds[level][0][box] > most:
                continue
            if level:
                for child in range(box * FANOUT, min((box + 1) * FANOUT, len(bounds[level - 1][0]))):
                    heapq.heappush(queue, (-int(bounds[level - 1][1][child]), level - 1, child))
                continue
            rows = slice(box * self.leaf, (box + 1) * self.leaf)
            if box not in seen:
                seen[box] = self.x[rows] @ q
            scores, ids = seen[box], self.ids[rows]
            fits = wanted(ids, self.labels[rows]) & (scores >= least) & (scores <= most)
            if len(found) == n:
                fits &= scores >= found[0][0]
            for score, id_ in zip(scores[fits].tolist(), ids[fits].tolist()):
                if len(found) < n:
                    heapq.heappush(found, (score, -id_))
                elif (score, -id_) > found[0]:
                    heapq.heapreplace(found, (score, -id_))
        return [(score, -id_) for score, id_ in sorted(found, reverse=True)]


def _tree(held: pd.DataFrame) -> RTree:
    return RTree(held["id"].to_numpy(), held["label"].to_numpy(), np.stack(held["vector"]).astype(np.int64))


def _first(found: DataFrame, keys: list[str], id_: str, n: int) -> DataFrame:
    order = W.partitionBy(*keys).orderBy(F.desc("score"), id_)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "vector", label_col: str = "label", positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100)) -> DataFrame:
    """Hard negatives of each row for which the condition ``anchors`` holds.

    A score is the inner product of two integer vectors; higher scores come first, ties go to the
    smaller id. The positives of an anchor are its ``positives`` first other rows of the same label. For
    each, the result holds the ``negatives`` first rows of another label whose score is ``window`` percent of
    the positive's: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows take no part if their id, label or vector is null, if the vector holds a null, or if it has another
    length than most. Scores must fit 64 bits. All rows are searched, in groups of bounded size. Of equal
    vectors with one label only the smallest ids can be among the first, so no more are indexed.
    Repeated rows of one id count as one. Other columns are ignored.
    """
    spark = ready(vectors.sparkSession)
    vector = F.col("vector")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<long>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & vector.isNotNull() & (F.size(vector) > 0)).where(F.forall(vector, lambda v: v.isNotNull()))
    rows = stored(rows.distinct(), "labelled-vectors")
    size = rows.groupBy(F.size(vector).alias("size")).agg(F.count("*").alias("count"), F.count_if("asks").alias("asks")).orderBy(F.desc("count"), "size").first()
    if size is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = rows.where(F.size(vector) == size["size"])
    shards, blocks = size["count"] // SHARD_ROWS + 1, size["asks"] // BLOCK_ROWS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    equal = W.partitionBy("vector", "label").orderBy("id")
    index = rows.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= max(positives + 1, negatives)).select("id", "label", "vector")
    index = stored(index.withColumn("shard", own(shards)), "vector-shards").withColumn("block", every(blocks))

    def search_positives(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            tree = _tree(held)
            for anchor, label, q in zip(asked["id"], asked["label"], asked["vector"]):
                near = tree.best(q, lambda ids, labels: (labels == label) & (ids != anchor), positives)
                out += [(anchor, id_, score) for score, id_ in near]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "score"])

    def search_negatives(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            tree = _tree(held)
            for anchor, label, q, scores in zip(asked["id"], asked["label"], asked["vector"], asked["scores"]):
                bounds, seen = tree.bounds(q), {}
                for positive in scores.tolist():
                    # Whole numbers, so that scores on the edge of the window are judged exactly.
                    least, most = -(-window[0] * positive // 100), window[1] * positive // 100
                    near = tree.best(q, lambda ids, labels: labels != label, negatives, least, most, bounds, seen)
                    out += [(anchor, positive, id_, score) for score, id_ in near]
        return pd.DataFrame(out, columns=["anchor_id", "positive_score", "negative_id", "score"])

    def search(asked: DataFrame, how, schema: str) -> DataFrame:
        dealt = asked.withColumn("block", own(blocks)).withColumn("shard", every(shards))
        return dealt.groupBy("shard", "block").cogroup(index.groupBy("shard", "block")).applyInPandas(how, schema)

    asked = rows.where("asks").select("id", "label", "vector")
    found = search(asked, search_positives, "anchor_id long, positive_id long, score long")
    paired = stored(_first(found, ["anchor_id"], "positive_id", positives).select("anchor_id", "positive_id", F.col("score").alias("positive_score")), "positives")
    windows = paired.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("scores"))
    found = search(asked.join(windows, "id"), search_negatives, "anchor_id long, positive_score long, negative_id long, score long")
    best = _first(found, ["anchor_id", "positive_score"], "negative_id", negatives)
    return paired.join(best, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))
