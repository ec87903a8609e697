"""Approximate nearest neighbours with an inverted multi-index.

Unit vectors are cut into two halves and each half is quantised on its own, so ``k`` centroids a
half give ``k * k`` cells. A query visits cells in order of the summed distance of their two
centroids, taken from a heap, until the cells hold the wanted share of all vectors. Those
vectors are reranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from cardiolake.llm.common import ready, stored
from cardiolake.tables import read_table

GROUP_ROWS = 50_000
FOUND = "query_id long, vec_id long, score double"


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] + (centroids * centroids).sum(axis=1) - 2 * x @ centroids.T


def _centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    rng = np.random.default_rng(7)
    centroids = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        near = _distances(x, centroids).argmin(axis=1)
        centroids = np.stack([x[near == i].mean(axis=0) if (near == i).any() else centroids[i] for i in range(len(centroids))])
    return centroids


def visited_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> np.ndarray:
    """Cells in order of the summed distance of their centroids, until they hold ``wanted`` vectors."""
    a, b = np.argsort(first), np.argsort(second)
    heap, out, held = [(first[a[0]] + second[b[0]], 0, 0)], np.zeros(counts.shape, bool), 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        out[a[i], b[j]] = True
        held += counts[a[i], b[j]]
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return out


def deal(asked: DataFrame, index: DataFrame, salts: int, blocks: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``salt`` and ``block``: a query meets each indexed vector of its ``a`` in exactly one group."""
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    return asked.withColumn("block", own(blocks)).withColumn("salt", every(salts)), index.withColumn("salt", own(salts)).withColumn("block", every(blocks))


def nearest(vectors: DataFrame, queries, id_col: str = "vec_id", vector_col: str = "embedding", n: int = 5, k: int = 64, share: float = 0.5, least: int = 2000, sample_rows: int = 20_000) -> DataFrame:
    """The ``n`` nearest vectors by cosine of each row for which the condition ``queries`` holds.

    Result: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id. The
    centroids are fitted on at most ``sample_rows`` vectors; every vector is indexed. A query
    visits cells until they hold ``share`` of all vectors and at least ``least``. Rows without
    an id, and vectors that are null, zero, of another length than most, or hold null or
    non-finite numbers take no part. Of equal vectors only the ``n + 1`` smallest ids can be
    among the nearest, so no more are indexed.
    """
    spark = ready(vectors.sparkSession)
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & vector.isNotNull()).where(finite)
    size = rows.groupBy(F.size(vector).alias("size")).agg(F.count("*").alias("count"), F.count_if("asks").alias("asks")).orderBy(F.desc("count"), "size").first()
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size(vector) == size["size"])
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").collect()
    sample, half = _unit(np.array([r[0] for r in sample])), size["size"] // 2
    books = _centroids(sample[:, :half], k), _centroids(sample[:, half:], k)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                unit = _unit(np.stack(b["vector"]))
                b["a"], b["b"] = (_distances(x, c).argmin(axis=1) for x, c in zip((unit[:, :half], unit[:, half:]), books))
                yield b

    equal = W.partitionBy("vector").orderBy("id")
    distinct = rows.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= n + 1).select("id", "vector")
    index = stored(distinct.mapInPandas(assign, "id long, vector array<double>, a int, b int"), "vector-index")
    counts, total = np.zeros((len(books[0]), len(books[1])), np.int64), 0
    for r in index.groupBy("a", "b").count().collect():  # at most k * k cells
        counts[r["a"], r["b"]] = r["count"]
        total += r["count"]
    wanted, salts = max(least, int(share * total)), int(counts.sum(axis=1).max()) // GROUP_ROWS + 1
    blocks = size["asks"] // GROUP_ROWS + 1

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            unit = _unit(np.stack(b["vector"])) if len(b) else np.zeros((0, 2 * half))
            for id_, v, first, second in zip(b["id"], b["vector"], _distances(unit[:, :half], books[0]), _distances(unit[:, half:], books[1])):
                cells = visited_cells(first, second, counts, wanted)
                out += [(id_, v, int(a), np.flatnonzero(cells[a]).tolist()) for a in np.flatnonzero(cells.any(axis=1))]
            yield pd.DataFrame(out, columns=["id", "vector", "a", "cells"])

    def rerank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            ids, cells = held["id"].to_numpy(), held["b"].to_numpy()
            x = _unit(np.stack(held["vector"]))
            for at in range(0, len(asked), 256):
                part = asked.iloc[at : at + 256]
                q = _unit(np.stack(part["vector"]))
                near = q @ x.T
                for i, (query, own) in enumerate(zip(part["id"], part["cells"])):
                    visits = np.zeros(len(books[1]), bool)
                    visits[own] = True
                    open_ = np.flatnonzero(visits[cells] & (ids != query))
                    if len(open_) > n:
                        values = near[i, open_]
                        open_ = open_[values >= np.partition(values, -n)[-n] - 1e-9]
                    # Summed row by row, so that equal vectors get equal scores.
                    score = (x[open_] * q[i]).sum(axis=1)
                    best = np.lexsort((ids[open_], -score))[:n]
                    out += [(query, ids[open_[j]], score[j]) for j in best]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    asked = rows.where("asks").select("id", "vector").mapInPandas(probe, "id long, vector array<double>, a int, cells array<int>")
    asked, held = deal(asked, index, salts, blocks)
    found = asked.groupBy("a", "salt", "block").cogroup(held.groupBy("a", "salt", "block")).applyInPandas(rerank, FOUND)
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every row whose id is divisible by 50."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
