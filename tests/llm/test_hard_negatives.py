"""Hard negatives from the R-tree against a search of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardiolake.llm import hard_negatives

ROWS = "vec_id long, vector array<long>, label int, rank string"


def simple_negatives(rows: dict[int, tuple[list[int], int]], anchors: list[int], low: int = 80) -> list[tuple]:
    out = []
    for a in anchors:
        score = {i: sum(p * q for p, q in zip(v, rows[a][0])) for i, (v, _) in rows.items()}
        order = sorted(rows, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and rows[i][1] == rows[a][1]][:5]:
            fits = [i for i in order if rows[i][1] != rows[a][1] and low * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            out += [(a, p, n, i, score[p], score[i]) for n, i in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows,block_rows", [(50_000, 5_000), (150, 7)])
def test_all_pairs_agree(spark, monkeypatch, shard_rows, block_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(3)
    rows = {i: (rng.integers(-9, 10, 6).tolist(), int(rng.integers(3))) for i in range(-20, 500)}
    rows |= {1000 + i: (rows[100][0], i % 2) for i in range(100)}  # a vector that many rows share
    rows |= {2000: ([0] * 6, 1), 2001: ([2**20] * 6, 0)}
    odd = [(None, [1] * 6, 1), (5000, None, 1), (5001, [1] * 6, None), (5002, [1, None, 1, 1, 1, 1], 1), (5003, [1], 1), (5004, [], 1)]
    table = spark.createDataFrame([(i, v, l, "clash") for i, (v, l) in rows.items()] * 2 + [(*r, "") for r in odd], ROWS)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 25 == 0).collect()
    assert sorted(tuple(r) for r in got) == simple_negatives(rows, [i for i in rows if i % 25 == 0])


def test_boxes_bound_scores_and_are_left_out():
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.integers(-5, 6, (400, 4)) + 40 * np.eye(4, dtype=int)[i] for i in range(4)])
    tree = hard_negatives.RTree(np.arange(len(x)), np.zeros(len(x), int), x, leaf=16)
    q, seen = np.array([9, 0, 1, -2]), {}
    bounds = tree.bounds(q)
    score = tree.x @ q
    for at, (low, high) in enumerate(zip(*bounds[0])):
        assert low <= score[at * 16 : at * 16 + 16].min() and score[at * 16 : at * 16 + 16].max() <= high
    best = tree.best(q, lambda ids, labels: labels == 0, 5, bounds=bounds, seen=seen)
    assert best == sorted(((int(s), int(i)) for s, i in zip(x @ q, range(len(x)))), key=lambda r: (-r[0], r[1]))[:5]
    assert len(seen) < len(bounds[0][0]) / 2


def test_no_vectors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, [1, 2], 3, "")], ROWS)
    assert hard_negatives.mine_hard_negatives(alone, F.lit(True)).count() == 0
