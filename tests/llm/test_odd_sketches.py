"""Near-duplicate groups of shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cardiolake.llm import odd_sketches

DOCS = "doc_id long, text string, n_shingles string"


def shingles(text: str | None, words: int = 3) -> frozenset:
    parts = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(tuple(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))) if parts else frozenset()


def simple_groups(rows: list[tuple], percent: int) -> list[tuple]:
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and root[i] != root[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    ids = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in set(root)}
    return sorted(((rows[i][0], len(sets[i]), ids[root[i]], rows[i][0] == ids[root[i]]) for i in range(len(rows))), key=repr)


def made_up_texts(n: int) -> list[tuple]:
    """Chains of copies with a few changed words, unrelated texts, and odd ones."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijklm", k=4))
    rows, text = [], [word() for _ in range(160)]
    for i in range(n):
        copy = list(text)
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(len(copy))] = word()
        rows.append((1000 - i, " ".join(copy)))
        if i % 10 == 9:
            text = copy
        if i % 60 == 59:
            text = [word() for _ in range(rng.randrange(20, 300))]
    odd = [None, "", " \t\n", "one", "One", "two words", "TWO  words", "two words two words two words", "é É", " ", "x " * 40_000, "x " * 30_000]
    return rows + [(2000 + i, t) for i, t in enumerate(odd)] + [(None, rows[0][1]), (None, "no id"), (2003, "one"), (2003, "one")]


@pytest.mark.parametrize("block_sets", [2000, 12])
def test_groups_match_all_pairs(spark, monkeypatch, block_sets):
    monkeypatch.setattr(odd_sketches, "BLOCK_SETS", block_sets)
    rows = made_up_texts(300)
    table = spark.createDataFrame([(*r, "clash") for r in rows], DOCS)
    got = odd_sketches.similar_documents(table, words=3, percent=85).collect()
    assert sorted((tuple(r) for r in got), key=repr) == simple_groups(rows, 85)


def test_sketches_tell_how_similar_sets_are():
    rng = np.random.default_rng(8)
    bits = {}
    for percent in (50, 85, 95):
        found = []
        for _ in range(60):
            pool = np.unique(rng.integers(0, 1 << 64, 400, np.uint64))
            own = round(len(pool) * (1 - percent / 100) / 2)
            a, b = (odd_sketches.odd_sketch(odd_sketches.min_hashes(s)) for s in (pool[own:], np.concatenate([pool[:own], pool[2 * own :]])))
            found.append(np.bitwise_count(np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)).sum())
        bits[percent] = found
    assert max(bits[95]) < np.median(bits[85]) < odd_sketches.most_bits(85) < np.median(bits[50])
    assert max(bits[85]) <= odd_sketches.most_bits(85)


def test_no_documents(spark):
    assert odd_sketches.similar_documents(spark.createDataFrame([], DOCS)).count() == 0
