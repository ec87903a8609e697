"""The trie of shared conversation openings against a brute-force version."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cardiolake.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def simple_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    words = lambda node: len(node[-1][1].split()) if node else 0
    parents = {n[:-1] for n in members if n}
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if n not in parents]
        saved = sum((len(members[n]) - 1) * words(n) for n in below)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("shard_turns", [3, 40, 10**6])
def test_nodes_match_brute_force(spark, monkeypatch, shard_turns):
    # The conversations are made up for this test: a hot one, hot openings, empty texts and one long conversation.
    monkeypatch.setattr(prefix_trie, "IDS_PER_CHUNK", 4)
    rng = random.Random(5)
    hot = [("user", "hello there"), ("assistant", "hi \t you\nall")]
    made = {c: [(rng.choice(["user", ""]), rng.choice(["a", "b b", "", " c  c c "])) for _ in range(rng.randrange(4))] for c in range(-3, 60)}
    made |= {c: hot for c in range(100, 140)} | {c: hot + [("user", str(c % 3))] for c in range(140, 170)}
    made[200] = hot * 150
    made[201] = hot * 149
    rows = [(c, None if i == 0 else i, role or None, text or None, "clash") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "no id", "")], TURNS)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = prefix_trie.trie_nodes(table, ids, shard_turns)
    assert got.columns == prefix_trie.NODES
    assert sorted((tuple(r) for r in got.collect()), key=repr) == simple_nodes(made)


def test_ties_and_repeated_rows(spark):
    # Made up for this test: equal turn numbers follow by role, repeated rows are repeated turns.
    rows = [(1, 0, "b", "x", ""), (1, 0, "a", "y", ""), (2, 0, "a", "y", ""), (2, 0, "b", "x", ""), (2, 0, "b", "x", "")]
    got = prefix_trie.trie_nodes(spark.createDataFrame(rows, TURNS))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == simple_nodes({1: [("a", "y"), ("b", "x")], 2: [("a", "y"), ("b", "x"), ("b", "x")]})


def test_no_conversations(spark):
    assert prefix_trie.trie_nodes(spark.createDataFrame([], TURNS)).count() == 0
