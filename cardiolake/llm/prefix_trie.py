"""The trie of conversations that begin alike, for packing shared openings once.

A node is a distinct sequence of first turns. Conversations travel as narrow rows: a path of one
16-byte digest a turn, and the words of each text. They are cut into ranges of (path, id), so that
each shard holds about the same number of conversations even if many are equal:

- the splitters between the ranges form a small trie, the skeleton, which every task knows. A node
  that lies in more than one shard is the beginning of a splitter, so it is in the skeleton;
- a shard is read in order with one open node per depth and finishes all its other nodes itself;
- of the skeleton's nodes each shard reports its part, and the parts are added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from cardiolake.llm.common import ready, stored

DIGEST = 16
SHARD_TURNS = 200_000
MAX_SHARDS = 4096
SAMPLES_PER_SHARD = 10
SPLITTER_TURNS = 256
IDS_PER_CHUNK = 50_000
ROWS = 5000
# ``top`` and ``depth`` name a node of the skeleton; for other nodes ``top`` names the parent, if that is in the skeleton.
PARTS = "kind string, top long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, words long, chunk long, ends string"
NODES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (a digest a turn, in order) and ``words`` (a count a turn) of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    held = rows.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return held.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths share from the start."""
    most, n = min(len(a), len(b)), 0
    while n < most and a[n : n + DIGEST] == b[n : n + DIGEST]:
        n += DIGEST
    return n // DIGEST


class Skeleton:
    """The trie of splitter paths. A node is named by the first splitter that begins with it, and its depth."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.tops: list[list[int]] = []
        for i, (path, _) in enumerate(splitters):
            shared = common_turns(path, splitters[i - 1][0]) if i else 0
            self.tops.append((self.tops[-1][: shared + 1] if i else [0]) + [i] * (len(path) // DIGEST - shared))

    def shard(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))

    def along(self, path: bytes, shard: int) -> list[int]:
        """Names of the skeleton's nodes on a path of this shard, from the root on."""
        best = [0]
        for i in (shard - 1, shard):
            if 0 <= i < len(self.splitters):
                best = max(best, self.tops[i][: common_turns(path, self.splitters[i][0]) + 1], key=len)
        return best


class _Node:
    __slots__ = ("top", "words", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "chunks", "waiting")

    def __init__(self, top: int | None, words: int, conv_id: int):
        self.top, self.words, self.conv_id = top, words, conv_id
        self.n_convs = self.n_children = self.n_leaves = self.saved = self.chunks = 0
        self.ends = None
        self.waiting: list[tuple] = []


def _walk(rows: Iterator[tuple[int, bytes, list[int], int]], skeleton: Skeleton) -> Iterator[tuple]:
    """Rows of ``PARTS`` from conversations in order of shard, path and id."""
    open_: list[_Node] = []
    before, now = b"", None

    def close(depth: int) -> Iterator[tuple]:
        """Finish the open nodes from the deepest up to ``depth``."""
        while len(open_) > depth:
            node, at = open_.pop(), len(open_)
            for child in node.waiting:
                yield (*child[:4], node.conv_id, *child[5:])
            if node.top is not None:
                if node.ends:
                    yield ends(node, at)
                yield ("part", node.top, at, node.conv_id, None, node.n_convs, node.n_children, node.n_leaves, node.saved, node.words, None, None)
                continue
            parent = open_[-1]
            leaves, saved = node.n_leaves or 1, node.saved + (node.n_convs - 1) * node.words
            digest = (node.ends or hashlib.sha256()).hexdigest()
            row = ("node", parent.top, at, node.conv_id, None, node.n_convs, node.n_children, leaves, saved, node.words, None, digest)
            parent.n_children += 1
            parent.n_leaves += leaves
            parent.saved += saved
            if parent.top is None:
                parent.waiting.append(row)  # until the parent's smallest member is known
            else:
                yield row

    def ends(node: _Node, depth: int) -> tuple:
        node.chunks += 1
        return ("ends", node.top, depth, None, None, None, None, None, None, None, now * (1 << 32) + node.chunks, ",".join(map(str, node.ends)))

    for shard, path, words, conv_id in rows:
        if shard != now:
            yield from close(0)
            before, now = b"", shard
        yield from close(common_turns(before, path) + 1)
        if len(open_) <= len(path) // DIGEST:
            tops = skeleton.along(path, shard)
            for depth in range(len(open_), len(path) // DIGEST + 1):
                open_.append(_Node(tops[depth] if depth < len(tops) else None, words[depth - 1] if depth else 0, conv_id))
        for node in open_:
            node.n_convs += 1
            node.conv_id = min(node.conv_id, conv_id)
        last = open_[-1]
        if last.top is None:
            if last.ends is None:
                last.ends = hashlib.sha256(str(conv_id).encode())
            else:
                last.ends.update(b",%d" % conv_id)
        else:
            last.ends = last.ends or []
            last.ends.append(conv_id)
            if len(last.ends) == IDS_PER_CHUNK:
                yield ends(last, len(open_) - 1)
                last.ends = []
        before = path
    yield from close(0)


def _framed(rows: Iterator[tuple], schema: str) -> Iterator[pd.DataFrame]:
    """Rows as data frames of bounded length; whole numbers may be missing."""
    fields = [f.split() for f in schema.split(", ")]
    out: list[tuple] = []

    def frame() -> pd.DataFrame:
        columns = list(zip(*out)) or [()] * len(fields)
        return pd.DataFrame({name: pd.array(c, "Int64") if kind == "long" else pd.Series(c, dtype=object) for (name, kind), c in zip(fields, columns)})

    for row in rows:
        out.append(row)
        if len(out) == ROWS:
            yield frame()
            out = []
    yield frame()


def _splitters(paths: DataFrame, shard_turns: int) -> list[tuple[bytes, int]]:
    """Bounds between shards of about equal size, from a bounded sample; any bounds give the same nodes."""
    total = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = min(MAX_SHARDS, total // shard_turns + 1)
    if shards == 1:
        return []
    start = F.substring("path", 1, DIGEST * SPLITTER_TURNS)
    sample = paths.orderBy(F.xxhash64("conv_id"), "conv_id").limit(shards * SAMPLES_PER_SHARD).select(start.alias("path"), "conv_id").collect()
    ordered = sorted((bytes(r.path), r.conv_id) for r in sample)
    return ordered[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD]


def _finish_skeleton(parts: list, skeleton: Skeleton) -> list[tuple]:
    """Subtree figures of the skeleton's nodes from their added parts, deepest first."""
    children: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
    least = {(p.top, p.depth): p.conv_id for p in parts}
    out = []
    for p in sorted(parts, key=lambda p: -p.depth):
        more = children[p.top, p.depth]
        leaves, saved = p.n_leaves + more[1] or 1, p.saved_tokens + more[2] + (p.n_convs - 1) * p.words
        parent = (skeleton.tops[p.top][p.depth - 1], p.depth - 1) if p.depth else None
        if parent:
            children[parent] = [a + b for a, b in zip(children[parent], (1, leaves, saved))]
        out.append((p.top, p.depth, p.conv_id, least.get(parent), p.n_convs, p.n_children + more[0], leaves, saved))
    return out


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations, with what sharing it saves.

    ``turns`` holds a row per turn (``conv_id``, ``turn``, ``role``, ``text``); ``conversations``
    may name further ids, whose conversations can be without turns. Result, per node:

    - ``conv_id``: the smallest member, a member being a conversation that begins with the node;
      ``parent_conv_id`` is that of the node one turn shorter (null for the root, at ``depth`` 0);
    - ``n_convs`` members, ``n_children``, and ``n_leaves``, the childless nodes at or below it;
    - ``saved_tokens``: over the nodes at or below it, the words of the last text times the members
      but one;
    - ``ends_sha256``: digest of the ids of members with no further turn, ascending, joined by commas.

    Null roles and texts are empty, and a null ``turn`` comes first; turns with equal numbers
    follow in order of role, then of a digest of the text. Repeated rows are repeated turns. Rows without ``conv_id``
    take no part. An empty table has no nodes, not even a root. Other columns are ignored. Texts
    may have any length, as only their digests are moved; the digests of one conversation are one row.
    """
    spark = ready(turns.sparkSession)
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    skeleton = Skeleton(_splitters(paths, shard_turns))
    shards = len(skeleton.splitters) + 1

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b["shard"] = [skeleton.shard(bytes(p), c) for p, c in zip(b["path"], b["conv_id"])]
            yield b

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((s, bytes(p), w, c) for b in batches for s, p, w, c in zip(b["shard"].tolist(), b["path"], b["words"], b["conv_id"].tolist()))
        return _framed(_walk(rows, skeleton), PARTS)

    placed = paths.mapInPandas(place, "conv_id long, path binary, words array<int>, shard int")
    dealt = placed.repartition(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
    parts = stored(dealt.mapInPandas(walk, PARTS), "trie-parts")

    # No larger than the skeleton, whatever the number of conversations.
    added = parts.where("kind = 'part'").groupBy("top", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("words").alias("words"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).collect()
    schema = "top long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    tops = spark.createDataFrame(_finish_skeleton(added, skeleton), schema)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            now, state = None, None
            for b in batches:
                for top, depth, ids in zip(b["top"], b["depth"], b["ends"]):
                    if (top, depth) == now:
                        state.update(b"," + ids.encode())
                    else:
                        if now:
                            yield *now, state.hexdigest()
                        now, state = (top, depth), hashlib.sha256(ids.encode())
            if now:
                yield *now, state.hexdigest()

        return _framed(rows(), "top long, depth long, ends_sha256 string")

    # The ids of one node arrive as joined pieces, one after the other, and are hashed in that order.
    ends = parts.where("kind = 'ends'").select("top", "depth", "chunk", "ends").repartition("top", "depth").sortWithinPartitions("top", "depth", "chunk")
    ends = ends.mapInPandas(digest, "top long, depth long, ends_sha256 string")
    none = F.lit(hashlib.sha256().hexdigest())
    skeleton_nodes = tops.join(ends, ["top", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none)).select(NODES)
    parents = tops.select("top", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("_parent"))
    others = parts.where("kind = 'node'").withColumnRenamed("ends", "ends_sha256").join(F.broadcast(parents), ["top", "depth"], "left")
    return others.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent")).select(NODES).unionByName(skeleton_nodes)
