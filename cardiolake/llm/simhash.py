"""Near-duplicate documents by SimHash fingerprints.

Fingerprints link when they differ in few bits; linked documents form groups. Pairs are found
without comparing everything with everything:

- equal fingerprints are merged first, so exact copies cost one entry;
- a fingerprint is cut into ``max_distance + 2`` blocks. A pair within the distance agrees on at
  least two of them, so it meets in the bucket of one pair of blocks;
- within a bucket a pivot distance table decides which pairs are compared: the table holds each
  fingerprint's Hamming distances to fixed reference fingerprints. By the triangle inequality
  two fingerprints within the distance differ by no more than it in any column, so one larger
  difference discards the pair. Survivors are verified bit by bit;
- a bucket reports each linked set as a star, never as all its pairs. A distributed star
  contraction joins the stars of all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardiolake.llm.common import components, ready, stored
from cardiolake.tables import read_table

HASH_SEED = 42
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, np.uint64)
MAX_LINKS = 4_000_000


def fingerprint(text: bytes, words: int = 3) -> int:
    """The 64-bit SimHash of the word shingles of a text; 0 for a text without words."""
    parts = text.lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not parts:
        return 0
    line = b" ".join(parts)
    if len(parts) <= words:
        return xxhash.xxh64_intdigest(line, HASH_SEED)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = [0, *ends[:-words].tolist()]
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts, (ends[words - 1 :] - 1).tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``id``, ``row`` (a hash of the whole row) and ``fingerprint`` of every document; a null text counts as empty."""
    ready(docs.sparkSession)

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            prints = np.array([fingerprint(t or b"", words) for t in b["text"]], np.uint64)
            yield pd.DataFrame({"id": b["id"], "row": b["row"], "fingerprint": prints.view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), row_hash(docs).alias("row"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInPandas(compute, "id long, row long, fingerprint long")


def row_hash(docs: DataFrame):
    """A hash over all columns, which tells apart rows that share an id."""
    return F.xxhash64(*[docs[c] for c in docs.columns])


def near_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one bucket as stars; rows are in order of the bucket's key."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    root = np.arange(len(prints))
    live, shift, found, held = root, 0, [], 0

    def merge():
        """Lower every linked pair to a common smallest root."""
        a, b = (np.concatenate(x) for x in zip(*found))
        while True:
            low = np.minimum(root[a], root[b])
            before = root.copy()
            for side in (a, b):
                np.minimum.at(root, root[side], low)
                np.minimum.at(root, side, low)
            while (root[root] != root).any():
                root[:] = root[root]
            if (root == before).all():
                return

    while True:
        shift += 1
        live = live[live + shift < len(prints)]
        live = live[keys[live] == keys[live + shift]]
        if not len(live):
            break
        a = live
        for pivot in range(len(PIVOTS)):
            a = a[np.abs(table[a, pivot] - table[a + shift, pivot]) <= distance]
        a = a[np.bitwise_count(prints[a] ^ prints[a + shift]) <= distance]
        if len(a):
            found.append((a, a + shift))
            held += len(a)
        if held > MAX_LINKS:
            merge()
            found, held = [], 0
    if found:
        merge()
    linked = np.flatnonzero(root != np.arange(len(root)))
    return prints[linked], prints[root[linked]]


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links that join all fingerprints within ``distance`` bits of each other: ``a``, ``b``."""
    ready(prints.sparkSession)
    blocks = distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    value = F.col("fingerprint")
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        for b in batches:
            k = b["key"].to_numpy()
            cut = int(np.searchsorted(k, k[-1])) if len(k) else 0  # the last bucket may go on in the next batch
            if cut:
                yield pairs(pd.concat([*rest, b.iloc[:cut]]))
                rest = []
            rest.append(b.iloc[cut:])
        if rest:
            yield pairs(pd.concat(rest))

    def pairs(b: pd.DataFrame) -> pd.DataFrame:
        x, y = near_links(b["key"].to_numpy(), b["fingerprint"].to_numpy().view(np.uint64), distance)
        return pd.DataFrame({"a": x.view(np.int64), "b": y.view(np.int64)})

    spread = prints.select(value, F.explode(keys).alias("key")).repartition("key").sortWithinPartitions("key")
    return spread.mapInPandas(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """The group of every document: ``id``, ``row``, ``fingerprint``, ``component_id`` and ``first_row``.

    ``component_id`` is the smallest id reachable over links, the document's own included;
    ``first_row`` is the hash of the row that has it. Texts without words share fingerprint 0 and
    are linked like others. Rows without an id are grouped too; a group of such rows only has a
    null ``component_id``.
    """
    rows = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    least = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("least")
    prints = stored(rows.groupBy("fingerprint").agg(least), "distinct-fingerprints")
    group = components(links(prints.select("fingerprint"), distance))
    named = prints.join(group, prints["fingerprint"] == group["node"], "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    of_group = named.groupBy("root").agg(F.min("least").alias("first"))
    labels = stored(named.join(of_group, "root").select("fingerprint", F.col("first.id").alias("component_id"), F.col("first.row").alias("first_row")), "fingerprint-groups")
    return rows.join(labels, "fingerprint").select("id", "row", "fingerprint", "component_id", "first_row")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest id stays, once."""
    groups = near_duplicates(docs, id_col, text_col, words, distance)
    first = groups.where((F.col("row") == F.col("first_row")) & F.col("id").eqNullSafe(F.col("component_id")))
    first = first.select(F.col("id").alias("_first_id"), F.col("row").alias("_first_row")).distinct()
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs[id_col].cast("long").alias("_id"), row_hash(docs).alias("_row"))
    kept = keyed.join(first, (F.col("_row") == F.col("_first_row")) & F.col("_id").eqNullSafe(F.col("_first_id")), "left_semi")
    return kept.dropDuplicates(["_row", "_id"]).select("document.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
