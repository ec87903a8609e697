"""Near-duplicate documents by the similarity of their word shingles, found with MinHash and odd sketches.

- Each distinct set of shingles gets ``BANDS * BAND_ROWS`` MinHash samples. Two sets at the required
  similarity agree on all samples of at least one band, but for about one pair in a million.
- Sets that share a band form candidate groups. A group is joined through the smallest set of each band's bucket,
  so the number of links grows with the number of sets, not of pairs.
- The samples are also folded into an odd sketch: a bitmap that holds for each position whether an odd number of samples fell
  on it. Equal samples cancel out when two sketches are combined by XOR, so the remaining bits tell how many samples
  differ. Only pairs in reach of the required similarity are compared on their full sets.
- Within a group only sets that are not yet linked are compared, and links are reported as stars.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardiolake.llm.common import components, ready, stored
from cardiolake.llm.simhash import row_hash
from cardiolake.tables import read_table

BANDS, BAND_ROWS = 36, 7
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
_RNG = np.random.default_rng(12)
FACTORS = _RNG.integers(0, 1 << 32, SAMPLES, np.uint32) | np.uint32(1)
PLACES = _RNG.integers(0, 1 << 64, SAMPLES, np.uint64)
BLOCK_SETS = 5000
BLOCK_SHINGLES = 4_000_000
DEALS = 3
SIGNED = "id long, row long, set binary, n long, bands array<long>, sketch binary"


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingle_set(text: bytes, words: int = 3) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles; of a shorter text, one hash of all its words."""
    parts = text.lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if len(parts) < words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(parts), 7)] if parts else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts))
    joined = np.zeros(len(parts) - words + 1, np.uint64)
    for i in range(words):
        joined = _mixed(joined + hashes[i : i + len(joined)])
    return np.unique(joined)


def set_digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (short[at : at + 4096] * FACTORS[:, None]).min(axis=1), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> bytes:
    """Parity of the number of samples at each of ``SKETCH_BITS`` positions."""
    at = _mixed(samples.astype(np.uint64) ^ PLACES) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(at.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def most_bits(percent: int, deviations: float = 5.5) -> int:
    """How many bits the sketches of two sets may differ in if their similarity is ``percent``, but for chance."""
    differ = 1 - percent / 100
    keep = np.exp(-4 * differ * SAMPLES / SKETCH_BITS)
    share = (1 - keep) / 2
    spread = np.sqrt(SKETCH_BITS * share * (1 - share) + (2 * keep) ** 2 * SAMPLES * differ * (1 - differ))
    return int(np.ceil(SKETCH_BITS * share + deviations * spread))


def linked_sets(sets: list[np.ndarray], sketches: np.ndarray, labels: np.ndarray, asks: np.ndarray, percent: int) -> np.ndarray:
    """The smallest row that each row is linked to, over links of rows that ask with any row.

    Rows with equal ``labels`` are linked already.
    """
    root = np.unique(labels, return_inverse=True)[1]
    first = np.full(root.max() + 1, len(root))
    np.minimum.at(first, root, np.arange(len(root)))
    root = first[root]
    size, limit = np.array([len(s) for s in sets]), most_bits(percent)
    # Shingles as small numbers, so that a set is a row of marks and an intersection a count of them.
    numbers = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(size)[:-1])
    marks = np.zeros(max(int(n.max()) for n in numbers) + 1, np.int32)
    for i in np.flatnonzero(asks):
        open_ = np.flatnonzero((root != root[i]) & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])))
        near = open_[np.bitwise_count(sketches[open_] ^ sketches[i]).sum(axis=1) <= limit]
        if not len(near):
            continue
        marks[numbers[i]] = 1
        both = np.add.reduceat(marks[np.concatenate([numbers[j] for j in near])], np.r_[0, np.cumsum(size[near])[:-1]])
        marks[numbers[i]] = 0
        linked = near[100 * both >= percent * (size[near] + size[i] - both)]
        if len(linked):
            roots = np.append(root[linked], root[i])
            root[np.isin(root, roots)] = roots.min()
    return root


def signatures(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Per document the digest ``set`` of its distinct shingles, the keys of its bands and its odd sketch."""
    columns = [c.split()[0] for c in SIGNED.split(", ")]

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for id_, row, text in zip(b["id"], b["row"], b["text"]):
                shingles = shingle_set(text or b"", words)
                if not len(shingles):
                    out.append((id_, row, None, 0, None, None))
                    continue
                samples = min_hashes(shingles)
                bands = [xxhash.xxh64_intdigest(band.tobytes(), i) for i, band in enumerate(samples.reshape(BANDS, BAND_ROWS))]
                out.append((id_, row, set_digest(shingles), len(shingles), np.array(bands, np.uint64).view(np.int64), odd_sketch(samples)))
            frame = pd.DataFrame(out, columns=columns)
            frame["id"] = b["id"].to_numpy() if len(b) else frame["id"]
            yield frame

    return keyed_texts(docs, text_col, F.col(id_col).cast("long").alias("id")).mapInPandas(sign, SIGNED)


def keyed_texts(docs: DataFrame, text_col: str, *others: Column) -> DataFrame:
    """Texts as bytes, with ``row``, a hash of the whole row."""
    return docs.select(*others, row_hash(docs).alias("row"), F.col(text_col).cast("binary").alias("text"))


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of one key at a time, from batches in order of the keys."""
    rest: list[pd.DataFrame] = []
    for b in batches:
        if not len(b):
            continue
        place = b.groupby(keys, sort=False).ngroup().to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(b)]
        for start, stop in zip(cuts, cuts[1:]):
            part = b.iloc[start:stop]
            if rest and any(rest[0][k].iloc[0] != part[k].iloc[0] for k in keys):
                yield pd.concat(rest)
                rest = []
            rest.append(part)
    if rest:
        yield pd.concat(rest)


def _compare(dealt: DataFrame, keys: list[str], words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the sets of each key; rows hold ``set``, ``label``, ``asks``, ``sketch`` and a ``text`` with that set."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"a": [], "b": []}, dtype=object)
        for g in _groups(batches, keys):
            g = g.sort_values("asks").drop_duplicates("set", keep="last")
            sets = [shingle_set(t, words) for t in g["text"]]
            sketches = np.frombuffer(b"".join(g["sketch"]), np.uint64).reshape(len(g), -1)
            root = linked_sets(sets, sketches, g["label"].to_numpy(), g["asks"].to_numpy(), percent)
            at, names = np.flatnonzero(root != np.arange(len(root))), g["set"].to_numpy()
            if len(at):
                yield pd.DataFrame({"a": names[at], "b": names[root[at]]})

    rows = dealt.select(*keys, "set", "label", "asks", "sketch", "text")
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(search, "a binary, b binary")


def _labelled(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Rows with ``label``, which is equal for sets that ``links`` connect."""
    group = components(links)
    return rows.drop("label").join(group.select(F.col("node").alias("set"), F.col("root").alias("first")), "set", "left").withColumn("label", F.coalesce("first", "set")).drop("first")


def set_links(sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that join all distinct sets of at least ``percent`` similarity: ``a``, ``b``.

    ``row`` names for each set one of the rows of ``texts`` that have it; only texts of candidates are read again.

    A candidate group that fits one task is compared there. A larger one is dealt to blocks, a few times
    anew, which links nearly all of it; then only the sets outside its largest linked part are compared with all
    blocks. So no task holds more than two blocks, and no link is left out.
    """
    keys = sets.select("set", F.posexplode("bands").alias("band", "key"))
    leaders = keys.groupBy("band", "key").agg(F.min("set").alias("leader"), F.count("*").alias("held")).where("held > 1")
    shared = keys.join(leaders, ["band", "key"]).where(F.col("set") != F.col("leader")).select(F.col("set").alias("a"), F.col("leader").alias("b")).distinct()
    group = components(stored(shared, "shared-bands"))
    group = group.select(F.col("node").alias("set"), "root").unionByName(group.select(F.col("root").alias("set"), "root").distinct()).distinct()
    blocks = F.ceil(F.greatest(F.count("*") / F.lit(BLOCK_SETS), F.sum("n") / F.lit(BLOCK_SHINGLES))).cast("int")
    sized = stored(group.join(sets.select("set", "n"), "set").groupBy("root").agg(blocks.alias("blocks")), "candidate-groups")
    members = sets.select("set", "n", "sketch", "row").join(group, "set").join(sized, "root")
    members = members.join(texts, "row").dropDuplicates(["row", "set"]).withColumn("label", F.col("set")).withColumn("asks", F.lit(True))
    own = lambda n, deal: F.pmod(F.xxhash64("set", F.lit(deal)), n).cast("int")
    found = stored(_compare(members.withColumn("block", own(F.col("blocks"), 0)), ["root", "block"], words, percent), "set-links")
    if sized.where("blocks > 1").isEmpty():
        return found

    large = stored(members.where("blocks > 1"), "large-groups")
    for deal in range(1, DEALS):
        dealt = _labelled(large, found).withColumn("block", own(F.col("blocks"), deal))
        found = found.unionByName(stored(_compare(dealt, ["root", "block"], words, percent), "set-links"))
    parts = stored(_labelled(large, found), "linked-parts")
    largest = parts.groupBy("root", "label").count().groupBy("root").agg(F.max_by("label", F.struct("count", "label")).alias("largest"))
    parts = parts.join(largest, "root")
    outside = parts.where(F.col("label") != F.col("largest"))
    asked = outside.groupBy("root").agg(blocks.alias("asked"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    held = parts.join(asked, "root").withColumn("block", own(F.col("blocks"), DEALS)).withColumn("part", every("asked")).withColumn("asks", F.lit(False))
    asks = outside.join(asked, "root").withColumn("part", own(F.col("asked"), DEALS)).withColumn("block", every("blocks"))
    last = _compare(held.unionByName(asks), ["root", "block", "part"], words, percent)
    return found.unionByName(stored(last, "set-links"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of distinct shingles of ``words`` words share at least
    ``percent`` of their union. ``component_id`` is the smallest id reachable over links, the document's own included;
    ``kept`` marks the documents that have it as their id. A text with fewer words has one shingle of all of them; one without
    words (null, empty or white space) has none and is linked with nothing. Repeated rows are linked like other
    equal texts, each with a row of its own. Rows without an id are linked too; a group of such rows only has a null
    ``component_id``. Texts may have any length. Other columns are ignored. An empty table gives no rows.
    """
    ready(docs.sparkSession)
    rows = stored(signatures(docs, id_col, text_col, words), "shingle-sets")
    # Rows with one set have equal signatures, so any of them will do.
    same = [F.any_value(c).alias(c) for c in ("n", "bands", "sketch")]
    first = stored(rows.where(F.col("set").isNotNull()).groupBy("set").agg(F.min("id").alias("least"), F.min("row").alias("row"), *same), "distinct-sets")
    group = components(set_links(first, keyed_texts(docs, text_col), words, percent))
    named = first.join(group.select(F.col("node").alias("set"), "root"), "set", "left").select("set", "least", F.coalesce("root", "set").alias("root"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = named.join(least, "root").select("set", "component_id")
    out = rows.select("id", "set", F.col("n").alias("n_shingles")).join(labels, "set", "left")
    component = F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select("id", "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 85 % of their distinct three-word shingles."""
    groups = similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=85)
    return groups.withColumnRenamed("id", "doc_id")
