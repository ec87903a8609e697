"""Exact removal of passages that repeat across documents.

A byte of a document goes when a string of ``WINDOW`` bytes covers it that also starts in
a document with a smaller id. The full suffix array of a corpus would take many times the
corpus; here only suffixes that can matter are sorted:

1. Every window has an *anchor*: the ``ANCHOR``-byte string in it with the smallest hash.
   Equal windows have equal anchors, and neighbouring windows mostly share theirs, so one
   document of n bytes has about n/14 anchors. Blocks of documents send the hashes of their
   anchors to hash buckets, which answer with one bit each: is this anchor seen elsewhere?
2. For shared anchors a block sends the text around them, once per distinct text. In each
   bucket the window suffixes are put in order by a merge sort whose comparisons find the
   common length of two suffixes by binary search over prefix polynomial hashes. Equal
   neighbours are verified byte by byte, and the smallest document id of each run of equal
   windows decides. The answer is one bit per window.
3. Blocks mark the covered bytes and cut them out.

Texts are shuffled once, into blocks by id; all three passes read that same shuffle. Copies
within a block are merged before anything is sent, so a passage that many documents share
costs each bucket one entry per block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardiolake.llm.common import parts_for, ready
from cardiolake.tables import read_table

WINDOW = 50
ANCHOR = 24
SPREAD = WINDOW - ANCHOR + 1  # anchor places within one window, and most windows with one anchor
WIDTH = 80  # bytes kept around an anchor: WINDOW + SPREAD - 1, rounded up to whole 8-byte words
SEGMENT = 1 << 17
RANGES = 8  # parts of a bucket that are unpacked one after the other
SORTED_TEXTS = 16_000  # texts whose suffixes are sorted at a time
NO_ID = np.iinfo(np.int64).max

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

BLOCK_SCHEMA = "block int, bucket int, step int, data binary"
CONTEXT_SCHEMA = "block int, bucket int, data array<binary>"
RESULT_SCHEMA = "document {document}, n_bytes long, kept binary, spans array<struct<start:long,end:long>>"


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def find_anchors(data: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: anchor place, first and last window start, anchor hash.

    ``valid`` marks the places where a window starts that lies within one document.
    """
    up, down = _powers(BASE, SEGMENT + WINDOW), _powers(BASE_INVERSE, SEGMENT + WINDOW)
    found = []
    for at in range(0, max(0, len(data) - WINDOW + 1), SEGMENT):
        part = data[at : at + SEGMENT + WINDOW - 1]
        n = len(part) - ANCHOR + 1
        prefix = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=prefix[1:])
        key = _mix((prefix[ANCHOR:] - prefix[:-ANCHOR]) * down[:n])
        # The smallest hash of each window, and by the low bits the leftmost place that has it.
        least = (key & np.uint64(0xFFFFFFFFFF000000)) | np.arange(n, dtype=np.uint64)
        width = 1
        while 2 * width <= SPREAD:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if SPREAD > width:
            least = np.minimum(least[: width - SPREAD], least[SPREAD - width :])
        starts = np.flatnonzero(valid[at : at + len(least)])
        if not len(starts):
            continue
        place = (least[starts] & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)])
        last = np.r_[first[1:], len(starts)] - 1
        # The smallest hashes crowd near zero; mixed once more, they spread evenly over the buckets.
        found.append((place[first] + at, starts[first] + at, starts[last] + at, _mix(key[place[first]])))
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


class Block:
    """The documents of one block as one byte array, with their anchors."""

    def __init__(self, ids: pd.Series, texts: pd.Series):
        self.ids = np.array([NO_ID if pd.isna(i) else int(i) for i in ids], np.int64)
        raw = [bytes(t) if t is not None else b"" for t in texts]
        self.ends = np.cumsum([len(t) for t in raw], dtype=np.int64)
        self.starts = self.ends - np.array([len(t) for t in raw], np.int64)
        self.data = np.frombuffer(b"".join(raw), np.uint8)
        valid = np.ones(len(self.data), bool)
        for start, end in zip(self.starts, self.ends):
            valid[max(start, end - WINDOW + 1) : end] = False
        self.place, self.first, self.last, self.key = find_anchors(self.data, valid)
        self.doc = self.ids[np.searchsorted(self.ends, self.place, side="right")]

    def anchor_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchor hashes in order, the hash each run has, and which have several documents."""
        keys, of = np.unique(self.key, return_inverse=True)
        low, high = np.full(len(keys), NO_ID), np.full(len(keys), np.iinfo(np.int64).min)
        np.minimum.at(low, of, self.doc)
        np.maximum.at(high, of, self.doc)
        return keys, of, low < high

    def contexts(self, shared: np.ndarray) -> tuple[np.ndarray, "Contexts", np.ndarray]:
        """Runs whose anchor is shared, their distinct texts, and the text each run has."""
        runs = np.flatnonzero(shared)
        padded = np.concatenate([self.data, np.zeros(WIDTH, np.uint8)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[self.first[runs]]
        length = self.last[runs] - self.first[runs] + WINDOW
        rows[np.arange(WIDTH) >= length[:, None]] = 0
        all_runs = Contexts(self.key[runs], (self.place - self.first)[runs].astype(np.uint8), length.astype(np.uint8), self.doc[runs], rows)
        order, of, heads = all_runs.classes()
        least = np.minimum.reduceat(all_runs.doc[order], heads) if len(order) else all_runs.doc
        distinct = all_runs.take(order[heads]) if len(order) else all_runs
        distinct.doc = least
        return runs, distinct, of


class Contexts:
    """Texts around anchors: hash of the anchor, its place in the text, text length, document, text."""

    def __init__(self, key, place, length, doc, rows):
        self.key, self.place, self.length, self.doc, self.rows = key, place, length, doc, rows

    def take(self, which) -> "Contexts":
        return Contexts(self.key[which], self.place[which], self.length[which], self.doc[which], self.rows[which])

    def classes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An order that puts equal texts together, the class of each text, and where classes begin."""
        words = np.ascontiguousarray(self.rows).view(np.uint64)
        hashed = self.place.astype(np.uint64) * np.uint64(256) + self.length
        for i in range(words.shape[1]):
            hashed = _mix(hashed * BASE + words[:, i])
        order = np.lexsort((hashed, self.key))
        if not len(order):
            return order, order, order
        x, y = order[1:], order[:-1]
        new = (self.key[x] != self.key[y]) | (hashed[x] != hashed[y])
        same = np.flatnonzero(~new)
        # Equal hashes count only where the texts are equal too.
        x, y = x[same], y[same]
        new[same] = (self.place[x] != self.place[y]) | (self.length[x] != self.length[y])
        for i in range(words.shape[1]):
            new[same] |= words[x, i] != words[y, i]
        new = np.r_[True, new]
        of = np.empty(len(order), np.int64)
        of[order] = np.cumsum(new) - 1
        return order, of, np.flatnonzero(new)

    def pack(self) -> bytes:
        parts = (self.key, self.doc, self.place, self.length, self.rows)
        return zstandard.ZstdCompressor(level=3).compress(b"".join(np.ascontiguousarray(p).tobytes() for p in parts))

    def pack_ranges(self, bucket: int, buckets: int) -> list[bytes]:
        """The texts of one bucket in ``RANGES`` packets by anchor hash; ``key`` is in ascending order."""
        edges = np.searchsorted(_bucket_of(self.key, buckets * RANGES) - bucket * RANGES, np.arange(RANGES + 1))
        return [self.take(slice(a, b)).pack() for a, b in zip(edges, edges[1:])]

    @staticmethod
    def unpack(blob: bytes) -> "Contexts":
        raw = zstandard.ZstdDecompressor().decompress(blob)
        n, at = len(raw) // (18 + WIDTH), 0
        out = []
        for kind, size in ((np.uint64, 8), (np.int64, 8), (np.uint8, 1), (np.uint8, 1), (np.uint8, WIDTH)):
            out.append(np.frombuffer(raw, kind, n * size // kind().itemsize, at))
            at += n * size
        key, doc, place, length, rows = out
        return Contexts(key, place, length, doc, rows.reshape(n, WIDTH))


class Suffixes:
    """Suffixes of rows of text, compared through prefix polynomial hashes."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.width = rows.ravel(), rows.shape[1]
        up = _powers(BASE, self.width)
        self.prefix = np.zeros((len(rows), self.width + 1), np.uint64)
        np.cumsum(rows * up, axis=1, out=self.prefix[:, 1:])
        self.prefix, self.down = self.prefix.ravel(), _powers(BASE_INVERSE, self.width)

    def _hash(self, row, start, length):
        at = row * (self.width + 1) + start
        return (self.prefix[at + length] - self.prefix[at]) * self.down[start]

    def common(self, row_a, start_a, row_b, start_b) -> np.ndarray:
        """Common length of suffix pairs, at most ``WINDOW``, by binary search over hashes."""
        low, high = np.zeros(len(row_a), np.int64), np.full(len(row_a), WINDOW, np.int64)
        while (low < high).any():
            mid = (low + high + 1) // 2
            equal = self._hash(row_a, start_a, mid) == self._hash(row_b, start_b, mid)
            low, high = np.where(equal, mid, low), np.where(equal, high, mid - 1)
        return low

    def before(self, row_a, start_a, row_b, start_b, or_equal) -> np.ndarray:
        """Whether the first suffix of each pair comes before the second, or may stand there if equal."""
        n = self.common(row_a, start_a, row_b, start_b)
        stop = np.minimum(n, WINDOW - 1)
        a, b = self.rows[row_a * self.width + start_a + stop], self.rows[row_b * self.width + start_b + stop]
        return np.where(n == WINDOW, or_equal, a < b)

    def equal_bytes(self, row_a, start_a, row_b, start_b) -> np.ndarray:
        views = np.lib.stride_tricks.sliding_window_view(self.rows, WINDOW)
        return (views[row_a * self.width + start_a] == views[row_b * self.width + start_b]).all(axis=1)


def sort_suffixes(text: Suffixes, row: np.ndarray, start: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Bottom-up merge sort of suffixes within their groups; ``group`` is in ascending order.

    A merge finds each suffix's place in the neighbouring run by binary search, for all runs
    at once. Suffixes whose group does not reach across the border of two runs stay in place.
    """
    n = len(row)
    order = np.arange(n)
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    number = np.cumsum(np.r_[True, group[1:] != group[:-1]]) - 1
    begin, end = edges[number], edges[number + 1]
    half = 1
    while half < n:
        mids = np.arange(half, n, 2 * half)
        mids = mids[group[mids - 1] == group[mids]]
        if len(mids):
            lows, highs = np.maximum(begin[mids], mids - half), np.minimum(end[mids], mids + half)
            sizes = highs - lows
            at = np.repeat(lows - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
            mid, low, high = (np.repeat(x, sizes) for x in (mids, lows, highs))
            left = at < mid
            first = np.where(left, mid, low)
            lo, hi = first.copy(), np.where(left, high, mid)
            while len(open_ := np.flatnonzero(lo < hi)):
                probe = (lo[open_] + hi[open_]) // 2
                p, q = order[probe], order[at[open_]]
                # Equal suffixes of the left run stay before those of the right run.
                goes = text.before(row[p], start[p], row[q], start[q], ~left[open_])
                lo[open_] = np.where(goes, probe + 1, lo[open_])
                hi[open_] = np.where(goes, hi[open_], probe)
            to = np.where(left, at, at - (mid - low)) + (lo - first)
            order[to] = order[at]
        half *= 2
    return order


def repeated_windows(all_: Contexts) -> np.ndarray:
    """For each text a bit per window: does the window also start in a smaller document?"""
    bits = np.zeros(len(all_.key), np.uint32)
    if not len(bits):
        return bits
    order_of_texts, of, heads = all_.classes()
    ends = np.r_[heads[1:], len(order_of_texts)]
    distinct = all_.take(order_of_texts[heads])
    least = np.minimum.reduceat(all_.doc[order_of_texts], heads)
    windows = distinct.length.astype(np.int64) - WINDOW + 1
    every = ((np.uint64(1) << windows.astype(np.uint64)) - np.uint64(1)).astype(np.uint32)
    # An anchor with one text: the whole text is repeated or none of it. Classes lie in order of the anchor.
    bits[:] = np.where(least[of] < all_.doc, every[of], 0)
    alone = np.r_[True, distinct.key[1:] != distinct.key[:-1]] & np.r_[distinct.key[1:] != distinct.key[:-1], True]
    rest = np.flatnonzero(~alone)
    if not len(rest):
        return bits
    slices, at = [], 0
    borders = np.flatnonzero(np.r_[distinct.key[rest][1:] != distinct.key[rest][:-1], True]) + 1
    for border in borders:  # whole groups of anchors, some texts at a time, bound the memory
        if border - at >= SORTED_TEXTS or border == len(rest):
            slices.append(rest[at:border])
            at = border
    for part in slices:
        text = Suffixes(distinct.rows[part])
        count = windows[part]
        row = np.repeat(np.arange(len(part)), count)
        start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        anchor = np.cumsum(np.r_[True, distinct.key[part][1:] != distinct.key[part][:-1]])
        group = anchor[row] * 64 + distinct.place[part][row] - start
        by_group = np.argsort(group, kind="stable")
        row, start, group = row[by_group], start[by_group], group[by_group]
        order = sort_suffixes(text, row, start, group)
        row, start = row[order], start[order]
        new = np.r_[True, group[1:] != group[:-1]]
        near = np.flatnonzero(~new)
        equal = text.common(row[near], start[near], row[near - 1], start[near - 1]) == WINDOW
        new[near] = ~equal
        near = near[equal]
        new[near] = ~text.equal_bytes(row[near], start[near], row[near - 1], start[near - 1])
        runs = np.flatnonzero(new)
        smallest = np.full((len(part), SPREAD), NO_ID)
        smallest[row, start] = np.minimum.reduceat(least[part[row]], runs)[np.cumsum(new) - 1]
        # Texts of one class stand together in ``order``, and so do those of this slice.
        held = order_of_texts[heads[part[0]] : ends[part[-1]]]
        held = held[~alone[of[held]]]
        at = np.searchsorted(part, of[held])
        for j in range(SPREAD):
            bits[held] |= (smallest[at, j] < all_.doc[held]).astype(np.uint32) << np.uint32(j)
    return bits


def _bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)


def _in_buckets(keys: np.ndarray, buckets: int):
    """Slices of ascending ``keys`` by bucket; the top bits of a hash name its bucket."""
    edges = np.searchsorted(_bucket_of(keys, buckets), np.arange(buckets + 1))
    return ((b, slice(edges[b], edges[b + 1])) for b in range(buckets) if edges[b] < edges[b + 1])


def _in_order(texts: pd.DataFrame) -> pd.DataFrame:
    """The documents of a block in an order of their own: a shuffle may deliver them in another one each time."""
    keys = [(NO_ID if pd.isna(i) else int(i), t or b"") for i, t in zip(texts["id"], texts["text"])]
    return texts.iloc[sorted(range(len(keys)), key=keys.__getitem__)].reset_index(drop=True)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["block", "bucket", "step", "data"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 3 << 20, bucket_bytes: int = 8 << 20) -> DataFrame:
    """Cut bytes that repeat from documents with smaller ids; one row per input row.

    Result: ``document`` (the input row as it was), ``n_bytes``, ``kept`` (remaining bytes) and
    ``spans`` (removed byte ranges, end excluded). Null texts count as empty. A row without an
    id counts as after all others. Rows with the same id never remove each other's text.

    One task holds a block of ``block_bytes`` of text, or the anchors of ``bucket_bytes``. A
    block sends one small row to each bucket, so for corpora beyond tens of terabytes raise
    both with the executors' memory.
    """
    ready(docs.sparkSession)
    blocks, buckets = parts_for(docs, text_col, block_bytes), parts_for(docs, text_col, bucket_bytes)
    texts = docs.select(
        F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(blocks)).cast("int").alias("block"),
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"),
        F.struct(*[docs[c] for c in docs.columns]).alias("document"),
    )
    by_block = texts.groupBy("block")

    def send_anchors(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _in_order(pdf)
        keys, _, several = Block(pdf["id"], pdf["text"]).anchor_keys()
        block = int(pdf["block"].iloc[0])
        # The low 40 bits tell keys of one bucket apart; a rare clash only sends more text.
        return _frame([(block, b, 1, keys[s].view(np.uint8).reshape(-1, 8)[:, :5].tobytes() + np.packbits(several[s]).tobytes()) for b, s in _in_buckets(keys, buckets)])

    def answer_anchors(pdf: pd.DataFrame) -> pd.DataFrame:
        keys, several = [], []
        for data in pdf["data"]:
            n = len(data) * 8 // 41
            wide = np.zeros((n, 8), np.uint8)
            wide[:, :5] = np.frombuffer(data, np.uint8, 5 * n).reshape(n, 5)
            keys.append(wide.view(np.uint64).ravel())
            several.append(np.unpackbits(np.frombuffer(data, np.uint8, offset=5 * n), count=n).astype(bool))
        _, of, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        shared = (count > 1) | (np.bincount(of, np.concatenate(several), len(count)) > 0)
        ends = np.cumsum([len(k) for k in keys])
        return _frame([(block, bucket, 2, np.packbits(s).tobytes()) for block, bucket, s in zip(pdf["block"], pdf["bucket"], np.split(shared[of], ends[:-1]))])

    def shared_runs(texts_: pd.DataFrame, answers: pd.DataFrame):
        block = Block(texts_["id"], texts_["text"])
        keys, of, _ = block.anchor_keys()
        shared = np.zeros(len(keys), bool)
        bits = dict(zip(answers["bucket"], answers["data"]))
        for b, s in _in_buckets(keys, buckets):
            shared[s] = np.unpackbits(np.frombuffer(bits[b], np.uint8), count=s.stop - s.start)
        return block, *block.contexts(shared[of])

    def send_contexts(texts_: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(texts_) or not len(answers):
            return pd.DataFrame({"block": [], "bucket": [], "data": []})
        texts_ = _in_order(texts_)
        _, _, distinct, _ = shared_runs(texts_, answers)
        number = int(texts_["block"].iloc[0])
        rows = [(number, b, distinct.take(s).pack_ranges(b, buckets)) for b, s in _in_buckets(distinct.key, buckets)]
        return pd.DataFrame(rows, columns=["block", "bucket", "data"])

    def answer_contexts(pdf: pd.DataFrame) -> pd.DataFrame:
        answers: list[list[np.ndarray]] = [[] for _ in range(len(pdf))]
        for i in range(RANGES):  # equal anchors lie in one range, so each is answered on its own
            parts = [Contexts.unpack(packets[i]) for packets in pdf["data"]]
            ends = np.cumsum([len(p.key) for p in parts])
            every = Contexts(*(np.concatenate([getattr(p, k) for p in parts]) for k in ("key", "place", "length", "doc", "rows")))
            del parts
            for own, bits in zip(answers, np.split(repeated_windows(every), ends[:-1])):
                own.append(bits)
        pack = zstandard.ZstdCompressor(level=3).compress
        return _frame([(block, bucket, 4, pack(np.concatenate(own).tobytes())) for block, bucket, own in zip(pdf["block"], pdf["bucket"], answers)])

    def cut(texts_: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(texts_):
            return pd.DataFrame({"document": [], "n_bytes": [], "kept": [], "spans": []})
        texts_ = _in_order(texts_)
        block, runs, distinct, of = shared_runs(texts_, answers[answers["step"] == 2])
        bits = np.zeros(len(distinct.key), np.uint32)
        replies = answers[answers["step"] == 4]
        replies = dict(zip(replies["bucket"], replies["data"]))
        for b, s in _in_buckets(distinct.key, buckets):
            bits[s] = np.frombuffer(zstandard.ZstdDecompressor().decompress(replies[b]), np.uint32)
        count = block.last[runs] - block.first[runs] + 1
        every = ((np.uint64(1) << count.astype(np.uint64)) - np.uint64(1)).astype(np.uint32)
        mine = np.where(block.doc[runs] > distinct.doc[of], every, bits[of]) if len(runs) else bits
        border = np.zeros(len(block.data) + 1, np.int32)
        for j in range(SPREAD):
            at = block.first[runs][(mine >> np.uint32(j)) & np.uint32(1) == 1] + j
            np.add.at(border, at, 1)
            np.add.at(border, at + WINDOW, -1)
        gone = np.cumsum(border[:-1]) > 0
        kept, spans = [], []
        for start, end in zip(block.starts, block.ends):
            own = gone[start:end]
            edge = np.flatnonzero(np.diff(np.r_[False, own, False].astype(np.int8)))
            kept.append(block.data[start:end][~own].tobytes())
            spans.append([{"start": int(a), "end": int(b)} for a, b in edge.reshape(-1, 2)])
        return pd.DataFrame({"document": texts_["document"], "n_bytes": block.ends - block.starts, "kept": kept, "spans": spans})

    anchors = by_block.applyInPandas(send_anchors, BLOCK_SCHEMA)
    marks = anchors.groupBy("bucket").applyInPandas(answer_anchors, BLOCK_SCHEMA)
    contexts = by_block.cogroup(marks.groupBy("block")).applyInPandas(send_contexts, CONTEXT_SCHEMA)
    repeats = contexts.groupBy("bucket").applyInPandas(answer_contexts, BLOCK_SCHEMA)
    schema = RESULT_SCHEMA.format(document=texts.schema["document"].dataType.simpleString())
    return by_block.cogroup(marks.unionByName(repeats).groupBy("block")).applyInPandas(cut, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of each row of ``documents``."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select(
        "document.doc_id", "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
