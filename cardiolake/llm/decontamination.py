"""Documents that hold benchmark items.

Windows as long as an item slide over the words of a document. The SimHash of a window's
five-word shingles is compared with that of the items through multi-index Hamming blocks:
fingerprints within the radius agree up to one bit in at least one block, so no such item is
missed. Candidates are verified by the exact similarity of the shingles, weighted by how often
each occurs. A window that shares too few shingles with all items of its length cannot be similar
to one of them; such windows are never fingerprinted. A text that is shorter than an item is
compared with it as a whole.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardiolake.llm.common import ready
from cardiolake.tables import read_table

# Words are runs of letters, digits and all bytes beyond ASCII, in lower case.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
RADIUS = 20
BLOCKS = RADIUS // 2 + 1
EDGES = [64 * i // BLOCKS for i in range(BLOCKS + 1)]


def _words(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def _shingles(words: list[bytes], k: int) -> list[int]:
    if len(words) < k:
        return [xxhash.xxh64_intdigest(b" ".join(words))] if words else []
    return [xxhash.xxh64_intdigest(b" ".join(words[i : i + k])) for i in range(len(words) - k + 1)]


def _signs(hashes: list[int]) -> np.ndarray:
    bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.astype(np.int32) * 2 - 1


def _prints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1, bitorder="little").view(np.uint64).ravel()


class ItemIndex:
    """Items with their shingles, and fingerprints by the value of each Hamming block."""

    def __init__(self, items: list[tuple[int, bytes]], k: int, similarity: float):
        self.k, self.similarity = k, similarity
        self.items = [(i, words, Counter(_shingles(words, k))) for i, text in items if (words := _words(text))]
        self.shingles: dict[int, set[int]] = defaultdict(set)  # lengths of the items that have a shingle
        for _, words, counts in self.items:
            for shingle in counts:
                self.shingles[shingle].add(len(words))
        self.lengths: dict[int, list[int]] = defaultdict(list)
        for n, (_, words, _) in enumerate(self.items):
            self.lengths[len(words)].append(n)
        self.vocabulary = {w for _, words, _ in self.items for w in words}
        self.widths = sorted({min(k, len(words)) for _, words, _ in self.items})
        self.prints = [int(_prints(_signs(list(c.elements())).sum(axis=0)[None])[0]) for _, _, c in self.items]
        self.blocks: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        for n, (value, (_, words, _)) in enumerate(zip(self.prints, self.items)):
            for b in range(BLOCKS):
                width = EDGES[b + 1] - EDGES[b]
                part = value >> EDGES[b] & (1 << width) - 1
                for near in (part, *(part ^ 1 << bit for bit in range(width))):
                    self.blocks[len(words), b, near].append(n)

    def find(self, text: bytes) -> dict[int, tuple[float, int]]:
        """Similar items of a text: number of the item, best similarity and first word of that window."""
        words = _words(text)
        known = np.fromiter(map(self.vocabulary.__contains__, words), np.int8, len(words))
        found: dict[int, tuple[float, int]] = {}
        for k in self.widths:
            for length, places in self._matches(words, known, k).items():
                size = length - k + 1
                if len(words) < length:
                    own = len(words) - k + 1
                    if len(places) >= self._least(own + size):
                        window = Counter(_shingles(words, k))
                        for n in self.lengths[length]:
                            both = (window & self.items[n][2]).total()
                            same = both / (own + size - both)
                            if same >= self.similarity:
                                found[n] = (same, 0)
                    continue
                for first, last in self._starts(places, size, len(words) - length):
                    hashes = _shingles(words[first : last + length], k)
                    total = np.r_[np.zeros((1, 64), np.int32), np.cumsum(_signs(hashes), axis=0)]
                    for at, value in enumerate(map(int, _prints(total[size:] - total[:-size]))):
                        near = {n for b in range(BLOCKS) for n in self.blocks.get((length, b, value >> EDGES[b] & (1 << EDGES[b + 1] - EDGES[b]) - 1), ())}
                        near = [n for n in near if (value ^ self.prints[n]).bit_count() <= RADIUS]
                        if near:
                            window = Counter(hashes[at : at + size])
                        for n in near:
                            both = (window & self.items[n][2]).total()
                            same = both / (2 * size - both)
                            if same >= self.similarity and same > found.get(n, (0, 0))[0]:
                                found[n] = (same, first + at)
        return found

    def _matches(self, words: list[bytes], known: np.ndarray, k: int) -> dict[int, list[int]]:
        """Places of the shingles that items have, by the length of those items."""
        places: dict[int, list[int]] = defaultdict(list)
        runs = np.zeros(len(words) + 1, np.int64)
        np.cumsum(known, out=runs[1:])
        for i in np.flatnonzero(runs[k:] - runs[:-k] == k).tolist():
            for length in self.shingles.get(xxhash.xxh64_intdigest(b" ".join(words[i : i + k])), ()):
                places[length].append(i)
        return places

    def _least(self, both_sizes: int) -> int:
        """Shingles that similar texts share at least, from the sum of their numbers of shingles."""
        return max(1, math.ceil(both_sizes * self.similarity / (1 + self.similarity) - 1e-9))

    def _starts(self, places: list[int], size: int, end: int) -> list[tuple[int, int]]:
        """Ranges of starts, up to ``end``, of windows with as many shared shingles as similarity takes."""
        least = self._least(2 * size)
        ranges: list[tuple[int, int]] = []
        for a, b in zip(places, places[least - 1 :]):
            first, last = max(0, b - size + 1), min(a, end)
            if first > last:
                continue
            if ranges and first <= ranges[-1][1] + 1:
                ranges[-1] = (ranges[-1][0], max(last, ranges[-1][1]))
            else:
                ranges.append((first, last))
        return ranges


def find_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text", shingle_words: int = 5, similarity: float = 0.8, items_per_pass: int = 50_000) -> DataFrame:
    """Every row as ``document`` with ``matches``: item, similarity and first word of the best window.

    Items are sent to the tasks in blocks of about ``items_per_pass``; each block reads the
    documents once. Null and empty texts hold nothing; items without words match nothing; items
    shorter than a shingle are compared as a whole.
    """
    spark = ready(docs.sparkSession)
    items = items.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).cast("binary").alias("text")).where("text is not null")
    passes = max(1, math.ceil(items.count() / items_per_pass))
    kind = "array<struct<item_id:long,similarity:double,first_word:long>>"
    out = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs[text_col].cast("binary").alias("text"), F.array().cast(kind).alias("matches"))
    for number in range(passes):
        block = [(r["item"], bytes(r["text"])) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).collect()]
        # Spark filters ahead of an inline(), and would run a deterministic search once more for that.
        search = F.pandas_udf(_search(block, shingle_words, similarity), kind).asNondeterministic()
        out = out.withColumn("matches", F.concat("matches", search("text")))
    return out.select("document", "matches")


def _search(block: list[tuple[int, bytes]], shingle_words: int, similarity: float):
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(block, shingle_words, similarity)
        for texts in batches:
            yield pd.Series([[{"item_id": index.items[n][0], "similarity": s, "first_word": at} for n, (s, at) in sorted(index.find(t or b"").items())] for t in texts], dtype=object)

    return search


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a ``benchmark`` item that it holds."""
    found = find_items(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select("document.doc_id", F.inline("matches"))
