"""Text quality from compression with two dictionaries.

One Zstandard dictionary is built from texts labelled good and one from texts labelled bad. A
text is closer to the class whose dictionary compresses it better: the difference of the two
compressed sizes, divided by their sum, becomes a probability through a logistic curve fitted
on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardiolake.llm.common import ready, stored
from cardiolake.tables import read_table

DICTIONARY_BYTES = 112_640
BLOCK = 4096  # texts are compressed in blocks, so that a dictionary counts as much at the end of a long text
LEVEL = 3
FOLDS = 5


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def scorer(self):
        """A function from the bytes of a text to its score."""
        good, bad = _compressor(self.good), _compressor(self.bad)

        def score(text: bytes) -> float:
            return float(1 / (1 + np.exp(-(self.slope * _difference(text, good, bad) + self.intercept))))

        return score


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def _difference(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """Compressed size with the bad less that with the good dictionary, over their sum."""
    a = b = 0
    for at in range(0, len(text), BLOCK):
        part = text[at : at + BLOCK]
        a += len(good.compress(part))
        b += len(bad.compress(part))
    return (b - a) / max(1, a + b)


def _dictionary(texts: list[bytes]) -> bytes:
    parts = [t[i : i + 2048] for t in texts for i in range(0, len(t), 2048)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:  # too few texts to choose from: they are the dictionary themselves
        return b"".join(parts)[-DICTIONARY_BYTES:]


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "label", sample_rows: int = 2000) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled texts of each class.

    The sample is the same for the same rows, whatever their order. Half of it makes the
    dictionaries, the other half the curve. Rows without a text or label are left out. Where
    ``labelled`` is a sample itself, its column ``class_rows`` tells how common each label is. With no
    labelled text of one class every text scores the share of good labels.
    """
    order = F.xxhash64(text_col)
    sides: dict[int, list[bytes]] = {}
    for label in (0, 1):
        rows = labelled.where(F.col(label_col) == label).where(F.length(text_col) > 0)
        rows = rows.select(order.alias("order"), F.col(text_col).cast("binary").alias("text"))
        sides[label] = [bytes(r["text"]) for r in rows.orderBy("order", "text").limit(sample_rows).collect()]
    if not sides[0] or not sides[1]:
        return QualityModel(b"", b"", 0.0, 30.0 if sides[1] else -30.0 if sides[0] else 0.0)
    rows = F.max("class_rows") if "class_rows" in labelled.columns else F.count("*")
    counts = {row[0]: row[1] for row in labelled.where(F.length(text_col) > 0).groupBy(label_col).agg(rows).collect()}
    good, bad = (_dictionary(sides[label][::2]) for label in (1, 0))
    tools = _compressor(good), _compressor(bad)
    x = np.array([_difference(t, *tools) for label in (0, 1) for t in sides[label][1::2] or sides[label]])
    y = np.concatenate([np.full(len(sides[label][1::2] or sides[label]), float(label)) for label in (0, 1)])
    weight = np.where(y == 1, counts[1] / max(1, (y == 1).sum()), counts[0] / max(1, (y == 0).sum()))
    return QualityModel(good, bad, *_logistic(x, y, weight / weight.mean()))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic fit by Newton's method."""
    scale = x.std() or 1.0
    a = np.c_[x / scale, np.ones(len(x))]
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        h = (a * (weight * p * (1 - p))[:, None]).T @ a + ridge * np.eye(2)
        step = np.linalg.solve(h, a.T @ (weight * (y - p)) - ridge * w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Every row as ``document`` with its ``score`` from 0 to 1; a null text scores like an empty one."""
    ready(docs.sparkSession)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs[text_col].cast("binary").alias("text"))
    score = F.pandas_udf(_scores(model), "double")
    return rows.select("document", score("text").alias("score"))


def _scores(model: QualityModel):
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for texts in batches:
            yield pd.Series([score(t or b"") for t in texts], dtype=float)

    return scores


def training_rows(docs: DataFrame, labels: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """A sample of the labelled documents outside the held-out fold: ``text``, ``label`` and ``class_rows``.

    It holds at most ``sample_rows`` distinct texts of each label, those with the smallest hashes;
    ``class_rows`` is the number of documents that have the label. Only ids and hashes are joined
    to the labels; texts are fetched for the sample alone.
    """
    known = labels.select("doc_id", F.col("quality").alias("label")).where("label in (0, 1)")
    keyed = docs.where(F.length("text") > 0).select("doc_id", "text", F.xxhash64("text").alias("key"))
    hashes = stored(keyed.where(~held_out("doc_id")).select("doc_id", "key").join(known, "doc_id").select("label", "key"), "labelled-hashes")
    sizes = {r["label"]: r for r in hashes.groupBy("label").agg(F.count("*").alias("rows"), F.approx_count_distinct("key").alias("texts")).collect()}
    chosen = hashes.where("false").distinct().withColumn("class_rows", F.lit(0).cast("long"))
    for label, size in sizes.items():
        # Hashes are spread evenly, so the smallest ones lie below a known bound; twice as many are looked at.
        bound = min((1 << 63) - 1, 2 * sample_rows * (1 << 64) // max(1, size["texts"]) - (1 << 63))
        smallest = hashes.where((F.col("label") == label) & (F.col("key") <= bound)).distinct().orderBy("key").limit(sample_rows)
        chosen = chosen.unionByName(smallest.withColumn("class_rows", F.lit(size["rows"]).cast("long")))
    sample = keyed.select("text", "key").join(F.broadcast(chosen), "key").dropDuplicates(["label", "key"])  # at most two samples
    return stored(sample.select("text", "label", "class_rows"), "labelled-texts")


def held_out(id_col: str):
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every row of ``documents``, learnt from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(training_rows(docs, read_table(spark, data_dir, "labels")))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("document.doc_id", held_out("document.doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
