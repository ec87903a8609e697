"""Subword encoding and decoding with a SentencePiece vocabulary.

A text is cut into the pieces with the highest total score. No piece goes on past the end of a
word, so ordinary documents are encoded in stretches of whole words. Giant documents are cut into
chunks of equal length wherever that falls: every chunk yields a matrix with the best score from
each way to enter it to each way to leave it (how many characters a piece reaches over the
border). Such matrices combine by (max, +), which is associative: chunks are scored in parallel,
then spans of chunks, then the document. The combined scores fix the state at every border, and
each chunk then finds its own pieces independently.

Of several segmentations with the best score, the one with the longest last piece is taken, then
the longest piece before it, and so on. Matrices carry that order beside the scores, so a text
has the same pieces whether it is cut or not.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardiolake.llm.common import parts_for, ready, stored
from cardiolake.tables import read_table

SPACE = "▁"
GIANT_CHARS = 65_536
CHUNK_CHARS = 8_192
SPAN_CHUNKS = 256
CHUNK_FILE_BYTES = 4 << 20
LOOKAHEAD = 64  # characters of the next chunk that a piece may reach into
EXACT_CHARS = 500  # up to here the library's single-precision sums of scores are exact
# Model settings appended to the vocabulary file: best-scoring pieces, and no space put in front.
BEST_SCORE, NO_PREFIX = b"\x12\x02\x18\x01", b"\x1a\x02\x18\x00"
# The vocabulary gives a space of its own an extreme score, beyond what single precision can add
# to others; here it ranks just below the last piece, so that scores stay exact.
LONE_SPACE = b"\x0a\x03" + SPACE.encode() + b"\x15"
EXTREME_SCORE, SPACE_SCORE = struct.pack("<f", -1e9), struct.pack("<f", -32_000)
NEVER = -np.inf
BETWEEN_SPACES = re.compile(f"(?<={SPACE})(?={SPACE})")

_encoders: dict[str, "PieceEncoder"] = {}


def _stretches(text: str) -> Iterator[str]:
    """Cut a text at word starts into stretches of up to ``EXACT_CHARS``; a longer word stays whole.

    Every space begins a piece of its own, so spaces in a row are parted too.
    """
    for run in BETWEEN_SPACES.split(text) if 2 * SPACE in text else [text]:
        at = 0
        while at < len(run):
            end = run.rfind(SPACE, at + 1, at + EXACT_CHARS + 1) if len(run) - at > EXACT_CHARS else len(run)
            if end < 0:
                end = run.find(SPACE, at + 1)
            end = len(run) if end < 0 else end
            yield run[at:end]
            at = end


class PieceEncoder:
    """A vocabulary with its scores."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            vocabulary = f.read().replace(LONE_SPACE + EXTREME_SCORE, LONE_SPACE + SPACE_SCORE)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary + BEST_SCORE + NO_PREFIX)
        m, every = self.model, range(len(self.model))
        self.bytes = {int(m.id_to_piece(i)[3:-1], 16): i for i in every if m.is_byte(i)}
        self.pieces = {m.id_to_piece(i): (m.get_score(i), i) for i in every if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))}
        self.longest = max(map(len, self.pieces))
        single = "".join(re.escape(p) for p in self.pieces if len(p) == 1)
        self.unknown = re.compile(f"([^{single}])")
        self.unknown_score = -1e5

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        return self.encode_marked([t and SPACE + t.replace(" ", SPACE) for t in texts])

    def encode_marked(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of texts, or of parts between two piece borders, whose spaces are marked."""
        cut = [list(_stretches(t)) for t in texts]
        ids = iter(self.model.encode([s if len(s) <= EXACT_CHARS else "" for ss in cut for s in ss], num_threads=1))
        found = [[(s, next(ids)) for s in ss] for ss in cut]
        return [np.array([i for s, known in parts for i in (known or self._encode_long(s))], "<i4") for parts in found]

    def _encode_long(self, word: str) -> list[int]:
        """A very long word, in which characters outside the vocabulary become their bytes."""
        out: list[int] = []
        for i, part in enumerate(self.unknown.split(word)):
            out += [self.bytes[b] for b in part.encode()] if i % 2 else self._best_pieces(part)
        return out

    def _steps(self, text: str, at: int) -> Iterator[tuple[int, float]]:
        found = False
        for n in range(1, min(self.longest, len(text) - at) + 1):
            piece = self.pieces.get(text[at : at + n])
            if piece:
                found = found or n == 1
                yield n, piece[0]
        if not found:
            yield 1, self.unknown_score

    def _best_pieces(self, text: str) -> list[int]:
        """The best pieces of a text in double precision; all its characters are in the vocabulary."""
        best, back = [0.0] + [NEVER] * len(text), [0] * (len(text) + 1)
        for at in range(len(text)):
            for n, score in self._steps(text, at):
                if best[at] + score > best[at + n]:
                    best[at + n], back[at + n] = best[at] + score, at
        out, at = [], len(text)
        while at:
            out.append(self.pieces[text[back[at] : at]][1])
            at = back[at]
        return out[::-1]

    def transfer(self, text: str, length: int) -> np.ndarray:
        """Scores and order of the ways through a chunk of ``length`` characters, which ``text`` holds with what follows it.

        Row: characters at the start that the piece before takes. Column: characters after the
        end that the last piece takes. The first matrix has best scores, the second the place of
        each row among the rows of its column where scores are equal.
        """
        first, last = text.find(SPACE, 0, length), text.rfind(SPACE, 0, length)
        if first < 0:
            return self._ways(text, length)
        # A piece begins at every word start, so what lies between two of them is common to all ways.
        head, tail = self._ways(text[:first], first), self._ways(text[last:], length - last)
        return np.stack([head[0, :, :1] + tail[0, :1], np.broadcast_to(head[1, :, :1], head[1].shape)])

    def _ways(self, text: str, length: int) -> np.ndarray:
        k = self.longest
        rows = np.arange(k)
        best, order = np.full((length + k, k), NEVER), np.zeros((length + k, k), int)
        back = np.full((length + k, k), -1)
        best[rows, rows] = 0.0
        for at in range(length + k):
            order[at] = _places(np.where(back[at] < 0, -1, back[at] * k + order[back[at], rows]))
            for n, score in self._steps(text, at) if at < length else ():
                reached = best[at] + score
                better = reached > best[at + n]
                best[at + n, better], back[at + n, better] = reached[better], at
        return np.stack([best[length:].T, order[length:].T])

    def decode(self, ids: np.ndarray) -> str:
        text = self.model.decode(ids.tolist()) if len(ids) else ""
        return text[1:] if text.startswith(" ") else text


def encoder(name: str) -> PieceEncoder:
    """The encoder of a vocabulary file that the session distributes, loaded once per Python process."""
    if name not in _encoders:
        _encoders[name] = PieceEncoder(SparkFiles.get(name))
    return _encoders[name]


def _places(keys: np.ndarray) -> np.ndarray:
    """The place of every key in ascending order, along the first axis."""
    return keys.argsort(axis=0, kind="stable").argsort(axis=0, kind="stable")


def _choose(scores: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Along the first axis, the index of the best score; of equal ones, the first in order."""
    return np.where(scores == scores.max(axis=0), order, np.inf).argmin(axis=0)


def combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrices of two neighbouring stretches as those of one; associative."""
    k = a.shape[1]
    rows, columns = np.ogrid[:k, :k]
    through = a[0].T[:, :, None] + b[0][:, None, :]  # border state, row, column
    middle = _choose(through, b[1][:, None, :])
    return np.stack([through.max(axis=0), _places(b[1][middle, columns] * k + a[1][rows, middle])])


def border_states(matrices: list[np.ndarray], enter: int = 0, leave: int = 0) -> list[int]:
    """The state at every border of neighbouring stretches, given the first and the last."""
    scores = [np.where(np.arange(matrices[0].shape[1]) == enter, 0.0, NEVER)]
    for m in matrices[:-1]:
        scores.append((scores[-1][:, None] + m[0]).max(axis=0))
    states = [leave]
    for before, m in zip(reversed(scores), reversed(matrices)):
        states.append(int(_choose(before + m[0][:, states[-1]], m[1][:, states[-1]])))
    return states[::-1]


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", giant_chars: int = GIANT_CHARS, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Every row as ``document`` with its piece ids in ``pieces``; null and empty texts have none.

    Texts of more than ``giant_chars`` characters are cut into chunks of ``chunk_chars`` (at least
    64), which changes no id. Repeated rows and further columns stay as they are. The character
    U+2581 stands for a space in the vocabulary and decodes to one.
    """
    spark = ready(docs.sparkSession)
    spark.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    giant = F.length("text") > giant_chars

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([i for at in range(0, len(texts), 500) for i in encoder(name).encode(list(texts.iloc[at : at + 500]))], dtype=object)

    small = keyed.where(~giant).select("document", encode("text").alias("pieces"))
    # Equal giant texts are encoded once and found again by their digest.
    large = keyed.where(giant).withColumn("digest", F.sha2("text", 256))
    # The mark of the first word's space belongs to the text that is cut.
    marked = F.concat(F.lit(SPACE), F.translate("text", " ", SPACE))
    whole = large.select("digest", marked.alias("text")).dropDuplicates(["digest"])
    parts = whole.select("digest", F.regexp_extract_all("text", F.lit(f"(?s)(.{{1,{chunk_chars}}})"), 1).alias("parts"))
    following = lambda i: F.coalesce(F.substring(F.get("parts", i + 1), 1, LOOKAHEAD), F.lit(""))
    chunk = F.transform("parts", lambda p, i: F.struct(i.alias("chunk"), F.length(p).alias("length"), F.concat(p, following(i)).alias("text")))
    files = parts_for(large, "text", CHUNK_FILE_BYTES)
    chunks = stored(parts.select("digest", F.inline(chunk)).repartition(files, "digest", "chunk"), "text-chunks")
    span = F.floor(F.col("chunk") / SPAN_CHUNKS).cast("int").alias("span")

    @F.pandas_udf("binary")
    def transfer(texts: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([encoder(name).transfer(t, n).tobytes() for t, n in zip(texts, lengths)])

    def matrices(pdf: pd.DataFrame) -> list[np.ndarray]:
        k = int((len(pdf["matrix"].iloc[0]) // 16) ** 0.5)
        return [np.frombuffer(m).reshape(2, k, k) for m in pdf["matrix"]]

    def combine_span(pdf: pd.DataFrame) -> pd.DataFrame:
        product = reduce(combined, matrices(pdf.sort_values("chunk")))
        return pdf[["digest", "span"]].head(1).assign(matrix=product.tobytes())

    def span_borders(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("span")
        states = border_states(matrices(pdf))
        return pdf[["digest", "span"]].assign(first=states[:-1], last=states[1:])

    def chunk_borders(pdf: pd.DataFrame, ends: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("chunk")
        states = border_states(matrices(pdf), int(ends["first"].iloc[0]), int(ends["last"].iloc[0]))
        return pdf[["digest", "chunk"]].assign(enter=states[:-1], leave=states[1:])

    @F.pandas_udf("array<int>")
    def trace(texts: pd.Series, lengths: pd.Series, enter: pd.Series, leave: pd.Series) -> pd.Series:
        return pd.Series([i for t, n, a, b in zip(texts, lengths, enter, leave) for i in encoder(name).encode_marked([t[a : n + b]])], dtype=object)

    scored = stored(chunks.select("digest", "chunk", span, transfer("text", "length").alias("matrix")), "chunk-scores")
    by_span = scored.groupBy("digest", "span")
    ends = by_span.applyInPandas(combine_span, "digest string, span int, matrix binary").groupBy("digest").applyInPandas(span_borders, "digest string, span int, first int, last int")
    borders = by_span.cogroup(ends.groupBy("digest", "span")).applyInPandas(chunk_borders, "digest string, chunk int, enter int, leave int")
    traced = chunks.join(borders, ["digest", "chunk"]).select("digest", F.struct("chunk", trace("text", "length", "enter", "leave").alias("ids")).alias("part"))
    joined = traced.groupBy("digest").agg(F.flatten(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["ids"])).alias("pieces"))
    return small.unionByName(large.join(joined, "digest").select("document", "pieces"))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Adds ``decoded``, the text that the piece ids stand for."""
    spark = ready(encoded.sparkSession)
    spark.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([encoder(name).decode(i) for i in ids], dtype=object)

    return encoded.withColumn("decoded", decode("pieces"))


def default_model() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece count and digest of every row of ``documents``, and whether decoding gives the text back."""
    path = model_path or default_model()
    decoded = decode_pieces(encode_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), path), path)
    return decoded.select(
        "document.doc_id", F.size("pieces").cast("long").alias("n_pieces"), F.xxhash64("pieces").alias("pieces_hash"),
        (F.col("decoded") == F.coalesce("document.text", F.lit(""))).alias("same_text"),
    )
