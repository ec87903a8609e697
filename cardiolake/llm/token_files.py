"""Token ids in flat, memory-mapped files.

One shard holds the documents of one range of ids: ``<name>.bin`` is nothing but the token
ids, two bytes each when the vocabulary allows it and else four; ``<name>.idx`` is a header,
the ids of the documents and the 64-bit offset of each document's first token, with the end
of the last one. A manifest lists the shards in order with the number of tokens before each,
a prefix sum over shards, so a trainer finds any token of the corpus with two lookups.

Shards get fresh names on every attempt and count only once the manifest names them, so a
task that runs again after a lost executor does no harm.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F
from tokenizers import Tokenizer

from cardiolake.llm.common import ready, storage, stored
from cardiolake.session import fresh_dir
from cardiolake.tables import read_table

MAGIC = b"TOKIDX01"
HEADER = struct.Struct("<8sII Q")  # magic, bytes per id, unused, number of documents
CACHED_WORDS = 400_000
MANIFEST = "part int, name string, n_docs long, n_tokens long"

_encoders: dict[str, "WordEncoder"] = {}


class _Words(dict):
    """Ids of known words; words of the current batch alone are looked up apart."""

    batch: dict[str, bytes | None] = {}

    def __missing__(self, word: str) -> bytes | None:
        return self.batch[word]


class WordEncoder:
    """A tokenizer that encodes each distinct word once.

    A byte-level split pattern always ends a token before a space that follows a visible
    character, so the ids of a text are those of its words, each with the space before it.
    ``CACHED_WORDS`` distinct words stay in memory between batches. Texts with other white
    space before a space are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words = _Words()

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes of ``dtype``."""
        split = [t.split(" ") for t in texts]
        fresh = list(set().union(*split).difference(self.words))
        # A space after such a word would follow white space: no place to cut.
        ids = [None if not w or w[-1].isspace() else i for w, i in zip(fresh, self._ids([" " + w for w in fresh]))]
        if len(self.words) < CACHED_WORDS:
            self.words.update(zip(fresh, ids))
        else:
            self.words.batch = dict(zip(fresh, ids))
        out = []
        for text, words, first in zip(texts, split, self._ids([words[0] for words in split])):
            ids = [self.words[w] for w in words]
            whole = None in ids[1:] or words[0][-1:].isspace()
            out.append(self._ids([text])[0] if whole else first + b"".join(ids[1:]))
        return out


def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per Python process."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process per core already
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def shard_index(ids: list[int], lengths: list[int], width: int) -> bytes:
    """The index file of a shard: header, document ids and 64-bit offsets."""
    offsets = np.r_[0, np.cumsum(lengths)].astype("<u8")
    return HEADER.pack(MAGIC, width, 0, len(ids)) + np.array(ids, "<i8").tobytes() + offsets.tobytes()


def write_token_files(docs: DataFrame, out: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode documents into shards under ``out`` in ascending order of id; returns the manifest.

    Every document ends with ``end_id``; a null text holds nothing else. Rows without an id come
    first and keep no id in the files (-1). Rows with equal ids stand next to each other.
    Manifest: ``part`` (order of the shard), ``name``, ``n_docs``, ``n_tokens`` and ``base``, the
    number of tokens in all shards before it.
    """
    spark = ready(docs.sparkSession)
    spark.sparkContext.addFile(tokenizer_path)
    tokenizer_name = os.path.basename(tokenizer_path)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import SparkFiles, TaskContext

        fs, folder = storage(out)
        enc = encoder(SparkFiles.get(tokenizer_name))
        end = np.array([end_id], enc.dtype).tobytes()
        ids, lengths, name = [], [], f"shard-{uuid.uuid4().hex}"
        fs.create_dir(folder, recursive=True)
        with fs.open_output_stream(f"{folder}/{name}.bin") as f:
            for batch in batches:
                for at in range(0, len(batch), 500):
                    part = batch.iloc[at : at + 500]
                    encoded = enc.encode([t or "" for t in part["text"]])
                    ids.extend(part["id"])
                    lengths.extend(len(e) // enc.dtype.itemsize + 1 for e in encoded)
                    f.write(b"".join(x for e in encoded for x in (e, end)))
        if not ids:
            fs.delete_file(f"{folder}/{name}.bin")
            return
        with fs.open_output_stream(f"{folder}/{name}.idx") as f:
            f.write(shard_index(ids, lengths, enc.dtype.itemsize))
        yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "name": [name], "n_docs": [len(ids)], "n_tokens": [sum(lengths)]})

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"), F.col(text_col).alias("text"))
    shards = stored(rows.repartitionByRange("id").sortWithinPartitions("id").mapInPandas(write, MANIFEST), "token-manifest")
    # One row per shard: small enough to be put in order in one task.
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def open_shard(folder: str, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, offsets and token ids of one shard; the token ids are memory-mapped where the file is local."""
    import pyarrow as pa

    fs, path = storage(folder)
    with fs.open_input_stream(f"{path}/{name}.idx") as f:
        magic, width, _, n = HEADER.unpack(f.read(HEADER.size))
        if magic != MAGIC:
            raise ValueError(f"{name}.idx is no index of token ids")
        ids, offsets = np.frombuffer(f.read(8 * n), "<i8"), np.frombuffer(f.read(8 * n + 8), "<u8")
    if isinstance(fs, pyarrow.fs.LocalFileSystem):
        with pa.memory_map(f"{path}/{name}.bin") as f:
            data = f.read_buffer()
    else:
        with fs.open_input_file(f"{path}/{name}.bin") as f:
            data = f.read_buffer()
    return ids, offsets, np.frombuffer(data, f"<u{width}")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per document, from the files: ``id``, ``start`` in the corpus, ``n_tokens`` and the ids' ``crc32``."""
    ready(manifest.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, base in zip(batch["name"], batch["base"]):
                ids, offsets, tokens = open_shard(folder, name)
                bounds = offsets.astype(np.int64)
                yield pd.DataFrame({
                    "id": ids, "start": bounds[:-1] + base, "n_tokens": np.diff(bounds),
                    "crc32": [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(bounds[:-1], bounds[1:])],
                })

    shards = max(1, manifest.count())
    return manifest.select("name", "base").repartition(shards).mapInPandas(read, "id long, start long, n_tokens long, crc32 long")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode ``documents`` into token files and read every document's place and checksum back.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = fresh_dir(spark, "token-files")
    manifest = write_token_files(read_table(spark, data_dir, "documents"), out, path)
    return read_token_files(manifest, out).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.col("crc32").alias("ids_crc32"))
