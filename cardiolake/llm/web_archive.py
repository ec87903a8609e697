"""Web archives in seekable Zstandard bundles.

Pages become WARC records. Records are grouped into independent Zstandard frames, and every
bundle ends with a seek table in a skippable frame, so ordinary Zstandard tools can read the
file and a reader can jump to any frame. An index maps each record to its frame and to its
offset in the decompressed frame. Of pages with equal payloads one keeps the payload and the
others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardiolake.llm.common import ready, storage, stored
from cardiolake.session import fresh_dir
from cardiolake.tables import read_table

FRAME_BYTES = 1 << 20
MIN_SHARED = 1000
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    uri = "".join(c for c in url or "" if c > " ")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {uri}",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in a decompressed frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        start = end + 4
        at = start + int(fields["Content-Length"])
        yield fields, data[start:at]
        at += 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer: compressed and decompressed size of every frame."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_seek_table(f) -> np.ndarray:
    """Start, compressed and decompressed size of every frame of an open bundle."""
    size = f.size()
    f.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", f.read(9))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    f.seek(size - 9 - 8 * count)
    sizes = np.frombuffer(f.read(8 * count), "<u4").reshape(-1, 2).astype(np.int64)
    return np.c_[np.cumsum(sizes[:, 0]) - sizes[:, 0], sizes]


def write_archives(pages: DataFrame, out: str) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` as bundles under ``out``; returns the index of records.

    A null html is an empty payload. Of equal payloads of at least ``MIN_SHARED`` bytes the page
    with the largest id is kept; rows that share that id all keep theirs. Rows without an id are
    written with id -1. Bundles count once the index names them, so a repeated task does no harm.
    """
    ready(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.coalesce(F.col("page_id").cast("long"), F.lit(-1)).alias("page_id"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    sized = rows.select("page_id", "digest", F.octet_length("payload").alias("size")).where(F.col("size") >= MIN_SHARED)
    shared = sized.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("other")).where("refers_to <> other")
    revisits = sized.join(shared, ["digest", "size"]).where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, folder = storage(out)
        fs.create_dir(folder, recursive=True)
        name, frames, records, held = f"bundle-{uuid.uuid4().hex}.warc.zst", [], [], 0
        pack = zstandard.ZstdCompressor(level=3).compress
        with fs.open_output_stream(f"{folder}/{name}", compression=None) as f:

            def flush() -> pd.DataFrame:
                data = b"".join(r for _, r in records)
                packed = pack(data)
                f.write(packed)
                lengths = np.array([len(r) for _, r in records])
                index = pd.DataFrame({"page_id": [i for i, _ in records], "bundle": name, "frame": len(frames), "offset": np.cumsum(lengths) - lengths, "length": lengths})
                frames.append((len(packed), len(data)))
                records.clear()
                return index

            for b in batches:
                for page, url, body, digest, to in zip(b["page_id"], b["url"], b["payload"], b["digest"], b["refers_to"]):
                    records.append((page, warc_record(page, url, body, digest, None if pd.isna(to) else int(to))))
                    held += len(records[-1][1])
                    if held >= FRAME_BYTES:
                        yield flush()
                        held = 0
            if records:
                yield flush()
            f.write(seek_table(frames))

    return stored(rows.join(revisits, ["page_id", "digest"], "left").mapInPandas(write, INDEX), "archive-index")


def read_archives(index: DataFrame, out: str) -> DataFrame:
    """Read every bundle that the index names, frame by frame: one row per record."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, folder = storage(out)
        for b in batches:
            for name in b["bundle"]:
                with fs.open_input_file(f"{folder}/{name}") as f:
                    for start, packed, _ in read_seek_table(f):
                        f.seek(start)
                        yield pd.DataFrame([_facts(*r) for r in parse_records(zstandard.ZstdDecompressor().decompress(f.read(packed)))], columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]).astype({"refers_to": "Int64"})

    bundles = index.select("bundle").distinct()
    return bundles.repartition(max(1, bundles.count())).mapInPandas(read, RECORD)


def _facts(fields: dict[str, str], block: bytes) -> tuple:
    """What a record holds: the payload itself is measured; a revisit has none, so its headers tell."""
    http, payload = block.split(b"\r\n\r\n", 1)
    page = lambda name: int(fields[name][len("<urn:page:") : -1]) if name in fields else None
    if fields["WARC-Type"] == "revisit":
        size, digest = int(http.decode().rsplit(": ", 1)[1]), base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return page("WARC-Record-ID"), size, digest, fields["WARC-Type"], page("WARC-Refers-To")


def fetch_record(out: str, bundle: str, frame: int, offset: int, length: int) -> bytes:
    """One record by its index entry; reads the seek table and a single frame."""
    fs, folder = storage(out)
    with fs.open_input_file(f"{folder}/{bundle}") as f:
        start, packed, _ = read_seek_table(f)[frame]
        f.seek(int(start))
        return zstandard.ZstdDecompressor().decompress(f.read(int(packed)))[offset : offset + length]


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ``pages`` and report every record as the archives hold it."""
    out = fresh_dir(spark, "archives")
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), out), out)
