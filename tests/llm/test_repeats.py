"""Passages repeated across documents, against a search of every 50-byte string."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from cardiolake.llm import repeats


def brute_force(rows):
    """Per row: removed places, by listing every 50-byte string of every document."""
    first = {}
    for doc, text in rows:
        for i in range(len(text) - 49):
            s = text[i : i + 50]
            first[s] = min(first.get(s, doc), doc)
    out = []
    for doc, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < doc:
                gone[i : i + 50] = True
        out.append(gone)
    return out


def check(spark, rows, **sizes):
    df = spark.createDataFrame([(d, t.decode("latin-1"), "x") for d, t in rows], "doc_id long, text string, kept string")
    got = repeats.remove_repeats(df, **sizes).collect()
    assert len(got) == len(rows)
    utf8 = [(repeats.NO_ID if d is None else d, t.decode("latin-1").encode()) for d, t in rows]
    want = sorted((d, len(t), t[:0].join(t[i : i + 1] for i in np.flatnonzero(~g))) for (d, t), g in zip(utf8, brute_force(utf8)))
    assert sorted((repeats.NO_ID if r.document.doc_id is None else r.document.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == want
    for r in got:
        assert r.document.kept == "x"
        assert sum(s.end - s.start for s in r.spans) == r.n_bytes - len(r.kept)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_equals_search_of_every_string(spark):
    rng = random.Random(5)
    passages = [bytes(rng.choices(b"abcde \xe9", k=rng.choice((49, 50, 51, 90, 300)))) for _ in range(12)]
    rows = []
    for doc in range(120):
        text = b""
        for _ in range(rng.randrange(6)):
            part = bytearray(rng.choice(passages) if rng.random() < 0.6 else bytes(rng.choices(b"abc ", k=rng.randrange(120))))
            if part and rng.random() < 0.3:
                part[rng.randrange(len(part))] = 122
            text += bytes(part)
        rows.append((doc, text))
    rows += [(200 + i, b"ab" * 60) for i in range(5)] + [(300, b""), (301, b"a" * 400), (302, b"a" * 50), (303, b"a" * 49)]
    rows += [(7, b"ab" * 70), (None, passages[3]), (None, b"q" * 60), (None, b"q" * 60)]
    check(spark, rows)
    check(spark, rows, block_bytes=3000, bucket_bytes=5000)


def test_long_documents_cross_segments(spark, monkeypatch):
    rng = random.Random(6)
    base = bytes(rng.choices(b"abcdefgh ", k=300_000))
    rows = [(1, base), (2, base[1000:299_000] + b"tail"), (3, b"head" + base[:200_000])]
    df = spark.createDataFrame([(d, t.decode()) for d, t in rows], "doc_id long, text string")
    kept = {r.document.doc_id: bytes(r.kept) for r in repeats.remove_repeats(df).collect()}
    assert kept == {1: base, 2: b"tail", 3: b"head"}


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_digest_query(spark, sf_small):
    rows = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    want = {}
    for (doc, text), gone in zip(rows, brute_force(rows)):
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        want[doc] = (len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    got = {r[0]: tuple(r[1:]) for r in repeats.repeated_passages(spark, sf_small).collect()}
    assert got == want
