"""The bucketed order operators agree with a plain in-memory computation, also when a
hot key spans many buckets."""

from __future__ import annotations

import datetime as dt
import random

from cardiolake.operators.sequence import fill_forward, with_neighbors, with_position

BASE = dt.datetime(2026, 3, 2)


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        t = BASE + dt.timedelta(seconds=rnd.randrange(0, 4000))
        val = rnd.choice([None, rnd.randrange(100)])
        rows.append((key, i, t, val))
    return rows


def _expected(rows):
    by_key = {}
    for k, i, t, v in rows:
        by_key.setdefault(k, []).append((t, i, v))
    out = {}
    for k, items in by_key.items():
        items.sort(key=lambda x: (x[0], x[1]))
        last = None
        for pos, (t, i, v) in enumerate(items):
            prev_t = items[pos - 1][0] if pos else None
            next_t = items[pos + 1][0] if pos + 1 < len(items) else None
            last = v if v is not None else last
            out[i] = (prev_t, next_t, pos + 1, last)
    return out


def test_neighbors_position_and_fill(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, i long, t timestamp, v long")
    want = _expected(rows)
    for bucket in (60, 3600):
        nb = {r["i"]: (r["prev_t"], r["next_t"]) for r in with_neighbors(df, ["k"], "t", ["i"], ["t"], bucket_seconds=bucket).collect()}
        pos = {r["i"]: r["pos"] for r in with_position(df, ["k"], "t", ["i"], bucket_seconds=bucket).collect()}
        ff = {r["i"]: r["v_ff"] for r in fill_forward(df, ["k"], "t", ["i"], ["v"], bucket_seconds=bucket).collect()}
        for i, (p, n, ps, last) in want.items():
            assert nb[i] == (p, n)
            assert pos[i] == ps
            assert ff[i] == last
