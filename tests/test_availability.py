"""Failover rules: threshold boundaries on made-up heartbeats, and the second-standby
rule against an independent interval computation on the shared tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cardiolake.operators import availability as av
from cardiolake.plans import availability as plans

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)
S = dt.timedelta(seconds=1)
BEATS = "offset long, group_id string, consumer_id string, arrival timestamp, payload_ts timestamp"
ROSTER = "group_id string, consumer_id string, rank int, started_at timestamp"


def _roster(spark):
    return spark.createDataFrame([("g", "master", 0, T0), ("g", "standby1", 1, T0), ("g", "standby2", 2, T0),
                                  ("g", "standby3", 3, T0)], ROSTER)


def _beats(spark, rows):
    return spark.createDataFrame([(i, "g", c, T0 + dt.timedelta(seconds=s), None) for i, (c, s) in enumerate(rows)], BEATS)


@pytest.mark.parametrize("age,status", [(10.0, "active"), (10.001, "down")])
def test_liveness_boundary(spark, age, status):
    beats = _beats(spark, [("master", 0.0)])
    as_of = T0 + dt.timedelta(seconds=age)
    got = {r["consumer_id"]: r["status"] for r in av.liveness(_roster(spark), beats, as_of).collect()}
    assert got == {"master": status, "standby1": "down", "standby2": "down", "standby3": "down"}


@pytest.mark.parametrize("gap,events", [(15.0, 0), (15.001, 1)])
def test_primary_silence_boundary(spark, gap, events):
    beats = _beats(spark, [("master", 1.0), ("master", 1.0 + gap), ("master", 2.0 + gap)])
    got = av.primary_timeouts(_roster(spark), beats, T0 + dt.timedelta(seconds=3 + gap)).where("kind = 'silence'").collect()
    assert len(got) == events
    if events:
        assert got[0]["due_at"] == (T0 + dt.timedelta(seconds=16)).replace(tzinfo=None)
        assert got[0]["recovered_at"] == (T0 + dt.timedelta(seconds=1 + gap)).replace(tzinfo=None)


@pytest.mark.parametrize("passed,events", [(3, 0), (10, 0), (10.001, 1)])
def test_startup_event_is_not_due_early(spark, passed, events):
    got = av.primary_timeouts(_roster(spark), _beats(spark, [("standby1", 0.5)]), T0 + dt.timedelta(seconds=passed))
    assert got.count() == events


def test_backlog_of_overlapping_takeovers(spark):
    """Long outages of many groups against a comparison of every reading with every takeover."""
    rng = random.Random(9)
    at = lambda s: T0 + dt.timedelta(microseconds=s)
    spans = [(f"g{i}", "silence", at(a), at(a + length)) for i in range(30)
             for a, length in [(rng.randrange(10**8), rng.choice([1, 10**6, 15 * 10**6, 3 * 10**9]))]]
    spans += [("edge", "silence", at(5 * 10**6), at(80 * 10**6)), ("late", "startup", None, at(10 * 10**6 + 7)), ("none", "silence", at(-10**9), at(-10**9 + 5))]
    readings = [(i, str(rng.randrange(12)), at(rng.choice([rng.randrange(4 * 10**9), 10**6 * rng.randrange(100)]))) for i in range(2000)]
    timeouts = spark.createDataFrame(spans, "group_id string, kind string, last_beat timestamp, due_at timestamp")
    got = av.takeover_backlog(timeouts, spark.createDataFrame(readings, "offset long, bed_number string, broker_ts timestamp"))
    want = []
    for group, kind, last, due in spans:
        since = last or due - 10 * S
        held = [r for r in readings if since < r[2] <= due]
        first = min((r[2] for r in held), default=None)
        want.append((group, len(held), len({r[1] for r in held}), min((r[0] for r in held), default=None), (due - first).total_seconds() if held else None))
    assert sorted((r.group_id, r.n_waiting, r.n_beds, r.first_offset, r.longest_wait_s) for r in got.collect()) == sorted(want)


def test_primary_startup_and_open_outage(spark):
    beats = _beats(spark, [("master", 12.0)])
    got = av.primary_timeouts(_roster(spark), beats, T0 + dt.timedelta(seconds=40)).collect()
    kinds = sorted((r["kind"], r["recovered_at"]) for r in got)
    assert kinds == [("silence", None), ("startup", (T0 + dt.timedelta(seconds=12)).replace(tzinfo=None))]


def _locks(spark, rows):
    return spark.createDataFrame([("g", T0 + dt.timedelta(seconds=s), h) for s, h in rows], "group_id string, ts timestamp, holder string")


def test_second_standby_lock_free_takes_over_at_18s(spark):
    got = av.second_standby_takeovers(_roster(spark), _beats(spark, []), _locks(spark, []), T0 + dt.timedelta(seconds=60)).collect()
    assert len(got) == 1
    assert got[0]["outcome"] == "takeover"
    assert got[0]["taken_at"] == (T0 + dt.timedelta(seconds=16)).replace(tzinfo=None)


def test_second_standby_lock_held_stays_passive(spark):
    beats = _beats(spark, [("master", 1.0), ("standby1", 5.0)])
    locks = _locks(spark, [(3.0, "standby1"), (3.0, None)])
    got = av.second_standby_takeovers(_roster(spark), beats, locks, T0 + dt.timedelta(seconds=60)).collect()
    assert [(r["silent_from"], r["outcome"]) for r in got] == [((T0 + dt.timedelta(seconds=15)).replace(tzinfo=None), "blocked")]


def test_second_standby_waits_for_release(spark):
    beats = _beats(spark, [("master", 1.0)])
    locks = _locks(spark, [(2.0, "standby1"), (30.0, None)])
    got = av.second_standby_takeovers(_roster(spark), beats, locks, T0 + dt.timedelta(seconds=60)).collect()
    assert got[0]["decided_at"] == (T0 + dt.timedelta(seconds=30)).replace(tzinfo=None)


def _free_intervals(changes):
    """Half-open intervals of time when the lock is free, from (ts, held) changes."""
    out, start = [], None
    free = True
    start = float("-inf")
    for ts, held in changes:
        if free and held:
            out.append((start, ts))
        if not free and not held:
            start = ts
        free = not held
    if free:
        out.append((start, float("inf")))
    return out


def _earliest(sf, end, changes, recheck):
    now = _free_intervals(changes)
    later = [(a - recheck, b - recheck) for a, b in now]
    best = None
    for a, b in now:
        for c, d in later:
            lo, hi = max(a, c, sf), min(b, d, end)
            if lo < hi and (best is None or lo < best):
                best = lo
    return best


def test_second_standby_matches_interval_computation(spark, sf_mid):
    got = {(r["group_id"], r["silent_from"]): r for r in plans.second_standby_takeovers(spark, sf_mid).collect()}
    beats = plans.decode_heartbeats(spark, sf_mid).collect()
    roster = spark.read.parquet(f"{sf_mid}/roster.parquet").collect()
    locks = spark.read.parquet(f"{sf_mid}/role_changes.parquet").collect()
    as_of = spark.read.parquet(f"{sf_mid}/heartbeat_messages.parquet").agg({"broker_ts": "max"}).first()[0]

    def us(t):
        return int((t if t.tzinfo else t.replace(tzinfo=UTC)).timestamp() * 1_000_000)

    want = {}
    for g in {r["group_id"] for r in roster if r["rank"] == 2}:
        s2 = min(us(r["started_at"]) for r in roster if r["group_id"] == g and r["rank"] == 2)
        ranks = {r["consumer_id"]: r["rank"] for r in roster if r["group_id"] == g and r["rank"] in (0, 1)}
        seq = sorted((us(b["arrival"]), b["offset"], ranks[b["consumer_id"]]) for b in beats
                     if b["group_id"] == g and b["consumer_id"] in ranks and s2 <= us(b["arrival"]) <= us(as_of))
        by_ts = {}
        for r in locks:
            if r["group_id"] == g:
                t = us(r["ts"])
                by_ts[t] = by_ts.get(t, False) or r["holder"] is not None
        changes = sorted(by_ts.items())
        last = {0: None, 1: None}
        bounds = [(s2 + 8_000_000, seq[0][0] if seq else us(as_of))]
        for j, (a, _, rank) in enumerate(seq):
            last[rank] = a
            sf = max([s2 + 8_000_000] + [x + 10_000_000 for x in last.values() if x is not None])
            bounds.append((sf, seq[j + 1][0] if j + 1 < len(seq) else us(as_of)))
        for sf, end in bounds:
            if sf < end:
                want[(g, sf)] = _earliest(sf, end, changes, 8_000_000)
    assert len(got) == len(want)
    for (g, sf), decided in want.items():
        row = got[(g, dt.datetime.fromtimestamp(sf / 1e6, UTC).replace(tzinfo=None))]
        if decided is None:
            assert row["outcome"] == "blocked" and row["decided_at"] is None
        else:
            assert row["outcome"] == "takeover"
            assert us(row["decided_at"]) == decided
