"""Decoding agrees with an independent Python statement of the rules on generated
payloads (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardiolake.operators.decode import decode_readings

UTC = dt.timezone.utc
SHAPE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\Z")


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def expected(raw: bytes | None):
    """(reject_reason, bed, epoch_ms, rate) by the rules, written independently of Spark."""
    if raw is None:
        return ("bad_payload", None, None, None)
    try:
        obj = json.loads(raw.decode("utf-8"), object_pairs_hook=_no_repeats, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return ("bad_payload", None, None, None)
    if not isinstance(obj, dict):
        return ("bad_payload", None, None, None)
    if not {"bed_number", "timestamp", "heart_rate"} <= obj.keys():
        return ("missing_key", None, None, None)
    bed, ts, rate = obj["bed_number"], obj["timestamp"], obj["heart_rate"]
    if isinstance(bed, bool) or not isinstance(bed, (str, int, float)):
        return ("bad_bed", None, None, None)
    if not isinstance(ts, str) or not SHAPE.match(ts):
        return ("bad_time", None, None, None)
    try:
        parsed = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    except ValueError:
        return ("bad_time", None, None, None)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=UTC)
    if isinstance(rate, bool) or not isinstance(rate, int) or not -(2**31) <= rate < 2**31:
        return ("bad_rate", None, None, None)
    epoch_us = (parsed - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)
    return (None, bed if isinstance(bed, str) else str(bed), epoch_us // 1000, rate)


digits = st.integers(min_value=0, max_value=99)
times = st.builds(
    lambda y, mo, d, h, mi, s, frac, off: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{frac}{off}",
    st.integers(1990, 2030), st.integers(1, 13), st.integers(1, 31), st.integers(0, 24), st.integers(0, 59), st.integers(0, 59),
    st.sampled_from(["", ".1", ".123", ".123456", ".5"]),
    st.sampled_from(["", "Z", "+00:00", "-05:00", "+09:30", "+14:00", "+0000"]),
)
beds = st.one_of(st.sampled_from(["612", " 612 ", "0601", "", "Bed", "٦٠١"]), st.integers(-5, 99999), st.none(), st.booleans(),
                 st.sampled_from([6.5, 612.0]), st.lists(st.integers(), max_size=1))
rates = st.one_of(st.integers(-(2**31) - 2, 2**31 + 2), st.sampled_from([0, 255, 80, 2**31 - 1, -(2**31)]), st.none(),
                  st.sampled_from(["80", 80.5, 80.0, True]))
stamps = st.one_of(times, st.sampled_from(["2026", "12:00:00", "2026-03-04 10:00:00", "bad"]), st.integers(0, 10**10), st.none())


@st.composite
def payloads(draw):
    fields = {}
    for key, strat in (("bed_number", beds), ("timestamp", stamps), ("heart_rate", rates)):
        if draw(st.integers(0, 9)) > 0:
            fields[key] = draw(strat)
    if draw(st.booleans()):
        fields["note"] = draw(st.text(max_size=20))
    text = json.dumps(fields, ensure_ascii=draw(st.booleans()))
    damage = draw(st.integers(0, 12))
    if damage == 1:
        text = text[: max(0, len(text) - 3)]
    elif damage == 2:
        text = text.replace('"', "'")
    elif damage == 3:
        text = "[" + text + "]"
    elif damage == 4:
        text = text + " x"
    elif damage == 5:
        return b"\xff" + text.encode()
    elif damage == 6:
        return None
    elif damage == 7:
        text = "  " + text + "\n"
    return text.encode("utf-8")


@settings(max_examples=2, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(payloads(), min_size=200, max_size=200))
def test_decode_matches_python_rules(spark, values):
    rows = [(i, 0, "k", v, dt.datetime(2026, 3, 4, tzinfo=UTC)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "offset long, partition int, key string, value binary, broker_ts timestamp")
    got = {r["offset"]: (r["reject_reason"], r["bed_number"], r["ms"], r["heart_rate"])
           for r in decode_readings(df).select("offset", "reject_reason", "bed_number",
                                               (F.unix_micros("ts") / 1000).cast("long").alias("ms"), "heart_rate").collect()}
    for i, v in enumerate(values):
        assert got[i] == expected(v), v
