"""Replaying exports, rebuilding a lost store and finding periods with two active consumers, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cardiolake.operators import availability, ingest
from cardiolake.operators.decode import decode_readings
from cardiolake.operators.sequence import with_line_position
from cardiolake.plans import monitoring

START = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def _at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def test_lines_are_numbered_over_files_and_chunks(spark):
    lines = [(name, i) for name, n in (("b", 7), ("a", 5), ("é", 2)) for i in range(1, 2 * n, 2)]
    got = with_line_position(spark.createDataFrame(lines[::-1], "file_name string, line_no int"), chunk_lines=4).collect()
    assert {(r["file_name"], r["line_no"]): r["pos"] for r in got} == {line: i for i, line in enumerate(sorted(lines))}


def test_replayed_messages_are_ascii_and_decode_to_the_export(spark):
    rows = [("a", 2, "601", 80), ("a", 9, "٦٠٢", 81), ("b", 1, "\U0001d7d9", 82), ("b", 3, "601", 80)]
    extracted = spark.createDataFrame(rows, "file_name string, line_no int, bed_number string, heart_rate int")
    got = sorted(ingest.replay_messages(extracted, START, 3).collect(), key=lambda r: r["pos"])
    for i, (r, (_, _, bed, rate)) in enumerate(zip(got, rows, strict=True)):
        stamp = f"2026-03-05T00:00:{3 * i:02d}.000+00:00"
        assert (r["pos"], r["key"], r["value"]) == (i, bed, json.dumps({"bed_number": bed, "timestamp": stamp, "heart_rate": rate}))
    topic = spark.createDataFrame([(r["pos"], 0, r["key"], r["value"].encode(), r["ts"]) for r in got],
                                  "offset long, partition int, key string, value binary, broker_ts timestamp")
    back = sorted(decode_readings(topic).collect(), key=lambda r: r["offset"])
    assert [(r["bed_number"], r["heart_rate"], r["reject_reason"]) for r in back] == [(bed, rate, None) for _, _, bed, rate in rows]


def test_restored_store_keeps_odd_text_and_the_latest_message(spark, tmp_path):
    beds = [" 601 ", 'a "b", c', "back\\slash\\", 'end\\"', "two\nlines", "return\r\nfeed", "é٦", "", "#1", "NULL"]
    saved = [(_at(i + 0.123456), bed, 60 + i) for i, bed in enumerate(beds)]
    path = str(tmp_path / "backup")
    n = monitoring.write_backup(spark.createDataFrame(saved, monitoring.BACKUP_CSV), path)
    assert n == len(beds)
    messages = [(5, " 601 ", _at(0.123456), 90), (4, " 601 ", _at(0.123456), 91), (6, None, _at(7.123456), 92), (7, "new", _at(0), 93)]
    readings = spark.createDataFrame(messages, "offset long, bed_number string, ts timestamp, heart_rate int")
    got = {r["bed_number"]: (r["heart_rate"], r["source"]) for r in monitoring.restore_points(spark, path, n, readings).collect()}
    want = {bed: (60 + i, "backup") for i, bed in enumerate(beds) if bed} | {" 601 ": (90, "topic"), None: (92, "topic"), "new": (93, "topic")}
    assert got == want
    with pytest.raises(ValueError):
        monitoring.restore_points(spark, path, n + 1, readings)


def test_periods_with_two_active_consumers(spark):
    beats = [("g", "a", t) for t in (0, 5, 5, 12, 40)] + [("g", "b", t) for t in (20, 30)] + [("g", "c", t) for t in (22, 61)] + [("h", "a", 0), ("h", "b", 10)]
    frame = spark.createDataFrame([(i, g, c, _at(t)) for i, (g, c, t) in enumerate(beats)], "offset long, group_id string, consumer_id string, arrival timestamp")
    readings = spark.createDataFrame([(i, _at(t), "601") for i, t in enumerate((19.9, 20, 32, 32.1, 45))], "offset long, broker_ts timestamp, bed_number string")
    got = availability.double_write_periods(frame, readings, _at(61)).collect()
    # a is active from 0 to 22 and 40 to 50, b from 20 to 40, c from 22 to 32. At 22 c takes the place of a;
    # at 40 a takes the place of b, so only one is active. In group h, both are active at a single instant.
    assert [(r["group_id"], r["from_ts"].timestamp(), r["to_ts"].timestamp(), r["consumers"], r["n_readings"]) for r in got] == [
        ("g", _at(20).timestamp(), _at(32).timestamp(), ["a", "b", "c"], 2)]
