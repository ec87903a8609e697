"""Message validation on hand-written payloads (all made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardiolake.operators.decode import AS_PRODUCED, decode_heartbeats, decode_readings
from cardiolake.operators.ingest import encode_readings

UTC = dt.timezone.utc


def _decode(spark, values):
    rows = [(i, 0, "k", None if v is None else (v if isinstance(v, bytes) else v.encode("utf-8")), dt.datetime(2026, 3, 4, tzinfo=UTC))
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "offset long, partition int, key string, value binary, broker_ts timestamp")
    return {r["offset"]: r for r in decode_readings(df).collect()}


GOOD = '{"bed_number": "612", "timestamp": "2026-03-04T10:15:30.123+00:00", "heart_rate": 82}'


@pytest.mark.parametrize("value,reason", [
    (GOOD, None),
    (None, "bad_payload"),
    ("", "bad_payload"),
    ("{heart rate of bed 612}", "bad_payload"),
    ("{'bed_number': '612', 'timestamp': '2026-03-04T10:15:30Z', 'heart_rate': 82}", "bad_payload"),
    ('{"bed_number": "612", "timestamp": "2026-03-04T10:15:30Z", "heart_rate": 82', "bad_payload"),
    (GOOD + " trailing", "bad_payload"),
    (GOOD + GOOD, "bad_payload"),
    (GOOD + " x}", "bad_payload"),
    (GOOD + ',{"a": 1}', "bad_payload"),
    (GOOD + '],[{"a": 1}', "bad_payload"),
    (b"\xff\xfe" + GOOD.encode(), "bad_payload"),
    ("[1, 2]", "bad_payload"),
    ('{"timestamp": "2026-03-04T10:15:30Z", "heart_rate": 82}', "missing_key"),
    ('{"bed_number": "612", "heart_rate": 82}', "missing_key"),
    ('{"bed_number": null, "timestamp": "2026-03-04T10:15:30Z", "heart_rate": 82}', "bad_bed"),
    ('{"bed_number": true, "timestamp": "2026-03-04T10:15:30Z", "heart_rate": 82}', "bad_bed"),
    ('{"bed_number": "612", "timestamp": "2026-02-30T10:15:30Z", "heart_rate": 82}', "bad_time"),
    ('{"bed_number": "612", "timestamp": "12:00:00", "heart_rate": 82}', "bad_time"),
    ('{"bed_number": "612", "timestamp": "2026", "heart_rate": 82}', "bad_time"),
    ('{"bed_number": "612", "timestamp": 1767225600, "heart_rate": 82}', "bad_time"),
    ('{"bed_number": "612", "timestamp": "2026-03-04T10:15:30Z", "heart_rate": "80"}', "bad_rate"),
    ('{"bed_number": "612", "timestamp": "2026-03-04T10:15:30Z", "heart_rate": 80.5}', "bad_rate"),
    ('{"bed_number": "612", "timestamp": "2026-03-04T10:15:30Z", "heart_rate": null}', "bad_rate"),
    ('{"bed_number": "612", "timestamp": "2026-03-04T10:15:30Z", "heart_rate": 2147483648}', "bad_rate"),
    ('{"bed_number": "612", "timestamp": "2026-03-04T10:15:30Z", "heart_rate": 2147483647}', None),
    ('{"bed_number": "612", "bed_number": "613", "timestamp": "2026-03-04T10:15:30Z", "heart_rate": 80}', "bad_payload"),
    ('{"bed_number": "612", "timestamp": "2026-03-04T10:15:30Z", "heart_rate": 1e2}', "bad_rate"),
    ('  {"bed_number": "612", "timestamp": "2026-03-04T10:15:30Z", "heart_rate": 80}\n', None),
])
def test_reject_reasons(spark, value, reason):
    row = _decode(spark, [value])[0]
    assert row["reject_reason"] == reason
    if reason is None:
        assert row["bed_number"] is not None and row["ts"] is not None and row["heart_rate"] is not None
    else:
        assert row["bed_number"] is None and row["ts"] is None and row["heart_rate"] is None


def test_fields_and_time_normalisation(spark):
    rows = _decode(spark, [
        '{"bed_number": " 612 ", "timestamp": "2025-04-27T02:00:00.123999+02:00", "heart_rate": 0, "note": "x"}',
        '{"bed_number": 513, "timestamp": "2026-03-04T10:15:30", "heart_rate": 255}',
        '{"bed_number": "0601", "timestamp": "2026-03-04T10:15:30.5Z", "heart_rate": -1}',
    ])
    assert rows[0]["bed_number"] == " 612 "
    assert rows[0]["ts"] == dt.datetime(2025, 4, 27, 0, 0, 0, 123000)
    assert rows[0]["heart_rate"] == 0
    assert rows[1]["bed_number"] == "513"
    assert rows[1]["ts"] == dt.datetime(2026, 3, 4, 10, 15, 30)
    assert rows[2]["bed_number"] == "0601" and rows[2]["heart_rate"] == -1
    assert rows[2]["ts"] == dt.datetime(2026, 3, 4, 10, 15, 30, 500000)


@pytest.mark.parametrize("before", ['"x": {"bed_number": 612.50}', '"x": [{"y": [1, {"bed_number": 612.50}]}, "}"]', r'"\"{": "{\"bed_number\": 612.50", "z": {}'])
def test_only_the_top_level_bed_counts(spark, before):
    value = '{' + before + ', "bed_number": 612.5, "timestamp": "2026-03-04T10:15:30Z", "heart_rate": 82}'
    assert _decode(spark, [value])[0]["bed_number"] == "612.5"


def test_heartbeats_keep_only_rostered_exact_ids(spark):
    t = dt.datetime(2026, 3, 4, tzinfo=UTC)
    msgs = spark.createDataFrame([
        (1, "g", b'{"consumer_id": "master", "timestamp": "2026-03-04T00:00:00.000001+00:00"}', t),
        (2, "g", b'{"consumer_id": "Master", "timestamp": "2026-03-04T00:00:00+00:00"}', t),
        (3, "g", b'{"consumer_id": "master "}', t),
        (4, "g", b'heartbeat', t),
        (5, "g", b'{"consumer_id": null}', t),
        (6, "h", b'{"consumer_id": "master"}', t),
        (7, "g", b'{"consumer_id": "standby1", "timestamp": "bad"}', t),
    ], "offset long, group_id string, value binary, broker_ts timestamp")
    roster = spark.createDataFrame([("g", "master", 0, t), ("g", "standby1", 1, t), ("g", "standby1", 1, t)],
                                   "group_id string, consumer_id string, rank int, started_at timestamp")
    got = {r["offset"]: r for r in decode_heartbeats(msgs, roster).collect()}
    assert sorted(got) == [1, 7]
    assert got[1]["payload_ts"] == dt.datetime(2026, 3, 4, 0, 0, 0, 1)
    assert got[7]["payload_ts"] is None


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from pyspark.sql import functions as F

    from cardiolake.functions.timeparse import iso_utc_millis, utc_date, utc_hour

    instant = dt.datetime(2026, 3, 4, 23, 45, tzinfo=UTC)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        value = b'{"bed_number": "1", "timestamp": "2026-03-04T23:45:00", "heart_rate": 1}'
        msgs = spark.createDataFrame([(0, 0, "k", value, instant)], "offset long, partition int, key string, value binary, broker_ts timestamp")
        decoded = decode_readings(msgs).select(F.unix_micros("ts").alias("us")).first()
        out = msgs.select(iso_utc_millis(F.col("broker_ts")).alias("iso"), utc_date(F.col("broker_ts")).alias("d"),
                          F.unix_seconds(utc_hour(F.col("broker_ts"))).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert decoded["us"] == int(instant.timestamp() * 1_000_000)
    assert out["iso"] == "2026-03-04T23:45:00.000+00:00"
    assert out["d"] == dt.date(2026, 3, 4)
    assert out["h"] == int(dt.datetime(2026, 3, 4, 23, tzinfo=UTC).timestamp())


def test_numeric_beds_keep_their_number_text(spark):
    rows = _decode(spark, [
        '{"bed_number": 612.0, "timestamp": "2026-03-04T10:15:30Z", "heart_rate": 1}',
        '{"bed_number": 513, "timestamp": "2026-03-04T10:15:30Z", "heart_rate": 1}',
        '{"bed_number": 123456789012345678901234, "timestamp": "2026-03-04T10:15:30Z", "heart_rate": 1}',
    ])
    assert [rows[i]["bed_number"] for i in range(3)] == ["612.0", "513", "123456789012345678901234"]


@pytest.mark.parametrize("number", ["612", "612.0", "612.50", "6.12e2", "-0", "12345678901234567890"])
def test_numeric_beds_keep_their_text(spark, number):
    value = f'{{"note": "\\"bed_number\\": 7", "bed_number" : {number}, "timestamp": "2026-03-04T10:15:30Z", "heart_rate": 82}}'
    assert _decode(spark, [value])[0]["bed_number"] == number


def test_published_messages_are_read_without_the_parser(spark):
    ts = dt.datetime(2026, 3, 4, 10, 15, 30, 123000, UTC)
    points = [("612", ts, 82), ("", ts, 0), (" 7 [A]", ts, 999_999_999)]  # made up for the test
    sent = encode_readings(spark.createDataFrame(points, "bed_number string, ts timestamp, heart_rate int"))
    assert sent.where(F.col("value").rlike(AS_PRODUCED)).count() == 3
    # One more space before the brace leaves the same message to the parser.
    for value in (F.col("value"), F.concat(F.lit(" "), F.col("value"))):
        decoded = decode_readings(sent.select(value.cast("binary").alias("value")))
        got = decoded.select("bed_number", F.unix_millis("ts"), "heart_rate", "reject_reason").collect()
        assert sorted(map(tuple, got)) == sorted((b, 1772619330123, r, None) for b, _, r in points)
