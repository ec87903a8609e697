"""Dashboard rules on small hand-made point sets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardiolake.operators import monitoring as mon
from cardiolake.operators.points import latest_writes
from cardiolake.plans import monitoring as plans

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 5, tzinfo=UTC)
DAY = dt.timedelta(hours=24)
SCHEMA = "seq long, bed_number string, ts timestamp, heart_rate int, written_at timestamp"


def _points(spark, rows):
    return spark.createDataFrame([(i, b, AS_OF - dt.timedelta(seconds=s), hr, AS_OF) for i, (b, s, hr) in enumerate(rows)], SCHEMA)


@pytest.fixture
def zones(spark):
    return spark.createDataFrame([("Corner A", 501, 508), ("Corner B", 509, 516), ("Upstairs A", 601, 608),
                                  ("Upstairs B", 609, 616)], "zone string, lo int, hi int")


def _board(spark, zones, rows, double=True):
    return {r["bed_number"]: r for r in mon.bed_alert_board(_points(spark, rows), zones, AS_OF, DAY, double).collect()}


def test_last_minute_counts_twice(spark, zones):
    rows = [("501", 600, 90), ("501", 10, 110)]
    b = _board(spark, zones, rows)["501"]
    assert b["mean_heart_rate"] == pytest.approx(310 / 3)
    assert b["level"] == "elevated" and b["n_readings"] == 2
    plain = _board(spark, zones, rows, double=False)["501"]
    assert plain["mean_heart_rate"] == pytest.approx(100.0) and plain["level"] == "normal"


@pytest.mark.parametrize("hr,level", [(100, "normal"), (101, "elevated"), (120, "elevated"), (121, "critical")])
def test_strict_thresholds(spark, zones, hr, level):
    assert _board(spark, zones, [("502", 3600, hr)])["502"]["level"] == level


def test_fractional_thresholds(spark, zones):
    # Means 100.5 and 120.5 from two points each.
    b = _board(spark, zones, [("503", 3600, 100), ("503", 3500, 101), ("504", 3600, 120), ("504", 3500, 121)])
    assert b["503"]["level"] == "elevated" and b["504"]["level"] == "critical"


def test_silent_zoned_bed_is_normal_with_zero_mean(spark, zones):
    b = _board(spark, zones, [("501", 3600, 80)])
    assert b["616"]["mean_heart_rate"] == 0.0 and b["616"]["level"] == "normal" and not b["616"]["has_data"]
    assert len(b) == 32


def test_later_write_replaces_earlier(spark, zones):
    pts = spark.createDataFrame([(1, "501", AS_OF - dt.timedelta(hours=1), 80, AS_OF), (2, "501", AS_OF - dt.timedelta(hours=1), 140, AS_OF)], SCHEMA)
    r = latest_writes(pts).collect()[0]
    assert r["heart_rate"] == 140 and r["n_writes"] == 2 and r["changed"]


def test_zones_by_leading_integer(spark, zones):
    beds = spark.createDataFrame([(b,) for b in ["508", "509", "517", "701", "0601", " 612x", "abc", "-5"]], "bed_number string")
    got = {r["bed_number"]: r["zone"] for r in mon.assign_zone(beds, zones).collect()}
    assert got == {"508": "Corner A", "509": "Corner B", "517": None, "701": None, "0601": "Upstairs A",
                   " 612x": "Upstairs B", "abc": None, "-5": None}


@pytest.mark.parametrize("label,hours", [("1h", 1), ("2h", 2), ("6h", 6), ("12h", 12), ("24h", 24), ("3h", 1), (None, 1)])
def test_range_labels(label, hours):
    assert mon.range_length(label) == dt.timedelta(hours=hours)


def test_history_range_bounds(spark):
    pts = _points(spark, [("612", 3600, 70), ("612", 3599, 71), ("612", 0, 72), ("613", 10, 73)])
    got = sorted(r["heart_rate"] for r in mon.bed_history(pts, "612", AS_OF, "1h").collect())
    assert got == [70, 71]
    with pytest.raises(ValueError):
        mon.bed_history(pts, None, AS_OF, "1h")


def test_bed_selection(spark, zones):
    got = sorted(r["bed_number"] for r in mon.select_beds(spark, zones, ["601", "605", "605"], ["Corner B"], "  702 ").collect())
    assert got == ["509", "510", "511", "512", "513", "514", "515", "516", "601", "605", "702"]
    with pytest.raises(ValueError):
        mon.select_beds(spark, zones, [], [], "   ")


def test_readings_for_beds_keeps_empty_beds(spark):
    pts = _points(spark, [("501", 100, 80), ("501", 50, 90)])
    got = {r["bed_number"]: r for r in mon.readings_for_beds(pts, ["501", "999"], AS_OF).collect()}
    assert got["501"]["n_readings"] == 2 and got["501"]["mean_heart_rate"] == 85.0
    assert got["999"]["n_readings"] == 0 and got["999"]["mean_heart_rate"] is None


def test_response_lists_sorted_and_empty(spark):
    pts = _points(spark, [("501", 30, 81), ("501", 1800, 80), ("502", 7200, 70)])
    got = {r["bed_number"]: r for r in mon.heart_rate_response(pts, AS_OF, "1h").collect()}
    assert [p["value"] for p in got["501"]["historical"]] == [80, 81]
    assert [p["value"] for p in got["501"]["real_time"]] == [81]
    assert got["502"]["historical"] == [] and got["502"]["real_time"] == []


def test_hourly_alert_levels_match_direct_windows(spark):
    rows = [("501", s, 60 + (s % 70)) for s in range(0, 3 * 3600, 97)] + [("612", 59, 130), ("612", 61, 125)]
    pts = _points(spark, rows)
    first, last = AS_OF - dt.timedelta(hours=2), AS_OF
    got = {(r["as_of"], r["bed_number"]): r for r in mon.hourly_alert_levels(pts, first, last).collect()}
    for k in range(3):
        h = first + dt.timedelta(hours=k)
        for bed in ("501", "612"):
            inside = [hr for b, s, hr in rows if b == bed and h - DAY <= AS_OF - dt.timedelta(seconds=s) < h]
            rt = [hr for b, s, hr in rows if b == bed and h - dt.timedelta(seconds=60) <= AS_OF - dt.timedelta(seconds=s) < h]
            key = (h.replace(tzinfo=None), bed)
            if not inside:
                assert key not in got
                continue
            assert got[key]["n_readings"] == len(inside)
            assert got[key]["mean_heart_rate"] == pytest.approx((sum(inside) + sum(rt)) / (len(inside) + len(rt)))


def test_lag_percentiles_are_actual_lags(spark, sf_mid):
    from cardiolake.plans import ingest

    rows = ingest.ingest_lag_percentiles(spark, sf_mid).collect()
    assert rows and all(r["p50_lag_s"] <= r["p95_lag_s"] <= r["p99_lag_s"] for r in rows)
    total = sum(r["n_valid"] for r in rows)
    assert total == ingest.decode_reading_messages(spark, sf_mid).where("reject_reason IS NULL").count()


def test_one_bed_is_served_alone(spark, sf_small):
    from cardiolake.plans import monitoring

    every = {r["bed_number"]: r for r in monitoring.bed_heart_rate_api(spark, sf_small).collect()}
    one = monitoring.bed_heart_rate_api(spark, sf_small, bed="612")
    assert one.collect() == [every["612"]]
    assert "EqualTo(bed_number,612)" in one._jdf.queryExecution().toString()
    silent = monitoring.bed_heart_rate_api(spark, sf_small, bed="616").collect()
    assert [(r["bed_number"], r["real_time"], r["historical"]) for r in silent] == [("616", [], [])]


def test_signal_gaps_include_beds_that_stay_silent(spark):
    at = lambda minute: dt.datetime(2026, 3, 4, 10, minute, tzinfo=dt.timezone.utc)
    points = spark.createDataFrame([("1", at(0)), ("1", at(4)), ("1", at(20)), ("2", at(1)), ("3", at(29))], "bed_number string, ts timestamp")
    got = mon.signal_gaps(points, at(30)).orderBy("bed_number", "gap_start").select("bed_number", "gap_s", F.col("gap_end").isNull())
    assert [tuple(r) for r in got.collect()] == [("1", 960.0, False), ("1", 600.0, True), ("2", 1740.0, True)]


def test_episode_over_many_time_buckets(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rates = [121] * 50 + [120] + [0] + [200, 130] + [90] + [121]
    points = spark.createDataFrame([(bed, start + dt.timedelta(hours=i * step), r) for bed, step in (("1", 1), ("2", 7), ("3", 0.001)) for i, r in enumerate(rates)],
                                   "bed_number string, ts timestamp, heart_rate int")
    got = mon.high_rate_episodes(points).orderBy("bed_number", "started_at").collect()
    assert [(r.bed_number, r.n_points, r.peak, r.mean_heart_rate) for r in got] == [(b, *e) for b in "123" for e in ((50, 121, 121.0), (2, 200, 165.0), (1, 121, 121.0))]
    assert got[0].ended_at - got[0].started_at == dt.timedelta(hours=49)


def test_a_request_needs_a_bed(spark, sf_small):
    for bed in (None, ""):
        with pytest.raises(ValueError):
            plans.one_bed_request(spark, sf_small, bed)
    unseen = plans.one_bed_request(spark, sf_small, "no such bed", "nonsense").collect()
    assert [tuple(r) for r in unseen] == [("no such bed", [], [])]


def test_levels_shown_before_late_readings_arrived(spark):
    """Readings are made up for this test: minutes before 12:00 for the reading and for its arrival."""
    noon = dt.datetime(2026, 3, 3, 12, tzinfo=UTC)
    before = lambda minutes: noon - dt.timedelta(minutes=minutes)
    rows = [
        ("on time", 30, 29, 150), ("never seen", 30, -90, 150), ("replaced", 30, 29, 90), ("replaced", 30, -30, 130),
        ("old offset last", 30, -30, 90), ("old offset last", 30, 29, 130), ("at the boundary", 30, 0, 110),
    ]
    readings = spark.createDataFrame([(i, bed, before(at), before(arrival), rate) for i, (bed, at, arrival, rate) in enumerate(rows)],
                                     "offset long, bed_number string, ts timestamp, broker_ts timestamp, heart_rate int")
    got = {(r.bed_number, r.as_of.astimezone(UTC).hour): tuple(r)[2:] for r in mon.misjudged_levels(readings, noon, noon + 3 * dt.timedelta(hours=1)).collect()}
    assert got == {
        ("never seen", 12): (0.0, "normal", 150.0, "critical", 1), ("never seen", 13): (0.0, "normal", 150.0, "critical", 1),
        ("replaced", 12): (90.0, "normal", 130.0, "critical", 0), ("at the boundary", 12): (0.0, "normal", 110.0, "elevated", 1),
    }
