"""Reports that combine several summaries, on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from cardiolake.operators import availability, ingest, runs

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
STORE = "db string, rate int, run_id string, avg_cpu double, avg_mem double"
PRODUCER = STORE + ", messages_logged long"
WRITES = "db string, rate int, run_id string, messages_written long, writes_per_sec double, avg_gap_ms double"


def _summaries(spark):
    store = spark.createDataFrame([("a", 10, "1", 2.0, 30.0), ("a", 10, "2", 4.0, None), ("b", None, "1", None, None)], STORE)
    producer = spark.createDataFrame([("a", 10, "1", 1.0, 20.0, 50), ("a", 20, "1", 3.0, 21.0, 90)], PRODUCER)
    writes = spark.createDataFrame([("a", 10, "1", 49, 0.5, 2000.0), ("b", None, "1", 7, 1.5, 600.0)], WRITES)
    return store, producer, writes


def test_scorecard_joins_runs_without_a_store_rate(spark):
    got = {(r["db"], r["rate"]): tuple(r)[2:] for r in runs.scorecard(*_summaries(spark)).collect()}
    assert got == {
        ("a", 10): (2, 1, 1, 3.0, 1.0, 50, 49, 0.5),
        ("a", 20): (0, 1, 0, None, 3.0, 90, None, None),
        ("b", None): (1, 0, 1, None, None, None, 7, 1.5),
    }


def test_chart_series_average_repeated_runs(spark):
    got = {(r["source"], r["metric"], r["rate"], r["db"]): (r["value"], r["n_runs"]) for r in runs.chart_series(*_summaries(spark)).collect()}
    assert got["store", "avg_cpu", 10, "a"] == (3.0, 2)
    assert got["store", "avg_mem", 10, "a"] == (30.0, 1)
    assert got["writes", "avg_gap_ms", None, "b"] == (600.0, 1)
    assert ("store", "avg_cpu", None, "b") not in got and len(got) == 10


def test_warmup_sample_is_the_earliest_not_the_first_line(spark):
    path = "p/per_message_resource_log_10mpm_a_20260302T000000.csv"
    text = ["timestamp,CPU%,Memory_MB", "2026-03-02T00:00:05Z,1.0,20", "2026-03-02T00:00:01Z,95.0,21", "2026-03-02T00:00:00Z,x,21"]
    lines = spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(text)], "path string, line_no int, line string")
    row = runs.producer_warmup_samples(lines).collect()
    assert [(r["line_no"], r["cpu_pct"], r["mem_mb"], r["db"], r["rate"]) for r in row] == [(3, 95.0, 21.0, "a", 10)]


def test_audit_line_holds_time_bed_and_rate(spark):
    valid = spark.createDataFrame([(1, "601", 80)], "offset long, bed_number string, heart_rate int")
    at = START + dt.timedelta(microseconds=5)
    assert ingest.audit_lines(valid, at).first()["line"] == "2026-03-02T00:00:00.000005+00:00, 601, 80"


def test_group_summary_counts_outages_and_blocked_takeovers(spark):
    """The primary beats at 0 and 40 s; the second standby finds the lock held."""
    at = lambda s: START + dt.timedelta(seconds=s)
    roster = spark.createDataFrame([(g, c, i, START) for g in "gh" for i, c in enumerate(("p", "s", "t"))],
                                   "group_id string, consumer_id string, rank int, started_at timestamp")
    beats = spark.createDataFrame([(0, "g", "p", at(0)), (1, "g", "p", at(40))], "offset long, group_id string, consumer_id string, arrival timestamp")
    locks = spark.createDataFrame([("g", at(1), "s")], "group_id string, ts timestamp, holder string")
    timeouts = availability.primary_timeouts(roster, beats, at(45))
    second = availability.second_standby_takeovers(roster, beats, locks, at(45))
    summary = availability.group_summary(roster, beats, timeouts, second, availability.lock_holder_as_of(roster, locks, at(45)))
    got = {r["group_id"]: tuple(r)[1:] for r in summary.collect()}
    # Group h never beats: its primary is overdue from 10 s on and the free lock is taken.
    assert got == {"g": (1, 0, 25.0, 25.0, 0, 1, 2, True), "h": (1, 1, 0.0, None, 1, 0, 0, False)}
