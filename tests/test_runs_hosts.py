"""Load-test summaries, host snapshots and container statistics on hand-written lines."""

from __future__ import annotations

import datetime as dt

import pytest

from cardiolake.operators import hosts, runs

UTC = dt.timezone.utc


def _lines(spark, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def test_run_key_from_file_names(spark):
    lines = _lines(spark, {
        "global/influxdb/global_resource_log_100mpm_influxdb_20250410T234102.csv": ["h"],
        "per_message/baseline/per_message_resource_log_10mpm_baseline_20310203T040506.csv": ["h"],
        "writes/victoriametrics/write_times_1000mpm_victoriametrics_20250416T224318.log": ["x", "y"],
        "per_message/timescaledb/producer_log_20mpm_timescaledb_20310203T040506.csv": ["h"],
        "global/baseline/notes_000.txt": ["n"],
    })
    got = {r["path"].split("/")[-1]: r for r in runs.run_inventory(lines).collect()}
    w = got["write_times_1000mpm_victoriametrics_20250416T224318.log"]
    assert (w["kind"], w["db"], w["rate"], w["run_id"], w["n_lines"]) == ("writes", "victoriametrics", 1000, "20250416T224318", 2)
    assert got["producer_log_20mpm_timescaledb_20310203T040506.csv"]["kind"] == "other"
    n = got["notes_000.txt"]
    assert (n["kind"], n["db"], n["rate"], n["run_id"]) == ("other", None, None, None)


def test_producer_report_counts_and_shortfall(spark):
    head = "timestamp,CPU%,Memory_MB"
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)

    def sample(i, cpu):
        return f"{(base + dt.timedelta(seconds=i)).isoformat()},{cpu:.2f},100.00"

    full = [head] + [sample(0, 95.0)] + [sample(i, 1.0 + (i % 3)) for i in range(1, 450)] + ["x,nan,1", "short,1"]
    lines = _lines(spark, {
        "per_message/a/per_message_resource_log_100mpm_a_20260302T000000.csv": full,
        "per_message/a/per_message_resource_log_100mpm_a_20260302T010000.csv": full[:-3],
        "per_message/a/per_message_resource_log_100mpm_a_20260302T020000.csv": [head, sample(0, 90.0)],
    })
    got = {r["run_id"]: r for r in runs.producer_resource_report(lines).collect()}
    assert set(got) == {"20260302T000000", "20260302T010000"}
    a, b = got["20260302T000000"], got["20260302T010000"]
    assert a["first_cpu"] == 95.0 and a["max_cpu"] == 3.0 and a["messages_logged"] == 450
    assert (a["expected"], a["gap"], a["low_count"]) == (500, 50, False)
    assert (b["messages_logged"], b["gap"], b["low_count"]) == (449, 51, True)


def test_write_throughput(spark):
    lines = _lines(spark, {
        "writes/a/write_times_10mpm_a_20260302T000000.log": [
            "2026-03-02T00:00:00+00:00, 501, 80", "2026-03-02T00:00:01+00:00, 502, 81", "ERROR, 1, 2",
            "2026-03-02T00:00:03+00:00, 503, 82", "2026-03-02, 1, 1", "junk"],
        "writes/a/write_times_10mpm_a_20260302T010000.log": [
            "2026-03-02T00:00:00Z, 501, 80", "2026-03-02T00:00:00Z, 502, x"],
        "writes/a/write_times_10mpm_a_20260302T020000.log": ["2026-03-02T00:00:00Z, 501, 80"],
    })
    entries = runs.write_log_entries(lines)
    got = {r["run_id"]: r for r in runs.write_throughput_report(entries).collect()}
    a = got["20260302T000000"]
    assert (a["messages_written"], a["duration_s"], a["writes_per_sec"], a["avg_gap_ms"]) == (3, 3.0, 1.0, 1500.0)
    b = got["20260302T010000"]
    assert (b["writes_per_sec"], b["avg_gap_ms"]) == (0.0, 0.0)
    assert "20260302T020000" not in got
    rates = {r["line_no"]: r["heart_rate"] for r in entries.where("run_id = '20260302T010000'").collect()}
    assert rates == {1: 80, 2: None}
    gaps = {r["line_no"]: r["gap_ms"] for r in runs.inter_write_gaps(entries, bucket_seconds=1).where(
        "path like '%T000000%'").collect()}
    assert gaps == {1: None, 2: 1000.0, 4: 2000.0}


def test_messages_are_compared_with_the_write_log_of_the_same_test(spark):
    """Made-up logs: which write log belongs to a producer log, what was lost and how long messages waited."""
    def sent(*seconds):
        return ["timestamp,CPU%,Memory_MB"] + [f"2026-03-02T00:10:{s:06.3f}+00:00,1.0,20" for s in seconds]

    def written(*seconds):
        return [f"2026-03-02T00:10:{s:06.3f}+00:00, 501, 80" for s in seconds]

    producer, writes = "p/per_message_resource_log_10mpm_a_20260302T{}.csv", "w/write_times_10mpm_a_20260302T{}.log"
    lines = _lines(spark, {
        producer.format("001000"): sent(0, 1, 2, 3),
        writes.format("000500"): written(9),  # 300 s earlier, but not the latest
        writes.format("000959"): written(5, 5.5, 6, 2.5),
        "x/write_times_10mpm_a_20260302T000959.log": written(1),  # as late, by path after the other
        writes.format("001001"): written(1),  # began after the producer
        producer.format("010500"): sent(0, 1) + ["", "unreadable"],
        writes.format("010000"): written(4) + ["ERROR"],
        producer.format("020501"): sent(0),
        writes.format("020000"): written(4),  # 301 s earlier
        "p/per_message_resource_log_10mpm_b_20260302T001000.csv": ["timestamp,CPU%,Memory_MB"],
        "p/per_message_resource_log_10mpm_b_20269902T001000.csv": sent(1),  # no such month
    })
    key = lambda r: (r["db"], r["run_id"][9:13] if r["run_id"][4:6] != "99" else "none")
    got = {key(r): r for r in runs.delivery_report(lines).collect()}
    assert len(got) == 5
    numbers = lambda r: (r["write_path"], r["n_sent"], r["n_written"], r["n_lost"], r["first_write_delay_s"])
    assert numbers(got["a", "0010"]) == (writes.format("000959"), 4, 4, 0, 2.5)
    assert numbers(got["a", "0105"]) == (writes.format("010000"), 3, 1, 2, 4.0)
    assert numbers(got["a", "0205"]) == (None, 1, None, None, None)
    assert numbers(got["b", "0010"]) == (None, 0, None, None, None)
    assert numbers(got["b", "none"]) == (None, 1, None, None, None)

    got = {key(r): r for r in runs.latency_report(lines).collect()}
    numbers = lambda r: (r["comparable"], r["n_messages"], r["mean_delay_s"], r["p95_delay_s"], r["max_delay_s"], r["peak_waiting"])
    # Delays of 5, 4.5, 4 and -0.5 s; from second 2 on, three messages wait.
    assert numbers(got["a", "0010"]) == (True, 4, 3.25, 5.0, 5.0, 3)
    assert numbers(got["a", "0105"]) == (False, 0, None, None, None, None)
    assert numbers(got["a", "0205"]) == (False, 0, None, None, None, None)


def test_store_report_keeps_runs_without_clean_samples(spark):
    lines = _lines(spark, {
        "global/a/global_resource_log_10mpm_a_20260302T000000.csv": ["Timestamp,CPU%,Memory_MB\r", "2026-03-02T00:00:00Z,ERROR,ERROR\r", "\r"],
        "global/a/global_resource_log_10mpm_a_20260302T010000.csv": ["Timestamp,CPU%,Memory_MB\r", "2026-03-02T00:00:00Z,1.5,20\r",
                                                                     "2026-03-02T00:00:07Z,--,20\r", "2026-03-02T00:00:14Z,0.5,22\r"],
    })
    got = {r["run_id"]: r for r in runs.store_resource_report(lines).collect()}
    assert got["20260302T000000"]["n_samples"] == 0 and got["20260302T000000"]["avg_cpu"] is None
    b = got["20260302T010000"]
    assert (b["n_samples"], b["avg_cpu"], b["max_cpu"], b["avg_mem"], b["max_mem"]) == (2, 1.0, 1.5, 21.0, 22.0)


@pytest.mark.parametrize("value,cpu,mem,err", [
    ("0.40%,19.8MiB / 7.6GiB", 0.40, 19.8, False),
    ("  1.00%,1.5GiB / 2GiB  ", 1.0, 1536.0, False),
    ("2.39%,512KiB / 512MiB", 2.39, 0.5, False),
    ("0.5%,0.125MiB", 0.5, 0.12, False),
    ("0.38%,190.9MB / 7.6GiB", None, None, True),
    ("0.10%,0B / 1GiB", None, None, True),
    ("--", None, None, True),
    ("", None, None, True),
    ("1.0% 20MiB", None, None, True),
    ("abc%,20MiB", None, None, True),
])
def test_container_stats(spark, value, cpu, mem, err):
    df = spark.createDataFrame([("c", dt.datetime(2026, 3, 2, tzinfo=UTC), value)], "container string, sampled_at timestamp, value string")
    r = hosts.container_stats(df).collect()[0]
    assert (r["cpu_pct"], r["mem_mb"], r["is_error"]) == (cpu, mem, err)


def test_host_snapshot_parsing(spark):
    content = ("Timestamp: 2026-03-02T00:00:00.1 UTC\nPlatform: macOS-15\nCPU Cores: 10\nCPU Usage:  12.5% \n"
               "Memory: 16.00 GB\nMemory Used: n/a\nMemory Usage: 40%\nBattery: N/A\nPlugged in: True\nCPU Cores: 12\n\n"
               "Top 15 Running Applications by CPU:\nCOMM %CPU\nwindow_srv 13.5\n")
    df = spark.createDataFrame([
        ("system_info/h/system_conditions_100mpm_influxdb.txt", content),
        ("system_info/h/system_conditions_20mpm_baseline.txt", "Platform: Linux\n"),
        ("system_info/h/notes.txt", "Platform: x\n"),
    ], "path string, content string")
    got = {r["path"]: r for r in hosts.host_conditions(df).collect()}
    assert len(got) == 2
    a = got["system_info/h/system_conditions_100mpm_influxdb.txt"]
    assert (a["db"], a["rate"], a["timestamp"], a["cpu_cores"], a["cpu_usage_pct"]) == ("influxdb", 100, "2026-03-02T00:00:00.1 UTC", 12, 12.5)
    assert (a["memory_gb"], a["memory_used_gb"], a["memory_usage_pct"], a["battery_pct"], a["plugged_in"]) == (16.0, None, 40.0, None, True)
    b = got["system_info/h/system_conditions_20mpm_baseline.txt"]
    assert b["platform"] == "Linux" and b["cpu_cores"] is None and b["plugged_in"] is None


def test_top_processes_ties_and_limit(spark):
    rows = [("s", f"p{i:02d}", float(i % 5)) for i in range(30)] + [("s", "zz", None), ("t", "b", 1.0), ("t", "a", 1.0)]
    df = spark.createDataFrame(rows, "snapshot_id string, command string, cpu_pct double")
    got = sorted((r["snapshot_id"], r["rank"], r["command"]) for r in hosts.top_processes(df).collect())
    s = [c for sid, _, c in got if sid == "s"]
    assert len(s) == 15 and s[:6] == ["p04", "p09", "p14", "p19", "p24", "p29"]
    assert [c for sid, _, c in got if sid == "t"] == ["a", "b"]
