"""Sinks and sources: round trips, escaping, fallback and per-target fan-out status."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardiolake.operators import ingest as ing
from cardiolake.operators.decode import decode_readings
from cardiolake.plans import ingest as ingest_plans
from cardiolake.plans import monitoring, streams
from cardiolake.schemas import STORED_POINTS
from cardiolake.sources.files import read_log_tree, read_monitor_export
from cardiolake.sources.replicas import read_with_fallback
from oracle import rows_of_spark

UTC = dt.timezone.utc


def test_extracted_csv_round_trip_and_empty_input(spark, sf_mid):
    out = tempfile.mkdtemp(prefix="csv-")
    got = ingest_plans.extracted_csv_roundtrip(spark, sf_mid, out_dir=os.path.join(out, "a"))
    want = ingest_plans.extract_export_job(spark, sf_mid, out_dir=os.path.join(out, "b")).select("bed_number", "heart_rate")
    assert rows_of_spark(got) == rows_of_spark(want)
    empty = spark.createDataFrame([], "bed_number string, heart_rate int")
    ingest_plans.write_extracted_csv(empty, os.path.join(out, "empty"))
    with pytest.raises(ValueError):
        ingest_plans.read_extracted_csv(spark, os.path.join(out, "empty"))
    with pytest.raises(Exception):
        ingest_plans.read_extracted_csv(spark, os.path.join(out, "missing"))


def test_export_extraction_rules(spark):
    # Made-up export lines covering each rule.
    lines = ['"2026-03-02 10:00:01";"Bed 601";"HR";"90";"bpm"', '"t";"bed 601";"HR";"90"', '"t";"Bed 601";"hr";"90"',
             '"t";"Bed 601";"HR";"-?-"', '"t";"Bed 601";"HR";" 90"', '"t";"Bed 0601";"HR";"0072"',
             '"t";"Bed ٦٠١";"HR";"٩٠"', '"t";"Bed 601";"HR";"99999999999"', '"t";"Bed 601";"Bed 602";"HR";"80";"HR";"81"',
             '"t";"Bed 605";"SpO2";"97"', 'Bed 601;"HR";"80"', '"t";"Bed 601 ";"HR";"80"', 'Bed 1;"Bed 602";"HR";"80"']
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(lines)], "file_name string, line_no int, value string")
    got = {r["line_no"]: (r["bed_number"], r["heart_rate"]) for r in ing.extract_readings(df).collect()}
    assert got == {1: ("601", 90), 6: ("0601", 72), 7: ("٦٠١", 90), 9: ("601", 80), 13: ("602", 80)}


def test_publish_then_decode_is_identity(spark, sf_mid):
    pts = spark.read.parquet(os.path.join(sf_mid, "stored_points.parquet")).where("bed_number IS NOT NULL")
    enc = ing.encode_readings(pts).select("seq", "ts", F.col("value").cast("binary").alias("value"))
    dec = decode_readings(enc.select("seq", "value"))
    assert dec.where("reject_reason IS NOT NULL").count() == 0
    same = (dec.join(pts.select("seq", F.col("bed_number").alias("b0"), F.col("ts").alias("t0"), F.col("heart_rate").alias("h0")), "seq")
            .where((F.col("bed_number") == F.col("b0")) & (F.col("ts") == F.col("t0")) & (F.col("heart_rate") == F.col("h0"))))
    assert same.count() == enc.count()
    sample = enc.limit(1).collect()[0]
    text = sample["value"].decode()
    assert text.startswith('{"bed_number": "') and '", "timestamp": "' in text and text.endswith("}")
    assert text[text.index('"timestamp": "') + 14:].startswith(sample["ts"].strftime("%Y-%m-%dT%H:%M:%S."))


def test_line_formats_escape(spark):
    pts = spark.createDataFrame([(1, 'a b,c=d"\\', dt.datetime(2026, 3, 4, 0, 0, 1, 500000, tzinfo=UTC), 80, None)], STORED_POINTS)
    lp = ing.line_protocol(pts).first()["line"]
    assert lp == 'heart_rate,bed_number=a\\ b\\,c\\=d"\\ heart_rate=80i 1772582401500000000'
    ex = ing.exposition_lines(pts).first()["line"]
    assert ex == 'heart_rate{bed="a b,c=d\\"\\\\"} 80 1772582401'
    assert ing.exposition_lines(pts, precision="ms").first()["line"].endswith(" 80 1772582401500")


def test_readings_table_round_trip(spark, sf_mid):
    out = os.path.join(tempfile.mkdtemp(prefix="tbl-"), "t")
    back = monitoring.readings_table_by_date(spark, sf_mid, out_dir=out)
    src = spark.read.parquet(os.path.join(sf_mid, "stored_points.parquet")).select(
        "seq", "bed_number", "ts", "heart_rate", F.to_date("ts").alias("date"))
    assert rows_of_spark(back) == rows_of_spark(src)
    assert any(name.startswith("date=") for name in os.listdir(out))


def test_replica_fallback(spark, sf_small):
    root = tempfile.mkdtemp(prefix="rep-")
    copy, empty = os.path.join(root, "copy"), os.path.join(root, "empty")
    spark.read.parquet(os.path.join(sf_small, "stored_points.parquet")).write.parquet(copy)
    spark.createDataFrame([], STORED_POINTS).write.parquet(empty)
    missing = os.path.join(root, "missing")

    def reader(p):
        return lambda: spark.read.parquet(p)

    got = read_with_fallback([("r1", reader(missing)), ("r2", reader(copy)), ("r3", reader(empty))])
    assert got.select("replica").distinct().collect()[0]["replica"] == "r2"
    assert got.count() == spark.read.parquet(copy).count()
    assert read_with_fallback([("r1", reader(missing)), ("r3", reader(empty)), ("r2", reader(copy))]).count() == 0
    with pytest.raises(RuntimeError):
        read_with_fallback([("r1", reader(missing))])


def test_failed_target_does_not_stop_the_others(spark, sf_small):
    root = tempfile.mkdtemp(prefix="fan-")
    blocker = os.path.join(root, "not_a_folder")
    with open(blocker, "w") as fh:
        fh.write("a plain file where a target folder should be")
    targets = [{"name": "ok_1", "path": os.path.join(root, "t1")}, {"name": "broken", "path": os.path.join(blocker, "t2")},
               {"name": "ok_2", "kind": "line_protocol", "path": os.path.join(root, "t3")}]
    status = {r["target"]: r for r in streams.replicated_write_status(spark, sf_small, out_dir=os.path.join(root, "o"),
                                                                      targets=targets).collect()}
    assert status["ok_1"]["ok"] and status["ok_2"]["ok"] and not status["broken"]["ok"]
    assert spark.read.parquet(os.path.join(root, "t1")).count() == status["ok_1"]["n_rows"]
    counters = spark.read.parquet(os.path.join(root, "o", "counters")).first()
    assert counters["failed"] == counters["invalid"] + status["broken"]["n_rows"]


def test_numbered_line_readers(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    os.makedirs(os.path.join(root, "global", "a"))
    with open(os.path.join(root, "global", "a", "global_resource_log_10mpm_a_20260302T000000.csv"), "w") as fh:
        fh.write("Timestamp,CPU%,Memory_MB\r\n2026-03-02T00:00:00Z,1.0,2.0\r\n")
    with open(os.path.join(root, "export.txt"), "w") as fh:
        fh.write('"h"\n"t";"Bed 601";"HR";"90"\n\n')
    tree = {(r["path"], r["line_no"]): r["line"] for r in read_log_tree(spark, os.path.join(root, "global")).collect()}
    assert tree == {("a/global_resource_log_10mpm_a_20260302T000000.csv", 1): "Timestamp,CPU%,Memory_MB\r",
                    ("a/global_resource_log_10mpm_a_20260302T000000.csv", 2): "2026-03-02T00:00:00Z,1.0,2.0\r"}
    export = sorted((r["file_name"], r["line_no"], r["value"]) for r in read_monitor_export(spark, root, glob="*.txt").collect())
    assert export == [("export.txt", 1, '"h"'), ("export.txt", 2, '"t";"Bed 601";"HR";"90"'), ("export.txt", 3, "")]


def test_host_snapshot_files(spark):
    from cardiolake.operators.hosts import host_conditions
    from cardiolake.sources.files import read_host_snapshots

    root = tempfile.mkdtemp(prefix="hosts-")
    os.makedirs(os.path.join(root, "h1"))
    with open(os.path.join(root, "h1", "system_conditions_10mpm_baseline.txt"), "w") as fh:
        fh.write("Timestamp: t\nCPU Cores: 8\nBattery: 80%\n")
    with open(os.path.join(root, "h1", "other.txt"), "w") as fh:
        fh.write("CPU Cores: 1\n")
    got = host_conditions(read_host_snapshots(spark, root)).collect()
    assert [(r["path"], r["db"], r["rate"], r["cpu_cores"], r["battery_pct"]) for r in got] == [
        ("h1/system_conditions_10mpm_baseline.txt", "baseline", 10, 8, 80)]
