"""Values that must pass through unchanged, and batches that arrive again."""

from __future__ import annotations

from cardiolake.operators.runs import resource_samples, write_log_entries
from cardiolake.sinks.files import write_csv


def test_infinite_samples_are_rejected(spark):
    path = "global/baseline/global_resource_log_10mpm_baseline_20310102T030405.csv"
    lines = [(path, 1, "Timestamp,CPU%,Memory_MB"), (path, 2, "2031-01-02T03:04:05+00:00,1e999,10"), (path, 3, "2031-01-02T03:04:06+00:00,1.5,10")]
    got = resource_samples(spark.createDataFrame(lines, "path string, line_no int, line string")).collect()
    assert [r.cpu_pct for r in got] == [1.5]


def test_write_log_with_windows_line_ends(spark):
    path = "writes/baseline/write_times_10mpm_baseline_20310102T030405.log"
    lines = spark.createDataFrame([(path, 1, "2031-01-02T03:04:05, 612, 80\r")], "path string, line_no int, line string")
    assert [r.heart_rate for r in write_log_entries(lines).collect()] == [80]


def test_csv_keeps_spaces(spark, tmp_path):
    out = str(tmp_path / "beds")
    write_csv(spark.createDataFrame([(" 612 ",)], "bed string"), out)
    read = spark.read.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(out)
    assert read.first().bed == " 612 "
