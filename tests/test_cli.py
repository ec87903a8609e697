"""The command line lists the jobs and runs one into a file."""

from __future__ import annotations

import os
import tempfile

from cardiolake.__main__ import jobs, main


def test_lists_every_plan_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs()) >= 60
    assert any(line.startswith("critical_beds_dashboard ") for line in listed)


def test_runs_a_job_into_parquet(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "zones")
    assert main(["bed_zones", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf_small, "stored_points.parquet")).where(
        "bed_number IS NOT NULL").select("bed_number").distinct().count()
