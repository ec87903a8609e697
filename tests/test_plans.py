"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from cardiolake.plans import hosts, ingest, monitoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(monitoring.bed_history_range(spark, sf_small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "stored_points" in line]
    assert scans
    assert all("written_at" not in line for line in scans)
    assert any("bed_number" in line and "PushedFilters" in line and "EqualTo(bed_number,612)" in line for line in scans)
    assert any("GreaterThanOrEqual(ts" in line for line in scans)


def test_top_k_is_limited_before_the_shuffle(spark, sf_small):
    plan = _plan(hosts.top_processes(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_payload_is_parsed_once(spark, sf_small):
    plan = _plan(ingest.late_reading_report(spark, sf_small))
    assert plan.count("parseJson") == 1
    # A filter that reached the checks would run them again for each of its conditions.
    assert not [line for line in plan.splitlines() if "Condition" in line and "schema_of_variant" in line.lower()]


def test_ordered_steps_shuffle_by_key_and_time_bucket(spark, sf_small):
    from cardiolake.operators.sequence import BUCKET, with_neighbors

    pts = spark.read.parquet(f"{sf_small}/stored_points.parquet").where("bed_number IS NOT NULL")
    plan = _plan(with_neighbors(pts, ["bed_number"], "ts", ["seq"], ["ts"]))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("bed_number" in line and BUCKET in line for line in exchanges)
