"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cardiolake.plans import ingest, monitoring


def test_distinct_beds_per_hour_within_five_percent(spark, sf_mid):
    approx = {r["hour"]: r for r in ingest.hourly_distinct_beds_approx(spark, sf_mid).collect()}
    valid = ingest.decode_reading_messages(spark, sf_mid).where("reject_reason IS NULL")
    exact = valid.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count("*").alias("n"), F.countDistinct("bed_number").alias("beds")).collect()
    assert len(exact) == len(approx)
    for row in exact:
        got = approx[row["hour"]]
        assert got["n_messages"] == row["n"]
        assert abs(got["n_beds"] - row["beds"]) <= math.ceil(0.05 * row["beds"])


def test_percentiles_within_rank_tolerance(spark, sf_mid):
    got = {r["bed_number"]: r for r in monitoring.bed_heart_rate_percentiles_approx(spark, sf_mid).collect()}
    pts = spark.read.parquet(f"{sf_mid}/stored_points.parquet").where("bed_number IS NOT NULL")
    latest = pts.groupBy("bed_number", "ts").agg(F.max_by("heart_rate", "seq").alias("hr"))
    rates = {r["bed_number"]: sorted(r["hrs"]) for r in latest.groupBy("bed_number").agg(F.collect_list("hr").alias("hrs")).collect()}
    assert set(got) == set(rates)
    for bed, values in rates.items():
        n = len(values)
        row = got[bed]
        assert row["n"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
