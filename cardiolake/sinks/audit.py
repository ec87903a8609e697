"""The consumer's audit log: one text line per reading, in run-stamped folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_stamp(at: dt.datetime) -> str:
    """Run stamp of a log name, ``yyyyMMddTHHmmss`` in UTC."""
    return at.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")


def write_audit_lines(lines: DataFrame, path: str, store: str, rate: int, at: dt.datetime) -> None:
    """Append ``line`` under ``db=<store>/rate=<rate>/run_id=<stamp>``, which the
    write-log analyses read back."""
    out = lines.select("line", F.lit(store).alias("db"), F.lit(int(rate)).alias("rate"), F.lit(run_stamp(at)).alias("run_id"))
    out.write.mode("append").partitionBy("db", "rate", "run_id").text(path)


def read_audit_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored audit lines as write logs: ``path`` (a log name with rate, store and run), ``line_no``, ``line``.

    Line numbers are unique, but not consecutive.
    """
    lines = spark.read.text(path)
    name = F.format_string("writes/%s/write_times_%smpm_%s_%s.log", F.col("db"), F.col("rate").cast("string"), F.col("db"), F.col("run_id"))
    return lines.select(name.alias("path"), (F.monotonically_increasing_id() + 1).alias("line_no"), F.col("value").alias("line"))
