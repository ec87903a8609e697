"""Stored points: resolution of repeated writes and time-range selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utc(value: str | dt.datetime) -> dt.datetime:
    """An aware UTC datetime from ISO text or a datetime (naive means UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def in_range(ts: Column, start: dt.datetime, stop: dt.datetime) -> Column:
    """``start <= ts < stop``: start inclusive, stop exclusive."""
    return (ts >= F.lit(start)) & (ts < F.lit(stop))


def latest_writes(points: DataFrame, keep_null_bed: bool = False) -> DataFrame:
    """One row per ``(bed_number, ts)`` holding the write with the greatest ``seq``.

    A second write of the same bed and instant replaces the first, as in a point
    store. Rows with a NULL bed are dropped unless ``keep_null_bed``; then they form
    their own series per instant. Adds ``n_writes`` and ``changed`` (the group held
    more than one heart rate).
    """
    if not keep_null_bed:
        points = points.where(F.col("bed_number").isNotNull())
    latest = F.max_by(F.struct("seq", "heart_rate", "written_at"), F.col("seq"))
    return points.groupBy("bed_number", "ts").agg(
        latest.alias("_w"),
        F.count(F.lit(1)).alias("n_writes"),
        (F.min("heart_rate") != F.max("heart_rate")).alias("changed"),
    ).select(
        "bed_number", "ts",
        F.col("_w.seq").alias("seq"),
        F.col("_w.heart_rate").alias("heart_rate"),
        F.col("_w.written_at").alias("written_at"),
        "n_writes", "changed",
    )


def resolved_points(points: DataFrame, start: dt.datetime | None = None, stop: dt.datetime | None = None,
                    keep_null_bed: bool = False) -> DataFrame:
    """``bed_number, ts, heart_rate`` after resolution, optionally within ``[start, stop)``.

    The time filter is applied before the grouping so that it reaches the scan.
    """
    if start is not None and stop is not None:
        points = points.where(in_range(F.col("ts"), start, stop))
    if not keep_null_bed:
        points = points.where(F.col("bed_number").isNotNull())
    # Only the rate travels with the winning write, so the scan reads four columns.
    return points.groupBy("bed_number", "ts").agg(F.max_by("heart_rate", "seq").alias("heart_rate"))
