"""Table sinks for readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.timeparse import utc_date


def with_reading_date(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``date``, the UTC calendar date of ``ts``."""
    return df.withColumn("date", utc_date(F.col(ts)))


def write_readings_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write readings partitioned by date and sorted by bed and time within each file.

    The date directories let range queries prune whole days; sorting within files
    keeps each bed's points together, so Parquet min/max statistics skip row groups.
    Range partitioning on (date, bed, time) spreads a busy day over many tasks
    instead of sending each day to one.
    """
    out = with_reading_date(df).repartitionByRange("date", "bed_number", "ts").sortWithinPartitions("date", "bed_number", "ts")
    out.write.mode(mode).partitionBy("date").parquet(path)
