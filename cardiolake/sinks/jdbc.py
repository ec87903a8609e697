"""Appending readings to SQL stores over JDBC.

A target names ``url``, ``table`` and optional ``properties``; rows have the table's own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_BATCH_SIZE = 1000


def append_rows(rows: DataFrame, target: dict, batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Append rows in batched INSERTs, one connection per task; nothing is merged or removed."""
    props = {"batchsize": str(batch_size), **target.get("properties", {})}
    rows.write.mode("append").jdbc(target["url"], target["table"], properties=props)


def read_rows(spark: SparkSession, target: dict) -> DataFrame:
    return spark.read.jdbc(target["url"], target["table"], properties=target.get("properties"))


def missing_copies(new: DataFrame, earlier: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``new`` that a table lacks which should hold ``earlier`` and ``new``, repeated rows counted.

    Used when an append was cut off and part of it may be stored.
    """
    columns = new.columns
    held = stored.select(*columns).withColumn("_n", F.lit(1)).unionByName(earlier.withColumn("_n", F.lit(-1)))
    held = held.groupBy(*columns).agg(F.sum("_n").alias("_held")).where("_held > 0")
    copies = new.withColumn("_copy", F.row_number().over(Window.partitionBy(*columns).orderBy(F.lit(1))))
    same = [copies[c].eqNullSafe(held[c]) for c in columns]
    return copies.join(held, [*same, copies["_copy"] <= held["_held"]], "left_anti").select(*columns)
