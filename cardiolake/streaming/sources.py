"""Streaming sources with explicit schemas.

A source is a dict. ``{"format": "kafka", "subscribe": ..., "kafka.bootstrap.servers": ...}``
reads a Kafka topic (the ``spark-sql-kafka`` package must be on the classpath);
``{"path": folder, "glob": pattern}`` replays Parquet files of the same columns, in
file order, which is how a captured topic is backfilled. ``max_files_per_trigger``
or Kafka's ``maxOffsetsPerTrigger`` bound each micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardiolake.schemas import HEARTBEAT_TOPIC, READING_TOPIC


def file_source(data_dir: str, table: str, max_files_per_trigger: int | None = None) -> dict:
    """A replay source for ``<data_dir>/<table>.parquet`` (a file or a folder of files)."""
    path = os.path.join(data_dir, f"{table}.parquet")
    if os.path.isdir(path):
        src = {"path": path}
    else:
        src = {"path": data_dir, "glob": f"{table}.parquet"}
    if max_files_per_trigger:
        src["max_files_per_trigger"] = max_files_per_trigger
    return src


def _kafka(spark: SparkSession, options: dict) -> DataFrame:
    return spark.readStream.format("kafka").option("startingOffsets", "earliest").options(**options).load()


def stream_of(spark: SparkSession, schema: StructType, source: dict) -> DataFrame:
    """A streaming DataFrame of ``schema`` from a file replay source."""
    reader = spark.readStream.schema(schema)
    if source.get("glob"):
        reader = reader.option("pathGlobFilter", source["glob"])
    if source.get("max_files_per_trigger"):
        reader = reader.option("maxFilesPerTrigger", int(source["max_files_per_trigger"]))
    return reader.parquet(source["path"])


def reading_stream(spark: SparkSession, source: dict) -> DataFrame:
    """The readings topic as ``offset, partition, key, value, broker_ts``."""
    if source.get("format") == "kafka":
        opts = {k: v for k, v in source.items() if k != "format"}
        raw = _kafka(spark, opts)
        return raw.select("offset", "partition", F.col("key").cast("string").alias("key"), "value",
                          F.col("timestamp").alias("broker_ts"))
    return stream_of(spark, READING_TOPIC, source)


def heartbeat_stream(spark: SparkSession, source: dict) -> DataFrame:
    """The heartbeat topic as ``offset, group_id, value, broker_ts``; the message key is the group."""
    if source.get("format") == "kafka":
        opts = {k: v for k, v in source.items() if k != "format"}
        raw = _kafka(spark, opts)
        return raw.select("offset", F.col("key").cast("string").alias("group_id"), "value",
                          F.col("timestamp").alias("broker_ts"))
    return stream_of(spark, HEARTBEAT_TOPIC, source)
