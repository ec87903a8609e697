"""Access to the project tables stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "reading_messages",
    "stored_points",
    "monitor_lines",
    "heartbeat_messages",
    "roster",
    "role_changes",
    "zones",
    "run_log_lines",
    "host_snapshots",
    "process_samples",
    "stats_lines",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet keeps its own schema, so nothing is inferred."""
    return spark.read.parquet(table_path(data_dir, name))
