"""Readers for raw text files: device exports and load-test logs.

Spark's line reader keeps no line numbers, so files are read whole and split into
numbered lines inside each task. Each file is one row: this suits exports and logs of
up to a few hundred megabytes each; bigger inputs should be rotated into several files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_numbered_lines(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True,
                        name_col: str = "file_name", root: str | None = None) -> DataFrame:
    """``(<name_col>, line_no, value)`` for every line of every matching file.

    ``line_no`` counts from 1 within a file. ``name_col`` holds the path relative to
    ``root`` when given, else the bare file name. A final newline adds no empty line.
    """
    # ``text`` has its own ``wholetext`` argument, which overrides a reader option.
    files = spark.read.text(path, wholetext=True, pathGlobFilter=glob, recursiveFileLookup=recursive).select(F.col("_metadata.file_path").alias("_path"), F.col("value").alias("_text"))
    if root:
        # Everything up to and including the root folder's own name is dropped.
        base = re.escape(root.rstrip("/").rsplit("/", 1)[-1])
        name = F.regexp_replace(F.col("_path"), rf"^.*?/{base}/", "")
    else:
        name = F.regexp_extract(F.col("_path"), r"([^/]*)$", 1)
    body = F.regexp_replace(F.col("_text"), r"\n\z", "")
    lines = files.select(name.alias(name_col), F.posexplode(F.split(body, "\n")).alias("_pos", "value"))
    return lines.select(name_col, (F.col("_pos") + 1).cast("int").alias("line_no"), "value")


def read_monitor_export(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Monitor export files as ``file_name, line_no, value``."""
    return read_numbered_lines(spark, path, glob)


def read_log_tree(spark: SparkSession, root: str) -> DataFrame:
    """Load-test logs under ``root`` as ``path, line_no, line`` with paths relative to root."""
    return read_numbered_lines(spark, root, name_col="path", root=root).withColumnRenamed("value", "line")


def read_host_snapshots(spark: SparkSession, root: str, glob: str = "system_conditions_*.txt") -> DataFrame:
    """Host-condition snapshot files under ``root`` as ``path, content``, one row per file.

    ``path`` is relative to ``root``; only names matching ``glob`` are read.
    """
    files = spark.read.text(root, wholetext=True, pathGlobFilter=glob, recursiveFileLookup=True)
    base = re.escape(root.rstrip("/").rsplit("/", 1)[-1])
    path = F.regexp_replace(F.col("_metadata.file_path"), rf"^.*?/{base}/", "")
    return files.select(path.alias("path"), F.col("value").alias("content"))
