"""Helpers shared by the training-data operators."""

from __future__ import annotations

import math

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardiolake.session import fresh_dir, ship_package


BATCH_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and return the table read back.

    Later steps then read finished files: nothing before them runs twice, and losing an
    executor costs no recomputation of earlier steps.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ready(spark: SparkSession) -> SparkSession:
    """Make the package importable on the executors and bound what a Python task gets at once.

    Texts differ in length by orders of magnitude, so batches are bounded in bytes, not rows.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def storage(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system (local, HDFS or an object store) of a folder, and the path on it."""
    if path.startswith("/"):
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(path)


def parts_for(df: DataFrame, column: str, part_bytes: int) -> int:
    """How many parts of about ``part_bytes`` the text or binary ``column`` fills."""
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, math.ceil(total / part_bytes))


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of an undirected graph: ``node`` and ``root``, for every node with an edge.

    Stars are contracted in turn: every node links its larger neighbours, then its smaller ones,
    to the smallest node it knows. Edges never grow in number, and the depth falls by half each
    round. Each round is a written table, so lineage stays short and a lost executor costs one
    round at most.
    """
    now = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct()
    seen = None
    while True:
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node")
        small = small.select("node", F.col("low").alias("root")).unionByName(small.select(F.col("root").alias("node"), F.col("low").alias("root")))
        now = stored(small.where("node <> root").distinct(), "components")
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if mark == seen:
            return now
        seen = mark
