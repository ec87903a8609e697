"""Idempotent per-micro-batch writes.

``foreachBatch`` is at-least-once: after a failure the same batch id is run again
with the same input. Every output written here is partitioned by ``batch_id`` and
written with dynamic partition overwrite, so a re-run replaces exactly what the
first attempt wrote and nothing is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id").format(fmt).save(path))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
