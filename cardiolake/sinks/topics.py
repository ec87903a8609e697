"""Publishing keyed messages to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(messages: DataFrame, target: dict) -> None:
    """Write ``key`` and ``value`` to a Kafka topic, or to a file topic when ``path`` is given.

    Kafka needs the ``spark-sql-kafka`` package on the classpath and the usual writer
    options (``kafka.bootstrap.servers``, ``topic``). The file topic keeps the same two
    columns in Parquet, so a file stream can replay it.
    """
    frame = messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("binary").alias("value"))
    options = dict(target)
    path = options.pop("path", None)
    if path:
        frame.write.mode("append").parquet(path)
    else:
        frame.write.format("kafka").options(**options).save()
