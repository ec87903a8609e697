"""Continuous ingest of the readings topic.

One checkpointed query reads the topic and, per micro-batch: decodes and validates
every message, stores the valid readings in a date-partitioned table, dead-letters the
rest with their raw value and reason, appends one audit line per valid reading,
publishes the received / invalid / processed / failed counters, and delivers the readings
to every configured target (``streaming.delivery``), without letting one failure stop the others. No watermark is applied: late and early-clock readings are
stored like any other, and retries are all kept. Decoding needs no shuffle.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardiolake.operators.decode import decode_readings
from cardiolake.operators.ingest import audit_lines
from cardiolake.sinks.audit import run_stamp
from cardiolake.session import path_exists
from cardiolake.sinks.tables import with_reading_date
from cardiolake.streaming.batches import run_to_end, write_batch
from cardiolake.streaming.delivery import Deliveries
from cardiolake.streaming.sources import reading_stream

READINGS = "readings"
DEAD_LETTERS = "dead_letters"
AUDIT = "audit"
COUNTERS = "counters"
TARGET_STATUS = "target_status"
STATUS = "target string, of_batch long, n_rows long, ok boolean, error string"


def process_batch(batch: DataFrame, batch_id: int, out: str, deliveries: Deliveries, store: str, rate: int,
                  run_id: str) -> None:
    """Everything ingest does for one micro-batch."""
    spark = batch.sparkSession
    bad = F.col("reject_reason").isNotNull()
    # Several outputs read what is kept here, so it holds raw payloads, the bulk of a message, only where they are dead-lettered.
    decoded = decode_readings(batch).select("offset", F.when(bad, F.col("value")).alias("value"), "bed_number", "ts", "heart_rate",
                                            "reject_reason", "broker_ts").persist()
    obs = Observation(f"ingest_{batch_id}")
    observed = decoded.observe(obs, F.count_if(~bad).alias("received"), F.count_if(bad).alias("invalid"))
    valid = observed.where(~bad).select("offset", "bed_number", "ts", "heart_rate", "broker_ts")
    write_batch(with_reading_date(valid), os.path.join(out, READINGS), batch_id, partition_by=("date",))
    counts = obs.get
    received, invalid = int(counts.get("received", 0)), int(counts.get("invalid", 0))

    rejects = decoded.where(bad).select("offset", "value", "reject_reason", "broker_ts")
    write_batch(rejects, os.path.join(out, DEAD_LETTERS), batch_id)

    valid_rows = decoded.where(~bad).select("offset", "bed_number", "ts", "heart_rate", "broker_ts")
    logged_at = dt.datetime.now(dt.timezone.utc)
    lines = audit_lines(valid_rows, logged_at).select("line", F.lit(store).alias("db"), F.lit(int(rate)).alias("rate"),
                                                     F.lit(run_id).alias("run_id"))
    write_batch(lines, os.path.join(out, AUDIT), batch_id, partition_by=("db", "rate", "run_id"), fmt="text")

    outcomes = deliveries.deliver(batch_id, received)
    write_failures = sum(n_rows for _, _, n_rows, ok, _ in outcomes if not ok)
    write_batch(spark.createDataFrame(outcomes, STATUS), os.path.join(out, TARGET_STATUS), batch_id)

    counter_row = [(received, invalid, received, invalid + write_failures, write_failures)]
    counters = spark.createDataFrame(counter_row, "received long, invalid long, processed long, failed long, write_failures long")
    write_batch(counters, os.path.join(out, COUNTERS), batch_id)
    decoded.unpersist()


def _run_id(spark: SparkSession, out: str) -> str:
    """The run stamp of an output folder, fixed when ingest first starts there.

    A restart keeps it, so a batch that runs again replaces its own audit lines.
    """
    path = os.path.join(out, "run_id")
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        spark.createDataFrame([(run_stamp(dt.datetime.now(dt.timezone.utc)),)], "value string").write.mode("append").text(path)
    return spark.read.text(path).agg(F.min("value")).first()[0]


def start_ingest(spark: SparkSession, source: dict, out: str, checkpoint: str, targets: list[dict] | None = None,
                 store: str = "baseline", rate: int = 0, trigger: dict | None = None):
    """Start the ingest query; ``trigger`` defaults to processing everything available."""
    run_id = _run_id(spark, out)
    deliveries = Deliveries(spark, out, targets or [], lambda: read_readings(spark, out))
    stream = reading_stream(spark, source)
    writer = stream.writeStream.queryName(f"ingest_{os.path.basename(out)}").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda df, bid: process_batch(df, bid, out, deliveries, store, rate, run_id))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_readings(spark: SparkSession, out: str) -> DataFrame:
    """The stored readings table written by ingest."""
    schema = "offset long, bed_number string, ts timestamp, heart_rate int, broker_ts timestamp, date date, batch_id long"
    return spark.read.schema(schema).parquet(os.path.join(out, READINGS))


def read_counters(spark: SparkSession, out: str) -> DataFrame:
    """Per-batch counters written by ingest."""
    schema = "received long, invalid long, processed long, failed long, write_failures long, batch_id long"
    return spark.read.schema(schema).parquet(os.path.join(out, COUNTERS))


def read_target_status(spark: SparkSession, out: str) -> DataFrame:
    """Every delivery attempt: the target, the batch it was ``of_batch``, and the batch during which it was made."""
    return spark.read.schema(STATUS + ", batch_id long").parquet(os.path.join(out, TARGET_STATUS))


def deliver_open(spark: SparkSession, out: str, targets: list[dict]) -> list[tuple[str, int]]:
    """Send again what targets refused, without new messages; returns what is still open."""
    deliveries = Deliveries(spark, out, targets, lambda: read_readings(spark, out))
    deliveries.deliver()
    return deliveries.open()


def run_ingest(spark: SparkSession, source: dict, out: str, targets: list[dict] | None = None, **kw) -> None:
    """Run ingest over everything available and wait for it."""
    run_to_end(start_ingest(spark, source, out, os.path.join(out, "_checkpoint"), targets, **kw))


def consumer_lag(query) -> int:
    """Messages the ingest query is behind the end of the topic, from its last progress.

    Kafka sources report ``maxOffsetsBehindLatest`` per trigger; a file replay has no
    lag and reports 0, as does a query that has not made progress yet.
    """
    progress = query.lastProgress or {}
    lag = 0
    for source in progress.get("sources", []):
        metrics = source.get("metrics") or {}
        value = metrics.get("maxOffsetsBehindLatest")
        if value is not None:
            lag = max(lag, int(float(value)))
    return lag
