"""Keyed streams: redelivery removal, point upserts, last-seen heartbeats and
the live alert board.

Each ``foreachBatch`` sink writes what its batch holds idempotently per batch id. Readers
resolve the latest version of each key, so the result never depends on how the input
was cut into micro-batches, and nothing is dropped for being late.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.functions.timeparse import utc_date
from cardiolake.operators.decode import decode_heartbeats, decode_readings
from cardiolake.operators.monitoring import assign_zone, bed_means, known_beds
from cardiolake.operators.points import in_range
from cardiolake.schemas import STORED_POINTS
from cardiolake.session import path_exists, work_root
from cardiolake.streaming.batches import run_to_end, write_batch
from cardiolake.streaming.sources import heartbeat_stream, reading_stream, stream_of


def _start(stream: DataFrame, out: str, sink, mode: str = "update", trigger: dict | None = None, name: str | None = None):
    w = stream.writeStream.outputMode(mode).option("checkpointLocation", os.path.join(out, "_checkpoint"))
    if name:
        w = w.queryName(name)
    return w.foreachBatch(sink).trigger(**(trigger or {"availableNow": True})).start()


# Redelivered messages -----------------------------------------------------------------

def first_copies_stream(spark: SparkSession, source: dict, out: str, trigger: dict | None = None):
    """Store, per micro-batch and distinct ``(key, value)``, the copy with the smallest offset.

    ``read_first_copies`` picks the smallest over all batches, so no message is kept in the
    stream's state and the order of batches does not matter.
    """
    def sink(batch: DataFrame, bid: int) -> None:
        write_batch(_first_copies(batch), os.path.join(out, "first_copies"), bid)

    return _start(reading_stream(spark, source), out, sink, mode="append", trigger=trigger)


def _first_copies(messages: DataFrame) -> DataFrame:
    first = messages.groupBy("key", "value").agg(F.min(F.struct("offset", "broker_ts")).alias("_f"))
    return first.select(F.col("_f.offset").alias("offset"), "key", "value", F.col("_f.broker_ts").alias("broker_ts"))


def read_first_copies(spark: SparkSession, out: str) -> DataFrame:
    schema = "offset long, key string, value binary, broker_ts timestamp, batch_id long"
    return _first_copies(spark.read.schema(schema).parquet(os.path.join(out, "first_copies")))


# Point upserts --------------------------------------------------------------------------

POINTS_SCHEMA = "bed_number string, ts timestamp, heart_rate int, offset long, n_versions long, batch_id long, date date"


def merge_points(batch: DataFrame, batch_id: int, table: str) -> None:
    """MERGE one micro-batch of valid readings into the date-partitioned points table.

    The batch is collapsed to one row per ``(bed_number, ts)`` (latest offset, its rate,
    the number of versions) and merged with the stored row of the same key: the greater
    offset wins and version counts add up. Each stored row remembers the batch that last
    changed it, so a replayed batch that had already been merged adds nothing. Only the
    dates present in the batch are rewritten; the merged partitions are checkpointed
    first so the rewrite never reads what it replaces. The table itself is the state:
    nothing per key is kept in the stream's state store.
    """
    spark = batch.sparkSession
    valid = decode_readings(batch).where(F.col("reject_reason").isNull())
    updates = valid.groupBy("bed_number", "ts").agg(
        F.max(F.struct("offset", "heart_rate")).alias("_l"), F.count(F.lit(1)).alias("n_new")
    ).withColumn("date", utc_date(F.col("ts"))).persist()
    dates = [r["date"] for r in updates.select("date").distinct().collect()]
    if not dates:
        updates.unpersist()
        return
    bid = F.lit(int(batch_id)).cast("long")
    if path_exists(spark, table):
        current = spark.read.schema(POINTS_SCHEMA).parquet(table).where(F.col("date").isin(dates))
    else:
        current = spark.createDataFrame([], POINTS_SCHEMA)
    j = current.join(updates, on=["bed_number", "ts", "date"], how="full_outer")
    fresh = F.col("batch_id").isNull() | (F.col("batch_id") != bid)
    # The later message wins whatever the order of batches, so replaying an older batch changes nothing.
    new_l = F.greatest(F.struct("offset", "heart_rate"), F.col("_l"))
    n = F.when(F.col("n_new").isNull(), F.col("n_versions")).when(F.col("n_versions").isNull(), F.col("n_new")).when(
        fresh, F.col("n_versions") + F.col("n_new")).otherwise(F.col("n_versions"))
    merged = j.select("bed_number", "ts", new_l.alias("_m"), n.alias("n_versions"),
                      F.when(F.col("n_new").isNull(), F.col("batch_id")).otherwise(bid).alias("batch_id"), "date")
    merged = merged.select("bed_number", "ts", F.col("_m.heart_rate").alias("heart_rate"), F.col("_m.offset").alias("offset"),
                           "n_versions", "batch_id", "date").checkpoint(eager=True)
    (merged.repartitionByRange("date", "bed_number", "ts").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table))
    updates.unpersist()


def upsert_points_stream(spark: SparkSession, source: dict, out: str, trigger: dict | None = None):
    """Valid readings merged into a points table keyed by ``(bed_number, ts)``; the
    greatest offset supplies the stored rate."""
    work_root(spark)
    table = os.path.join(out, "points")
    return _start(reading_stream(spark, source), out, lambda df, bid: merge_points(df, bid, table), mode="append",
                  trigger=trigger)


def read_points(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(POINTS_SCHEMA).parquet(os.path.join(out, "points"))


# Last-seen heartbeats --------------------------------------------------------------------

def last_seen_stream(spark: SparkSession, source: dict, roster: DataFrame, out: str, trigger: dict | None = None):
    """Per rostered consumer and batch, the latest arrival and beat count, and the batch's
    latest broker time (the stream's clock). Readers take the maximum over batches."""
    msgs = heartbeat_stream(spark, source)

    def sink(batch: DataFrame, bid: int) -> None:
        beats = decode_heartbeats(batch, roster)
        seen = beats.groupBy("group_id", "consumer_id").agg(F.max("arrival").alias("last_arrival"),
                                                           F.count(F.lit(1)).alias("n_beats"))
        write_batch(seen, os.path.join(out, "last_seen"), bid)
        write_batch(batch.agg(F.max("broker_ts").alias("stream_end")), os.path.join(out, "clock"), bid)

    return _start(msgs, out, sink, mode="append", trigger=trigger)


def read_last_seen(spark: SparkSession, out: str) -> tuple[DataFrame, dt.datetime | None]:
    seen = spark.read.schema("group_id string, consumer_id string, last_arrival timestamp, n_beats long, batch_id long").parquet(
        os.path.join(out, "last_seen"))
    latest = seen.groupBy("group_id", "consumer_id").agg(F.max("last_arrival").alias("arrival"),
                                                         F.sum("n_beats").alias("n_beats"))
    end = spark.read.schema("stream_end timestamp, batch_id long").parquet(os.path.join(out, "clock")).agg(
        F.max("stream_end")).first()[0]
    return latest, end


# Live alert board -------------------------------------------------------------------------

def live_points_stream(spark: SparkSession, source: dict, out: str, history: dt.timedelta,
                       trigger: dict | None = None, zones: DataFrame | None = None, as_of: dt.datetime | None = None):
    """Points stored by date and, when ``zones`` is given, a fresh alert board after every micro-batch.

    A board reads only the dates of its trailing range and resolves repeated writes there, so
    points count however late they arrive and a device clock running ahead harms nothing;
    folders of older dates may be removed at any time. Beds seen once stay listed in a small
    table of their own. Each board is judged at ``as_of``, or at the time of the refresh when
    ``as_of`` is None.
    """
    pts = stream_of(spark, STORED_POINTS, source).where(F.col("bed_number").isNotNull())

    def sink(df: DataFrame, bid: int) -> None:
        write_batch(df.withColumn("date", utc_date(F.col("ts"))), os.path.join(out, "live_points"), bid, partition_by=("date",))
        beds, seen = known_beds(df), os.path.join(out, "live_beds")
        if path_exists(df.sparkSession, seen):
            beds = beds.join(_seen_beds(df.sparkSession, out).where(F.col("batch_id") < bid), "bed_number", "left_anti")
        write_batch(beds, seen, bid)
        if zones is not None:
            when = as_of or dt.datetime.now(dt.timezone.utc)
            board = live_board(df.sparkSession, out, zones, None, when, history).withColumn("as_of", F.lit(when))
            write_batch(board, os.path.join(out, "board"), bid)

    return _start(pts.select("bed_number", "ts", "seq", "heart_rate"), out, sink, mode="append", trigger=trigger)


def _seen_beds(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("bed_number string, batch_id long").parquet(os.path.join(out, "live_beds"))


def read_latest_board(spark: SparkSession, out: str) -> DataFrame:
    """The alert board written by the most recent micro-batch."""
    schema = ("bed_number string, zone string, n_readings long, has_data boolean, mean_heart_rate double, level string, "
              "as_of timestamp, batch_id long")
    boards = spark.read.schema(schema).parquet(os.path.join(out, "board"))
    last = boards.agg(F.max("batch_id")).first()[0]
    return boards.where(F.col("batch_id") == F.lit(last)).drop("batch_id", "as_of")


def live_board(spark: SparkSession, out: str, zones: DataFrame, all_beds: DataFrame | None, as_of: dt.datetime,
               history: dt.timedelta) -> DataFrame:
    """The alert board at ``as_of`` from the resolved live points.

    Beds are those of ``all_beds`` (default: every bed the stream has seen) plus the
    zoned beds.
    """
    schema = "bed_number string, ts timestamp, seq long, heart_rate int, batch_id long, date date"
    pts = spark.read.schema(schema).parquet(os.path.join(out, "live_points"))
    start = as_of - history
    window = pts.where((F.col("date") >= F.lit(start.date())) & (F.col("date") <= F.lit(as_of.date()))).where(
        in_range(F.col("ts"), start, as_of))
    latest = window.groupBy("bed_number", "ts").agg(F.max_by("heart_rate", "seq").alias("heart_rate"))
    beds = known_beds(all_beds if all_beds is not None else _seen_beds(spark, out), zones)
    means = bed_means(latest, beds, as_of, history, double_count_realtime=True)
    return assign_zone(means, zones).select("bed_number", "zone", "n_readings", "has_data", "mean_heart_rate", "level")


def run_all(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        run_to_end(q)
