"""Failover watch over the heartbeat topic.

Every micro-batch stores its decoded heartbeats, the lock changes that were read with them and
the topic's latest broker time. The stored beats are then judged by the same rules as in the
batch jobs (``operators.availability``), so a silence is found as soon as the topic's time
passes its limit, whichever messages moved that time on. Nothing is dropped for being late.

What changed since the batch before is appended: an event with ``change`` 1, or -1 for one that a
late heartbeat or lock change has disproved. A batch that runs again replaces its own rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.operators import availability as av
from cardiolake.operators.decode import decode_heartbeats
from cardiolake.schemas import ROLE_CHANGES
from cardiolake.session import path_exists, work_root
from cardiolake.streaming.batches import run_to_end, write_batch
from cardiolake.streaming.sources import heartbeat_stream, stream_of

BEATS = "offset long, group_id string, consumer_id string, arrival timestamp"
LOCKS = "group_id string, ts timestamp, holder string"
TIMEOUTS = "group_id string, kind string, last_beat timestamp, due_at timestamp, recovered_at timestamp"
SECOND = "group_id string, silent_from timestamp, decided_at timestamp, taken_at timestamp, outcome string"


def _stored(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id long").parquet(os.path.join(out, name))


def _append_changes(current: DataFrame, out: str, name: str, schema: str, batch_id: int) -> None:
    """Append how ``current`` differs from what earlier batches have published."""
    changes = current.withColumn("change", F.lit(1))
    if path_exists(current.sparkSession, os.path.join(out, name)):
        before = _stored(current.sparkSession, out, name, f"{schema}, change int").where(F.col("batch_id") < batch_id)
        changes = changes.unionByName(before.drop("batch_id").withColumn("change", -F.col("change")))
    net = changes.groupBy(*current.columns).agg(F.sum("change").cast("int").alias("change")).where("change <> 0")
    write_batch(net, os.path.join(out, name), batch_id)


def _published(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    log = _stored(spark, out, name, f"{schema}, change int").drop("batch_id")
    columns = [c for c in log.columns if c != "change"]
    return log.groupBy(*columns).agg(F.sum("change").alias("_n")).where("_n > 0").drop("_n")


def watch_batch(batch: DataFrame, batch_id: int, roster: DataFrame, out: str, second_standby: bool = True) -> None:
    """Store one micro-batch of heartbeats and lock changes and publish what follows from it."""
    spark = batch.sparkSession
    batch = batch.persist()
    messages = batch.where("is_beat").select("offset", "group_id", "value", F.col("at").alias("broker_ts"))
    beats = decode_heartbeats(messages, roster).select("offset", "group_id", "consumer_id", "arrival")
    write_batch(beats, os.path.join(out, "beats"), batch_id)
    write_batch(batch.where("not is_beat").select("group_id", F.col("at").alias("ts"), "holder"), os.path.join(out, "locks"), batch_id)
    # Bad messages and those of any consumer move the time on too.
    write_batch(messages.agg(F.max("broker_ts").alias("stream_end")), os.path.join(out, "clock"), batch_id)
    batch.unpersist()

    now = _stored(spark, out, "clock", "stream_end timestamp").agg(F.max("stream_end")).first()[0]
    if now is None:
        return
    beats = _stored(spark, out, "beats", BEATS).drop("batch_id")
    _append_changes(av.primary_timeouts(roster, beats, now), out, "timeouts", TIMEOUTS, batch_id)
    if second_standby:
        locks = _stored(spark, out, "locks", LOCKS).drop("batch_id")
        _append_changes(av.second_standby_takeovers(roster, beats, locks, now), out, "second_standby", SECOND, batch_id)


def start_failover_watch(spark: SparkSession, heartbeats: dict, locks: dict, roster: DataFrame, out: str,
                         second_standby: bool = True, trigger: dict | None = None):
    """Start the watch; without ``second_standby`` only timeouts of the primary are judged."""
    work_root(spark)
    beats = heartbeat_stream(spark, heartbeats).select(
        F.lit(True).alias("is_beat"), "group_id", "offset", "value", F.col("broker_ts").alias("at"), F.lit(None).cast("string").alias("holder"))
    changes = stream_of(spark, ROLE_CHANGES, locks).select(
        F.lit(False).alias("is_beat"), "group_id", F.lit(None).cast("long").alias("offset"), F.lit(None).cast("binary").alias("value"),
        F.col("ts").alias("at"), "holder")
    w = beats.unionByName(changes).writeStream.option("checkpointLocation", os.path.join(out, "_checkpoint"))
    w = w.foreachBatch(lambda df, bid: watch_batch(df, bid, roster, out, second_standby))
    return w.trigger(**(trigger or {"availableNow": True})).start()


def run_failover_watch(spark: SparkSession, heartbeats: dict, locks: dict, roster: DataFrame, out: str,
                       second_standby: bool = True) -> None:
    run_to_end(start_failover_watch(spark, heartbeats, locks, roster, out, second_standby))


def read_primary_timeouts(spark: SparkSession, out: str) -> DataFrame:
    """Timeouts of the primary as they stand now, with their recoveries."""
    return _published(spark, out, "timeouts", TIMEOUTS)


def read_second_standby(spark: SparkSession, out: str) -> DataFrame:
    """Takeovers and blocked takeovers of the second standby as they stand now."""
    return _published(spark, out, "second_standby", SECOND)
