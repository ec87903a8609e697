"""Streaming jobs end where the batch jobs do, and a restart neither loses nor repeats."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from cardiolake.operators import availability as av
from cardiolake.operators.decode import decode_heartbeats
from cardiolake.operators.runs import write_log_entries
from cardiolake.plans import availability, ingest, monitoring, streams
from cardiolake.sinks.audit import read_audit_lines
from cardiolake.streaming import failover, keyed
from cardiolake.streaming.batches import run_to_end
from cardiolake.streaming.ingest import process_batch, read_readings, start_ingest
from cardiolake.streaming.sources import file_source
from oracle import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("stream_job,batch_job", [
    (streams.ingest_counters_stream, ingest.ingest_counters),
    (streams.liveness_stream, availability.consumer_liveness),
    (streams.live_alerts_stream, monitoring.critical_beds_dashboard),
    (streams.takeover_events_stream, availability.primary_takeovers),
    (streams.outages_stream, availability.primary_outages),
    (streams.failover_events_job, availability.failover_events),
])
def test_stream_equals_batch(spark, sf_mid, stream_job, batch_job):
    assert rows_of_spark(stream_job(spark, sf_mid)) == rows_of_spark(batch_job(spark, sf_mid))


def test_ingest_keeps_no_payloads_of_valid_messages_in_memory(spark, tmp_path):
    message = '{{"bed_number": "7", "timestamp": "2026-03-02T00:00:00+00:00", "heart_rate": {}, "note": "{}"}}'  # made up for the test
    rows = [(i, message.format(80 if i else '"?"', os.urandom(1000).hex()).encode(), dt.datetime(2026, 3, 2)) for i in range(500)]
    held = lambda: sum(r.memSize() + r.diskSize() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    before = held()

    class Deliveries:
        def deliver(self, batch_id, n_rows):
            self.kept, self.n_rows = held() - before, n_rows
            return []

    deliveries = Deliveries()
    batch = spark.createDataFrame(rows, "offset long, value binary, broker_ts timestamp")
    process_batch(batch, 0, str(tmp_path), deliveries, "baseline", 0, "run")
    assert deliveries.n_rows == 499 and 0 < deliveries.kept < 100_000  # the payloads have a million bytes
    assert [(r["offset"], bytes(r["value"])) for r in spark.read.parquet(str(tmp_path / "dead_letters")).collect()] == [rows[0][:2]]


def test_ingest_stores_every_valid_offset_once(spark, sf_mid):
    stored = streams.ingest_readings_stream(spark, sf_mid)
    valid = ingest.decode_reading_messages(spark, sf_mid).where("reject_reason IS NULL")
    assert rows_of_spark(stored.select("offset", "bed_number", "ts", "heart_rate")) == rows_of_spark(valid.drop("reject_reason"))
    assert stored.where(F.col("date") != F.to_date("ts")).count() == 0


def test_dedupe_keeps_smallest_offset(spark, sf_mid):
    sql = 'SELECT min("offset") AS "offset", key, value, arg_min(broker_ts, "offset") AS broker_ts FROM reading_messages GROUP BY key, value'
    assert_same(streams.dedupe_redeliveries_stream(spark, sf_mid), duck(sf_mid), sql)


def test_upsert_latest_offset_per_key(spark, sf_mid):
    decoded = ingest.decode_reading_messages(spark, sf_mid).where("reject_reason IS NULL")
    want = decoded.groupBy("bed_number", "ts").agg(F.max(F.struct("offset", "heart_rate")).alias("l"), F.count("*").alias("n")).select(
        "bed_number", "ts", F.col("l.heart_rate").alias("heart_rate"), F.col("l.offset").alias("offset"), F.col("n").alias("n_versions"))
    assert rows_of_spark(streams.upsert_readings_store(spark, sf_mid)) == rows_of_spark(want)


def test_restart_on_checkpoint_loses_and_repeats_nothing(spark, sf_small):
    root = tempfile.mkdtemp(prefix="resume-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    topic = spark.read.parquet(os.path.join(sf_small, "reading_messages.parquet"))
    lo, hi = topic.agg(F.min("offset"), F.max("offset")).first()
    step = (hi - lo) // 4 + 1
    for i in range(4):
        topic.where((F.col("offset") >= lo + i * step) & (F.col("offset") < lo + (i + 1) * step)).coalesce(1).write.mode(
            "append").parquet(landing)
    ckpt = os.path.join(out, "_checkpoint")
    src = {"path": landing, "max_files_per_trigger": 1}
    q = start_ingest(spark, src, out, ckpt, trigger={"processingTime": "0 seconds"})
    deadline = time.time() + 300
    while not os.path.exists(os.path.join(ckpt, "commits", "0")):
        assert q.exception() is None and time.time() < deadline
        time.sleep(0.2)
    q.stop()
    run_to_end(start_ingest(spark, src, out, ckpt))
    stored = read_readings(spark, out)
    assert stored.select("batch_id").distinct().count() >= 3
    assert stored.count() == stored.select("offset").distinct().count()
    valid = ingest.decode_reading_messages(spark, sf_small).where("reject_reason IS NULL")
    assert rows_of_spark(stored.select("offset", "bed_number", "ts", "heart_rate")) == rows_of_spark(valid.drop("reject_reason"))


def _land(frames, folder) -> None:
    """One file, and so one micro-batch, per frame."""
    for df in frames:
        df.coalesce(1).write.mode("append").parquet(folder)


def test_failover_watch_takes_messages_in_any_order(spark, sf_mid, tmp_path):
    """Groups arrive one after another, lock changes newest first, and only bad messages move the time on at the end."""
    beats, locks, out = (str(tmp_path / name) for name in ("beats", "locks", "out"))
    topic = spark.read.parquet(os.path.join(sf_mid, "heartbeat_messages.parquet"))
    roster = spark.read.parquet(os.path.join(sf_mid, "roster.parquet"))
    changes = spark.read.parquet(os.path.join(sf_mid, "role_changes.parquet"))
    part = F.pmod(F.hash("group_id"), F.lit(4))
    # Made up for the test: a broken payload an hour after all others.
    last = topic.agg(F.max("offset").alias("o"), F.max("broker_ts").alias("t"), F.min("group_id").alias("g")).select(
        (F.col("o") + 1).alias("offset"), F.col("g").alias("group_id"), F.lit("{broken").cast("binary").alias("value"),
        (F.col("t") + F.expr("INTERVAL 1 HOUR")).alias("broker_ts"))
    _land([topic.where(part == i) for i in range(4)] + [last], beats)
    middle = changes.agg(F.timestamp_micros(F.avg(F.unix_micros("ts")).cast("long"))).first()[0]
    _land([changes.where(F.col("ts") >= F.lit(middle)), changes.where(F.col("ts") < F.lit(middle))], locks)
    failover.run_failover_watch(spark, {"path": beats, "max_files_per_trigger": 1}, {"path": locks, "max_files_per_trigger": 1}, roster, out)

    whole = topic.unionByName(last)
    decoded, end = decode_heartbeats(whole, roster), av.stream_end(whole)
    assert spark.read.parquet(os.path.join(out, "clock")).select("batch_id").distinct().count() >= 5
    timeouts = av.primary_timeouts(roster, decoded, end)
    assert rows_of_spark(failover.read_primary_timeouts(spark, out)) == rows_of_spark(timeouts)
    second = av.second_standby_takeovers(roster, decoded, changes, end)
    assert rows_of_spark(failover.read_second_standby(spark, out)) == rows_of_spark(second)


def test_live_board_with_old_points_and_early_clocks(spark, sf_mid, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    pts = spark.read.parquet(os.path.join(sf_mid, "stored_points.parquet"))
    spark.read.parquet(os.path.join(sf_mid, "zones.parquet")).write.parquet(os.path.join(data, "zones.parquet"))

    def point(seq: int, bed: str, days: int):  # made up for the test
        return spark.createDataFrame([(seq, bed, streams.AS_OF + dt.timedelta(days=days), 80, streams.AS_OF)], pts.schema)

    late = F.col("seq") % 2 == 0
    _land([point(-1, "9001", 7), pts.where(late), pts.where(~late), point(-2, "9002", -30)], os.path.join(data, "stored_points.parquet"))
    source = {"path": os.path.join(data, "stored_points.parquet"), "max_files_per_trigger": 1}
    zones = spark.read.parquet(os.path.join(data, "zones.parquet"))
    keyed.run_all(keyed.live_points_stream(spark, source, out, streams.DAY, zones=zones, as_of=streams.AS_OF))
    board = rows_of_spark(keyed.read_latest_board(spark, out))
    assert board == rows_of_spark(monitoring.critical_beds_dashboard(spark, data))


def test_audit_lines_are_not_doubled_and_read_as_write_logs(spark, sf_small, tmp_path):
    out = str(tmp_path / "ingest")
    source = file_source(sf_small, "reading_messages")
    run_to_end(start_ingest(spark, source, out, str(tmp_path / "first"), store="influxdb", rate=60))
    before = write_log_entries(read_audit_lines(spark, os.path.join(out, "audit")))
    n = before.where("db = 'influxdb' and rate = 60 and run_id is not null").count()
    assert n == read_readings(spark, out).count() > 0
    # A fresh checkpoint numbers its batches from 0 again, like a batch that runs again.
    run_to_end(start_ingest(spark, source, out, str(tmp_path / "second"), store="influxdb", rate=60))
    assert read_audit_lines(spark, os.path.join(out, "audit")).count() == n


def test_consumer_lag_from_progress():
    from cardiolake.streaming.ingest import consumer_lag

    class Query:
        def __init__(self, progress):
            self.lastProgress = progress

    assert consumer_lag(Query(None)) == 0
    assert consumer_lag(Query({"sources": [{"metrics": {}}]})) == 0
    assert consumer_lag(Query({"sources": [{"metrics": {"maxOffsetsBehindLatest": "42"}}]})) == 42
