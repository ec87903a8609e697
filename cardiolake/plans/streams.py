"""Structured Streaming jobs run over a table replayed as a stream.

Each job reads its topic or table as a stream with an explicit schema, runs to the
end of the available input (``availableNow``), and returns the final result read back
from what the stream wrote. Outputs and checkpoints live in a fresh folder under the
session's shared work folder (``spark.checkpoint.dir``) unless ``out_dir`` is given.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.operators.availability import failover_events, liveness, primary_outages
from cardiolake.session import fresh_dir
from cardiolake.streaming import failover, ingest, keyed
from cardiolake.streaming.sources import file_source
from cardiolake.tables import read_table

AS_OF = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(hours=24)


def _default_targets(out: str) -> list[dict]:
    return [
        {"name": "replica_1", "kind": "parquet", "path": f"{out}/targets/replica_1"},
        {"name": "replica_2", "kind": "parquet", "path": f"{out}/targets/replica_2"},
        {"name": "point_store", "kind": "line_protocol", "path": f"{out}/targets/point_store"},
    ]


def ingest_readings_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           targets: list[dict] | None = None) -> DataFrame:
    """Continuous ingest of the readings topic; returns the stored readings table."""
    out = out_dir or fresh_dir(spark, "ingest")
    ingest.run_ingest(spark, file_source(data_dir, "reading_messages"), out,
                      _default_targets(out) if targets is None else targets)
    return ingest.read_readings(spark, out).select("offset", "bed_number", "ts", "heart_rate", "broker_ts", "date")


def ingest_counters_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counters observed per micro-batch of the readings stream, summed over all batches."""
    out = out_dir or fresh_dir(spark, "ingest_counters")
    ingest.run_ingest(spark, file_source(data_dir, "reading_messages"), out, [])
    c = ingest.read_counters(spark, out)
    return c.agg(*[F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias(k) for k in ("received", "invalid", "processed", "failed")])


def replicated_write_status(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            targets: list[dict] | None = None) -> DataFrame:
    """Per micro-batch and target of the ingest fan-out: rows sent and success."""
    out = out_dir or fresh_dir(spark, "replicated_write")
    ingest.run_ingest(spark, file_source(data_dir, "reading_messages"), out,
                      _default_targets(out) if targets is None else targets)
    return ingest.read_target_status(spark, out).select("batch_id", "target", "n_rows", "ok", "error")


def store_targets(out: str) -> list[dict]:
    """The four stores that take every reading, as files under ``out``; give ``url`` instead of ``path`` for real ones."""
    same = {"bed_number": "bed_number", "heart_rate": "heart_rate"}
    stores = [
        {"name": "influxdb-master", "kind": "points"},
        {"name": "victoria-metrics", "kind": "metrics"},
        {"name": "timescaledb", "kind": "sql", "table": "sensor_data", "columns": {"time": "ts", **same}},
        {"name": "baseline_sql", "kind": "sql", "table": "heart_rate_data",
         "columns": {"bed_number": "bed_number", "timestamp": "ts", "heart_rate": "heart_rate"}},
    ]
    return [{**s, "path": f"{out}/stores/{s['name']}"} for s in stores]


def read_stores(spark: SparkSession, targets: list[dict]) -> DataFrame:
    """What file targets of the kinds ``points``, ``metrics`` and ``sql`` hold, in one form."""
    parts = []
    for t in targets:
        line, table, names = F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(None).cast("array<string>")
        if t["kind"] == "sql":
            held = spark.read.parquet(f"{t['path']}/{t['table']}").withColumnsRenamed({c: f"_{f}" for c, f in t["columns"].items()})
            held = held.withColumnsRenamed({f"_{f}": f for f in t["columns"].values()})
            table, names = F.lit(t["table"]), F.array(*[F.lit(c) for c in t["columns"]])
        else:
            held, line = spark.read.parquet(t["path"]), F.col("line")
        parts.append(held.select(F.lit(t["name"]).alias("target"), "offset", "bed_number", "ts", "heart_rate", line.alias("line"),
                                 table.alias("table_name"), names.alias("column_names")))
    return reduce(DataFrame.unionByName, parts)


def ingest_to_all_stores(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: dict | None = None) -> DataFrame:
    """Continuous ingest into all four kinds of store; returns what each of them received."""
    out = out_dir or fresh_dir(spark, "all_stores")
    targets = store_targets(out)
    ingest.run_ingest(spark, source or file_source(data_dir, "reading_messages"), out, targets)
    still_open = ingest.deliver_open(spark, out, targets)
    if still_open:
        raise RuntimeError(f"not delivered: {still_open}")
    return read_stores(spark, targets)


def dedupe_redeliveries_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The readings stream without identical redeliveries: the first copy of each message."""
    out = out_dir or fresh_dir(spark, "dedupe")
    keyed.run_all(keyed.first_copies_stream(spark, file_source(data_dir, "reading_messages"), out))
    return keyed.read_first_copies(spark, out)


def upsert_readings_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid readings merged into a points table keyed by bed and instant."""
    out = out_dir or fresh_dir(spark, "upsert")
    keyed.run_all(keyed.upsert_points_stream(spark, file_source(data_dir, "reading_messages"), out))
    return keyed.read_points(spark, out).select("bed_number", "ts", "heart_rate", "offset", "n_versions")


def live_alerts_stream(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, out_dir: str | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Trailing 24-hour means and alert levels per bed, maintained from the points stream.

    Every micro-batch writes a fresh board; live, pass
    ``trigger={"processingTime": "5 seconds"}`` and ``as_of=None`` to refresh every five
    seconds at the current time. Here the stream runs to the end of the table and the
    last board, judged at ``as_of``, is returned.
    """
    out = out_dir or fresh_dir(spark, "live_alerts")
    zones = read_table(spark, data_dir, "zones")
    keyed.run_all(keyed.live_points_stream(spark, file_source(data_dir, "stored_points"), out, DAY, trigger,
                                           zones=zones, as_of=as_of))
    return keyed.read_latest_board(spark, out)


def liveness_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consumer liveness kept from the heartbeat stream, judged at the stream's end."""
    out = out_dir or fresh_dir(spark, "liveness")
    roster = read_table(spark, data_dir, "roster")
    keyed.run_all(keyed.last_seen_stream(spark, file_source(data_dir, "heartbeat_messages"), roster, out))
    seen, end = keyed.read_last_seen(spark, out)
    return liveness(roster, seen.select("group_id", "consumer_id", "arrival"), end)


def _failover(spark: SparkSession, data_dir: str, out_dir: str | None, second_standby: bool = False) -> str:
    out = out_dir or fresh_dir(spark, "failover_watch")
    roster = read_table(spark, data_dir, "roster")
    failover.run_failover_watch(spark, file_source(data_dir, "heartbeat_messages"), file_source(data_dir, "role_changes"), roster, out, second_standby)
    return out


def takeover_events_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First-standby takeover events emitted from the heartbeat stream as silences pass their limits."""
    timeouts = failover.read_primary_timeouts(spark, _failover(spark, data_dir, out_dir))
    return timeouts.select("group_id", "kind", "last_beat", "due_at")


def outages_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Primary outage intervals maintained from the heartbeat stream; open ones have no end."""
    return primary_outages(failover.read_primary_timeouts(spark, _failover(spark, data_dir, out_dir)))


def failover_events_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every takeover, blocked takeover and recovery event of the failover watch stream."""
    out = _failover(spark, data_dir, out_dir, second_standby=True)
    return failover_events(failover.read_primary_timeouts(spark, out), failover.read_second_standby(spark, out))
