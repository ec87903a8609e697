"""Delivery to several stores: what a target refused is sent again, nothing is sent twice, and replicas are repaired."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardiolake.operators import repair
from cardiolake.plans import ingest as ingest_plans, streams
from cardiolake.sinks.jdbc import missing_copies
from cardiolake.sinks.stores import _post_batches
from cardiolake.streaming import delivery, ingest
from cardiolake.streaming.sources import file_source
from oracle import rows_of_spark

T0 = dt.datetime(2026, 3, 2, 12)


class Store:
    """A stand-in for stores, one of which refuses batches for a while."""

    def __init__(self, refuse=()):
        self.refuse, self.taken, self.resumed = set(refuse), [], []

    def send(self, rows, target, batch_id, earlier):
        if (target["name"], batch_id) in self.refuse:
            raise ConnectionError("made up for the test")
        if earlier is not None:
            self.resumed.append((target["name"], batch_id, sorted(r["offset"] for r in earlier().collect())))
        self.taken.append((target["name"], batch_id, sorted(r["offset"] for r in rows.collect())))


def test_refused_batches_are_sent_again_in_order(spark, tmp_path):
    readings = spark.createDataFrame([(o, "1", T0, 80, o // 10) for o in range(40)], "offset long, bed_number string, ts timestamp, heart_rate int, batch_id long")
    targets = [{"name": "steady"}, {"name": "shaky"}]
    store = Store({("shaky", 1), ("shaky", 2)})
    start = lambda: delivery.Deliveries(spark, str(tmp_path), targets, lambda: readings, store.send)
    first = start()
    outcomes = [first.deliver(b, 10) for b in (0, 1, 2)]
    assert [[(name, b, ok) for name, b, _, ok, _ in o] for o in outcomes] == [
        [("steady", 0, True), ("shaky", 0, True)], [("steady", 1, True), ("shaky", 1, False)], [("steady", 2, True), ("shaky", 1, False)]]
    assert first.open() == [("shaky", 1), ("shaky", 2)]

    store.refuse = {("shaky", 2)}
    again = start()  # a restart reads the ledger
    assert again.open() == [("shaky", 1), ("shaky", 2)]
    again.deliver(2, 10)
    store.refuse = set()
    again.deliver(3, 10)
    assert again.open() == start().open() == []
    ids = lambda b: list(range(10 * b, 10 * b + 10))
    for name in ("steady", "shaky"):
        assert [(b, offsets) for n, b, offsets in store.taken if n == name] == [(b, ids(b)) for b in range(4)]
    assert store.resumed == [("shaky", 1, ids(0)), ("shaky", 2, ids(0) + ids(1))]


def test_missing_copies_after_a_cut_off_append(spark):
    table = lambda rows: spark.createDataFrame(rows, "time string, bed_number string")
    earlier, new = [("a", "1"), ("a", "1"), ("b", None)], [("a", "1"), ("a", "1"), ("b", None), ("c", "2")]
    stored = [*earlier, ("a", "1"), ("c", "2")]
    got = missing_copies(table(new), table(earlier), table(stored))
    assert rows_of_spark(got) == rows_of_spark(table([("a", "1"), ("b", None)]))


@pytest.mark.parametrize("status,sent", [(200, 3), (204, 3), (202, 0), (302, 0)])
def test_only_listed_answers_count_as_delivered(monkeypatch, status, sent):
    class Answer:
        def __enter__(self):
            return self

        def __exit__(self, *_):
            return False

    Answer.status = status
    monkeypatch.setattr("urllib.request.urlopen", lambda *_, **__: Answer())
    assert _post_batches("http://store.invalid", ["a", "b", "c"], 2, {}, (200, 204), 1.0) == (sent, 3 - sent)


def test_all_stores_receive_every_valid_reading_once(spark, sf_small, tmp_path):
    topic, landing, out = spark.read.parquet(f"{sf_small}/reading_messages.parquet"), str(tmp_path / "topic"), str(tmp_path / "out")
    source = {"path": landing, "max_files_per_trigger": 1}
    valid = ingest_plans.decode_reading_messages(spark, sf_small).where("reject_reason IS NULL").drop("reject_reason")
    for part in (0, 1):  # the second run restarts from the checkpoint
        topic.where(F.col("offset") % 2 == part).coalesce(1).write.mode("append").parquet(landing)
        got = streams.ingest_to_all_stores(spark, sf_small, out, source)
    for target in ("influxdb-master", "victoria-metrics", "timescaledb", "baseline_sql"):
        own = got.where(F.col("target") == target)
        assert rows_of_spark(own.select("offset", "bed_number", "ts", "heart_rate")) == rows_of_spark(valid)
    tables = {tuple(r) for r in got.select("target", "table_name", F.col("line").isNull(), F.array_join("column_names", ",")).distinct().collect()}
    assert tables == {("influxdb-master", None, False, None), ("victoria-metrics", None, False, None),
                      ("timescaledb", "sensor_data", True, "time,bed_number,heart_rate"), ("baseline_sql", "heart_rate_data", True, "bed_number,timestamp,heart_rate")}


def test_an_unreachable_target_stops_no_other(spark, sf_small, tmp_path):
    out, blocked = str(tmp_path / "out"), tmp_path / "file"
    blocked.write_text("not a folder")
    targets = [{"name": "bad", "path": str(blocked)}, {"name": "good", "path": str(tmp_path / "good")}]
    ingest.run_ingest(spark, file_source(sf_small, "reading_messages"), out, targets)
    assert {(r["target"], r["ok"]) for r in ingest.read_target_status(spark, out).collect()} == {("bad", False), ("good", True)}
    assert ingest.deliver_open(spark, out, targets) == [("bad", 0)]
    moved = [{"name": "bad", "path": str(tmp_path / "mended")}, targets[1]]
    assert ingest.deliver_open(spark, out, moved) == []
    assert spark.read.parquet(moved[0]["path"]).count() == spark.read.parquet(targets[1]["path"]).count() > 0


def test_replicas_are_repaired(spark, tmp_path):
    later = T0 + dt.timedelta(hours=5)
    writes = {
        "a": [(1, "1", T0, 80), (2, "1", T0, 90), (3, None, T0, 70), (5, "2", later, 60)],
        "b": [(1, "1", T0, 80), (3, None, T0, 70), (4, "", T0, 71), (5, "2", later, 60)],
        "c": [(2, "1", T0, 90), (4, "", T0, 71), (5, "2", later, 60), (6, "1", later, 50), (7, "1", later, 50)],
    }
    paths = {name: str(tmp_path / name) for name in writes}
    for name, rows in writes.items():
        spark.createDataFrame(rows, "seq long, bed_number string, ts timestamp, heart_rate int").write.parquet(paths[name])
    frames = {name: spark.read.parquet(path) for name, path in paths.items()}
    hours = {r["hour"] for r in repair.differing_ranges(frames).where("share is not null").collect()}
    assert hours == {T0, later.replace(minute=0)}
    got = repair.repair_replicas(spark, paths)
    assert sorted(((r["replica"], r["bed_number"], r["problem"], r["heart_rate"], r["held_rate"]) for r in got.collect()), key=repr) == sorted([
        ("b", "1", "stale", 90, 80), ("a", "", "missing", 71, None), ("c", None, "missing", 70, None),
        ("a", "1", "missing", 50, None), ("b", "1", "missing", 50, None)], key=repr)
    assert repair.find_repairs({name: spark.read.parquet(path) for name, path in paths.items()}).count() == 0


def test_replicas_that_agree_are_only_digested(spark):
    writes = spark.createDataFrame([(i, str(i % 9), T0 + dt.timedelta(minutes=i), 80) for i in range(500)], "seq long, bed_number string, ts timestamp, heart_rate int")
    older = writes.withColumn("seq", F.col("seq") - 1000)  # an older write with the same rate is as good
    assert repair.differing_ranges({"a": writes, "b": older}).count() == 0
    one = writes.withColumn("heart_rate", F.when(F.col("seq") == 77, 81).otherwise(F.col("heart_rate")))
    assert repair.differing_ranges({"a": writes, "b": one}).count() == 1


def test_comparing_replicas_takes_more_tasks_not_more_memory(spark, monkeypatch):
    monkeypatch.setattr(repair, "WRITES_PER_TASK", 100)
    writes = spark.range(1000).select(F.col("id").alias("seq"), F.col("id").cast("string").alias("bed_number"), F.lit(T0).alias("ts"), F.lit(80).alias("heart_rate"))
    held = repair.held_points({"a": writes, "b": writes.where("seq > 0")})
    assert held.count() == 1000 and held.rdd.getNumPartitions() == 20
    plan = held._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
