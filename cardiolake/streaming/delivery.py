"""Delivery of ingested readings to stores of several kinds, each at its own pace.

Ingest first keeps every valid reading in its own table. A ledger then records for each target which micro-batches
it has taken. A batch that a target refused stays open: it is sent again before any later one, in this run or after
a restart, while the other targets go on. A batch in the ledger is not sent again.

Kinds of target:

- ``points``: line-protocol points, POSTed to ``url``;
- ``metrics``: exposition lines, POSTed to ``url``; only the answers 200 and 204 count as success;
- ``sql``: rows appended to ``table`` over JDBC (``url``, ``properties``) under the names in ``columns``, a mapping from the
  store's columns to ``ts``, ``bed_number`` and ``heart_rate``;
- ``parquet`` and ``line_protocol``: files under ``path``.

With ``path`` instead of ``url`` the first three write what they would send, with its offset, to files.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.operators.ingest import exposition_lines, line_protocol
from cardiolake.session import path_exists
from cardiolake.sinks.jdbc import append_rows, missing_copies, read_rows
from cardiolake.sinks.stores import deliver_lines
from cardiolake.streaming.batches import write_batch

log = logging.getLogger(__name__)

LEDGER = "deliveries"
OUTCOME = "target string, of_batch long, n_rows long, ok boolean, error string"
LINES = {"points": line_protocol, "metrics": exposition_lines}
READING = ("bed_number", "ts", "heart_rate")


def name_of(target: dict) -> str:
    return target.get("name") or target.get("path") or target["url"]


def sql_columns(target: dict) -> list:
    return [F.col(field).alias(column) for column, field in target["columns"].items()]


def send_batch(rows: DataFrame, target: dict, batch_id: int, earlier: Callable[[], DataFrame] | None = None) -> None:
    """Deliver the readings of one micro-batch to one target; raises unless all were taken.

    ``earlier`` gives the readings of the batches that the target holds already. It is passed when an earlier
    attempt may have stored part of this batch. Points, metrics and files replace what they hold; an SQL table would
    keep both copies, so only the missing ones are appended.
    """
    kind = target.get("kind", "parquet")
    if kind == "parquet":
        write_batch(rows.select(*READING), target["path"], batch_id)
    elif kind == "line_protocol":
        write_batch(line_protocol(rows).select("line"), target["path"], batch_id, fmt="text")
    elif kind in LINES:
        lines = LINES[kind](rows)
        if "path" in target:
            write_batch(lines.select("offset", *READING, "line"), target["path"], batch_id)
            return
        result = deliver_lines(lines, target)
        if not result["ok"]:
            raise RuntimeError(f"{result['failed']} lines were refused")
    elif kind == "sql":
        if "path" in target:
            write_batch(rows.select("offset", *sql_columns(target)), os.path.join(target["path"], target["table"]), batch_id)
            return
        columns = sql_columns(target)
        new = rows.select(*columns)
        if earlier is not None:
            new = missing_copies(new, earlier().select(*columns), read_rows(rows.sparkSession, target))
        append_rows(new, target)
    else:
        raise ValueError(f"unknown target kind {kind!r}")


class Deliveries:
    """The open and finished deliveries of one ingest folder."""

    def __init__(self, spark: SparkSession, out: str, targets: list[dict], readings: Callable[[], DataFrame],
                 send: Callable[..., None] = send_batch):
        self.spark, self.path, self.targets, self.readings, self.send = spark, os.path.join(out, LEDGER), targets, readings, send
        self.done: dict[str, dict[int, int]] = {name_of(t): {} for t in targets}
        self.tried: set[tuple[str, int]] = set()
        self.known: set[int] = set()
        if targets and path_exists(spark, self.path):
            for r in self.read().collect():  # a row per target and batch
                self.tried.add((r["target"], r["of_batch"]))
                if r["ok"] and r["target"] in self.done:
                    self.done[r["target"]][r["of_batch"]] = r["n_rows"]
            self.known = {b for _, b in self.tried}

    def read(self) -> DataFrame:
        return self.spark.read.schema(OUTCOME).parquet(self.path)

    def _record(self, name: str, batch_id: int, n_rows: int, ok: bool, error: str | None) -> tuple:
        row = (name, batch_id, n_rows, ok, error)
        (self.spark.createDataFrame([row], OUTCOME).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("target", "of_batch").parquet(self.path))
        self.tried.add((name, batch_id))
        if ok:
            self.done[name][batch_id] = n_rows
        return row

    def _rows(self, batches: list[int]) -> DataFrame:
        return self.readings().where(F.col("batch_id").isin(batches)).select("offset", *READING)

    def deliver(self, batch_id: int | None = None, n_rows: int = 0) -> list[tuple]:
        """Send every open batch, and the new one if given, to every target; returns a row of ``OUTCOME`` per attempt."""
        if batch_id is not None:
            self.known.add(batch_id)
        outcomes = []
        for target in self.targets:
            name = name_of(target)
            done = self.done[name]
            if batch_id is not None and done.get(batch_id, n_rows) != n_rows:
                del done[batch_id]  # the folder is used for another run, whose batches count anew
            for b in sorted(self.known - set(done)):
                count = n_rows if b == batch_id else self._rows([b]).count()
                again = (name, b) in self.tried
                if not again and target.get("kind") == "sql" and "url" in target:
                    self._record(name, b, count, False, "started")  # known to be in doubt if this attempt is cut off
                try:
                    earlier = (lambda: self._rows(list(done))) if again else None
                    self.send(self._rows([b]), target, b, earlier)
                except Exception as exc:
                    log.warning("target %s did not take batch %s: %s", name, b, exc)
                    outcomes.append(self._record(name, b, count, False, str(exc)))
                    break
                outcomes.append(self._record(name, b, count, True, None))
        return outcomes

    def open(self) -> list[tuple[str, int]]:
        """Targets and batches still to be delivered."""
        return [(name, b) for name, done in self.done.items() for b in sorted(self.known - set(done))]
