"""Delivery of rendered lines to point and metrics stores.

A target is a dict: ``{"path": ...}`` writes text files; ``{"url": ..., "batch_size": n,
"headers": {...}}`` POSTs the lines in batches from each partition, so each task opens
one connection and sends a bounded request at a time. Only the listed status codes
count as delivered; failures are counted, never raised, so other targets go on.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Iterable

from pyspark.sql import DataFrame

DEFAULT_BATCH = 5000


def _post_batches(url: str, lines: Iterable[str], batch_size: int, headers: dict, ok_status: tuple[int, ...],
                  timeout: float) -> tuple[int, int]:
    sent = failed = 0
    batch: list[str] = []

    def flush() -> None:
        nonlocal sent, failed
        if not batch:
            return
        body = ("\n".join(batch) + "\n").encode("utf-8")
        req = urllib.request.Request(url, data=body, method="POST", headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                ok = resp.status in ok_status
        except Exception:
            ok = False
        if ok:
            sent += len(batch)
        else:
            failed += len(batch)
        batch.clear()

    for line in lines:
        batch.append(line)
        if len(batch) >= batch_size:
            flush()
    flush()
    return sent, failed


def deliver_lines(lines: DataFrame, target: dict, column: str = "line",
                  ok_status: tuple[int, ...] = (200, 204), timeout: float = 30.0) -> dict:
    """Deliver one text column to a target; returns ``{"rows", "failed", "ok"}``."""
    if "path" in target:
        frame = lines.select(column)
        frame.write.mode(target.get("mode", "errorifexists")).text(target["path"])
        return {"rows": None, "failed": 0, "ok": True}
    url = target["url"]
    batch_size = int(target.get("batch_size", DEFAULT_BATCH))
    headers = {"Content-Type": "text/plain; charset=utf-8", **target.get("headers", {})}
    from cardiolake.session import ship_package

    ship_package(lines.sparkSession)
    sc = lines.sparkSession.sparkContext
    sent_acc, failed_acc = sc.accumulator(0), sc.accumulator(0)

    def send(rows):
        sent, failed = _post_batches(url, (r[0] for r in rows), batch_size, headers, ok_status, timeout)
        sent_acc.add(sent)
        failed_acc.add(failed)

    lines.select(column).foreachPartition(send)
    return {"rows": sent_acc.value, "failed": failed_acc.value, "ok": failed_acc.value == 0}
