"""Load-test log analytics: run keys, clean samples, write entries and per-run summaries.

Every summary groups by file, so two runs of one store and rate stay two rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.timeparse import parse_iso_instant, seconds_between
from cardiolake.operators.sequence import with_neighbors, with_running_total
from cardiolake.session import materialize

log = logging.getLogger(__name__)

TEST_DURATION_S = 300
LOW_COUNT_RATIO = 0.9

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def run_kind(name: Column) -> Column:
    return (
        F.when(name.rlike(r"^global_resource_log_.*\.csv\z"), "global")
        .when(name.rlike(r"^per_message_resource_log_.*\.csv\z"), "per_message")
        .when(name.rlike(r"^write_times_.*\.log\z"), "writes")
        .otherwise("other")
    )


def _nullif_empty(c: Column) -> Column:
    return F.when(c != "", c)


def with_run_key(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``kind``, ``db``, ``rate`` and ``run_id`` parsed from the file name.

    rate is the ``n`` of the first ``_<n>mpm_`` token and db the token after it; run_id
    is the last ``_`` token without extension when shaped ``yyyyMMddTHHmmss``.
    """
    name = file_name(F.col(path_col))
    rate = _nullif_empty(F.regexp_extract(name, r"_([0-9]+)mpm_", 1)).try_cast("int")
    db = _nullif_empty(F.regexp_extract(name, r"_[0-9]+mpm_([^_]+)_", 1))
    stem = F.regexp_extract(name, r"_([^_]*)\z", 1)
    stem = F.regexp_replace(stem, r"\.[^.]*\z", "")
    run_id = F.when(stem.rlike(r"^[0-9]{8}T[0-9]{6}\z"), stem)
    return df.select("*", run_kind(name).alias("kind"), db.alias("db"), rate.alias("rate"), run_id.alias("run_id"))


def run_inventory(lines: DataFrame) -> DataFrame:
    """One row per file with its kind, run key and line count."""
    per_file = lines.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))
    return with_run_key(per_file).select("path", "kind", "db", "rate", "run_id", "n_lines")


def _number(text: Column) -> Column:
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_TEXT) & (F.abs(value) < float("inf")), value)


def resource_samples(lines: DataFrame) -> DataFrame:
    """Clean ``ts, cpu_pct, mem_mb`` samples of store and producer resource logs."""
    keyed = with_run_key(lines).where(F.col("kind").isin("global", "per_message") & (F.col("line_no") > 1))
    fields = F.split(F.regexp_replace(F.col("line"), r"\r\z", ""), ",", -1)
    staged = keyed.select("path", "line_no", "kind", "db", "rate", "run_id", fields.alias("_f"))
    ts = parse_iso_instant(F.col("_f")[0], require_offset=True)
    cpu, mem = _number(F.col("_f")[1]), _number(F.col("_f")[2])
    parsed = staged.where(F.size("_f") == 3).select("path", "line_no", "kind", "db", "rate", "run_id",
                                                     ts.alias("ts"), cpu.alias("cpu_pct"), mem.alias("mem_mb"))
    return parsed.where(F.col("ts").isNotNull() & F.col("cpu_pct").isNotNull() & F.col("mem_mb").isNotNull())


def store_resource_report(lines: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Per store-resource log: sample count and mean/max CPU and memory (NULL without samples).

    ``samples`` may pass already computed ``resource_samples`` of the same lines.
    """
    files = with_run_key(lines.select("path").distinct()).where(F.col("kind") == "global")
    samples = resource_samples(lines) if samples is None else samples
    stats = samples.where(F.col("kind") == "global").groupBy("path").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg("cpu_pct").alias("avg_cpu"), F.max("cpu_pct").alias("max_cpu"),
        F.avg("mem_mb").alias("avg_mem"), F.max("mem_mb").alias("max_mem"),
    )
    j = files.join(stats, on="path", how="left")
    return j.select("db", "rate", "run_id", F.coalesce("n_samples", F.lit(0)).cast("bigint").alias("n_samples"),
                    "avg_cpu", "max_cpu", "avg_mem", "max_mem")


def _first_sample(samples: DataFrame) -> DataFrame:
    order = F.struct("ts", "cpu_pct", "mem_mb", "line_no")
    return samples.groupBy("path").agg(F.min_by(F.struct("line_no", "ts", "cpu_pct", "mem_mb"), order).alias("_first"))


def producer_warmup_samples(lines: DataFrame) -> DataFrame:
    """The first clean sample of each producer log (ordered by time, CPU, memory)."""
    samples = resource_samples(lines).where(F.col("kind") == "per_message")
    first = _first_sample(samples)
    keyed = with_run_key(first)
    return keyed.select("path", "db", "rate", "run_id", F.col("_first.line_no").alias("line_no"),
                        F.col("_first.ts").alias("ts"), F.col("_first.cpu_pct").alias("cpu_pct"),
                        F.col("_first.mem_mb").alias("mem_mb"))


def producer_resource_report(lines: DataFrame, duration_s: int = TEST_DURATION_S,
                             low_ratio: float = LOW_COUNT_RATIO, samples: DataFrame | None = None) -> DataFrame:
    """Per producer log with at least two clean samples: the warm-up sample apart, the rest
    summarised, messages logged against expected, and a low-count flag.

    The first sample is found by an aggregate and joined back by file, so a very long
    log is never ordered inside one task.
    """
    samples = (resource_samples(lines) if samples is None else samples).where(F.col("kind") == "per_message")
    first = _first_sample(samples).select("path", F.col("_first.line_no").alias("_first_line"),
                                          F.col("_first.cpu_pct").alias("first_cpu"), F.col("_first.mem_mb").alias("first_mem"))
    j = samples.join(first, on="path")
    rest = F.col("line_no") != F.col("_first_line")
    agg = j.groupBy("path", "db", "rate", "run_id", "first_cpu", "first_mem").agg(
        F.avg(F.when(rest, F.col("cpu_pct"))).alias("avg_cpu"), F.max(F.when(rest, F.col("cpu_pct"))).alias("max_cpu"),
        F.avg(F.when(rest, F.col("mem_mb"))).alias("avg_mem"), F.max(F.when(rest, F.col("mem_mb"))).alias("max_mem"),
        F.count(F.lit(1)).alias("messages_logged"),
    ).where(F.col("messages_logged") >= 2)
    expected = F.floor(F.col("rate").cast("bigint") * F.lit(int(duration_s)) / F.lit(60)).cast("bigint")
    out = agg.withColumn("expected", expected)
    return out.select(
        "db", "rate", "run_id", "first_cpu", "first_mem", "avg_cpu", "max_cpu", "avg_mem", "max_mem",
        "messages_logged", "expected", (F.col("expected") - F.col("messages_logged")).alias("gap"),
        (F.col("messages_logged") < F.lit(low_ratio) * F.col("expected")).alias("low_count"),
    )


def write_log_entries(lines: DataFrame) -> DataFrame:
    """Valid consumer write-log entries: write time, bed and rate, with the run key."""
    keyed = with_run_key(lines).where((F.col("kind") == "writes") & F.col("line").contains(","))
    parts = F.split(F.regexp_replace("line", r"\r\z", ""), ",", -1)
    staged = keyed.select("path", "line_no", "db", "rate", "run_id", parts.alias("_p"))
    logged = parse_iso_instant(F.trim(F.col("_p")[0]))
    bed = F.trim(F.try_element_at(F.col("_p"), F.lit(2)))
    rate_text = F.trim(F.try_element_at(F.col("_p"), F.lit(3)))
    rate = F.when(rate_text.rlike(INTEGER_TEXT), rate_text.try_cast("int"))
    out = staged.select("path", "line_no", "db", "rate", "run_id", logged.alias("logged_at"),
                        bed.alias("bed_number"), rate.alias("heart_rate"))
    return out.where(F.col("logged_at").isNotNull())


def inter_write_gaps(entries: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Milliseconds since the previous entry of the same log, in time then line order."""
    nb = with_neighbors(entries.select("path", "line_no", "logged_at"), ["path"], "logged_at", ["line_no"], ["logged_at"],
                        bucket_seconds=bucket_seconds)
    gap = (F.unix_micros("logged_at") - F.unix_micros("prev_logged_at")) / F.lit(1000.0)
    return nb.select("path", "line_no", "logged_at", gap.alias("gap_ms"))


def write_throughput_report(entries: DataFrame) -> DataFrame:
    """Per write log with at least two entries: count, span, writes per second, mean gap."""
    agg = entries.groupBy("path", "db", "rate", "run_id").agg(
        F.count(F.lit(1)).alias("messages_written"),
        ((F.max(F.unix_micros("logged_at")) - F.min(F.unix_micros("logged_at"))) / F.lit(1_000_000.0)).alias("duration_s"),
    ).where(F.col("messages_written") >= 2)
    per_sec = F.when(F.col("duration_s") == 0, F.lit(0.0)).otherwise(F.col("messages_written") / F.col("duration_s"))
    gap = F.col("duration_s") * F.lit(1000.0) / (F.col("messages_written") - F.lit(1))
    return agg.select("db", "rate", "run_id", "messages_written", "duration_s", per_sec.alias("writes_per_sec"),
                      gap.alias("avg_gap_ms"))


def with_write_log(files: DataFrame, limit_s: int = TEST_DURATION_S) -> DataFrame:
    """Producer logs of an inventory with ``write_path``, the write log of the same test (NULL without one).

    A test starts its consumer just before its producer. So this is the latest write log of the same
    store and rate that began at most ``limit_s`` before the producer's; the smallest path wins a tie.
    Logs meet only within spans of ``limit_s``, however many tests a store and rate have.
    """
    began = parse_iso_instant(F.regexp_replace("run_id", "^(.{4})(..)(..T..)(..)(..)$", "$1-$2-$3:$4:$5"))
    timed = files.select("kind", "path", "db", "rate", "run_id", F.unix_seconds(began).alias("_began"))
    span = F.floor(F.col("_began") / F.lit(limit_s)).cast("long")
    sent = timed.where(F.col("kind") == "per_message").withColumn("_span", span)
    written = timed.where(F.col("kind") == "writes").select(
        "db", "rate", F.col("path").alias("write_path"), F.col("_began").alias("_write_began"),
        F.explode(F.array(span, span + 1)).alias("_span"))
    age = F.col("_began") - F.col("_write_began")
    nearest = sent.join(written, ["db", "rate", "_span"]).where(age.between(0, limit_s)).groupBy("path").agg(
        F.min(F.struct(age.alias("age"), "write_path")).alias("_nearest"))
    return sent.join(nearest, "path", "left").select("path", "db", "rate", "run_id", F.col("_nearest.write_path").alias("write_path"))


def sent_messages(lines: DataFrame) -> DataFrame:
    """Messages of producer logs, one per line below the header that isn't blank; ``sent_at`` is NULL if unreadable."""
    keyed = with_run_key(lines).where((F.col("kind") == "per_message") & (F.col("line_no") > 1) & F.col("line").rlike(r"\S"))
    sent_at = F.when(F.col("line").contains(","), parse_iso_instant(F.trim(F.substring_index("line", ",", 1))))
    return keyed.select("path", "line_no", sent_at.alias("sent_at"))


def delivery_report(lines: DataFrame) -> DataFrame:
    """Per producer log: messages sent, written by the consumer of the same test, and lost between them.

    ``n_lost`` is negative where the consumer wrote more than was sent, as after a redelivery.
    """
    sent = sent_messages(lines).groupBy("path").agg(F.count(F.lit(1)).alias("n_sent"), F.min("sent_at").alias("first_sent"))
    written = write_log_entries(lines).groupBy(F.col("path").alias("write_path")).agg(
        F.count(F.lit(1)).alias("n"), F.min("logged_at").alias("first_written"))
    n_sent = F.coalesce("n_sent", F.lit(0)).cast("bigint")
    n_written = F.when(F.col("write_path").isNotNull(), F.coalesce("n", F.lit(0))).cast("bigint")
    runs = with_write_log(run_inventory(lines)).join(sent, "path", "left").join(written, "write_path", "left")
    return runs.select("path", "db", "rate", "run_id", "write_path", n_sent.alias("n_sent"), n_written.alias("n_written"),
                       (n_sent - n_written).alias("n_lost"),
                       seconds_between(F.col("first_written"), F.col("first_sent")).alias("first_write_delay_s"))


def latency_report(lines: DataFrame) -> DataFrame:
    """Per producer log: how long its messages took to be written, and how many waited at the worst moment.

    The topic keeps the order, so line k + 1 of a producer log (after its header) and line k of the
    write log are one message. That holds only where no message is missing: the logs are
    ``comparable`` if their last line numbers say so. Messages with an unreadable time don't count.
    """
    last = lines.groupBy("path").agg(F.max("line_no").alias("last_line"))
    runs = with_write_log(run_inventory(lines)).join(last, "path").join(
        last.select(F.col("path").alias("write_path"), F.col("last_line").alias("last_write")), "write_path", "left")
    runs = materialize(runs.withColumn("comparable", F.coalesce(F.col("last_line") == F.col("last_write") + 1, F.lit(False))))

    # One write log may serve two producer logs, so writes are joined to producers, not the other way round.
    sent = sent_messages(lines).where(F.col("sent_at").isNotNull()).select(
        "path", (F.col("line_no") - 1).alias("line_no"), F.unix_micros("sent_at").alias("sent"))
    written = write_log_entries(lines).select(F.col("path").alias("write_path"), "line_no", F.unix_micros("logged_at").alias("written"))
    written = written.join(runs.where("comparable").select("path", "write_path"), "write_path")
    messages = materialize(sent.join(written, ["path", "line_no"]).select("path", "sent", "written"))

    delay = F.col("written") - F.col("sent")
    totals = messages.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.sum(delay).alias("total"), F.max(delay).alias("longest"))
    delays = messages.groupBy("path", delay.alias("delay")).agg(F.count(F.lit(1)).alias("equal"))
    ranked = with_running_total(delays, ["path"], "delay", "equal", "upto", 1_000_000).join(totals.select("path", "n"), "path")
    p95 = ranked.where(F.col("upto") * 100 >= F.col("n") * 95).groupBy("path").agg(F.min("delay").alias("p95"))

    steps = messages.where("sent < written").select(
        "path", F.inline(F.array(*[F.struct(F.col(at).alias("at"), F.lit(step).alias("step")) for at, step in (("sent", 1), ("written", -1))])))
    steps = steps.groupBy("path", "at").agg(F.sum("step").alias("step"))
    waiting = with_running_total(steps, ["path"], "at", "step", "waiting", 60_000_000).groupBy("path").agg(F.max("waiting").alias("peak"))

    out = runs.join(totals, "path", "left").join(p95, "path", "left").join(waiting, "path", "left")
    seconds = lambda micros: F.col(micros) / F.lit(1_000_000.0)
    return out.select(
        "path", "db", "rate", "run_id", "write_path", "comparable", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_messages"),
        (seconds("total") / F.col("n")).alias("mean_delay_s"), seconds("p95").alias("p95_delay_s"), seconds("longest").alias("max_delay_s"),
        F.when(F.col("n") > 0, F.coalesce("peak", F.lit(0))).cast("bigint").alias("peak_waiting"))


def chart_series(store: DataFrame, producer: DataFrame, writes: DataFrame) -> DataFrame:
    """Each summary metric against offered rate, one series per store, runs averaged."""
    def series(df: DataFrame, source: str, metric: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.lit(metric).alias("metric"), "rate", "db",
                         F.col(metric).cast("double").alias("value"))

    parts = [series(store, "store", "avg_cpu"), series(store, "store", "avg_mem"),
             series(producer, "producer", "avg_cpu"), series(producer, "producer", "avg_mem"),
             series(writes, "writes", "writes_per_sec"), series(writes, "writes", "avg_gap_ms")]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.where(F.col("value").isNotNull()).groupBy("source", "metric", "rate", "db").agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("n_runs"))


def scorecard(store: DataFrame, producer: DataFrame, writes: DataFrame) -> DataFrame:
    """One row per store and rate combining the three summaries."""
    s = store.groupBy("db", "rate").agg(F.count(F.lit(1)).alias("n_store_runs"), F.avg("avg_cpu").alias("store_avg_cpu"))
    p = producer.groupBy("db", "rate").agg(F.count(F.lit(1)).alias("n_producer_runs"),
                                           F.avg("avg_cpu").alias("producer_avg_cpu"),
                                           F.sum("messages_logged").alias("messages_logged"))
    w = writes.groupBy("db", "rate").agg(F.count(F.lit(1)).alias("n_write_runs"),
                                         F.sum("messages_written").alias("messages_written"),
                                         F.avg("writes_per_sec").alias("writes_per_sec"))
    keys = s.select("db", "rate").unionByName(p.select("db", "rate")).unionByName(w.select("db", "rate")).distinct()

    def on(other: DataFrame):
        return keys["db"].eqNullSafe(other["db"]) & keys["rate"].eqNullSafe(other["rate"])

    j = keys.join(s, on(s), "left").join(p, on(p), "left").join(w, on(w), "left")
    zero = F.lit(0).cast("bigint")
    return j.select(keys["db"], keys["rate"],
                    F.coalesce("n_store_runs", zero).alias("n_store_runs"),
                    F.coalesce("n_producer_runs", zero).alias("n_producer_runs"),
                    F.coalesce("n_write_runs", zero).alias("n_write_runs"),
                    "store_avg_cpu", "producer_avg_cpu", "messages_logged", "messages_written", "writes_per_sec")


def warn_low_counts(report: DataFrame) -> None:
    """Log a warning naming every run that logged under the expected share of messages."""
    low = report.where(F.col("low_count")).select("db", "rate", "run_id", "messages_logged", "expected")
    for row in low.toLocalIterator():
        log.warning("low message count: db=%s rate=%s run=%s logged %s of %s expected",
                    row["db"], row["rate"], row["run_id"], row["messages_logged"], row["expected"])
