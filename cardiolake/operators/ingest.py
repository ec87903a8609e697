"""Batch forms of the ingest path: extraction, counters, dead letters, retries, lateness,
audit lines and the wire encodings written to the stores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.digits import ascii_digits
from cardiolake.functions.text import ascii_json_string, exposition_label, json_string, line_protocol_tag
from cardiolake.functions.timeparse import iso_utc_micros, iso_utc_millis, seconds_between, utc_hour
from cardiolake.operators.sequence import with_line_position

# Patterns of the monitor export: the first bed and the first heart-rate field.
# (?U) makes \d match any Unicode decimal digit.
BED_PATTERN = r'(?U)"Bed (\d+)"'
HR_PATTERN = r'(?U)"HR";"(\d+)"'

LATE_AFTER_SECONDS = 60.0


def extract_readings(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Bed and heart rate from export lines holding both patterns; other lines are dropped.

    Matching is case-sensitive; the bed keeps its digit characters, the rate is the
    number its digits spell and must fit 32 bits.
    """
    text = F.col(text_col)
    candidates = lines.where(text.contains('"Bed ') & text.contains('"HR";"'))
    bed = F.regexp_extract(text, BED_PATTERN, 1)
    rate_text = F.regexp_extract(text, HR_PATTERN, 1)
    rate = ascii_digits(rate_text).try_cast("int")
    out = candidates.select("*", bed.alias("bed_number"), rate_text.alias("_rate_text"), rate.alias("heart_rate"))
    return out.where((F.col("bed_number") != "") & (F.col("_rate_text") != "") & F.col("heart_rate").isNotNull()).drop("_rate_text")


def counters(decoded: DataFrame, failed_writes: int = 0) -> DataFrame:
    """received, invalid, processed and failed over decoded messages.

    As in the consumer: only valid messages are received; processed rises for every
    valid message whether or not its writes succeed; failed adds decode rejects and
    failed target writes.
    """
    bad = F.col("reject_reason").isNotNull()
    agg = decoded.agg(F.count_if(~bad).alias("received"), F.count_if(bad).alias("invalid"))
    return agg.select(
        "received", "invalid",
        F.col("received").alias("processed"),
        (F.col("invalid") + F.lit(int(failed_writes))).alias("failed"),
    )


def dead_letter_summary(decoded: DataFrame) -> DataFrame:
    """Rejected messages per hour of arrival and reason."""
    rejects = decoded.where(F.col("reject_reason").isNotNull())
    return rejects.groupBy(utc_hour(F.col("broker_ts")).alias("hour"), "reject_reason").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Groups of messages whose key and value bytes repeat under different offsets."""
    g = messages.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("broker_ts").alias("_t0"),
        F.max("broker_ts").alias("_t1"),
    ).where(F.col("copies") > 1)
    spread = (F.unix_micros("_t1") - F.unix_micros("_t0")) / F.lit(1000.0)
    return g.select("key", "value", "copies", "first_offset", "last_offset", spread.alias("spread_ms"))


def lateness_report(valid: DataFrame, late_after_seconds: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Per bed text: valid count, late count, ahead-of-clock count and worst lateness."""
    lateness = seconds_between(F.col("broker_ts"), F.col("ts"))
    x = valid.select("bed_number", lateness.alias("_late"))
    return x.groupBy("bed_number").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.count_if(F.col("_late") > late_after_seconds).alias("n_late"),
        F.count_if(F.col("_late") < 0).alias("n_ahead"),
        F.max("_late").alias("max_lateness_s"),
    )


def audit_lines(valid: DataFrame, logged_at: dt.datetime) -> DataFrame:
    """``<logged_at ISO>, <bed>, <rate>`` per valid reading, as appended before writing."""
    at = F.lit(logged_at).cast("timestamp")
    line = F.concat_ws(", ", iso_utc_micros(at), F.col("bed_number"), F.col("heart_rate").cast("string"))
    return valid.select("offset", at.alias("logged_at"), "bed_number", "heart_rate", line.alias("line"))


def encode_readings(points: DataFrame) -> DataFrame:
    """``key`` and the producer's exact JSON ``value`` for each reading."""
    value = F.concat(
        F.lit('{"bed_number": '), json_string(F.col("bed_number")),
        F.lit(', "timestamp": "'), iso_utc_millis(F.col("ts")),
        F.lit('", "heart_rate": '), F.col("heart_rate").cast("string"), F.lit("}"),
    )
    return points.select("*", F.col("bed_number").alias("key"), value.alias("value"))


def replay_messages(extracted: DataFrame, start: dt.datetime, interval_s: int) -> DataFrame:
    """Extracted readings as producer messages, one every ``interval_s`` seconds from ``start`` in order of the export.

    Bed numbers may hold any Unicode digits; the producer's JSON is plain ASCII.
    """
    sent = with_line_position(extracted.select("file_name", "line_no", "bed_number", "heart_rate"))
    sent = sent.withColumn("ts", F.timestamp_seconds(F.unix_seconds(F.lit(start).cast("timestamp")) + F.col("pos") * interval_s))
    value = F.concat(
        F.lit('{"bed_number": '), ascii_json_string(F.col("bed_number")), F.lit(', "timestamp": "'), iso_utc_millis(F.col("ts")),
        F.lit('", "heart_rate": '), F.col("heart_rate").cast("string"), F.lit("}"))
    return sent.select("pos", "file_name", "line_no", "ts", F.col("bed_number").alias("key"), value.alias("value"))


def line_protocol(points: DataFrame) -> DataFrame:
    """``heart_rate,bed_number=<tag> heart_rate=<n>i <ns>`` per reading."""
    ns = (F.unix_micros("ts") * F.lit(1000)).cast("string")
    line = F.concat(
        F.lit("heart_rate,bed_number="), line_protocol_tag(F.col("bed_number")),
        F.lit(" heart_rate="), F.col("heart_rate").cast("string"), F.lit("i "), ns,
    )
    return points.select("*", line.alias("line"))


def exposition_lines(points: DataFrame, precision: str = "s") -> DataFrame:
    """``heart_rate{bed="<label>"} <n> <time>`` per reading.

    The time is whole epoch seconds by default; ``precision="ms"`` gives the
    milliseconds that the text format specifies.
    """
    if precision not in ("s", "ms"):
        raise ValueError("precision must be 's' or 'ms'")
    stamp = F.unix_seconds("ts") if precision == "s" else F.unix_millis("ts")
    line = F.concat(
        F.lit('heart_rate{bed="'), exposition_label(F.col("bed_number")), F.lit('"} '),
        F.col("heart_rate").cast("string"), F.lit(" "), stamp.cast("string"),
    )
    return points.select("*", line.alias("line"))


def hourly_distinct_beds(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour of reading time: exact message count and approximate distinct beds."""
    return valid.groupBy(utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.approx_count_distinct("bed_number", rsd).alias("n_beds"),
    )


def lag_percentiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per hour of arrival: valid messages and approximate p50/p95/p99 delivery lag in seconds."""
    lag = seconds_between(F.col("broker_ts"), F.col("ts"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return valid.groupBy(utc_hour(F.col("broker_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_valid"), q.alias("_q")
    ).select("hour", "n_valid", F.col("_q")[0].alias("p50_lag_s"), F.col("_q")[1].alias("p95_lag_s"),
             F.col("_q")[2].alias("p99_lag_s"))
