"""Reading-topic jobs in batch form: decode, counters, dead letters, retries, lateness,
audit lines, export extraction and the encodings sent to the stores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.operators import ingest as ing
from cardiolake.operators.decode import decode_readings, valid_readings
from cardiolake.schemas import EXTRACTED_CSV
from cardiolake.session import fresh_dir, materialize
from cardiolake.sinks.files import write_csv
from cardiolake.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_messages")


def decode_reading_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading message with its typed fields or its reject reason."""
    return decode_readings(_messages(spark, data_dir)).select("offset", "bed_number", "ts", "heart_rate", "reject_reason")


# DuckDB statement of the same validation, used as a test oracle.
DECODE_READING_MESSAGES_SQL = r"""
WITH t AS (SELECT "offset", TRY(decode(value)) AS s FROM reading_messages),
j AS (
  SELECT "offset",
         CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS o
  FROM t),
k AS (
  SELECT "offset", o, json_type(o, '$.bed_number') AS bt, json_type(o, '$.timestamp') AS tt, json_type(o, '$.heart_rate') AS rt,
         o->>'$.bed_number' AS bed, o->>'$.timestamp' AS tstr, o->>'$.heart_rate' AS rstr
  FROM j),
c AS (
  SELECT "offset", bed, rstr,
         CASE WHEN tt = 'VARCHAR' AND regexp_matches(tstr, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
              THEN TRY_CAST(tstr AS TIMESTAMPTZ) END AS t,
         CASE WHEN o IS NULL THEN 'bad_payload'
              WHEN bt IS NULL OR tt IS NULL OR rt IS NULL THEN 'missing_key'
              WHEN bt NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_bed'
              WHEN tt <> 'VARCHAR' THEN 'bad_time'
              WHEN TRY_CAST(tstr AS TIMESTAMPTZ) IS NULL
                   OR NOT regexp_matches(tstr, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN 'bad_time'
              WHEN rt NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(rstr AS INTEGER) IS NULL THEN 'bad_rate'
         END AS reject_reason
  FROM k)
SELECT "offset", CASE WHEN reject_reason IS NULL THEN bed END AS bed_number,
       CASE WHEN reject_reason IS NULL THEN date_trunc('millisecond', t) END AS ts,
       CASE WHEN reject_reason IS NULL THEN CAST(rstr AS INTEGER) END AS heart_rate, reject_reason
FROM c
"""


_DECODED_SQL = "WITH decoded AS (" + DECODE_READING_MESSAGES_SQL + ")"


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """received, invalid, processed and failed over the whole topic."""
    return ing.counters(decode_readings(_messages(spark, data_dir)))


INGEST_COUNTERS_SQL = _DECODED_SQL + """
SELECT count(*) FILTER (WHERE reject_reason IS NULL) AS received, count(*) FILTER (WHERE reject_reason IS NOT NULL) AS invalid,
       count(*) FILTER (WHERE reject_reason IS NULL) AS processed, count(*) FILTER (WHERE reject_reason IS NOT NULL) AS failed
FROM decoded
"""


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per hour of arrival and reject reason."""
    return ing.dead_letter_summary(decode_readings(_messages(spark, data_dir)))


DEAD_LETTER_SUMMARY_SQL = _DECODED_SQL + """
SELECT date_trunc('hour', m.broker_ts) AS hour, d.reject_reason, count(*) AS n_messages, min(m."offset") AS first_offset,
       max(m."offset") AS last_offset
FROM decoded d JOIN reading_messages m USING ("offset") WHERE d.reject_reason IS NOT NULL GROUP BY ALL
"""


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer retries: key and value bytes repeated under different offsets."""
    return ing.duplicate_messages(_messages(spark, data_dir))


DUPLICATE_MESSAGES_SQL = """
SELECT key, value, CAST(count(*) AS BIGINT) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
       CAST((epoch_us(max(broker_ts)) - epoch_us(min(broker_ts))) AS DOUBLE) / 1000.0 AS spread_ms
FROM reading_messages GROUP BY key, value HAVING count(*) > 1
"""


def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bed: valid readings, late arrivals (over a minute), clock-ahead readings, worst lateness."""
    return ing.lateness_report(valid_readings(_messages(spark, data_dir)))


LATE_READING_REPORT_SQL = _DECODED_SQL + """
, v AS (SELECT d.bed_number, CAST(epoch_us(m.broker_ts) - epoch_us(d.ts) AS DOUBLE) / 1e6 AS late
        FROM decoded d JOIN reading_messages m USING ("offset") WHERE d.reject_reason IS NULL)
SELECT bed_number, count(*) AS n_valid, count(*) FILTER (WHERE late > 60) AS n_late, count(*) FILTER (WHERE late < 0) AS n_ahead,
       max(late) AS max_lateness_s
FROM v GROUP BY bed_number
"""


def audit_log_lines(spark: SparkSession, data_dir: str, store: str = "baseline", rate: int = 1000,
                    out_dir: str | None = None, logged_at: dt.datetime | None = None) -> DataFrame:
    """One audit line per valid reading, appended under a store-, rate- and run-stamped name."""
    from cardiolake.sinks.audit import write_audit_lines

    at = logged_at or dt.datetime.now(dt.timezone.utc)
    out = out_dir or fresh_dir(spark, "audit_log")
    lines = ing.audit_lines(valid_readings(_messages(spark, data_dir)), at).checkpoint(eager=True)
    write_audit_lines(lines, out, store, rate, at)
    return lines


def extract_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bed and heart rate extracted from monitor export lines, also written as a two-column CSV."""
    extracted = ing.extract_readings(read_table(spark, data_dir, "monitor_lines"))
    result = extracted.select("file_name", "line_no", "bed_number", "heart_rate")
    out = out_dir or fresh_dir(spark, "extracted_readings")
    write_extracted_csv(result, out)
    return result


def replay_export_job(spark: SparkSession, data_dir: str, start: dt.datetime = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc),
                      interval_s: int = 3, topic: dict | None = None) -> DataFrame:
    """Replay monitor exports as live traffic: one message every ``interval_s`` seconds, in order of file and line.

    ``topic`` is as in ``publish_readings_job``. An export without any reading raises.
    """
    from cardiolake.sinks.topics import publish

    extracted = materialize(ing.extract_readings(read_table(spark, data_dir, "monitor_lines")).select("file_name", "line_no", "bed_number", "heart_rate"))
    if extracted.isEmpty():
        raise ValueError("the monitor exports hold no readings to replay")
    messages = materialize(ing.replay_messages(extracted, start, interval_s))
    publish(messages.orderBy("pos"), topic or {"path": fresh_dir(spark, "replayed_topic")})
    return messages


def write_extracted_csv(extracted: DataFrame, path: str) -> int:
    """The headered ``Bed Number, Heart Rate`` CSV of extracted readings."""
    return write_csv(extracted.select(F.col("bed_number").alias("Bed Number"), F.col("heart_rate").alias("Heart Rate")),
                     path, report_name="extracted_rows")


def read_extracted_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the extracted CSV with bed as text; empty or unreadable input raises."""
    df = spark.read.schema(EXTRACTED_CSV).option("header", True).option("mode", "FAILFAST").csv(path)
    out = df.select(F.col("Bed Number").alias("bed_number"), F.col("Heart Rate").alias("heart_rate"))
    if out.isEmpty():
        raise ValueError(f"no extracted readings in {path}")
    return out


def extracted_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the extraction as CSV and read it back with an explicit schema."""
    extracted = ing.extract_readings(read_table(spark, data_dir, "monitor_lines"))
    out = out_dir or fresh_dir(spark, "extracted_roundtrip")
    write_extracted_csv(extracted, out)
    return read_extracted_csv(spark, out)


def hourly_distinct_beds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of reading time: exact valid messages and approximate distinct beds."""
    return ing.hourly_distinct_beds(valid_readings(_messages(spark, data_dir)))


def publish_readings_job(spark: SparkSession, data_dir: str, topic: dict | None = None) -> DataFrame:
    """Encode stored readings as keyed producer JSON and publish them to the readings topic.

    ``topic`` holds Kafka writer options (``kafka.bootstrap.servers``, ``topic``); without
    it the messages go to a file topic under the work folder.
    """
    from cardiolake.sinks.topics import publish

    pts = read_table(spark, data_dir, "stored_points").where(F.col("bed_number").isNotNull())
    encoded = ing.encode_readings(pts).select("seq", "key", "value")
    publish(encoded, topic or {"path": fresh_dir(spark, "readings_topic")})
    return encoded


PUBLISH_READINGS_JOB_SQL = """
SELECT seq, bed_number AS key,
       '{"bed_number": ' || to_json(bed_number) || ', "timestamp": "' || strftime(ts, '%Y-%m-%dT%H:%M:%S.%g') || '+00:00", "heart_rate": '
       || CAST(heart_rate AS VARCHAR) || '}' AS value
FROM stored_points WHERE bed_number IS NOT NULL
"""


def line_protocol_lines(spark: SparkSession, data_dir: str, targets: list[dict] | None = None) -> DataFrame:
    """Each reading as a point-store line-protocol line, delivered to each target in batches."""
    from cardiolake.sinks.stores import deliver_lines

    pts = read_table(spark, data_dir, "stored_points").where(F.col("bed_number").isNotNull())
    lines = ing.line_protocol(pts).select("seq", "line")
    for target in targets or [{"path": fresh_dir(spark, "line_protocol")}]:
        deliver_lines(lines, target)
    return lines


LINE_PROTOCOL_LINES_SQL = r"""
SELECT seq, 'heart_rate,bed_number=' || regexp_replace(bed_number, '([,= ])', '\\\1', 'g') || ' heart_rate=' ||
       CAST(heart_rate AS VARCHAR) || 'i ' || CAST(epoch_us(ts) * 1000 AS VARCHAR) AS line
FROM stored_points WHERE bed_number IS NOT NULL
"""


def metric_exposition_lines(spark: SparkSession, data_dir: str, targets: list[dict] | None = None) -> DataFrame:
    """Each reading as a metrics exposition line with the bed label and epoch seconds."""
    from cardiolake.sinks.stores import deliver_lines

    pts = read_table(spark, data_dir, "stored_points").where(F.col("bed_number").isNotNull())
    lines = ing.exposition_lines(pts).select("seq", "line")
    for target in targets or [{"path": fresh_dir(spark, "exposition")}]:
        deliver_lines(lines, target, ok_status=(200, 204))
    return lines


METRIC_EXPOSITION_LINES_SQL = r"""
SELECT seq, 'heart_rate{bed="' || replace(replace(replace(bed_number, '\', '\\'), '"', '\"'), chr(10), '\n') || '"} ' ||
       CAST(heart_rate AS VARCHAR) || ' ' || CAST(CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS VARCHAR) AS line
FROM stored_points WHERE bed_number IS NOT NULL
"""


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: valid messages and approximate median, 95th and 99th percentile
    delivery lag (broker time minus reading time, seconds), for ingest latency targets."""
    return ing.lag_percentiles(valid_readings(_messages(spark, data_dir)))
