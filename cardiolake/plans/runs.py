"""Load-test analysis jobs over the collected log lines (``run_log_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiolake.operators import runs
from cardiolake.session import fresh_dir
from cardiolake.sinks.files import write_csv
from cardiolake.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log_lines")


def _sorted_csv(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Compute a per-run report once (checkpointed: it has one row per log file), write
    it as CSV ordered by store, rate and run, and return it."""
    out = out_dir or fresh_dir(spark, name)
    ordered = df.orderBy("db", "rate", "run_id").checkpoint(eager=True)
    write_csv(ordered, out, report_name=name)
    return ordered


def run_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log file with its kind, run key and line count."""
    return runs.run_inventory(_lines(spark, data_dir))


_KEY_SQL = r"""
WITH f AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name, count(*) AS n_lines FROM run_log_lines GROUP BY path),
k AS (
  SELECT path, name, n_lines,
         CASE WHEN regexp_matches(name, '^global_resource_log_.*\.csv$') THEN 'global'
              WHEN regexp_matches(name, '^per_message_resource_log_.*\.csv$') THEN 'per_message'
              WHEN regexp_matches(name, '^write_times_.*\.log$') THEN 'writes' ELSE 'other' END AS kind,
         nullif(regexp_extract(name, '_[0-9]+mpm_([^_]+)_', 1), '') AS db,
         TRY_CAST(nullif(regexp_extract(name, '_([0-9]+)mpm_', 1), '') AS INTEGER) AS rate,
         CASE WHEN regexp_matches(regexp_replace(regexp_extract(name, '_([^_]*)$', 1), '\.[^.]*$', ''), '^[0-9]{8}T[0-9]{6}$')
              THEN regexp_replace(regexp_extract(name, '_([^_]*)$', 1), '\.[^.]*$', '') END AS run_id
  FROM f)
"""

RUN_INVENTORY_SQL = _KEY_SQL + "SELECT path, kind, db, rate, run_id, CAST(n_lines AS BIGINT) AS n_lines FROM k"

_SAMPLES_SQL = _KEY_SQL + r"""
, l AS (
  SELECT r.path, r.line_no, k.kind, k.db, k.rate, k.run_id, string_split(regexp_replace(r.line, '\r$', ''), ',') AS f
  FROM run_log_lines r JOIN k USING (path) WHERE k.kind IN ('global', 'per_message') AND r.line_no > 1),
s AS (
  SELECT path, line_no, kind, db, rate, run_id,
         CASE WHEN regexp_matches(f[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$')
              THEN TRY_CAST(f[1] AS TIMESTAMPTZ) END AS ts,
         CASE WHEN regexp_matches(f[2], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f[2] AS DOUBLE) END AS cpu_pct,
         CASE WHEN regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f[3] AS DOUBLE) END AS mem_mb
  FROM l WHERE len(f) = 3),
samples AS (SELECT * FROM s WHERE ts IS NOT NULL AND cpu_pct IS NOT NULL AND mem_mb IS NOT NULL)
"""


def resource_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean CPU and memory samples of store and producer resource logs with their run key."""
    return runs.resource_samples(_lines(spark, data_dir))


RESOURCE_SAMPLES_SQL = _SAMPLES_SQL + "SELECT * FROM samples"


def store_resource_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per store-resource log: mean and maximum CPU and memory, also written as sorted CSV."""
    return _sorted_csv(spark, runs.store_resource_report(_lines(spark, data_dir)), "store_resource_report", out_dir)


STORE_RESOURCE_REPORT_SQL = _SAMPLES_SQL + """
SELECT k.db, k.rate, k.run_id, CAST(count(s.line_no) AS BIGINT) AS n_samples, avg(s.cpu_pct) AS avg_cpu, max(s.cpu_pct) AS max_cpu,
       avg(s.mem_mb) AS avg_mem, max(s.mem_mb) AS max_mem
FROM k LEFT JOIN samples s USING (path) WHERE k.kind = 'global' GROUP BY k.path, k.db, k.rate, k.run_id
"""


def producer_resource_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per producer log: warm-up sample apart, the rest summarised, messages against expected."""
    report = runs.producer_resource_report(_lines(spark, data_dir))
    out = _sorted_csv(spark, report, "producer_resource_report", out_dir)
    runs.warn_low_counts(out)
    return out


PRODUCER_RESOURCE_REPORT_SQL = _SAMPLES_SQL + """
, o AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY ts, cpu_pct, mem_mb, line_no) AS rn FROM samples WHERE kind = 'per_message'),
a AS (
  SELECT path, db, rate, run_id, max(cpu_pct) FILTER (WHERE rn = 1) AS first_cpu, max(mem_mb) FILTER (WHERE rn = 1) AS first_mem,
         avg(cpu_pct) FILTER (WHERE rn > 1) AS avg_cpu, max(cpu_pct) FILTER (WHERE rn > 1) AS max_cpu,
         avg(mem_mb) FILTER (WHERE rn > 1) AS avg_mem, max(mem_mb) FILTER (WHERE rn > 1) AS max_mem, count(*) AS messages_logged
  FROM o GROUP BY path, db, rate, run_id HAVING count(*) >= 2)
SELECT db, rate, run_id, first_cpu, first_mem, avg_cpu, max_cpu, avg_mem, max_mem, CAST(messages_logged AS BIGINT) AS messages_logged,
       CAST(rate * 300 // 60 AS BIGINT) AS expected, CAST(rate * 300 // 60 - messages_logged AS BIGINT) AS gap,
       messages_logged < 0.9 * (rate * 300 // 60) AS low_count
FROM a
"""


def producer_warmup_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first clean sample of each producer run, carrying the warm-up CPU spike."""
    return runs.producer_warmup_samples(_lines(spark, data_dir))


def write_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid consumer write-log entries with their run key."""
    return runs.write_log_entries(_lines(spark, data_dir))


_ENTRIES_SQL = _KEY_SQL + r"""
, l AS (
  SELECT r.path, r.line_no, k.db, k.rate, k.run_id, string_split(r.line, ',') AS p
  FROM run_log_lines r JOIN k USING (path) WHERE k.kind = 'writes' AND contains(r.line, ',')),
e AS (
  SELECT path, line_no, db, rate, run_id,
         CASE WHEN regexp_matches(trim(p[1]), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
              THEN TRY_CAST(trim(p[1]) AS TIMESTAMPTZ) END AS logged_at,
         trim(p[2]) AS bed_number,
         CASE WHEN regexp_matches(trim(p[3]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(p[3]) AS INTEGER) END AS heart_rate
  FROM l),
entries AS (SELECT * FROM e WHERE logged_at IS NOT NULL)
"""

WRITE_LOG_ENTRIES_SQL = _ENTRIES_SQL + "SELECT * FROM entries"


def inter_write_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milliseconds between consecutive writes within each write log."""
    return runs.inter_write_gaps(runs.write_log_entries(_lines(spark, data_dir)))


INTER_WRITE_GAPS_SQL = _ENTRIES_SQL + """
SELECT path, line_no, logged_at,
       CAST(epoch_us(logged_at) - epoch_us(lag(logged_at) OVER (PARTITION BY path ORDER BY logged_at, line_no)) AS DOUBLE) / 1000.0 AS gap_ms
FROM entries
"""


def write_throughput_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per write log: messages, span, writes per second and mean gap, also written as sorted CSV."""
    report = runs.write_throughput_report(runs.write_log_entries(_lines(spark, data_dir)))
    return _sorted_csv(spark, report, "write_throughput_report", out_dir)


WRITE_THROUGHPUT_REPORT_SQL = _ENTRIES_SQL + """
, a AS (SELECT path, db, rate, run_id, count(*) AS n, CAST(epoch_us(max(logged_at)) - epoch_us(min(logged_at)) AS DOUBLE) / 1e6 AS d
        FROM entries GROUP BY path, db, rate, run_id HAVING count(*) >= 2)
SELECT db, rate, run_id, CAST(n AS BIGINT) AS messages_written, d AS duration_s,
       CASE WHEN d = 0 THEN 0.0 ELSE n / d END AS writes_per_sec, d * 1000.0 / (n - 1) AS avg_gap_ms
FROM a
"""


def load_test_delivery_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per load test: messages sent, written and lost, also written as sorted CSV."""
    return _sorted_csv(spark, runs.delivery_report(_lines(spark, data_dir)), "load_test_delivery_report", out_dir)


_PAIRS_SQL = _ENTRIES_SQL + r"""
, began AS (SELECT *, try_strptime(run_id, '%Y%m%dT%H%M%S') AS at FROM k),
pairs AS (
  SELECT p.path, p.db, p.rate, p.run_id, p.n_lines, w.path AS write_path
  FROM began p LEFT JOIN began w ON w.kind = 'writes' AND w.db = p.db AND w.rate = p.rate AND w.at BETWEEN p.at - INTERVAL 300 SECOND AND p.at
  WHERE p.kind = 'per_message' QUALIFY row_number() OVER (PARTITION BY p.path ORDER BY w.at DESC, w.path) = 1),
sent AS (
  SELECT path, line_no,
         CASE WHEN contains(line, ',') AND regexp_matches(trim(split_part(line, ',', 1)), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
              THEN TRY_CAST(trim(split_part(line, ',', 1)) AS TIMESTAMPTZ) END AS sent_at
  FROM run_log_lines JOIN k USING (path) WHERE k.kind = 'per_message' AND line_no > 1 AND regexp_matches(line, '\S'))
"""

LOAD_TEST_DELIVERY_REPORT_SQL = _PAIRS_SQL + """
, s AS (SELECT path, count(*) AS n, min(sent_at) AS first_sent FROM sent GROUP BY path),
w AS (SELECT path AS write_path, count(*) AS n, min(logged_at) AS first_written FROM entries GROUP BY path),
c AS (SELECT p.*, coalesce(s.n, 0) AS n_sent, CASE WHEN p.write_path IS NOT NULL THEN coalesce(w.n, 0) END AS n_written, first_sent, first_written
      FROM pairs p LEFT JOIN s USING (path) LEFT JOIN w USING (write_path))
SELECT path, db, rate, run_id, write_path, n_sent, n_written, n_sent - n_written AS n_lost,
       (epoch_us(first_written) - epoch_us(first_sent)) / 1e6 AS first_write_delay_s
FROM c
"""


def load_test_latency_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per load test: delays from producer to store and the worst backlog, also written as sorted CSV."""
    return _sorted_csv(spark, runs.latency_report(_lines(spark, data_dir)), "load_test_latency_report", out_dir)


LOAD_TEST_LATENCY_REPORT_SQL = _PAIRS_SQL + """
, last AS (SELECT path, max(line_no) AS n FROM run_log_lines GROUP BY path),
c AS (SELECT p.*, coalesce(a.n = b.n + 1, false) AS comparable FROM pairs p JOIN last a USING (path) LEFT JOIN last b ON b.path = p.write_path),
m AS (
  SELECT c.path, epoch_us(sent_at) AS sent, epoch_us(logged_at) AS written, epoch_us(logged_at) - epoch_us(sent_at) AS delay
  FROM c JOIN sent s ON s.path = c.path JOIN entries e ON e.path = c.write_path AND e.line_no = s.line_no - 1
  WHERE c.comparable AND sent_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY delay) AS pos, count(*) OVER (PARTITION BY path) AS n FROM m),
d AS (SELECT path, count(*) AS n, avg(delay) / 1e6 AS mean_delay, min(delay) FILTER (WHERE 100 * pos >= 95 * n) / 1e6 AS p95, max(delay) / 1e6 AS longest
      FROM r GROUP BY path),
w AS (SELECT a.path, a.sent, count(b.path) AS waiting FROM (SELECT DISTINCT path, sent FROM m) a
      LEFT JOIN m b ON b.path = a.path AND b.sent <= a.sent AND a.sent < b.written GROUP BY a.path, a.sent),
peak AS (SELECT path, max(waiting) AS waiting FROM w GROUP BY path)
SELECT c.path, c.db, c.rate, c.run_id, c.write_path, c.comparable, coalesce(d.n, 0) AS n_messages, d.mean_delay AS mean_delay_s,
       d.p95 AS p95_delay_s, d.longest AS max_delay_s, peak.waiting AS peak_waiting
FROM c LEFT JOIN d USING (path) LEFT JOIN peak USING (path)
"""


def _summaries(spark: SparkSession, data_dir: str):
    """The three per-run summaries; the clean samples are computed once for both resource reports."""
    fresh_dir(spark, "summaries")
    lines = _lines(spark, data_dir)
    samples = runs.resource_samples(lines).checkpoint(eager=True)
    return (runs.store_resource_report(lines, samples), runs.producer_resource_report(lines, samples=samples),
            runs.write_throughput_report(runs.write_log_entries(lines)))


def load_test_charts_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series: each summary metric against offered rate, one series per store."""
    return runs.chart_series(*_summaries(spark, data_dir))


def load_test_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store and offered rate combining the three load-test summaries."""
    return runs.scorecard(*_summaries(spark, data_dir))
