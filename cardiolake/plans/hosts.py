"""Host and container resource jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiolake.operators import hosts
from cardiolake.session import fresh_dir
from cardiolake.sinks.files import write_csv
from cardiolake.tables import read_table


def host_conditions_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed row of host facts per snapshot file, also written as CSV ordered by store and rate."""
    out = out_dir or fresh_dir(spark, "host_conditions")
    report = hosts.host_conditions(read_table(spark, data_dir, "host_snapshots")).orderBy("db", "rate", "path")
    report = report.checkpoint(eager=True)
    write_csv(report, out, report_name="host_conditions")
    return report


def top_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 highest-CPU processes of each host snapshot."""
    return hosts.top_processes(read_table(spark, data_dir, "process_samples"))


TOP_PROCESSES_SQL = """
SELECT snapshot_id, CAST(rank AS INTEGER) AS rank, command, cpu_pct FROM (
  SELECT snapshot_id, command, cpu_pct,
         row_number() OVER (PARTITION BY snapshot_id ORDER BY cpu_pct DESC, command COLLATE "C") AS rank
  FROM process_samples WHERE cpu_pct IS NOT NULL) WHERE rank <= 15
"""


def container_stats_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Container statistics lines normalised to CPU percent and used MiB, with an error flag."""
    return hosts.container_stats(read_table(spark, data_dir, "stats_lines"))


CONTAINER_STATS_SAMPLES_SQL = r"""
WITH p AS (SELECT container, sampled_at, string_split(trim(value), ',') AS parts FROM stats_lines),
q AS (
  SELECT container, sampled_at, len(parts) AS n, trim(replace(parts[1], '%', '')) AS cpu_t,
         trim(split_part(parts[2], '/', 1)) AS mem_t FROM p),
r AS (
  SELECT container, sampled_at, n,
         CASE WHEN regexp_matches(cpu_t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cpu_t AS DOUBLE) END AS cpu,
         regexp_extract(mem_t, '^([0-9]+(\.[0-9]+)?)(MiB|GiB|KiB)$', 1) AS m,
         regexp_extract(mem_t, '^([0-9]+(\.[0-9]+)?)(MiB|GiB|KiB)$', 3) AS u FROM q),
s AS (
  SELECT container, sampled_at, CASE WHEN n = 2 THEN cpu END AS cpu,
         CASE WHEN n = 2 AND m <> '' THEN CAST(round_even(CAST(m AS DECIMAL(24,8)) *
              CASE u WHEN 'MiB' THEN 1.0 WHEN 'GiB' THEN 1024.0 ELSE 0.0009765625 END, 2) AS DOUBLE) END AS mem FROM r)
SELECT container, sampled_at, CASE WHEN cpu IS NOT NULL AND mem IS NOT NULL THEN cpu END AS cpu_pct,
       CASE WHEN cpu IS NOT NULL AND mem IS NOT NULL THEN mem END AS mem_mb, cpu IS NULL OR mem IS NULL AS is_error
FROM s
"""
