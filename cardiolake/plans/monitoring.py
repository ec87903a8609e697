"""Ward monitoring jobs over the stored points.

Each job is ``(spark, data_dir, ...) -> DataFrame``; ``data_dir`` holds the tables as
``<name>.parquet``. ``as_of`` defaults to the reporting instant of the tables and can
be set to any instant. SQL constants beside the jobs state the same results in plain
SQL over the tables and are used as test oracles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiolake.functions.timeparse import iso_utc_micros, utc_hour
from cardiolake.operators import monitoring as mon
from cardiolake.operators.decode import valid_readings
from cardiolake.operators.points import latest_writes, resolved_points, utc
from cardiolake.operators.sequence import with_position
from cardiolake.plans.ingest import DECODE_READING_MESSAGES_SQL
from cardiolake.schemas import STORED_POINTS
from cardiolake.session import fresh_dir
from cardiolake.sinks.files import write_csv
from cardiolake.tables import read_table

AS_OF = utc("2026-03-05T00:00:00Z")
DAY = dt.timedelta(hours=24)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_points")


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def critical_beds_dashboard(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Which beds are critical or elevated over the last 24 hours, with their zone."""
    return mon.bed_alert_board(_points(spark, data_dir), _zones(spark, data_dir), as_of, DAY)


CRITICAL_BEDS_DASHBOARD_SQL = """
WITH pts AS (
  SELECT bed_number, ts, arg_max(heart_rate, seq) AS heart_rate
  FROM stored_points WHERE bed_number IS NOT NULL GROUP BY bed_number, ts),
beds AS (
  SELECT bed_number FROM stored_points WHERE bed_number IS NOT NULL
  UNION SELECT CAST(unnest(generate_series(lo, hi)) AS VARCHAR) FROM zones),
w AS (
  SELECT bed_number,
         count(*) AS n_hist, sum(heart_rate) AS s_hist,
         count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-03-04 23:59:00+00') AS n_rt,
         coalesce(sum(heart_rate) FILTER (WHERE ts >= TIMESTAMPTZ '2026-03-04 23:59:00+00'), 0) AS s_rt
  FROM pts WHERE ts >= TIMESTAMPTZ '2026-03-04 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-05 00:00:00+00'
  GROUP BY bed_number),
m AS (
  SELECT b.bed_number, coalesce(n_hist, 0) AS n_readings,
         CASE WHEN coalesce(n_hist, 0) > 0 THEN (s_hist + s_rt) / (n_hist + n_rt) ELSE 0.0 END AS mean_heart_rate,
         TRY_CAST(regexp_extract(b.bed_number, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) AS bed_int
  FROM beds b LEFT JOIN w USING (bed_number))
SELECT m.bed_number, z.zone, CAST(n_readings AS BIGINT) AS n_readings, n_readings > 0 AS has_data,
       CAST(mean_heart_rate AS DOUBLE) AS mean_heart_rate,
       CASE WHEN mean_heart_rate > 120 THEN 'critical' WHEN mean_heart_rate > 100 THEN 'elevated' ELSE 'normal' END AS level
FROM m LEFT JOIN zones z ON m.bed_int BETWEEN z.lo AND z.hi
"""


def bed_mean_without_double_count(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Plain 24-hour mean and level per bed, each point counted once."""
    points = _points(spark, data_dir)
    pts = resolved_points(points, as_of - DAY, as_of)
    beds = mon.known_beds(points, _zones(spark, data_dir))
    return mon.bed_means(pts, beds, as_of, DAY, double_count_realtime=False)


BED_MEAN_WITHOUT_DOUBLE_COUNT_SQL = """
WITH pts AS (
  SELECT bed_number, ts, arg_max(heart_rate, seq) AS heart_rate
  FROM stored_points WHERE bed_number IS NOT NULL GROUP BY bed_number, ts),
beds AS (
  SELECT bed_number FROM stored_points WHERE bed_number IS NOT NULL
  UNION SELECT CAST(unnest(generate_series(lo, hi)) AS VARCHAR) FROM zones),
w AS (
  SELECT bed_number, count(*) AS n, avg(heart_rate) AS mean FROM pts
  WHERE ts >= TIMESTAMPTZ '2026-03-04 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-05 00:00:00+00'
  GROUP BY bed_number)
SELECT bed_number, CAST(coalesce(n, 0) AS BIGINT) AS n_readings, coalesce(n, 0) > 0 AS has_data,
       CAST(coalesce(mean, 0) AS DOUBLE) AS mean_heart_rate,
       CASE WHEN coalesce(mean, 0) > 120 THEN 'critical' WHEN coalesce(mean, 0) > 100 THEN 'elevated' ELSE 'normal' END AS level
FROM beds LEFT JOIN w USING (bed_number)
"""


def alert_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Critical and elevated bed lists over the last 24 hours and an all-clear flag."""
    return mon.alert_lists(critical_beds_dashboard(spark, data_dir, as_of))


ALERT_SUMMARY_SQL = "WITH board AS (" + CRITICAL_BEDS_DASHBOARD_SQL + """)
SELECT coalesce(list_sort(list(bed_number) FILTER (WHERE level = 'critical')), []) AS critical,
       coalesce(list_sort(list(bed_number) FILTER (WHERE level = 'elevated')), []) AS elevated,
       count(*) FILTER (WHERE level = 'critical') AS n_critical, count(*) FILTER (WHERE level = 'elevated') AS n_elevated,
       count(*) FILTER (WHERE level IN ('critical', 'elevated')) = 0 AS all_clear
FROM board
"""


def zone_alert_board(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per zone: beds by level, silent beds and the highest mean."""
    return mon.zone_board(critical_beds_dashboard(spark, data_dir, as_of), _zones(spark, data_dir))


ZONE_ALERT_BOARD_SQL = "WITH board AS (" + CRITICAL_BEDS_DASHBOARD_SQL + """),
names AS (SELECT DISTINCT zone FROM zones UNION ALL SELECT NULL),
agg AS (SELECT zone, count(*) AS n_beds, count(*) FILTER (WHERE level = 'critical') AS n_critical,
               count(*) FILTER (WHERE level = 'elevated') AS n_elevated, count(*) FILTER (WHERE level = 'normal') AS n_normal,
               count(*) FILTER (WHERE NOT has_data) AS n_no_data, max(mean_heart_rate) AS max_mean FROM board GROUP BY zone)
SELECT n.zone, coalesce(n_beds, 0) AS n_beds, coalesce(n_critical, 0) AS n_critical, coalesce(n_elevated, 0) AS n_elevated,
       coalesce(n_normal, 0) AS n_normal, coalesce(n_no_data, 0) AS n_no_data, max_mean
FROM names n LEFT JOIN agg a ON n.zone IS NOT DISTINCT FROM a.zone
"""


def bed_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seen bed with its leading integer and zone."""
    beds = mon.known_beds(_points(spark, data_dir))
    return mon.assign_zone(beds, _zones(spark, data_dir)).select("bed_number", "bed_int", "zone")


BED_ZONES_SQL = """
WITH b AS (SELECT DISTINCT bed_number FROM stored_points WHERE bed_number IS NOT NULL),
n AS (SELECT bed_number, TRY_CAST(regexp_extract(bed_number, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) AS bed_int FROM b)
SELECT n.bed_number, n.bed_int, z.zone FROM n LEFT JOIN zones z ON n.bed_int BETWEEN z.lo AND z.hi
"""


def bed_heart_rate_api(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, range_label: str | None = "1h",
                       bed: str | None = None) -> DataFrame:
    """Per bed, or for one ``bed``: the last minute and the requested history as time-ordered point lists."""
    return mon.heart_rate_response(_points(spark, data_dir), as_of, range_label, bed)


BED_HEART_RATE_API_SQL = """
WITH pts AS (
  SELECT bed_number, ts, arg_max(heart_rate, seq) AS heart_rate FROM stored_points
  WHERE bed_number IS NOT NULL AND ts >= TIMESTAMPTZ '2026-03-04 23:00:00+00' AND ts < TIMESTAMPTZ '2026-03-05 00:00:00+00'
  GROUP BY bed_number, ts),
beds AS (SELECT DISTINCT bed_number FROM stored_points WHERE bed_number IS NOT NULL),
l AS (SELECT bed_number,
             list({'timestamp': ts, 'value': heart_rate} ORDER BY ts) FILTER (WHERE ts >= TIMESTAMPTZ '2026-03-04 23:59:00+00') AS real_time,
             list({'timestamp': ts, 'value': heart_rate} ORDER BY ts) AS historical
      FROM pts GROUP BY bed_number)
SELECT b.bed_number, coalesce(real_time, []) AS real_time, coalesce(historical, []) AS historical FROM beds b LEFT JOIN l USING (bed_number)
"""


def one_bed_request(spark: SparkSession, data_dir: str, bed: str = "612", range_label: str | None = "24h", as_of: dt.datetime = AS_OF) -> DataFrame:
    """The answer to one refresh of the dashboard: one bed's last minute and requested history, in one row."""
    if not bed:
        raise ValueError("a bed must be given")
    return mon.heart_rate_response(_points(spark, data_dir), as_of, range_label, bed)


ONE_BED_REQUEST_SQL = """
WITH pts AS (
  SELECT ts, arg_max(heart_rate, seq) AS heart_rate FROM stored_points
  WHERE bed_number = '612' AND ts >= TIMESTAMPTZ '2026-03-04 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY ts)
SELECT '612' AS bed_number,
       coalesce(list({'timestamp': ts, 'value': heart_rate} ORDER BY ts) FILTER (WHERE ts >= TIMESTAMPTZ '2026-03-04 23:59:00+00'), []) AS real_time,
       coalesce(list({'timestamp': ts, 'value': heart_rate} ORDER BY ts), []) AS historical
FROM pts
"""


def bed_history_range(spark: SparkSession, data_dir: str, bed: str = "612", range_label: str | None = "6h",
                      as_of: dt.datetime = AS_OF) -> DataFrame:
    """One bed's points over a trailing range label (unknown labels mean one hour)."""
    return mon.bed_history(_points(spark, data_dir), bed, as_of, range_label)


BED_HISTORY_RANGE_SQL = """
SELECT bed_number, ts, arg_max(heart_rate, seq) AS heart_rate FROM stored_points
WHERE bed_number = '612' AND ts >= TIMESTAMPTZ '2026-03-04 18:00:00+00' AND ts < TIMESTAMPTZ '2026-03-05 00:00:00+00'
GROUP BY bed_number, ts
"""


def bed_last_minute(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """All beds' points from the last minute before ``as_of``."""
    return resolved_points(_points(spark, data_dir), as_of - mon.REALTIME, as_of)


BED_LAST_MINUTE_SQL = """
SELECT bed_number, ts, arg_max(heart_rate, seq) AS heart_rate FROM stored_points
WHERE bed_number IS NOT NULL AND ts >= TIMESTAMPTZ '2026-03-04 23:59:00+00' AND ts < TIMESTAMPTZ '2026-03-05 00:00:00+00'
GROUP BY bed_number, ts
"""


def history_with_realtime(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """24 hours of history followed by the last minute again, duplicates kept."""
    return mon.history_with_realtime(_points(spark, data_dir), as_of, DAY)


HISTORY_WITH_REALTIME_SQL = """
WITH pts AS (
  SELECT bed_number, ts, arg_max(heart_rate, seq) AS heart_rate FROM stored_points
  WHERE bed_number IS NOT NULL AND ts >= TIMESTAMPTZ '2026-03-04 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-05 00:00:00+00'
  GROUP BY bed_number, ts)
SELECT bed_number, ts, heart_rate, 'historical' AS source FROM pts
UNION ALL
SELECT bed_number, ts, heart_rate, 'real_time' AS source FROM pts WHERE ts >= TIMESTAMPTZ '2026-03-04 23:59:00+00'
"""


def readings_for_bed_list(spark: SparkSession, data_dir: str, beds=("501", "612", "616", "999", "702"),
                          as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every selected bed over the last 24 hours; a bed without data still yields a row."""
    return mon.readings_for_beds(_points(spark, data_dir), beds, as_of, DAY)


READINGS_FOR_BED_LIST_SQL = """
WITH sel(bed_number) AS (VALUES ('501'), ('612'), ('616'), ('999'), ('702')),
pts AS (
  SELECT bed_number, ts, arg_max(heart_rate, seq) AS heart_rate FROM stored_points
  WHERE bed_number IN ('501', '612', '616', '999', '702')
    AND ts >= TIMESTAMPTZ '2026-03-04 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-05 00:00:00+00'
  GROUP BY bed_number, ts)
SELECT sel.bed_number, CAST(count(pts.ts) AS BIGINT) AS n_readings, min(pts.ts) AS first_ts, max(pts.ts) AS last_ts,
       CAST(avg(pts.heart_rate) AS DOUBLE) AS mean_heart_rate
FROM sel LEFT JOIN pts USING (bed_number) GROUP BY sel.bed_number
"""


def hourly_alert_levels(spark: SparkSession, data_dir: str, first: dt.datetime = utc("2026-03-02T01:00:00Z"),
                        last: dt.datetime = AS_OF) -> DataFrame:
    """Per bed, the trailing 24-hour double-counted mean and level at each hour boundary."""
    return mon.hourly_alert_levels(_points(spark, data_dir), first, last, dt.timedelta(hours=1), DAY)


HOURLY_ALERT_LEVELS_SQL = """
WITH pts AS (
  SELECT bed_number, ts, arg_max(heart_rate, seq) AS heart_rate FROM stored_points
  WHERE bed_number IS NOT NULL GROUP BY bed_number, ts),
h AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 01:00:00+00', TIMESTAMPTZ '2026-03-05 00:00:00+00', INTERVAL 1 HOUR)) AS as_of),
agg AS (
  SELECT h.as_of, p.bed_number, count(*) AS n, sum(p.heart_rate) AS s,
         count(*) FILTER (WHERE p.ts >= h.as_of - INTERVAL 60 SECOND) AS n_rt,
         coalesce(sum(p.heart_rate) FILTER (WHERE p.ts >= h.as_of - INTERVAL 60 SECOND), 0) AS s_rt
  FROM h JOIN pts p ON p.ts >= h.as_of - INTERVAL 24 HOUR AND p.ts < h.as_of
  GROUP BY h.as_of, p.bed_number)
SELECT as_of, bed_number, CAST(n AS BIGINT) AS n_readings, CAST((s + s_rt) / (n + n_rt) AS DOUBLE) AS mean_heart_rate,
       CASE WHEN (s + s_rt) / (n + n_rt) > 120 THEN 'critical' WHEN (s + s_rt) / (n + n_rt) > 100 THEN 'elevated' ELSE 'normal' END AS level
FROM agg
"""


def late_alerts_review(spark: SparkSession, data_dir: str, first: dt.datetime = utc("2026-03-02T01:00:00Z"),
                       last: dt.datetime = AS_OF) -> DataFrame:
    """Which hourly alert levels were shown wrongly because readings arrived late."""
    return mon.misjudged_levels(valid_readings(read_table(spark, data_dir, "reading_messages")), first, last)


LATE_ALERTS_REVIEW_SQL = "WITH decoded AS MATERIALIZED (" + DECODE_READING_MESSAGES_SQL + """),
m AS MATERIALIZED (SELECT d.*, r.broker_ts FROM decoded d JOIN reading_messages r USING ("offset") WHERE reject_reason IS NULL),
h AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 01:00:00+00', TIMESTAMPTZ '2026-03-05 00:00:00+00', INTERVAL 1 HOUR)) AS as_of),
pts AS (
  SELECT h.as_of, m.bed_number, m.ts, CASE WHEN m.ts >= h.as_of - INTERVAL 60 SECOND THEN 2 ELSE 1 END AS w,
         arg_max(heart_rate, "offset") AS final, arg_max(heart_rate, "offset") FILTER (WHERE m.broker_ts < h.as_of) AS shown
  FROM h JOIN m ON m.ts >= h.as_of - INTERVAL 24 HOUR AND m.ts < h.as_of GROUP BY ALL),
means AS (
  SELECT as_of, bed_number, coalesce(sum(w * shown) / sum(w) FILTER (WHERE shown IS NOT NULL), 0) AS shown_mean,
         sum(w * final) / sum(w) AS true_mean, count(*) FILTER (WHERE shown IS NULL) AS n_missing
  FROM pts GROUP BY as_of, bed_number),
levels AS (
  SELECT *, CASE WHEN shown_mean > 120 THEN 'critical' WHEN shown_mean > 100 THEN 'elevated' ELSE 'normal' END AS shown_level,
         CASE WHEN true_mean > 120 THEN 'critical' WHEN true_mean > 100 THEN 'elevated' ELSE 'normal' END AS true_level
  FROM means)
SELECT as_of, bed_number, shown_mean, shown_level, true_mean, true_level, n_missing FROM levels WHERE shown_level <> true_level
"""


def bed_selection(spark: SparkSession, data_dir: str, ticked=("601", "605", "605"), zones=("Corner B",),
                  typed: str | None = "  702 ") -> DataFrame:
    """A dashboard selection of ticked beds, whole zones and one typed bed as a distinct list."""
    return mon.select_beds(spark, _zones(spark, data_dir), ticked, zones, typed)


def bed_time_series(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each bed's 24-hour points in time order with their position, delivered sorted."""
    pts = resolved_points(_points(spark, data_dir), as_of - DAY, as_of)
    ranked = with_position(pts, ["bed_number"], "ts", [], name="pos")
    return ranked.select("bed_number", "pos", "ts", "heart_rate").orderBy("bed_number", "ts")


BED_TIME_SERIES_SQL = """
WITH pts AS (
  SELECT bed_number, ts, arg_max(heart_rate, seq) AS heart_rate FROM stored_points
  WHERE bed_number IS NOT NULL AND ts >= TIMESTAMPTZ '2026-03-04 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-05 00:00:00+00'
  GROUP BY bed_number, ts)
SELECT bed_number, CAST(row_number() OVER (PARTITION BY bed_number ORDER BY ts) AS INTEGER) AS pos, ts, heart_rate FROM pts
"""


def bed_range_means(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per bed and range label: the count and the double-counted mean the dashboard shows."""
    return mon.range_means(_points(spark, data_dir), as_of)


BED_RANGE_MEANS_SQL = """
WITH pts AS (
  SELECT bed_number, ts, arg_max(heart_rate, seq) AS heart_rate FROM stored_points
  WHERE bed_number IS NOT NULL GROUP BY bed_number, ts),
beds AS (SELECT DISTINCT bed_number FROM stored_points WHERE bed_number IS NOT NULL),
labels(range_label, h) AS (VALUES ('1h', 1), ('2h', 2), ('6h', 6), ('12h', 12), ('24h', 24)),
rt AS (SELECT bed_number, count(*) AS n_rt, sum(heart_rate) AS s_rt FROM pts
       WHERE ts >= TIMESTAMPTZ '2026-03-04 23:59:00+00' AND ts < TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY bed_number),
r AS (SELECT b.bed_number, l.range_label,
             (SELECT count(*) FROM pts p WHERE p.bed_number = b.bed_number AND p.ts >= TIMESTAMPTZ '2026-03-05 00:00:00+00' - l.h * INTERVAL 1 HOUR
                AND p.ts < TIMESTAMPTZ '2026-03-05 00:00:00+00') AS n,
             (SELECT coalesce(sum(heart_rate), 0) FROM pts p WHERE p.bed_number = b.bed_number
                AND p.ts >= TIMESTAMPTZ '2026-03-05 00:00:00+00' - l.h * INTERVAL 1 HOUR AND p.ts < TIMESTAMPTZ '2026-03-05 00:00:00+00') AS s
      FROM beds b CROSS JOIN labels l),
m AS (SELECT r.bed_number, range_label, n, CASE WHEN n + coalesce(n_rt, 0) > 0 THEN (s + coalesce(s_rt, 0)) / (n + coalesce(n_rt, 0)) ELSE 0.0 END AS mean
      FROM r LEFT JOIN rt USING (bed_number))
SELECT bed_number, range_label, CAST(n AS BIGINT) AS n_readings, CAST(mean AS DOUBLE) AS mean_heart_rate,
       CASE WHEN mean > 120 THEN 'critical' WHEN mean > 100 THEN 'elevated' ELSE 'normal' END AS level
FROM m
"""


def hourly_bed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bed and UTC hour over the whole store: count, sum, mean, min and max."""
    pts = resolved_points(_points(spark, data_dir))
    return pts.groupBy("bed_number", utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("heart_rate").cast("bigint").alias("sum_hr"),
        F.min("heart_rate").alias("min_hr"),
        F.max("heart_rate").alias("max_hr"),
    ).select("bed_number", "hour", "n", "sum_hr", (F.col("sum_hr") / F.col("n")).alias("mean_hr"), "min_hr", "max_hr")


HOURLY_BED_STATS_SQL = """
WITH pts AS (
  SELECT bed_number, ts, arg_max(heart_rate, seq) AS heart_rate FROM stored_points
  WHERE bed_number IS NOT NULL GROUP BY bed_number, ts)
SELECT bed_number, date_trunc('hour', ts) AS hour, CAST(count(*) AS BIGINT) AS n, CAST(sum(heart_rate) AS BIGINT) AS sum_hr,
       CAST(sum(heart_rate) AS DOUBLE) / count(*) AS mean_hr, min(heart_rate) AS min_hr, max(heart_rate) AS max_hr
FROM pts GROUP BY bed_number, date_trunc('hour', ts)
"""


def bed_heart_rate_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile heart rate per bed over the whole store.

    ``percentile_approx`` merges partial quantile summaries, so a hot bed is summarised
    on every executor before the shuffle; rank error is at most ``n / accuracy``.
    """
    pts = resolved_points(_points(spark, data_dir))
    q = F.percentile_approx("heart_rate", [0.5, 0.9, 0.99], accuracy)
    return pts.groupBy("bed_number").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "bed_number", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def latest_point_per_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated writes of one bed and instant resolved to the latest, with write counts."""
    return latest_writes(_points(spark, data_dir), keep_null_bed=True)


LATEST_POINT_PER_INSTANT_SQL = """
SELECT bed_number, ts, max(seq) AS seq, arg_max(heart_rate, seq) AS heart_rate, arg_max(written_at, seq) AS written_at,
       CAST(count(*) AS BIGINT) AS n_writes, count(DISTINCT heart_rate) > 1 AS changed
FROM stored_points GROUP BY bed_number, ts
"""


BACKUP_CSV = "timestamp timestamp, bed_number string, heart_rate int"


def write_backup(rows: DataFrame, path: str) -> int:
    """Write ``timestamp, bed_number, heart_rate`` as CSV from which ``read_backup`` restores any text and instant.

    Returns the number of rows. Quoted text may hold line breaks, so a file is read by one task;
    ``maxRecordsPerFile`` bounds it.
    """
    exact = rows.withColumn("timestamp", iso_utc_micros(F.col("timestamp")))
    return write_csv(exact, path, report_name="exported_rows", quoteAll=True, escape='"', maxRecordsPerFile=1_000_000)


def read_backup(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a backup; a row that can't be read raises."""
    return spark.read.schema(BACKUP_CSV).options(header=True, multiLine=True, escape='"', mode="FAILFAST").csv(path)


def export_recent_readings(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                           days: int = 30, out_dir: str | None = None) -> DataFrame:
    """Back up the last 30 days of all beds as CSV and return what was written."""
    start = as_of - dt.timedelta(days=days)
    pts = resolved_points(_points(spark, data_dir), start, as_of, keep_null_bed=True)
    rows = pts.select(F.col("ts").alias("timestamp"), F.coalesce("bed_number", F.lit("")).alias("bed_number"), "heart_rate")
    write_backup(rows, out_dir or fresh_dir(spark, "export_recent_readings"))
    return rows


EXPORT_RECENT_READINGS_SQL = """
SELECT ts AS timestamp, coalesce(bed_number, '') AS bed_number, arg_max(heart_rate, seq) AS heart_rate FROM stored_points
WHERE ts >= TIMESTAMPTZ '2026-02-03 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-05 00:00:00+00'
GROUP BY bed_number, ts
"""


def restore_points(spark: SparkSession, backup: str, n_rows: int, readings: DataFrame) -> DataFrame:
    """Points of a backup that must hold ``n_rows`` rows, each replaced by the latest of ``readings`` for its bed and instant.

    ``source`` tells which of the two a point comes from. An empty bed number counts as missing.
    """
    saved = read_backup(spark, backup)
    loaded = saved.count()
    if loaded != n_rows:
        raise ValueError(f"{backup} holds {loaded} rows where its export reported {n_rows}")
    saved = saved.select("bed_number", F.col("timestamp").alias("ts"), F.lit(None).cast("long").alias("offset"), "heart_rate")
    every = saved.unionByName(readings.select("bed_number", "ts", "offset", "heart_rate"))
    # NULL sorts before every offset, so a message wins over the backup.
    newest = F.max(F.struct("offset", "heart_rate"))
    return every.groupBy(F.nullif("bed_number", F.lit("")).alias("bed_number"), "ts").agg(newest.alias("_w")).select(
        "bed_number", "ts", F.col("_w.heart_rate").alias("heart_rate"),
        F.when(F.col("_w.offset").isNull(), "backup").otherwise("topic").alias("source"))


def rebuild_store_job(spark: SparkSession, data_dir: str, lost_at: dt.datetime = AS_OF - DAY, out_dir: str | None = None) -> DataFrame:
    """Rebuild the points store from the backup taken at ``lost_at`` and the readings that arrived since."""
    from cardiolake.sinks.tables import write_readings_table

    points = _points(spark, data_dir).where(F.col("written_at") < F.lit(lost_at)).withColumn("bed_number", F.nullif("bed_number", F.lit("")))
    rows = resolved_points(points, lost_at - dt.timedelta(days=30), lost_at, keep_null_bed=True)
    backup = fresh_dir(spark, "points_backup")
    n_rows = write_backup(rows.select(F.col("ts").alias("timestamp"), F.coalesce("bed_number", F.lit("")).alias("bed_number"), "heart_rate"), backup)
    since = valid_readings(read_table(spark, data_dir, "reading_messages").where(F.col("broker_ts") >= F.lit(lost_at)))
    store = out_dir or fresh_dir(spark, "rebuilt_store")
    write_readings_table(restore_points(spark, backup, n_rows, since), store)
    return spark.read.schema("bed_number string, ts timestamp, heart_rate int, source string, date date").parquet(store).drop("date")


REBUILD_STORE_JOB_SQL = "WITH decoded AS (" + DECODE_READING_MESSAGES_SQL + """),
kept AS (
  SELECT nullif(bed_number, '') AS bed_number, ts, -1 AS pos, arg_max(heart_rate, seq) AS heart_rate, 'backup' AS source FROM stored_points
  WHERE written_at < TIMESTAMPTZ '2026-03-04 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-04 00:00:00+00' AND ts >= TIMESTAMPTZ '2026-02-02 00:00:00+00'
  GROUP BY ALL
  UNION ALL
  SELECT nullif(d.bed_number, ''), d.ts, "offset", d.heart_rate, 'topic' FROM decoded d JOIN reading_messages m USING ("offset")
  WHERE d.reject_reason IS NULL AND m.broker_ts >= TIMESTAMPTZ '2026-03-04 00:00:00+00')
SELECT bed_number, ts, arg_max(heart_rate, pos) AS heart_rate, arg_max(source, pos) AS source FROM kept GROUP BY bed_number, ts
"""


def readings_table_by_date(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every stored point in a table partitioned by reading date, and read it back."""
    from cardiolake.sinks.tables import write_readings_table

    out = out_dir or fresh_dir(spark, "readings_by_date")
    write_readings_table(_points(spark, data_dir).select("seq", "bed_number", "ts", "heart_rate"), out)
    schema = T.StructType([*STORED_POINTS.fields, T.StructField("date", T.DateType())])
    back = spark.read.schema(schema).parquet(out)
    return back.select("seq", "bed_number", "ts", "heart_rate", "date")


READINGS_TABLE_BY_DATE_SQL = """
SELECT seq, bed_number, ts, heart_rate, CAST(timezone('UTC', ts) AS DATE) AS date FROM stored_points
"""




def bed_signal_gaps(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, min_gap: dt.timedelta = mon.SIGNAL_GAP) -> DataFrame:
    """Per bed, each silence of more than five minutes after a stored point, for spotting
    disconnected monitors; a silence that still lasts at ``as_of`` has no end."""
    return mon.signal_gaps(resolved_points(_points(spark, data_dir)), as_of, min_gap)


BED_SIGNAL_GAPS_SQL = """
WITH pts AS (SELECT DISTINCT bed_number, ts FROM stored_points WHERE bed_number IS NOT NULL),
nx AS (SELECT bed_number, ts, lead(ts) OVER (PARTITION BY bed_number ORDER BY ts) AS nxt FROM pts)
SELECT bed_number, ts AS gap_start, nxt AS gap_end,
       CAST(epoch_us(coalesce(nxt, TIMESTAMPTZ '2026-03-05 00:00:00+00')) - epoch_us(ts) AS DOUBLE) / 1e6 AS gap_s
FROM nx WHERE epoch_us(coalesce(nxt, TIMESTAMPTZ '2026-03-05 00:00:00+00')) - epoch_us(ts) > 300000000
"""


def high_rate_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell in which a bed's rate stayed above the critical limit, for clinical review."""
    return mon.high_rate_episodes(resolved_points(_points(spark, data_dir)))


HIGH_RATE_EPISODES_SQL = """
WITH pts AS (SELECT bed_number, ts, arg_max(heart_rate, seq) AS rate FROM stored_points WHERE bed_number IS NOT NULL GROUP BY ALL),
n AS (SELECT *, count(*) FILTER (WHERE rate <= 120) OVER (PARTITION BY bed_number ORDER BY ts) AS ended FROM pts)
SELECT bed_number, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_points, max(rate) AS peak, avg(rate) AS mean_heart_rate
FROM n WHERE rate > 120 GROUP BY bed_number, ended
"""


def bed_level_changes(spark: SparkSession, data_dir: str, first: dt.datetime = utc("2026-03-02T01:00:00Z"),
                      last: dt.datetime = AS_OF) -> DataFrame:
    """Per bed, every hour boundary where the board's alert level changed, for alarm review."""
    hourly = mon.hourly_alert_levels(_points(spark, data_dir), first, last, dt.timedelta(hours=1), DAY)
    return mon.level_changes(hourly)


BED_LEVEL_CHANGES_SQL = "WITH hourly AS (" + HOURLY_ALERT_LEVELS_SQL + """),
seq AS (SELECT *, lag(level) OVER (PARTITION BY bed_number ORDER BY as_of) AS previous_level,
               lag(as_of) OVER (PARTITION BY bed_number ORDER BY as_of) AS previous_as_of FROM hourly)
SELECT bed_number, as_of, previous_as_of, previous_level, level, mean_heart_rate FROM seq
WHERE previous_level IS NULL OR previous_level <> level
"""


def zone_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and UTC hour over the whole store: points, reporting beds and mean rate."""
    return mon.zone_hourly_activity(resolved_points(_points(spark, data_dir)), _zones(spark, data_dir))


ZONE_HOURLY_ACTIVITY_SQL = """
WITH pts AS (
  SELECT bed_number, ts, arg_max(heart_rate, seq) AS heart_rate FROM stored_points
  WHERE bed_number IS NOT NULL GROUP BY bed_number, ts),
b AS (SELECT bed_number, date_trunc('hour', ts) AS hour, count(*) AS n, sum(heart_rate) AS s,
             TRY_CAST(regexp_extract(bed_number, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) AS bed_int FROM pts GROUP BY ALL)
SELECT z.zone, b.hour, sum(n) AS n_points, count(*) AS n_beds, sum(s) / sum(n) AS mean_heart_rate
FROM b LEFT JOIN zones z ON b.bed_int BETWEEN z.lo AND z.hi GROUP BY z.zone, b.hour
"""
