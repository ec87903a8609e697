"""Failover watch jobs over the heartbeat topic, the roster and the lock history.

``as_of`` is the greatest broker time in the heartbeat topic unless given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardiolake.operators import availability as av
from cardiolake.operators.decode import decode_heartbeats as decode, valid_readings
from cardiolake.plans.ingest import DECODE_READING_MESSAGES_SQL
from cardiolake.session import materialize
from cardiolake.tables import read_table


class _Messages:
    """The heartbeat topic: spread for decoding, raw for the stream's end."""

    def __init__(self, raw: DataFrame):
        self.raw = raw
        self.spread = raw


def _inputs(spark: SparkSession, data_dir: str):
    return _Messages(read_table(spark, data_dir, "heartbeat_messages")), read_table(spark, data_dir, "roster")


def _as_of(messages: _Messages, as_of: dt.datetime | None) -> dt.datetime:
    return as_of if as_of is not None else av.stream_end(messages.raw)


def _beats(messages: _Messages, roster: DataFrame) -> DataFrame:
    """Decoded beats, computed once for plans that read them several times."""
    return materialize(decode(messages.spread, roster))


def decode_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heartbeats of rostered consumers, bad payloads skipped."""
    messages, roster = _inputs(spark, data_dir)
    return decode(messages.spread, roster)


# Shared DuckDB prefix: decoded heartbeats of rostered consumers.
_BEATS_SQL = r"""
WITH t AS (SELECT "offset", group_id, broker_ts, TRY(decode(value)) AS s FROM heartbeat_messages),
j AS (SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS o FROM t),
beats AS (
  SELECT j."offset", j.group_id, o->>'$.consumer_id' AS consumer_id, broker_ts AS arrival,
         CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR'
                   AND regexp_matches(o->>'$.timestamp', '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$')
              THEN TRY_CAST(o->>'$.timestamp' AS TIMESTAMPTZ) END AS payload_ts
  FROM j
  WHERE json_type(o, '$.consumer_id') = 'VARCHAR'
    AND EXISTS (SELECT 1 FROM roster r WHERE r.group_id = j.group_id AND r.consumer_id = o->>'$.consumer_id')),
stream_end AS (SELECT max(broker_ts) AS as_of FROM heartbeat_messages)
"""

DECODE_HEARTBEATS_SQL = _BEATS_SQL + 'SELECT "offset", group_id, consumer_id, arrival, payload_ts FROM beats'


def last_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest arrival and beat count per consumer that beat."""
    messages, roster = _inputs(spark, data_dir)
    return av.last_heartbeats(decode(messages.spread, roster))


LAST_HEARTBEAT_SQL = _BEATS_SQL + """
SELECT group_id, consumer_id, min(arrival) AS first_arrival, max(arrival) AS last_arrival, CAST(count(*) AS BIGINT) AS n_beats
FROM beats GROUP BY group_id, consumer_id
"""


def heartbeat_gaps(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Silence after each beat until the same consumer's next one, the last until the stream's end."""
    messages, roster = _inputs(spark, data_dir)
    return av.heartbeat_gaps(decode(messages.spread, roster), _as_of(messages, as_of))


HEARTBEAT_GAPS_SQL = _BEATS_SQL + """
, nx AS (SELECT *, lead(arrival) OVER (PARTITION BY group_id, consumer_id ORDER BY arrival, "offset") AS nxt FROM beats)
SELECT "offset", group_id, consumer_id, arrival,
       CAST(epoch_us(coalesce(nxt, (SELECT as_of FROM stream_end))) - epoch_us(arrival) AS DOUBLE) / 1e6 AS gap_s, nxt IS NULL AS is_last
FROM nx
"""


def consumer_liveness(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Active or down for every rostered consumer at the stream's end."""
    messages, roster = _inputs(spark, data_dir)
    return av.liveness(roster, decode(messages.spread, roster), _as_of(messages, as_of))


CONSUMER_LIVENESS_SQL = _BEATS_SQL + """
, last AS (SELECT group_id, consumer_id, max(arrival) AS last_beat FROM beats GROUP BY ALL)
SELECT r.group_id, r.consumer_id, l.last_beat,
       CAST(epoch_us((SELECT as_of FROM stream_end)) - epoch_us(l.last_beat) AS DOUBLE) / 1e6 AS age_s,
       CASE WHEN CAST(epoch_us((SELECT as_of FROM stream_end)) - epoch_us(l.last_beat) AS DOUBLE) / 1e6 <= 10 THEN 'active' ELSE 'down' END AS status
FROM roster r LEFT JOIN last l USING (group_id, consumer_id)
"""


def primary_takeovers(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """When the first standby must take over: late start-up or primary silent over 15 s."""
    messages, roster = _inputs(spark, data_dir)
    t = av.primary_timeouts(roster, _beats(messages, roster), _as_of(messages, as_of))
    return t.select("group_id", "kind", "last_beat", "due_at")


_PRIMARY_SQL = _BEATS_SQL + """
, s AS (SELECT group_id, min(started_at) AS start FROM roster WHERE rank = 1 GROUP BY group_id),
pb AS (SELECT b.group_id, b."offset", b.arrival FROM beats b
       WHERE EXISTS (SELECT 1 FROM roster r WHERE r.rank = 0 AND r.group_id = b.group_id AND r.consumer_id = b.consumer_id)),
seen AS (SELECT pb.*, s.start FROM pb JOIN s USING (group_id) WHERE pb.arrival >= s.start AND pb.arrival <= (SELECT as_of FROM stream_end)),
nx AS (SELECT *, lead(arrival) OVER (PARTITION BY group_id ORDER BY arrival, "offset") AS nxt FROM seen),
ev AS (
  SELECT group_id, 'silence' AS kind, arrival AS last_beat, arrival + INTERVAL 15 SECOND AS due_at, nxt AS recovered_at FROM nx
  WHERE epoch_us(coalesce(nxt, (SELECT as_of FROM stream_end))) - epoch_us(arrival) > 15000000
  UNION ALL
  SELECT s.group_id, 'startup', CAST(NULL AS TIMESTAMPTZ), s.start + INTERVAL 10 SECOND,
         (SELECT min(arrival) FROM pb WHERE pb.group_id = s.group_id AND pb.arrival > s.start + INTERVAL 10 SECOND)
  FROM s WHERE s.start + INTERVAL 10 SECOND < (SELECT as_of FROM stream_end) AND NOT EXISTS (SELECT 1 FROM seen WHERE seen.group_id = s.group_id AND seen.arrival <= s.start + INTERVAL 10 SECOND))
"""

PRIMARY_TAKEOVERS_SQL = _PRIMARY_SQL + "SELECT group_id, kind, last_beat, due_at FROM ev"


def primary_outages(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Primary outage intervals from takeover due time to the next primary beat."""
    messages, roster = _inputs(spark, data_dir)
    return av.primary_outages(av.primary_timeouts(roster, _beats(messages, roster), _as_of(messages, as_of)))


PRIMARY_OUTAGES_SQL = _PRIMARY_SQL + """
SELECT group_id, kind, due_at, recovered_at, CAST(epoch_us(recovered_at) - epoch_us(due_at) AS DOUBLE) / 1e6 AS outage_s FROM ev
"""


def takeover_backlog(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The readings that wait at each takeover of the first standby."""
    messages, roster = _inputs(spark, data_dir)
    timeouts = av.primary_timeouts(roster, _beats(messages, roster), _as_of(messages, as_of))
    return av.takeover_backlog(timeouts, valid_readings(read_table(spark, data_dir, "reading_messages")))


TAKEOVER_BACKLOG_SQL = _PRIMARY_SQL + ", decoded AS (" + DECODE_READING_MESSAGES_SQL + """),
valid AS (SELECT d."offset", d.bed_number, m.broker_ts FROM decoded d JOIN reading_messages m USING ("offset") WHERE d.reject_reason IS NULL),
due AS (SELECT group_id, kind, due_at, coalesce(last_beat, due_at - INTERVAL 10 SECOND) AS gap_from FROM ev)
SELECT due.group_id, due.kind, due.due_at, due.gap_from, count(v."offset") AS n_waiting, count(DISTINCT v.bed_number) AS n_beds,
       min(v."offset") AS first_offset, CAST(epoch_us(due.due_at) - epoch_us(min(v.broker_ts)) AS DOUBLE) / 1e6 AS longest_wait_s
FROM due LEFT JOIN valid v ON v.broker_ts > due.gap_from AND v.broker_ts <= due.due_at
GROUP BY due.group_id, due.kind, due.due_at, due.gap_from
"""


def double_write_periods(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """When two consumers of a group were active at once, and how many readings may have been written twice."""
    messages, roster = _inputs(spark, data_dir)
    readings = valid_readings(read_table(spark, data_dir, "reading_messages"))
    return av.double_write_periods(_beats(messages, roster), readings, _as_of(messages, as_of))


DOUBLE_WRITE_PERIODS_SQL = _BEATS_SQL + """,
held AS (SELECT DISTINCT group_id, consumer_id, arrival AS a, least(arrival + INTERVAL 10 SECOND, (SELECT as_of FROM stream_end)) AS b FROM beats),
cuts AS (SELECT group_id, a AS t FROM held UNION SELECT group_id, b FROM held),
slices AS (SELECT group_id, t, lead(t) OVER (PARTITION BY group_id ORDER BY t) AS u FROM cuts),
busy AS (
  SELECT s.group_id, s.t, s.u, list(DISTINCT h.consumer_id) AS who FROM slices s
  JOIN held h ON h.group_id = s.group_id AND h.a <= s.t AND h.b >= s.u GROUP BY ALL HAVING count(DISTINCT h.consumer_id) > 1),
marked AS (SELECT *, t IS DISTINCT FROM lag(u) OVER (PARTITION BY group_id ORDER BY t) AS opens FROM busy),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY group_id ORDER BY t) AS period FROM marked),
periods AS (SELECT group_id, min(t) AS from_ts, max(u) AS to_ts, list_sort(list_distinct(flatten(list(who)))) AS consumers FROM numbered GROUP BY group_id, period),
decoded AS (""" + DECODE_READING_MESSAGES_SQL + """),
valid AS (SELECT m.broker_ts FROM decoded d JOIN reading_messages m USING ("offset") WHERE d.reject_reason IS NULL)
SELECT p.*, (SELECT count(*) FROM valid v WHERE v.broker_ts BETWEEN p.from_ts AND p.to_ts) AS n_readings FROM periods p
"""


def second_standby_takeovers(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """When the second standby takes over, or is blocked by a held lock."""
    messages, roster = _inputs(spark, data_dir)
    changes = read_table(spark, data_dir, "role_changes")
    return av.second_standby_takeovers(roster, _beats(messages, roster), changes, _as_of(messages, as_of))


def lock_holder_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Who holds the takeover lock in each group at the stream's end, and since when."""
    messages, roster = _inputs(spark, data_dir)
    return av.lock_holder_as_of(roster, read_table(spark, data_dir, "role_changes"), _as_of(messages, as_of))


LOCK_HOLDER_AS_OF_SQL = """
WITH stream_end AS (SELECT max(broker_ts) AS as_of FROM heartbeat_messages),
st AS (SELECT group_id, ts, min(holder) AS holder FROM role_changes WHERE ts <= (SELECT as_of FROM stream_end) GROUP BY group_id, ts),
lt AS (SELECT group_id, arg_max_null(holder, ts) AS holder, max(ts) AS since FROM st GROUP BY group_id),
g AS (SELECT DISTINCT group_id FROM roster)
SELECT g.group_id, lt.holder, lt.since FROM g LEFT JOIN lt USING (group_id)
"""


def consumer_status_board(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Status board row per rostered consumer: name, role, real last beat and liveness."""
    messages, roster = _inputs(spark, data_dir)
    changes = read_table(spark, data_dir, "role_changes")
    return av.status_board(roster, decode(messages.spread, roster), changes, _as_of(messages, as_of))


CONSUMER_STATUS_BOARD_SQL = _BEATS_SQL + """
, last AS (SELECT group_id, consumer_id, max(arrival) AS last_beat FROM beats GROUP BY ALL),
st AS (SELECT group_id, ts, min(holder) AS holder FROM role_changes WHERE ts <= (SELECT as_of FROM stream_end) GROUP BY group_id, ts),
lk AS (SELECT group_id, arg_max_null(holder, ts) AS holder FROM st GROUP BY group_id)
SELECT r.group_id, r.consumer_id, 'consumer_' || r.consumer_id AS name,
       CASE WHEN (k.holder IS NOT NULL AND r.consumer_id = k.holder) OR (k.holder IS NULL AND r.rank = 0) THEN 'master' ELSE 'standby' END AS role,
       l.last_beat,
       CASE WHEN CAST(epoch_us((SELECT as_of FROM stream_end)) - epoch_us(l.last_beat) AS DOUBLE) / 1e6 <= 10 THEN 'active' ELSE 'down' END AS status
FROM roster r LEFT JOIN last l USING (group_id, consumer_id) LEFT JOIN lk k USING (group_id)
"""


def group_availability_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per group: primary outages, second-standby outcomes, beats and a lock left held."""
    messages, roster = _inputs(spark, data_dir)
    changes = read_table(spark, data_dir, "role_changes")
    end = _as_of(messages, as_of)
    beats = _beats(messages, roster)
    timeouts = av.primary_timeouts(roster, beats, end)
    second = av.second_standby_takeovers(roster, beats, changes, end)
    lock = av.lock_holder_as_of(roster, changes, end)
    return av.group_summary(roster, beats, timeouts, second, lock)


def failover_events(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """All failover events in batch form: timeouts, recoveries and second-standby outcomes."""
    messages, roster = _inputs(spark, data_dir)
    changes = read_table(spark, data_dir, "role_changes")
    end = _as_of(messages, as_of)
    beats = _beats(messages, roster)
    return av.failover_events(av.primary_timeouts(roster, beats, end), av.second_standby_takeovers(roster, beats, changes, end))
