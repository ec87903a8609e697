"""Consumer availability from heartbeats: liveness, silences, takeovers and outages.

All rules are evaluated on exact arrival times (``broker_ts``). ``as_of`` is the end of
the observed stream. Order-dependent steps use ``operators.sequence`` so that a group
with a disproportionate share of the beats is still split over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.timeparse import seconds_between
from cardiolake.session import materialize
from cardiolake.operators.intervals import summarize_within
from cardiolake.operators.sequence import fill_forward, with_neighbors, with_running_total

LIVENESS_MAX_AGE_S = 10.0
PRIMARY_STARTUP_GRACE_S = 10      # first standby: a primary beat is expected within 10 s of its start
PRIMARY_SILENCE_LIMIT_S = 15      # first standby: takeover when the primary is silent for more than 15 s
SECOND_STARTUP_GRACE_S = 8        # second standby: silence counts only from 8 s after its start
SECOND_SILENCE_LIMIT_S = 10       # second standby: both others silent for more than 10 s
SECOND_LOCK_RECHECK_S = 8         # second standby: lock must still be free 8 s later

US = 1_000_000


def _plus_seconds(ts: Column, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(round(seconds * US))))


def stream_end(messages: DataFrame) -> dt.datetime | None:
    """The greatest broker time of a topic, used as ``as_of``."""
    return messages.agg(F.max("broker_ts")).first()[0]


def last_heartbeats(beats: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """First and last arrival and the number of beats per consumer that beat."""
    if as_of is not None:
        beats = beats.where(F.col("arrival") <= F.lit(as_of))
    return beats.groupBy("group_id", "consumer_id").agg(
        F.min("arrival").alias("first_arrival"), F.max("arrival").alias("last_arrival"), F.count(F.lit(1)).alias("n_beats")
    )


def heartbeat_gaps(beats: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Silence after each beat until the consumer's next beat, the last one until ``as_of``."""
    nb = with_neighbors(beats, ["group_id", "consumer_id"], "arrival", ["offset"], ["arrival"])
    end = F.coalesce(F.col("next_arrival"), F.lit(as_of).cast("timestamp"))
    return nb.select("offset", "group_id", "consumer_id", "arrival",
                     seconds_between(end, F.col("arrival")).alias("gap_s"), F.col("next_arrival").isNull().alias("is_last"))


def liveness(roster: DataFrame, beats: DataFrame, as_of: dt.datetime, max_age_s: float = LIVENESS_MAX_AGE_S) -> DataFrame:
    """Per roster row: last beat, its age at ``as_of`` and ``active``/``down``."""
    last = last_heartbeats(beats, as_of).select("group_id", "consumer_id", F.col("last_arrival").alias("last_beat"))
    j = roster.select("group_id", "consumer_id").join(last, on=["group_id", "consumer_id"], how="left")
    age = seconds_between(F.lit(as_of).cast("timestamp"), F.col("last_beat"))
    return j.select("group_id", "consumer_id", "last_beat", age.alias("age_s"),
                    F.when(age <= max_age_s, "active").otherwise("down").alias("status"))


def _rank_members(roster: DataFrame, rank: int) -> DataFrame:
    return roster.where(F.col("rank") == rank).select("group_id", "consumer_id").distinct()


def _standby_start(roster: DataFrame, rank: int) -> DataFrame:
    """Start time per group of the standby with ``rank``."""
    return roster.where(F.col("rank") == rank).groupBy("group_id").agg(F.min("started_at").alias("start"))


def primary_timeouts(roster: DataFrame, beats: DataFrame, as_of: dt.datetime,
                     grace_s: float = PRIMARY_STARTUP_GRACE_S, limit_s: float = PRIMARY_SILENCE_LIMIT_S) -> DataFrame:
    """Every episode in which the first standby must take over, with its recovery.

    Columns: group_id, kind ('startup' or 'silence'), last_beat, due_at, recovered_at.
    A silence is strictly longer than ``limit_s``; recovery is the primary's next beat. Nothing is
    due before ``as_of`` has passed the limit or the grace period.
    """
    start = _standby_start(roster, 1)
    primary = _rank_members(roster, 0)
    all_beats = beats.join(primary, on=["group_id", "consumer_id"], how="left_semi").select("group_id", "offset", "arrival")
    seen = all_beats.join(start, on="group_id").where(
        (F.col("arrival") >= F.col("start")) & (F.col("arrival") <= F.lit(as_of))
    )
    nb = with_neighbors(seen.select("group_id", "offset", "arrival"), ["group_id"], "arrival", ["offset"], ["arrival"])
    end = F.coalesce(F.col("next_arrival"), F.lit(as_of).cast("timestamp"))
    silent = nb.where(F.unix_micros(end) - F.unix_micros("arrival") > F.lit(int(limit_s * US)))
    silences = silent.select(
        "group_id", F.lit("silence").alias("kind"), F.col("arrival").alias("last_beat"),
        _plus_seconds(F.col("arrival"), limit_s).alias("due_at"), F.col("next_arrival").alias("recovered_at"),
    )
    on_time = seen.where(F.col("arrival") <= _plus_seconds(F.col("start"), grace_s)).select("group_id").distinct()
    deadline = _plus_seconds(F.col("start"), grace_s)
    late_start = start.where(deadline < F.lit(as_of)).join(on_time, on="group_id", how="left_anti")
    first_after = all_beats.join(late_start, on="group_id").where(F.col("arrival") > deadline).groupBy("group_id").agg(
        F.min("arrival").alias("recovered_at"))
    startups = late_start.join(first_after, on="group_id", how="left").select(
        "group_id", F.lit("startup").alias("kind"), F.lit(None).cast("timestamp").alias("last_beat"),
        deadline.alias("due_at"), "recovered_at",
    )
    return silences.unionByName(startups)


def primary_outages(timeouts: DataFrame) -> DataFrame:
    """Outage intervals from each takeover due time to the primary's recovery (NULL while open)."""
    return timeouts.select("group_id", "kind", "due_at", "recovered_at",
                           seconds_between(F.col("recovered_at"), F.col("due_at")).alias("outage_s"))


def takeover_backlog(timeouts: DataFrame, readings: DataFrame, grace_s: float = PRIMARY_STARTUP_GRACE_S) -> DataFrame:
    """What each takeover must catch up on: readings that arrived since the primary's last beat.

    ``readings`` are the valid messages of the topic, which every group reads whole. For a start-up event
    the backlog begins with the grace period. ``n_beds`` counts distinct bed texts.
    """
    since = F.coalesce("last_beat", _plus_seconds(F.col("due_at"), -grace_s))
    due = materialize(timeouts.select("group_id", "kind", "due_at", since.alias("gap_from")))
    arrived = readings.select(F.col("broker_ts").alias("at"), F.col("bed_number").alias("item"), "offset")
    held = summarize_within(arrived, due, ["group_id", "due_at"], "gap_from", "due_at")
    return due.join(held, ["group_id", "due_at"], "left").select(
        "group_id", "kind", "due_at", "gap_from", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_waiting"),
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_beds"), "first_offset",
        seconds_between(F.col("due_at"), F.col("first_at")).alias("longest_wait_s"))


def active_spans(beats: DataFrame, as_of: dt.datetime, max_age_s: float = LIVENESS_MAX_AGE_S) -> DataFrame:
    """Longest stretches in which a consumer counts as active, from a beat until ``max_age_s`` after its last one."""
    consumer = ["group_id", "consumer_id"]
    nb = with_neighbors(beats.select(*consumer, "arrival", "offset"), consumer, "arrival", ["offset"], ["arrival"])
    apart = lambda later, earlier: F.unix_micros(later) - F.unix_micros(earlier) > int(max_age_s * US)
    opens = F.col("prev_arrival").isNull() | apart("arrival", "prev_arrival")
    closes = F.col("next_arrival").isNull() | apart("next_arrival", "arrival")
    until = F.least(_plus_seconds(F.col("arrival"), max_age_s), F.lit(as_of).cast("timestamp"))
    edges = nb.select(*consumer, "arrival", "offset", opens.alias("opens"), F.when(closes, until).alias("to_ts")).where("opens OR to_ts IS NOT NULL")
    paired = with_neighbors(edges, consumer, "arrival", ["offset"], ["to_ts"])
    return paired.where("opens").select(*consumer, F.col("arrival").alias("from_ts"), F.coalesce("to_ts", "next_to_ts").alias("to_ts")).where("from_ts < to_ts")


def double_write_periods(beats: DataFrame, readings: DataFrame, as_of: dt.datetime, max_age_s: float = LIVENESS_MAX_AGE_S) -> DataFrame:
    """When at least two consumers of a group were active at once, and the readings they may both have written.

    A running count of active consumers finds the periods. ``readings`` are the valid messages of the
    topic, which every group reads whole.
    """
    spans = materialize(active_spans(beats, as_of, max_age_s))
    steps = spans.select("group_id", F.inline(F.array(*[
        F.struct(F.unix_micros(at).alias("at"), F.lit(step).alias("step")) for at, step in (("from_ts", 1), ("to_ts", -1))])))
    steps = steps.groupBy("group_id", "at").agg(F.sum("step").alias("step"))
    active = with_running_total(steps, ["group_id"], "at", "step", "active", 3600 * US)
    active = active.select("group_id", F.timestamp_micros("at").alias("from_ts"), (F.col("active") > 1).alias("double"))
    changes = with_neighbors(active, ["group_id"], "from_ts", [], ["double"]).where(F.col("double") != F.coalesce("prev_double", F.lit(False)))
    changes = changes.select("group_id", "from_ts", "double", F.col("from_ts").alias("at"))
    periods = materialize(with_neighbors(changes, ["group_id"], "from_ts", [], ["at"]).where("double").select(
        "group_id", "from_ts", F.col("next_at").alias("to_ts")))

    # Periods meet the consumers' spans within the same hours only.
    hour = lambda ts: F.floor(F.unix_seconds(ts) / 3600)
    by_hour = lambda df: df.withColumn("hour", F.explode(F.sequence(hour("from_ts"), hour("to_ts"))))
    own = by_hour(spans).select("group_id", "hour", "consumer_id", F.col("from_ts").alias("_from"), F.col("to_ts").alias("_to"))
    who = by_hour(periods).join(own, ["group_id", "hour"]).where("_from < to_ts AND from_ts < _to").groupBy("group_id", "from_ts").agg(
        F.array_sort(F.collect_set("consumer_id")).alias("consumers"))

    arrived = readings.select(F.col("broker_ts").alias("at"), F.lit(0).alias("item"), "offset")
    just_before = F.timestamp_micros(F.unix_micros("from_ts") - 1)  # a reading at the first instant belongs to the period
    held = summarize_within(arrived, periods.withColumn("after", just_before), ["group_id", "from_ts"], "after", "to_ts")
    return periods.join(who, ["group_id", "from_ts"]).join(held, ["group_id", "from_ts"], "left").select(
        "group_id", "from_ts", "to_ts", "consumers", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_readings"))


def lock_states(role_changes: DataFrame) -> DataFrame:
    """Per group and change time: whether the lock is held after it and by whom.

    Among rows sharing a time a non-null holder wins, the smallest if several, so
    repeated identical rows change nothing.
    """
    return role_changes.groupBy("group_id", "ts").agg(F.min("holder").alias("holder")).select(
        "group_id", "ts", "holder", F.col("holder").isNotNull().alias("held"))


def lock_holder_as_of(roster: DataFrame, role_changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per roster group: the lock holder at ``as_of`` (NULL when free) and since when."""
    states = lock_states(role_changes.where(F.col("ts") <= F.lit(as_of)))
    latest = states.groupBy("group_id").agg(F.max_by(F.struct("holder", "ts"), F.col("ts")).alias("_d"))
    groups = roster.select("group_id").distinct()
    j = groups.join(latest, on="group_id", how="left")
    return j.select("group_id", F.col("_d.holder").alias("holder"), F.col("_d.ts").alias("since"))


def status_board(roster: DataFrame, beats: DataFrame, role_changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per roster row: display name, master/standby role, last beat and liveness."""
    live = liveness(roster, beats, as_of).select("group_id", "consumer_id", "last_beat", "status")
    lock = lock_holder_as_of(roster, role_changes, as_of)
    ranked = roster.select("group_id", "consumer_id", "rank")
    j = ranked.join(live, on=["group_id", "consumer_id"], how="left").join(lock, on="group_id", how="left")
    master = F.when(F.col("holder").isNotNull(), F.col("consumer_id") == F.col("holder")).otherwise(F.col("rank") == 0)
    return j.select("group_id", "consumer_id", F.concat(F.lit("consumer_"), F.col("consumer_id")).alias("name"),
                    F.when(master, "master").otherwise("standby").alias("role"), "last_beat", "status")


def _tie(first: Column) -> Column:
    """Tie order for as-of lookups: rows with ``first`` true sort before others at equal time."""
    return F.when(first, F.lit(0)).otherwise(F.lit(1))


def second_standby_takeovers(roster: DataFrame, beats: DataFrame, role_changes: DataFrame, as_of: dt.datetime,
                             grace_s: float = SECOND_STARTUP_GRACE_S, limit_s: float = SECOND_SILENCE_LIMIT_S,
                             recheck_s: float = SECOND_LOCK_RECHECK_S) -> DataFrame:
    """Silence episodes of both primary and first standby, seen by the second standby.

    After each beat of either (and from the standby's start) silence begins at
    ``max(start + grace, last primary beat + limit, last first-standby beat + limit)``,
    consumers not yet seen being ignored. The beat that opens the interval is the
    latest of both, so this is ``max(start + grace, beat + limit)``. The episode lasts
    until the next beat of either, or ``as_of``, and exists when it starts before
    then. The takeover is decided at the earliest instant of the episode at which the
    lock is free then and ``recheck_s`` later.

    The earliest such instant is the episode start, a lock change inside the episode
    or a lock change ``recheck_s`` ahead, so only those candidates are tested. One
    sorted as-of pass over episode starts, lock changes and the probe instants gives
    each probe its containing episode and the lock state; no pairs of episodes and
    lock changes are ever formed.
    """
    start = _standby_start(roster, 2)
    members = roster.where(F.col("rank").isin(0, 1)).select("group_id", "consumer_id").distinct()
    b = beats.join(members, on=["group_id", "consumer_id"], how="left_semi").join(start, on="group_id").where(
        (F.col("arrival") >= F.col("start")) & (F.col("arrival") <= F.lit(as_of))
    ).select("group_id", "offset", "arrival", "start")
    nb = with_neighbors(b, ["group_id"], "arrival", ["offset"], ["arrival"])
    asof_lit = F.lit(as_of).cast("timestamp")
    after_beats = nb.select(
        "group_id",
        F.greatest(_plus_seconds(F.col("start"), grace_s), _plus_seconds(F.col("arrival"), limit_s)).alias("silent_from"),
        F.coalesce("next_arrival", asof_lit).alias("end"))
    first_beat = b.groupBy("group_id").agg(F.min("arrival").alias("first"))
    before_first = start.join(first_beat, on="group_id", how="left").select(
        "group_id", _plus_seconds(F.col("start"), grace_s).alias("silent_from"), F.coalesce("first", asof_lit).alias("end"))
    episodes = materialize(after_beats.unionByName(before_first).where(F.col("silent_from") < F.col("end")))

    locks = materialize(lock_states(role_changes).join(start.select("group_id"), on="group_id", how="left_semi"))
    shift = int(recheck_s * US)

    def later(c: Column) -> Column:
        return F.timestamp_micros(F.unix_micros(c) + F.lit(shift))

    candidates = episodes.select("group_id", F.col("silent_from").alias("c")).unionByName(
        locks.select("group_id", F.col("ts").alias("c"))).unionByName(
        locks.select("group_id", F.timestamp_micros(F.unix_micros("ts") - F.lit(shift)).alias("c"))).distinct()

    none_ts, none_b = F.lit(None).cast("timestamp"), F.lit(None).cast("boolean")
    rows = (
        episodes.select("group_id", F.col("silent_from").alias("t"), F.col("silent_from").alias("ep"), F.col("end").alias("ep_end"),
                        none_b.alias("held"), none_ts.alias("c"), F.lit(0).alias("kind"))
        .unionByName(locks.select("group_id", F.col("ts").alias("t"), none_ts.alias("ep"), none_ts.alias("ep_end"), "held",
                                  none_ts.alias("c"), F.lit(0).alias("kind")))
        .unionByName(candidates.select("group_id", F.col("c").alias("t"), none_ts.alias("ep"), none_ts.alias("ep_end"), none_b.alias("held"),
                                       "c", F.lit(1).alias("kind")))
        .unionByName(candidates.select("group_id", later(F.col("c")).alias("t"), none_ts.alias("ep"), none_ts.alias("ep_end"),
                                       none_b.alias("held"), "c", F.lit(2).alias("kind")))
    )
    rows = rows.withColumn("_tie", _tie(F.col("kind") == 0))
    filled = fill_forward(rows, ["group_id"], "t", ["_tie"], ["ep", "ep_end", "held"])
    probes = filled.where(F.col("kind") > 0)
    free_now = probes.where(F.col("kind") == 1).select(
        "group_id", "c", F.col("ep_ff").alias("ep"), F.col("ep_end_ff").alias("ep_end"),
        (~F.coalesce("held_ff", F.lit(False))).alias("free_now"))
    free_later = probes.where(F.col("kind") == 2).select("group_id", "c", (~F.coalesce("held_ff", F.lit(False))).alias("free_later"))
    ok = free_now.join(free_later, on=["group_id", "c"]).where(
        F.col("free_now") & F.col("free_later") & F.col("ep").isNotNull() & (F.col("c") < F.col("ep_end")))
    decided = ok.groupBy("group_id", F.col("ep").alias("silent_from")).agg(F.min("c").alias("decided_at"))
    out = episodes.join(decided, on=["group_id", "silent_from"], how="left")
    return out.select(
        "group_id", "silent_from", "decided_at",
        _plus_seconds(F.col("decided_at"), recheck_s).alias("taken_at"),
        F.when(F.col("decided_at").isNotNull(), "takeover").otherwise("blocked").alias("outcome"),
    )


def failover_events(timeouts: DataFrame, second: DataFrame) -> DataFrame:
    """Events of the failover watch: primary timeouts and recoveries, second-standby
    takeovers and blocked takeovers."""
    return timeouts.select("group_id", F.lit("primary_timeout").alias("event"), F.col("due_at").alias("at")).unionByName(
        timeouts.where(F.col("recovered_at").isNotNull()).select("group_id", F.lit("primary_recovered").alias("event"),
                                                                 F.col("recovered_at").alias("at"))).unionByName(
        second.where(F.col("outcome") == "takeover").select("group_id", F.lit("second_standby_takeover").alias("event"),
                                                           F.col("taken_at").alias("at"))).unionByName(
        second.where(F.col("outcome") == "blocked").select("group_id", F.lit("second_standby_blocked").alias("event"),
                                                          F.col("silent_from").alias("at")))


def group_summary(roster: DataFrame, beats: DataFrame, timeouts: DataFrame, second: DataFrame, lock: DataFrame) -> DataFrame:
    """Per roster group: outage counts and lengths, second-standby outcomes, beats and a left-held lock."""
    groups = roster.select("group_id").distinct()
    out = primary_outages(timeouts).groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_timeouts"),
        F.count_if(F.col("recovered_at").isNull()).alias("n_open"),
        F.sum("outage_s").alias("closed_outage_s"),
        F.max("outage_s").alias("max_outage_s"),
    )
    sec = second.groupBy("group_id").agg(
        F.count_if(F.col("outcome") == "takeover").alias("n_takeovers"),
        F.count_if(F.col("outcome") == "blocked").alias("n_blocked"),
    )
    nbeats = beats.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_beats"))
    j = groups.join(out, "group_id", "left").join(sec, "group_id", "left").join(nbeats, "group_id", "left").join(
        lock.select("group_id", "holder"), "group_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "group_id",
        F.coalesce("n_timeouts", zero).alias("n_timeouts"),
        F.coalesce("n_open", zero).alias("n_open"),
        F.coalesce("closed_outage_s", F.lit(0.0)).alias("closed_outage_s"),
        "max_outage_s",
        F.coalesce("n_takeovers", zero).alias("n_takeovers"),
        F.coalesce("n_blocked", zero).alias("n_blocked"),
        F.coalesce("n_beats", zero).alias("n_beats"),
        F.col("holder").isNotNull().alias("lock_left_held"),
    )
