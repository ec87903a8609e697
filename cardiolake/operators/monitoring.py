"""Dashboard logic: trailing ranges, bed means, alert levels, zones and selections."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolake.functions.text import leading_int
from cardiolake.operators.points import in_range, resolved_points

# Range labels of the heart-rate interface and their length in hours.
RANGE_HOURS = {"1h": 1, "2h": 2, "6h": 6, "12h": 12, "24h": 24}
DEFAULT_RANGE = "1h"
REALTIME = dt.timedelta(seconds=60)

# Alert thresholds on the mean heart rate (strict bounds, no low alarm).
CRITICAL_ABOVE = 120
ELEVATED_ABOVE = 100


def range_length(label: str | None) -> dt.timedelta:
    """Length of a range label; an absent or unknown label means one hour."""
    return dt.timedelta(hours=RANGE_HOURS.get(label or DEFAULT_RANGE, RANGE_HOURS[DEFAULT_RANGE]))


def alert_level(mean: Column, critical_above: float = CRITICAL_ABOVE, elevated_above: float = ELEVATED_ABOVE) -> Column:
    return F.when(mean > critical_above, "critical").when(mean > elevated_above, "elevated").otherwise("normal")


def zoned_beds(zones: DataFrame) -> DataFrame:
    """Every bed number of every zone, as decimal text."""
    nums = F.transform(F.sequence(F.col("lo"), F.col("hi")), lambda n: n.cast("string"))
    return zones.where("lo <= hi").select(F.explode(nums).alias("bed_number"))


def known_beds(points: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Distinct non-null beds of the points, plus every zoned bed when ``zones`` is given."""
    beds = points.where(F.col("bed_number").isNotNull()).select("bed_number")
    if zones is not None:
        beds = beds.unionByName(zoned_beds(zones))
    return beds.distinct()


def assign_zone(beds: DataFrame, zones: DataFrame, bed_col: str = "bed_number") -> DataFrame:
    """Add ``bed_int`` (the bed's leading integer) and ``zone`` (NULL outside every zone).

    Zones are joined by bed number, one row per number; a zone that ends before it starts has none.
    """
    numbers = F.explode(F.sequence(F.col("lo").cast("bigint"), F.col("hi").cast("bigint")))
    by_number = zones.where("lo <= hi").select("zone", numbers.alias("bed_int"))
    with_int = beds.withColumn("bed_int", leading_int(F.col(bed_col)))
    return with_int.join(by_number, on="bed_int", how="left").select(*with_int.columns, "zone")


def window_sums(points: DataFrame, as_of: dt.datetime, history: dt.timedelta,
                realtime: dt.timedelta = REALTIME) -> DataFrame:
    """Per bed: count and sum over ``[as_of - history, as_of)`` and over the last minute."""
    rt = F.col("ts") >= F.lit(as_of - realtime)
    return points.where(in_range(F.col("ts"), as_of - history, as_of)).groupBy("bed_number").agg(
        F.count(F.lit(1)).alias("n_hist"),
        F.sum("heart_rate").alias("sum_hist"),
        F.count_if(rt).alias("n_rt"),
        F.sum(F.when(rt, F.col("heart_rate"))).alias("sum_rt"),
    )


def mean_or_zero(total: Column, count: Column) -> Column:
    return F.when(count > 0, total / count).otherwise(F.lit(0.0)).cast("double")


def bed_means(points: DataFrame, beds: DataFrame, as_of: dt.datetime, history: dt.timedelta,
              double_count_realtime: bool = True) -> DataFrame:
    """Per bed of ``beds``: n_readings, has_data, mean_heart_rate and level.

    With ``double_count_realtime`` the last minute, which the dashboard fetches again
    and appends to the history, counts twice in the mean.
    """
    sums = window_sums(points, as_of, history)
    j = beds.join(sums, on="bed_number", how="left")
    n_hist = F.coalesce(F.col("n_hist"), F.lit(0))
    s_hist = F.coalesce(F.col("sum_hist"), F.lit(0))
    if double_count_realtime:
        total = s_hist + F.coalesce(F.col("sum_rt"), F.lit(0))
        count = n_hist + F.coalesce(F.col("n_rt"), F.lit(0))
    else:
        total, count = s_hist, n_hist
    mean = mean_or_zero(total, count)
    return j.select(
        "bed_number",
        n_hist.cast("bigint").alias("n_readings"),
        (n_hist > 0).alias("has_data"),
        mean.alias("mean_heart_rate"),
        alert_level(mean).alias("level"),
    )


def bed_alert_board(stored_points: DataFrame, zones: DataFrame, as_of: dt.datetime,
                    history: dt.timedelta = dt.timedelta(hours=24), double_count_realtime: bool = True) -> DataFrame:
    """Per bed (seen or zoned): zone, n_readings, has_data, mean and alert level."""
    pts = resolved_points(stored_points, as_of - history, as_of)
    beds = known_beds(stored_points, zones)
    means = bed_means(pts, beds, as_of, history, double_count_realtime)
    return assign_zone(means, zones).select(
        "bed_number", "zone", "n_readings", "has_data", "mean_heart_rate", "level"
    )


def alert_lists(board: DataFrame) -> DataFrame:
    """One row: sorted distinct critical and elevated beds and an all-clear flag."""
    crit = F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("level") == "critical", F.col("bed_number")))))
    elev = F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("level") == "elevated", F.col("bed_number")))))
    out = board.agg(crit.alias("critical"), elev.alias("elevated"))
    return out.select(
        "critical", "elevated",
        F.size("critical").cast("bigint").alias("n_critical"),
        F.size("elevated").cast("bigint").alias("n_elevated"),
        ((F.size("critical") == 0) & (F.size("elevated") == 0)).alias("all_clear"),
    )


def zone_board(board: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone (and NULL for unzoned beds): bed counts by level, silent beds, max mean."""
    per_zone = board.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_beds"),
        F.count_if(F.col("level") == "critical").alias("n_critical"),
        F.count_if(F.col("level") == "elevated").alias("n_elevated"),
        F.count_if(F.col("level") == "normal").alias("n_normal"),
        F.count_if(~F.col("has_data")).alias("n_no_data"),
        F.max("mean_heart_rate").alias("max_mean"),
    )
    names = zones.select("zone").distinct().unionByName(
        zones.sparkSession.range(1).select(F.lit(None).cast("string").alias("zone"))
    )
    j = names.join(per_zone, on=names["zone"].eqNullSafe(per_zone["zone"]), how="left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        names["zone"].alias("zone"),
        *[F.coalesce(per_zone[c], zero).alias(c) for c in ("n_beds", "n_critical", "n_elevated", "n_normal", "n_no_data")],
        per_zone["max_mean"].alias("max_mean"),
    )


def heart_rate_response(stored_points: DataFrame, as_of: dt.datetime, range_label: str | None = DEFAULT_RANGE, bed: str | None = None) -> DataFrame:
    """Per bed: ``real_time`` and ``historical`` lists of ``{timestamp, value}`` in time order.

    With ``bed`` only that bed's points of the range are read; it has a row even without points.
    """
    if bed is not None:
        stored_points = stored_points.where(F.col("bed_number") == bed)
    history = range_length(range_label)
    pts = resolved_points(stored_points, as_of - max(history, REALTIME), as_of)
    point = F.struct(F.col("ts").alias("timestamp"), F.col("heart_rate").alias("value"))
    rt = F.col("ts") >= F.lit(as_of - REALTIME)
    hist = F.col("ts") >= F.lit(as_of - history)
    agg = pts.groupBy("bed_number").agg(
        F.sort_array(F.collect_list(F.when(rt, point))).alias("real_time"),
        F.sort_array(F.collect_list(F.when(hist, point))).alias("historical"),
    )
    beds = known_beds(stored_points) if bed is None else stored_points.sparkSession.range(1).select(F.lit(bed).alias("bed_number"))
    empty = F.array().cast("array<struct<timestamp:timestamp,value:int>>")
    j = beds.join(agg, on="bed_number", how="left")
    return j.select("bed_number", F.coalesce("real_time", empty).alias("real_time"),
                    F.coalesce("historical", empty).alias("historical"))


def bed_history(stored_points: DataFrame, bed: str, as_of: dt.datetime, range_label: str | None = DEFAULT_RANGE) -> DataFrame:
    """One bed's points over a trailing range label."""
    if bed is None:
        raise ValueError("a bed must be given")
    history = range_length(range_label)
    one_bed = stored_points.where(F.col("bed_number") == F.lit(bed))
    return resolved_points(one_bed, as_of - history, as_of)


def history_with_realtime(stored_points: DataFrame, as_of: dt.datetime,
                          history: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """The points the dashboard averages: the history, then the last minute again."""
    pts = resolved_points(stored_points, as_of - max(history, REALTIME), as_of)
    hist = pts.where(F.col("ts") >= F.lit(as_of - history)).withColumn("source", F.lit("historical"))
    rt = pts.where(F.col("ts") >= F.lit(as_of - REALTIME)).withColumn("source", F.lit("real_time"))
    return hist.unionByName(rt)


def range_means(stored_points: DataFrame, as_of: dt.datetime, labels: Sequence[str] = tuple(RANGE_HOURS)) -> DataFrame:
    """Per bed and range label: count, double-counted mean and level, in one scan."""
    longest = max(range_length(lab) for lab in labels)
    pts = resolved_points(stored_points, as_of - max(longest, REALTIME), as_of)
    rt = F.col("ts") >= F.lit(as_of - REALTIME)
    aggs = [F.count_if(rt).alias("n_rt"), F.sum(F.when(rt, F.col("heart_rate"))).alias("s_rt")]
    for i, lab in enumerate(labels):
        inside = F.col("ts") >= F.lit(as_of - range_length(lab))
        aggs += [F.count_if(inside).alias(f"n_{i}"), F.sum(F.when(inside, F.col("heart_rate"))).alias(f"s_{i}")]
    sums = pts.groupBy("bed_number").agg(*aggs)
    beds = known_beds(stored_points)
    j = beds.join(sums, on="bed_number", how="left")
    per_label = F.explode(F.array(*[
        F.struct(F.lit(lab).alias("range_label"),
                 F.coalesce(F.col(f"n_{i}"), F.lit(0)).cast("bigint").alias("n"),
                 F.coalesce(F.col(f"s_{i}"), F.lit(0)).cast("bigint").alias("s"))
        for i, lab in enumerate(labels)
    ])).alias("_r")
    x = j.select("bed_number", F.coalesce("n_rt", F.lit(0)).alias("n_rt"), F.coalesce("s_rt", F.lit(0)).alias("s_rt"), per_label)
    mean = mean_or_zero(F.col("_r.s") + F.col("s_rt"), F.col("_r.n") + F.col("n_rt"))
    return x.select("bed_number", F.col("_r.range_label").alias("range_label"), F.col("_r.n").alias("n_readings"),
                    mean.alias("mean_heart_rate"), alert_level(mean).alias("level"))


def hourly_alert_levels(stored_points: DataFrame, first: dt.datetime, last: dt.datetime,
                        step: dt.timedelta = dt.timedelta(hours=1), history: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """What the board showed at each step boundary from ``first`` to ``last`` inclusive.

    Points are summed once per (bed, step bucket); each bucket is then spread to the
    ``history / step`` boundaries whose trailing window covers it, so the work after
    the first aggregation is proportional to beds x buckets, not to points.
    """
    step_us = int(step.total_seconds() * 1_000_000)
    span = int(history / step)
    if span * step != history or step < REALTIME:
        raise ValueError("history must be a whole number of steps, each at least a minute")
    pts = resolved_points(stored_points, first - history, last)
    bucket = F.floor(F.unix_micros("ts") / F.lit(step_us)).cast("long")
    bucket_end_us = (bucket + 1) * F.lit(step_us)
    rt = F.unix_micros("ts") >= bucket_end_us - F.lit(int(REALTIME.total_seconds() * 1_000_000))
    sums = pts.groupBy("bed_number", bucket.alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("heart_rate").alias("s"),
        F.count_if(rt).alias("n_rt"), F.sum(F.when(rt, F.col("heart_rate"))).alias("s_rt"),
    )
    spread = sums.select("*", F.explode(F.sequence(F.lit(1), F.lit(span))).alias("k"))
    boundary_us = (F.col("b") + F.col("k")) * F.lit(step_us)
    first_us = int(first.timestamp() * 1_000_000)
    last_us = int(last.timestamp() * 1_000_000)
    spread = spread.where((boundary_us >= F.lit(first_us)) & (boundary_us <= F.lit(last_us)))
    own = F.col("k") == 1
    agg = spread.groupBy("bed_number", boundary_us.alias("h_us")).agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"),
        F.sum(F.when(own, F.col("n_rt"))).alias("n_rt"), F.sum(F.when(own, F.col("s_rt"))).alias("s_rt"),
    )
    total = F.col("s") + F.coalesce(F.col("s_rt"), F.lit(0))
    count = F.col("n") + F.coalesce(F.col("n_rt"), F.lit(0))
    mean = (total / count).cast("double")
    return agg.select(F.timestamp_micros("h_us").alias("as_of"), "bed_number", F.col("n").cast("bigint").alias("n_readings"),
                      mean.alias("mean_heart_rate"), alert_level(mean).alias("level"))


def misjudged_levels(readings: DataFrame, first: dt.datetime, last: dt.datetime, hours: int = 24) -> DataFrame:
    """Hour boundaries at which late readings made the board show a wrong level.

    ``readings`` have bed_number, ts, heart_rate, offset and broker_ts. At a boundary the board
    knows the readings that arrived before it, of each instant the one with the greatest
    offset; in hindsight all readings count. Readings are summed per bed, hour and hours in
    which they were known before they are spread over the ``hours`` boundaries they bear on.
    """
    hour = lambda c: F.floor(F.unix_micros(c) / F.lit(3_600_000_000)).cast("long")
    known = readings.where(in_range(F.col("ts"), first - dt.timedelta(hours=hours), last)).groupBy(
        "bed_number", "ts", F.greatest(hour("ts"), hour("broker_ts")).alias("arrived"),
    ).agg(F.max(F.struct("offset", "heart_rate")).alias("best"))
    instant = Window.partitionBy("bed_number", "ts")
    in_order = instant.orderBy("arrived")
    states = known.select(
        "bed_number", hour("ts").alias("b"), "arrived", F.lead("arrived").over(in_order).alias("replaced"),
        F.lag("arrived").over(in_order).isNull().alias("earliest"),
        F.max("best").over(in_order)["heart_rate"].alias("shown"), F.max("best").over(instant)["heart_rate"].alias("final"),
        (F.unix_micros("ts") >= (hour("ts") + 1) * 3_600_000_000 - int(REALTIME.total_seconds() * 1_000_000)).alias("rt"),
    )
    sums = states.groupBy("bed_number", "b", "arrived", "replaced", "earliest", "rt").agg(
        F.count(F.lit(1)).alias("n"), F.sum("shown").alias("shown"), F.sum("final").alias("final"))
    spread = sums.select("*", F.explode(F.sequence(F.col("b") + 1, F.col("b") + hours)).alias("h"))
    h = F.col("h")
    weight = F.when(F.col("rt") & (h == F.col("b") + 1), 2).otherwise(1)  # the last minute counts twice
    visible = (h > F.col("arrived")) & (F.col("replaced").isNull() | (h <= F.col("replaced")))
    total = lambda when, value: F.coalesce(F.sum(F.when(when, value)), F.lit(0))
    board = spread.where(F.timestamp_seconds(h * 3600).between(F.lit(first), F.lit(last))).groupBy("bed_number", "h").agg(
        total(visible, weight * F.col("n")).alias("shown_n"), total(visible, weight * F.col("shown")).alias("shown_sum"),
        total(F.col("earliest"), weight * F.col("n")).alias("true_n"), total(F.col("earliest"), weight * F.col("final")).alias("true_sum"),
        total(F.col("earliest") & (h <= F.col("arrived")), F.col("n")).cast("bigint").alias("n_missing"),
    )
    shown, true = mean_or_zero(F.col("shown_sum"), F.col("shown_n")), mean_or_zero(F.col("true_sum"), F.col("true_n"))
    levels = board.select(
        F.timestamp_seconds(h * 3600).alias("as_of"), "bed_number", shown.alias("shown_mean"), alert_level(shown).alias("shown_level"),
        true.alias("true_mean"), alert_level(true).alias("true_level"), "n_missing",
    )
    return levels.where("shown_level <> true_level")


def readings_for_beds(stored_points: DataFrame, beds: Iterable[str], as_of: dt.datetime,
                      history: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Per selected bed: count, first and last instant and mean over the range; empty beds kept."""
    beds = list(dict.fromkeys(beds))
    spark = stored_points.sparkSession
    sel = spark.createDataFrame([(b,) for b in beds], "bed_number string")
    pts = resolved_points(stored_points.where(F.col("bed_number").isin(beds)), as_of - history, as_of)
    agg = pts.groupBy("bed_number").agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.avg("heart_rate").alias("mean_heart_rate"),
    )
    j = sel.join(agg, on="bed_number", how="left")
    return j.select("bed_number", F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
                    "first_ts", "last_ts", F.col("mean_heart_rate").cast("double"))


def select_beds(spark: SparkSession, zones: DataFrame, ticked: Iterable[str] = (), zone_names: Iterable[str] = (),
                typed: str | None = None) -> DataFrame:
    """Distinct union of ticked beds, every bed of the named zones and one typed bed.

    An empty selection raises ``ValueError``.
    """
    parts = [b for b in ticked if b is not None]
    if typed is not None and typed.strip():
        parts.append(typed.strip())
    chosen = spark.createDataFrame([(b,) for b in parts], "bed_number string")
    names = list(zone_names)
    from_zones = zoned_beds(zones.where(F.col("zone").isin(names))) if names else None
    out = chosen if from_zones is None else chosen.unionByName(from_zones)
    out = out.distinct()
    if out.isEmpty():
        raise ValueError("the bed selection is empty")
    return out


SIGNAL_GAP = dt.timedelta(minutes=5)


def signal_gaps(points: DataFrame, as_of: dt.datetime, min_gap: dt.timedelta = SIGNAL_GAP) -> DataFrame:
    """Per bed, every silence after a point longer than ``min_gap``.

    A bed that has not come back is silent until ``as_of``; its ``gap_end`` is NULL.
    """
    from cardiolake.functions.timeparse import seconds_between
    from cardiolake.operators.sequence import with_neighbors

    nb = with_neighbors(points.select("bed_number", "ts"), ["bed_number"], "ts", [], ["ts"])
    gap = seconds_between(F.coalesce("next_ts", F.lit(as_of).cast("timestamp")), F.col("ts"))
    return nb.where(gap > min_gap.total_seconds()).select(
        "bed_number", F.col("ts").alias("gap_start"), F.col("next_ts").alias("gap_end"), gap.alias("gap_s"))


def level_changes(hourly: DataFrame) -> DataFrame:
    """Per bed, each boundary of the hourly board whose level differs from the bed's
    previous reported boundary (the first report of a bed counts as a change from none)."""
    from cardiolake.operators.sequence import with_neighbors

    nb = with_neighbors(hourly.select("bed_number", "as_of", "level", "mean_heart_rate"), ["bed_number"], "as_of", [],
                        ["as_of", "level"], bucket_seconds=86_400)
    changed = F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level"))
    return nb.where(changed).select("bed_number", "as_of", F.col("prev_as_of").alias("previous_as_of"),
                                    F.col("prev_level").alias("previous_level"), "level", "mean_heart_rate")


def zone_hourly_activity(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone (NULL for unzoned beds) and UTC hour: points, reporting beds, mean rate."""
    from cardiolake.functions.timeparse import utc_hour

    per_bed = points.groupBy("bed_number", utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("heart_rate").alias("s"))
    zoned = assign_zone(per_bed, zones)
    return zoned.groupBy("zone", "hour").agg(
        F.sum("n").alias("n_points"), F.count(F.lit(1)).alias("n_beds"), (F.sum("s") / F.sum("n")).alias("mean_heart_rate"))


def high_rate_episodes(points: DataFrame, above: float = CRITICAL_ABOVE) -> DataFrame:
    """Longest runs of consecutive points of a bed that all exceed ``above``; one point is enough.

    All points of a run have the same number of lower points before them, so that number names the run. It is
    counted per time bucket, and the runs are then aggregated without gathering a bed in one task.
    """
    from cardiolake.operators.sequence import with_running_count

    high = F.col("heart_rate") > above
    numbered = with_running_count(points.select("bed_number", "ts", "heart_rate"), ["bed_number"], "ts", [], ~high, "_lower")
    return numbered.where(high).groupBy("bed_number", "_lower").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("n_points"),
        F.max("heart_rate").alias("peak"), F.avg("heart_rate").alias("mean_heart_rate")).drop("_lower")
