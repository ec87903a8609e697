"""What happened within many overlapping time intervals, without comparing each event with each interval.

Events are summarised per cell of one second and item, then per eight cells, and so on. An interval
takes the summaries of the largest cells that fit into it, and single events only in the two seconds at
its ends. So an interval of any length reads a few cells, and an event that lies in many long intervals
is counted into each through its cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.session import materialize

SECOND = 1_000_000
FANOUT = 8


def _cells(start: Column, stop: Column) -> Column:
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array().cast("array<bigint>"))


def _whole(level: int) -> tuple[Column, Column]:
    """First cell of a level that fits into the interval, and the first one after those that do."""
    width = SECOND * FANOUT**level
    return F.ceil(F.col("_start") / width).cast("long"), F.floor(F.col("_stop") / width).cast("long")


def covering_cells(intervals: DataFrame, levels: int) -> DataFrame:
    """Intervals with ``level`` and ``cell`` of the largest cells that fit into each and do not overlap."""
    parts = []
    for level in range(levels):
        start, stop = _whole(level)
        cells = _cells(start, stop)
        if level + 1 < levels:
            above, beyond = _whole(level + 1)
            cells = F.when(above < beyond, F.concat(_cells(start, above * FANOUT), _cells(beyond * FANOUT, stop))).otherwise(cells)
        parts.append(F.struct(F.lit(level).alias("level"), cells.alias("cells")))
    return intervals.select("*", F.inline(F.array(*parts))).withColumn("cell", F.explode("cells")).drop("cells")


def summarize_within(events: DataFrame, intervals: DataFrame, keys: list[str], start: str, stop: str) -> DataFrame:
    """Per interval that holds events: ``n_events``, ``n_items``, ``first_offset`` and ``first_at``.

    Events have ``at``, ``item`` and ``offset``. An event belongs to an interval if ``start < at <= stop``;
    ``keys`` identify an interval.
    """
    micros = intervals.select(*keys, (F.unix_micros(start) + 1).alias("_start"), (F.unix_micros(stop) + 1).alias("_stop"))
    micros = materialize(micros.where("_start < _stop"))
    longest = micros.agg(F.max(F.col("_stop") - F.col("_start"))).first()[0] or 0
    levels = 1
    while SECOND * FANOUT**levels <= longest:
        levels += 1

    timed = events.select(F.unix_micros("at").alias("us"), "item", "offset").withColumn("cell", F.floor(F.col("us") / SECOND).cast("long"))
    timed = materialize(timed)
    merged = [F.sum("n").alias("n"), F.min("offset").alias("offset"), F.min("us").alias("us")]
    finest = materialize(timed.withColumn("n", F.lit(1).cast("long")).groupBy("cell", "item").agg(*merged))
    summaries, last = finest.withColumn("level", F.lit(0)), finest
    for level in range(1, levels):
        last = last.withColumn("cell", F.floor(F.col("cell") / FANOUT).cast("long")).groupBy("cell", "item").agg(*merged)
        summaries = summaries.unionByName(last.withColumn("level", F.lit(level)))
    inner = covering_cells(micros, levels).join(summaries, ["level", "cell"]).select(*keys, "item", "n", "offset", "us")

    second = lambda c: F.floor(c / SECOND).cast("long")
    ends = micros.select("*", F.explode(F.array_distinct(F.array(second(F.col("_start")), second(F.col("_stop") - 1)))).alias("cell"))
    whole, beyond = _whole(0)
    alone = F.col("us").between(F.col("_start"), F.col("_stop") - 1) & ~((whole <= F.col("cell")) & (F.col("cell") < beyond))
    edges = ends.join(timed, "cell").where(alone).select(*keys, "item", F.lit(1).cast("long").alias("n"), "offset", "us")

    per_item = inner.unionByName(edges).groupBy(*keys, "item").agg(*merged)
    return per_item.groupBy(*keys).agg(
        F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_items"), F.min("offset").alias("first_offset"),
        F.timestamp_micros(F.min("us")).alias("first_at"))
