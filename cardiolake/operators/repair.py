"""Bringing replicas of the points store back in line after failed writes.

A replica is a table of writes (``seq``, ``bed_number``, ``ts``, ``heart_rate``), of which the latest per bed and
time is the point it holds. Replicas are first compared by digests of key ranges, each an hour of a share of the
beds. Only the points of ranges whose digests differ are then compared one by one, so replicas that agree cost
one aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.functions.timeparse import utc_hour
from cardiolake.session import fresh_dir

RANGE = ("hour", "share")
BED_SHARES = 64
WRITE = ("seq", "bed_number", "ts", "heart_rate")
WRITES_PER_TASK = 500_000


def held_points(replicas: dict[str, DataFrame]) -> DataFrame:
    """One row per bed and time with its key range; NULL beds are a series of their own.

    ``seq`` and ``heart_rate`` are those of the latest write that any replica received; ``has_<i>`` and ``rate_<i>`` tell
    whether the i-th replica holds the point, and with which rate. Only numbers are aggregated, and the tasks grow in
    number with the writes, so the memory of each stays the same.
    """
    writes = reduce(DataFrame.unionByName, [w.select(*WRITE, F.lit(i).alias("_replica")) for i, w in enumerate(replicas.values())])
    tasks = writes.count() // WRITES_PER_TASK + 1
    own = [(i, F.col("_replica") == i) for i in range(len(replicas))]
    held = writes.repartition(tasks, "bed_number", "ts").groupBy("bed_number", "ts").agg(
        F.max("seq").alias("seq"), F.max_by("heart_rate", "seq").alias("heart_rate"),
        *[F.bool_or(is_own).alias(f"has_{i}") for i, is_own in own],
        *[F.max_by("heart_rate", F.when(is_own, F.col("seq"))).alias(f"rate_{i}") for i, is_own in own])
    share = F.pmod(F.xxhash64("bed_number"), F.lit(BED_SHARES)).cast("int")
    return held.select("*", utc_hour(F.col("ts")).alias("hour"), share.alias("share"))


def differing_ranges(replicas: dict[str, DataFrame]) -> DataFrame:
    """Key ranges in which the replicas do not all hold the same points and rates."""
    digests = []
    for i in range(len(replicas)):
        point = F.xxhash64(F.col("bed_number").isNull(), "bed_number", "ts", f"rate_{i}")
        digests += [F.count_if(f"has_{i}").alias(f"n_{i}"), F.bit_xor(F.when(F.col(f"has_{i}"), point)).alias(f"digest_{i}")]
    same = [F.col(f"{part}_{i}").eqNullSafe(F.col(f"{part}_0")) for i in range(1, len(replicas)) for part in ("n", "digest")]
    return held_points(replicas).groupBy(*RANGE).agg(*digests).where(~reduce(Column.__and__, same, F.lit(True))).select(*RANGE)


def find_repairs(replicas: dict[str, DataFrame]) -> DataFrame:
    """Points that a replica lacks (``missing``) or holds with another rate (``stale``).

    The right rate is that of the greatest ``seq`` that any replica received; ``seq`` is carried along, so that
    the repair counts as that write. An older write with the same rate needs no repair.
    """
    found = held_points(replicas).join(differing_ranges(replicas), list(RANGE), "left_semi")
    held = F.array(*[F.struct(F.lit(name).alias("replica"), F.col(f"rate_{i}").alias("held_rate")) for i, name in enumerate(replicas)])
    each = found.select("bed_number", "ts", "heart_rate", "seq", F.inline(held))
    wrong = each.where(F.col("held_rate").isNull() | (F.col("held_rate") != F.col("heart_rate")))
    return wrong.select("replica", "bed_number", "ts", F.when(F.col("held_rate").isNull(), "missing").otherwise("stale").alias("problem"),
                        "heart_rate", "held_rate", "seq")


def repair_replicas(spark: SparkSession, paths: dict[str, str], out: str | None = None) -> DataFrame:
    """Find and write all repairs, check that the replicas then agree, and return the repairs.

    The repairs are stored under ``out`` before any replica changes. A run that was cut off can be repeated: a
    repair that is already there is found no more.
    """
    read = lambda: {name: spark.read.parquet(path).select(*WRITE) for name, path in paths.items()}
    out = out or fresh_dir(spark, "replica-repairs")
    find_repairs(read()).write.parquet(out)
    repairs = spark.read.parquet(out)
    for name, path in paths.items():
        repairs.where(F.col("replica") == name).select(*WRITE).write.mode("append").parquet(path)
    if not differing_ranges(read()).isEmpty():
        raise RuntimeError("the replicas still differ after the repair")
    return repairs
