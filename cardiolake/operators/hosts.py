"""Host snapshots, process lists and container statistics."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.operators.runs import DECIMAL_TEXT, INTEGER_TEXT

# The keys of a host-condition snapshot, in file order.
SNAPSHOT_KEYS = ("Timestamp", "Platform", "CPU Cores", "CPU Usage", "Memory", "Memory Used", "Memory Usage",
                 "Battery", "Plugged in")
SNAPSHOT_NAME = r"^system_conditions_([0-9]+)mpm_(.+)\.txt\z"
TOP_PROCESSES = 15

MIB_PER = {"MiB": "1", "GiB": "1024", "KiB": "0.0009765625"}


def _last_value(content: Column, key: str) -> Column:
    """Trimmed value of the last line ``<key>: value`` (key matched exactly after trimming)."""
    pattern = r"(?m)^[ \t]*" + re.escape(key) + r"[ \t]*:(.*)$"
    return F.trim(F.try_element_at(F.regexp_extract_all(content, F.lit(pattern), 1), F.lit(-1)), F.lit(" \t\r"))


def _num(text: Column, strip: str | None, kind: str = "double") -> Column:
    if strip:
        text = F.trim(F.replace(text, F.lit(strip), F.lit("")), F.lit(" \t\r"))
    shape = INTEGER_TEXT if kind == "int" else DECIMAL_TEXT
    return F.when(text.rlike(shape), text.try_cast(kind))


def host_conditions(snapshots: DataFrame) -> DataFrame:
    """One typed row per snapshot file named ``system_conditions_<n>mpm_<db>.txt``."""
    name = F.regexp_extract(F.col("path"), r"([^/]*)\z", 1)
    named = snapshots.where(name.rlike(SNAPSHOT_NAME)).select(
        "path", "content",
        F.regexp_extract(name, SNAPSHOT_NAME, 2).alias("db"),
        F.regexp_extract(name, SNAPSHOT_NAME, 1).try_cast("int").alias("rate"),
    )
    v = {k: _last_value(F.col("content"), k) for k in SNAPSHOT_KEYS}
    plugged = F.when(v["Plugged in"] == "True", F.lit(True)).when(v["Plugged in"] == "False", F.lit(False))
    return named.select(
        "path", "db", "rate",
        v["Timestamp"].alias("timestamp"),
        v["Platform"].alias("platform"),
        _num(v["CPU Cores"], None, "int").alias("cpu_cores"),
        _num(v["CPU Usage"], "%").alias("cpu_usage_pct"),
        _num(v["Memory"], "GB").alias("memory_gb"),
        _num(v["Memory Used"], "GB").alias("memory_used_gb"),
        _num(v["Memory Usage"], "%").alias("memory_usage_pct"),
        _num(v["Battery"], "%", "int").alias("battery_pct"),
        plugged.alias("plugged_in"),
    )


def top_processes(samples: DataFrame, k: int = TOP_PROCESSES) -> DataFrame:
    """The ``k`` highest-CPU processes per snapshot, ties broken by command.

    A rank filter over a window lets Spark keep only the top rows per snapshot in each
    task before the shuffle, so a huge process table moves at most ``k`` rows per
    snapshot and task.
    """
    w = Window.partitionBy("snapshot_id").orderBy(F.col("cpu_pct").desc(), F.col("command").asc())
    ranked = samples.where(F.col("cpu_pct").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("snapshot_id", "rank", "command", "cpu_pct")


def container_stats(lines: DataFrame) -> DataFrame:
    """CPU percent and used memory in MiB from ``cpu%,used / limit`` lines, with an error flag."""
    text = F.trim(F.col("value"))
    parts = F.split(text, ",", -1)
    cpu_text = F.trim(F.replace(parts[0], F.lit("%"), F.lit("")))
    mem_text = F.trim(F.split(F.try_element_at(parts, F.lit(2)), "/", 2)[0])
    m = F.regexp_extract(mem_text, r"^([0-9]+(?:\.[0-9]+)?)(MiB|GiB|KiB)\z", 1)
    unit = F.regexp_extract(mem_text, r"^([0-9]+(?:\.[0-9]+)?)(MiB|GiB|KiB)\z", 2)
    factor = F.when(unit == "MiB", F.lit(MIB_PER["MiB"])).when(unit == "GiB", F.lit(MIB_PER["GiB"])).when(
        unit == "KiB", F.lit(MIB_PER["KiB"]))
    mib = F.bround(m.try_cast("decimal(24,8)") * factor.cast("decimal(14,10)"), 2).cast("double")
    cpu = F.when(cpu_text.rlike(DECIMAL_TEXT), cpu_text.try_cast("double"))
    staged = lines.select("container", "sampled_at", F.when(F.size(parts) == 2, cpu).alias("_cpu"),
                          F.when((F.size(parts) == 2) & (m != ""), mib).alias("_mem"))
    bad = F.col("_cpu").isNull() | F.col("_mem").isNull()
    return staged.select("container", "sampled_at", F.when(~bad, F.col("_cpu")).alias("cpu_pct"),
                         F.when(~bad, F.col("_mem")).alias("mem_mb"), bad.alias("is_error"))
