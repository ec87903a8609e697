"""Order-dependent operators that stay parallel when one key is hot.

A window partitioned only by an entity key (a bed, a consumer, a log file) sends all
rows of that key to one task; if one key holds a third of the data, that task holds a
third of the job. These helpers split every key into time buckets, run the window per
``(key, bucket)`` and then stitch the bucket edges through a small per-bucket summary,
whose size is ``keys x buckets`` rather than rows. The join back is on
``(key, bucket)``, so it is just as evenly spread as the window.

Keys must be non-null; order columns must make the order total within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_seq_bucket"
DEFAULT_BUCKET_SECONDS = 3600


def _with_bucket(df: DataFrame, ts: str, bucket_seconds: int) -> DataFrame:
    width = int(bucket_seconds) * 1_000_000
    return df.withColumn(BUCKET, F.floor(F.unix_micros(F.col(ts)) / F.lit(width)).cast("long"))


def _order(ts: str, tiebreak: Sequence[str]) -> list[Column]:
    return [F.col(ts)] + [F.col(c) for c in tiebreak]


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    cols: Sequence[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>``: the previous and next row's values within the key.

    Rows are ordered by ``ts`` then ``tiebreak``. The first row of a key has NULL
    ``prev_*`` columns, the last NULL ``next_*`` columns.
    """
    keys = list(keys)
    b = _with_bucket(df, ts, bucket_seconds)
    order = _order(ts, tiebreak)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    inner = b.select(
        "*",
        F.lag(F.lit(True)).over(w).isNull().alias("_is_first"),
        F.lead(F.lit(True)).over(w).isNull().alias("_is_last"),
        *[F.lag(c).over(w).alias(f"_pv_{c}") for c in cols],
        *[F.lead(c).over(w).alias(f"_nx_{c}") for c in cols],
    )
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*order)
    summary = b.groupBy(*keys, BUCKET).agg(F.min_by(row, rank).alias("_first"), F.max_by(row, rank).alias("_last"))
    ws = Window.partitionBy(*keys).orderBy(BUCKET)
    summary = summary.select(
        *keys, BUCKET,
        F.lag("_last").over(ws).alias("_prev_last"),
        F.lead("_first").over(ws).alias("_next_first"),
    )
    joined = inner.join(summary, on=[*keys, BUCKET], how="left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(F.col("_is_first"), F.col("_prev_last")[c]).otherwise(F.col(f"_pv_{c}")).alias(f"prev_{c}") for c in cols],
        *[F.when(F.col("_is_last"), F.col("_next_first")[c]).otherwise(F.col(f"_nx_{c}")).alias(f"next_{c}") for c in cols],
    )
    return out


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    name: str = "pos",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add the 1-based position of each row within its key, in ``ts``/``tiebreak`` order."""
    keys = list(keys)
    b = _with_bucket(df, ts, bucket_seconds)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*_order(ts, tiebreak))
    inner = b.withColumn("_rn", F.row_number().over(w))
    counts = b.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    ws = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*keys, BUCKET, F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_before"))
    joined = inner.join(counts, on=[*keys, BUCKET], how="left")
    return joined.select(*[F.col(c) for c in df.columns], (F.col("_before") + F.col("_rn")).cast("int").alias(name))


def with_line_position(lines: DataFrame, name: str = "pos", chunk_lines: int = 100_000) -> DataFrame:
    """Add each line's position over all files, from 0, by ``file_name`` and ``line_no``.

    Lines are numbered within chunks of their file. What comes before a chunk is a prefix sum over the
    chunks of its file, and one over whole files, so only a row per file passes one task.
    """
    b = lines.withColumn(BUCKET, F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long"))
    inner = b.withColumn("_rn", F.row_number().over(Window.partitionBy("file_name", BUCKET).orderBy("line_no")))
    chunks = b.groupBy("file_name", BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    earlier = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = chunks.groupBy("file_name").agg(F.sum("_n").alias("_n")).select("file_name", earlier(Window.orderBy("file_name")).alias("_files"))
    chunks = chunks.select("file_name", BUCKET, earlier(Window.partitionBy("file_name").orderBy(BUCKET)).alias("_chunks"))
    joined = inner.join(chunks, ["file_name", BUCKET]).join(files, "file_name")
    return joined.select(*[F.col(c) for c in lines.columns], (F.col("_files") + F.col("_chunks") + F.col("_rn") - 1).alias(name))


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    cols: Sequence[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    suffix: str = "_ff",
) -> DataFrame:
    """Add ``<c><suffix>``: the last non-null value of ``c`` at or before each row."""
    keys = list(keys)
    b = _with_bucket(df, ts, bucket_seconds)
    order = _order(ts, tiebreak)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = b.select("*", *[F.last(c, ignorenulls=True).over(w).alias(f"_in_{c}") for c in cols])
    rank = F.struct(*order)
    summary = b.groupBy(*keys, BUCKET).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), rank)).alias(f"_bl_{c}") for c in cols]
    )
    ws = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, BUCKET, *[F.last(f"_bl_{c}", ignorenulls=True).over(ws).alias(f"_cr_{c}") for c in cols])
    joined = inner.join(summary, on=[*keys, BUCKET], how="left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.coalesce(F.col(f"_in_{c}"), F.col(f"_cr_{c}")).alias(f"{c}{suffix}") for c in cols],
    )


def with_running_count(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    counted: Column,
    name: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add how many rows of the key, up to and including each row, satisfy ``counted``."""
    keys = list(keys)
    b = _with_bucket(df, ts, bucket_seconds).withColumn("_hit", F.coalesce(counted, F.lit(False)).cast("long"))
    w = Window.partitionBy(*keys, BUCKET).orderBy(*_order(ts, tiebreak)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = b.withColumn("_in", F.sum("_hit").over(w))
    hits = b.groupBy(*keys, BUCKET).agg(F.sum("_hit").alias("_n"))
    ws = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    hits = hits.select(*keys, BUCKET, F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_before"))
    joined = inner.join(hits, on=[*keys, BUCKET], how="left")
    return joined.select(*[F.col(c) for c in df.columns], (F.col("_before") + F.col("_in")).alias(name))


def with_running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str, width: int) -> DataFrame:
    """Add the sum of ``value`` over the rows of the key up to and including each row.

    ``order`` is a whole-number column whose values are distinct within a key; each window
    covers ``width`` of them.
    """
    keys = list(keys)
    b = df.withColumn(BUCKET, F.floor(F.col(order) / F.lit(int(width))).cast("long"))
    w = Window.partitionBy(*keys, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = b.withColumn("_in", F.sum(value).over(w))
    ws = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    totals = b.groupBy(*keys, BUCKET).agg(F.sum(value).alias("_n"))
    totals = totals.select(*keys, BUCKET, F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_before"))
    joined = inner.join(totals, on=[*keys, BUCKET])
    return joined.select(*[F.col(c) for c in df.columns], (F.col("_before") + F.col("_in")).alias(name))
