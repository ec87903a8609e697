"""File sinks: headered CSV and plain text, with the written row count observed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", report_name: str | None = None, **options) -> int:
    """Write a headered CSV without an index and return the number of rows written.

    The count is an observed metric of the write itself, so the data is read once.
    """
    obs = Observation(report_name or "rows_written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **options).csv(path)
    rows = int(obs.get["rows"])
    log.info("wrote %d rows to %s", rows, path)
    return rows


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> int:
    """Write one column as text lines and return the number of lines written."""
    obs = Observation("lines_written")
    df.select(column).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).text(path)
    return int(obs.get["rows"])
