"""ISO-8601 instant parsing with a strict shape guard.

Spark's string-to-timestamp cast is lenient (it accepts a bare year or a bare time of
day), so every parse first checks the text shape and only then casts. Text without an
offset is read as UTC whatever the session time zone, and dates, hours and rendered
ISO text are computed in UTC as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T', time, optional fraction, then optional Z or +-HH:MM.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
# The same shape with the offset required.
ISO_INSTANT_WITH_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_iso_instant(text: Column, require_offset: bool = False) -> Column:
    """The instant named by ``text``, or NULL when the shape or the date is invalid."""
    if require_offset:
        return F.when(text.rlike(ISO_INSTANT_WITH_OFFSET), text.try_cast("timestamp"))
    utc_text = F.when(text.rlike(ISO_INSTANT_WITH_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), utc_text.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def _as_utc_wall_clock(ts: Column) -> Column:
    # date_format renders in the session zone; shifting by that zone's offset makes the
    # rendered fields the UTC wall clock.
    return F.to_utc_timestamp(ts, F.current_timezone())


def to_millis(ts: Column) -> Column:
    """Truncate a timestamp to whole milliseconds."""
    return F.date_trunc("millisecond", ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def iso_utc_micros(ts: Column) -> Column:
    """Render as ``2026-03-04T10:15:30.123456+00:00``."""
    return F.concat(F.date_format(_as_utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def iso_utc_millis(ts: Column) -> Column:
    """Render as ``2026-03-04T10:15:30.123+00:00``."""
    return F.concat(F.date_format(_as_utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("+00:00"))
