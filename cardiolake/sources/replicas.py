"""Reading from replicated stores, falling back in order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def read_with_fallback(readers: Sequence[tuple[str, Callable[[], DataFrame]]]) -> DataFrame:
    """Rows of the first replica that can be read, with a ``replica`` column naming it.

    A DataFrame is lazy, so a replica counts as readable only once all its rows have been
    scanned: a failure in the middle moves on to the next replica. Nothing is kept in memory;
    the rows are read again when they are used. An empty replica is a success. If every replica
    fails, the last error is raised.
    """
    last_error: Exception | None = None
    for name, reader in readers:
        try:
            df = reader().withColumn("replica", F.lit(name))
            df.write.format("noop").mode("overwrite").save()
            return df
        except Exception as exc:
            log.warning("replica %s unreadable: %s", name, exc)
            last_error = exc
    raise RuntimeError("no replica could be read") from last_error
