"""Joins of a large table with one whose size is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most this many rows of ids and short arrays are sent to every executor.
MOST_ROWS = 2_000_000


def small_side(written: DataFrame) -> DataFrame:
    """Send a written table to all tasks if it has few rows, so that the other side stays in place.

    A larger table is joined by a shuffle of both sides, with the same result.
    """
    return F.broadcast(written) if written.count() <= MOST_ROWS else written
