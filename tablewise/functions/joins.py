"""Joins with a table that is usually, but not surely, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.storage import stored

#: Rows of a few numbers each that may be broadcast.
BROADCAST_ROWS = 500_000


def join_few(rows: DataFrame, few: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """Join without a shuffle of ``rows`` as long as ``few``, which is counted
    first, has at most ``BROADCAST_ROWS`` rows; else by a shuffle of both."""
    few = stored(few)
    return rows.join(F.broadcast(few) if few.count() <= BROADCAST_ROWS else few, key, how)
