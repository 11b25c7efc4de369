"""Joins that send one side to every executor only after counting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Narrow rows that an executor can hold several times over.
MOST_BROADCAST_ROWS = 1_000_000


def is_small(keys: DataFrame) -> bool:
    """Whether ``keys`` has at most a million rows.  They are counted, so they should be cheap to read."""
    return keys.limit(MOST_BROADCAST_ROWS + 1).count() <= MOST_BROADCAST_ROWS


def if_small(keys: DataFrame) -> DataFrame:
    """``keys`` marked for broadcast if it has at most a million rows; else left to a shuffled join.

    ``keys`` is counted, so it should be cheap to read, and hold a few narrow columns.
    """
    return F.broadcast(keys) if is_small(keys) else keys
