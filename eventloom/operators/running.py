"""Per-record running results in a given order: totals, count windows, changelogs.

These operators emit one result per input row, as a keyed stream does when
every record updates its key's aggregate.  All are built on
``ordered_scan`` and accept the carry state of earlier input, which is how the
streaming runner keeps them exact across micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.operators.ordered import ScanSpec, ordered_scan, window_total


def running_count(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *, init=None, with_state=False, blocks=None, block=None, cut=None
):
    """Add ``_pos``: the 1-based position of each row within its key."""
    return ordered_scan(df, keys, order, ScanSpec(), init=init, with_state=with_state, blocks=blocks, block=block, cut=cut)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, *, init=None, with_state=False, blocks=None):
    """Add ``_pos`` and ``_sum``: the sum of non-null ``value`` up to each row (64-bit)."""
    return ordered_scan(
        df.withColumn(value, F.col(value).cast("long")), keys, order, ScanSpec(sum_col=value),
        init=init, with_state=with_state, blocks=blocks,
    )


def count_window_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, size: int, slide: int,
    *, init=None, with_state=False, blocks=None, block=None, cut=None,
):
    """Fire a count window at every ``slide``-th row of a key.

    A firing row gets ``_window_sum``: the sum of non-null ``value`` over the
    last ``min(size, position)`` rows of its key (null if all are null).  Only
    firing rows are returned.
    """
    scanned = ordered_scan(
        df, keys, order, ScanSpec(tail_col=value, tail=size), init=init, with_state=with_state, blocks=blocks,
        block=block, cut=cut,
    )
    rows, state = scanned if with_state else (scanned, None)
    fired = rows.where(F.col("_pos") % F.lit(slide) == 0).withColumn("_window_sum", window_total(F.col("_window")))
    fired = fired.drop("_window")
    return (fired, state) if with_state else fired


def count_changelog(scanned: DataFrame) -> DataFrame:
    """Retraction changelog of a running count (``_pos`` from ``running_count``).

    Each row moves its key's count from n-1 to n: a withdrawal
    ``(false, n-1)`` unless n = 1, then an addition ``(true, n)``; the value
    is in ``_value``.
    """
    changes = F.when(
        F.col("_pos") > 1,
        F.array(
            F.struct(F.lit(False).alias("is_add"), (F.col("_pos") - 1).alias("_value")),
            F.struct(F.lit(True).alias("is_add"), F.col("_pos").alias("_value")),
        ),
    ).otherwise(F.array(F.struct(F.lit(True).alias("is_add"), F.col("_pos").alias("_value"))))
    others = [c for c in scanned.columns if c not in ("_pos",)]
    return scanned.select(*others, F.inline(changes))


def sum_changelog(scanned: DataFrame, value: str) -> DataFrame:
    """Retraction changelog of a running sum (``_pos``, ``_sum`` from ``running_sum``).

    Each row changes its key's total from s to s + value: a withdrawal
    ``(false, s)`` unless it is the key's first row, then an addition
    ``(true, s + value)``; the total is in ``_value``.
    """
    previous = F.col("_sum") - F.coalesce(F.col(value), F.lit(0))
    changes = F.when(
        F.col("_pos") > 1,
        F.array(
            F.struct(F.lit(False).alias("is_add"), previous.alias("_value")),
            F.struct(F.lit(True).alias("is_add"), F.col("_sum").alias("_value")),
        ),
    ).otherwise(F.array(F.struct(F.lit(True).alias("is_add"), F.col("_sum").alias("_value"))))
    others = [c for c in scanned.columns if c not in ("_pos", "_sum")]
    return scanned.select(*others, F.inline(changes))
