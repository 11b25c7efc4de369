"""Differences between two versions of a table, as changes that can be applied any number of times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Where a row comes from.  These are numbers, since rows can't be aggregated by hash if texts are compared.
OLD, NEW = 0, 1
ADDED, TABLE, WITHDRAWN = 0, 1, 2


def _marked(rows: DataFrame, columns: list[str], origin: int) -> DataFrame:
    return rows.select(*columns, F.lit(origin).alias("_from"))


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``is_add`` false for every row of ``old`` that is not in ``new``, true for every row of ``new`` not in ``old``.

    Rows are equal if all columns are, nulls included; neither table should hold a row twice.  One aggregate over
    whole rows compares them, so no column has to be a key and no key can be hot.
    """
    columns = old.columns
    both = _marked(old, columns, OLD).unionByName(_marked(new, columns, NEW))
    sides = both.groupBy(*columns).agg(F.min("_from").alias("_least"), F.max("_from").alias("_most"))
    return sides.where("_least = _most").select((F.col("_least") == NEW).alias("is_add"), *columns)


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` without the rows that ``changes`` withdraw and with those they add.

    A row to add that is there already stays once, so applying changes again changes nothing.
    """
    columns = table.columns
    state = F.when(F.col("is_add"), ADDED).otherwise(WITHDRAWN)
    both = _marked(table, columns, TABLE).unionByName(changes.select(*columns, state.alias("_from")))
    sides = both.groupBy(*columns).agg(F.min("_from").alias("_least"), F.max("_from").alias("_most"))
    return sides.where((F.col("_least") == ADDED) | (F.col("_most") == TABLE)).select(*columns)
