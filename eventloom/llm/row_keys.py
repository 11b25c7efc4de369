"""Keys for rows whose ids may be missing or shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.workspace import new_run_dir


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``(row, doc)``: the rows of ``docs``, each with a key of its own, stored so that every pass sees the same keys."""
    keyed = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    folder = new_run_dir(docs.sparkSession, "rows")
    keyed.write.parquet(folder)
    return docs.sparkSession.read.schema(keyed.schema).parquet(folder)
