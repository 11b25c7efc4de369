"""Late-row reports: rows whose event time is behind the watermark on arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.operators.ordered import ScanSpec, ordered_scan


def late_rows(df: DataFrame, time: str, arrival: str, delay: int) -> DataFrame:
    """Rows with ``time <= watermark``, the watermark being max(time) over rows
    with a smaller ``arrival`` minus ``delay``; rows with equal ``arrival``
    arrive together.  Adds ``watermark``; rows with no earlier arrival are
    never late.
    """
    scanned = ordered_scan(df, [], [arrival], ScanSpec(max_col=time, max_ties="range"))
    marked = scanned.withColumn("watermark", F.col("_prior_max") - F.lit(delay)).drop("_prior_max", "_pos")
    return marked.where(F.col("watermark").isNotNull() & (F.col(time) <= F.col("watermark")))
