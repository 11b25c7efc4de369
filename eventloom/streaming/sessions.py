"""Watermark sessions as a streaming query.

``StreamingSessions`` is a ``foreachBatch`` body that applies the per-row
session rules of ``eventloom.operators.sessions.watermark_sessions`` across
micro-batches.  Between batches it keeps the watermark and the sessions still open, with
their partial aggregates, so its state grows neither with the rows nor with the keys seen.
Sessions that the batch's final watermark has closed are appended to the result.  ``flush`` emits
those still open at the end of the input.  Every write overwrites its own batch folder, so a
repeated batch counts once, and the results do not depend on how the input is cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.operators.sessions import DROPPED, SESSION, STATE_ROW, watermark_sessions
from eventloom.streaming.replay import Replay
from eventloom.streaming.versions import Versions, read_if_written


class StreamingSessions:
    """``foreachBatch`` body for sessions with a per-row watermark.

    A session has the keys, ``start``, ``end`` and ``rows``; ``value_sum``, the 64-bit sum of ``sum_col``, and
    ``distinct_set``, the distinct values of ``distinct_col``, if these are given.
    """

    def __init__(self, key_schema: str, time: str, arrival: Sequence[str], gap: int, delay: int, state_dir: str, out_dir: str,
                 sum_col: str | None = None, distinct_col: str | None = None, distinct_type: str = "int"):
        self.keys = T.StructType.fromDDL(key_schema).fieldNames()
        self.time = time
        self.arrival = list(arrival)
        self.gap = gap
        self.delay = delay
        self.sum_col = sum_col
        self.distinct_col = distinct_col
        self.schema = f"{key_schema}, start BIGINT, end BIGINT, rows BIGINT"
        self.schema += ", value_sum BIGINT" if sum_col else ""
        self.schema += f", distinct_set ARRAY<{distinct_type}>" if distinct_col else ""
        self.open = Versions(f"{state_dir}/open", self.schema)
        self.mark = Versions(f"{state_dir}/mark", "mark BIGINT")
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = {self.time, *self.keys, *self.arrival, self.sum_col, self.distinct_col} - {None}
        rows = batch.select(*sorted(columns)).persist()
        known = self.mark.before(spark, batch_id).first()
        mark = known["mark"] if known else None
        carried = self.open.before(spark, batch_id).withColumnsRenamed({"start": "_start", "end": "_end"}) if mark is not None else None
        sessions = self.aggregate(watermark_sessions(
            rows, self.keys, self.time, self.arrival, self.gap, self.delay, mark=mark, carried=carried)).persist()

        latest = rows.agg(F.max(F.col(self.time) - self.delay)).first()[0]
        after = max((m for m in (mark, latest) if m is not None), default=None)
        ended = F.coalesce(F.col("end") - 1 <= F.lit(after).cast("long"), F.lit(False))
        sessions.where(ended).write.mode("overwrite").parquet(f"{self.out_dir}/batch_id={batch_id}")
        self.open.write(sessions.where(~ended), batch_id)
        self.mark.write(spark.createDataFrame([(after,)], self.mark.schema), batch_id)
        sessions.unpersist()
        rows.unpersist()

    def aggregate(self, assigned: DataFrame) -> DataFrame:
        """Sessions from their rows and from carried sessions, which hold partial aggregates."""
        if STATE_ROW not in assigned.columns:
            assigned = assigned.withColumns({STATE_ROW: F.lit(False), "_start": F.lit(None), "_end": F.lit(None), "rows": F.lit(None)})
        is_carried, t = F.coalesce(F.col(STATE_ROW), F.lit(False)), F.col(self.time)
        aggregates = [
            F.min(t).alias("start"), F.max(F.when(is_carried, F.col("_end")).otherwise(t + self.gap)).alias("end"),
            F.sum(F.when(is_carried, F.col("rows")).otherwise(1)).cast("long").alias("rows")]
        for name, column in (("value_sum", self.sum_col), ("distinct_set", self.distinct_col)):
            held = F.col(name) if name in assigned.columns else None
            if column and name == "value_sum":
                own = F.col(column).cast("long")
                aggregates.append(F.sum(own if held is None else F.when(is_carried, held).otherwise(own)).alias(name))
            elif column:
                # A set has no more elements than there are distinct values; few sessions are carried.
                own = F.collect_set(column)
                aggregates.append((own if held is None else F.array_union(own, F.flatten(F.collect_list(held)))).alias(name))
        kept = assigned.where(~F.col(DROPPED)).groupBy(*self.keys, *SESSION).agg(*aggregates).drop(*SESSION)
        return kept.select(*T.StructType.fromDDL(self.schema).fieldNames())

    def flush(self, spark: SparkSession) -> None:
        """Emit every session still open after the last batch (end of input)."""
        self.open.latest(spark).write.mode("overwrite").parquet(f"{self.out_dir}/batch_id=end")


def run_session_stream(source: Replay, body: StreamingSessions, checkpoint: str, stream: DataFrame | None = None) -> DataFrame:
    """Run the session stream to the end of its input, close everything, return all sessions."""
    source.run_batches(body, checkpoint, stream)
    body.flush(source.spark)
    return read_if_written(source.spark, body.out_dir, body.schema)
