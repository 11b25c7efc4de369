"""Jobs over tagged rows ``(seq, a, b, c, arrived)``.

``a`` is the event time in epoch milliseconds, ``c`` the tag (exact string;
null is one tag) and ``b`` the value whose distinct count is wanted.  Arrival
order is ``(arrived, seq)``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.events import utc_text
from eventloom.operators.sessions import (
    DROPPED, SESSION, SESSION_START, WATERMARK, gap_sessions, watermark_sessions,
)
from eventloom.sources.tables import read_lines, read_table, write_lines
from eventloom.streaming.replay import Replay
from eventloom.streaming.sessions import StreamingSessions, run_session_stream
from eventloom.streaming.versions import read_if_written
from eventloom.workspace import new_run_dir

TAGGED_SCHEMA = "seq BIGINT, a BIGINT, b INT, c STRING, arrived BIGINT"
ARRIVAL = ["arrived", "seq"]
SESSION_GAP_MS = 5
WATERMARK_DELAY_MS = 10
#: How late a row may be to count in the SQL query over the stream.
LATENESS_MS = 2 * 3600 * 1000
#: A time after all others, 9999-01-01.
END_MS = 253370764800000

# The SQL form of the tag session query, over a view of replayed rows that
# carries each row's session identity.
SESSION_DISTINCT_SQL = """
SELECT c, count(DISTINCT b) AS distinct_b, timestamp_millis(max(a) + {gap}) AS session_end
FROM {view}
WHERE NOT _dropped
GROUP BY c, _session_start, _segment, _sid
"""


def tagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tagged_rows", TAGGED_SCHEMA)


def distinct_b_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct b and row count per tag over the whole table."""
    return tagged_rows(spark, data_dir).groupBy("c").agg(
        F.countDistinct("b").alias("distinct_b"), F.count(F.lit(1)).alias("rows")
    )


def session_distinct_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tag 5 ms sessions over every row with exact distinct b counts."""
    rows = gap_sessions(tagged_rows(spark, data_dir), ["c"], "a", SESSION_GAP_MS)
    return rows.groupBy("c", SESSION_START).agg(
        F.timestamp_millis(F.min("a")).alias("session_start"),
        F.timestamp_millis(F.max("a") + F.lit(SESSION_GAP_MS)).alias("session_end"),
        F.countDistinct("b").alias("distinct_b"),
    ).drop(SESSION_START)


def replayed_sessions(rows: DataFrame) -> DataFrame:
    return watermark_sessions(rows, ["c"], "a", ARRIVAL, SESSION_GAP_MS, WATERMARK_DELAY_MS)


def session_distinct_counts_of(replayed: DataFrame, view: str = "tagged_sessions") -> DataFrame:
    replayed.createOrReplaceTempView(view)
    return replayed.sparkSession.sql(SESSION_DISTINCT_SQL.format(gap=SESSION_GAP_MS, view=view))


def session_distinct_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct b per tag session from one arrival-order replay, queried in SQL."""
    return session_distinct_counts_of(replayed_sessions(tagged_rows(spark, data_dir)))


# What the session jobs read of a registered stream of tagged rows.
TAGGED_STREAM_SQL = "SELECT seq, a, b, c, arrived FROM {view} WHERE a IS NOT NULL"

# Sessions of a registered stream.  Streams can't count distinct values, but can collect them.
SESSION_WINDOW_SQL = """
SELECT c, session_window.start AS session_start, session_window.end AS session_end, CAST(size(collect_set(b)) AS BIGINT) AS distinct_b
FROM {view}
GROUP BY session_window(rowtime, '{gap} milliseconds'), c
"""


def view_name(work_dir: str) -> str:
    """A name for the view of one job's stream."""
    return "tagged_" + "".join(c if c.isalnum() else "_" for c in work_dir.rsplit("/", 1)[-1])


def session_distinct_stream(rows: DataFrame, work_dir: str, slices: int = 2) -> DataFrame:
    """Tagged rows streamed in arrival order and queried in SQL, through the streaming session operator."""
    body = StreamingSessions("c STRING", "a", ARRIVAL, SESSION_GAP_MS, WATERMARK_DELAY_MS,
                             f"{work_dir}/state", f"{work_dir}/sessions", distinct_col="b")
    source = Replay(rows, "arrived", f"{work_dir}/source", slices)
    source.stream.createOrReplaceTempView(view_name(work_dir))
    stream = source.spark.sql(TAGGED_STREAM_SQL.format(view=view_name(work_dir)))
    out = run_session_stream(source, body, f"{work_dir}/checkpoint", stream)
    return out.select("c", F.size("distinct_set").cast("long").alias("distinct_b"), F.timestamp_millis("end").alias("session_end"))


def session_distinct_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct b and session end per tag session, rows streamed in arrival order."""
    return session_distinct_stream(tagged_rows(spark, data_dir), work_dir or new_run_dir(spark, "session_distinct_counts"))


def session_window_stream(rows: DataFrame, work_dir: str, slices: int = 3, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Tag sessions from one SQL query with ``session_window`` over a registered stream, while its rows arrive.

    The watermark trails by ``lateness_ms``.  A session is appended to the result once the watermark has passed its
    end, so rows that are late by less than that still count, whatever the micro-batches.  After the last row
    the stream gets one row in the far future, which closes every session and is itself never emitted.
    """
    spark = rows.sparkSession
    source = Replay(rows.select("a", "b", "c", "arrived"), "arrived", f"{work_dir}/source", slices, last_row={"a": END_MS, "arrived": END_MS})
    timed = source.stream.withColumn("rowtime", F.timestamp_millis("a")).withWatermark("rowtime", f"{lateness_ms} milliseconds")
    timed.createOrReplaceTempView(view_name(work_dir))
    sessions = spark.sql(SESSION_WINDOW_SQL.format(view=view_name(work_dir), gap=SESSION_GAP_MS))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work_dir}/sessions/batch_id={batch_id}")

    source.run_batches(append, f"{work_dir}/checkpoint", sessions)
    return read_if_written(spark, f"{work_dir}/sessions", "c STRING, session_start TIMESTAMP, session_end TIMESTAMP, distinct_b BIGINT")


def session_window_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct b per tag session from a SQL query that runs while rows arrive, rows up to two hours late included."""
    return session_window_stream(tagged_rows(spark, data_dir), work_dir or new_run_dir(spark, "session_window_counts"))


def session_distinct_counts_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """As ``session_distinct_counts`` with a HyperLogLog distinct count.

    The sessions are exact; only ``distinct_b`` is estimated, with relative
    standard deviation ``rsd``, which keeps the per-session state bounded.
    A sketch holds a short list while a session has few values, so many small sessions take little memory.
    """
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))  # as a power of two
    kept = replayed_sessions(tagged_rows(spark, data_dir)).where(~F.col(DROPPED))
    return kept.groupBy("c", *SESSION).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("b", registers)), F.lit(0)).cast("long").alias("distinct_b"),
        F.timestamp_millis(F.max("a") + F.lit(SESSION_GAP_MS)).alias("session_end"),
    ).drop(*SESSION)


def late_tagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged rows behind the 10 ms watermark, and whether the session job drops them."""
    replayed = replayed_sessions(tagged_rows(spark, data_dir))
    behind = replayed.where(F.col(WATERMARK).isNotNull() & (F.col("a") <= F.col(WATERMARK)))
    return behind.select("seq", "c", "a", F.col(WATERMARK).alias("watermark"), F.col(DROPPED).alias("dropped"))


def session_end_text(ts):
    """``yyyy-MM-dd HH:mm:ss`` in UTC, a dot, and the milliseconds without trailing zeros."""
    millis = F.pmod(F.unix_millis(ts), F.lit(1000))
    frac = F.when(millis == 0, F.lit("0")).otherwise(F.rtrim(F.lpad(millis.cast("string"), 3, "0"), F.lit("0")))
    return F.concat(utc_text(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("."), frac)


def session_distinct_print(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One line ``tag,distinct_b,session_end`` per tag session, written and read back."""
    out_dir = out_dir or new_run_dir(spark, "session_distinct_print")
    sessions = session_distinct_counts(spark, data_dir)
    line = F.concat_ws(
        ",", F.coalesce(F.col("c"), F.lit("null")), F.col("distinct_b").cast("string"), session_end_text(F.col("session_end"))
    )
    write_lines(sessions.select(line.alias("line")), f"{out_dir}/lines")
    return read_lines(spark, f"{out_dir}/lines")
