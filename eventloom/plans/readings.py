"""Jobs over keyed readings ``(seq, key, t, value, arrived)``.

Arrival order is ``(arrived, seq)``; event time ``t`` is in epoch
milliseconds.  Keys are exact strings and a null key is one key.  Sums are
64-bit, so values near 2^31 do not wrap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators import running
from eventloom.operators.changes import apply_changes, table_changes
from eventloom.operators.ordered import ScanSpec, ordered_scan
from eventloom.operators.sessions import (
    DROPPED, SESSION, SESSION_START, WATERMARK, gap_sessions, watermark_sessions,
)
from eventloom.sources.tables import labelled, read_lines, read_table, write_lines
from eventloom.streaming.replay import Replay
from eventloom.streaming.runner import stateful_scan_job, upsert_job
from eventloom.streaming.sessions import StreamingSessions, run_session_stream
from eventloom.streaming.versions import Versions, read_if_written
from eventloom.workspace import new_run_dir

READINGS_SCHEMA = "seq BIGINT, key STRING, t BIGINT, value INT, arrived BIGINT"
ARRIVAL = ["arrived", "seq"]
SESSION_GAP_MS = 3
WATERMARK_DELAY_MS = 1


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_readings", READINGS_SCHEMA)


def running_value_sum_of(rows: DataFrame) -> DataFrame:
    scanned = running.running_sum(rows, ["key"], ARRIVAL, "value")
    return scanned.select("seq", "key", F.col("_sum").alias("running_sum"))


def count_window_value_sum_of(rows: DataFrame, size: int, slide: int) -> DataFrame:
    fired = running.count_window_sum(rows, ["key"], ARRIVAL, "value", size, slide)
    return fired.select("seq", "key", F.col("_window_sum").alias("window_sum"))


def count_window_value_sum_5_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key count window of size 5 firing every third reading."""
    return count_window_value_sum_of(readings(spark, data_dir), 5, 3)


def running_value_changelog_of(rows: DataFrame) -> DataFrame:
    scanned = running.running_sum(rows, ["key"], ARRIVAL, "value")
    log = running.sum_changelog(scanned, "value")
    return log.select("seq", "key", "is_add", F.col("_value").alias("value_sum"))


def reading_totals(rows: DataFrame) -> DataFrame:
    """Totals per key: value_sum (64-bit) and readings."""
    return rows.groupBy("key").agg(
        F.sum(F.col("value").cast("long")).alias("value_sum"), F.count(F.lit(1)).alias("readings")
    )


def session_sums_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key 3 ms sessions over every reading, ignoring arrival and lateness."""
    rows = gap_sessions(readings(spark, data_dir), ["key"], "t", SESSION_GAP_MS)
    return rows.groupBy("key", SESSION_START).agg(
        F.min("t").alias("session_start"),
        (F.max("t") + F.lit(SESSION_GAP_MS)).alias("session_end"),
        F.sum(F.col("value").cast("long")).alias("value_sum"),
        F.count(F.lit(1)).alias("readings"),
    ).drop(SESSION_START)


def replayed_sessions(rows: DataFrame) -> DataFrame:
    """Readings replayed in arrival order with the 1 ms watermark and 3 ms gap."""
    return watermark_sessions(rows, ["key"], "t", ARRIVAL, SESSION_GAP_MS, WATERMARK_DELAY_MS)


def session_sums_of(replayed: DataFrame) -> DataFrame:
    kept = replayed.where(~F.col(DROPPED))
    return kept.groupBy("key", *SESSION).agg(
        F.min("t").alias("session_start"),
        (F.max("t") + F.lit(SESSION_GAP_MS)).alias("session_end"),
        F.sum(F.col("value").cast("long")).alias("value_sum"),
    ).drop(*SESSION)


def session_sums_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session sums from one arrival-order replay of the whole table."""
    return session_sums_of(replayed_sessions(readings(spark, data_dir)))


SESSION_SUMS_SCHEMA = "key STRING, session_start BIGINT, session_end BIGINT, value_sum BIGINT"


def sessions_streamed(rows: DataFrame, work_dir: str, slices: int = 2, label: str | None = "sessions") -> DataFrame:
    """Readings streamed in arrival order through the streaming session operator.

    With a ``label`` the sessions are also printed as ``label> (key,sum)`` lines.
    """
    body = StreamingSessions("key STRING", "t", ARRIVAL, SESSION_GAP_MS, WATERMARK_DELAY_MS,
                             f"{work_dir}/state", f"{work_dir}/sessions", sum_col="value")
    out = run_session_stream(Replay(rows, "arrived", f"{work_dir}/source", slices), body, f"{work_dir}/checkpoint")
    sessions = out.select("key", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "value_sum")
    if label is not None:
        write_lines(sessions.select(labelled(label, F.col("key"), F.col("value_sum")).alias("line")), f"{work_dir}/print")
    return sessions


def session_sums(spark: SparkSession, data_dir: str, work_dir: str | None = None, label: str | None = "sessions") -> DataFrame:
    """Session sums per key, readings streamed in arrival order, late rows dropped, all closed at the end."""
    return sessions_streamed(readings(spark, data_dir), work_dir or new_run_dir(spark, "session_sums"), label=label)


def session_sums_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Session sums from many small micro-batches, most of which leave sessions open for the next."""
    return sessions_streamed(readings(spark, data_dir), work_dir or new_run_dir(spark, "session_sums_stream"), slices=5, label=None)


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrive behind the watermark, and whether the session job drops them."""
    replayed = replayed_sessions(readings(spark, data_dir))
    behind = replayed.where(F.col(WATERMARK).isNotNull() & (F.col("t") <= F.col(WATERMARK)))
    return behind.select("seq", "key", "t", F.col(WATERMARK).alias("watermark"), F.col(DROPPED).alias("dropped"))


def watermark_delay_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each possible watermark delay would cost: how many readings need it, and how many would still be behind."""
    rows = ordered_scan(readings(spark, data_dir).select("seq", "t", "arrived"), [], ARRIVAL, ScanSpec(max_col="t"))
    needed = F.greatest(F.col("_prior_max") - F.col("t") + 1, F.lit(0))
    delays = rows.groupBy(needed.cast("long").alias("delay_ms")).agg(F.count("*").alias("readings"))
    # Readings that need a longer delay are those before a row in descending order.
    summed = ordered_scan(delays.withColumn("_down", -F.col("delay_ms")), [], ["_down"], ScanSpec(sum_col="readings"))
    return summed.select("delay_ms", "readings", (F.col("_sum") - F.col("readings")).alias("behind"))


def readings_sessions_labelled_print(
    spark: SparkSession, data_dir: str, label: str = "sessions", out_dir: str | None = None
) -> DataFrame:
    """Session sums printed as ``label> (key,sum)`` lines, written and read back."""
    out_dir = out_dir or new_run_dir(spark, "readings_sessions_print")
    sessions = session_sums(spark, data_dir, label=None)
    write_lines(sessions.select(labelled(label, F.col("key"), F.col("value_sum")).alias("line")), f"{out_dir}/lines")
    return read_lines(spark, f"{out_dir}/lines")


# ------------------------------------------------------------ streaming jobs

def _streamed_scan(spark, data_dir, job, work_dir, scan, emit, out_schema, label=None, fields=None):
    work_dir = work_dir or new_run_dir(spark, job)
    body = dict(keys=["key"], prepare=lambda b: b, scan=scan, emit=emit)
    if label:
        body.update(print_dir=f"{work_dir}/print",
                    print_line=lambda r: r.select(labelled(label, *[F.col(c) for c in fields]).alias("value")))
    return stateful_scan_job(readings(spark, data_dir), "arrived", body, out_schema, work_dir)


def running_value_sum(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-key running sum of value, readings streamed in arrival order."""
    return _streamed_scan(
        spark, data_dir, "running_value_sum", work_dir,
        lambda rows, init: running.running_sum(rows, ["key"], ARRIVAL, "value", init=init, with_state=True),
        lambda out: out.select("seq", "key", F.col("_sum").alias("running_sum")),
        "seq BIGINT, key STRING, running_sum BIGINT", label="running", fields=["key", "running_sum"],
    )


def count_window_value_sum(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-key count window of size 2, slide 1, readings streamed in arrival order."""
    return _streamed_scan(
        spark, data_dir, "count_window_value_sum", work_dir,
        lambda rows, init: running.count_window_sum(rows, ["key"], ARRIVAL, "value", 2, 1, init=init, with_state=True),
        lambda out: out.select("seq", "key", F.col("_window_sum").alias("window_sum")),
        "seq BIGINT, key STRING, window_sum BIGINT",
    )


def running_value_changelog(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Retraction changelog of the per-key sum as an insert-only stream."""
    return _streamed_scan(
        spark, data_dir, "running_value_changelog", work_dir,
        lambda rows, init: running.running_sum(rows, ["key"], ARRIVAL, "value", init=init, with_state=True),
        lambda out: running.sum_changelog(out, "value").select(
            "seq", "key", "is_add", F.col("_value").alias("value_sum")),
        "seq BIGINT, key STRING, is_add BOOLEAN, value_sum BIGINT",
    )


def reading_totals_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-key totals merged batch by batch into a stored table keyed by key."""
    return upsert_job(readings(spark, data_dir), "arrived", ["key"], reading_totals, "key STRING, value_sum BIGINT, readings BIGINT",
                      work_dir or new_run_dir(spark, "reading_totals_upsert"))


class MergeSessions(StreamingSessions):
    """``foreachBatch`` body that also merges the sessions each batch closes into a stored table.

    The table is keyed by key and session end; a session that is already there stays as it is.
    """

    def __init__(self, work_dir: str):
        super().__init__("key STRING", "t", ARRIVAL, SESSION_GAP_MS, WATERMARK_DELAY_MS, f"{work_dir}/state", f"{work_dir}/closed", sum_col="value")
        self.table = Versions(f"{work_dir}/table", SESSION_SUMS_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        closed = read_if_written(batch.sparkSession, f"{self.out_dir}/batch_id={batch_id}", self.schema)
        self.merge(closed, batch_id)

    def merge(self, closed: DataFrame, batch_id: int) -> None:
        new = closed.select("key", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "value_sum")
        both = self.table.before(closed.sparkSession, batch_id).withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
        rest = F.min_by(F.struct("session_start", "value_sum"), "_new").alias("_kept")
        merged = both.groupBy("key", "session_end").agg(rest)
        self.table.write(merged.select("key", "_kept.session_start", "session_end", "_kept.value_sum"), batch_id)


def session_sums_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Closed sessions merged into a stored table as soon as the watermark closes them."""
    work_dir = work_dir or new_run_dir(spark, "session_sums_upsert")
    body = MergeSessions(work_dir)
    Replay(readings(spark, data_dir), "arrived", f"{work_dir}/source", 3).run_batches(body, f"{work_dir}/checkpoint")
    stored = body.table.latest(spark)
    still_open = body.open.latest(spark).select("key", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "value_sum")
    return stored.unionByName(still_open)


def session_sums_corrections(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Changes that turn the streamed sessions into the complete ones, also applied to the stored table.

    The streamed sessions miss late readings.  They are stored in ``<work_dir>/corrected/v=0``, and with the
    changes applied in ``v=1``.
    """
    work_dir = work_dir or new_run_dir(spark, "session_sums_corrections")
    stored = Versions(f"{work_dir}/corrected", SESSION_SUMS_SCHEMA)
    stored.write(sessions_streamed(readings(spark, data_dir), work_dir, label=None), 0)
    changes = table_changes(stored.before(spark, 1), session_sums_all_rows(spark, data_dir).drop("readings"))
    changes.write.mode("overwrite").parquet(f"{work_dir}/changes")
    changes = spark.read.parquet(f"{work_dir}/changes")
    stored.write(apply_changes(stored.before(spark, 1), changes), 1)
    return changes


class _SliceSink:
    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("rowtime", F.timestamp_millis("t")).withColumn("micro_batch", F.lit(batch_id)) \
            .write.mode("overwrite").parquet(f"{self.out_dir}/batch_id={batch_id}")


def reading_replay(spark: SparkSession, data_dir: str, slices: int = 8, work_dir: str | None = None) -> DataFrame:
    """Keyed readings replayed as an ordered stream, one arrival slice per micro-batch.

    Each row comes back with its event time ``rowtime`` and the number of the
    micro-batch that delivered it; every row of batch n arrived before every
    row of batch n + 1.
    """
    work_dir = work_dir or new_run_dir(spark, "reading_replay")
    Replay(readings(spark, data_dir), "arrived", f"{work_dir}/source", slices).run_batches(_SliceSink(f"{work_dir}/out"), f"{work_dir}/checkpoint")
    return read_if_written(spark, f"{work_dir}/out", f"{READINGS_SCHEMA}, rowtime TIMESTAMP, micro_batch INT")
