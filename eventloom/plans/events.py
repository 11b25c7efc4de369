"""Jobs over the shared ``events`` table.

``cents`` is ``value * 100`` rounded half away from zero as a 64-bit integer,
which keeps sums exact.  ``ts`` is a wall-clock timestamp read as UTC and
truncated to milliseconds.  A null ``user_id`` is one user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.events import epoch_micros_ntz, epoch_millis_floor
from eventloom.operators import running
from eventloom.operators.sessions import SESSION_START, gap_sessions
from eventloom.sources.tables import read_table
from eventloom.sources.topics import publish_text_stream, stream_topic_folder
from eventloom.streaming.once import EachOnce
from eventloom.streaming.replay import start_batches
from eventloom.streaming.versions import read_if_written
from eventloom.workspace import new_run_dir

ORDER = ["event_id", "ts", "cents"]
SESSION_GAP_MS = 6 * 3600 * 1000


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """events with ``cents`` and ``ts_ms`` (epoch milliseconds, UTC, rounded down)."""
    df = read_table(spark, data_dir, "events").select("event_id", "ts", "user_id", "event_type", "value")
    return df.withColumn("cents", F.round(F.col("value") * F.lit(100)).cast("long")).withColumn(
        "ts_ms", epoch_millis_floor(epoch_micros_ntz("ts"))
    )


def events_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of cents per user in (event_id, ts, cents) order."""
    scanned = running.running_sum(events(spark, data_dir), ["user_id"], ORDER, "cents")
    return scanned.select("event_id", "user_id", F.col("_sum").alias("running_cents"))


def events_count_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user count window of size 5 firing every third event, over cents."""
    fired = running.count_window_sum(events(spark, data_dir), ["user_id"], ORDER, "cents", 5, 3)
    return fired.select("event_id", "user_id", F.col("_window_sum").alias("window_cents"))


def events_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retraction changelog of the running event count per user."""
    scanned = running.running_count(events(spark, data_dir), ["user_id"], ORDER)
    log = running.count_changelog(scanned)
    return log.select("user_id", "is_add", F.col("_value").alias("event_count"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_sessions(events(spark, data_dir), ["user_id"], "ts_ms", SESSION_GAP_MS)


def events_user_session_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user 6-hour sessions: distinct event types and session end (epoch ms)."""
    return user_sessions(spark, data_dir).groupBy("user_id", SESSION_START).agg(
        F.countDistinct("event_type").alias("n_distinct"),
        (F.max("ts_ms") + F.lit(SESSION_GAP_MS)).alias("session_end"),
    ).drop(SESSION_START)


def events_user_session_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user 6-hour sessions: start, end, total cents and event count."""
    return user_sessions(spark, data_dir).groupBy("user_id", SESSION_START).agg(
        F.min("ts_ms").alias("session_start"),
        (F.max("ts_ms") + F.lit(SESSION_GAP_MS)).alias("session_end"),
        F.sum("cents").alias("cents"),
        F.count(F.lit(1)).alias("events"),
    ).drop(SESSION_START)


def events_topic_text_roundtrip(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Publish every event_id as a text message to a topic folder and read the texts back as a stream."""
    work_dir = work_dir or new_run_dir(spark, "events_topic_text")
    ids = read_table(spark, data_dir, "events").select(F.col("event_id").cast("string").alias("value"))
    topic = stream_topic_folder(spark, publish_text_stream(spark, ids, "events.ids", work_dir))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("value").cast("string").alias("text")).write.mode("overwrite").parquet(f"{work_dir}/texts/batch_id={batch_id}")

    start_batches(topic, EachOnce(append, f"{work_dir}/delivered"), f"{work_dir}/checkpoint_texts").awaitTermination()
    return read_if_written(spark, f"{work_dir}/texts", "text STRING")
