"""Jobs over the raw event topic and the typed event topic.

Both topics are given as tables with the Kafka record columns.  The raw topic
carries lenient JSON events from many producers; the typed topic carries the
strict JSON that the first ETL stage writes.  Streaming jobs take a topic in
arrival order ``(timestamp, partition, offset)`` and each message once, however
late a partition is delivered.  They store good and quarantined rows per micro-batch
with overwrite, so a repeated batch is stored once.  Given the same ``work_dir`` again,
they go on where they stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.events import decode_raw_events, decode_typed_events, utf8_text
from eventloom.operators import running
from eventloom.operators.ordered import ScanSpec, ordered_scan
from eventloom.operators.sessions import DROPPED, SESSION_START, WATERMARK, gap_sessions, watermark_sessions
from eventloom.sources.tables import read_table
from eventloom.sources.topics import ARRIVAL, MESSAGE_ID, TOPIC_SCHEMA, TopicFolderSink, distinct_messages, read_topic_folder, with_arrival
from eventloom.streaming.etl import decoded, publishing, run_etl, start_reading, store_rejects, stored_rows
from eventloom.streaming.once import EachOnce
from eventloom.streaming.replay import Replay
from eventloom.streaming.runner import StatefulScan, UpsertCounts
from eventloom.streaming.versions import read_if_written
from eventloom.workspace import new_run_dir

DEVICE_SESSION_GAP_MS = 30 * 60 * 1000


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_messages")


def typed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "typed_messages")


def good_raw_events(messages: DataFrame) -> DataFrame:
    """Decoded good messages of a deduplicated raw topic."""
    return decode_raw_events(messages).where(F.col("_good"))


def good_raw_events_once(messages: DataFrame, *columns: str) -> DataFrame:
    """Some columns of the good messages of a raw topic, each message once.

    Whole messages move once, spread by their id.  They are decoded where they arrive, and their copies, which lie
    together now, are dropped from the few columns that are left.
    """
    return distinct_messages(good_raw_events(messages.repartition(*MESSAGE_ID)).select(*MESSAGE_ID, *columns))


# ---------------------------------------------------------------- batch jobs

def raw_message_dedup_of(messages: DataFrame) -> DataFrame:
    return distinct_messages(messages).select(*TOPIC_SCHEMA.fieldNames())


def messages_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per producer key (null keys one group) and how many have a null value."""
    msgs = raw_messages(spark, data_dir).select(*MESSAGE_ID, "key", F.col("value").isNull().alias("no_value"))
    return distinct_messages(msgs).groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("no_value").cast("long")).alias("null_values"),
    )


def event_decode_of(messages: DataFrame) -> DataFrame:
    good = good_raw_events(distinct_messages(messages))
    return good.select("partition", "offset", "status", "direction", "event_ts")


def event_decode_rejects_of(messages: DataFrame) -> DataFrame:
    bad = decode_raw_events(distinct_messages(messages)).where(~F.col("_good"))
    return bad.select("partition", "offset", "value", F.col("_reason").alias("reason"))


def status_direction_counts_of(good: DataFrame) -> DataFrame:
    return good.groupBy("status", "direction").agg(F.count(F.lit(1)).alias("messages"))


def late_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good raw events whose time is at or behind the ascending watermark on arrival.

    The watermark before a message is the largest event time of all earlier
    arrivals minus 1 ms, a prefix maximum over the whole topic computed in two
    levels (``ordered_scan`` with no key).
    """
    good = good_raw_events_once(with_arrival(raw_messages(spark, data_dir)), "event_ms", "_arrival_us")
    # Decode once: the scan reads its input more than once, and a reliable
    # checkpoint of the narrow decoded rows is cheaper than parsing again.
    good = good.drop("topic").checkpoint()
    scanned = ordered_scan(good, [], ARRIVAL, ScanSpec(max_col="event_ms"))
    marked = scanned.withColumn("_w_ms", F.col("_prior_max") - F.lit(1))
    behind = marked.where(F.col("_w_ms").isNotNull() & (F.col("event_ms") <= F.col("_w_ms")))
    return behind.select(
        "partition", "offset", F.timestamp_millis("event_ms").alias("event_ts"), F.timestamp_millis("_w_ms").alias("watermark"))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer key, 30-minute event-time sessions: messages and distinct statuses."""
    good = good_raw_events_once(raw_messages(spark, data_dir), "key", "event_ms", "status")
    # What lies between the first and the last message of a stretch as long as the gap neither opens nor ends a session.
    stretch = F.col("event_ms") - F.pmod("event_ms", F.lit(DEVICE_SESSION_GAP_MS))
    stretches = good.groupBy("key", "status", stretch).agg(
        F.min("event_ms").alias("first"), F.max("event_ms").alias("last"), F.count(F.lit(1)).alias("n"))
    first, last = F.struct(F.col("first").alias("event_ms"), "n"), F.struct(F.col("last").alias("event_ms"), F.lit(0).cast("long").alias("n"))
    ends = F.when(F.col("first") == F.col("last"), F.array(first)).otherwise(F.array(first, last))
    rows = gap_sessions(stretches.select("key", "status", F.inline(ends)).checkpoint(), ["key"], "event_ms", DEVICE_SESSION_GAP_MS)
    return rows.groupBy("key", SESSION_START).agg(
        F.timestamp_millis(F.min("event_ms")).alias("session_start"),
        F.timestamp_millis(F.max("event_ms") + F.lit(DEVICE_SESSION_GAP_MS)).alias("session_end"),
        F.sum("n").alias("messages"),
        F.countDistinct("status").alias("distinct_status"),
    ).drop(SESSION_START)


def device_session_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good raw events behind the 1 ms watermark, and whether 30-minute sessions per producer key drop them."""
    good = good_raw_events_once(with_arrival(raw_messages(spark, data_dir)), "key", "event_ms", "_arrival_us").checkpoint()
    rows = watermark_sessions(good, ["key"], "event_ms", ["_arrival_us", *MESSAGE_ID], DEVICE_SESSION_GAP_MS, 1)
    behind = rows.where(F.col("event_ms") <= F.col(WATERMARK))
    return behind.select(
        *MESSAGE_ID, "key", F.timestamp_millis("event_ms").alias("event_ts"), F.timestamp_millis(WATERMARK).alias("watermark"), F.col(DROPPED).alias("dropped"))


def typed_good(messages: DataFrame) -> DataFrame:
    """Strictly decoded good typed messages, with their topic columns."""
    return decode_typed_events(distinct_messages(messages)).where(F.col("_good"))


def typed_topic_read_of(messages: DataFrame) -> DataFrame:
    return typed_good(messages).select("partition", "offset", "status", "direction", "rowtime")


def typed_topic_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows whose rowtime is at or behind the ascending (1 ms) watermark on arrival."""
    good = with_arrival(typed_good(typed_messages(spark, data_dir)))
    timed = good.where(F.col("rowtime").isNotNull()).withColumn("_rt_us", F.unix_micros("rowtime"))
    timed = timed.select("partition", "offset", "rowtime", "_rt_us", "_arrival_us").checkpoint()
    scanned = ordered_scan(timed, [], ARRIVAL, ScanSpec(max_col="_rt_us"))
    marked = scanned.withColumn("_w_us", F.col("_prior_max") - F.lit(1000))
    behind = marked.where(F.col("_w_us").isNotNull() & (F.col("_rt_us") <= F.col("_w_us")))
    return behind.select("partition", "offset", "rowtime", F.timestamp_micros("_w_us").alias("watermark"))


# ------------------------------------------------------------ streaming jobs

def replay_topic(messages: DataFrame, work_dir: str, slices: int = 2) -> Replay:
    """A topic table as a stream in arrival order, in ``slices`` micro-batches."""
    return Replay(with_arrival(messages), "_arrival_us", f"{work_dir}/source", slices)


def run_once_each(messages: DataFrame, work_dir: str, body, prepare=lambda batch: batch) -> None:
    """Stream a topic table through ``body``, each message once."""
    replay_topic(messages, work_dir).run_batches(EachOnce(body, f"{work_dir}/delivered", prepare=prepare), f"{work_dir}/checkpoint")


class StoreBatches:
    """``foreachBatch`` body storing some columns of each batch, appended to a table folder."""

    def __init__(self, table_dir: str, *columns):
        self.table_dir = table_dir
        self.columns = columns

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(*self.columns).write.mode("overwrite").parquet(f"{self.table_dir}/batch_id={batch_id}")


def decode_raw_topic(spark: SparkSession, data_dir: str, work_dir: str) -> None:
    """Stream the raw topic through the lenient decoder into ``<work_dir>/good`` and ``<work_dir>/quarantine``."""
    def body(events: DataFrame, batch_id: int) -> None:
        store_rejects(events, f"{work_dir}/quarantine", batch_id)
        StoreBatches(f"{work_dir}/good", "partition", "offset", "status", "direction", "event_ts")(events.where("reason is null"), batch_id)

    run_once_each(raw_messages(spark, data_dir), work_dir, body, decoded)


def event_decode(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Good decoded raw events, from a streaming decode with a quarantine."""
    work_dir = work_dir or new_run_dir(spark, "event_decode")
    decode_raw_topic(spark, data_dir, work_dir)
    return read_if_written(spark, f"{work_dir}/good", "partition INT, offset BIGINT, status STRING, direction STRING, event_ts TIMESTAMP")


def event_decode_rejects(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The quarantine of the streaming raw decode: partition, offset, value, reason."""
    work_dir = work_dir or new_run_dir(spark, "event_decode")
    decode_raw_topic(spark, data_dir, work_dir)
    return read_if_written(spark, f"{work_dir}/quarantine", REJECTS_SCHEMA)


REJECTS_SCHEMA = "partition INT, offset BIGINT, value BINARY, reason STRING"


def raw_topic_text(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The raw topic read as a stream of UTF-8 text messages: partition, offset, text."""
    work_dir = work_dir or new_run_dir(spark, "raw_topic_text")
    run_once_each(raw_messages(spark, data_dir), work_dir,
                  StoreBatches(f"{work_dir}/table", "partition", "offset", utf8_text(F.col("value")).alias("text")))
    return read_if_written(spark, f"{work_dir}/table", "partition INT, offset BIGINT, text STRING")


def stored_once(spark: SparkSession, messages: DataFrame, work_dir: str) -> DataFrame:
    """A topic's messages, each appended once to a stored table."""
    columns = TOPIC_SCHEMA.fieldNames()
    run_once_each(messages, work_dir, StoreBatches(f"{work_dir}/table", *columns), lambda batch: batch.select(*columns))
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{work_dir}/table").select(*columns)


def raw_message_dedup(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each raw message once, appended to a stored table by a stream."""
    return stored_once(spark, raw_messages(spark, data_dir), work_dir or new_run_dir(spark, "raw_message_dedup"))


def typed_topic_dedup(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each typed message once, appended to a stored table by a stream."""
    return stored_once(spark, typed_messages(spark, data_dir), work_dir or new_run_dir(spark, "typed_topic_dedup"))


def status_direction_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Counts per (status, direction) of good raw events, kept current by a stream."""
    work_dir = work_dir or new_run_dir(spark, "status_direction_counts")
    table = UpsertCounts(["status", "direction"], lambda events: status_direction_counts_of(events.where("reason is null")),
                         f"{work_dir}/table", "status STRING, direction STRING, messages BIGINT")
    run_once_each(raw_messages(spark, data_dir), work_dir, table, decoded)
    return table.latest(spark)


def direction_running_count(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running count of good events per direction in arrival order, by a stateful stream."""
    work_dir = work_dir or new_run_dir(spark, "direction_running_count")
    body = StatefulScan(
        keys=["direction"],
        prepare=lambda events: events.where("reason is null"),
        scan=lambda rows, init: running.running_count(rows, ["direction"], ARRIVAL, init=init, with_state=True),
        emit=lambda out: out.select("partition", "offset", "direction", F.col("_pos").alias("running_count")),
        out_dir=f"{work_dir}/out",
        state_dir=f"{work_dir}/state",
    )
    run_once_each(raw_messages(spark, data_dir), work_dir, body, lambda batch: decoded(batch, "_arrival_us"))
    return read_if_written(spark, f"{work_dir}/out", "partition INT, offset BIGINT, direction STRING, running_count BIGINT")


def raw_to_typed_topic(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """First ETL stage as a stream; returns the typed topic's messages (key, value text)."""
    work_dir = work_dir or new_run_dir(spark, "raw_to_typed_topic")
    sink = publishing(TopicFolderSink(f"{work_dir}/typed", "typed.events"), work_dir, iso_years=False)
    replay_topic(raw_messages(spark, data_dir), work_dir).run_batches(sink, f"{work_dir}/checkpoint")
    return read_topic_folder(spark, f"{work_dir}/typed").select("key", F.col("value").cast("string").alias("value"))


def read_typed_topic(spark: SparkSession, data_dir: str, work_dir: str) -> None:
    """Second ETL stage over the typed topic: a stream from the earliest offset, with a quarantine."""
    source = replay_topic(typed_messages(spark, data_dir), work_dir)
    source.run(lambda: start_reading(source.stream, work_dir, "typed", availableNow=True))


def typed_topic_read(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Good rows of the typed topic, selected from a SQL view of the stream."""
    work_dir = work_dir or new_run_dir(spark, "typed_topic_read")
    read_typed_topic(spark, data_dir, work_dir)
    return stored_rows(spark, work_dir).drop("topic")


def typed_topic_rejects(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Typed messages that do not fit the declared schema, with a reason, from the stream's quarantine folder."""
    work_dir = work_dir or new_run_dir(spark, "typed_topic_rejects")
    read_typed_topic(spark, data_dir, work_dir)
    return read_if_written(spark, f"{work_dir}/quarantine_typed", REJECTS_SCHEMA)


def two_stage_etl(raw: DataFrame, work_dir: str) -> DataFrame:
    """Raw topic -> typed topic -> rows, as two concurrent streaming queries."""
    return run_etl(replay_topic(raw, work_dir), work_dir).select("status", "direction", "rowtime")


def two_stage_event_etl(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Whole ETL over the raw topic; returns the rows read back from the typed topic."""
    return two_stage_etl(raw_messages(spark, data_dir), work_dir or new_run_dir(spark, "two_stage_event_etl"))
