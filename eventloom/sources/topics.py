"""Message topics and their stand-in folders.

A topic record has the columns of Spark's Kafka source: ``key BINARY,
value BINARY, topic STRING, partition INT, offset BIGINT, timestamp
TIMESTAMP``.  Encoding and decoding work on those columns only, so the same
code runs against a Kafka topic (``format("kafka")``, which needs the
``spark-sql-kafka-0-10`` package on the cluster) or against a folder of
Parquet files holding the same columns, which is what the jobs here write and
read.

Rows equal in ``(topic, partition, offset)`` are one message delivered more
than once; readers keep each message once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.streaming.replay import Replay
from eventloom.streaming.versions import read_if_written

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
#: As Spark's Kafka source gives them with ``includeHeaders``, and as its sink takes them.
HEADERS = T.StructField("headers", T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])))
HEADED_SCHEMA = T.StructType([*TOPIC_SCHEMA.fields, HEADERS])
MESSAGE_ID = ["topic", "partition", "offset"]
ARRIVAL = ["_arrival_us", "partition", "offset"]

# Offsets of one write batch start at batch_id * OFFSET_STRIDE.
OFFSET_STRIDE = 1 << 40


def kafka_reader(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream with the topic columns (needs the Kafka package)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("includeHeaders", "true")
        .load()
        .select(*HEADED_SCHEMA.fieldNames())
    )


def distinct_messages(df: DataFrame) -> DataFrame:
    """Keep each ``(topic, partition, offset)`` once (copies are identical)."""
    return df.dropDuplicates(MESSAGE_ID)


def with_arrival(df: DataFrame) -> DataFrame:
    """Add ``_arrival_us`` so arrival order is ``(_arrival_us, partition, offset)``."""
    return df.withColumn("_arrival_us", F.unix_micros(F.col("timestamp")))


def as_message_value(value: Column) -> Column:
    """A message value as bytes (text is encoded as UTF-8)."""
    return value.cast("binary")


def source_headers() -> Column:
    """Headers that carry a message's topic, partition and offset along to the next topic."""
    return F.array(*[
        F.struct(F.lit(f"source_{c}").alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in MESSAGE_ID
    ]).alias("headers")


def with_source(messages: DataFrame) -> DataFrame:
    """Messages under the topic, partition and offset that their ``source_headers`` name."""
    header = {c: F.get(F.filter("headers", lambda h: h["key"] == f"source_{c}"), 0)["value"].cast("string") for c in MESSAGE_ID}
    return messages.withColumns({c: text.cast(TOPIC_SCHEMA[c].dataType) for c, text in header.items()}).drop("headers")


def stamp_messages(df: DataFrame, topic: str, first_offset: int) -> DataFrame:
    """Give messages the topic columns a broker would assign.

    ``partition`` is the writing task and ``offset`` counts up within it from ``first_offset``; ``timestamp``
    is the append time.
    """
    record_no = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    return df.select(
        F.col("key").cast("binary").alias("key"),
        as_message_value(F.col("value")).alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.lit(first_offset) + record_no).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        *[F.col(c) for c in df.columns if c == "headers"],
    )


class TopicFolderSink:
    """``foreachBatch`` body appending each batch's messages to a topic folder, each message once.

    A batch goes to ``<folder>/batch_id=<id>``.  Messages with source headers are only ever appended, as to a
    broker: the first batch of a run may be a repeated one, so those that are already there are left out.
    Messages without headers can't be told apart, and a repeated batch replaces its earlier attempt.
    """

    def __init__(self, folder: str, topic: str):
        self.folder = folder
        self.topic = topic
        self.has_run = False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        msgs = batch if "key" in batch.columns else batch.withColumn("key", F.lit(None).cast("binary"))
        target = f"{self.folder}/batch_id={batch_id}"
        if "headers" not in msgs.columns:
            stamp_messages(msgs, self.topic, batch_id * OFFSET_STRIDE).write.mode("overwrite").parquet(target)
            return
        first = batch_id * OFFSET_STRIDE
        if not self.has_run:
            there = read_if_written(batch.sparkSession, target, f"offset BIGINT, headers {HEADERS.dataType.simpleString()}")
            last = there.agg(F.max("offset")).first()[0]
            if last is not None:
                first = last + 1
                msgs = msgs.join(there.select("headers"), "headers", "left_anti")
            self.has_run = True
        stamp_messages(msgs, self.topic, first).write.mode("append").parquet(target)


def kafka_sink(servers: str, topic: str):
    """``foreachBatch`` body publishing each batch to a Kafka topic (needs the Kafka package).

    Kafka may hold a repeated batch twice; readers drop repeats by their source headers.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()

    return publish


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A topic folder as a batch of topic records."""
    return spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)


def stream_topic_folder(spark: SparkSession, folder: str, schema: T.StructType = TOPIC_SCHEMA, files_per_batch: int | None = None) -> DataFrame:
    """A topic folder as a stream from its first file (earliest offset)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def publish_text_stream(spark: SparkSession, values: DataFrame, topic: str, work_dir: str, slices: int = 2) -> str:
    """Publish a column ``value`` (text) as keyless messages through a stream; return the topic's folder.

    ``values`` reaches the stream in ``slices`` micro-batches, each of which is appended to the folder.
    """
    source = Replay(values.withColumn("_n", F.monotonically_increasing_id()), "_n", f"{work_dir}/source", slices)
    source.run_batches(TopicFolderSink(f"{work_dir}/topic", topic), f"{work_dir}/checkpoint", source.stream.select("value"))
    return f"{work_dir}/topic"


def check_insert(df: DataFrame, sink_schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Match ``df``'s columns to a sink schema by position, except those in ``keep``, which follow unchanged.

    The column count must be equal and each column's type must be the sink's
    type (or castable without loss: integers into wider integers); the columns
    are renamed to the sink's names.  Raises ``ValueError`` otherwise.
    """
    fields = [f for f in df.schema.fields if f.name not in keep]
    if len(fields) != len(sink_schema.fields):
        raise ValueError(
            f"insert has {len(fields)} columns, sink has {len(sink_schema.fields)}: "
            f"{[f.name for f in fields]} -> {sink_schema.fieldNames()}"
        )
    widen = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}
    cols = []
    for src, dst in zip(fields, sink_schema.fields):
        same = src.dataType == dst.dataType
        wider = (
            type(src.dataType) in widen
            and type(dst.dataType) in widen
            and widen[type(src.dataType)] <= widen[type(dst.dataType)]
        )
        if not (same or wider):
            raise ValueError(f"column {src.name} of type {src.dataType.simpleString()} cannot go into "
                             f"{dst.name} of type {dst.dataType.simpleString()}")
        cols.append(F.col(src.name).cast(dst.dataType).alias(dst.name))
    return df.select(*cols, *keep)
