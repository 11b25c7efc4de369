"""Jobs over an integer feed ``(seq, f0)``: publish, print, filter-store-count.

The filter-store-count job has two stages: a stream keeps rows with
``f0 > 2`` (a SQL filter over a view of the stream) and appends them to a
one-column CSV table; a second stream reads that table back with its declared
schema and emits the retraction changelog of ``count(1)``.  A count that moves
from c to c + n in one micro-batch emits the additions c+1..c+n and the
withdrawals of c..c+n-1 (none for 0); they are generated with ``range`` on
the executors, so the work grows with the rows and never passes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.sources.tables import read_lines, read_table, write_lines
from eventloom.sources.topics import TopicFolderSink, check_insert, read_topic_folder
from eventloom.streaming.replay import Replay, start_batches
from eventloom.streaming.versions import Versions, read_if_written
from eventloom.workspace import new_run_dir

FEED_SCHEMA = "seq BIGINT, f0 INT"
CSV_SCHEMA = T.StructType([T.StructField("f0", T.IntegerType())])
FILTER_SQL = "SELECT f0 FROM {view} WHERE f0 > 2"
CHANGELOG_SCHEMA = "is_add BOOLEAN, row_count BIGINT"


def int_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "int_feed", FEED_SCHEMA)


def decimal_text(col):
    """An integer as plain decimal text: '-' for negatives, no '+', no leading zeros."""
    return col.cast("string")


def feed_source(feed: DataFrame, work_dir: str, slices: int = 2) -> Replay:
    return Replay(feed, "seq", f"{work_dir}/source", slices)


def publish_integers(spark: SparkSession, data_dir: str, topic: str = "test", work_dir: str | None = None) -> DataFrame:
    """Every f0 as a keyless text message on a topic; returns topic, key, value (text)."""
    work_dir = work_dir or new_run_dir(spark, "publish_integers")
    source = feed_source(int_feed(spark, data_dir), work_dir)
    msgs = source.stream.select(F.lit(None).cast("binary").alias("key"), decimal_text(F.col("f0")).alias("value"))
    source.run_batches(TopicFolderSink(f"{work_dir}/topic", topic), f"{work_dir}/checkpoint", msgs)
    published = read_topic_folder(spark, f"{work_dir}/topic")
    return published.select("topic", "key", F.col("value").cast("string").alias("value"))


def print_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text line per feed row (f0 in decimal), written to a folder and read back."""
    work_dir = new_run_dir(spark, "print_records")
    write_lines(int_feed(spark, data_dir).select(decimal_text(F.col("f0")).alias("line")), f"{work_dir}/lines")
    return read_lines(spark, f"{work_dir}/lines")


class FilterToCsv:
    """``foreachBatch`` body: SQL filter over the batch, checked insert, CSV append."""

    def __init__(self, csv_dir: str, view: str = "feed"):
        self.csv_dir = csv_dir
        self.view = view

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        view = f"{self.view}_{batch_id}"
        batch.createOrReplaceTempView(view)
        kept = check_insert(batch.sparkSession.sql(FILTER_SQL.format(view=view)), CSV_SCHEMA)
        kept.write.mode("overwrite").option("header", "false").csv(f"{self.csv_dir}/batch_id={batch_id}")
        batch.sparkSession.catalog.dropTempView(view)


def read_csv_table(spark: SparkSession, csv_dir: str) -> DataFrame:
    return spark.read.schema(CSV_SCHEMA).option("header", "false").option("recursiveFileLookup", "true").csv(csv_dir)


def filter_to_csv_stage(feed: DataFrame, work_dir: str) -> str:
    csv_dir = f"{work_dir}/csv"
    feed_source(feed, work_dir).run_batches(FilterToCsv(csv_dir), f"{work_dir}/checkpoint_filter")
    return csv_dir


def filter_to_csv(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Feed rows with f0 > 2 appended to a CSV table by a stream; returns the table read back."""
    work_dir = work_dir or new_run_dir(spark, "filter_to_csv")
    csv_dir = filter_to_csv_stage(int_feed(spark, data_dir), work_dir)
    return read_csv_table(spark, csv_dir)


class CountChangelog:
    """``foreachBatch`` body: retraction changelog of ``count(1)`` over a stream.

    Each batch's changes go to ``<out>/batch_id=<id>``.
    """

    def __init__(self, out_dir: str, state_dir: str):
        self.out_dir = out_dir
        self.count = Versions(state_dir, "row_count BIGINT")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = self.count.before(spark, batch_id).first()
        before = known["row_count"] if known else 0
        after = before + batch.count()
        changes = count_changes(spark, before, after)
        changes.write.mode("overwrite").parquet(f"{self.out_dir}/batch_id={batch_id}")
        self.count.write(spark.createDataFrame([(after,)], self.count.schema), batch_id)


def count_changes(spark: SparkSession, before: int, after: int) -> DataFrame:
    """Changelog rows for a count moving from ``before`` to ``after``."""
    additions = spark.range(before + 1, after + 1).select(F.lit(True).alias("is_add"), F.col("id").alias("row_count"))
    withdrawals = spark.range(max(before, 1), after).select(
        F.lit(False).alias("is_add"), F.col("id").alias("row_count")
    )
    return additions.unionByName(withdrawals)


def count_changelog(work_dir: str) -> CountChangelog:
    return CountChangelog(f"{work_dir}/changes", f"{work_dir}/count")


def filter_store_count_of(spark: SparkSession, feed: DataFrame, work_dir: str) -> DataFrame:
    csv_dir = filter_to_csv_stage(feed, work_dir)
    stream = spark.readStream.schema(CSV_SCHEMA).option("header", "false").option(
        "recursiveFileLookup", "true").csv(csv_dir)
    start_batches(stream, count_changelog(work_dir), f"{work_dir}/checkpoint_count").awaitTermination()
    return read_if_written(spark, f"{work_dir}/changes", CHANGELOG_SCHEMA)


def filter_store_count(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Filter the feed into a CSV table, then the count changelog of that table."""
    return filter_store_count_of(spark, int_feed(spark, data_dir), work_dir or new_run_dir(spark, "filter_store_count"))


def lineitem_filter_store_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter-store-count job on lineitem with l_linenumber as f0."""
    feed = read_table(spark, data_dir, "lineitem").select(
        F.monotonically_increasing_id().alias("seq"), F.col("l_linenumber").cast("int").alias("f0")
    )
    return filter_store_count_of(spark, feed, new_run_dir(spark, "lineitem_filter_store_count"))
