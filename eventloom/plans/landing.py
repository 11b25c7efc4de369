"""Jobs over a landed CSV folder with the declared schema ``f0 INT``.

The folder is given as its lines ``(file, line_no, line)``.  One trailing CR
is removed; an empty line is skipped; every other line must be an optional
ASCII sign and ASCII digits whose value fits 32 bits (no header is declared,
so a line ``f0`` is invalid).  Valid and quarantined lines are split by one
column expression; reading the lines twice is cheaper than keeping them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.plans.feed import CHANGELOG_SCHEMA, count_changelog
from eventloom.sources.tables import read_table
from eventloom.streaming.replay import Replay
from eventloom.streaming.versions import Versions, read_if_written
from eventloom.workspace import new_run_dir

LANDING_SCHEMA = "file STRING, line_no INT, line STRING"
INT_PATTERN = r"^[+-]?[0-9]+\z"


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_landing", LANDING_SCHEMA)


def classify(lines: DataFrame) -> DataFrame:
    """Add ``_kind`` ('valid', 'empty' or 'reject') and ``f0``."""
    body = F.regexp_replace(F.col("line"), "\r\\z", "")
    digits_ok = body.rlike(INT_PATTERN)
    value = F.when(digits_ok, body.try_cast("int"))
    kind = F.when(body == F.lit(""), F.lit("empty")).when(digits_ok & value.isNotNull(), F.lit("valid")).otherwise(
        F.lit("reject")
    )
    return lines.withColumn("f0", value).withColumn("_kind", kind)


def csv_landing_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid rows (file, line_no, f0) written as a table; rejects go to a quarantine folder."""
    out_dir = out_dir or new_run_dir(spark, "csv_landing_load")
    classified = classify(landing_lines(spark, data_dir))
    classified.where(F.col("_kind") == "valid").select("file", "line_no", "f0").write.parquet(f"{out_dir}/table")
    classified.where(F.col("_kind") == "reject").select("file", "line_no", "line").write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/table")


def csv_landing_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines that do not fit ``f0 INT`` (file, line_no, line as stored), written to a quarantine folder."""
    out_dir = out_dir or new_run_dir(spark, "csv_landing_rejects")
    rejects = classify(landing_lines(spark, data_dir)).where(F.col("_kind") == "reject")
    rejects.select("file", "line_no", "line").write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def landed(spark: SparkSession, data_dir: str, work_dir: str, slices: int = 2) -> tuple[Replay, DataFrame]:
    """The landed lines as a stream source, and the valid rows of that stream."""
    lines = landing_lines(spark, data_dir).withColumn("_n", F.xxhash64("file", "line_no"))
    source = Replay(lines, "_n", f"{work_dir}/source", slices)
    return source, classify(source.stream).where(F.col("_kind") == "valid").select("f0")


def csv_landing_count(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Row count of the valid landed rows, kept current by a streaming aggregate."""
    work_dir = work_dir or new_run_dir(spark, "csv_landing_count")
    stored = Versions(f"{work_dir}/count", "row_count BIGINT")
    source, valid = landed(spark, data_dir, work_dir)
    counts = valid.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
    source.run(lambda: counts.writeStream.outputMode("complete").foreachBatch(stored.write).option(
        "checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    return stored.latest(spark)


def csv_landing_count_changelog(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Retraction changelog of the valid landed rows' count as they arrive."""
    work_dir = work_dir or new_run_dir(spark, "csv_landing_count_changelog")
    source, valid = landed(spark, data_dir, work_dir)
    source.run_batches(count_changelog(work_dir), f"{work_dir}/checkpoint_count", valid)
    return read_if_written(spark, f"{work_dir}/changes", CHANGELOG_SCHEMA)
