"""Reading input tables and writing and reading back text and CSV folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet table; with ``schema`` only the declared columns are read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def labelled(label: str, *fields: Column) -> Column:
    """A printed record ``label> (f1,f2,...)``; ``(f1,f2,...)`` when the label is empty.

    Null fields print as ``null``.
    """
    body = F.concat(
        F.lit("("),
        F.concat_ws(",", *[F.coalesce(f.cast("string"), F.lit("null")) for f in fields]),
        F.lit(")"),
    )
    return F.concat(F.lit(f"{label}> "), body) if label else body


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row (LF-separated) to a new folder."""
    lines.select(F.col(column).alias("value")).write.option("lineSep", "\n").mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read a text folder back, one row per LF-separated line."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", column)
