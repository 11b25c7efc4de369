"""Tables delivered to a stream in arrival order.

``Replay`` cuts a table into slices by ranges of its arrival column and delivers them one after another: a slice's
files, as many as its rows need, are added to the stream's folder, and the stream runs until it has taken them.
So every row of a slice reaches the stream before any row of the next.  A log lists the slices delivered.  Run
again on the same folder, a replay lets the stream finish what it left, and goes on with the first slice that isn't in the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventloom.operators.ordered import range_block
from eventloom.streaming.versions import read_if_written

STAGED = -2


class Replay:
    """``table`` as a stream (``stream``), in about ``slices`` micro-batches ordered by ``order_col``.

    ``last_row`` may give the values of one more row, which is delivered last and alone.
    """

    def __init__(self, table: DataFrame, order_col: str, folder: str, slices: int = 2, last_row: dict[str, int] | None = None):
        self.spark = table.sparkSession
        self.schema = table.schema
        self.folder = folder
        if STAGED not in self.delivered():
            staged = table.withColumn("_slice", range_block(table, order_col, slices))
            cores = self.spark.sparkContext.defaultParallelism
            if table.rdd.getNumPartitions() < cores:
                # A slice has as many files as tasks write it, and each batch as many tasks as files.
                staged = staged.repartition(cores)
            if last_row:
                staged = staged.unionByName(self.spark.range(1).select(*[F.lit(v).alias(c) for c, v in last_row.items()], F.lit(slices).alias("_slice")), allowMissingColumns=True)
            staged.write.mode("overwrite").partitionBy("_slice").parquet(f"{folder}/staged")
            # The stream needs a folder to watch, even if no slice has rows.
            self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{folder}/data/none")
            self.log(STAGED)
        self.stream = self.spark.readStream.schema(self.schema).option("recursiveFileLookup", "true").parquet(f"{folder}/data")

    def delivered(self) -> set[int]:
        return {row[0] for row in read_if_written(self.spark, f"{self.folder}/log", "slice INT").collect()}

    def log(self, number: int) -> None:
        self.spark.range(1).selectExpr(f"{number} AS slice").write.mode("append").parquet(f"{self.folder}/log")

    def run(self, start: Callable[[], StreamingQuery]) -> None:
        """Deliver all slices; ``start`` starts the stream's query, which must stop once it has taken all that is there."""
        staged = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("_slice", T.IntegerType())])).parquet(f"{self.folder}/staged")
        slices = sorted(row[0] for row in staged.select("_slice").distinct().collect())
        delivered = self.delivered()
        if not slices or delivered & set(slices):
            start().awaitTermination()
        for number in slices:
            if number not in delivered:
                part = self.spark.read.schema(self.schema).parquet(f"{self.folder}/staged/_slice={number}")
                part.write.mode("overwrite").parquet(f"{self.folder}/data/slice={number}")
                self.log(number)
                start().awaitTermination()

    def run_batches(self, body: Callable[[DataFrame, int], None], checkpoint: str, stream: DataFrame | None = None) -> None:
        """Run ``body`` on every micro-batch of ``stream``, a frame over ``self.stream`` or that itself."""
        frame = self.stream if stream is None else stream
        self.run(lambda: start_batches(frame, body, checkpoint))


def start_batches(stream: DataFrame, body: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Start a query that runs ``body`` on what the stream holds now, and then stops."""
    return stream.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
