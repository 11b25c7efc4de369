"""Tables that a stream keeps between micro-batches, as one version for each batch."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, without rows if nothing was written there yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path).select(*StructType.fromDDL(schema).fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of the file system that ``path`` names, be it local or shared."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


class Versions:
    """A table whose version ``n`` is written by micro-batch ``n`` from version ``n - 1``.

    A repeated batch writes its version again from the same predecessor, so it counts once.  The last two
    versions stay; older ones that this object wrote are removed.
    """

    def __init__(self, folder: str, schema: str):
        self.folder = folder
        self.schema = schema
        self.written: list[int] = []

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What earlier batches left; no rows for the first batch."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.folder}/v={batch_id - 1}")

    def write(self, table: DataFrame, batch_id: int) -> None:
        table.write.mode("overwrite").parquet(f"{self.folder}/v={batch_id}")
        self.written.append(batch_id)
        while self.written[0] < batch_id - 1:
            remove_folder(table.sparkSession, f"{self.folder}/v={self.written.pop(0)}")

    def latest(self, spark: SparkSession) -> DataFrame:
        """The last version; no rows if there is none."""
        versions = read_if_written(spark, self.folder, f"{self.schema}, v INT").select("v").distinct()
        last = versions.agg({"v": "max"}).first()[0]
        return self.before(spark, 0 if last is None else last + 1)
