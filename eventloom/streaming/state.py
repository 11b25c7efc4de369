"""Per-key state of a stream, in hashed buckets of which a micro-batch rewrites only those it touches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.streaming.versions import Versions, remove_folder

BUCKETS = 16


class KeyedState:
    """A table with rows per key, kept between micro-batches.

    A bucket's rows lie in a folder of the batch that last wrote them, and an index of at most one row a bucket names
    that batch.  A repeated batch starts from the same index and writes the same buckets again, so it
    counts once.  Folders that this object wrote are removed when no repeated batch can need them.
    More ``buckets`` make a batch with few keys cheaper; the number must stay the same for a folder.
    """

    def __init__(self, folder: str, keys: Sequence[str], buckets: int = BUCKETS):
        self.folder = folder
        self.keys = list(keys)
        self.buckets = buckets
        self.index = Versions(f"{folder}/index", "bucket INT, batch BIGINT")
        self.written: set[int] = set()
        self.replaced: list[str] = []

    def bucket(self) -> Column:
        return F.pmod(F.hash(*self.keys), F.lit(self.buckets)) if self.keys else F.lit(0)

    def places(self, spark: SparkSession, batch_id: int) -> dict[int, int]:
        return {row["bucket"]: row["batch"] for row in self.index.before(spark, batch_id).collect()}

    def path(self, bucket: int, batch: int) -> str:
        return f"{self.folder}/rows/batch={batch}/_bucket={bucket}"

    def touched(self, rows: DataFrame) -> list[int]:
        """Buckets of the keys in ``rows``."""
        return [row[0] for row in rows.select(self.bucket()).distinct().collect()]

    def read(self, spark: SparkSession, batch_id: int, touched: list[int]) -> DataFrame | None:
        """Rows that earlier batches left in some buckets; None if there are none."""
        places = self.places(spark, batch_id)
        paths = [self.path(bucket, places[bucket]) for bucket in touched if bucket in places]
        return spark.read.parquet(*paths) if paths else None

    def write(self, rows: DataFrame, batch_id: int, touched: list[int]) -> None:
        """Replace the rows of the touched buckets."""
        spark = rows.sparkSession
        rows.withColumn("_bucket", self.bucket()).repartition(self.buckets, "_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(
            f"{self.folder}/rows/batch={batch_id}")
        places = self.places(spark, batch_id)
        removable = self.replaced
        self.replaced = [self.path(b, places[b]) for b in touched if places.get(b) in self.written]
        self.written.add(batch_id)
        self.index.write(spark.createDataFrame(sorted((places | dict.fromkeys(touched, batch_id)).items()), self.index.schema), batch_id)
        for path in removable:
            remove_folder(spark, path)

    def latest(self, spark: SparkSession, schema: str) -> DataFrame:
        """All rows after the last batch; none if no batch ran."""
        paths = [self.path(row["bucket"], row["batch"]) for row in self.index.latest(spark).collect()]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def state_of_present_keys(state: DataFrame | None, rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """The carried state of the keys that occur in ``rows``, null keys included."""
    if state is None or not keys:
        return state
    present = rows.select(*keys).distinct()
    return state.join(present, [state[k].eqNullSafe(present[k]) for k in keys], "left_semi")


def replace_keys(old: DataFrame | None, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``new``, and the rows of ``old`` whose keys are not in it."""
    if old is None or not keys:
        return new
    present = new.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    return new.unionByName(old.join(present, [old[k].eqNullSafe(present[f"_new_{k}"]) for k in keys], "left_anti"))
