"""Exact top-k search by inner product.

Vectors are processed by descending length.  Their coordinates are rotated to the principal directions of the
table, so that the first few carry most of a product.  The product over those, plus the product of the lengths
of what remains (Cauchy-Schwarz), bounds the whole.  A candidate whose bound lies below the answers found so far is
pruned; all others get their exact integer product.

The longest vectors are searched first and give every query a threshold.  A query then goes only to the shards
whose longest vector could still pass it.  Queries and vectors meet in blocks of bounded size: a shard is copied once for
every few thousand queries that visit it, so a hot shard is spread over tasks.

Results for odd rows: vectors that are null or hold null or non-finite components take no part; zero vectors do.
Vectors of different lengths never meet.  Equal vectors are one candidate that carries its smallest ids, as no
answer can need more.  Ties go to the smaller id, repeated rows count once, and a query has fewer answers only if
there are fewer candidates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.sources.tables import read_table

SHARD_VECTORS = 4_096
BLOCK_QUERIES = 4_096
#: Vectors between two updates of the thresholds.
STRIDE = 512
#: Share of the rotated coordinates that the first look at a candidate takes.
HEAD_SHARE = 0.25
#: Most bands into which shards are put to decide which of them a query visits.
MOST_BANDS = 1_000
#: Rounding of a bound, as a share of the product of both lengths.
ROUNDING = 1e-9


def takes_part(vector: Column) -> Column:
    """Vectors whose components are all finite."""
    return F.coalesce(~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))


def length_of(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def principal_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each number of components, the directions of all vectors as columns, most important first."""
    def moments(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].str.len())["vector"]:
                points = np.stack(part).astype(float).reshape(len(part), size)
                sums[size] = sums.get(size, 0) + points.T @ points
        for size, total in sums.items():
            rows, columns = np.indices(total.shape).reshape(2, -1)
            yield pd.DataFrame({"size": size, "i": rows, "j": columns, "total": total.ravel()})

    totals = vectors.select("vector").mapInPandas(moments, "size int, i int, j int, total double")
    found = {}
    for size, part in totals.groupBy("size", "i", "j").agg(F.sum("total").alias("total")).toPandas().groupby("size"):
        square = np.zeros((size, size))
        square[part["i"], part["j"]] = part["total"]
        found[size] = np.linalg.eigh(square)[1][:, ::-1]
    return found


def build_shards(vectors: DataFrame, answers: int) -> DataFrame:
    """``(shard, vector, length, ids)``: distinct vectors of ``vectors(vec_id, vector)``, dealt by descending length."""
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = vectors.where("vec_id is not null").withColumn("rank", rank).where(F.col("rank") <= answers + 1)
    nodes = nodes.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).checkpoint()
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))
    dealt = nodes.withColumn("length", length_of(F.col("vector"))).repartitionByRange(shards, F.desc("length"), F.xxhash64("vector"))
    return dealt.withColumn("shard", F.spark_partition_id()).checkpoint()


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors, row by row; those beyond 64 bits get the nearest value."""
    if queries.size and np.abs(queries).max(initial=1).astype(float) * np.abs(vectors).max(initial=1) * queries.shape[1] < 2 ** 62:
        return np.einsum("ij,ij->i", queries, vectors)
    limit = 2 ** 63 - 1
    exact = (queries.astype(object) * vectors.astype(object)).sum(1)
    return np.array([max(-limit, min(limit, int(x))) for x in exact], np.int64)


def search_shard(part: pd.DataFrame, queries: pd.DataFrame, directions: np.ndarray, answers: int) -> pd.DataFrame:
    """The best ``answers`` candidates of a shard for each query, unless they lie below the query's threshold."""
    part = part.sort_values("length", ascending=False)
    vectors, asked = np.stack(part["vector"]).astype(np.int64), np.stack(queries["vector"]).astype(np.int64)
    first, lengths, asked_lengths = part["ids"].str[0].to_numpy(np.int64), part["length"].to_numpy(), queries["length"].to_numpy()
    head = max(1, round(HEAD_SHARE * vectors.shape[1]))
    turned, asked_turned = vectors @ directions, asked @ directions
    rest, asked_rest = np.linalg.norm(turned[:, head:], axis=1), np.linalg.norm(asked_turned[:, head:], axis=1)
    threshold = queries["threshold"].to_numpy(float)
    best = np.zeros((3, 0), np.int64)  # query, score, vector
    for start in range(0, len(vectors), STRIDE):
        slack = ROUNDING * (asked_lengths * lengths[start] + 1)
        live = np.flatnonzero(asked_lengths * lengths[start] + slack >= threshold)
        if not len(live):
            break
        own = slice(start, start + STRIDE)
        bound = asked_turned[live, :head] @ turned[own, :head].T + asked_rest[live, None] * rest[None, own]
        open_ = bound + slack[live, None] >= threshold[live, None]
        rows, columns = live[open_.any(1)], np.flatnonzero(open_.any(0)) + start
        whole = asked_turned[rows] @ turned[columns].T
        query, place = np.nonzero(whole + slack[rows, None] >= threshold[rows, None])
        query, place = rows[query], columns[place]
        best = np.concatenate([best, [query, products(asked[query], vectors[place]), place]], axis=1)
        best = best[:, np.lexsort((first[best[2]], -best[1], best[0]))]
        rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        best, rank = best[:, rank < answers], rank[rank < answers]
        last = best[:, rank == answers - 1]
        threshold[last[0]] = np.maximum(threshold[last[0]], last[1])
    return pd.DataFrame({"query_id": queries["query_id"].to_numpy()[best[0]], "score": best[1], "ids": part["ids"].to_numpy()[best[2]]})


def search(shards: DataFrame, visits: DataFrame, directions: dict[int, np.ndarray], answers: int) -> DataFrame:
    """``(query_id, score, ids)`` from the shards that queries visit: ``visits(shard, query_id, vector, length, threshold)``."""
    blocks = visits.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("blocks"))
    size = F.size("vector").alias("size")
    stored = shards.join(blocks, "shard").select("*", size, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    asked = visits.join(blocks, "shard").select("*", size, F.pmod(F.xxhash64("query_id"), F.col("blocks")).alias("block"))
    asked = asked.toDF(*asked.columns)  # new columns, as both sides come from one table

    def meet(part: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(part) or not len(queries) or not len(part["vector"].iloc[0]):
            return pd.DataFrame({"query_id": [], "score": [], "ids": []})
        return search_shard(part, queries, directions[len(part["vector"].iloc[0])], answers)

    keys = ["size", "shard", "block"]
    return stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(meet, "query_id long, score long, ids array<long>")


def highest_products(vectors: DataFrame, queries: DataFrame, answers: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the highest products of ``queries(query_id, vector)`` with integer ``vectors(vec_id, vector)``."""
    vectors = vectors.where(F.col("vector").isNotNull() & (F.size("vector") > 0))
    shards = build_shards(vectors, answers)
    directions = principal_directions(shards)
    queries = queries.where(F.col("query_id").isNotNull() & (F.size("vector") > 0)).dropDuplicates(["query_id"])
    asked = queries.withColumn("length", length_of(F.col("vector"))).checkpoint()
    # One of the candidates may be the query itself, so one more is kept until the end.
    kept = answers + 1
    opening = asked.select(F.lit(0).alias("shard"), "*", F.lit(float("-inf")).alias("threshold"))
    first = search(shards, opening, directions, kept).checkpoint()
    passed = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("found"))
    passed = passed.select("query_id", F.when(F.col("found") == kept, F.col("least").cast("double")).alias("threshold"))

    count = (shards.agg(F.max("shard")).first()[0] or 0) + 1
    width = -(-count // MOST_BANDS)
    bands = shards.groupBy(F.floor(F.col("shard") / width).alias("band")).agg(F.max("length").alias("longest")).orderBy("band").collect()
    longest = F.array(*[F.lit(float(row["longest"])) for row in bands])
    reach = F.size(F.filter(longest, lambda most: most * F.col("length") * (1 + ROUNDING) + 1 >= F.col("threshold"))) * width
    others = (
        asked.join(passed, "query_id", "left").fillna(float("-inf"), ["threshold"])
        .withColumn("shard", F.explode(F.filter(F.sequence(F.lit(0), F.least(reach, F.lit(count)) - 1), lambda shard: shard > 0)))
        .select(*opening.columns))
    found = first.unionByName(search(shards, others, directions, kept)) if count > 1 else first
    each = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= answers).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth vector with all others, in steps of 1/256 a component."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, data_dir, "embeddings").where(takes_part(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), steps.alias("vector"))
    return highest_products(vectors, vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id"))
