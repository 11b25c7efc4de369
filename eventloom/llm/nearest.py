"""Approximate nearest neighbours: a navigable small-world graph per shard, and merged shard results.

Distinct vectors are dealt over shards of a bounded size.  Each shard gets a hierarchy of graphs: every
level holds a random part of the level below, and each vector has a row of neighbour positions per level,
chosen near but in different directions.  A search walks down the levels to a good entry, then expands the
nearest known vectors of the lowest level until none of them is left to expand.  All queries of a block
walk together as array operations.

Equal vectors are one node that carries its smallest ids, as no answer can need more; so a vector that
fills a third of the table costs one node.  Queries meet every shard, as the method needs, in blocks.

Results for odd rows: vectors that are null, zero, or hold null or non-finite components take no part.
Vectors of different lengths never meet.  Ties go to the smaller id, repeated rows count once, and a query
has fewer answers only if there are fewer candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.sources.tables import read_table

SHARD_VECTORS = 8_192
QUERY_BLOCK = 4_096
#: Neighbours per vector, candidates from which they are chosen, and vectors that a search keeps in view.
NEIGHBOURS = 32
CANDIDATES = 64
BREADTH = 200
LEVEL_SHARE = 32


def nearest_in(vectors: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """For ``rows`` of a shard, positions of the nearest other vectors, nearest first."""
    norms = (vectors ** 2).sum(1)
    found = []
    for i in range(0, len(rows), 1024):
        part = rows[i:i + 1024]
        away = norms[None] - 2 * vectors[part] @ vectors.T
        away[np.arange(len(part)), part] = np.inf
        near = np.argpartition(away, count - 1, 1)[:, :count] if count < len(vectors) else np.argsort(away, 1)[:, :count]
        found.append(np.take_along_axis(near, np.argsort(np.take_along_axis(away, near, 1), 1), 1))
    return np.concatenate(found)


def build_level(vectors: np.ndarray) -> np.ndarray:
    """Neighbour positions of every vector as one flat-row array, padded with -1.

    Of its nearest candidates a vector keeps those that are nearer to it than to one already kept, and it is
    in turn offered to them, so that the graph can be walked both ways.
    """
    size = len(vectors)
    if size == 1:
        return np.full((1, NEIGHBOURS), -1, np.int32)
    near = nearest_in(vectors, np.arange(size), min(CANDIDATES, size - 1))
    kept = np.zeros(near.shape, bool)
    for i in range(0, size, 1024):
        around = vectors[near[i:i + 1024]]
        own = ((around - vectors[i:i + 1024, None]) ** 2).sum(2)
        square = (around ** 2).sum(2)
        between = square[:, :, None] + square[:, None] - 2 * around @ around.transpose(0, 2, 1)
        part = kept[i:i + 1024]
        for c in range(near.shape[1]):
            part[:, c] = ~((between[:, c] < own[:, c, None]) & part).any(1) & (part.sum(1) < NEIGHBOURS // 2)
    source, column = np.nonzero(kept)
    target = near[source, column]
    ends = np.unique(np.concatenate([source * size + target, target * size + source]))
    source, target = ends // size, ends % size
    order = np.lexsort((((vectors[source] - vectors[target]) ** 2).sum(1), source))
    source, target = source[order], target[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    graph = np.full((size, NEIGHBOURS), -1, np.int32)
    fits = place < NEIGHBOURS
    graph[source[fits], place[fits]] = target[fits]
    return graph


def walk(queries: np.ndarray, vectors: np.ndarray, graph: np.ndarray, entry: np.ndarray, breadth: int) -> np.ndarray:
    """Positions of up to ``breadth`` vectors near each query, nearest first and padded with -1."""
    count = len(queries)
    lines = np.arange(count)
    seen = np.zeros((count, len(vectors)), bool)
    seen[lines, entry] = True
    view = np.full((count, breadth), -1, np.int64)
    view[:, 0] = entry
    away = np.full((count, breadth), np.inf)
    away[:, 0] = ((queries - vectors[entry]) ** 2).sum(1)
    open_ = np.zeros((count, breadth), bool)
    open_[:, 0] = True
    while len(active := np.flatnonzero(open_.any(1))):
        pick = np.where(open_[active], away[active], np.inf).argmin(1)
        open_[active, pick] = False
        following = graph[view[active, pick]]
        fresh = (following >= 0) & ~seen[active[:, None], following]
        seen[active[:, None], np.where(fresh, following, view[active, pick][:, None])] = True
        distance = np.where(fresh, ((vectors[following] - queries[active, None]) ** 2).sum(2), np.inf)
        everything = np.concatenate([away[active], distance], 1)
        best = np.argpartition(everything, breadth - 1, 1)[:, :breadth]
        away[active] = np.take_along_axis(everything, best, 1)
        view[active] = np.take_along_axis(np.concatenate([view[active], following], 1), best, 1)
        open_[active] = np.take_along_axis(np.concatenate([open_[active], fresh], 1), best, 1) & np.isfinite(away[active])
    order = np.argsort(away, 1)
    return np.where(np.isfinite(np.take_along_axis(away, order, 1)), np.take_along_axis(view, order, 1), -1)


def usable(vector: Column) -> Column:
    """Vectors that take part: not null or zero, and all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, answers: int) -> DataFrame:
    """``(shard, position, level, embedding, ids, graph)`` for ``vectors(vec_id, embedding)``.

    ``graph`` holds a vector's rows of neighbour positions, one level after another.
    """
    ranked = vectors.where("vec_id is not null").withColumn("rank", F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id")))
    nodes = ranked.where(F.col("rank") <= answers + 1).groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).checkpoint()
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))
    dealt = nodes.select(F.size("embedding").alias("length"), F.pmod(F.xxhash64("embedding"), F.lit(shards)).alias("shard"), "embedding", "ids")

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sample(frac=1, random_state=0).reset_index(drop=True)
        points = np.stack(part["embedding"]).astype(np.float32)
        size, rows = len(part), [[] for _ in range(len(part))]
        while True:
            for row, found in zip(rows, build_level(points[:size])):
                row.extend(found)
            if size <= LEVEL_SHARE:
                break
            size //= LEVEL_SHARE
        return part.assign(position=np.arange(len(part)), graph=rows)

    return dealt.groupBy("length", "shard").applyInPandas(
        build, "length int, shard long, embedding array<float>, ids array<long>, position long, graph array<int>").checkpoint()


def search_shard(part: pd.DataFrame, queries: pd.DataFrame, answers: int) -> Iterator[tuple[int, list[int], float]]:
    """For each query: ids of near vectors of one shard, with their exact distances."""
    part = part.sort_values("position")
    exact = np.stack(part["embedding"]).astype(float)
    points, ids, rows = exact.astype(np.float32), part["ids"].tolist(), part["graph"].tolist()
    levels = [len(points)]
    while levels[-1] > LEVEL_SHARE:
        levels.append(levels[-1] // LEVEL_SHARE)
    asked = np.stack(queries["embedding"]).astype(float)
    near, entry = asked.astype(np.float32), np.zeros(len(asked), np.int64)
    for level in reversed(range(len(levels))):
        graph = np.array([row[level * NEIGHBOURS:(level + 1) * NEIGHBOURS] for row in rows[:levels[level]]], np.int64)
        found = walk(near, points[:levels[level]], graph, entry, 1 if level else max(BREADTH, 2 * answers))
        entry = found[:, 0]
    for query, vector, places in zip(queries["query_id"], asked, found):
        places = places[places >= 0]
        away = np.sqrt(((exact[places] - vector) ** 2).sum(1))
        for i in np.argsort(away, kind="stable")[:answers + 1]:
            yield query, ids[places[i]], away[i]


def nearest(vectors: DataFrame, queries: DataFrame, answers: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: near vectors of ``queries(query_id, embedding)`` by Euclidean distance."""
    index = build_index(vectors.where(usable(F.col("embedding"))), answers)
    queries = queries.where(usable(F.col("embedding")) & F.col("query_id").isNotNull()).dropDuplicates(["query_id"])
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    places = index.groupBy("length").agg(F.collect_set("shard").alias("shards"))
    asked = (
        queries.select("query_id", "embedding", F.size("embedding").alias("length"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"))
        .join(F.broadcast(places), "length").withColumn("shard", F.explode("shards")).drop("shards")
    )
    stored = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))

    def search(part: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        found = search_shard(part, batch, answers) if len(part) and len(batch) else []
        return pd.DataFrame(found, columns=["query_id", "ids", "score"])

    keys = ["length", "shard", "block"]
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, ids array<long>, score double")
    each = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= answers).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest found for every hundredth vector, among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return nearest(vectors, vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"))
