"""Top products against a full product matrix."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventloom.llm import inner_products


def expected(rows: dict[int, list[int]], queries: list[int], answers: int) -> list[tuple]:
    result = []
    for query in queries:
        scores = [(-sum(a * b for a, b in zip(rows[query], vector)), other) for other, vector in rows.items()
                  if other != query and len(vector) == len(rows[query])]
        result += [(query, rank, other, -score) for rank, (score, other) in enumerate(sorted(scores)[:answers], 1)]
    return sorted(result)


def vectors(kind: str) -> dict[int, list[int]]:
    draw = np.random.default_rng(7)
    if kind == "many":
        return dict(enumerate((draw.normal(size=(9000, 8)) * draw.lognormal(size=(9000, 1)) * 100).astype(int).tolist()))
    if kind == "equal":
        return {i: [3, 4] if i % 3 else [i, 1] for i in range(200)}
    return {0: [0, 0], 10: [1, 0], 3: [-1, 0], 4: [5], 20: [7], 5: [0, 0], 30: [2 ** 40, -2 ** 40], 6: [2 ** 40, 2]}


@pytest.mark.parametrize("kind", ["many", "equal", "odd"])
def test_products_equal_brute_force(spark, kind):
    rows = vectors(kind)
    queries = [i for i in rows if i % (100 if kind == "many" else 10) == 0]
    table = spark.createDataFrame(list(rows.items()), "vec_id long, vector array<long>")
    asked = table.where(F.col("vec_id").isin(queries)).withColumnRenamed("vec_id", "query_id")
    got = inner_products.highest_products(table.union(table.limit(3)), asked)
    limit = 2 ** 63 - 1
    assert sorted(tuple(r) for r in got.collect()) == [
        (q, r, v, max(-limit, min(limit, s))) for q, r, v, s in expected(rows, queries, 5)]


def test_vectors_that_take_no_part_and_no_vectors(spark, tmp_path):
    rows = [(0, [1.0, 0.5], 1), (1, None, 1), (2, [None, 1.0], 1), (3, [float("nan"), 1.0], 1), (50, [float("inf"), 1.0], 1),
            (None, [1.0, 1.0], 1), (4, [0.003, -0.001], 1), (5, [], 1)]
    schema = "vec_id long, embedding array<float>, score int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/some/embeddings.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert [tuple(r) for r in inner_products.embedding_products(spark, f"{tmp_path}/some").collect()] == [(0, 1, 4, -128)]
    assert inner_products.embedding_products(spark, f"{tmp_path}/none").collect() == []
