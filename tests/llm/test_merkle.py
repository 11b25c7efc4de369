"""The manifest against trees that are built level by level in plain Python."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from eventloom.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def grow(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root, and for each node its place and siblings on every level."""
    proofs, places, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for proof, i in zip(proofs, range(len(nodes))):
            start = places[i] - places[i] % 3
            run = level[start:start + 3]
            proof.append((places[i] - start, run[:places[i] - start] + run[places[i] - start + 1:]))
            places[i] //= 3
        level = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row[:5])
    trees, result = [], []
    for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(groups[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *grow([leaf(row) for row in own])))
    root, above = grow([subroot for _, subroot, _ in trees])
    for (own, subroot, proofs), upper in zip(trees, above):
        for row, proof in zip(own, proofs):
            folded = leaf(row)
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                folded = leaf((*row[:4], row[4] and row[4].replace("\n", "")))
            for place, siblings in proof + upper:
                folded = digest(*siblings[:place], folded, *siblings[place:])
            siblings = [node for _, nodes in proof + upper for node in nodes]
            result.append((row[0], leaf(row), subroot, root, digest(*siblings), folded, folded == root))
    return sorted(result, key=str)


# Made-up documents; some lack values, share an id or are the same twice.
ODD = [(1, "b", "en", 5, "a\nb", "x"), (2, "b", None, None, "é\n\n", "y"), (3, None, "en", 0, "", None), (4, "", "en", 1, "\n", None),
       (5, "b", "en", 9, None, None), (None, "b", "en", 3, "abc", None), (None, None, None, None, None, None),
       (7, "b", "en", 3, "one", None), (7, "b", "en", 3, "two", None), (7, "b", "en", 3, "two", None), (8, "ä", "en", 2, "x\ny", None)]


@pytest.mark.parametrize("rows", [ODD, ODD[:1], [(i, "big" if i % 20 else f"s{i}", "en", i, f"text\n{i}", None) for i in range(7000)]],
                         ids=["odd", "single", "several blocks"])
def test_manifest_equals_plain_trees(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = merkle.document_manifest(spark, str(tmp_path)).collect()
    assert sorted((tuple(row) for row in got), key=str) == expected(rows)


def test_no_documents_no_manifest(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert merkle.document_manifest(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("height", range(6))
def test_layout_gives_every_node_its_own_address_and_keeps_subtrees_together(height):
    places = merkle.layout(height)
    assert sorted(p for depth in places for p in depth) == list(range(merkle.nodes_of(height)))
    lower = height - (height + 1) // 2
    for i, top in enumerate(places[height - lower]):
        below = [p for depth in range(lower + 1) for p in places[height - lower + depth][i * 3 ** depth:(i + 1) * 3 ** depth]]
        assert sorted(below) == list(range(top, top + merkle.nodes_of(lower)))
