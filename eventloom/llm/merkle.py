"""Merkle manifest of a dataset: one root digest, and for every row a proof that leads from it to the root.

The rows of a group, in order, are the leaves of a tree in which every three consecutive nodes have one
parent.  The roots of the groups, in order, are the leaves of a last tree.  A tree is stored as blocks: aligned
subtrees of at most 2,187 leaves, each in a van Emde Boas layout.  That layout cuts a subtree at half its height and
stores the upper part, then each lower part, every one laid out likewise.  So a path from leaf to root stays
within few short stretches, whatever the size of a cache line.  The same address arithmetic places the nodes
when a block is built and finds the siblings for proofs.  The roots of the blocks are the leaves of the next
blocks, and so on up to a single root, so no task ever holds more than one block at a time.

Results for odd rows: null columns count as such and differ from empty ones.  Rows without an id come first.
Rows that share an id are leaves of their own, ordered by digest.  A table without rows has no tree, and so
no rows in the result.  Columns that are not part of a document do not change its digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators.ordered import ScanSpec, ordered_scan
from eventloom.sources.tables import read_table

FANOUT = 3
#: Levels of edges in a block; it has up to 3^7 leaves.
BLOCK_HEIGHT = 7
BLOCK_LEAVES = FANOUT ** BLOCK_HEIGHT
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def nodes_of(height: int) -> int:
    return (FANOUT ** (height + 1) - 1) // (FANOUT - 1)


@cache
def layout(height: int) -> list[np.ndarray]:
    """Addresses of a complete tree's nodes: one array for each depth, the root's first."""
    if height == 0:
        return [np.zeros(1, np.int64)]
    upper = (height + 1) // 2 - 1
    lower = height - upper - 1
    top, bottom = layout(upper), layout(lower)
    starts = nodes_of(upper) + np.arange(FANOUT ** (upper + 1)) * nodes_of(lower)
    return top + [(starts[:, None] + part[None]).ravel() for part in bottom]


def height_of(leaves: int) -> int:
    """Levels until a single node remains."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // FANOUT), height + 1
    return height


def parent_of(nodes: list[bytes]) -> bytes:
    return hashlib.sha256("".join(node.hex() for node in nodes).encode()).digest()


def build_block(leaves: list[bytes]) -> bytes:
    """The digests of a block's nodes at their addresses, 32 bytes each."""
    height = height_of(len(leaves))
    places, tree = layout(height), bytearray(32 * nodes_of(height))
    level = leaves
    for depth in range(height, -1, -1):
        for place, node in zip(places[depth].tolist(), level):
            tree[32 * place:32 * place + 32] = node
        level = [parent_of(level[i:i + FANOUT]) for i in range(0, len(level), FANOUT)]
    return bytes(tree)


def root_of_block(tree: bytes, leaves: int, height: int) -> bytes:
    """The node ``height`` levels above the leaves; beyond the block's own root, each level has one node."""
    root = tree[:32]
    for _ in range(height - height_of(leaves)):
        root = parent_of([root])
    return root


def paths_in_block(tree: bytes, leaves: int, height: int, above: bytes) -> list[bytes]:
    """For each leaf, the siblings on its way to the root.

    A step holds the node's place among its siblings, their number, and their digests; ``above`` has the
    steps from the block's root on.
    """
    own = height_of(leaves)
    paths = [b"\0\0" * (height - own) + above]
    for depth in range(1, own + 1):
        count = -(-leaves // FANOUT ** (own - depth))
        nodes = [tree[32 * place:32 * place + 32] for place in layout(own)[depth][:count].tolist()]
        paths = [
            bytes([i % FANOUT, len(run) - 1]) + b"".join(run[:i % FANOUT] + run[i % FANOUT + 1:]) + paths[i // FANOUT]
            for i in range(count) for run in [nodes[i - i % FANOUT:i - i % FANOUT + FANOUT]]
        ]
    return paths


def steps_of(path: bytes) -> Iterator[tuple[int, list[bytes]]]:
    at = 0
    while at < len(path):
        place, count = path[at], path[at + 1]
        yield place, [path[i:i + 32] for i in range(at + 2, at + 2 + 32 * count, 32)]
        at += 2 + 32 * count


def fold(leaf: bytes, path: bytes) -> bytes:
    """The root that a leaf and the siblings on its path lead to."""
    for place, siblings in steps_of(path):
        leaf = parent_of([*siblings[:place], leaf, *siblings[place:]])
    return leaf


def in_blocks(nodes: DataFrame) -> DataFrame:
    """``(grp, block, size, height, items, tree, root)`` for ``nodes(grp, size, pos, digest, item)``.

    ``size`` is the number of nodes of the group, and ``pos`` counts them from 0.
    """
    grouped = nodes.groupBy("grp", (F.col("pos") / BLOCK_LEAVES).cast("long").alias("block")).agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("pos", "digest", "item"))).alias("items"))
    height = F.when(F.col("size") > BLOCK_LEAVES, BLOCK_HEIGHT)
    for levels in range(BLOCK_HEIGHT + 1):
        height = height.when(F.col("size") <= FANOUT ** levels, levels)
    schema = grouped.withColumn("height", height)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                items = row.column("items").flatten()
                leaves = items.field("digest").to_pylist()
                tree = build_block(leaves)
                root = root_of_block(tree, len(leaves), row.column("height")[0].as_py())
                yield pa.RecordBatch.from_arrays(
                    [*row.columns, pa.array([tree], pa.binary()), pa.array([root], pa.binary())], [*row.schema.names, "tree", "root"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.schema.fields)
    return schema.mapInArrow(build, f"{kinds}, tree binary, root binary").checkpoint()


def build_trees(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all groups' trees: those of the leaves first, then those over their roots, and so on."""
    levels = [in_blocks(nodes)]
    while levels[-1].where("block > 0").limit(1).count():
        upper = levels[-1].where(F.col("size") > BLOCK_LEAVES).select(
            "grp", F.ceil(F.col("size") / BLOCK_LEAVES).alias("size"), F.col("block").alias("pos"),
            F.col("root").alias("digest"), F.lit(None).cast("int").alias("item"))
        levels.append(in_blocks(upper))
    return levels


def roots_of(levels: list[DataFrame]) -> DataFrame:
    """``(grp, root)`` of every tree."""
    whole = [level.where(F.col("size") <= BLOCK_LEAVES).select("grp", "root") for level in levels]
    out = whole[0]
    for part in whole[1:]:
        out = out.unionByName(part)
    return out


def paths_of(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``(grp, item, digest, path)`` of every leaf; ``above(grp, path)`` leads on from the root of each group."""
    tops = above.select("grp", F.lit(0).cast("long").alias("block"), "path")
    found = None
    for level in reversed(levels):
        known = tops.join(level.where(F.col("size") <= BLOCK_LEAVES).select("grp"), "grp")
        if found is not None:
            known = known.unionByName(found.select("grp", F.col("pos").alias("block"), "path"))
        found = leaf_paths(level.join(known, ["grp", "block"]))
    return found


def leaf_paths(blocks: DataFrame) -> DataFrame:
    """``(grp, pos, item, digest, path)`` of the leaves of blocks that have a ``path`` from their root on."""
    item = blocks.schema["items"].dataType.elementType["item"].dataType

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                items = row.column("items").flatten()
                grp, tree, height, above = (row.column(name)[0].as_py() for name in ("grp", "tree", "height", "path"))
                paths = paths_in_block(tree, len(items), height, above)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([grp] * len(items), row.schema.field("grp").type), items.field("pos"), items.field("item"),
                     items.field("digest"), pa.array(paths, pa.binary())], ["grp", "pos", "item", "digest", "path"])

    return blocks.select("grp", "items", "tree", "height", "path").mapInArrow(
        expand, f"grp string, pos long, item {item.simpleString()}, digest binary, path binary")


def prove(rows: DataFrame) -> DataFrame:
    """``(item, digest, subroot, root, path)`` for ``rows(source, id, digest, item)``: each row's way to the root.

    Groups are ordered by source, null first, and the rows of a group by id.
    """
    rows = rows.select(F.concat(F.lit("="), "source").alias("grp"), "id", "digest", "item").fillna("", ["grp"]).checkpoint()
    sizes = rows.groupBy("grp").agg(F.count("*").alias("size"))
    placed = ordered_scan(rows, ["grp"], ["id", "digest"], ScanSpec()).withColumn("pos", F.col("_pos") - 1)
    levels = build_trees(placed.join(sizes, "grp"))
    # The first bytes of a name as a number follow the order of names.
    first = F.conv(F.rpad(F.hex(F.substring(F.encode("grp", "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("long")
    subroots = roots_of(levels).withColumn("first", first).checkpoint()
    last = ordered_scan(subroots, [], ["first", "grp"], ScanSpec()).select(
        F.lit("").alias("grp"), F.lit(subroots.count()).cast("long").alias("size"), (F.col("_pos") - 1).alias("pos"),
        F.col("root").alias("digest"), F.col("grp").alias("item"))
    upper = build_trees(last)
    top = roots_of(upper)
    root = F.lit(bytes(row["root"]) if (row := top.first()) else None).cast("binary").alias("root")
    above = paths_of(upper, top.select("grp", F.lit(b"").alias("path"))).select(
        F.col("item").alias("grp"), F.col("digest").alias("subroot"), root, "path").checkpoint()
    return paths_of(levels, above).join(above.select("grp", "subroot", "root"), "grp").drop("grp", "pos")


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes, so that no two rows read alike; ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256))


def check(proofs: DataFrame, leaf: Column) -> DataFrame:
    """Add ``proof_sha256``, a digest of the siblings, and ``folded_root``, to which ``leaf`` leads with them."""
    @F.pandas_udf("struct<proof_sha256:string,folded_root:string>")
    def folded(leaves, paths):
        found = []
        for own, path in zip(leaves, paths):
            siblings = "".join(node.hex() for _, nodes in steps_of(path) for node in nodes)
            found.append((hashlib.sha256(siblings.encode()).hexdigest(), fold(own, path).hex()))
        return pd.DataFrame(found, columns=["proof_sha256", "folded_root"])

    return proofs.withColumn("_folded", folded(leaf, F.col("path"))).select("*", "_folded.*").drop("_folded")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of ``documents`` by source, and whether it notices lost line breaks.

    Half of the documents, by a checksum of their id, are checked against their proof without their line
    breaks; ``verified`` tells whether a document still leads to the root.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = [F.col(name) for name in DOCUMENT_FIELDS]
    cut = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, row_digest(*fields[:-1], F.replace("text", F.lit("\n"), F.lit(""))))
    rows = docs.select("source", F.col("doc_id").alias("id"), row_digest(*fields).alias("digest"), F.struct("doc_id", cut.alias("cut")).alias("item"))
    proofs = check(prove(rows), F.coalesce("item.cut", "digest"))
    return proofs.select(
        "item.doc_id", *[F.lower(F.hex(F.col(c))).alias(n) for c, n in (("digest", "leaf"), ("subroot", "subroot"), ("root", "root"))],
        "proof_sha256", "folded_root", (F.col("folded_root") == F.lower(F.hex("root"))).alias("verified"))
