"""Near-duplicate documents: SetSketch registers, banded, estimated by likelihood, and verified.

A document is its set of distinct word shingles.  Two documents are linked when the Jaccard similarity of
their sets reaches a threshold; a component is everything reachable over links.

1. **Sketch.**  Each register keeps the smallest of its hashes over the set, as the exponent of an
   exponentially spaced scale.  Registers of two parts of a set merge by maximum, and two sets agree in a
   register about as often as they are similar.
2. **Classes.**  Documents with equal sets become one class, so copies cost nothing further on.
3. **Bands.**  Four registers make a band.  Classes that share a band value form a bucket; at the
   threshold of 0.8 a pair misses all 24 bands with a probability of about 3 in a million.
4. **Leaders.**  Each bucket's most central class (fewest shingles that nobody else has) is compared with
   the others on full sets.  That links most of a group with one pair per member.
5. **The rest.**  A class that is not linked to its leader may still be linked to another one that was compared
   with this leader.  Two such classes have enough in common only if they share a shingle outside the leader, or if
   what each shares with the leader would do alone.  The first kind is found through those shingles, rarest first
   and only as many as a partner can't do without, so a large group is not compared pair by pair.  The pairs are
   filtered by the likelihood of their registers and then verified on full sets.  Pairs that the leaders have
   joined already are left out.

Results for odd rows: a document without words or text is linked with nothing; one with fewer words than
a shingle has its whole word sequence as its only shingle; very long texts are read in full.  Rows that
share an id are one document.  Rows without an id take the component of an equal document, if any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.components import connected_components
from eventloom.llm.row_keys import with_row_keys
from eventloom.llm.small_side import if_small, is_small
from eventloom.llm.word_hashes import word_hashes, words_between_spaces
from eventloom.sources.tables import read_table

REGISTERS = 96
BAND = 4
#: Ratio of neighbouring steps on the register scale.
BASE = 1.02
#: Twice the log-likelihood that a pair may lose at the threshold and still be verified (over 5 sigma).
LIKELIHOOD_MARGIN = 30.0
#: Texts whose shingles a worker returns at a time.
PART_TEXTS = 500

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SCATTER = np.uint64(0xBF58476D1CE4E5B9)
_HASHES = np.random.default_rng(20).integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``words``-word shingles of a text, A-Z in lower case."""
    tokens = words_between_spaces(text)
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = word_hashes(tokens)
    width = min(words, len(tokens))
    count = len(tokens) - width + 1
    shingles = np.full(count, width, np.uint64)
    for i in range(width):
        shingles = (shingles ^ hashes[i:i + count]) * _MIX
        shingles ^= shingles >> np.uint64(29)
    return np.unique(shingles * _SCATTER)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers: ``floor(1 - log_b h)`` of the smallest exponential hash ``h`` in each."""
    low = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 256):
        np.minimum(low, (shingles[start:start + 256, None] * _HASHES).min(0), out=low)
    smallest = -np.log1p(-np.minimum((low.astype(float) + 1) / 2.0**64, 1 - 1e-16))
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 65535).astype(np.uint16)


def sketch(text: Column, words: int) -> Column:
    """Set size, 128-bit key of the set and registers of a text, as one struct; the key is null without words."""

    @F.pandas_udf("n_shingles long, set_key binary, registers binary")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for shingles in (shingle_set(t, words) for t in texts):
            rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), registers(shingles).tobytes())
                        if len(shingles) else (0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "registers"])

    return sketched(text)


def _unequal(x: np.ndarray) -> np.ndarray:
    """Probability that one register exceeds another, for the surplus ``x`` of its set."""
    return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)


def plausible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether pairs of register rows may come from sets at least as similar as ``similarity``.

    The likelihood of the counts of greater, smaller and equal registers is taken at every similarity that
    the sizes allow.  A pair stays if its best estimate, or anything nearly as likely, reaches the threshold.
    """
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    most = np.minimum(share / (1 - share), (1 - share) / share)
    jaccard = np.linspace(0, 1, 41)[None] * most
    up, down = _unequal(share - (1 - share) * jaccard), _unequal((1 - share) - share * jaccard)
    likelihood = above * np.log(up) + below * np.log(down) + (REGISTERS - above - below) * np.log(np.maximum(1 - up - down, 1e-12))
    enough = np.where(jaccard >= similarity - 0.03, likelihood, -np.inf).max(1)
    return 2 * (likelihood.max(1) - enough) <= LIKELIHOOD_MARGIN


def _overlaps(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``pairs(a, b)`` with the exact sizes ``size_a``, ``size_b`` and ``shared`` of their full shingle sets."""

    @F.pandas_udf("size_a long, size_b long, shared long")
    def compare(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        last, cached, rows = None, None, []
        for a, b in zip(left, right):
            if a is not last:
                last, cached = a, shingle_set(a, words)
            other = shingle_set(b, words)
            rows.append((len(cached), len(other), len(np.intersect1d(cached, other, assume_unique=True))))
        return pd.DataFrame(rows, columns=["size_a", "size_b", "shared"])

    return _with_texts(pairs, texts).select("a", "b", compare("text_a", "text_b").alias("o")).select("a", "b", "o.*")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs(a, b, ...)`` with the texts ``text_a`` and ``text_b``."""
    return pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")


def _pairs_beside_leaders(led: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that may be linked although one of the two is not linked to the leader of both.

    ``led(a, b, size_b, shared, linked, own, component)`` are the classes ``b`` that were compared with a leader ``a``,
    how many shingles nobody else has, and the component that the links to leaders give; pairs inside one are left out.  A linked pair
    has at least ``percent`` per cent of either set in common.  What is missing from this in the overlap with the
    leader must be found outside the leader, which gives the least number ``r`` of common foreign shingles.  In any
    fixed order of its ``f`` foreign shingles, a class then meets each partner within its first ``f - r + 1``.
    """
    least = F.greatest(F.ceil(F.expr(f"{percent} * size_b / 100")) - F.col("shared"), F.lit(1))
    open_to_more = led.withColumn("least", least).where("size_b - shared - own >= least").checkpoint()
    open_to_more = open_to_more.join(if_small(open_to_more.where("not linked").select("a").distinct()), "a", "left_semi")

    @F.pandas_udf("array<long>")
    def foreign(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            for start in range(0, len(left), PART_TEXTS):
                part = slice(start, start + PART_TEXTS)
                yield pd.Series([np.setdiff1d(shingle_set(b, words), shingle_set(a, words), assume_unique=True).view(np.int64)
                                 for a, b in zip(left.iloc[part], right.iloc[part])])

    beside = _with_texts(open_to_more, texts).select(
        "a", "b", "linked", "component", "least", F.explode(foreign("text_a", "text_b")).alias("shingle")).checkpoint()
    common = beside.groupBy("a", "shingle").agg(F.count("*").alias("n"), F.bool_and("linked").alias("settled")).where("n > 1 and not settled")
    own = Window.partitionBy("a", "b")
    first = (
        beside.join(common.drop("settled"), ["a", "shingle"])
        .withColumn("f", F.count("*").over(own)).where("f >= least")
        .withColumn("place", F.row_number().over(own.orderBy("n", "shingle"))).where("place <= f - least + 1")
        .select("a", "shingle", "b", "linked", "component").checkpoint()
    )
    x, y = first.where("not linked").alias("x"), first.alias("y")
    apart = "x.a = y.a and x.component <> y.component and (x.b < y.b or y.linked)"
    meeting = x.join(y, F.expr(f"{apart} and x.shingle = y.shingle"))

    # Without a common foreign shingle, both sets lie largely within a leader that is larger.
    x, y = (led.where(f"100 * shared >= {percent} * size_b").alias(side) for side in "xy")
    within = x.where("not linked").join(y, F.expr(
        f"{apart} and {100 + percent} * least(x.shared, y.shared) >= {percent} * (x.size_b + y.size_b)"))
    ends = F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")
    return meeting.select(*ends).unionByName(within.select(*ends)).distinct()


def near_duplicate_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id that is reachable over links of at least ``percent`` per cent
    Jaccard similarity between sets of ``words``-word shingles.
    """
    linked = f"{100 + percent} * shared >= {percent} * (size_a + size_b)"
    prints = docs.select("doc_id", sketch(F.col("text"), words).alias("s")).select("doc_id", "s.*").checkpoint()
    classes = (
        prints.where("doc_id is not null and set_key is not null").groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "registers")).alias("c"), F.count("*").alias("copies"))
        .select("set_key", F.col("c.doc_id").alias("node"), "c.n_shingles", "c.registers", "copies").checkpoint()
    )

    bands = F.expr(f"transform(sequence(0, {REGISTERS // BAND - 1}), "
                   f"i -> xxhash64(i, substring(registers, i * {2 * BAND} + 1, {2 * BAND})))")
    banded = classes.select("node", F.explode(bands).alias("bucket"))
    crowded = banded.groupBy("bucket").count().where("count > 1")
    members = banded.join(crowded, "bucket", "left_semi").checkpoint()
    nodes = members.select("node").distinct().checkpoint()
    # Tables with a row for each node, or fewer, are as small as the nodes.
    small = F.broadcast if is_small(nodes) else lambda per_node: per_node
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(small(nodes), "node", "left_semi")

    @F.pandas_udf("array<long>")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            for start in range(0, len(batch), PART_TEXTS):
                yield batch.iloc[start:start + PART_TEXTS].map(lambda text: shingle_set(text, words).view(np.int64))

    unique = (
        texts.select("node", F.explode(shingles("text")).alias("shingle")).groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("n")).where("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    )
    sizes = (
        classes.select("node", "n_shingles").join(small(nodes), "node", "left_semi").join(unique, "node", "left").na.fill(0, ["own"])
        .checkpoint()
    )
    members = members.join(small(sizes), "node")
    leaders = members.groupBy("bucket").agg(F.min(F.struct(F.col("own") / F.col("n_shingles"), F.col("node").alias("a"))).alias("l"))
    members = members.join(leaders.select("bucket", "l.a"), "bucket").where("node <> a").checkpoint()
    led = _overlaps(members.select("a", F.col("node").alias("b")).distinct(), texts, words).checkpoint()

    settled = connected_components(led.where(linked).select("a", "b")).checkpoint()

    # Leaders of one component give way to its most central class, so that what a group shares is foreign to nobody.
    ranked = settled.join(small(sizes), "node")
    centres = ranked.groupBy("component").agg(F.min(F.struct(F.col("own") / F.col("n_shingles"), F.col("node").alias("centre"))).alias("c"))
    centre_of = settled.join(small(centres), "component").select(F.col("node").alias("a"), "c.centre")
    led = led.select("a", "b").join(small(centre_of), "a", "left").select(F.coalesce("centre", "a").alias("a"), "b").where("a <> b").distinct()
    led = _overlaps(led, texts, words).withColumn("linked", F.expr(linked)).checkpoint()
    settled = connected_components(settled.select("node", "component").toDF("a", "b").union(led.where("linked").select("a", "b"))).checkpoint()

    led = led.join(small(sizes.select(F.col("node").alias("b"), "own")), "b").join(small(settled.withColumnRenamed("node", "b")), "b", "left")
    rest = _pairs_beside_leaders(led.withColumn("component", F.coalesce("component", "b")).checkpoint(), texts, words, percent)

    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        rows_a, rows_b = (np.frombuffer(b"".join(s), np.uint16).reshape(-1, REGISTERS) for s in (a, b))
        return pd.Series(plausible(rows_a, rows_b, size_a.to_numpy(float), size_b.to_numpy(float), percent / 100))

    known = classes.select("node", "registers", "n_shingles")
    rest = rest.join(known.toDF("a", "ra", "na"), "a").join(known.toDF("b", "rb", "nb"), "b").where(likely("ra", "rb", "na", "nb"))
    links = _overlaps(rest.select("a", "b"), texts, words).where(linked).select("a", "b")

    found = connected_components(links.union(settled.select("node", "component")))
    moved = (
        classes.select("set_key", "node", "copies").join(found, "node", "left")
        .where("copies > 1 or component < node").select("set_key", F.coalesce("component", "node").alias("component"))
    )
    return prints.join(moved, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the documents by 4-word shingles: ``(doc_id, n_shingles, component_id, kept)``."""
    found = near_duplicate_components(read_table(spark, data_dir, "documents"), words=4)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of ``docs`` from each group of near duplicates (5-word shingles): that with the smallest id.

    Rows with a missing or shared id are documents of their own; one without an id stays only if no other
    row of its group has one.
    """
    rows = with_row_keys(docs)
    found = near_duplicate_components(rows.select(F.col("row").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row").checkpoint()
    shared = found.where("component_id <> row").select("component_id").distinct().checkpoint()
    members = found.join(if_small(shared), "component_id", "left_semi").checkpoint()
    named = rows.select("row", "doc.doc_id").join(if_small(members), "row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    copies = members.select("row").join(first.select("first.row"), "row", "left_anti").checkpoint()
    return rows.join(if_small(copies), "row", "left_anti").select("doc.*")
