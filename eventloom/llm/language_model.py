"""Language-model scores from a Bloom filter that holds quantised n-gram counts.

Counting runs over all training documents: words by a 64-bit hash, word pairs by two 32-bit hashes in
one number.  A **log-frequency Bloom filter** stores a count as its power of two: level 1 for 1, level 2
for 2 and 3, and so on; a count is read back by probing levels until one is missing.  It holds the count of
every pair, and per word its count and the number of different words after it.  This gives a bigram model
with absolute discounting,

    P(w | h) = (count(h, w) - d) / count(h) + d * followers(h) / count(h) * P(w),

whose discount ``d`` below 1 comes from the numbers of pairs seen once and twice, so a pair seen once
counts too.  The unigram part ``P(w) = (count + 1) / (N + V + 1)`` is computed from exact counts.

Scale: the filter is cut into shards by the first word of a pair.  A shard has a fixed largest size and is
sent to the workers in a pass of its own, so a worker never holds more than one, whatever the corpus.
Entries travel to their part of the filter packed by level, at 8 bytes each.
Exact counts of the commonest words (a fixed number) travel along; the rarer words of a text are joined.

Results for odd rows: null and empty texts consist of the end token alone; very long texts are scored in
full; repeated rows each get their score.  Without training documents every word is unknown.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.labelled import id_remainder
from eventloom.llm.word_hashes import word_hashes, words_between_spaces
from eventloom.sources.tables import read_table
from eventloom.workspace import new_run_dir

#: Words whose exact counts every worker holds (5 MB); rarer ones are few in any text and are joined.
COMMON_WORDS = 200_000
#: One segment of the filter takes about a million entries at 8 bits each; a shard has at most 96 segments.
SEGMENT_CELLS = 1 << 17
SEGMENT_ENTRIES = 1_000_000
SHARD_SEGMENTS = 96
PROBES = 4
#: Small corpora may have no pair seen twice, or none seen once; the discount stays this far from 0 and 1.
MOST_DISCOUNT = 0.9

#: What an entry of the filter counts.
PAIR, WORD, FOLLOWERS = 0x5851F42D4C957F2D, 0x14057B7EF767814F, 0x2545F4914F6CDD1D

_END = b""
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 500


def token_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of a text and of the end token."""
    return word_hashes([*words_between_spaces(text), _END])


def _flat(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of several texts in a row, the hash before each (the end token first), and text starts."""
    parts = [token_hashes(t) for t in texts]
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    tokens = np.concatenate(parts)
    before = np.roll(tokens, 1)
    before[starts] = word_hashes([_END])[0]
    return tokens, before, starts


def _short(tokens: np.ndarray) -> np.ndarray:
    return tokens >> np.uint64(32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _level(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log2(counts)).astype(np.int32)


class CountFilter:
    """A log-frequency Bloom filter in equal segments; all probes of an entry fall into one 64-bit cell."""

    def __init__(self, segments: int, cells: np.ndarray | None = None):
        self.segments = segments
        self.cells = np.zeros(segments * SEGMENT_CELLS, np.uint64) if cells is None else cells

    @staticmethod
    def segment_of(kind: int | np.ndarray, keys: np.ndarray, segments: int) -> np.ndarray:
        return (_mixed(keys ^ np.uint64(kind)) >> np.uint64(20)) % np.uint64(segments)

    def _probes(self, kind: int, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each key at a level, and the bits to find there."""
        spread = _mixed(_mixed(keys ^ np.uint64(kind)) + np.array([level], np.uint64) * np.uint64(FOLLOWERS))
        cells = self.segment_of(kind, keys, self.segments) * np.uint64(SEGMENT_CELLS) + (spread >> np.uint64(32)) % np.uint64(SEGMENT_CELLS)
        bits = np.uint64(1) << (spread & np.uint64(63))
        for i in range(1, PROBES):
            bits |= np.uint64(1) << ((spread >> np.uint64(6 * i)) & np.uint64(63))
        return cells.astype(np.int64), bits

    def add(self, kind: int, keys: np.ndarray, level: int) -> None:
        """Enter keys whose counts all have this level."""
        for at in range(1, level + 1):
            np.bitwise_or.at(self.cells, *self._probes(kind, keys, at))

    def count(self, kind: int, keys: np.ndarray) -> np.ndarray:
        """Estimated counts: 0 for keys that are missing, else the middle of the level."""
        levels = np.zeros(len(keys), np.int64)
        alive = np.arange(len(keys))
        level = 1
        while len(alive):
            cells, bits = self._probes(kind, keys[alive], level)
            alive = alive[(self.cells[cells] & bits) == bits]
            levels[alive] = level
            level += 1
        return np.where(levels > 0, 1.5 * 2.0 ** (levels - 1) - 0.5, 0.0)


@dataclass(frozen=True)
class CorpusCounts:
    """Counts of a corpus as tables ``words(word, n)`` and ``pairs(pair, n)``, and what is taken off a pair's count."""

    words: DataFrame
    pairs: DataFrame
    tokens: int
    distinct: int
    discount: float


def count_corpus(docs: DataFrame, folder: str) -> CorpusCounts:
    """Count the words and word pairs of all ``docs(text)`` and keep the tables in ``folder``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for i in range(0, len(texts), 8 * _SLICE):
                tokens, before, _ = _flat(texts[i:i + 8 * _SLICE])
                for pair, keys in ((False, tokens), (True, (_short(before) << np.uint64(32)) | _short(tokens))):
                    found, n = np.unique(keys, return_counts=True)
                    yield pd.DataFrame({"pair": pair, "key": found.view(np.int64), "n": n})

    counted = docs.select("text").mapInPandas(count, "pair boolean, key long, n long")
    counted.groupBy("pair", "key").agg(F.sum("n").alias("n")).write.partitionBy("pair").parquet(folder)
    stored = docs.sparkSession.read.schema("key long, n long, pair boolean").parquet(folder)
    words = stored.where("not pair").select(F.col("key").alias("word"), "n")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    pairs = stored.where("pair").select(F.col("key").alias("pair"), "n")
    seen = pairs.agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    discount = seen.once / max(1, seen.once + 2 * seen.twice)
    return CorpusCounts(words, pairs, total.n, total.v, min(MOST_DISCOUNT, max(1 - MOST_DISCOUNT, discount)))


def build_filters(counts: CorpusCounts) -> Iterator[tuple[int, int, CountFilter]]:
    """``(shard, shards, filter)`` one after another; a shard holds the pairs whose first word falls to it."""
    first = F.shiftrightunsigned("pair", 32)
    pairs = counts.pairs.select(F.lit(PAIR).alias("kind"), F.col("pair").alias("key"), "n", first.alias("first"))
    followers = pairs.groupBy("first").agg(F.count("*").alias("n")).select(
        F.lit(FOLLOWERS).alias("kind"), F.col("first").alias("key"), "n", "first")
    words = counts.words.groupBy(F.shiftrightunsigned("word", 32).alias("key")).agg(F.sum("n").alias("n")).where("n > 1").select(
        F.lit(WORD).alias("kind"), "key", "n", F.lit(None).cast("long").alias("first"))
    entries = pairs.unionByName(followers).unionByName(words)
    levels = F.sum(F.floor(F.log2("n")) + 1)
    size = entries.agg(F.coalesce(levels, F.lit(0)).alias("n")).first().n
    shards = 1 + int(size) // (SHARD_SEGMENTS * SEGMENT_ENTRIES)
    for shard in range(shards):
        mine = entries if shards == 1 else entries.where(F.col("first").isNull() | (F.col("first") % shards == shard))
        used = int(size) if shards == 1 else int(mine.agg(levels.alias("n")).first().n or 0)
        segments = 1 + used // SEGMENT_ENTRIES

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                keys = batch["key"].to_numpy().view(np.uint64)
                segment = CountFilter.segment_of(batch["kind"].to_numpy().view(np.uint64), keys, segments).astype(np.int64)
                groups = pd.Series(keys).groupby([segment, batch["kind"].to_numpy(), _level(batch["n"].to_numpy())])
                yield pd.DataFrame([(*at, part.to_numpy().tobytes()) for at, part in groups], columns=["segment", "kind", "level", "keys"])

        def fill(group: pd.DataFrame) -> pd.DataFrame:
            at = int(group["segment"].iloc[0])
            made = CountFilter(segments)
            for (kind, level), part in group.groupby(["kind", "level"])["keys"]:
                made.add(int(kind), np.frombuffer(b"".join(part), np.uint64), int(level))
            return pd.DataFrame({"segment": [at], "cells": [made.cells[at * SEGMENT_CELLS:(at + 1) * SEGMENT_CELLS].tobytes()]})

        packed = mine.select("kind", "key", "n").mapInPandas(pack, "segment long, kind long, level int, keys binary")
        filled = packed.groupBy("segment").applyInPandas(fill, "segment long, cells binary")
        whole = CountFilter(segments)
        for row in filled.toLocalIterator():
            start = row.segment * SEGMENT_CELLS
            whole.cells[start:start + SEGMENT_CELLS] = np.frombuffer(row.cells, np.uint64)
        yield shard, shards, whole


class CommonWords:
    """Exact counts of the commonest words by sorted hash, and from the filter how many words follow each."""

    def __init__(self, keys: np.ndarray, n: np.ndarray, filters: CountFilter):
        self.keys, self.n = keys, n
        self.followers = filters.count(FOLLOWERS, _short(keys.view(np.uint64)))

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each token in the table, and whether it is there."""
        if not len(self.keys):
            return np.zeros(len(tokens), np.int64), np.zeros(len(tokens), bool)
        at = np.minimum(np.searchsorted(self.keys, tokens.view(np.int64)), len(self.keys) - 1)
        return at, self.keys[at] == tokens.view(np.int64)


def pair_gain(tokens: np.ndarray, before: np.ndarray, filters: CountFilter, common: CommonWords, total: int,
              discount: float, shard: int = 0, shards: int = 1) -> np.ndarray:
    """By how much the word before changes the log10 probability of each token, for the first words of a shard."""

    def counts(words: np.ndarray, kind: int, exact: np.ndarray) -> np.ndarray:
        at, known = common.find(words)
        found = exact[at].astype(float) if len(exact) else np.zeros(len(words))
        found[~known] = filters.count(kind, _short(words[~known]))
        return found

    mine = np.arange(len(tokens)) if shards == 1 else np.flatnonzero(_short(before) % np.uint64(shards) == shard)
    pairs = filters.count(PAIR, (_short(before[mine]) << np.uint64(32)) | _short(tokens[mine]))
    followers = counts(before[mine], FOLLOWERS, common.followers)
    some = followers > 0
    mine, pairs, followers = mine[some], pairs[some], followers[some]
    seen = np.maximum(counts(before[mine], WORD, common.n), 1)
    alone = (np.maximum(counts(tokens[mine], WORD, common.n), 1) + 1) / total
    left = discount * np.minimum(followers / seen, 1)
    gain = np.zeros(len(tokens))
    gain[mine] = np.log10(left + np.minimum(np.maximum(pairs - discount, 0) / seen, 1 - left) / alone)
    return gain


def _measure(sent: Broadcast, total: int, discount: float, shard: int, shards: int) -> Callable[[Column | str], Column]:
    """What one shard of the filter and the common words say of a text, as a column function."""

    def part(texts: list[str | None]) -> pd.DataFrame:
        filters, common = sent.value
        tokens, before, starts = _flat(texts)
        at, known = common.find(tokens)
        logs = np.where(known, np.log10(common.n[at] + 1.0), 0.0) if len(common.n) else np.zeros(len(tokens))
        gain = pair_gain(tokens, before, filters, common, total, discount, shard, shards)
        return pd.DataFrame({
            "n_tokens": np.diff([*starts, len(tokens)]), "n_known": np.add.reduceat(known.astype(np.int64), starts),
            "common": np.add.reduceat(logs, starts), "gain": np.add.reduceat(gain, starts),
            "rare": [w[~k] for w, k in zip(np.split(tokens.view(np.int64), starts[1:]), np.split(known, starts[1:]))],
        })

    @F.pandas_udf("n_tokens long, n_known long, common double, gain double, rare array<long>")
    def measure(batch: pd.Series) -> pd.DataFrame:
        texts = batch.tolist()
        return pd.concat([part(texts[i:i + _SLICE]) for i in range(0, len(texts), _SLICE)], ignore_index=True)

    return measure


def score_texts(docs: DataFrame, counts: CorpusCounts) -> DataFrame:
    """``docs`` rows as ``(doc_id, n_tokens, n_known, base_score, score)`` under the model of ``counts``."""
    spark = docs.sparkSession
    table = counts.words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas().sort_values("word")
    keys, n = table["word"].to_numpy(np.int64), table["n"].to_numpy(np.int64)
    total = counts.tokens + counts.distinct + 1
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    scored = None
    for shard, shards, filters in build_filters(counts):
        sent = spark.sparkContext.broadcast((filters, CommonWords(keys, n, filters)))
        measure = _measure(sent, total, counts.discount, shard, shards)
        measured = rows.select("row", "doc_id", measure("text").alias("s")).select("row", "doc_id", "s.*")
        scored = (measured if scored is None else scored.join(measured.select("row", F.col("gain").alias("more")), "row")
                  .withColumn("gain", F.col("gain") + F.col("more")).drop("more")).checkpoint()

    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.words, "word").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs"), F.count("*").alias("rare_known"))
    base = F.col("common") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        base.alias("base_score"), (base + F.col("gain")).alias("score"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Documents that the model does not learn from."""
    return id_remainder(doc_id, 7) == 2


def document_log_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram log10 probability of every document under a model of the training documents."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_corpus(docs.where(~is_held_out(F.col("doc_id"))), new_run_dir(spark, "counts"))
    return score_texts(docs, counts).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(counts.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
