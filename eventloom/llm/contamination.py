"""Benchmark contamination: one automaton over test items finds their passages in one scan of a text.

Items and documents are normalised to the same words (A-Z in lower case, ASCII punctuation and white
space between words).  Every run of 13 item words is a window; an item with fewer words is one window.
The windows form an Aho-Corasick automaton over word numbers, so a document is read once, whatever the
number of windows, and each hit names its items and its place in the original text.

Results for odd rows: a null or empty text has no words, and an item without words has no windows.  Rows
of a benchmark that share an id are one item; a null id is written as ``null``.  Very long texts are read
in full; repeated documents are judged each on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.row_keys import with_row_keys
from eventloom.sources.tables import read_table

WINDOW = 13
#: Benchmark words in one automaton: about 200 MB in each Python worker.
MOST_WORDS = 200_000

#: ASCII letters to lower case, other ASCII characters but digits to a space; bytes of other characters stay.
_NORMAL = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HITS = ("struct<n_words: long, n_hit: long, items: array<string>, "
        "spans: array<struct<start: int, end: int>>>")


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


class PassageFinder:
    """The automaton over a list of ``(item_id, text)``."""

    def __init__(self, items: list[tuple[str, str]]):
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
                windows.setdefault(tuple(words[i:i + WINDOW]), set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, found in windows.items():
            self.automaton.add_word(window, (len(window), found))
        if windows:
            self.automaton.make_automaton()
        self.empty = not windows

    def find(self, text: str | None) -> tuple[int, int, list[str], list[dict[str, int]]]:
        """Number of words, words inside passages, items, and passages as offsets in the original text."""
        words = words_of(text)
        if self.empty or not words:
            return len(words), 0, [], []
        number = self.numbers.get
        runs, items = [], set()
        for end, (length, found) in self.automaton.iter(tuple([number(w, 0) for w in words])):
            items |= found
            runs.append((end + 1 - length, end + 1))
        if not runs:
            return len(words), 0, [], []
        merged: list[list[int]] = []
        for start, end in sorted(runs):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        places = [m.span() for m in _WORD.finditer(text)]
        spans = [{"start": places[s][0], "end": places[e - 1][1]} for s, e in merged]
        return len(words), sum(e - s for s, e in merged), sorted(items), spans


def passages(text: Column, items: list[tuple[str, str]]) -> Column:
    """What :meth:`PassageFinder.find` says of ``text``, as one struct."""

    @F.pandas_udf(HITS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = PassageFinder(items)
        for texts in batches:
            yield pd.DataFrame([finder.find(t) for t in texts], columns=["n_words", "n_hit", "items", "spans"])

    return find(text)


def benchmark_groups(benchmark: DataFrame) -> list[list[tuple[str, str]]]:
    """The items in groups that each fit one automaton (one group for any usual benchmark)."""
    groups: list[list[tuple[str, str]]] = [[]]
    size = 0
    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text")
    for row in named.where("text is not null").distinct().orderBy("item", "text").toLocalIterator():
        words = len(words_of(row.text))
        if groups[-1] and size + words > MOST_WORDS:
            groups.append([])
            size = 0
        groups[-1].append((row.item, row.text))
        size += words
    return groups


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies inside a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def _join_spans(text: str | None, spans: Iterable[dict[str, int]]) -> tuple[int, list[dict[str, int]]]:
    """The number of words inside any of the sorted ``spans``, and the runs that these words form."""
    spans, runs = list(spans), []
    n_hit = at = reach = 0
    inside = False
    for word in _WORD.finditer(text or ""):
        while at < len(spans) and spans[at]["start"] <= word.start():
            reach = max(reach, spans[at]["end"])
            at += 1
        if word.start() < reach:
            n_hit += 1
            if inside:
                runs[-1]["end"] = word.end()
            else:
                runs.append({"start": word.start(), "end": word.end()})
        inside = word.start() < reach
    return n_hit, runs


def _find_in_groups(rows: DataFrame, groups: list[list[tuple[str, str]]]) -> DataFrame:
    """``(row, doc_id, n_words, n_hit, items, spans)`` for ``rows(row, doc)``, with one scan for each group."""
    parts = None
    for group in groups:
        found = rows.select("row", "doc.doc_id", "doc.text", passages(F.col("doc.text"), group).alias("p")).select(
            "row", "doc_id", F.when(F.col("p.n_hit") > 0, F.col("text")).alias("text"), "p.n_words", "p.items", "p.spans")
        parts = found if parts is None else parts.unionByName(found)
    merged = parts.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.first("text", ignorenulls=True).alias("text"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
    )

    @F.pandas_udf("struct<n_hit: long, spans: array<struct<start: int, end: int>>>")
    def join_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_join_spans(t, s) for t, s in zip(texts, spans)], columns=["n_hit", "spans"])

    return merged.withColumn("joined", join_spans("text", "spans")).select(
        "row", "doc_id", "n_words", "joined.n_hit", "items", "joined.spans")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, items, spans)`` for every row of ``docs``.

    A benchmark too large for one automaton is scanned for in groups, whose findings are merged row by row;
    the result is the same.
    """
    groups = benchmark_groups(benchmark)
    if len(groups) == 1:
        return docs.select("doc_id", passages(F.col("text"), groups[0]).alias("p")).select("doc_id", "p.*")
    return _find_in_groups(with_row_keys(docs.select("doc_id", "text")), groups).drop("row")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in each document: ids, their digest, hit words and the verdict."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "spans",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    benchmark = read_table(spark, data_dir, "benchmark")
    groups = benchmark_groups(benchmark)
    if len(groups) == 1:
        found = passages(F.col("text"), groups[0])
        return docs.where(~is_contaminated(found["n_hit"], found["n_words"]))
    rows = with_row_keys(docs)
    found = _find_in_groups(rows, groups).where(is_contaminated(F.col("n_hit"), F.col("n_words")))
    return rows.join(found.select("row"), "row", "left_anti").select("doc.*")
