"""Small inputs with known results: tokens, word counts, count windows, sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventloom.functions.text import explode_tokens, split_tokens, word_counts
from eventloom.operators import running
from eventloom.operators.sessions import SESSION_START, gap_sessions
from eventloom.plans import readings, tags, words


def test_split_matches_jvm_split(spark):
    cases = {
        "a  b": ["a", "", "b"], "a\r\nb": ["a", "", "b"], " a": ["", "a"], "a ": ["a"], "a \t\n": ["a"],
        "": [""], " ": [], "a\x0bb": ["a", "b"], "a\x0cb": ["a", "b"], "a\xa0b": ["a\xa0b"], "A a,": ["A", "a,"],
        "a\u200bb c": ["a\u200bb", "c"],
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "l string")
    got = {r.l: r.t for r in df.select("l", split_tokens(F.col("l")).alias("t")).collect()}
    assert got.pop(None) is None
    assert got == cases


def _lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), words.TEXT_LINES_SCHEMA)


def test_word_totals_running_and_window(spark):
    lines = _lines(spark, ["hello world", "hello flink", "hello hadoop"])
    toks = explode_tokens(lines, "line", ["line_id"])
    totals = {r.word: r["count"] for r in word_counts(toks).collect()}
    assert totals == {"hello": 3, "world": 1, "flink": 1, "hadoop": 1}
    run = words.running_word_count_of(toks, ["line_id", "pos"], "line_id").where("word = 'hello'")
    assert sorted(r.running_count for r in run.collect()) == [1, 2, 3]
    win = words.count_window_word_count_of(toks, ["line_id", "pos"], "line_id").orderBy("line_id")
    assert [r.window_sum for r in win.where("word = 'hello'").collect()] == [1, 2, 2]


def _one_key(spark, values):
    return spark.createDataFrame([(i, "k", i, v, i) for i, v in enumerate(values)], readings.READINGS_SCHEMA)


def test_count_windows_on_powers_of_two(spark):
    df = _one_key(spark, [1, 2, 4, 8, 16, 32])
    order = ["arrived", "seq"]
    run = running.running_sum(df, ["key"], order, "value").orderBy("seq")
    assert [r._sum for r in run.collect()] == [1, 3, 7, 15, 31, 63]
    for size, slide, want in [(2, 1, [1, 3, 6, 12, 24, 48]), (3, 2, [3, 14, 56]), (2, 3, [6, 48]), (5, 3, [7, 62])]:
        fired = running.count_window_sum(df, ["key"], order, "value", size, slide, blocks=3).orderBy("seq")
        assert [r._window_sum for r in fired.collect()] == want, (size, slide)


def test_in_order_sessions(spark):
    rows = [("a", 1, 1), ("b", 1, 1), ("b", 3, 1), ("b", 5, 1), ("c", 6, 1), ("a", 10, 1), ("c", 11, 1)]
    df = spark.createDataFrame([(i, k, t, v, i) for i, (k, t, v) in enumerate(rows)], readings.READINGS_SCHEMA)
    got = sorted(tuple(r) for r in readings.session_sums_of(readings.replayed_sessions(df)).collect())
    assert got == [("a", 1, 4, 1), ("a", 10, 13, 1), ("b", 1, 8, 3), ("c", 6, 9, 1), ("c", 11, 14, 1)]


def test_out_of_order_sessions_with_distinct_counts(spark):
    rows = [(1, 2, "Hello"), (2, 2, "Hello"), (8, 2, "Hello"), (10, 3, "Hello"), (9, 9, "Hello World"),
            (4, 1, "Hello"), (16, 16, "Hello")]
    df = spark.createDataFrame([(i, a, b, c, i) for i, (a, b, c) in enumerate(rows)], tags.TAGGED_SCHEMA)
    got = sorted(tuple(r) for r in tags.session_distinct_counts_of(tags.replayed_sessions(df)).collect())
    def ms(n):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=n)

    assert got == [("Hello", 1, ms(21)), ("Hello", 3, ms(15)), ("Hello World", 1, ms(14))]


def test_touching_sessions_merge(spark):
    df = spark.createDataFrame([(0, "k", 1, 1, 0), (1, "k", 4, 1, 1), (2, "k", 8, 1, 2)], readings.READINGS_SCHEMA)
    for blocks in (1, 2, 3):
        rows = gap_sessions(df, ["key"], "t", 3, blocks=blocks).groupBy(SESSION_START).count().collect()
        assert sorted((r[SESSION_START], r["count"]) for r in rows) == [(1, 2), (8, 1)]
