"""The streaming session operator equals the one-pass replay for any slicing."""

from __future__ import annotations

from collections import Counter

from eventloom.plans import readings, tags
from eventloom.workspace import new_run_dir
from tests.test_watermark_sessions import _random_rows


def test_reading_sessions_stream_equals_batch(spark):
    rows = [(s, k, t, v, s) for s, k, t, v in _random_rows(5, 300)]
    df = spark.createDataFrame(rows, readings.READINGS_SCHEMA)
    want = Counter(tuple(r) for r in readings.session_sums_of(readings.replayed_sessions(df)).collect())
    for slices in (1, 3, 6):
        got = readings.sessions_streamed(df, new_run_dir(spark, "t_sessions"), slices=slices)
        assert Counter(tuple(r) for r in got.collect()) == want, slices


def test_tag_sessions_stream_equals_batch(spark, sf001):
    df = tags.tagged_rows(spark, sf001)
    want = Counter(tuple(r) for r in tags.session_distinct_counts_batch(spark, sf001).collect())
    got = tags.session_distinct_stream(df, new_run_dir(spark, "t_tag_sessions"), slices=3)
    assert Counter(tuple(r) for r in got.collect()) == want
