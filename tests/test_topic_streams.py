"""Streams over message topics lose nothing and repeat nothing."""

from __future__ import annotations

import datetime as dt

from eventloom.plans import landing, readings
from eventloom.streaming.sessions import StreamingSessions
from eventloom.workspace import new_run_dir


def _messages(partition, first, hour):
    at = dt.datetime(2026, 5, 4, hour)
    return [(None, b"{}", "t", partition, first + i, at + dt.timedelta(seconds=i)) for i in range(5)]


def test_an_empty_micro_batch_changes_nothing(spark):
    folder = new_run_dir(spark, "t_empty")
    rows = spark.createDataFrame([(1, "a", 10, 5, 10), (2, "a", 30, 6, 30)], readings.READINGS_SCHEMA)
    body = StreamingSessions("key STRING", "t", ["arrived", "seq"], gap=3, delay=1, state_dir=f"{folder}/state",
                             out_dir=f"{folder}/out", sum_col="value")
    body(rows, 0)
    body(rows.limit(0), 1)
    assert body.mark.latest(spark).first().mark == 29
    assert body.open.latest(spark).count() == 1


def test_csv_lines_with_more_than_one_line_end_are_rejected(spark):
    lines = ["42", "42\r", "42\r\r", "42\n", "-7", "2147483648"]
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], landing.LANDING_SCHEMA)
    assert [r._kind for r in landing.classify(rows).orderBy("line_no").collect()] == [
        "valid", "valid", "reject", "reject", "valid", "reject"]
