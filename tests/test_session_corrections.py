"""Corrections of stored sessions, and SQL sessions over a registered stream."""

from __future__ import annotations

from eventloom.operators.changes import apply_changes, table_changes
from eventloom.plans import readings, tags
from eventloom.workspace import new_run_dir
from tests.test_watermark_sessions import _random_rows


def test_changes_turn_one_table_into_the_other_however_often_applied(spark):
    old, new = {(1, "a"), (None, "b"), (2, None), (None, None)}, {(1, "a"), (None, "c"), (2, None), (3, None)}
    before, after = (spark.createDataFrame(sorted(rows, key=str), "n INT, s STRING") for rows in (old, new))
    changes = table_changes(before, after)
    assert sorted(map(tuple, changes.collect()), key=str) == sorted([(False, *r) for r in old - new] + [(True, *r) for r in new - old], key=str)
    once = apply_changes(before, changes)
    assert {tuple(r) for r in once.collect()} == new
    twice = apply_changes(once, changes).collect()
    assert len(twice) == len(new) and {tuple(r) for r in twice} == new


def test_changes_are_found_and_applied_without_sorting(spark):
    before, after = (spark.createDataFrame([(1, None), (n, "a")], "n INT, s STRING") for n in (2, 3))
    changes = table_changes(before, after)
    for found in (changes, apply_changes(before, changes)):
        assert "Sort" not in found._jdf.queryExecution().sparkPlan().toString()


def test_corrected_sessions_are_the_complete_ones(spark, tmp_path):
    rows = [(s, k, t, v, s) for s, k, t, v in _random_rows(9, 300)]
    spark.createDataFrame(rows, readings.READINGS_SCHEMA).write.parquet(f"{tmp_path}/keyed_readings.parquet")
    work = new_run_dir(spark, "t_corrections")
    assert readings.session_sums_corrections(spark, str(tmp_path), work).count() > 0
    corrected = {tuple(r) for r in spark.read.parquet(f"{work}/corrected/v=1").collect()}
    assert corrected == {tuple(r) for r in readings.session_sums_all_rows(spark, str(tmp_path)).drop("readings").collect()}


def test_printed_sessions_are_written_once(spark, tmp_path, monkeypatch):
    rows = [(0, "a", 0, 1, 0), (1, None, 1, 5, 1), (2, "a", 2, 3, 2), (3, "a", 90, 4, 3), (3, "a", 90, 4, 3)]
    spark.createDataFrame(rows, readings.READINGS_SCHEMA).write.parquet(f"{tmp_path}/keyed_readings.parquet")
    written = []
    write = readings.write_lines
    monkeypatch.setattr(readings, "write_lines", lambda lines, path: (written.append(path), write(lines, path)))
    got = readings.readings_sessions_labelled_print(spark, str(tmp_path), label="sums", out_dir=f"{tmp_path}/out").collect()
    assert sorted(r.line for r in got) == ["sums> (a,4)", "sums> (a,8)", "sums> (null,5)"]
    assert written == [f"{tmp_path}/out/lines"]


def test_a_delay_leaves_as_many_readings_behind_as_it_says(spark, tmp_path):
    rows = [(s, k, t, v, s) for s, k, t, v in _random_rows(4, 200)]
    spark.createDataFrame(rows, readings.READINGS_SCHEMA).write.parquet(f"{tmp_path}/keyed_readings.parquet")
    got = {r.delay_ms: (r.readings, r.behind) for r in readings.watermark_delay_choice(spark, str(tmp_path)).collect()}
    times = [r[2] for r in rows]
    late = [0] + [max(0, max(times[:i]) - times[i] + 1) for i in range(1, len(times))]
    assert got == {d: (late.count(d), sum(x > d for x in late)) for d in set(late)}


def test_sql_over_a_registered_stream_finds_all_sessions(spark, tmp_path):
    rows = [(s, 1_700_000_000_000 + t, v % 3, k, s) for s, k, t, v in _random_rows(2, 200)] + [(900, 1_700_000_009_000, None, None, 900)]
    table = spark.createDataFrame(rows, tags.TAGGED_SCHEMA)
    table.write.parquet(f"{tmp_path}/tagged_rows.parquet")
    want = {(r.c, r.session_start, r.session_end, r.distinct_b) for r in tags.session_distinct_all_rows(spark, str(tmp_path)).collect()}
    for slices in (1, 4):
        got = tags.session_window_stream(table, new_run_dir(spark, "t_sql"), slices).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
