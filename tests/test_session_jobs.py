"""Session jobs over the test tables against the sequential model."""

from __future__ import annotations

from collections import Counter

from eventloom.plans import readings, tags
from tests.test_watermark_sessions import model


def test_session_sums_and_late_readings(spark, sf001):
    pdf = readings.readings(spark, sf001).toPandas().sort_values(["arrived", "seq"], kind="mergesort")
    rows = list(pdf[["seq", "key", "t", "value"]].itertuples(index=False, name=None))
    sessions, dropped, marks = model(rows, readings.SESSION_GAP_MS, readings.WATERMARK_DELAY_MS)
    got = Counter(tuple(r) for r in readings.session_sums(spark, sf001).collect())
    assert got == sessions
    late = {r.seq: r for r in readings.late_readings(spark, sf001).collect()}
    behind = {s for s, _, t, _ in rows if marks[s] is not None and t <= marks[s]}
    assert set(late) == behind
    assert {s for s, r in late.items() if r.dropped} == dropped
    assert all(late[s].watermark == marks[s] for s in late)


def test_session_distinct_counts(spark, sf001):
    pdf = tags.tagged_rows(spark, sf001).toPandas().sort_values(["arrived", "seq"], kind="mergesort")
    rows = list(pdf[["seq", "c", "a", "b"]].itertuples(index=False, name=None))
    _, dropped, marks = model([(s, c, a, 0) for s, c, a, b in rows], tags.SESSION_GAP_MS, tags.WATERMARK_DELAY_MS)
    late = {r.seq: r for r in tags.late_tagged_rows(spark, sf001).collect()}
    assert {s for s, r in late.items() if r.dropped} == dropped
    exact = tags.session_distinct_counts(spark, sf001).collect()
    approx = tags.session_distinct_counts_approx(spark, sf001).collect()
    assert sum(r.distinct_b >= 1 for r in exact) == len(exact)
    ends = Counter((r.c, r.session_end) for r in exact)
    assert ends == Counter((r.c, r.session_end) for r in approx)
    by_end = {(r.c, r.session_end): r.distinct_b for r in exact}
    for r in approx:
        want = by_end[(r.c, r.session_end)]
        assert abs(r.distinct_b - want) <= max(1, 0.05 * want)


def test_session_upsert_equals_session_sums(spark, sf001):
    stored = Counter(tuple(r) for r in readings.session_sums_upsert(spark, sf001).collect())
    assert stored == Counter(tuple(r) for r in readings.session_sums_batch(spark, sf001).collect())


def test_reading_replay_delivers_every_row_once_in_arrival_order(spark, sf001):
    replayed = readings.reading_replay(spark, sf001).toPandas()
    source = readings.readings(spark, sf001).toPandas()
    assert sorted(replayed["seq"]) == sorted(source["seq"])
    spans = replayed.groupby("micro_batch")["arrived"].agg(["min", "max"]).sort_index()
    assert len(spans) > 1
    assert (spans["max"].shift(1).dropna().values <= spans["min"].iloc[1:].values).all()


def test_approximate_distinct_counts_keep_small_sketches(spark, sf001):
    out = tags.session_distinct_counts_approx(spark, sf001)
    # HyperLogLog++ buffers have their full size from the first value on.
    assert "approx_count_distinct" not in out._jdf.queryExecution().optimizedPlan().toString()
    exact = {(r.c, r.session_end): r.distinct_b for r in tags.session_distinct_counts_batch(spark, sf001).collect()}
    got = {(r.c, r.session_end): r.distinct_b for r in out.collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)
