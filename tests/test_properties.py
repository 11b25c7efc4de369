"""Property tests of the per-key operators against small Python models."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventloom.operators import running
from eventloom.operators.sessions import SESSION_START, gap_sessions

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None, "hot"]), st.one_of(st.none(), st.integers(-5, 2**31 - 1))),
    min_size=1, max_size=60,
)


def _frame(spark, rows):
    return spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, k string, v int")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, size=st.integers(1, 6), slide=st.integers(1, 4), blocks=st.integers(1, 6))
def test_count_window_matches_model(spark, rows, size, slide, blocks):
    hist = defaultdict(list)
    want = {}
    for i, (k, v) in enumerate(rows):
        hist[k].append(v)
        n = len(hist[k])
        if n % slide == 0:
            vals = [x for x in hist[k][-size:] if x is not None]
            want[i] = sum(vals) if vals else None
    fired = running.count_window_sum(_frame(spark, rows), ["k"], ["seq"], "v", size, slide, blocks=blocks)
    assert {r.seq: r._window_sum for r in fired.collect()} == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 60)), min_size=1, max_size=50),
       gap=st.integers(0, 6), blocks=st.integers(1, 5))
def test_gap_sessions_match_model(spark, times, gap, blocks):
    by_key = defaultdict(list)
    for k, t in times:
        by_key[k].append(t)
    want = []
    for k, ts in by_key.items():
        ts = sorted(ts)
        start = prev = ts[0]
        count = 0
        for t in ts:
            if t - prev > gap:
                want.append((k, start, count))
                start, count = t, 0
            prev = t
            count += 1
        want.append((k, start, count))
    df = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(times)], "seq long, k string, t long")
    got = gap_sessions(df, ["k"], "t", gap, blocks=blocks).groupBy("k", SESSION_START).count().collect()
    assert sorted(((r.k, r[SESSION_START], r["count"]) for r in got), key=str) == sorted(want, key=str)
