"""Arrival-order sessions with a per-row watermark, against a sequential model.

The model replays every row of the input one at a time with no segmenting,
exactly as the rules are stated, so it checks both the state machine and the
cut of each key's arrivals into independent segments.
"""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Row
from pyspark.sql import functions as F

from eventloom.operators import sessions as sessions_module
from eventloom.operators.sessions import DROPPED, SESSION, WATERMARK, gap_sessions, watermark_sessions


def model(rows, gap, delay):
    """rows: (seq, key, t, value) in arrival order. Returns (sessions, dropped seqs, marks)."""
    mark = None
    open_by_key = {}
    closed = []
    dropped = set()
    marks = {}
    for seq, key, t, value in rows:
        marks[seq] = mark
        sessions = open_by_key.setdefault(key, [])
        if mark is not None:
            still = []
            for s in sessions:
                (still if s["end"] - 1 > mark else closed).append(s)
            open_by_key[key] = sessions = still
        touching = [s for s in sessions if s["start"] <= t + gap and s["end"] >= t]
        if not touching:
            if mark is not None and t + gap - 1 <= mark:
                dropped.add(seq)
            else:
                sessions.append({"key": key, "start": t, "end": t + gap, "sum": value, "n": 1})
        else:
            merged = {"key": key, "start": min([t] + [s["start"] for s in touching]),
                      "end": max([t + gap] + [s["end"] for s in touching]),
                      "sum": value + sum(s["sum"] for s in touching), "n": 1 + sum(s["n"] for s in touching)}
            open_by_key[key] = [s for s in sessions if all(s is not x for x in touching)] + [merged]
        mark = t - delay if mark is None else max(mark, t - delay)
    for sessions in open_by_key.values():
        closed.extend(sessions)
    return Counter((s["key"], s["start"], s["end"], s["sum"]) for s in closed), dropped, marks


def _random_rows(seed, n=400):
    rng = random.Random(seed)
    keys = ["hot", "hot", "hot", "a", "b", None]
    rows, clock = [], 1000
    for seq in range(n):
        clock += rng.choice([0, 1, 1, 2, 3, 5])
        lateness = rng.choice([0, 0, 0, 1, 2, 4, 9, 30, 200])
        rows.append((seq, rng.choice(keys), clock - lateness, rng.choice([1, 2, 2**31 - 1, -7])))
    return rows


def _run(spark, rows, gap, delay, blocks):
    df = spark.createDataFrame([(s, k, t, v, s) for s, k, t, v in rows],
                               "seq BIGINT, key STRING, t BIGINT, value INT, arrived BIGINT")
    out = watermark_sessions(df, ["key"], "t", ["arrived", "seq"], gap, delay, blocks=blocks).cache()
    kept = out.where(~F.col(DROPPED)).groupBy("key", *SESSION).agg(
        F.min("t"), F.max("t") + gap, F.sum(F.col("value").cast("long")))
    sessions = Counter(tuple(r)[0:1] + tuple(r)[4:] for r in kept.collect())
    dropped = {r.seq for r in out.where(F.col(DROPPED)).collect()}
    marks = {r.seq: r[WATERMARK] for r in out.select("seq", WATERMARK).collect()}
    return sessions, dropped, marks


def test_matches_sequential_model(spark):
    for seed, gap, delay, blocks in [(1, 3, 1, 4), (2, 5, 10, 3), (3, 3, 0, 1), (4, 2, 3, 7)]:
        rows = _random_rows(seed)
        want = model(rows, gap, delay)
        got = _run(spark, rows, gap, delay, blocks)
        assert got[2] == want[2], "watermarks differ"
        assert got[1] == want[1], f"dropped rows differ for seed {seed}"
        assert got[0] == want[0], f"sessions differ for seed {seed}"


def test_late_row_inside_open_session_is_kept(spark):
    # (a, 100) opens [100, 103); the watermark after it is 99; (a, 98) touches the open session.
    rows = [(0, "a", 100, 1), (1, "a", 98, 1), (2, "b", 200, 1), (3, "a", 10, 1)]
    sessions, dropped, _ = _run(spark, rows, 3, 1, 2)
    assert dropped == {3}
    assert sessions == Counter({("a", 98, 103, 2): 1, ("b", 200, 203, 1): 1})


def test_busy_key_is_not_replayed_row_by_row(spark, monkeypatch):
    # One session of 3000 rows, a third of them late, and old rows that move its start back or miss it.
    rows = [(i, "hot", 10000 + i - (40 if i % 3 == 0 else 0), 1) for i in range(3000)]
    rows[5:5] = [(0, "hot", t, 1) for t in (9900, 9930, 9890, 9860, 9920, 9840)]
    rows = [(i, *row[1:]) for i, row in enumerate(rows)]
    replayed = []
    original = sessions_module.replay_segments
    monkeypatch.setattr(sessions_module, "replay_segments", lambda part, *a: replayed.append(part.count()) or original(part, *a))
    for delay in (0, 1, 2):
        want = model(rows, 50, delay)
        got = _run(spark, rows, 50, delay, 4)
        assert (got[0], got[1], got[2]) == want
    assert max(replayed) < 20


def test_close_watermark_matches_sequential_model(spark):
    for seed, gap, delay in [(5, 30, 0), (6, 9, 1), (7, 60, 2), (8, 4, 2)]:
        rows = _random_rows(seed)
        assert _run(spark, rows, gap, delay, 5) == model(rows, gap, delay)


def test_gap_sessions_read_costly_rows_once(spark):
    rows = [(k, t) for k in ("a", "b", None) for t in (0, 2, 2, 9, 12, 30)] + [("a", None), (None, None), ("c", 5)]
    cheap = spark.createDataFrame(rows, "k STRING, t BIGINT")
    found = gap_sessions(cheap.repartition(7), ["k"], "t", 3, blocks=2, ranges_of=cheap)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Repartition 7") == 1
    starts = {0: 0, 2: 0, 9: 9, 12: 9, 30: 30, 5: 5}
    assert sorted(map(str, found.collect())) == sorted(str(Row(k=k, t=t, _session_start=starts[t])) for k, t in rows if t is not None)
