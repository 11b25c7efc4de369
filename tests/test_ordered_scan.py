"""The two-level ordered scan against a row-by-row model, with and without carried state."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from eventloom.operators.ordered import ScanSpec, common_key_blocks, ordered_scan
from eventloom.streaming.state import replace_keys


def _rows(seed=7, n=300):
    rng = random.Random(seed)
    keys = ["a", "b", "B", None, "hot", "hot", "hot", "hot"]
    return [(i, rng.choice(keys), rng.choice([None, 1, 2, -5, 2**31 - 1]), rng.randint(0, 40)) for i in range(n)]


def _model(rows, size):
    hist = defaultdict(list)
    out = {}
    for seq, k, v, t in rows:
        h = hist[k]
        prior = max((x[3] for x in h), default=None)
        h.append((seq, k, v, t))
        vals = [x[2] for x in h]
        nn = [x for x in vals if x is not None]
        win = [x for x in vals[-size:] if x is not None]
        out[seq] = (len(h), sum(nn) if nn else None, prior, sum(win) if win else None)
    return out


def _got(df):
    res = {}
    for r in df.collect():
        w = [e.v for e in r._window if e.v is not None]
        res[r.seq] = (r._pos, r._sum, r._prior_max, sum(w) if w else None)
    return res


SPEC = ScanSpec(sum_col="v", max_col="t", tail_col="v", tail=4)
SCHEMA = "seq long, k string, v int, t long"


def test_scan_matches_model(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    for blocks in (1, 5, 17):
        assert _got(ordered_scan(df, ["k"], ["seq"], SPEC, blocks=blocks)) == _model(rows, 4)


def test_scan_with_carried_state_matches_one_pass(spark):
    rows = _rows(seed=11)
    want = _model(rows, 4)
    cuts = [0, 37, 38, 150, 299, len(rows)]
    state = None
    got = {}
    for lo, hi in zip(cuts, cuts[1:]):
        part = spark.createDataFrame(rows[lo:hi], SCHEMA)
        out, new_state = ordered_scan(part, ["k"], ["seq"], SPEC, init=state, blocks=3, with_state=True)
        got.update(_got(out))
        state = replace_keys(state, new_state, ["k"]).cache()
    assert got == want


def test_global_prior_max_has_no_single_partition_exchange(spark):
    df = spark.range(1000).selectExpr("id AS seq", "id % 97 AS t")
    out = ordered_scan(df, [], ["seq"], ScanSpec(max_col="t"), blocks=8)
    out.collect()
    lines = out._jdf.queryExecution().executedPlan().toString().splitlines()
    # A single partition may only receive the block summaries (one row per block),
    # never the rows themselves.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate" in lines[i + 1], "\n".join(lines)
    plan = "\n".join(lines)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_a_count_window_shuffles_its_rows_once(spark):
    df = spark.range(1000).selectExpr("id AS seq", "CAST(id % 7 AS STRING) AS k", "id % 5 AS v").repartition(3)
    out = ordered_scan(df, ["k"], ["seq"], ScanSpec(tail_col="v", tail=3), blocks=4)
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    by_block = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "_scan_block" in line]
    assert len([line for line in by_block if "ReusedExchange" not in line]) == 1 < len(by_block), plan


def test_summaries_of_blocks_hold_nulls_and_ties(spark):
    rows = [(0, None, None, 5), (1, None, None, 9), (1, None, None, 9), (2, "", None, 3), (3, None, 4, 1), (4, "", 2, 8), (5, None, None, 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert ordered_scan(df.limit(0), ["k"], ["seq"], SPEC, block=F.col("seq")).count() == 0
    for ties, priors in (("rows", [None, 5, 9, None, 9, 3, 9]), ("range", [None, 5, 5, None, 9, 3, 9])):
        spec = ScanSpec(sum_col="v", max_col="t", max_ties=ties, tail_col="v", tail=2)
        got = ordered_scan(df, ["k"], ["seq"], spec, block=F.col("seq")).orderBy("seq", "_pos").collect()
        assert [(r.seq, r.k, r.v, r.t) for r in got] == rows
        assert [r._prior_max for r in got] == priors
        assert [(r._pos, r._sum) for r in got] == [(1, None), (2, None), (3, None), (1, None), (4, 4), (2, 2), (5, 4)]
        assert [[e.v for e in r._window] for r in got] == [[None], [None, None], [None, None], [None], [None, 4], [None, 2], [4, None]]


def test_only_cut_keys_are_summarised(spark):
    rows = _rows(seed=5) + [(300 + i, f"rare{i}", i, 0) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, k string, v long, t long").repartition(5)
    cut, block = common_key_blocks(df, ["k"], "seq", 4)
    assert df.where(cut).select("k").distinct().count() == 4
    assert df.where(~cut).select(block).distinct().collect() == [(0,)]
    want = _model(rows, 3)
    for spec in (ScanSpec(sum_col="v", max_col="t"), ScanSpec(sum_col="v", max_col="t", tail_col="v", tail=3)):
        out = ordered_scan(df, ["k"], ["seq"], spec, block=block, cut=cut)
        assert out.columns[:4] == df.columns
        keys = {r[0]: r[1] for r in rows}
        got = {r.seq: (r._pos, r._sum, r._prior_max) for r in out.collect() if r.k == keys[r.seq]}
        assert got == {seq: result[:3] for seq, result in want.items()}
