"""Topic jobs checked against plain-Python models and against each other.

Messages that Python's standard JSON parser accepts as one object are decoded
here independently and compared field by field; the lenient extensions
(unquoted names, comments, single quotes) are covered by the codec tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pandas as pd
import pytest

from eventloom.plans import topics


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return topics.raw_messages(spark, sf001).toPandas().drop_duplicates(["topic", "partition", "offset"])


def _expected_decode(value: bytes | None):
    if value is None:
        return None
    text = bytes(value).decode("utf-8", "replace")
    try:
        obj = json.loads(text, object_pairs_hook=lambda pairs: dict(pairs))
    except ValueError:
        return "unknown"
    if not isinstance(obj, dict):
        return None

    def as_text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (dict, list)):
            raise TypeError
        return str(v) if not isinstance(v, str) else v

    try:
        status, direction = as_text(obj.get("status")), as_text(obj.get("direction"))
    except TypeError:
        return None
    ets = obj.get("event_ts")
    if ets is None:
        ms = 0
    elif isinstance(ets, bool):
        return None
    elif isinstance(ets, int):
        ms = ets
    elif isinstance(ets, float):
        if ets != int(ets):
            return None
        ms = int(ets)
    else:
        try:
            f = float(ets)
        except ValueError:
            return None
        if f != int(f):
            return None
        ms = int(f)
    return status, direction, ms


def test_decode_splits_messages_and_matches_model(spark, sf001, raw):
    good = topics.event_decode(spark, sf001).toPandas()
    bad = topics.event_decode_rejects(spark, sf001).toPandas()
    def ids(df):
        return Counter(zip(df["partition"], df["offset"]))

    assert ids(good) + ids(bad) == ids(raw)
    assert not (set(ids(good)) & set(ids(bad)))
    decoded = {(p, o): (s, d, ts) for p, o, s, d, ts in good[["partition", "offset", "status", "direction", "event_ts"]]
               .itertuples(index=False)}
    epoch = dt.datetime(1970, 1, 1)
    checked = 0
    for p, o, v in raw[["partition", "offset", "value"]].itertuples(index=False):
        want = _expected_decode(v)
        if want == "unknown":
            continue
        checked += 1
        if want is None:
            assert (p, o) not in decoded, v
        else:
            s, d, ts = decoded[(p, o)]
            got_ms = (pd.Timestamp(ts).to_pydatetime().replace(tzinfo=None) - epoch) // dt.timedelta(milliseconds=1)
            assert (s, d, got_ms) == want, v
    assert checked > len(raw) * 0.9


def test_etl_round_trip_keeps_every_value(spark, sf001):
    decoded = topics.event_decode(spark, sf001).select("status", "direction", "event_ts")
    back = topics.two_stage_event_etl(spark, sf001)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, decoded.collect()))
    typed = topics.raw_to_typed_topic(spark, sf001).collect()
    assert len(typed) == decoded.count()
    assert all(r.key is None and r.value.startswith('{"status":') and r.value.endswith('Z"}') for r in typed)


def test_counts_and_running_counts(spark, sf001, raw):
    good = topics.event_decode(spark, sf001).toPandas()
    counts = topics.status_direction_counts(spark, sf001).toPandas()
    want = Counter(zip(good["status"], good["direction"]))
    got = {(s, d): n for s, d, n in counts.itertuples(index=False)}
    assert {k: v for k, v in got.items()} == {k: v for k, v in want.items()}
    arrival = raw.set_index(["partition", "offset"])["timestamp"]
    good["ts"] = [arrival[(p, o)] for p, o in zip(good["partition"], good["offset"])]
    good = good.sort_values(["ts", "partition", "offset"], kind="mergesort")
    good["want"] = good.groupby(good["direction"].fillna("\0null"), sort=False).cumcount() + 1
    running = topics.direction_running_count(spark, sf001).toPandas()
    merged = good.merge(running, on=["partition", "offset"])
    assert len(merged) == len(good) == len(running)
    assert (merged["want"] == merged["running_count"]).all()


def test_late_raw_events_model(spark, sf001, raw):
    good = topics.event_decode(spark, sf001).toPandas()
    arrival = raw.set_index(["partition", "offset"])["timestamp"]
    good["ts"] = [arrival[(p, o)] for p, o in zip(good["partition"], good["offset"])]
    good = good.sort_values(["ts", "partition", "offset"], kind="mergesort")
    want, best = set(), None
    for p, o, e in good[["partition", "offset", "event_ts"]].itertuples(index=False):
        e = pd.Timestamp(e)
        if best is not None and e <= best - pd.Timedelta(milliseconds=1):
            want.add((p, o, best - pd.Timedelta(milliseconds=1)))
        best = e if best is None else max(best, e)
    got = {(r.partition, r.offset, pd.Timestamp(r.watermark)) for r in topics.late_raw_events(spark, sf001).collect()}
    assert got == want


def test_typed_read_and_rejects_cover_every_message(spark, sf001):
    msgs = topics.typed_messages(spark, sf001).dropDuplicates(["topic", "partition", "offset"]).count()
    good = topics.typed_topic_read(spark, sf001).count()
    bad = topics.typed_topic_rejects(spark, sf001).count()
    assert good + bad == msgs
