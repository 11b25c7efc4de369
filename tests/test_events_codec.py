"""Lenient raw-event decoding, strict typed decoding and the typed JSON encoder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventloom.functions.events import _keep_digits, decode_raw_events, decode_typed_events, typed_event_json

RAW = [
    ('{"status":"ok","direction":"in","event_ts":1500}', ("ok", "in", 1500)),
    ('{"status":"ok"}', ("ok", None, 0)),
    ('{"status":"ok","event_ts":null,"z":1}', ("ok", None, 0)),
    ('{"status":5,"direction":true,"event_ts":"1500"}', ("5", "true", 1500)),
    ('{"status":"ok","event_ts":1500.0}', ("ok", None, 1500)),
    ('{"Status":"ok"}', (None, None, 0)),
    ('{status:"ok",event_ts:1}', ("ok", None, 1)),
    ("{'status':'ok'}", ("ok", None, 0)),
    ('{"status":"ok",/* relay */"direction":"in"}', ("ok", "in", 0)),
    ('{"status":"a","status":"b"}', ("b", None, 0)),
    ('{"status":"ok","src":{"fw":"1.2"}}', ("ok", None, 0)),
    ('{"status":1.50,"direction":1e3}', ("1.50", "1e3", 0)),
    ('{"status":"ok"} // relay', ("ok", None, 0)),
    ('{"status":"ok","tags":[1]}', ("ok", None, 0)),
]
BAD = ['{bad', 'null', '[1]', '', '  ', 'ok', '{"status":"ok","event_ts":1',
       '{"event_ts":1500.5}', '{"event_ts":"abc"}', '{"event_ts":true}', '{"status":{"a":1}}',
       '{"status":"ok"} x', '{"status":"ok"} {"status":"ok"}', '{"status":"ok"},{"status":"ok"}', '{"status":"ok"}] x',
       '{"direction":[1]}', '{"event_ts":12345678901234567890}']


def test_raw_decoder(spark):
    values = [(v.encode(),) for v, _ in RAW] + [(v.encode(),) for v in BAD] + [(None,), (b'{"status":"ok\xff"}',)]
    df = spark.createDataFrame(values, "value binary")
    got = decode_raw_events(df).select("value", "_good", "status", "direction", "event_ms").collect()
    by_value = {None if r.value is None else bytes(r.value).decode("utf-8", "replace"): r for r in got}
    for text, (status, direction, ms) in RAW:
        r = by_value[text]
        assert r._good and (r.status, r.direction, r.event_ms) == (status, direction, ms), text
    for text in BAD:
        assert not by_value[text]._good, text
    assert not by_value[None]._good
    assert by_value['{"status":"ok�"}'].status == "ok�"


def test_typed_decoder_and_encoder_round_trip(spark):
    df = spark.createDataFrame([("ok", "in", 1500), ("ök \"q\"", None, 0)], "status string, direction string, ms long")
    msgs = df.select(typed_event_json(F.col("status"), F.col("direction"), F.timestamp_millis("ms")).alias("v"))
    texts = sorted(r.v for r in msgs.collect())
    assert '{"status":"ok","direction":"in","rowtime":"1970-01-01T00:00:01.500Z"}' in texts
    assert '{"status":"ök \\"q\\"","direction":null,"rowtime":"1970-01-01T00:00:00.000Z"}' in texts
    back = decode_typed_events(msgs.select(F.col("v").cast("binary").alias("value")))
    rows = sorted((r.status, r.direction, r.rowtime) for r in back.collect())
    assert rows == [("ok", "in", dt.datetime(1970, 1, 1, 0, 0, 1, 500000)),
                    ("ök \"q\"", None, dt.datetime(1970, 1, 1))]


def test_typed_decoder_rejects(spark):
    cases = {
        '{"rowtime":"2026-05-04T03:35:40.396Z"}': True,
        '{"rowtime":"2026-05-04T03:35:40.123456789Z"}': True,
        '{"rowtime":null}': True,
        '{"status":"x"}': True,
        '{"rowtime":"2026-05-04T03:35:40+02:00"}': False,
        '{"rowtime":"2026-05-04 03:35:40"}': False,
        '{"rowtime":1777866301209}': False,
        '{"rowtime":"yesterday"}': False,
        "{'rowtime':null}": False,
        '{rowtime:null}': False,
        'null': False,
        '': False,
    }
    df = spark.createDataFrame([(k.encode(),) for k in cases], "value binary")
    got = {bytes(r.value).decode(): r for r in decode_typed_events(df).collect()}
    for text, good in cases.items():
        assert got[text]._good == good, text
    assert got['{"rowtime":"2026-05-04T03:35:40.123456789Z"}'].rowtime == dt.datetime(2026, 5, 4, 3, 35, 40, 123456)


def test_typed_decoder_is_strict(spark):
    good = '{"status":1.50,"direction":"in","rowtime":"2026-05-04T03:35:40.396Z"}'
    bad = [good + " x", good + good, '{"rowtime":"2026-05-04T03:35:40Z\\n"}']
    df = spark.createDataFrame([(v.encode(),) for v in [good, *bad]], "value binary")
    got = {bytes(r.value).decode(): r for r in decode_typed_events(df).collect()}
    assert got[good]._good and got[good].status == "1.50"
    assert not any(got[v]._good for v in bad)


def test_numbers_keep_their_digits_by_their_place(spark):
    cases = [('{"status":"1.5","x":{"status":1.50}}', "1.5"), ('{"status":1.50,"x":{"status":1.5}}', "1.50"),
             ('{"s":"status: 2.50,","status":2.5e0}', "2.5e0"), ('{"status":1.50/* 2.5 */}', "1.50"), ('{"status":01.5}', None)]
    rows = spark.createDataFrame([(i, text.encode()) for i, (text, _) in enumerate(cases)], "i INT, value BINARY")
    assert [r.status for r in decode_raw_events(rows).orderBy("i").collect()] == [want for _, want in cases]


def test_filtering_decoded_messages_parses_each_once(spark):
    messages = spark.createDataFrame([(b'{"status":"ok","event_ts":1}',)], "value BINARY")
    for decode in (decode_raw_events, decode_typed_events):
        plan = decode(messages).where("_good").select("status")._jdf.queryExecution().optimizedPlan().toString()
        # One parse as an object, one more only for texts that hold a closing bracket.
        assert plan.count("from_json") <= 2, plan


def test_only_numbers_that_parsing_rewrites_are_quoted(spark):
    texts = {
        '{"n":5,"t":"2020-01-01T12:30:45.250Z"}': '{"n":5,"t":"2020-01-01T12:30:45.250Z"}',
        '{"n":1.50,"t":"12:30:45.250Z"}': '{"n":"1.50","t":"12:30:45.250Z"}',
        '{"n":-0,"t":"1.5"}': '{"n":"-0","t":"1.5"}',
        '[1e3]': '["1e3"]',
        '{"n": 12345678901234567890 }': '{"n": "12345678901234567890" }',
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", _keep_digits(F.col("t")).alias("kept"))
    assert dict(map(tuple, rows.collect())) == texts
