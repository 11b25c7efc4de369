"""Plan checks: scans read only the columns a job needs, and hot paths stay in the JVM."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventloom.plans import events, readings, topics, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(words.word_totals(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(events.events_user_session_distinct(spark, sf001))
    assert "props" not in plan and "ReadSchema: struct<ts:timestamp_ntz,user_id:bigint,event_type:string" in plan
    plan = _plan(readings.session_sums_all_rows(spark, sf001))
    assert "arrived" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_batch_scans_use_no_python(spark, sf001):
    for df in (words.word_count_changelog_of(words.line_tokens(spark, sf001)), events.events_count_window_sum(spark, sf001),
               readings.session_sums_all_rows(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_only_common_words_are_cut_into_blocks(spark, tmp_path):
    # Every text holds "the"; the other words are in two texts far apart.
    texts = [(i, f"the w{i % 200}") for i in range(400)]
    spark.createDataFrame(texts, "doc_id BIGINT, text STRING").write.parquet(str(tmp_path / "documents.parquet"))
    tokens = words.document_tokens(spark, str(tmp_path)).withColumn("block", words.document_blocks(spark, str(tmp_path)))
    blocks = {r.token: r.n for r in tokens.groupBy("token").agg(F.countDistinct("block").alias("n")).collect()}
    assert blocks["the"] > 4
    assert sum(n == 1 for n in blocks.values()) > 180
    counts = words.document_running_word_count(spark, str(tmp_path)).where("word = 'the'").orderBy("doc_id").collect()
    assert [r.running_count for r in counts] == list(range(1, 401))


def test_raw_messages_move_once_and_are_not_sorted(spark, sf001):
    plan = _plan(topics.good_raw_events_once(topics.raw_messages(spark, sf001), "event_ms"))
    assert plan.count("Exchange") == 1 and "Sort" not in plan


def test_device_sessions_of_a_busy_key(spark, tmp_path):
    # Made-up messages: one a minute for ten hours with a break of 31 minutes, and one that is delivered twice.
    minutes = [*range(300), *range(330, 600)]
    rows = [(b"k", f'{{"status":"s{m % 3}","event_ts":{m * 60000}}}'.encode(), "t", 0, m) for m in [*minutes, 7]]
    rows += [(None, b'{"event_ts":5}', "t", 1, 0)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    messages.withColumn("timestamp", F.timestamp_seconds("offset")).write.parquet(str(tmp_path / "raw_messages.parquet"))
    found = topics.device_sessions(spark, str(tmp_path)).select(
        "key", F.unix_millis("session_start"), F.unix_millis("session_end"), "messages", "distinct_status").collect()
    minute, gap = 60000, 30 * 60000
    assert {(r[0] and bytes(r[0]), *r[1:]) for r in found} == {
        (b"k", 0, 299 * minute + gap, 300, 3), (b"k", 330 * minute, 599 * minute + gap, 270, 3), (None, 5, 5 + gap, 1, 0)}
