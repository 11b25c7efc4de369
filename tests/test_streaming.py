"""Streaming forms equal their batch forms and resume from a checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventloom.functions.text import explode_tokens
from eventloom.operators import running
from eventloom.plans import words
from eventloom.streaming.replay import Replay
from eventloom.streaming.runner import StatefulScan, UpsertCounts
from eventloom.workspace import new_run_dir

TEXTS = ["a b a", "", "  ", None, "b  c", "a", "c c c", "a\tb", "b a ", "x"] * 3


def _lines(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), words.TEXT_LINES_SCHEMA)


def _batch(spark):
    toks = explode_tokens(_lines(spark), "line", ["line_id"])
    return {tuple(r) for r in words.running_word_count_of(toks, ["line_id", "pos"], "line_id").collect()}


def test_stream_equals_batch_for_any_slicing(spark):
    want = _batch(spark)
    for slices in (1, 3, 7):
        got = words.running_word_count_stream(spark, _lines(spark), new_run_dir(spark, "t_running"), slices=slices)
        rows = [tuple(r) for r in got.collect()]
        assert len(rows) == len(want) and set(rows) == want, slices


class Stopped(Exception):
    """Stands for a lost driver."""


def test_a_job_stopped_inside_a_batch_goes_on_where_it_stopped(spark):
    work = new_run_dir(spark, "t_restart")
    body = StatefulScan(
        keys=["token"],
        prepare=lambda b: explode_tokens(b, "line", ["line_id"]),
        scan=lambda rows, init: running.running_count(rows, ["token"], ["line_id", "pos"], init=init, with_state=True),
        emit=lambda out: out.select("line_id", F.col("pos").cast("int").alias("pos"), F.col("token").alias("word"),
                                    F.col("_pos").alias("running_count")),
        out_dir=f"{work}/out", state_dir=f"{work}/state",
    )

    def stops_after_writing(batch, batch_id):
        body(batch, batch_id)
        if batch_id == 1:
            raise Stopped

    with pytest.raises(StreamingQueryException):
        Replay(_lines(spark), "line_id", f"{work}/source", 3).run_batches(stops_after_writing, f"{work}/checkpoint")
    for _ in range(2):
        Replay(_lines(spark), "line_id", f"{work}/source", 3).run_batches(body, f"{work}/checkpoint")
        got = [tuple(r) for r in spark.read.parquet(f"{work}/out").drop("batch_id").collect()]
        want = _batch(spark)
        assert len(got) == len(want) and set(got) == want


def test_a_job_run_again_on_its_folder_repeats_no_row(spark):
    work = new_run_dir(spark, "t_again")
    for _ in range(2):
        rows = [tuple(r) for r in words.running_word_count_stream(spark, _lines(spark), work, slices=2).collect()]
        assert len(rows) == len(_batch(spark)) and set(rows) == _batch(spark)


def test_state_is_rewritten_only_where_touched_and_old_versions_go(spark):
    folder = new_run_dir(spark, "t_state")
    totals = UpsertCounts(["k"], lambda b: b.groupBy("k").agg(F.count("*").alias("n")), folder, "k STRING, n BIGINT")
    batches = [["a", None, "b"], ["a"], ["a"], [None], []]
    for i, keys in enumerate(batches):
        totals(spark.createDataFrame([(k,) for k in keys], "k STRING"), i)
    totals(spark.createDataFrame([], "k STRING"), 4)  # repeated
    assert {tuple(r) for r in totals.latest(spark).collect()} == {("a", 3), ("b", 1), (None, 2)}
    local = folder.removeprefix("file:")
    assert sorted(os.listdir(f"{local}/index")) == ["v=3", "v=4"]
    left = [f"{batch}/{bucket}" for batch in os.listdir(f"{local}/rows") for bucket in os.listdir(f"{local}/rows/{batch}") if bucket.startswith("_bucket")]
    assert len(left) <= 4  # three keys, and one that the last repeatable batch could still need
