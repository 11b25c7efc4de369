"""``foreachBatch`` bodies that keep per-key results, and the jobs that run them over a replayed table.

A micro-batch starts from the state that the one before it left, and writes its rows and state to places of its
own, over what a failed attempt left there.  So a repeated batch counts once, and micro-batch
boundaries never change a result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.streaming.replay import Replay
from eventloom.streaming.state import KeyedState, replace_keys, state_of_present_keys
from eventloom.streaming.versions import read_if_written


class StatefulScan:
    """A ``foreachBatch`` body that keeps per-key scan state across batches.

    ``prepare`` turns the raw batch into the rows to scan; ``scan(rows, init)``
    returns ``(out, state)`` as the operators in ``eventloom.operators.running``
    do with ``with_state=True``; ``emit`` shapes ``out`` for the sink.
    """

    def __init__(
        self,
        keys: Sequence[str],
        prepare: Callable[[DataFrame], DataFrame],
        scan: Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]],
        emit: Callable[[DataFrame], DataFrame],
        out_dir: str,
        state_dir: str,
        print_dir: str | None = None,
        print_line: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.state = KeyedState(state_dir, keys)
        self.prepare = prepare
        self.scan = scan
        self.emit = emit
        self.out_dir = out_dir
        self.print_dir = print_dir
        self.print_line = print_line

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        keys = self.state.keys
        rows = self.prepare(batch).persist()
        try:
            touched = self.state.touched(rows)
            before = self.state.read(batch.sparkSession, batch_id, touched)
            out, state = self.scan(rows, state_of_present_keys(before, rows, keys))
            result = self.emit(out).persist()
            result.write.mode("overwrite").parquet(f"{self.out_dir}/batch_id={batch_id}")
            if self.print_dir and self.print_line:
                self.print_line(result).write.mode("overwrite").option("lineSep", "\n").text(f"{self.print_dir}/batch_id={batch_id}")
            result.unpersist()
            # Both the new rows and the choice of old ones to keep read the state.
            state = state.persist()
            self.state.write(replace_keys(before, state, keys), batch_id, touched)
            state.unpersist()
        finally:
            rows.unpersist()


class UpsertCounts:
    """``foreachBatch`` body that adds a batch's totals per key to a stored table."""

    def __init__(self, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame], table_dir: str, schema: str):
        self.table = KeyedState(table_dir, keys)
        self.aggregate = aggregate
        self.schema = schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        totals = self.aggregate(batch).persist()
        touched = self.table.touched(totals)
        before = self.table.read(batch.sparkSession, batch_id, touched)
        self.table.write(totals if before is None else add_totals(before, totals, self.table.keys), batch_id, touched)
        totals.unpersist()

    def latest(self, spark: SparkSession) -> DataFrame:
        return self.table.latest(spark, self.schema)


def add_totals(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge per-key totals: matching keys add up, new keys are inserted."""
    values = [c for c in new.columns if c not in keys]
    return old.unionByName(new).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


def stateful_scan_job(table: DataFrame, replay_col: str, body_args: dict, out_schema: str, work_dir: str, slices: int = 2) -> DataFrame:
    """Stream ``table`` through a ``StatefulScan`` and return every row it wrote.

    ``body_args`` are the ``StatefulScan`` arguments except the folders.  Run again on the same folder, the job goes
    on where it stopped.
    """
    body = StatefulScan(out_dir=f"{work_dir}/out", state_dir=f"{work_dir}/state", **body_args)
    Replay(table, replay_col, f"{work_dir}/source", slices).run_batches(body, f"{work_dir}/checkpoint")
    return read_if_written(table.sparkSession, f"{work_dir}/out", out_schema)


def upsert_job(table: DataFrame, replay_col: str, keys: Sequence[str], aggregate, out_schema: str, work_dir: str, slices: int = 2) -> DataFrame:
    """Stream ``table`` and merge each batch's aggregate into a keyed table."""
    body = UpsertCounts(keys, aggregate, f"{work_dir}/table", out_schema)
    Replay(table, replay_col, f"{work_dir}/source", slices).run_batches(body, f"{work_dir}/checkpoint")
    return body.latest(table.sparkSession)
