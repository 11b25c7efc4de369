"""Event-time sessions.

Two forms are provided.

``gap_sessions`` -- every row counts, arrival order plays no part.  Per key,
rows sorted by time form a session while each is at most ``gap`` after the
previous one.  It is computed in two levels like ``ordered_scan``: time is cut
into quantile blocks, each ``(key, block)`` finds its local session openers
with ``lag``, and a small per-key scan over block summaries tells each block
whether its first row opens a session and which session it continues.  A hot
key is spread over all blocks; the final aggregate per session is a hash
aggregate with partial (map-side) aggregation.

``watermark_sessions`` -- rows arrive in an order, and a watermark that trails
the largest event time seen so far closes sessions and drops late rows, row
by row.  Rows of a key can only interact inside one gap session.  A gap session
whose rows all came on time, ahead of the watermark, is a session as it stands and
needs no more than an aggregate.  Only the others are replayed in arrival order, each on its
own, by a small state machine that tracks open sessions and merges them exactly as the rules
say.  A long one is cut further wherever all of its earlier sessions were closed at a row's arrival,
since nothing before can affect what follows.  If the watermark trails closely, a key has one open session at most,
and only rows older than that session's start are replayed; the others need no order.  So a key that never
goes quiet is spread over tasks like any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.operators.ordered import BLOCK, ScanSpec, common_key_blocks, default_blocks, key_columns, ordered_scan, range_block

SESSION_START = "_session_start"


def gap_sessions(
    df: DataFrame, keys: Sequence[str], time: str, gap: int, *, blocks: int | None = None, ranges_of: DataFrame | None = None
) -> DataFrame:
    """Add ``_session_start``: the time of the first row of each row's session.

    Rows with a null ``time`` are left out.  ``gap`` is in the units of
    ``time``; a row at most ``gap`` after the previous row of its key joins
    that row's session.  ``ranges_of`` may give the same rows in a form that is cheaper to read.
    """
    keys = list(keys)
    df = df.where(F.col(time).isNotNull())
    cheap = df if ranges_of is None else ranges_of.where(F.col(time).isNotNull())
    cut, block = common_key_blocks(cheap, keys, time, blocks or default_blocks(df))
    kcols, K = key_columns(df, keys)
    w_block = Window.partitionBy(*K, BLOCK).orderBy(time)
    t = F.col(time)

    def opened(rows: DataFrame) -> DataFrame:
        """Rows with their block, the time before theirs in it, and their own time if they open a session there."""
        placed = rows.select("*", *kcols).withColumn(BLOCK, block).withColumn("_prev", F.lag(t).over(w_block))
        return placed.withColumn("_local_open", F.when(F.col("_prev").isNotNull() & (t - F.col("_prev") > F.lit(gap)), t))

    level1 = opened(df)
    # Chosen before they are sorted, so only the rows of common keys are brought together a second time.
    summary = opened(cheap.where(cut)).groupBy(*K, BLOCK).agg(
        F.min(time).alias("_bmin"), F.max(time).alias("_bmax"), F.max("_local_open").alias("_blast")
    )
    before = Window.partitionBy(*K).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_pmax", F.max("_bmax").over(before))
    summary = summary.withColumn(
        "_first_opens", F.col("_pmax").isNull() | (F.col("_bmin") - F.col("_pmax") > F.lit(gap))
    )
    summary = summary.withColumn(
        "_blast_all", F.greatest(F.col("_blast"), F.when(F.col("_first_opens"), F.col("_bmin")))
    )
    summary = summary.withColumn("_ostart", F.max("_blast_all").over(before))
    joined = level1.join(summary.select(*K, BLOCK, "_first_opens", "_ostart"), [*K, BLOCK], "left")
    opener = F.when(F.col("_local_open").isNotNull(), t).when(
        F.col("_prev").isNull() & F.coalesce("_first_opens", F.lit(True)), t
    )
    joined = joined.withColumn("_open_t", opener)
    # A range frame includes every row with the same time: rows tied in time
    # share a session whichever of them the sort put first.
    upto = w_block.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    joined = joined.withColumn(SESSION_START, F.coalesce(F.max("_open_t").over(upto), F.col("_ostart")))
    return joined.drop("_prev", "_local_open", "_first_opens", "_ostart", "_open_t", *K, BLOCK)


WATERMARK = "_watermark"
DROPPED = "_dropped"
SEGMENT = "_segment"
SESSION_ID = "_sid"
#: With the keys, these columns identify a session in the result of ``watermark_sessions``.
SESSION = [SESSION_START, SEGMENT, SESSION_ID]


def watermark_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    arrival: Sequence[str],
    gap: int,
    delay: int,
    *,
    blocks: int | None = None,
    mark: int | None = None,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Assign rows to sessions that a per-row watermark closes in arrival order.

    For every row: ``_watermark`` = max(``time`` - ``delay``) over all rows
    that arrived earlier (null for the first); ``_dropped`` = whether the row
    is late and dropped; the columns of ``SESSION`` identify its session
    within its key (null ``_sid`` for dropped rows).

    The rules, per key in arrival order, with W the row's watermark: the
    row's interval [t, t + gap) merges with every open session of the key it
    overlaps or touches (start <= t + gap and end >= t); a session is open
    while end - 1 > W and never changes once closed.  A row that joins no
    open session is dropped when t + gap - 1 <= W, else it opens a session.
    ``time`` and ``arrival`` must be non-null; ``arrival`` must order rows
    completely.

    ``mark`` is the watermark that earlier input left, and ``carried`` holds its open
    sessions: the keys, ``_start``, ``_end`` and more columns.  They come back as rows
    with ``_state_row`` true, in the sessions that they have become part of.
    """
    keys, arrival, t = list(keys), list(arrival), F.col(time)
    marked = ordered_scan(df.withColumn("_behind", t - F.lit(delay)), [], arrival, ScanSpec(max_col="_behind"), blocks=blocks)
    seen = F.greatest(F.col("_prior_max"), F.lit(mark).cast("long"))
    marked = marked.withColumn(WATERMARK, seen).drop("_prior_max", "_pos", "_behind")
    rows = gap_sessions(marked, keys, time, gap, blocks=blocks, ranges_of=df).checkpoint()

    # On time: ahead of the watermark by so much that every session it touches is still open.
    on_time = F.col(WATERMARK).isNull() | (t - 1 > F.col(WATERMARK))
    # Carried sessions end at most here, so later rows can't touch them.
    meets_carried = F.lit(False) if mark is None else F.col(WATERMARK) < F.lit(mark + delay + gap - 1)
    found = rows.groupBy(*keys, SESSION_START).agg(F.max(~on_time).alias("_late"), F.max(meets_carried).alias("_meets"))
    found = found.where("_late or _meets").toDF(*[f"_r{i}" for i in range(len(keys) + 1)], "_late", "_meets")
    same = [F.col(k).eqNullSafe(F.col(f"_r{i}")) for i, k in enumerate([*keys, SESSION_START])]
    flagged = rows.join(found, same, "left").drop(*found.columns[:-2], "_late")

    calm = flagged.where(F.col("_meets").isNull()).drop("_meets").withColumns(
        {SEGMENT: F.lit(-1).cast("long"), DROPPED: F.lit(False), SESSION_ID: F.lit(0).cast("long")})
    # Rows that may meet carried sessions are replayed together with them, as the null session of their key.
    late = flagged.where(F.col("_meets").isNotNull()).withColumn(SESSION_START, F.when(~F.col("_meets"), F.col(SESSION_START))).drop("_meets").checkpoint()
    if carried is None and delay <= ONE_OPEN_DELAY:
        return calm.unionByName(_joined(late, keys, time, gap, arrival))
    return calm.unionByName(_replayed(late, keys, time, gap, arrival, carried), allowMissingColumns=True)


#: With a watermark this close behind, a row that starts a session has closed any other one of its key.
ONE_OPEN_DELAY = 2


def _joined(late: DataFrame, keys: list[str], time: str, gap: int, arrival: list[str]) -> DataFrame:
    """Sessions of keys that have one open session at most.

    A row that could still open a session joins the open one if it is near enough, and starts the next one otherwise.
    An older row joins if the open session starts at most ``gap`` after it.  That start is known from the
    rows above, unless older rows have moved it; only rows before it are replayed, to see which of them did.
    """
    groups, t, mark = [*keys, SESSION_START], F.col(time), F.col(WATERMARK)
    block = range_block(late, arrival[0], default_blocks(late))
    latest = ordered_scan(late, groups, arrival, ScanSpec(max_col=time), block=block).drop("_pos")
    last = F.col("_prior_max")
    opens = last.isNull() | F.coalesce(last + F.lit(gap - 1) <= mark, F.lit(False)) | (t > last + F.lit(gap))
    cut = ordered_scan(latest.withColumn("_opens", opens.cast("int")).drop("_prior_max"), groups, arrival, ScanSpec(sum_col="_opens"), block=block)
    able = mark.isNull() | (t + F.lit(gap - 1) > mark)
    cut = cut.withColumns({SEGMENT: F.col("_sum").cast("long"), "_able": able, "_back": F.when(able, -t)}).drop("_sum", "_pos", "_opens").checkpoint()
    begun = ordered_scan(cut, [*groups, SEGMENT], arrival, ScanSpec(max_col="_back"), block=block).drop("_pos", "_back")
    after = F.coalesce(t >= -F.col("_prior_max"), F.lit(False))
    inside = begun.where(after).drop("_able", "_prior_max").withColumns({DROPPED: F.lit(False), SESSION_ID: F.lit(0).cast("long")})
    # Marks that leave the session open, and drop an older row that does not reach it.
    before = begun.where(~after).withColumns({"_mark": mark, WATERMARK: F.when(~F.col("_able"), t + F.lit(gap - 1))}).drop("_able", "_prior_max")
    before = replay_segments(before, groups, time, gap, arrival).withColumns({WATERMARK: F.col("_mark"), SESSION_ID: F.when(~F.col(DROPPED), F.lit(0).cast("long"))})
    return inside.unionByName(before.drop("_mark"))


def _replayed(late: DataFrame, keys: list[str], time: str, gap: int, arrival: list[str], carried: DataFrame | None) -> DataFrame:
    """Cut the rows of each late session into segments that can't affect each other, and replay them."""
    groups = [*keys, SESSION_START]
    seed = None
    if carried is not None:
        carried = carried.withColumn(SESSION_START, F.lit(None).cast("long"))
        seed = carried.groupBy(*groups).agg(F.max(F.col("_end") - gap).alias("_st_max")).select(
            *groups, F.lit(0).cast("long").alias("_st_n"), F.lit(None).cast("long").alias("_st_sum"), "_st_max",
            F.array().cast("array<struct<v:bigint>>").alias("_st_tail"))
    block = range_block(late, arrival[0], default_blocks(late))
    latest = ordered_scan(late, groups, arrival, ScanSpec(max_col=time), block=block, init=seed).drop("_pos")
    fresh = F.col("_prior_max").isNull() | (F.col("_prior_max") + F.lit(gap - 1) <= F.col(WATERMARK))
    fresh = F.coalesce(fresh, F.lit(False)).cast("int")
    cut = ordered_scan(latest.withColumn("_fresh", fresh).drop("_prior_max"), groups, arrival, ScanSpec(sum_col="_fresh"), block=block)
    cut = cut.withColumn(SEGMENT, F.col("_sum").cast("long")).drop("_sum", "_pos", "_fresh")
    if carried is not None:
        first = carried.withColumns({SEGMENT: F.lit(0).cast("long"), STATE_ROW: F.lit(True), time: F.col("_start")})
        cut = cut.withColumn(STATE_ROW, F.lit(False)).unionByName(first, allowMissingColumns=True)
        arrival = [F.desc(STATE_ROW), *arrival]
    return replay_segments(cut, groups, time, gap, arrival)


STATE_ROW = "_state_row"


def replay_segments(
    segmented: DataFrame, keys: Sequence[str], time: str, gap: int, arrival: Sequence[str | Column]
) -> DataFrame:
    """Replay each ``(key, _segment)`` in ``arrival`` order; add ``_dropped`` and ``_sid``.

    Rows need ``_watermark``.  A row with ``_state_row`` true is a session
    carried from earlier input (its interval in ``_start`` and ``_end``); it
    must sort before the new rows of its segment and is never dropped.
    """
    keys = list(keys)
    out_schema = T.StructType(
        segmented.schema.fields
        + [T.StructField(DROPPED, T.BooleanType()), T.StructField(SESSION_ID, T.LongType())]
    )
    # No fixed partition count, so adaptive execution can coalesce small partitions.
    ordered = segmented.repartition(*keys, SEGMENT).sortWithinPartitions(*keys, SEGMENT, *arrival)
    return ordered.mapInArrow(_segment_replayer(keys, time, gap), schema=out_schema)


def _segment_starts(pdf: pd.DataFrame, cols: list[str]) -> np.ndarray:
    """True where a row starts a new group of ``cols`` (rows are grouped and sorted)."""
    n = len(pdf)
    starts = np.zeros(n, dtype=bool)
    if n == 0:
        return starts
    starts[0] = True
    for c in cols:
        vals = pdf[c].to_numpy(dtype=object)
        prev = vals[:-1]
        cur = vals[1:]
        both_null = pd.isna(prev) & pd.isna(cur)
        differ = np.array([not (a == b) for a, b in zip(prev, cur)], dtype=bool) & ~both_null
        starts[1:] |= differ
    return starts


def _segment_replayer(keys: list[str], time: str, gap: int):
    """A ``mapInArrow`` function replaying sorted segments one at a time.

    Input partitions are sorted by key, segment and arrival.  Only the
    segment in progress is carried from one Arrow batch to the next, so memory
    is bounded by the longest segment, not by the partition.
    """
    group_cols = keys + [SEGMENT]

    def assign(rows: pa.Table) -> pa.Table:
        """``_dropped`` and ``_sid`` for the rows of whole segments; other columns pass untouched."""
        n = rows.num_rows
        has_state = STATE_ROW in rows.column_names
        pdf = rows.select(list(dict.fromkeys([*group_cols, time, WATERMARK, *([STATE_ROW, "_start", "_end"] if has_state else [])]))).to_pandas()
        starts = _segment_starts(pdf, group_cols)
        times = pdf[time].to_numpy(dtype=np.int64)
        carried = pdf[STATE_ROW].to_numpy(dtype=bool) if has_state else np.zeros(n, dtype=bool)
        if carried.any():
            starts_c = pdf["_start"].fillna(0).to_numpy(dtype=np.int64)
            ends_c = pdf["_end"].fillna(0).to_numpy(dtype=np.int64)
        marks = pdf[WATERMARK]
        has_mark = marks.notna().to_numpy()
        mark_vals = marks.fillna(0).to_numpy(dtype=np.int64)
        parent = np.arange(n, dtype=np.int64)

        def find(i: int) -> int:
            root = i
            while parent[root] != root:
                root = parent[root]
            while parent[i] != root:
                parent[i], i = root, parent[i]
            return root

        dropped = np.zeros(n, dtype=bool)
        open_sessions: list[list[int]] = []  # [start, end, root]
        for i in range(n):
            if starts[i]:
                open_sessions = []
            if carried[i]:
                open_sessions.append([int(starts_c[i]), int(ends_c[i]), i])
                continue
            ti = int(times[i])
            w = int(mark_vals[i]) if has_mark[i] else None
            if w is not None and open_sessions:
                open_sessions = [s for s in open_sessions if s[1] - 1 > w]
            touching = [s for s in open_sessions if s[0] <= ti + gap and s[1] >= ti]
            if not touching:
                if w is not None and ti + gap - 1 <= w:
                    dropped[i] = True
                else:
                    open_sessions.append([ti, ti + gap, i])
                continue
            root = touching[0][2]
            start = min(ti, min(s[0] for s in touching))
            end = max(ti + gap, max(s[1] for s in touching))
            for s in touching[1:]:
                parent[find(s[2])] = root
            parent[i] = root
            open_sessions = [s for s in open_sessions if all(s is not x for x in touching)]
            open_sessions.append([start, end, root])
        sid = np.array([find(i) for i in range(n)], dtype=np.int64)
        return rows.append_column(DROPPED, pa.array(dropped)).append_column(SESSION_ID, pa.array(sid, mask=dropped))

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []  # the segment in progress
        for batch in batches:
            if batch.num_rows == 0:
                continue
            part = pa.Table.from_batches([batch])
            both = pa.concat_tables([held[-1].slice(held[-1].num_rows - 1), part]) if held else part
            starts = np.flatnonzero(_segment_starts(both.select(group_cols).to_pandas(), group_cols)[-part.num_rows:])
            if len(starts):
                last = int(starts[-1])
                if held or last:
                    yield from assign(pa.concat_tables([*held, part.slice(0, last)])).to_batches()
                held = []
                part = part.slice(last)
            held.append(part)
        if held:
            yield from assign(pa.concat_tables(held)).to_batches()

    return replay
