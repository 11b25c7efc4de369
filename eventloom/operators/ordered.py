"""Ordered per-key scans that stay parallel when one key is hot.

Running totals, positions, count windows and "maximum of everything that came
before" (watermarks) all need the rows of a key in order.  A plain
``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task,
so a key holding a third of the input would be processed by one task.

``ordered_scan`` splits the work in two levels instead:

1. The first order column is cut into ``blocks`` ranges at approximate
   quantiles, so every block holds about the same number of rows whatever the
   keys are.  A window over ``(key, block)`` computes each block's local
   prefix results; a hot key is spread over all blocks.
2. One summary row per ``(key, block)`` (count, sum, maximum and the last few
   values) is scanned per key in block order to get each block's offset: the
   totals of every earlier block.  This table has at most one row per
   ``(key, block)`` pair, far smaller than the input.
3. The offsets are joined back on ``(key, block)``.  The big side is already
   hash-partitioned on exactly those columns by the first window, so only the
   summary table moves; adaptive execution broadcasts it when its measured
   size allows.

All expressions are built-in, so the scan runs in the JVM.  Keys are wrapped
in one struct column, which makes null keys a single group and gives
null-safe equality in the join without changing the partitioning.

An optional ``init`` frame carries per-key state from earlier input (used by
the streaming runner); it enters the offset scan as a block before all
others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "_scan_key"
BLOCK = "_scan_block"

# Columns of the per-key carry state (see ``ScanState``).
STATE_COLUMNS = ("_st_n", "_st_sum", "_st_max", "_st_tail")


def key_columns(df: DataFrame, keys: Sequence[str]) -> tuple[list[Column], list[str]]:
    """Plain, non-null columns standing for ``keys``, null-safe and sort-friendly.

    Each key becomes its value with nulls replaced (``_k<i>``) followed by an
    is-null flag (``_kn<i>``), so a null key is one group, null and the
    replacement value stay apart, and the value column leads the sort (string
    keys keep Spark's sort-prefix comparison).  Without keys a constant stands
    for the single group.
    """
    if not keys:
        return [F.lit(0).alias(f"{KEY}0")], [f"{KEY}0"]
    types = dict(df.dtypes)
    cols, names = [], []
    for i, k in enumerate(keys):
        kind = types[k]
        if kind == "string":
            fill = F.lit("")
        elif kind == "binary":
            fill = F.lit(bytearray()).cast("binary")
        elif kind in ("tinyint", "smallint", "int", "bigint", "double", "float") or kind.startswith("decimal"):
            fill = F.lit(0).cast(kind)
        elif kind == "boolean":
            fill = F.lit(False)
        else:
            fill = None
        if fill is None:
            cols.append(F.struct(F.col(k)).alias(f"{KEY}{i}"))
            names.append(f"{KEY}{i}")
            continue
        cols += [F.coalesce(F.col(k), fill).alias(f"{KEY}{i}"), F.col(k).isNull().alias(f"{KEY}n{i}")]
        names += [f"{KEY}{i}", f"{KEY}n{i}"]
    return cols, names


def default_blocks(df: DataFrame) -> int:
    """Blocks per scan: a few per shuffle partition, at least eight."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, 2 * parts)


def range_block(df: DataFrame, col: str, blocks: int) -> Column:
    """Block number of each row from approximate quantiles of ``col``.

    Blocks are ranges of ``col`` in ascending order, so rows equal in ``col``
    share a block and block order follows ``col`` order.  Nulls go to block
    -1, ahead of every value.  The boundaries are at most ``blocks - 1``
    numbers returned by a bounded-memory quantile sketch.
    """
    if blocks <= 1:
        return F.when(F.col(col).isNull(), F.lit(-1)).otherwise(F.lit(0))
    probs = [i / blocks for i in range(1, blocks)]
    bounds = df.approxQuantile(col, probs, 1.0 / (4 * blocks))
    bounds = sorted({b for b in bounds if b is not None})
    return _bucket_expr(F.col(col).cast("double"), bounds, F.col(col).isNull())


def common_key_blocks(df: DataFrame, keys: Sequence[str], col: str, blocks: int, ranges_of: DataFrame | None = None) -> tuple[Column, Column]:
    """Whether a row's key is cut into blocks, and the row's block: ranges of ``col`` for the most common keys, 0 for all others.

    A scan keeps a summary for each key and block, so cutting every key would make nearly as many summaries as there
    are rows.  With as many common keys as blocks, no other key has more rows than a block.  Keys are told by their
    hashes; two with the same one are only cut alike.  The ranges may come from ``ranges_of``, if that is cheaper to read.
    """
    key = F.xxhash64(*keys)
    common = df.groupBy(key.alias("_hash")).count().orderBy(F.desc("count")).limit(blocks)
    cut = key.isin([row["_hash"] for row in common.collect()])
    return cut, F.when(cut, range_block(df if ranges_of is None else ranges_of, col, blocks)).otherwise(F.lit(0))


def _bucket_expr(value: Column, bounds: list[float], is_null: Column) -> Column:
    """Index of the range of ``value`` among sorted ``bounds`` (binary search).

    Written as a balanced tree of comparisons, so each row does
    ``log2(len(bounds))`` of them.
    """

    def tree(lo: int, hi: int) -> Column:
        # values in [bounds[lo-1], bounds[hi]) -> bucket lo..hi
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value < F.lit(bounds[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return F.when(is_null, F.lit(-1)).otherwise(tree(0, len(bounds)))


@dataclass(frozen=True)
class ScanSpec:
    """What an ``ordered_scan`` computes.

    * ``sum_col``: running sum of a (nullable) numeric column, nulls skipped,
      null while no non-null value has been seen -> ``_sum``.
    * ``max_col`` with ``max_ties``: maximum of the column over strictly
      earlier rows -> ``_prior_max``.  ``"rows"`` treats every earlier row as
      earlier; ``"range"`` excludes rows equal in the (single) order column.
    * ``tail``: number of trailing values (current row included) of
      ``tail_col`` to keep -> ``_window`` (array of structs ``{v}``, oldest
      first, nulls kept as ``{v: null}``).
    ``_pos`` (1-based position within the key) is always produced.
    """

    sum_col: str | None = None
    max_col: str | None = None
    max_ties: str = "rows"
    tail_col: str | None = None
    tail: int = 0


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    spec: ScanSpec,
    *,
    init: DataFrame | None = None,
    blocks: int | None = None,
    block: Column | None = None,
    cut: Column | None = None,
    with_state: bool = False,
) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Add ``_pos`` and the columns named in ``spec`` to every row of ``df``.

    ``order`` must order the rows of a key completely (ties only between rows
    that are interchangeable).  ``init`` holds per-key carry state with the
    key columns plus ``STATE_COLUMNS``.  With ``with_state`` the per-key state
    after the last row is returned too, in the same layout as ``init``.

    ``block`` may give the block of each row directly: any expression that
    does not decrease along ``order[0]`` and gives equal values of
    ``order[0]`` the same block, such as ``range_block`` computed once on the
    base table.  Otherwise the blocks come from quantiles of ``df`` itself,
    which costs one extra pass over it.  With ``cut``, only keys for which it is true have more
    than one block (see ``common_key_blocks``), and only these are summarised.  It doesn't go with carried state.
    """
    if cut is not None and (init is not None or with_state):
        raise ValueError("carried state needs the summaries of all keys, so it can't be used with cut")
    keys = list(keys)
    order = list(order)
    if blocks is None:
        blocks = default_blocks(df)
    tail = spec.tail if spec.tail_col else 0

    kcols, K = key_columns(df, keys)
    if block is None:
        block = range_block(df, order[0], blocks)
    base = df.select("*", *kcols).withColumn(BLOCK, block)

    w_block = Window.partitionBy(*K, BLOCK).orderBy(*order)
    upto_here = w_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A key column can be told from its stand-ins, so the rows to be sorted needn't hold it twice.
    spare = [k for i, k in enumerate(keys) if f"{KEY}n{i}" in K and k not in (*order, spec.sum_col, spec.max_col, spec.tail_col)]
    restored = {k: F.when(~F.col(f"{KEY}n{i}"), F.col(f"{KEY}{i}")) for i, k in enumerate(keys) if k in spare}
    level1 = base.drop(*spare).withColumn("_lpos", F.row_number().over(w_block))
    if spec.sum_col:
        level1 = level1.withColumn("_lsum", F.sum(F.col(spec.sum_col)).over(upto_here))
    if spec.max_col:
        if spec.max_ties == "range":
            w_range = (
                Window.partitionBy(*K, BLOCK)
                .orderBy(order[0])
                .rangeBetween(Window.unboundedPreceding, -1)
            )
            level1 = level1.withColumn("_lmax", F.max(F.col(spec.max_col)).over(w_range))
        else:
            w_prior = w_block.rowsBetween(Window.unboundedPreceding, -1)
            level1 = level1.withColumn("_lmax", F.max(F.col(spec.max_col)).over(w_prior))
    if tail:
        w_tail = w_block.rowsBetween(-(tail - 1), Window.currentRow)
        level1 = level1.withColumn(
            "_lwin", F.collect_list(F.struct(F.col(spec.tail_col).cast("long").alias("v"))).over(w_tail)
        )

    summarised = (lambda rows: rows) if cut is None else (lambda rows: rows.where(cut))
    if tail > 1:
        # One summary row per (key, block): its last row, whose window and running results reach back over the block.
        # It needs the same shuffle as the scan's own rows, so one can serve both.
        last = {"_bn": F.col("_lpos"), "_btail": _last_n(F.col("_lwin"), tail - 1), "_bnext": F.lead("_lpos").over(w_block)}
        if spec.sum_col:
            last["_bsum"] = F.col("_lsum")
        if spec.max_col:
            last["_bmax"] = F.max(F.col(spec.max_col)).over(upto_here)
        summary = summarised(level1.withColumns(restored)).withColumns(last).where("_bnext is null")
    else:
        # One summary row per (key, block), aggregated from the input itself: partial
        # sums leave little to shuffle, and nothing has to be sorted.
        aggs = [F.count(F.lit(1)).alias("_bn")]
        if spec.sum_col:
            aggs.append(F.sum(F.col(spec.sum_col)).alias("_bsum"))
        if spec.max_col:
            aggs.append(F.max(F.col(spec.max_col)).alias("_bmax"))
        summary = summarised(base).groupBy(*K, BLOCK).agg(*aggs)
    summary = _normalise_summary(summary, spec, tail, K)

    if init is not None:
        ikcols, _ = key_columns(init, keys)
        init_rows = init.select(
            *ikcols,
            F.lit(-2).alias(BLOCK),
            F.col("_st_n").cast("long").alias("_bn"),
            F.col("_st_sum").cast("long").alias("_bsum"),
            F.col("_st_max").cast("long").alias("_bmax"),
            F.col("_st_tail").alias("_btail"),
        )
        summary = summary.unionByName(init_rows)

    w_key = Window.partitionBy(*K).orderBy(BLOCK)
    before = w_key.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.withColumn("_opos", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
    offsets = offsets.withColumn("_osum", F.sum("_bsum").over(before))
    offsets = offsets.withColumn("_omax", F.max("_bmax").over(before))
    if tail > 1:
        prev_tails = F.flatten(F.collect_list("_btail").over(w_key.rowsBetween(-(tail - 1), -1)))
        offsets = offsets.withColumn("_ocarry", _last_n(prev_tails, tail - 1))
    else:
        offsets = offsets.withColumn("_ocarry", F.array().cast("array<struct<v:bigint>>"))

    joined = level1.join(
        offsets.select(*K, BLOCK, "_opos", "_osum", "_omax", "_ocarry"),
        [*K, BLOCK],
        "inner" if cut is None else "left",
    )
    if cut is not None:
        none = F.array().cast("array<struct<v:bigint>>")
        joined = joined.withColumns({"_opos": F.coalesce("_opos", F.lit(0)), "_ocarry": F.coalesce("_ocarry", none)})
    out = joined.withColumn("_pos", F.col("_opos") + F.col("_lpos"))
    if spec.sum_col:
        out = out.withColumn("_sum", _add_nullable(F.col("_osum"), F.col("_lsum")))
    if spec.max_col:
        out = out.withColumn("_prior_max", F.greatest(F.col("_omax"), F.col("_lmax")))
    if tail:
        out = out.withColumn(
            "_window",
            _last_n(F.concat(F.col("_ocarry"), F.col("_lwin").cast("array<struct<v:bigint>>")), tail),
        )
    drop = [c for c in out.columns if c.startswith("_l") or c.startswith("_o")] + K + [BLOCK]
    added = [c for c in out.columns if c not in (*df.columns, *drop)]
    out = out.select(*[restored[c].alias(c) if c in restored else F.col(f"`{c}`") for c in df.columns if c not in drop], *added)

    if not with_state:
        return out
    return out, _final_state(offsets, keys, K, tail, df)


def _normalise_summary(summary: DataFrame, spec: ScanSpec, tail: int, K: list[str]) -> DataFrame:
    cols = [F.col(c) for c in K] + [F.col(BLOCK), F.col("_bn").cast("long").alias("_bn")]
    cols.append((F.col("_bsum") if spec.sum_col else F.lit(None)).cast("long").alias("_bsum"))
    cols.append((F.col("_bmax") if spec.max_col else F.lit(None)).cast("long").alias("_bmax"))
    if tail > 1:
        cols.append(F.col("_btail").cast("array<struct<v:bigint>>").alias("_btail"))
    else:
        cols.append(F.array().cast("array<struct<v:bigint>>").alias("_btail"))
    return summary.select(*cols)


def _final_state(offsets: DataFrame, keys: list[str], K: list[str], tail: int, df: DataFrame) -> DataFrame:
    """Carry state per key after its last block."""
    last = offsets.withColumn("_last_block", F.max(BLOCK).over(Window.partitionBy(*K)))
    last = last.where(F.col(BLOCK) == F.col("_last_block"))
    tail_after = (
        _last_n(F.concat(F.col("_ocarry"), F.col("_btail")), tail - 1)
        if tail > 1
        else F.array().cast("array<struct<v:bigint>>")
    )
    types = dict(df.dtypes)
    key_cols = []
    for i, k in enumerate(keys):
        if f"{KEY}n{i}" in K:
            key_cols.append(F.when(F.col(f"{KEY}n{i}"), F.lit(None)).otherwise(F.col(f"{KEY}{i}")).cast(types[k]).alias(k))
        else:
            key_cols.append(F.col(f"{KEY}{i}.{k}").alias(k))
    return last.select(
        *key_cols,
        (F.col("_opos") + F.col("_bn")).alias("_st_n"),
        _add_nullable(F.col("_osum"), F.col("_bsum")).alias("_st_sum"),
        F.greatest(F.col("_omax"), F.col("_bmax")).alias("_st_max"),
        tail_after.alias("_st_tail"),
    )


def _add_nullable(a: Column, b: Column) -> Column:
    """a + b where a null operand counts as absent (null only if both are)."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def _last_n(arr: Column, n: int) -> Column:
    """The last ``n`` elements of ``arr`` (all of them if it is shorter)."""
    if n <= 0:
        return F.slice(arr, 1, 0)
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n) + F.lit(1), F.lit(1)), n)


def window_total(window: Column) -> Column:
    """Sum of the non-null values of a ``_window`` array; null if none."""
    vals = F.filter(window, lambda e: e["v"].isNotNull())
    return F.when(F.size(vals) == 0, F.lit(None).cast("long")).otherwise(
        F.aggregate(vals, F.lit(0).cast("long"), lambda acc, e: acc + e["v"])
    )


def empty_state(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A carry-state frame with no rows, with the key types of ``df``."""
    return df.select(
        *[F.col(k) for k in keys],
        F.lit(0).cast("long").alias("_st_n"),
        F.lit(None).cast("long").alias("_st_sum"),
        F.lit(None).cast("long").alias("_st_max"),
        F.array().cast("array<struct<v:bigint>>").alias("_st_tail"),
    ).limit(0)
