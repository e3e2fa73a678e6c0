"""Ordered per-key window computations that survive one key holding a large share of rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. Here
keys are split in two by a cheap count over the key column alone:

* light keys (the vast majority) use the plain window: one shuffle by key;
* heavy keys, whose row count passes a threshold, are cut into time chunks,
  numbered exactly with per-chunk counts and running offsets, then re-cut into
  fixed-size blocks of positions. Each block carries a halo of the last
  ``lookback`` rows of the block before it, so row-based frames reaching back up
  to ``lookback`` rows see the same rows as in one pass over the key.

A key is heavy from a fixed number of rows on, whatever the size of the table, so
no task gets more. The list of heavy keys is broadcast while it is short, and
joined like any table beyond that. Without heavy keys there is only the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_pos"          # 1-based position of the row within its key, in window order
SIZE = "_size"        # rows of the key
HALO = "_halo"


def heavy_keys(counts_source: DataFrame, key: str, min_rows: int, broadcast_keys: int = 100_000) -> DataFrame | None:
    """Keys holding more than ``min_rows`` rows, or None if there are none.

    Counted once and checkpointed; marked for broadcast if they are at most ``broadcast_keys``.
    """
    counts = counts_source.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    heavy = counts.where(F.col("_rows") > min_rows).select(key).checkpoint(eager=True)
    found = heavy.count()
    if not found:
        return None
    return F.broadcast(heavy) if found <= broadcast_keys else heavy


def _drop_repeats(df: DataFrame, w: Window, dedupe_col: str | None) -> DataFrame:
    if dedupe_col is None:
        return df
    # Copies share the whole window order, so they sit next to each other.
    repeat = F.coalesce(F.lag(dedupe_col).over(w) == F.col(dedupe_col), F.lit(False))
    return df.withColumn("_repeat", repeat).where(~F.col("_repeat")).drop("_repeat")


def ordered_window(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    compute: Callable[[DataFrame, list[str], list[Column]], DataFrame],
    *,
    chunk: Column,
    heavy: DataFrame | None,
    lookback: int,
    block_rows: int = 1_000_000,
    dedupe_col: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``compute`` within each key in ``order``, with ``_pos`` and ``_size`` available.

    ``compute(frame, partition_cols, order_cols)`` adds columns using window specs
    over ``partition_cols`` ordered by ``order_cols``, looking back at most
    ``lookback`` rows. ``chunk`` must be non-decreasing along ``order`` within a
    key (a time bucket of the first order column). Rows equal in ``dedupe_col``
    (exact repeats) are kept once. ``heavy`` lists the keys to split; None splits none.
    """
    if block_rows <= lookback:
        raise ValueError("block_rows must exceed lookback")
    order_cols = [F.col(c) for c in order]
    parts = []

    prepare = prepare or (lambda frame: frame)
    light = prepare(df if heavy is None else df.join(heavy, key, "left_anti"))
    w = Window.partitionBy(key).orderBy(*order_cols)
    light = _drop_repeats(light, w, dedupe_col)
    light = (light.withColumn(POS, F.row_number().over(w).cast("bigint"))
             .withColumn(SIZE, F.count(F.lit(1)).over(Window.partitionBy(key)).cast("bigint")))
    parts.append(compute(light, [key], order_cols))

    if heavy is not None:
        rows = prepare(df.join(heavy, key, "left_semi")).withColumn("_chunk", chunk)
        wc = Window.partitionBy(key, "_chunk").orderBy(*order_cols)
        rows = _drop_repeats(rows, wc, dedupe_col).withColumn("_local", F.row_number().over(wc).cast("bigint"))
        chunks = rows.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_rows"))
        by_key = Window.partitionBy(key).orderBy("_chunk")
        offsets = chunks.select(
            key, "_chunk",
            F.coalesce(F.sum("_rows").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
            F.sum("_rows").over(Window.partitionBy(key)).alias(SIZE),
        )
        rows = (rows.join(offsets, [key, "_chunk"])
                .withColumn(POS, (F.col("_offset") + F.col("_local")).cast("bigint"))
                .withColumn("_block", F.floor((F.col(POS) - 1) / F.lit(block_rows)))
                .drop("_chunk", "_local", "_offset"))
        halo = (rows.where(F.pmod(F.col(POS) - 1, F.lit(block_rows)) >= block_rows - lookback)
                .withColumn("_block", F.col("_block") + 1).withColumn(HALO, F.lit(True)))
        blocks = rows.withColumn(HALO, F.lit(False)).unionByName(halo)
        done = compute(blocks, [key, "_block"], [F.col(POS)])
        parts.append(done.where(~F.col(HALO)).drop(HALO, "_block"))

    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def hour_bucket(ts: Column) -> Column:
    """Hours since 1970 of a zone-less timestamp, independent of the session zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 24 + F.hour(ts)


def sequence_number(
    df: DataFrame, key: str, order: Sequence[Column], chunk: Column, out: str,
) -> DataFrame:
    """1-based position of each row within ``key`` in ``order``, without one task per key.

    Rows are numbered inside (key, chunk) groups and shifted by the running row
    count of the earlier chunks of their key. ``chunk`` must be non-decreasing
    along ``order``. NULL keys form one group.
    """
    rows = df.withColumn("_chunk", chunk)
    wc = Window.partitionBy(key, "_chunk").orderBy(*order)
    rows = rows.withColumn("_local", F.row_number().over(wc).cast("bigint"))
    chunks = rows.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_rows"))
    by_key = Window.partitionBy(key).orderBy("_chunk")
    offsets = chunks.select(
        F.col(key).alias("_k"), F.col("_chunk").alias("_c"),
        F.coalesce(F.sum("_rows").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    cond = rows[key].eqNullSafe(offsets["_k"]) & (rows["_chunk"] == offsets["_c"])
    return (rows.join(offsets, cond).withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_chunk", "_local", "_offset", "_k", "_c"))
