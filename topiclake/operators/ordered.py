"""Order-dependent scans that stay parallel when one group is huge.

A window over ``partitionBy(g).orderBy(o)`` sorts each group ``g`` in one
task.  When a single group (a hot topic partition, a busy service) holds a
large share of the data, that task becomes the whole job.  The helpers here
split each group into *blocks* of the order column (offset ranges, time
buckets): the window runs per (group, block), and a small per-block summary,
itself scanned with a window, carries the state across block boundaries.
The summary has one row per block, so it is orders of magnitude smaller
than the data; adaptive execution broadcasts it when its size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _blocked(df: DataFrame, block: Column) -> DataFrame:
    return df.withColumn("_blk", block)


def _with_carry(rows: DataFrame, carry: DataFrame, group: list[str]) -> DataFrame:
    """Add each block's carried state; a null group is a group like any other."""
    keys = [*group, "_blk"]
    renamed = carry.select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_carry")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return rows.join(renamed, same, "left").drop(*[f"_of_{k}" for k in keys])


def previous_value(
    df: DataFrame,
    group: list[str],
    order: list[str],
    value: str,
    block: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the group in ``order``.

    ``block`` must be non-decreasing in ``order`` within a group.
    """
    b = _blocked(df, block)
    w = Window.partitionBy(*group, "_blk").orderBy(*order)
    b = b.withColumn("_prev_in", F.lag(value).over(w)).withColumn("_rn", F.row_number().over(w))
    last = b.groupBy(*group, "_blk").agg(
        F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))).alias("_last")
    )
    wb = Window.partitionBy(*group).orderBy("_blk")
    carry = last.select(*group, "_blk", F.lag("_last._v").over(wb).alias("_carry"))
    joined = _with_carry(b, carry, group)
    result = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev_in"))
    return joined.withColumn(out, result).drop("_blk", "_prev_in", "_rn", "_carry")


def max_before(
    df: DataFrame,
    group: list[str],
    order: list[str],
    value: str,
    block: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the largest ``value`` over earlier rows of the group (null for the first)."""
    b = _blocked(df, block)
    w = Window.partitionBy(*group, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_max_in", F.max(value).over(w))
    summary = b.groupBy(*group, "_blk").agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*group, "_blk", F.max("_bmax").over(wb).alias("_carry"))
    joined = _with_carry(b, carry, group)
    both = F.greatest(F.col("_max_in"), F.col("_carry"))
    return joined.withColumn(out, both).drop("_blk", "_max_in", "_carry")


def running_count(
    df: DataFrame,
    group: list[str],
    order: list[str],
    flag: str,
    block: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the number of rows with true ``flag`` up to and including this row."""
    b = _blocked(df, block)
    as_int = F.col(flag).cast("long")
    w = Window.partitionBy(*group, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_cnt_in", F.sum(as_int).over(w))
    summary = b.groupBy(*group, "_blk").agg(F.sum(as_int).alias("_bcnt"))
    wb = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*group, "_blk", F.coalesce(F.sum("_bcnt").over(wb), F.lit(0)).alias("_carry"))
    joined = _with_carry(b, carry, group)
    return joined.withColumn(out, F.col("_cnt_in") + F.col("_carry")).drop("_blk", "_cnt_in", "_carry")


def offset_block(size: int = 1 << 16) -> Column:
    return F.floor(F.col("offset") / F.lit(size))


def time_block(col: str, seconds: int = 3600) -> Column:
    return F.floor(F.unix_micros(F.col(col)) / F.lit(seconds * 1_000_000))
