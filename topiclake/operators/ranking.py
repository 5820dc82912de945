"""Top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    spread_on: Column,
    fanout: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the ``k`` best rows of each group by ``order`` and number them 1..k.

    First each group is cut into ``fanout`` slices by a hash of
    ``spread_on`` and the best ``k`` of every slice kept; then the survivors
    (at most ``k * fanout`` per group) are ranked.  A group with millions of
    candidates is thus never sorted in a single task.  ``order`` must be a
    total order for the ranks to be deterministic.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(spread_on), F.lit(fanout)))
    w1 = Window.partitionBy(*group, "_slice").orderBy(*order)
    pre = sliced.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    ranked = pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
    return ranked.drop("_slice", "_r1")


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` best rows overall, numbered 1..k.

    ``orderBy().limit()`` plans as a take-ordered: each task keeps its own
    best ``k`` and only those are merged, so the input is never fully sorted.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))
