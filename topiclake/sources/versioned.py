"""Keyed tables kept as numbered Parquet versions, for merges without a table format.

A table folder holds ``current/v=<n>`` (the whole table after merge ``n``)
and ``applied/v=<n>`` (the rows merge ``n`` consumed, with their log positions).  A merge
reads the newest complete version, drops incoming rows whose position was
already applied, merges the rest and writes version ``n + 1``: first the
table, then its positions, so a version counts as complete only once both
exist.  A crash in between leaves an incomplete version that the next merge
simply rewrites; applying the same rows twice changes nothing.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.sources.tables import is_missing

_VERSION = re.compile(r"/v=(\d+)/")


def _versions(spark: SparkSession, folder: str) -> set[int]:
    try:
        files = spark.read.parquet(folder).inputFiles()
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return set()
    return {int(m.group(1)) for f in files for m in [_VERSION.search(f)] if m}


def latest_complete(spark: SparkSession, root: str) -> int | None:
    both = _versions(spark, os.path.join(root, "current")) & _versions(spark, os.path.join(root, "applied"))
    return max(both) if both else None


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "current", f"v={version}"))


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    v = latest_complete(spark, root)
    return None if v is None else read_version(spark, root, v)


def merge_positions(
    spark: SparkSession,
    root: str,
    rows: DataFrame,
    empty: DataFrame,
    merge: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    position: list[str],
) -> DataFrame:
    """Merge ``rows`` into the table at ``root`` once per position; return the new table.

    ``empty`` gives the table's schema when it does not exist yet.
    ``merge(table, new_rows, applied_rows)`` computes the merged table from
    the current one, the rows not merged before, and all rows merged
    before (for merges that must revisit history).
    """
    v = latest_complete(spark, root)
    if v is None:
        table, nxt, fresh = empty, 0, rows
        applied = rows.limit(0)
    else:
        table = read_version(spark, root, v)
        applied = spark.read.parquet(os.path.join(root, "applied")).where(F.col("v") <= v).drop("v")
        seen = applied.select(*position)
        if "offset" in position:
            # Only ledger rows inside the incoming offset range can match; the
            # range filter lets Parquet skip the rest of the ledger.
            lo, hi = rows.agg(F.min("offset"), F.max("offset")).first()
            if lo is not None:
                seen = seen.where(F.col("offset").between(lo, hi))
        fresh, nxt = rows.join(seen, position, "left_anti"), v + 1
    fresh = fresh.dropDuplicates(position).persist()
    try:
        merge(table, fresh, applied).write.mode("overwrite").parquet(os.path.join(root, "current", f"v={nxt}"))
        fresh.write.mode("overwrite").parquet(os.path.join(root, "applied", f"v={nxt}"))
    finally:
        fresh.unpersist()
    return read_version(spark, root, nxt)


def write_next(spark: SparkSession, root: str, batch: str, merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Write version ``n + 1`` of a table from ``merge(latest or None)``; return it.

    For tables whose incoming rows carry no log position: ``applied`` holds
    the name of the batch that made each version, and a batch merged before is
    skipped.  The new version is complete once that name is written.
    """
    v = latest_complete(spark, root)
    if v is not None:
        applied = spark.read.schema("batch string, v int").parquet(os.path.join(root, "applied"))
        if not applied.where((F.col("batch") == batch) & (F.col("v") <= v)).isEmpty():
            return read_version(spark, root, v)
    latest = None if v is None else read_version(spark, root, v)
    nxt = 0 if v is None else v + 1
    merge(latest).write.mode("overwrite").parquet(os.path.join(root, "current", f"v={nxt}"))
    spark.createDataFrame([(batch,)], "batch string").write.mode("overwrite").parquet(
        os.path.join(root, "applied", f"v={nxt}")
    )
    return read_version(spark, root, nxt)
