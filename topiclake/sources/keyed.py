"""Tables with one row per key, kept in hash buckets: a merge rewrites only the buckets it touches.

A table folder holds ``data/merge=<n>/bucket=<b>``, what merge ``n`` made of
bucket ``b``, and ``merges/merge=<n>``, one small file that names the merge and
lists its buckets.  A merge counts once that file exists, and the current table
is the newest counted version of each bucket.  So a merge that broke off changes
nothing and is simply made again, and one that is repeated under the same name
is known and skipped.  One writer at a time; readers see whole merges only.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.sources.tables import read_output


class KeyedTable:
    """``schema`` (DDL) with ``key`` as its only key column; choose ``buckets`` so that one fits a task."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, buckets: int = 64):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root, schema, key, buckets

    def _merges(self) -> DataFrame:
        """(name, bucket, merge) of all counted merges; bucket -1 stands for the merge itself."""
        return read_output(self.spark, os.path.join(self.root, "merges"), "name string, bucket int, merge int")

    def _newest(self, merges: DataFrame) -> dict[int, int]:
        """The newest merge of each bucket, and of all under -1."""
        return {row[0]: row[1] for row in merges.groupBy("bucket").agg(F.max("merge")).collect()}

    def _read(self, newest: dict[int, int]) -> DataFrame:
        paths = [os.path.join(self.root, "data", f"merge={merge}", f"bucket={bucket}") for bucket, merge in sorted(newest.items()) if bucket >= 0]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        return self._read(self._newest(self._merges()))

    def merge(self, rows: DataFrame, reduce: Callable[[DataFrame, list[str]], DataFrame], name: str) -> bool:
        """Merge ``rows`` (of this table's schema) unless a merge of this name was made; say whether it was.

        ``reduce(rows, keys)`` makes one row per ``keys`` and must not care about
        order or grouping, as sums and maxima do not; it joins rows to each other
        and then to the stored ones.
        """
        merges = self._merges()
        if not merges.where((F.col("bucket") == -1) & (F.col("name") == name)).isEmpty():
            return False
        newest = self._newest(merges)
        number = newest.get(-1, -1) + 1
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        keys = ["bucket", self.key]
        incoming = os.path.join(self.root, "incoming", f"merge={number}")
        reduce(rows.withColumn("bucket", bucket), keys).write.mode("overwrite").parquet(incoming)
        fresh = self.spark.read.schema(f"{self.schema}, bucket int").parquet(incoming)
        touched = {row[0] for row in fresh.select("bucket").distinct().collect()}  # at most the number of buckets
        if touched:
            both = self._read({one: newest[one] for one in touched & newest.keys()}).withColumn("bucket", bucket).unionByName(fresh)
            # Dealt by bucket, so that each bucket is one file and needs no second shuffle.
            merged = reduce(both.repartition(len(touched), "bucket"), keys)
            merged.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(self.root, "data", f"merge={number}"))
        done = self.spark.createDataFrame([(name, one) for one in (-1, *sorted(touched))], "name string, bucket int").coalesce(1)
        done.write.mode("overwrite").parquet(os.path.join(self.root, "merges", f"merge={number}"))
        return True
