"""Intermediate tables of one run, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiclake.session import configure, new_work_dir


class Staging:
    """Writes intermediate results as Parquet and reads them back.

    That cuts the lineage (a lost executor never forces earlier steps to run
    again) and gives Spark the real size of each table, so that it broadcasts
    a side of a join only where that side is measured to be small.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = configure(spark)
        self.folder = new_work_dir(spark, job)
        self.tables = 0

    def keep(self, table: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/table{self.tables}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
