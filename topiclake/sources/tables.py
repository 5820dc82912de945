"""Batch and streaming readers over a folder of Parquet tables.

A folder holds one ``<name>.parquet`` per table: the broker log ``messages``
(Spark's Kafka row shape), the commit log ``group_commits`` and the record
tables ``ventas``, ``inventario``, ``clientes``, ``logs`` and ``metricas``.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from topiclake.schemas import ENVELOPE
from topiclake.session import configure, new_work_dir


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(base_dir, name))


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The broker log as a batch DataFrame in the envelope shape."""
    return read_table(spark, base_dir, "messages").select([f.name for f in ENVELOPE.fields])


def stream_table(
    spark: SparkSession, base_dir: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One table as a stream: its single file, or the files of its folder as they appear.

    The file source takes a single file only through a pattern, so the path is
    written as one that matches nothing but the table itself.
    """
    configure(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(base_dir, f"{name}.parque[t]"))


def stream_messages(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The broker log as a stream of envelope rows."""
    return stream_table(spark, base_dir, "messages", ENVELOPE, max_files_per_trigger)


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written to the path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a job's Parquet output with its known schema.

    A job over empty input may have written no files (or no partition
    folders); the result is then an empty DataFrame of the same schema.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` and read them back, so that they are computed once."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def measured(rows: DataFrame) -> DataFrame:
    """Store ``rows`` and read them back, so that a join knows their real size.

    The estimate for an aggregate of a large table is large, however few rows
    it has: a join would then shuffle the other, large side.  Stored, the rows
    are sent to every task if they are within the session's broadcast limit.
    """
    return stored(rows, new_work_dir(rows.sparkSession, "measured"))
