"""The customer table kept up to date from a stream: each micro-batch is merged once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.operators.customers import CUSTOMER_COLUMNS, VERSION_ORDER
from topiclake.operators.payloads import extract_customers
from topiclake.schemas import CUSTOMER_FIELDS
from topiclake.sources.keyed import KeyedTable
from topiclake.streaming.runner import run_available

_FIELDS = ", ".join(f"{name} {'timestamp' if name == 'fecha_registro' else 'string'}" for name in CUSTOMER_FIELDS)
CUSTOMER_TABLE = f"id_cliente string, {_FIELDS}, timestamp timestamp, partition int, offset bigint, versions bigint"


def latest_versions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The newest version of each customer and the number of versions seen, in whatever order they came."""
    newest = rows.groupBy(*keys).agg(F.max(F.struct(*VERSION_ORDER, *CUSTOMER_FIELDS)).alias("newest"), F.sum("versions").alias("versions"))
    return newest.select(*keys, *[f"newest.{name}" for name in (*CUSTOMER_FIELDS, *VERSION_ORDER)], "versions")


def customer_table(spark: SparkSession, work_dir: str, buckets: int = 64) -> KeyedTable:
    return KeyedTable(spark, os.path.join(work_dir, "table"), CUSTOMER_TABLE, "id_cliente", buckets)


def customer_upsert_writer(work_dir: str, buckets: int = 64):
    """foreachBatch: merge the batch's customer messages into the keyed table.

    The batch number names the merge.  A replayed batch holds the same messages
    under the same number: it is skipped if its merge was completed, and made
    again if it was not.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = extract_customers(batch).where(F.col("id_cliente").isNotNull()).withColumn("versions", F.lit(1).cast("bigint"))
        customer_table(batch.sparkSession, work_dir, buckets).merge(rows, latest_versions, f"batch-{int(batch_id)}")

    return write


def run_customer_upserts(messages: DataFrame, work_dir: str, buckets: int = 64) -> DataFrame:
    """Merge every customer message now on the stream, from where the last run ended; return the table."""
    query = (
        messages.writeStream.foreachBatch(customer_upsert_writer(work_dir, buckets))
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    table = customer_table(messages.sparkSession, work_dir, buckets).read()
    return table.select(*CUSTOMER_COLUMNS, F.col("timestamp").alias("updated_at"), "versions")
