"""Jobs that build and keep tables from the log: customers, their masters, the sales warehouse, incidents, stock cover."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.operators import customers, incidents, payloads
from topiclake.operators.forecast import daily_sales, forecast_sales
from topiclake.operators.inventory import current_stock
from topiclake.operators.repartition import new_positions, new_start_positions
from topiclake.operators.sales import dedup_sales
from topiclake.operators.stock import stock_cover
from topiclake.operators.warehouse import SalesWarehouse
from topiclake.session import new_work_dir
from topiclake.sources.tables import read_messages, read_table, stored, stream_messages
from topiclake.streaming.aggregations import error_rate_updates
from topiclake.streaming.upserts import run_customer_upserts


def customer_upsert_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The current customer table, merged from the customers topic batch by batch.

    Run again with the same ``work_dir``, it goes on with the messages that came since.
    """
    return run_customer_upserts(stream_messages(spark, base_dir), work_dir or new_work_dir(spark, "customer-stream"))


def customer_master_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One master record per real customer.

    ``<out>/masters`` holds the records, ``<out>/members`` maps every id_cliente to its master_id.
    """
    out = out_dir or new_work_dir(spark, "customer-masters")
    current = stored(customers.customer_current(payloads.extract_customers(read_messages(spark, base_dir))), os.path.join(out, "current"))
    groups = customers.customer_identity_groups(current)
    members = stored(groups.select("id_cliente", F.col("group_id").alias("master_id")), os.path.join(out, "members"))
    masters = customers.master_records(current, members.withColumnRenamed("master_id", "group_id"))
    return stored(masters, os.path.join(out, "masters"))


def sales_warehouse_job(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None, load: str = "log") -> DataFrame:
    """Load the sales topic into the warehouse's fact and dimension tables; return the facts with their names."""
    warehouse = SalesWarehouse(spark, warehouse_dir or new_work_dir(spark, "sales-warehouse"))
    warehouse.load(read_messages(spark, base_dir), load)
    return warehouse.sales()


def incident_impact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service outages with their errors, the host load, and the sales during and just before them."""
    messages = read_messages(spark, base_dir)
    found = incidents.find_incidents(error_rate_updates(messages))
    return incidents.incident_impact(found, payloads.extract_host_metrics(messages), dedup_sales(messages))


def product_stock_cover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days that the stock of each product lasts at the rate at which it sells."""
    return stock_cover(current_stock(read_table(spark, base_dir, "inventario")), dedup_sales(read_messages(spark, base_dir)))


def sales_forecast(spark: SparkSession, base_dir: str, ahead: int = 7) -> DataFrame:
    """Expected sales of each branch on the next days, with the method's error on held-out days."""
    daily = dedup_sales(read_messages(spark, base_dir))
    return forecast_sales(stored(daily_sales(daily), os.path.join(new_work_dir(spark, "forecast"), "daily")), ahead)


def topic_repartition_job(spark: SparkSession, base_dir: str, partitions: int = 6, out_dir: str | None = None) -> DataFrame:
    """Move every topic to ``partitions`` partitions; return the old and new position of each message.

    ``<out>/log`` holds the messages with key, value and time under their new
    positions, ``<out>/start_positions`` where each consumer group goes on.
    """
    out = out_dir or new_work_dir(spark, "repartition")
    placed = new_positions(read_messages(spark, base_dir), partitions)
    log = placed.select(
        "topic", F.col("new_partition").alias("partition"), F.col("new_offset").alias("offset"), "key", "value", "timestamp", "timestampType",
        F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"),
    )
    placed_log = stored(log, os.path.join(out, "log"))
    moved = placed_log.select(
        "topic", F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"),
        F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"),
    )
    new_start_positions(moved, read_table(spark, base_dir, "group_commits"), partitions).write.mode("overwrite").parquet(os.path.join(out, "start_positions"))
    return moved
