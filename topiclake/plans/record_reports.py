"""Jobs over sales, customers, inventory, logs and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiclake.operators import customers, inventory, logs, metrics, models, payloads, sales, similarity
from topiclake.session import new_work_dir
from topiclake.sources.tables import read_messages, read_table


# ---------------------------------------------------------------- sales


def dedup_sales_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per valid sale transaction, from its earliest message, with copy count."""
    return sales.dedup_sales(read_messages(spark, base_dir)).select(*sales.DEDUP_COLUMNS)


def _dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.dedup_sales(read_messages(spark, base_dir))


def sales_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales count, total and mean amount per normalized country, over deduplicated valid sales."""
    return sales.sales_by_country(_dedup(spark, base_dir))


def sales_by_payment_method(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales count and total amount per normalized payment method, over deduplicated valid sales."""
    return sales.sales_by_payment_method(_dedup(spark, base_dir))


def daily_revenue_by_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales count and amount per UTC day of the sale's own date and normalized branch."""
    return sales.daily_revenue_by_branch(_dedup(spark, base_dir))


def top_products_by_revenue(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k normalized products with the largest total amount, over deduplicated valid sales."""
    return sales.top_products_by_revenue(_dedup(spark, base_dir), k)


def sales_by_machine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid sale messages (retries included) per machine label, with their share."""
    return sales.sales_by_machine(read_messages(spark, base_dir))


def sales_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalized country: exact sale count and approximate median, p90 and p99 of the amount."""
    return sales.sales_amount_quantiles(_dedup(spark, base_dir))


def distinct_customers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalized country: an estimate of distinct normalized buyer names (within a few percent)."""
    return sales.distinct_customers_approx(_dedup(spark, base_dir))


# ---------------------------------------------------------------- customers


def customer_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every customer message of the log into the keyed customer table.

    The table lives at ``table_dir`` (a fresh folder by default); messages
    already merged there are skipped, so reruns change nothing.
    """
    rows = payloads.extract_customers(read_messages(spark, base_dir))
    table = customers.upsert_customers(table_dir or new_work_dir(spark, "customers"), rows)
    return table.drop("_partition", "_offset")


def customer_history_scd2(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every customer message of the log into the customer history table."""
    rows = payloads.extract_customers(read_messages(spark, base_dir))
    return customers.upsert_history(table_dir or new_work_dir(spark, "customer-history"), rows)


def customer_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current customers per normalized country and status."""
    rows = payloads.extract_customers(read_messages(spark, base_dir))
    return customers.customer_status_counts(customers.customer_current(rows))


def customer_registration_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers registered per UTC month and normalized country."""
    return customers.customer_registration_cohorts(read_table(spark, base_dir, "clientes"))


def customer_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids grouped by shared email or phone, directly or through others, with group size."""
    return customers.customer_identity_groups(read_table(spark, base_dir, "clientes"))


# ---------------------------------------------------------------- inventory


def inventory_current_stock(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """The latest snapshot of each item (ties broken by quantity, price, product) and its snapshot count.

    The snapshots are upserted into the stock table kept at ``table_dir``
    (a fresh folder by default), and the table is returned.
    """
    snapshots = read_table(spark, base_dir, "inventario")
    return inventory.upsert_stock(table_dir or new_work_dir(spark, "stock"), snapshots)


def _current_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory.current_stock(read_table(spark, base_dir, "inventario"))


def inventory_low_stock(spark: SparkSession, base_dir: str, threshold: int = 10) -> DataFrame:
    """Items whose current quantity is below the threshold."""
    return inventory.low_stock(_current_stock(spark, base_dir), threshold)


def inventory_value_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per department: items, units and stock value of the current snapshots."""
    return inventory.value_by_department(_current_stock(spark, base_dir))


def pack_inventory_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each inventory row packed as the unquoted ten-value line and wrapped as a csv JSON object."""
    return inventory.pack_inventory_csv(read_table(spark, base_dir, "inventario"))


# ---------------------------------------------------------------- logs


def _app_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.extract_app_logs(read_messages(spark, base_dir))


def log_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log messages per normalized service and level."""
    return logs.log_level_counts(_app_logs(spark, base_dir))


def error_bursts(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Minutes in which a service logged at least k errors."""
    return logs.error_bursts(_app_logs(spark, base_dir), k)


def error_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per service, errors grouped into sessions split by more than five quiet minutes."""
    return logs.error_sessions(_app_logs(spark, base_dir))


def top_error_messages(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent error headlines (first line of the message) of the log table."""
    return logs.top_error_messages(read_table(spark, base_dir, "logs"), k)


def error_cpu_by_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC minute: errors logged, metric readings and the highest CPU."""
    return logs.error_cpu_by_minute(read_table(spark, base_dir, "logs"), read_table(spark, base_dir, "metricas"))


# ---------------------------------------------------------------- metrics


def cpu_alerts(spark: SparkSession, base_dir: str, threshold: float = 90.0) -> DataFrame:
    """Readings whose CPU exceeds the threshold."""
    return metrics.cpu_alerts(read_table(spark, base_dir, "metricas"), threshold)


def host_metrics_sliding_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-minute gauge averages and maximum CPU, sliding by one minute."""
    return metrics.sliding_averages(read_table(spark, base_dir, "metricas"))


def host_metric_quantiles_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour: CPU readings and approximate median, p95 and p99."""
    return metrics.hourly_cpu_quantiles(read_table(spark, base_dir, "metricas"))


# ---------------------------------------------------------------- learned views


def host_metric_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every complete host reading with its k-means load state (idle, normal, saturated)."""
    return models.host_metric_clusters(read_table(spark, base_dir, "metricas"))


def log_level_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted level of each log record from its text, with mislabel flags."""
    return models.log_level_classifier(read_table(spark, base_dir, "logs"))


def sales_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Robust z-scores of each deduplicated sale within its branch and product."""
    return models.sales_anomaly_scores(_dedup(spark, base_dir))


def near_duplicate_log_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error messages linked to a near-copy representative (MinHash LSH, verified Jaccard)."""
    return similarity.near_duplicate_log_messages(read_table(spark, base_dir, "logs"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables that state what the queries above
# return; the tests compare them.

INVENTORY_CURRENT_STOCK_SQL = """
SELECT item_id, product, quantity, department, company, city, country, price, updated_at,
       contact, snapshots
FROM (
  SELECT *,
         row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC,
             quantity DESC NULLS LAST, price DESC NULLS LAST, product DESC NULLS LAST,
             department DESC NULLS LAST, company DESC NULLS LAST, city DESC NULLS LAST,
             country DESC NULLS LAST, contact DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY item_id) AS snapshots
  FROM inventario)
WHERE rn = 1
"""

INVENTORY_LOW_STOCK_SQL = f"""
SELECT item_id, product, quantity, updated_at
FROM ({INVENTORY_CURRENT_STOCK_SQL})
WHERE quantity IS NOT NULL AND quantity < 10
"""

INVENTORY_VALUE_BY_DEPARTMENT_SQL = f"""
SELECT department, count(*) AS items, coalesce(sum(quantity), 0) AS units,
       coalesce(sum(quantity * price) FILTER (WHERE quantity IS NOT NULL AND price IS NOT NULL), 0.0)
         AS stock_value
FROM ({INVENTORY_CURRENT_STOCK_SQL})
GROUP BY department
"""

CUSTOMER_REGISTRATION_COHORTS_SQL = """
SELECT strftime(fecha_registro, '%Y-%m') AS month, lower(nfc_normalize(trim(pais))) AS pais,
       count(DISTINCT id_cliente) AS customers
FROM clientes GROUP BY 1, 2
"""

TOP_ERROR_MESSAGES_SQL = """
WITH e AS (
  SELECT trim(regexp_split_to_array(mensaje, '\\r\\n|\\r|\\n')[1]) AS headline
  FROM logs WHERE upper(trim(nivel)) = 'ERROR' AND mensaje IS NOT NULL),
c AS (SELECT headline, count(*) AS errors FROM e GROUP BY headline),
r AS (SELECT headline, errors, row_number() OVER (ORDER BY errors DESC, headline ASC) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, headline, errors FROM r WHERE rk <= 10
"""

ERROR_CPU_BY_MINUTE_SQL = """
WITH l AS (
  SELECT date_trunc('minute', timestamp) AS minute,
         count(*) FILTER (WHERE upper(trim(nivel)) = 'ERROR') AS errors
  FROM logs GROUP BY 1),
m AS (
  SELECT date_trunc('minute', timestamp) AS minute, count(*) AS readings, max(cpu) AS max_cpu
  FROM metricas GROUP BY 1)
SELECT coalesce(l.minute, m.minute) AS minute, coalesce(l.errors, 0) AS errors,
       coalesce(m.readings, 0) AS readings, m.max_cpu
FROM l FULL OUTER JOIN m ON l.minute = m.minute
"""

CPU_ALERTS_SQL = """
SELECT timestamp, cpu, memoria, disco FROM metricas WHERE cpu > 90
"""

HOST_METRICS_SLIDING_AVG_SQL = """
WITH starts AS (
  SELECT DISTINCT date_trunc('minute', timestamp) - to_minutes(k) AS window_start
  FROM metricas, range(10) AS t(k))
SELECT s.window_start, count(*) AS readings, avg(cpu) AS avg_cpu, avg(memoria) AS avg_memoria,
       avg(disco) AS avg_disco, max(cpu) AS max_cpu
FROM starts s JOIN metricas r
  ON r.timestamp >= s.window_start AND r.timestamp < s.window_start + INTERVAL 10 MINUTE
GROUP BY s.window_start
"""
