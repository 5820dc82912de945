"""Sales analytics over deduplicated valid sales.

A valid sale is a strict JSON object of the sales topic whose
``id_transaccion`` is a string and ``monto`` a number.  Producer retries
and re-sends repeat a transaction; deduplication keeps, per transaction,
the message with the smallest (timestamp, partition, offset).

Text keys (country, branch, method, product) are normalized with Unicode
NFC, which has no Spark expression.  Each report therefore aggregates on
the raw text first -- a map-side combined aggregation that collapses
millions of sales to a few thousand raw spellings -- normalizes only those
spellings, and re-aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclake.functions.text import normalized, with_normalized
from topiclake.functions.timefmt import parse_iso
from topiclake.operators.payloads import valid_sales
from topiclake.operators.ranking import top_k

_KEPT = ["monto", "pais", "metodo_pago", "sucursal", "cliente", "producto", "fecha", "maquina", "cantidad"]


def dedup_sales(df: DataFrame) -> DataFrame:
    """One row per transaction id, from the earliest valid message, with its copy count.

    ``min`` over a struct led by (timestamp, partition, offset) is a
    combinable aggregate, so a transaction repeated many times is reduced
    map-side before the shuffle.
    """
    sales = valid_sales(df)
    kept = F.struct("timestamp", "partition", "offset", *_KEPT)
    agg = sales.groupBy("id_transaccion").agg(
        F.min(kept).alias("_k"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select(
        "id_transaccion",
        *[F.col(f"_k.{c}").alias(c) for c in ["monto", "pais", "metodo_pago"]],
        F.col("_k.partition").alias("partition"),
        F.col("_k.offset").alias("offset"),
        F.col("_k.timestamp").alias("timestamp"),
        "copies",
        *[F.col(f"_k.{c}").alias(c) for c in ["sucursal", "cliente", "producto", "fecha", "maquina", "cantidad"]],
    )


DEDUP_COLUMNS = ["id_transaccion", "monto", "pais", "metodo_pago", "partition", "offset", "timestamp", "copies"]


def _by_normalized(df: DataFrame, col: str, aggs: dict[str, str]) -> DataFrame:
    """Aggregate on raw ``col``, normalize the distinct spellings, re-aggregate.

    ``aggs`` maps output name -> "count" | "sum:<column>".
    """
    partial = []
    for name, spec in aggs.items():
        if spec == "count":
            partial.append(F.count(F.lit(1)).alias(name))
        else:
            partial.append(F.sum(spec.split(":", 1)[1]).alias(name))
    pre = df.groupBy(col).agg(*partial)
    norm = pre.withColumn(col, normalized(col))
    final = []
    for name, spec in aggs.items():
        if spec == "count":
            final.append(F.sum(name).cast("long").alias(name))
        else:
            final.append(F.sum(name).alias(name))
    return norm.groupBy(col).agg(*final)


def sales_by_country(dedup: DataFrame) -> DataFrame:
    agg = _by_normalized(dedup, "pais", {"sales": "count", "amount": "sum:monto"})
    return agg.select("pais", "sales", "amount", (F.col("amount") / F.col("sales")).alias("avg_amount"))


def sales_by_payment_method(dedup: DataFrame) -> DataFrame:
    agg = _by_normalized(dedup, "metodo_pago", {"sales": "count", "amount": "sum:monto"})
    return agg.select("metodo_pago", "sales", "amount")


def daily_revenue_by_branch(dedup: DataFrame) -> DataFrame:
    """Per (UTC day of the sale's own fecha, normalized branch): sales and amount."""
    day = F.to_date(parse_iso(F.col("fecha")))
    pre = dedup.groupBy(day.alias("day"), "sucursal").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("monto").alias("amount")
    )
    norm = pre.withColumn("sucursal", normalized("sucursal"))
    return norm.groupBy("day", "sucursal").agg(
        F.sum("sales").cast("long").alias("sales"), F.sum("amount").alias("amount")
    )


def top_products_by_revenue(dedup: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the largest total amount (ties by product text)."""
    named = dedup.where(F.col("producto").isNotNull())
    agg = _by_normalized(named, "producto", {"amount": "sum:monto", "sales": "count"})
    best = top_k(agg, [F.col("amount").desc_nulls_last(), F.col("producto").asc()], k)
    return best.select("rank", "producto", "amount", "sales")


def sales_by_machine(df: DataFrame) -> DataFrame:
    """Share of valid sale messages (retries included) per machine label."""
    sales = valid_sales(df)
    per = sales.groupBy("maquina").agg(F.count(F.lit(1)).alias("messages"))
    # One row per label: the total over this small table needs no join.
    everything = Window.partitionBy()
    return per.select(
        "maquina", "messages", (F.col("messages") / F.sum("messages").over(everything)).alias("share")
    )


def sales_amount_quantiles(dedup: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per normalized country: exact sale count and approximate p50/p90/p99 of monto."""
    norm = with_normalized(dedup.select("pais", "monto"), "pais", "_p")
    q = F.percentile_approx("monto", [0.5, 0.9, 0.99], accuracy)
    agg = norm.groupBy(F.col("_p").alias("pais")).agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
    return agg.select(
        "pais", "sales",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def distinct_customers_approx(dedup: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per normalized country: HyperLogLog++ estimate of distinct normalized buyer names."""
    pairs = dedup.where(F.col("cliente").isNotNull()).select("pais", "cliente").distinct()
    named = with_normalized(pairs, "cliente", "_c", kind="name")
    placed = with_normalized(named, "pais", "_p")
    every_country = with_normalized(dedup.select("pais").distinct(), "pais", "_p").select("_p").distinct()
    counts = placed.groupBy("_p").agg(F.approx_count_distinct("_c", rsd).cast("long").alias("customers"))
    full = every_country.join(counts, every_country["_p"].eqNullSafe(counts["_p"]), "left").select(
        every_country["_p"].alias("pais"), F.coalesce(counts["customers"], F.lit(0)).alias("customers")
    )
    return full
