"""How long the stock of each product lasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.functions.text import normalized
from topiclake.operators.warehouse import whole_number


def _by_product(rows: DataFrame, name: str, value: str, total: str) -> DataFrame:
    """Sum per normalized name: first per spelling, so that only the spellings are normalized."""
    spelled = rows.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("producto")).agg(F.sum(F.expr(value)).alias("part"))
    return spelled.withColumn("producto", normalized("producto")).groupBy("producto").agg(F.sum("part").alias(total))


def stock_cover(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """(producto, units, units_sold, days_left) for every product in stock or sold.

    The rate is that of all UTC days from the first sale to the last, whichever the product.
    """
    day = F.to_date("timestamp")
    days = sales.agg(F.datediff(F.max(day), F.min(day)) + 1).first()[0]
    held = _by_product(stock, "product", "cast(quantity as bigint)", "units")
    sold = _by_product(sales, "producto", f"cast({whole_number('cantidad')} as bigint)", "units_sold")
    both = held.join(sold, "producto", "full")
    units, units_sold = F.coalesce("units", F.lit(0)).cast("bigint"), F.coalesce("units_sold", F.lit(0)).cast("bigint")
    left = F.when(units_sold > 0, units * F.lit(days) / units_sold)
    return both.select("producto", units.alias("units"), units_sold.alias("units_sold"), left.alias("days_left"))
