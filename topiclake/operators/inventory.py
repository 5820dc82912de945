"""Inventory: current stock per item, low stock, stock value, packed CSV lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclake.functions.timefmt import to_iso_millis
from topiclake.schemas import INVENTORY_FIELDS
from topiclake.sources.versioned import write_next

_REST = [c for c in INVENTORY_FIELDS if c not in ("item_id", "updated_at", "quantity", "price", "product")]
# Ranking of snapshots of one item: latest time, then larger quantity, then
# larger price (nulls lowest), then larger product text by code point.
_RANK = ["updated_at", "quantity", "price", "product", *_REST]


def current_stock(inventario: DataFrame) -> DataFrame:
    """Latest snapshot of each item_id and the item's snapshot count.

    ``max`` over a struct in ranking order is combinable, so an item with
    very many snapshots is reduced map-side; exact repeated rows compare
    equal and so count once in the choice.
    """
    agg = inventario.groupBy("item_id").agg(
        F.max(F.struct(*_RANK)).alias("_c"), F.count(F.lit(1)).alias("snapshots")
    )
    return agg.select("item_id", *[F.col(f"_c.{c}").alias(c) for c in INVENTORY_FIELDS[1:]], "snapshots")


def merge_stock(table: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert a batch of inventory snapshots into a stock table keyed by item_id."""
    incoming = current_stock(snapshots)
    both = table.unionByName(incoming)
    agg = both.groupBy("item_id").agg(
        F.max(F.struct(*_RANK)).alias("_c"), F.sum("snapshots").cast("long").alias("snapshots")
    )
    return agg.select("item_id", *[F.col(f"_c.{c}").alias(c) for c in INVENTORY_FIELDS[1:]], "snapshots")


def batch_digest(snapshots: DataFrame) -> str:
    """Names a batch by its rows, whatever their order: equal batches have equal names."""
    rows = snapshots.select(*INVENTORY_FIELDS)
    nulls = [F.isnull(c) for c in rows.columns]  # the hash itself passes over nulls
    parts = [F.sum(F.xxhash64(F.lit(salt), *rows.columns, *nulls).cast("decimal(38,0)")) for salt in (1, 2)]
    count, *sums = rows.agg(F.count(F.lit(1)), *parts).first()
    return ":".join(str(x) for x in (count, *sums))


def upsert_stock(table_dir: str, snapshots: DataFrame, batch: str | None = None) -> DataFrame:
    """Upsert a batch of snapshots into the stock table kept at ``table_dir``.

    Each new batch writes the next version of the table; one that was merged
    before changes nothing.  ``batch`` names the batch; without a name, it is
    known by its rows.
    """
    return write_next(
        snapshots.sparkSession,
        table_dir,
        batch or batch_digest(snapshots),
        lambda table: current_stock(snapshots) if table is None else merge_stock(table, snapshots),
    )


def low_stock(stock: DataFrame, threshold: int = 10) -> DataFrame:
    return stock.where(F.col("quantity").isNotNull() & (F.col("quantity") < threshold)).select(
        "item_id", "product", "quantity", "updated_at"
    )


def value_by_department(stock: DataFrame) -> DataFrame:
    both = F.col("quantity").isNotNull() & F.col("price").isNotNull()
    return stock.groupBy("department").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum(F.when(both, F.col("quantity") * F.col("price"))), F.lit(0.0)).alias("stock_value"),
    )


def plain_number(number: Column) -> Column:
    """Double -> decimal text without exponent that reads back as the same double.

    Spark prints the shortest digits that do, but with an exponent outside
    [1e-3, 1e7); there the decimal point is moved in the digits themselves.
    """
    text = number.cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    digits = F.concat(part(2), F.regexp_replace(part(3), "^0$", ""))
    places = part(4).try_cast("int")
    whole = F.rpad(digits, F.greatest(F.length(digits), places + 1), "0")
    fraction = F.substring(whole, places + 2, F.length(whole))
    large = F.concat(F.substring(whole, F.lit(1), places + 1), F.when(fraction != "", F.concat(F.lit("."), fraction)).otherwise(""))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -places - 1), digits)
    return F.when(places.isNull(), text).otherwise(F.concat(part(1), F.when(places >= 0, large).otherwise(small)))


def inventory_line(df: DataFrame) -> Column:
    """The ten inventory columns joined by commas, unquoted; a null becomes empty text."""
    parts = [
        F.col("item_id"),
        F.col("product"),
        F.col("quantity").cast("string"),
        F.col("department"),
        F.col("company"),
        F.col("city"),
        F.col("country"),
        plain_number(F.col("price")),
        to_iso_millis(F.col("updated_at")),
        F.col("contact"),
    ]
    return F.concat_ws(",", *[F.coalesce(p, F.lit("")) for p in parts])


def pack_inventory_csv(inventario: DataFrame) -> DataFrame:
    """(item_id, csv, value): the ten values joined by commas, unquoted, wrapped as {"csv": line}."""
    return inventario.select("item_id", inventory_line(inventario).alias("csv")).withColumn(
        "value", F.to_json(F.struct(F.col("csv")))
    )
