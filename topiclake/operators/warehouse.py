"""The sales warehouse: one fact table, and a dimension table for each name that repeats.

A dimension has one row per distinct value, normalized, under a number that it
keeps for good.  Facts hold those numbers.  All tables are keyed (see
``sources.keyed``): a fact comes from the earliest message of its transaction,
whichever load brings it, so loads may come in any order and more than once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclake.functions.text import normalized
from topiclake.functions.timefmt import parse_iso
from topiclake.operators.payloads import valid_sales
from topiclake.sources.keyed import KeyedTable

#: Column of a sale -> how its texts are normalized.
DIMENSIONS = {"sucursal": "label", "cliente": "name", "producto": "label", "pais": "label", "metodo_pago": "label"}

_POSITION = ["timestamp", "partition", "offset"]
_FACTS = (
    "id_transaccion string, timestamp timestamp, partition int, offset bigint, monto double, cantidad int, fecha timestamp, "
    + ", ".join(f"{name}_id bigint" for name in DIMENSIONS)
    + ", moneda string, maquina string"
)
_FACT_COLUMNS = [column.split()[0] for column in _FACTS.split(", ")]


def whole_number(number: str) -> str:
    """SQL for a double as an int, null if it has a fraction or does not fit."""
    return f"case when {number} = floor({number}) and {number} between -2147483648 and 2147483647 then cast({number} as int) end"


def earliest_sales(messages: DataFrame) -> DataFrame:
    """The earliest valid message of each transaction, with names as written."""
    sales = valid_sales(messages).withColumn("cantidad", F.expr(whole_number("cantidad"))).withColumn("fecha", parse_iso(F.col("fecha")))
    return _earliest(sales, ["id_transaccion"])


def _earliest(rows: DataFrame, keys: list[str]) -> DataFrame:
    rest = [name for name in rows.columns if name not in (*keys, *_POSITION)]
    kept = rows.groupBy(*keys).agg(F.min(F.struct(*_POSITION, *rest)).alias("kept"))
    return kept.select(*keys, "kept.*")


def _first_number(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min("id").alias("id"))


class SalesWarehouse:
    """The tables below ``root``; ``buckets`` is the number of files of the fact table."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root = spark, root
        self.facts = KeyedTable(spark, os.path.join(root, "facts"), _FACTS, "id_transaccion", buckets)

    def dimension(self, name: str) -> KeyedTable:
        """(value, id) of one of ``DIMENSIONS``."""
        return KeyedTable(self.spark, os.path.join(self.root, "dimensions", name), "value string, id bigint", "value", buckets=8)

    def _numbers(self, sales: DataFrame, name: str, load: str) -> DataFrame:
        """(written, id): the number of every spelling in ``sales``; values not yet known get the next ones."""
        table = self.dimension(name)
        spellings = sales.where(F.col(name).isNotNull()).select(F.col(name).alias("written")).distinct()
        spellings = self._kept(spellings.withColumn("value", normalized("written", DIMENSIONS[name])), load, name)
        known = table.read()
        last = known.agg(F.max("id")).first()[0] or 0
        fresh = spellings.select("value").distinct().join(known, "value", "left_anti")
        fresh = self._kept(fresh.withColumn("row", F.monotonically_increasing_id()), load, f"{name}-new")
        # Numbers without gaps: each slice of new values begins where the one before it ends.
        part = F.shiftright("row", 33)
        before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        sizes = fresh.groupBy(part.alias("part")).agg(F.count("*").alias("n"))  # a row per task
        starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
        place = F.col("start") + F.col("row").bitwiseAND((1 << 33) - 1)
        numbered = fresh.withColumn("part", part).join(starts, "part").select("value", (place + last + 1).alias("id"))
        table.merge(numbered, _first_number, load)
        return self._kept(spellings.join(table.read(), "value").select("written", "id"), load, f"{name}-ids")

    def _kept(self, rows: DataFrame, load: str, name: str) -> DataFrame:
        path = os.path.join(self.root, "loads", load, name)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def load(self, messages: DataFrame, load: str) -> None:
        """Add the sales among ``messages``.  ``load`` names the messages: one load is made once, even after a crash."""
        sales = self._kept(earliest_sales(messages), load, "sales")
        for name in DIMENSIONS:
            numbers = self._numbers(sales, name, load).select(F.col("written").alias(name), F.col("id").alias(f"{name}_id"))
            sales = sales.join(numbers, name, "left")
        self.facts.merge(sales.select(*_FACT_COLUMNS), _earliest, load)

    def sales(self) -> DataFrame:
        """All facts, joined to their dimensions."""
        rows = self.facts.read()
        for name in DIMENSIONS:
            values = self.dimension(name).read().select(F.col("id").alias(f"{name}_id"), F.col("value").alias(name))
            rows = rows.join(values, f"{name}_id", "left")
        return rows.select("id_transaccion", "monto", "cantidad", "fecha", *DIMENSIONS, "moneda", "maquina")
