"""Encoding record tables as keyed JSON messages, and the producer's progress report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiclake.functions.timefmt import to_iso_millis
from topiclake.operators.inventory import pack_inventory_csv


def json_value(df: DataFrame) -> Column:
    """UTF-8 JSON object of all columns; timestamps as ISO-8601 UTC with milliseconds."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(to_iso_millis(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return F.to_json(F.struct(*cols))


def fresh_key() -> Column:
    """UTF-8 text of a random version-4 UUID, unrelated to the record."""
    return F.expr("uuid()").cast("binary")


def encode_messages(records: DataFrame, topic: str) -> DataFrame:
    """(topic, key, value): one message per record, under a fresh random key."""
    return records.select(
        F.lit(topic).alias("topic"), fresh_key().alias("key"), json_value(records).cast("binary").alias("value")
    )


def encode_inventory(inventario: DataFrame, topic: str) -> DataFrame:
    packed = pack_inventory_csv(inventario)
    return packed.select(
        F.lit(topic).alias("topic"), fresh_key().alias("key"), F.col("value").cast("binary").alias("value")
    )


def publish_progress(counts: DataFrame, round_size: int = 1000) -> DataFrame:
    """(topic, round, cumulative) from per-topic record counts (topic, n).

    One row per round 1..ceil(n / round_size), made by many tasks; only the
    counts, one per topic, come to the driver.
    """
    spark, cumulative = counts.sparkSession, F.least((F.col("id") + 1) * round_size, F.col("n")).cast("long")
    progress = spark.createDataFrame([], "topic string, round long, cumulative long")
    for topic, n in counts.where("n > 0").select("topic", "n").collect():
        rounds = spark.range(-(-n // round_size)).select(F.lit(topic).alias("topic"), (F.col("id") + 1).alias("round"), "id", F.lit(n).alias("n"))
        progress = progress.unionByName(rounds.select("topic", "round", cumulative.alias("cumulative")))
    return progress
