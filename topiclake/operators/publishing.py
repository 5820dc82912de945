"""Publishing record tables so that breaks and reruns send nothing twice.

What the topics already hold decides what is sent, not a note of what was sent,
so a break between sending and noting does no harm.  Records that give equal
messages are counted rather than told apart: if a table has five of them and the
topic holds three, two more are due.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.operators.encode import fresh_key


def due_messages(feed: DataFrame, published: DataFrame) -> DataFrame:
    """(topic, copy, key, value): the messages of ``feed`` that ``published`` lacks, under fresh keys.

    ``feed`` has a message (topic, value) per record and ``published`` one per
    message in the topics.  ``copy`` counts equal values from 1.  Counts are made
    by digest, so published payloads are not shuffled.
    """
    digest = F.sha2("value", 256).alias("digest")
    wanted = feed.groupBy("topic", digest).agg(F.count("*").alias("wanted"), F.min("value").alias("value"))
    there = published.groupBy("topic", digest).agg(F.count("*").alias("there"))
    due = wanted.join(there, ["topic", "digest"], "left").withColumn("there", F.coalesce("there", F.lit(0))).where("wanted > there")
    copies = due.select("topic", "value", F.explode(F.sequence(F.col("there") + 1, F.col("wanted"))).alias("copy"))
    return copies.select("topic", F.col("copy").cast("int").alias("copy"), fresh_key().alias("key"), "value")
