"""Partitions that stood still, and whether producers and consumers carried on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclake.sources.tables import stored


def standstills(messages: DataFrame, commits: DataFrame, work_dir: str, seconds: int = 300) -> DataFrame:
    """Every span of more than ``seconds`` in which a partition got no message.

    Times are cut into slots of that length.  A standstill never lies within a
    slot, so the first and last time of each slot are enough to find it, and a
    hot partition is reduced before it is put in order.  Exact times are looked
    at again only in the slots where a standstill begins or ends.

    ``messages_elsewhere`` counts the topic's messages meanwhile; of the
    consumer groups that had committed before (``groups_before``),
    ``groups_stuck`` never committed again.
    """
    if seconds < 1:
        raise ValueError("seconds must be at least 1")
    part, micros = ["topic", "partition"], seconds * 1_000_000
    times = messages.select(*part, "timestamp", F.floor(F.unix_micros("timestamp") / micros).alias("slot"))
    per_slot = times.groupBy(*part, "slot").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("n"))
    slots = stored(per_slot, os.path.join(work_dir, "slots"))
    latest = F.timestamp_micros(F.lit(slots.agg(F.unix_micros(F.max("last"))).first()[0]).cast("long"))

    following = F.lead("first").over(Window.partitionBy(*part).orderBy("slot"))
    gaps = slots.select(*part, F.col("last").alias("stopped_at"), following.alias("resumed_at"))
    length = F.unix_micros(F.coalesce("resumed_at", latest)) - F.unix_micros("stopped_at")
    gaps = stored(gaps.withColumn("micros", length).where(F.col("micros") > micros), os.path.join(work_dir, "gaps"))

    # How many of the topic's messages lie before and up to each time at which something stopped or resumed.
    edges = gaps.select("topic", F.explode(F.array("stopped_at", "resumed_at")).alias("edge")).where("edge is not null")
    edge_slots = edges.select("topic", F.floor(F.unix_micros("edge") / micros).alias("slot")).distinct()
    per_topic = slots.groupBy("topic", "slot").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("topic").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    begun = per_topic.select("topic", "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begun"))
    exact = times.join(edge_slots, ["topic", "slot"], "left_semi").groupBy("topic", "slot", "timestamp").agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("topic", "slot").orderBy("timestamp"))
    counts = exact.withColumn("so_far", so_far).join(begun, ["topic", "slot"]).select(
        "topic", "timestamp", (F.col("begun") + F.col("so_far")).alias("up_to"), (F.col("begun") + F.col("so_far") - F.col("n")).alias("before")
    )
    counts = stored(counts.join(edges.select("topic", F.col("edge").alias("timestamp")).distinct(), ["topic", "timestamp"], "left_semi"), os.path.join(work_dir, "counts"))
    stops = counts.select("topic", F.col("timestamp").alias("stopped_at"), "up_to")
    resumes = counts.select("topic", F.col("timestamp").alias("resumed_at"), "before")
    totals = per_topic.groupBy("topic").agg(F.sum("n").alias("total"))
    found = gaps.join(stops, ["topic", "stopped_at"]).join(resumes, ["topic", "resumed_at"], "left").join(totals, "topic")

    active = commits.groupBy("group_id", *part).agg(F.min("commit_time").alias("since"), F.max("commit_time").alias("until"))
    groups = gaps.join(active, part).where("since <= stopped_at").groupBy(*part, "stopped_at").agg(
        F.count("*").alias("groups_before"), F.count_if(F.col("until") <= F.col("stopped_at")).alias("groups_stuck")
    )
    return found.join(groups, [*part, "stopped_at"], "left").select(
        *part, "stopped_at", "resumed_at", (F.col("micros") / 1e6).alias("seconds"),
        (F.coalesce("before", "total") - F.col("up_to")).alias("messages_elsewhere"),
        F.coalesce("groups_before", F.lit(0)).cast("long").alias("groups_before"),
        F.coalesce("groups_stuck", F.lit(0)).cast("long").alias("groups_stuck"),
    )
