"""Moving topics to another number of partitions without losing order or readers' places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclake.operators.consumers import group_latest_positions
from topiclake.operators.log_stats import partition_by_key

#: Old offsets numbered together; the most rows of one old and new partition in a task's window.
BLOCK_OFFSETS = 1 << 16


def new_positions(messages: DataFrame, partitions: int) -> DataFrame:
    """Every message with its ``new_partition``, by key, and ``new_offset``, from 0 without gaps.

    Messages are numbered by blocks of old offsets, block by block over all old
    partitions, so those of one old partition stay in order and the rest stays
    roughly in the order of appending.  A small table of block sizes says where
    each block begins; no task holds more than one block of a partition.
    """
    block = F.floor(F.col("offset") / BLOCK_OFFSETS).alias("block")
    chosen = partition_by_key(messages, partitions, keep=messages.columns).withColumn("block", block)
    sizes = chosen.groupBy("topic", "new_partition", "block", "partition").agg(F.count("*").alias("n"))
    before = Window.partitionBy("topic", "new_partition").orderBy("block", "partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("topic", "new_partition", "block", "partition", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("topic", "new_partition", "block", "partition").orderBy("offset")
    numbered = chosen.withColumn("place", F.row_number().over(inside) - 1)
    joined = numbered.join(starts, ["topic", "new_partition", "block", "partition"])
    return joined.withColumn("new_offset", F.col("start") + F.col("place")).drop("block", "place", "start")


def new_start_positions(moved: DataFrame, commits: DataFrame, partitions: int) -> DataFrame:
    """Where each group goes on: (group_id, topic, partition, start_offset) for every new partition.

    ``moved`` has the old and new position of every message.  A group starts at
    its first unread message there, so it may meet some messages again but misses
    none; with nothing left to read it starts at the end.  As before the move, a
    group has nothing to read in an old partition that it never committed.
    """
    block = lambda name: F.floor(F.col(name) / BLOCK_OFFSETS)
    groups = group_latest_positions(commits).select("group_id", "topic", "partition", F.col("committed_offset").alias("next"))
    groups = groups.withColumn("block", block("next"))
    moved = moved.withColumn("block", block("offset"))
    # Within the block of a group's position, messages are compared one by one; of later blocks, the first is enough.
    near = moved.join(groups, ["topic", "partition", "block"]).where(F.col("offset") >= F.col("next"))
    firsts = moved.groupBy("topic", "partition", "new_partition", "block").agg(F.min("new_offset").alias("new_offset"))
    later = firsts.withColumnRenamed("block", "other").join(groups, ["topic", "partition"]).where("other > block")
    columns = ["group_id", "topic", "new_partition", "new_offset"]
    unread = near.select(columns).unionByName(later.select(columns)).groupBy(*columns[:3]).agg(F.min("new_offset").alias("first"))

    ends = moved.groupBy("topic", "new_partition").agg((F.max("new_offset") + 1).alias("end"))
    every = groups.select("group_id", "topic").distinct().select("group_id", "topic", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))).alias("new_partition"))
    start = F.coalesce("first", "end", F.lit(0)).cast("bigint").alias("start_offset")
    joined = every.join(ends, ["topic", "new_partition"], "left").join(unread, columns[:3], "left")
    return joined.select("group_id", "topic", F.col("new_partition").alias("partition"), start)
