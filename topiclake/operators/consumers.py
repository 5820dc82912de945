"""Consumer-group positions from the commit history, lag and rewinds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclake.sources.tables import measured

GROUP_PART = ["group_id", "topic", "partition"]


def group_latest_positions(commits: DataFrame) -> DataFrame:
    """Latest commit (largest commit_id) of every (group, topic, partition).

    commit_id, not commit_time, decides: client clocks run backwards.
    """
    latest = commits.groupBy(*GROUP_PART).agg(
        F.max(F.struct("commit_id", "committed_offset", "commit_time")).alias("_l"),
        F.count(F.lit(1)).alias("commits"),
    )
    return latest.select(
        *GROUP_PART,
        F.col("_l.commit_id").alias("commit_id"),
        F.col("_l.committed_offset").alias("committed_offset"),
        F.col("_l.commit_time").alias("commit_time"),
        "commits",
    )


def end_offsets(messages: DataFrame) -> DataFrame:
    """1 + the largest offset of each (topic, partition) of the log."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group's latest position is behind the end of its partition."""
    pos = group_latest_positions(commits)
    ends = end_offsets(messages)
    joined = pos.join(ends, ["topic", "partition"], "left")
    end = F.coalesce(F.col("end_offset"), F.lit(0)).cast("long")
    return joined.select(
        *GROUP_PART,
        end.alias("end_offset"),
        "committed_offset",
        (end - F.col("committed_offset")).alias("lag"),
    )


def offset_reset_events(commits: DataFrame) -> DataFrame:
    """Commits whose offset is lower than the group's previous commit on the partition."""
    w = Window.partitionBy(*GROUP_PART).orderBy("commit_id")
    prev = commits.withColumn("from_offset", F.lag("committed_offset").over(w))
    resets = prev.where(F.col("committed_offset") < F.col("from_offset"))
    return resets.select(
        "commit_id",
        *GROUP_PART,
        "from_offset",
        F.col("committed_offset").alias("to_offset"),
        (F.col("from_offset") - F.col("committed_offset")).alias("rewound"),
    )


def group_start_positions(commits: DataFrame, group: str, topics: list[str]) -> DataFrame:
    """(topic, partition, start) for one group: its latest committed offset per partition."""
    mine = commits.where((F.col("group_id") == F.lit(group)) & F.col("topic").isin(list(topics)))
    latest = mine.groupBy("topic", "partition").agg(
        F.max(F.struct("commit_id", "committed_offset")).alias("_l")
    )
    return latest.select("topic", "partition", F.col("_l.committed_offset").alias("_start"))


def tail_from_committed(messages: DataFrame, commits: DataFrame, group: str, topics: list[str]) -> DataFrame:
    """Messages at or after the group's last committed position, per partition.

    Partitions the group never committed give nothing (a new group starts at
    the end).  The position table has one row per partition; messages are not
    shuffled to join it.
    """
    starts = measured(group_start_positions(commits, group, topics))
    src = messages.where(F.col("topic").isin(list(topics)))
    joined = src.join(starts, ["topic", "partition"])
    return joined.where(F.col("offset") >= F.col("_start")).select(*messages.columns)


def consumer_commit_rate(commits: DataFrame) -> DataFrame:
    """Per (group, UTC hour of commit time): commits and offsets newly committed.

    Each commit's progress is its offset minus the previous commit's offset
    of the same (group, topic, partition) in commit_id order, counted only
    when positive: re-commits add nothing and a rewind is not progress.  A
    partition's first commit sets the starting point and adds nothing.
    """
    w = Window.partitionBy(*GROUP_PART).orderBy("commit_id")
    step = commits.withColumn("_prev", F.lag("committed_offset").over(w))
    gained = F.greatest(F.col("committed_offset") - F.col("_prev"), F.lit(0))
    return step.groupBy("group_id", F.date_trunc("hour", F.col("commit_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("commits"),
        F.coalesce(F.sum(gained), F.lit(0)).cast("long").alias("offsets_committed"),
    )


def consumer_group_coverage(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per (group, topic it committed): partitions in the log, committed, never committed.

    A partition the group never committed is skipped entirely when the group
    resumes (it starts at the end), so a non-zero ``uncommitted`` marks data
    the group has never read.  All inputs are reduced to one row per
    partition before they meet.
    """
    in_log = messages.select("topic", "partition").distinct()
    committed = commits.select("group_id", "topic", "partition").distinct()
    groups = committed.select("group_id", "topic").distinct()
    log_counts = in_log.groupBy("topic").agg(F.count(F.lit(1)).alias("log_partitions"))
    done = committed.groupBy("group_id", "topic").agg(F.count(F.lit(1)).alias("committed_partitions"))
    missing = (
        groups.join(in_log, "topic")
        .join(committed, ["group_id", "topic", "partition"], "left_anti")
        .groupBy("group_id", "topic")
        .agg(F.count(F.lit(1)).alias("uncommitted"))
    )
    return (
        done.join(log_counts, "topic", "left")
        .join(missing, ["group_id", "topic"], "left")
        .select(
            "group_id",
            "topic",
            F.coalesce("log_partitions", F.lit(0)).alias("log_partitions"),
            "committed_partitions",
            F.coalesce("uncommitted", F.lit(0)).alias("uncommitted"),
        )
    )
