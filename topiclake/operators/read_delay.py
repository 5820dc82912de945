"""How long messages wait until a consumer group has read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclake.operators.consumers import GROUP_PART, end_offsets
from topiclake.operators.ordered import max_before

#: Offsets (and commit numbers) that are put in order together, in one task.
BLOCK = 1 << 16


def _read_spans(commits: DataFrame) -> DataFrame:
    """(group, partition, start, end, commit_time): the offsets that each commit was the first to pass.

    The last span of a partition has neither end nor time: it is not read yet.
    """
    steps = max_before(commits, GROUP_PART, ["commit_id"], "committed_offset", F.floor(F.col("commit_id") / BLOCK), "start")
    read = steps.where("committed_offset > start").select(*GROUP_PART, "start", F.col("committed_offset").alias("end"), "commit_time")
    last = commits.groupBy(*GROUP_PART).agg(F.max("committed_offset").alias("start"))
    return read.unionByName(last, allowMissingColumns=True)


def consumer_read_delay(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group, topic and hour of writing: messages read and not, and how long the read ones waited.

    A message is read by the first commit beyond its offset; later rewinds do
    not unread it.  What lies below a group's first commit is left out.

    Spans and messages meet in blocks of offsets: within a block, both are
    sorted together and each message takes the span that began last.  So no
    message is compared with many commits, and a hot partition is many blocks.
    """
    block = F.floor(F.col("offset") / BLOCK)
    spans = _read_spans(commits).join(end_offsets(messages), ["topic", "partition"])
    spans = spans.withColumn("end", F.least("end", "end_offset")).where("start < end")
    cut = spans.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK), F.floor((F.col("end") - 1) / BLOCK))))
    marks = cut.select(
        *GROUP_PART, "block", F.greatest("start", F.col("block") * BLOCK).alias("offset"), F.struct("commit_time").alias("span")
    )
    readers = marks.select(*GROUP_PART, "block").distinct()
    written = messages.select("topic", "partition", block.alias("block"), "offset", "timestamp").join(readers, ["topic", "partition", "block"])
    in_order = Window.partitionBy(*GROUP_PART, "block").orderBy("offset", F.col("timestamp").isNotNull())
    both = written.unionByName(marks, allowMissingColumns=True)
    placed = both.withColumn("span", F.last("span", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    known = placed.where("timestamp is not null and span is not null").select(
        "group_id", "topic", F.date_trunc("hour", "timestamp").alias("hour"),
        (F.unix_micros("span.commit_time") - F.unix_micros("timestamp")).alias("micros"),
    )
    return known.groupBy("group_id", "topic", "hour").agg(
        F.count("micros").alias("read_messages"),
        F.count_if(F.isnull("micros")).alias("unread_messages"),
        (F.avg("micros") / 1e6).alias("avg_delay"),
        (F.max("micros") / 1e6).alias("max_delay"),
        (F.percentile_approx("micros", 0.95, 10000) / 1e6).alias("p95_delay"),
    )
