"""The archiver: every message of the business topics kept with its log position.

Each payload is stored parsed (strict JSON, as a VARIANT) or, when it is not
strict JSON, as raw text, together with topic, partition, offset, message
time and insertion time.  Each topic is stored in its own folder.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.operators.consumers import group_start_positions
from topiclake.operators.encode import fresh_key
from topiclake.operators.log_stats import running_message_count
from topiclake.schemas import BUSINESS_TOPICS
from topiclake.sources.tables import is_missing, read_output
from topiclake.operators.payloads import archive_rows, filter_topics
from topiclake.streaming.runner import latest_batch, run_available

ARCHIVE_COLUMNS = ["topic", "partition", "offset", "timestamp", "data", "raw", "fechaInsercion"]
ARCHIVE_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, data variant, raw string, "
    "fechaInsercion timestamp, topic string"
)


def from_group_positions(
    envelopes: DataFrame, commits: DataFrame, group: str, topics: list[str], work_dir: str
) -> DataFrame:
    """Messages at or after the group's committed offset of each partition at the first start.

    The positions are kept in the work folder: a restart uses them again, so
    what the group commits in between takes no message away from the stream.
    Read back, the table (one row per partition) has its real, small size, and
    messages are not shuffled to join it.
    """
    spark, path = envelopes.sparkSession, os.path.join(work_dir, "start_positions")
    try:
        starts = spark.read.parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        group_start_positions(commits, group, topics).coalesce(1).write.mode("overwrite").parquet(path)
        starts = spark.read.parquet(path)
    src = filter_topics(envelopes, topics)
    joined = src.join(starts, ["topic", "partition"])
    return joined.where(F.col("offset") >= F.col("_start")).drop("_start")


def archive_writer(root: str, progress_root: str, every: int = 1000):
    """foreachBatch: write the batch's documents per topic, then the running count.

    Documents go to ``<root>/topic=<t>/batch_id=<id>`` with dynamic partition
    overwrite, so a replayed batch replaces only its own folders.  The
    running total of archived messages after the batch is kept in
    ``<progress_root>/batch_id=<id>``, and the position of every
    ``every``-th archived message (in time order within the batch) in
    ``<progress_root>_marks/batch_id=<id>``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        docs = archive_rows(batch).withColumn("batch_id", F.lit(int(batch_id)))
        docs = docs.persist()
        (
            docs.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("topic", "batch_id")
            .parquet(root)
        )
        archived = docs.count()
        docs.unpersist()
        prev = latest_batch(spark, progress_root, before=batch_id)
        before = 0 if prev is None else (prev.agg(F.max("total")).first()[0] or 0)
        marks = running_message_count(
            batch, BUSINESS_TOPICS, every, start=int(before), staging_dir=f"{progress_root}_numbered"
        )
        marks.withColumn("reported_at", F.current_timestamp()).write.mode("overwrite").parquet(
            os.path.join(f"{progress_root}_marks", f"batch_id={int(batch_id)}")
        )
        row = [(int(before + archived), int(archived))]
        spark.createDataFrame(row, "total long, archived long").withColumn(
            "reported_at", F.current_timestamp()
        ).write.mode("overwrite").parquet(os.path.join(progress_root, f"batch_id={int(batch_id)}"))

    return write


def run_archiver(messages: DataFrame, work_dir: str) -> None:
    q = (
        messages.writeStream.foreachBatch(
            archive_writer(os.path.join(work_dir, "archive"), os.path.join(work_dir, "progress"))
        )
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The stored documents (any batch folders below the topic folders are ignored)."""
    return read_output(spark, archive_dir, ARCHIVE_SCHEMA).select(*ARCHIVE_COLUMNS)


def backfill(messages: DataFrame, topics: list[str], archive_dir: str) -> None:
    """Archive every message of ``topics`` from the earliest offset, one folder per topic.

    Overwrites per topic folder (dynamic partition overwrite), so running it
    again over the same log replaces the stored rows instead of adding copies.
    """
    docs = archive_rows(filter_topics(messages, topics))
    (
        docs.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic")
        .parquet(archive_dir)
    )


def read_marks(spark: SparkSession, progress_root: str) -> DataFrame:
    """(total, topic, partition, offset, timestamp) of every mark reported so far."""
    schema = "total long, topic string, partition int, offset long, timestamp timestamp, reported_at timestamp"
    return read_output(spark, f"{progress_root}_marks", schema).drop("reported_at", "batch_id")


RESTORED = "key binary, value binary, partition int, offset bigint, timestamp timestamp, topic string"


def restore(archive: DataFrame, out_dir: str) -> None:
    """Turn archived documents back into messages, one folder per topic, under fresh keys.

    Messages are dealt by range of (topic, partition, offset), so a large
    partition is written by many tasks and each file follows on the one before.
    """
    value = F.when(F.col("data").isNotNull(), F.to_json("data")).otherwise(F.col("raw")).cast("binary")
    rows = archive.select(value.alias("value"), "topic", "partition", "offset", "timestamp")
    order = ["topic", "partition", "offset"]
    slices = int(archive.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(slices, *order).sortWithinPartitions(*order).withColumn("key", fresh_key())
    dealt.write.mode("overwrite").partitionBy("topic").parquet(out_dir)
