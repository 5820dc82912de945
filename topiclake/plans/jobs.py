"""End-to-end jobs: the sales job, the archiver, the backfill, the publisher, the typed split.

Each job writes its outputs under a fresh folder of the shared checkpoint
root (``spark.checkpoint.dir``) unless a folder is given, and returns what
it stored, read back from storage.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from topiclake.functions.hashing import default_partition
from topiclake.operators import encode, payloads, quality
from topiclake.operators.enlarge import enlarge
from topiclake.operators.inventory import inventory_line
from topiclake.operators.publishing import due_messages
from topiclake.schemas import (
    BUSINESS_TOPICS,
    CUSTOMERS_TOPIC,
    DEFAULT_ARCHIVE_GROUP,
    INVENTORY_TOPIC,
    LOGS_TOPIC,
    METRICS_TOPIC,
    SALES_TOPIC,
    TABLE_TOPICS,
)
from topiclake.session import new_work_dir
from topiclake.sources import kafka
from topiclake.sources.tables import read_messages, read_output, read_table, stream_messages
from topiclake.streaming import archiver, sales_job


def sales_extraction_job(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the sales job over the log as a stream; return the typed sales it stored."""
    work = work_dir or new_work_dir(spark, "sales-job")
    sales_job.run_sales_job(stream_messages(spark, base_dir), work)
    return sales_job.read_sales_output(spark, work)


def sales_batch_metrics_job(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the sales stream's per-batch metrics; return one record per micro-batch."""
    work = work_dir or new_work_dir(spark, "sales-metrics")
    sales_job.run_metrics_only(stream_messages(spark, base_dir), work)
    return sales_job.read_metrics_output(spark, work)


def topic_archiver_job(
    spark: SparkSession, base_dir: str, group: str = DEFAULT_ARCHIVE_GROUP, work_dir: str | None = None
) -> DataFrame:
    """Resume ``group`` on the business topics and archive every message from there."""
    work = work_dir or new_work_dir(spark, "archiver")
    commits = read_table(spark, base_dir, "group_commits")
    tail = archiver.from_group_positions(stream_messages(spark, base_dir), commits, group, BUSINESS_TOPICS, work)
    archiver.run_archiver(tail, work)
    return archiver.read_archive(spark, os.path.join(work, "archive"))


def archive_thousand_marks_stream(
    spark: SparkSession, base_dir: str, group: str = DEFAULT_ARCHIVE_GROUP, work_dir: str | None = None
) -> DataFrame:
    """The archiver's progress: the running total and the message reached at every 1,000th one it stored.

    The archiver reports the marks batch by batch; run again with the same
    ``work_dir``, it goes on counting where it stopped.
    """
    work = work_dir or new_work_dir(spark, "archiver")
    topic_archiver_job(spark, base_dir, group, work)
    return archiver.read_marks(spark, os.path.join(work, "progress"))


def archive_restore_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive the log, then rebuild its messages from the archive alone.

    ``<out>/topics`` holds them per topic, in files of rising partition and offset.
    """
    out = out_dir or new_work_dir(spark, "restore")
    archive_backfill_job(spark, base_dir, os.path.join(out, "archive"))
    archiver.restore(archiver.read_archive(spark, os.path.join(out, "archive")), os.path.join(out, "topics"))
    restored = read_output(spark, os.path.join(out, "topics"), archiver.RESTORED)
    return restored.select("key", "value", "topic", "partition", "offset", "timestamp")


def archive_backfill_job(spark: SparkSession, base_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive the whole backlog of the business topics; reruns replace per topic."""
    out = archive_dir or os.path.join(new_work_dir(spark, "backfill"), "archive")
    archiver.backfill(read_messages(spark, base_dir), BUSINESS_TOPICS, out)
    return archiver.read_archive(spark, out)


def encoded_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """(topic, key, value) for every row of the five record tables."""
    frames = []
    for table, topic in TABLE_TOPICS.items():
        records = read_table(spark, base_dir, table)
        if topic == INVENTORY_TOPIC:
            frames.append(encode.encode_inventory(records, topic))
        else:
            frames.append(encode.encode_messages(records, topic))
    feed = frames[0]
    for f in frames[1:]:
        feed = feed.unionByName(f)
    return feed


PUBLISHED = "copy int, key binary, value binary, partition int, topic string"


def published_messages(spark: SparkSession, log_dir: str) -> DataFrame:
    """All messages in a file log."""
    return read_output(spark, log_dir, PUBLISHED)


def publish_to_files(feed: DataFrame, log_dir: str, partitions: int = 3) -> None:
    """Append the feed to a Parquet log, one folder per topic, partitioned by key hash.

    Messages get the partition the clients' default partitioner would pick,
    so equal keys stay together.
    """
    placed = feed.withColumn("partition", default_partition(F.col("key"), partitions))
    placed.write.mode("append").partitionBy("topic").parquet(log_dir)


def publish_to_kafka(feed: DataFrame, servers: str) -> None:
    """Send the feed to Kafka, waiting for all in-sync replicas, with retries."""
    feed.write.format("kafka").options(**kafka.sink_options(servers)).save()


def publish_due(spark: SparkSession, feed: DataFrame, log_dir: str, servers: str | None = None) -> DataFrame:
    """Publish the messages of ``feed`` that the topics lack; return all that they hold.

    The topics are the file log at ``log_dir`` or, if ``servers`` names a cluster,
    those in Kafka; what is sent there is stored in ``<log_dir>_outbox`` first, so
    that a task that is tried again sends the same keys.
    """
    if not servers:
        publish_to_files(due_messages(feed, published_messages(spark, log_dir)), log_dir)
        return published_messages(spark, log_dir).select("topic", "copy", "key", "value")
    in_topics = lambda: kafka.read_batch(spark, kafka.source_options(servers, list(TABLE_TOPICS.values())))
    outbox = f"{log_dir}_outbox"
    due_messages(feed, in_topics()).write.mode("overwrite").parquet(outbox)
    publish_to_kafka(spark.read.parquet(outbox).select("topic", "key", "value"), servers)
    return in_topics().select("topic", F.lit(None).cast("int").alias("copy"), "key", "value")


def feed_publisher_job(
    spark: SparkSession, base_dir: str, log_dir: str | None = None, servers: str | None = None
) -> DataFrame:
    """Encode the record tables as keyed JSON messages and publish them.

    Run again, or after a break, it sends only what the topics lack (see
    ``publish_due``).  The records sent after each round are kept in
    ``<log_dir>_progress``, counted from the topics.  Returns the published messages.
    """
    out = log_dir or os.path.join(new_work_dir(spark, "publish"), "log")
    published = publish_due(spark, encoded_feed(spark, base_dir), out, servers).select("topic", "key", "value")
    sent = published.groupBy("topic").agg(F.count("*").alias("n"))
    encode.publish_progress(sent, 1000).write.mode("overwrite").parquet(f"{out}_progress")
    return published


#: Id column of the record tables that have one.
RECORD_IDS = {"ventas": "id_transaccion", "inventario": "item_id", "clientes": "id_cliente"}


def generate_feed(spark: SparkSession, base_dir: str, factor: int = 10, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """The record tables and their feed at ``factor`` times their size, the same for the same seed.

    ``<out>/<table>`` holds the generated records, each with its copy number and
    message key; the result is the feed made from them.
    """
    out, feed = out_dir or new_work_dir(spark, "generated-feed"), None
    for table, topic in TABLE_TOPICS.items():
        records = read_table(spark, base_dir, table)
        made = enlarge(records, table, factor, seed, RECORD_IDS.get(table))
        path = os.path.join(out, table)
        made.write.mode("overwrite").parquet(path)
        stored = spark.read.schema(made.schema).parquet(path)
        value = F.to_json(F.struct(inventory_line(records).alias("csv"))) if topic == INVENTORY_TOPIC else encode.json_value(records)
        messages = stored.select(
            F.lit(topic).alias("topic"), "copy", F.col("message_key").cast("binary").alias("key"), value.cast("binary").alias("value")
        )
        feed = messages if feed is None else feed.unionByName(messages)
    return feed


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(topic, n): the row count of each record table, under its topic name."""
    counts = None
    for table, topic in TABLE_TOPICS.items():
        c = read_table(spark, base_dir, table).groupBy().agg(F.count(F.lit(1)).alias("n"))
        c = c.select(F.lit(topic).alias("topic"), "n")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def publish_progress(spark: SparkSession, base_dir: str, round_size: int = 1000) -> DataFrame:
    """Cumulative records per topic after each publishing round."""
    return encode.publish_progress(table_counts(spark, base_dir), round_size)


def encode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale records as JSON message values under fresh random keys."""
    return encode.encode_messages(read_table(spark, base_dir, "ventas"), SALES_TOPIC)


def _typed_table(topic: str, objects: DataFrame) -> DataFrame:
    """The typed table of one business topic from its rows parsed as JSON objects."""
    if topic == SALES_TOPIC:
        return payloads.typed_sales_from_objects(objects)
    if topic == CUSTOMERS_TOPIC:
        return payloads.customers_from_objects(objects)
    if topic == LOGS_TOPIC:
        return payloads.app_logs_from_objects(objects)
    if topic == METRICS_TOPIC:
        return payloads.host_metrics_from_objects(objects)
    return payloads.inventory_from_lines(payloads.csv_lines_from_objects(objects))


def _split_topic(messages: DataFrame, topic: str, out: str) -> tuple[str, int, int] | None:
    """Write one topic's typed table and quarantined rows; return its counts."""
    flagged = quality.typed_flags(messages.where(F.col("topic") == topic)).persist()
    try:
        # The counts are gathered while the typed table is written.
        seen = Observation(f"typed-{topic}")
        observed = flagged.observe(
            seen, F.count(F.lit(1)).alias("messages"), F.count_if(F.col("_typed")).alias("typed_rows")
        )
        objects = observed.where(F.col("_kind") == "object")
        _typed_table(topic, objects).write.mode("overwrite").parquet(os.path.join(out, topic))
        (
            flagged.where(~F.col("_typed"))
            .select("partition", "offset", F.col("_text").alias("raw"))
            .write.mode("overwrite")
            .parquet(os.path.join(out, "quarantine", f"topic={topic}"))
        )
        row = seen.get
    finally:
        flagged.unpersist()
    if not row["messages"]:
        return None
    return topic, int(row["messages"]), int(row["typed_rows"])


def typed_topic_extraction_job(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, concurrent_topics: int = 3
) -> DataFrame:
    """Split the log into one typed table per business topic plus a quarantine.

    Each topic is read on its own (the topic filter reaches the scan), its
    payloads are decoded and parsed once and kept (memory, spilling to
    disk) only while its typed table and quarantined rows are written.  Up
    to ``concurrent_topics`` topics run as concurrent Spark jobs, which
    bounds how much parsed data is cached at once.  Outputs are
    overwritten, so a rerun replaces them.  Returns per-topic counts.
    """
    out = out_dir or new_work_dir(spark, "typed")
    messages = read_messages(spark, base_dir)
    with ThreadPoolExecutor(max_workers=max(1, concurrent_topics)) as pool:
        results = list(pool.map(lambda t: _split_topic(messages, t, out), BUSINESS_TOPICS))
    counts = [(t, n, k, n - k) for t, n, k in (r for r in results if r is not None)]
    schema = "topic string, messages bigint, typed_rows bigint, quarantined bigint"
    spark.createDataFrame(counts, schema).write.mode("overwrite").parquet(os.path.join(out, "counts"))
    return spark.read.parquet(os.path.join(out, "counts"))


def sales_quarantine_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sales topic's dead-letter rows apart from the valid sales; return the dead letters.

    ``<out>/quarantine`` holds (partition, offset, reason, raw) for every sale
    message that fails a check; ``<out>/ventas`` the valid sales with their
    members read by type.
    """
    out = out_dir or new_work_dir(spark, "sales-quarantine")
    msgs = read_messages(spark, base_dir)
    payloads.sales_quarantine(msgs).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    payloads.valid_sales(msgs).write.mode("overwrite").parquet(os.path.join(out, "ventas"))
    return spark.read.parquet(os.path.join(out, "quarantine"))


# ---------------------------------------------------------------- reference SQL

PUBLISH_PROGRESS_SQL = """
WITH c AS (
  SELECT 'ventas_json' AS topic, count(*) AS n FROM ventas
  UNION ALL SELECT 'inventario_csv', count(*) FROM inventario
  UNION ALL SELECT 'clientes_sql', count(*) FROM clientes
  UNION ALL SELECT 'logs', count(*) FROM logs
  UNION ALL SELECT 'metricas', count(*) FROM metricas),
r AS (SELECT topic, n, unnest(range(1, CAST(ceil(n / 1000.0) AS BIGINT) + 1)) AS round
      FROM c WHERE n > 0)
SELECT topic, round, least(round * 1000, n) AS cumulative FROM r
"""
