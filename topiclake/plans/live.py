"""Long-running deployments against a Kafka cluster.

The same transforms as the Parquet-backed jobs, fed by Spark's Kafka source
and left running: each returns its started queries, and ``wait_for_any``
blocks until one of them stops (or fails), as a supervised service would.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topiclake.operators.consumers import group_latest_positions
from topiclake.schemas import BUSINESS_TOPICS, SALES_JOB_TOPICS
from topiclake.session import configure
from topiclake.sources import kafka
from topiclake.streaming import archiver, sales_job


def start_sales_job(spark: SparkSession, servers: str, work_dir: str) -> list[StreamingQuery]:
    """Typed sales to JSON files plus per-batch metrics, from the earliest offset.

    Both queries read the three subscribed topics with their own
    checkpoint, so each resumes from its own position after a restart.
    """
    configure(spark)
    envelopes = kafka.read_stream(spark, kafka.source_options(servers, SALES_JOB_TOPICS, "earliest"))
    typed = sales_job.typed_sales_stream(envelopes)
    return [
        sales_job.start_sales_output(
            typed, os.path.join(work_dir, "ventas"), os.path.join(work_dir, "ck_ventas"), available_now=False
        ),
        sales_job.start_metrics_output(
            typed,
            os.path.join(work_dir, "metricas_sistema"),
            os.path.join(work_dir, "ck_metricas"),
            available_now=False,
        ),
    ]


def group_start_offsets(commits: DataFrame, group: str, topics: list[str]) -> str:
    """``startingOffsets`` JSON from a group's latest commits (one row per partition)."""
    latest = group_latest_positions(commits.where(F.col("group_id") == group)).where(F.col("topic").isin(topics))
    rows = latest.select("topic", "partition", "committed_offset").collect()
    return kafka.offsets_json([(r.topic, r.partition, r.committed_offset) for r in rows])


def start_archiver(
    spark: SparkSession, servers: str, work_dir: str, commits: DataFrame | None = None, group: str | None = None
) -> StreamingQuery:
    """Archive the business topics, one folder per topic.

    A first run starts from the group's committed offsets when a commit
    history is given, else from the end of the log; later runs resume from
    the checkpoint.
    """
    configure(spark)
    start = "latest"
    if commits is not None and group is not None:
        start = group_start_offsets(commits, group, BUSINESS_TOPICS)
    envelopes = kafka.read_stream(spark, kafka.source_options(servers, BUSINESS_TOPICS, start))
    return (
        envelopes.writeStream.foreachBatch(
            archiver.archive_writer(os.path.join(work_dir, "archive"), os.path.join(work_dir, "progress"))
        )
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .start()
    )


def wait_for_any(spark: SparkSession) -> None:
    """Block until any active query of the session terminates; re-raise its failure."""
    spark.streams.awaitAnyTermination()
