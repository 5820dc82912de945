"""Option maps for Spark's Kafka source and sink.

The transforms never depend on the transport: a Kafka stream and a Parquet
copy of the log have the same row shape.  These helpers only collect the
options a live deployment passes to ``format("kafka")``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def source_options(
    servers: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of a Kafka read: subscription, start position and rate limit.

    ``starting_offsets`` is "earliest", "latest" or a JSON map of
    topic -> partition -> offset; it applies to the first run only, after
    which the query resumes from its checkpoint.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def sink_options(servers: str, retries: int = 10, backoff_ms: int = 300) -> dict[str, str]:
    """Options of a Kafka write: wait for all in-sync replicas, retry with backoff."""
    return {
        "kafka.bootstrap.servers": servers,
        "kafka.acks": "all",
        "kafka.retries": str(retries),
        "kafka.retry.backoff.ms": str(backoff_ms),
    }


def offsets_json(positions: list[tuple[str, int, int]]) -> str:
    """{"topic": {"partition": offset}} for ``startingOffsets``."""
    out: dict[str, dict[str, int]] = {}
    for topic, partition, offset in positions:
        out.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(out, sort_keys=True)


def read_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    return spark.readStream.format("kafka").options(**options).load()


def read_batch(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    return spark.read.format("kafka").options(**options).load()
