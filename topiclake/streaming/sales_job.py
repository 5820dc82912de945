"""The sales job: typed sales from the mixed-topic log, JSON output, per-batch metrics.

One logical stream (three topics from the earliest offset, kept to the
sales topic, parsed leniently into four columns) feeds two independent
queries, each with its own checkpoint:

* the typed sales, appended as JSON lines by the checkpointed file sink
  (exactly once per offset for readers that honour its metadata log);
* one throughput record per micro-batch, written by ``foreachBatch`` into
  the batch's own folder, so a replayed batch replaces its record.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topiclake.operators.payloads import filter_topic, filter_topics, typed_sales
from topiclake.schemas import BATCH_METRIC, SALES_JOB_TOPICS, SALES_TOPIC, TYPED_SALE
from topiclake.sources.tables import is_missing
from topiclake.streaming.runner import run_available

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def typed_sales_stream(envelopes: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Subscribed topics -> sales topic only -> the four typed columns."""
    subscribed = filter_topics(envelopes, topics or SALES_JOB_TOPICS)
    return typed_sales(filter_topic(subscribed, SALES_TOPIC), keep_position=False)


def batch_metric(batch_id: int, rows: int, seconds: float, now: datetime) -> tuple:
    """(batch_id, fecha, rows, seconds, rows per second); the rate is 0 when seconds <= 0."""
    seconds = max(float(seconds), 0.0)
    rate = rows / seconds if seconds > 0 else 0.0
    stamp = now.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    return (int(batch_id), stamp, int(rows), seconds, float(rate))


def metrics_writer(root: str, clock: Clock = utc_now):
    """foreachBatch function: count the batch, time the count, write one record.

    The count is a distributed aggregation; only its result and the timing
    reach the driver.  The record overwrites ``<root>/batch=<id>``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        start = time.perf_counter()
        rows = batch.count()
        seconds = time.perf_counter() - start
        record = batch_metric(batch_id, rows, seconds, clock())
        spark = batch.sparkSession
        spark.createDataFrame([record], BATCH_METRIC).coalesce(1).write.mode("overwrite").json(
            os.path.join(root, f"batch={int(batch_id)}")
        )

    return write


def start_sales_output(typed: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = typed.writeStream.format("json").outputMode("append").option("path", out).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def start_metrics_output(
    typed: DataFrame, out: str, checkpoint: str, clock: Clock = utc_now, available_now: bool = True
) -> StreamingQuery:
    w = typed.writeStream.outputMode("append").foreachBatch(metrics_writer(out, clock)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def run_sales_job(envelopes: DataFrame, work_dir: str, clock: Clock = utc_now, metrics: bool = True) -> None:
    """Start both outputs on the same stream and wait for each to drain its input.

    Re-running with the same ``work_dir`` resumes both from their checkpoints.
    """
    typed = typed_sales_stream(envelopes)
    queries = [
        start_sales_output(typed, os.path.join(work_dir, "ventas"), os.path.join(work_dir, "ck_ventas"))
    ]
    if metrics:
        queries.append(
            start_metrics_output(
                typed, os.path.join(work_dir, "metricas_sistema"), os.path.join(work_dir, "ck_metricas"), clock
            )
        )
    for q in queries:
        run_available(q)


def run_metrics_only(envelopes: DataFrame, work_dir: str, clock: Clock = utc_now) -> None:
    typed = typed_sales_stream(envelopes)
    q = start_metrics_output(
        typed, os.path.join(work_dir, "metricas_sistema"), os.path.join(work_dir, "ck_metricas"), clock
    )
    run_available(q)


def read_sales_output(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.schema(TYPED_SALE).json(os.path.join(work_dir, "ventas"))


def read_metrics_output(spark: SparkSession, work_dir: str) -> DataFrame:
    path = os.path.join(work_dir, "metricas_sistema")
    try:
        rows = spark.read.schema(BATCH_METRIC).json(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], BATCH_METRIC)
    return rows.select([F.col(f.name) for f in BATCH_METRIC.fields])
