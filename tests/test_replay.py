"""A micro-batch that fails after writing is replayed on restart without duplicates."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute
from topiclake.sources.tables import stream_messages
from topiclake.streaming import sales_job


def failing_once(write, marker: str):
    """Wrap a foreachBatch function: the first call writes, then fails (a simulated crash)."""

    def wrapped(batch, batch_id):
        write(batch, batch_id)
        if not os.path.exists(marker):
            open(marker, "w").close()
            raise RuntimeError("simulated failure after the write")

    return wrapped


def run(df, fn, checkpoint, mode="append"):
    q = (
        df.writeStream.outputMode(mode).foreachBatch(fn)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def test_metrics_record_replayed_once(spark, sf001, work_dir):
    typed = sales_job.typed_sales_stream(stream_messages(spark, sf001))
    out = os.path.join(work_dir, "metricas_sistema")
    ck = os.path.join(work_dir, "ck")
    fn = failing_once(sales_job.metrics_writer(out), os.path.join(work_dir, "crashed"))
    with pytest.raises(StreamingQueryException):
        run(typed, fn, ck)
    run(typed, fn, ck)
    rows = sales_job.read_metrics_output(spark, work_dir).collect()
    n = sum(1 for m in brute.messages(sf001) if m["topic"] == "ventas_json")
    assert sorted(r.batch_id for r in rows) == list(range(len(rows)))
    assert sum(r.registros_procesados for r in rows) == n


def test_archiver_batch_replayed_once(spark, sf001, work_dir):
    from pyspark.sql import functions as F

    from topiclake.plans import log_reports as L
    from topiclake.sources.tables import read_table
    from topiclake.streaming import archiver

    commits = read_table(spark, sf001, "group_commits")
    tail = archiver.from_group_positions(
        stream_messages(spark, sf001), commits, "archivador-documentos",
        ["ventas_json", "inventario_csv", "clientes_sql", "logs", "metricas"], work_dir,
    )
    out, progress = os.path.join(work_dir, "archive"), os.path.join(work_dir, "progress")
    fn = failing_once(archiver.archive_writer(out, progress), os.path.join(work_dir, "crashed"))
    ck = os.path.join(work_dir, "ck")
    with pytest.raises(StreamingQueryException):
        run(tail, fn, ck)
    run(tail, fn, ck)
    stored = archiver.read_archive(spark, out)
    expected = L.tail_from_committed(spark, sf001)
    assert stored.count() == expected.count()
    assert stored.select("topic", "partition", "offset").distinct().count() == expected.count()
    assert spark.read.parquet(progress).agg(F.max("total")).first()[0] == expected.count()
