"""Streaming queries and end-to-end jobs: same results as batch, safe restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_df, assert_rows
from topiclake.functions.hashing import murmur2_many
from topiclake.operators import payloads
from topiclake.plans import jobs as J
from topiclake.plans import log_reports as L
from topiclake.sources.tables import read_messages
from topiclake.streaming import sales_job

DATASETS = ["sf001", "odd"]


@pytest.fixture(params=DATASETS)
def base(request):
    return request.getfixturevalue(request.param)


def split_log(base: str, into: str, parts: int = 2) -> list[str]:
    """Write the log as ``parts`` files, in offset order, into new folder ``into``.

    Returns the file paths; the caller moves them in one by one to simulate
    new data arriving.
    """
    t = pq.read_table(os.path.join(base, "messages.parquet")).sort_by([("offset", "ascending")])
    n = t.num_rows
    os.makedirs(into, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(into, f"staged-{i}.parquet")
        pq.write_table(chunk, p)
        paths.append(p)
    return paths


def publish(path: str, folder: str, i: int) -> None:
    table = os.path.join(folder, "messages.parquet")
    os.makedirs(table, exist_ok=True)
    shutil.move(path, os.path.join(table, f"part-{i}.parquet"))


def test_sales_job_resumes_without_loss_or_duplicates(spark, sf001, work_dir):
    folder = os.path.join(work_dir, "log")
    os.makedirs(folder)
    staged = split_log(sf001, os.path.join(work_dir, "staging"), parts=2)
    job = os.path.join(work_dir, "job")
    publish(staged[0], folder, 0)
    first = J.sales_extraction_job(spark, folder, work_dir=job).count()
    publish(staged[1], folder, 1)
    J.sales_extraction_job(spark, folder, work_dir=job)
    # A third run with nothing new changes nothing.
    out = J.sales_extraction_job(spark, folder, work_dir=job)
    expected = payloads.typed_sales(
        payloads.filter_topic(read_messages(spark, sf001), "ventas_json"), keep_position=False
    )
    assert 0 < first < out.count()
    assert_rows([tuple(r) for r in out.collect()], [tuple(r) for r in expected.collect()])
    metrics = sales_job.read_metrics_output(spark, job).collect()
    ids = sorted(r.batch_id for r in metrics)
    assert ids == list(range(len(ids)))
    assert sum(r.registros_procesados for r in metrics) == expected.count()
    for r in metrics:
        assert r.tiempo_segundos >= 0
        assert r.registros_por_segundo == pytest.approx(
            r.registros_procesados / r.tiempo_segundos if r.tiempo_segundos > 0 else 0.0
        )
        dt.datetime.strptime(r.fecha, "%Y-%m-%d %H:%M:%S")


def test_batch_metric_rate_is_zero_without_elapsed_time():
    now = dt.datetime(2026, 11, 1, 12, 0, 5, tzinfo=dt.timezone.utc)
    assert sales_job.batch_metric(3, 10, 0.0, now) == (3, "2026-11-01 12:00:05", 10, 0.0, 0.0)
    assert sales_job.batch_metric(4, 10, 2.0, now)[4] == 5.0


def test_sales_batch_metrics_job_counts_every_sale(spark, base):
    metrics = J.sales_batch_metrics_job(spark, base).collect()
    n = sum(1 for m in brute.messages(base) if m["topic"] == "ventas_json")
    assert sum(r.registros_procesados for r in metrics) == n
    assert len({r.batch_id for r in metrics}) == len(metrics)


def _archive_expected(spark, df):
    return df.select(
        "topic", "partition", "offset", "timestamp", F.to_json("data").alias("j"), "raw"
    )


def test_topic_archiver_job_starts_at_committed_positions(spark, base, work_dir):
    got = J.topic_archiver_job(spark, base, work_dir=work_dir)
    tail = L.tail_from_committed(spark, base)
    expected = _archive_expected(spark, payloads.archive_rows(tail))
    assert_rows(
        [tuple(r) for r in _archive_expected(spark, got).collect()],
        [tuple(r) for r in expected.collect()],
    )
    topics = {d for d in os.listdir(os.path.join(work_dir, "archive")) if d.startswith("topic=")}
    assert topics == {f"topic={t}" for t in {r.topic for r in tail.select("topic").distinct().collect()}}
    assert got.where(F.col("fechaInsercion").isNull()).count() == 0


def test_archive_backfill_rerun_replaces(spark, base, work_dir):
    out = os.path.join(work_dir, "archive")
    first = J.archive_backfill_job(spark, base, archive_dir=out).count()
    again = J.archive_backfill_job(spark, base, archive_dir=out)
    n = sum(
        1 for m in brute.messages(base)
        if m["topic"] in ("ventas_json", "inventario_csv", "clientes_sql", "logs", "metricas")
    )
    assert first == n
    assert again.count() == n
    assert again.select("topic", "partition", "offset").distinct().count() == n


def test_typed_topic_extraction_job(spark, base, work_dir):
    acc = {}
    for m in brute.messages(base):
        if m["topic"] not in ("ventas_json", "inventario_csv", "clientes_sql", "logs", "metricas"):
            continue
        ok, v = brute.strict(brute.text_of(m["value"]))
        typed = ok and isinstance(v, dict)
        if typed and m["topic"] == "inventario_csv":
            typed = isinstance(v.get("csv"), str) and len(v["csv"].split(",")) == 10
        a = acc.setdefault(m["topic"], [0, 0])
        a[0] += 1
        a[1] += int(typed)
    want = [(t, n, k, n - k) for t, (n, k) in acc.items()]
    assert_df(J.typed_topic_extraction_job(spark, base, out_dir=work_dir), want)
    # Rerunning replaces the outputs.
    J.typed_topic_extraction_job(spark, base, out_dir=work_dir)
    quarantined = spark.read.parquet(os.path.join(work_dir, "quarantine")).count()
    assert quarantined == sum(n - k for _, (n, k) in acc.items())
    assert spark.read.parquet(os.path.join(work_dir, "clientes_sql")).count() == acc["clientes_sql"][1]


def test_feed_publisher_job(spark, base, work_dir):
    out = J.feed_publisher_job(spark, base, log_dir=os.path.join(work_dir, "log"))
    rows = out.collect()
    sizes = {t: len(brute.table(base, name)) for name, t in [
        ("ventas", "ventas_json"), ("inventario", "inventario_csv"), ("clientes", "clientes_sql"),
        ("logs", "logs"), ("metricas", "metricas"),
    ]}
    got = {}
    for r in rows:
        got[r.topic] = got.get(r.topic, 0) + 1
        obj = json.loads(bytes(r.value))
        assert isinstance(obj, dict)
        if r.topic == "inventario_csv":
            assert set(obj) == {"csv"}
    assert got == {t: n for t, n in sizes.items() if n}
    assert len({bytes(r.key) for r in rows}) == len(rows)
    stored = spark.read.parquet(os.path.join(work_dir, "log")).select("key", "partition").collect()
    hashes = murmur2_many([bytes(r.key) for r in stored])
    assert all(r.partition == (int(h) & 0x7FFFFFFF) % 3 for r, h in zip(stored, hashes))


def test_archiver_reports_every_thousandth_message(spark, sf001, work_dir):
    J.topic_archiver_job(spark, sf001, work_dir=work_dir)
    tail = L.tail_from_committed(spark, sf001)
    ordered = sorted((r.timestamp, r.topic, r.partition, r.offset) for r in tail.collect())
    marks = spark.read.parquet(os.path.join(work_dir, "progress_marks")).collect()
    want = {(k, *ordered[k - 1][1:]) for k in range(1000, len(ordered) + 1, 1000)}
    assert {(r.total, r.topic, r.partition, r.offset) for r in marks} == want
    totals = spark.read.parquet(os.path.join(work_dir, "progress")).agg(F.max("total")).first()[0]
    assert totals == len(ordered)


def test_sales_quarantine_job_writes_both_outputs(spark, base, work_dir):
    got = J.sales_quarantine_job(spark, base, out_dir=work_dir)
    want = L.sales_quarantine(spark, base)
    assert_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    valid = spark.read.parquet(os.path.join(work_dir, "ventas")).count()
    n = sum(1 for m in brute.messages(base) if m["topic"] == "ventas_json")
    assert valid + got.count() == n
