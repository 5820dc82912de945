"""Publishing, restoring and generating messages, forecasts; made-up rows unless read from the test tables."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests import brute
from topiclake.operators.forecast import forecast_sales, predict
from topiclake.plans import jobs, log_reports, tables

TABLES = {"ventas": "ventas_json", "inventario": "inventario_csv", "clientes": "clientes_sql", "logs": "logs", "metricas": "metricas"}


def said(value):
    return json.dumps(json.loads(value if isinstance(value, str) else bytes(value)), sort_keys=True)


def test_publisher_sends_only_what_is_missing(spark, odd, work_dir):
    log = os.path.join(work_dir, "log")
    feed = jobs.encoded_feed(spark, odd)
    jobs.publish_due(spark, feed.where("topic = 'logs'").limit(20), log)
    first = {bytes(row.key) for row in jobs.published_messages(spark, log).collect()}
    for _ in range(2):
        got = jobs.feed_publisher_job(spark, odd, log).collect()
        assert Counter((row.topic, said(row.value)) for row in got) == Counter((row.topic, said(row.value)) for row in feed.collect())
        assert first <= {bytes(row.key) for row in got} and len({bytes(row.key) for row in got}) == len(got)
        first = {bytes(row.key) for row in got}
    progress = {row.topic: row.last for row in spark.read.parquet(f"{log}_progress").groupBy("topic").agg(F.max("cumulative").alias("last")).collect()}
    assert progress == {topic: len(brute.table(odd, table)) for table, topic in TABLES.items()}


def test_archive_gives_back_every_message(spark, odd, work_dir):
    got = {(row.topic, row.partition, row.offset): row for row in jobs.archive_restore_job(spark, odd, work_dir).collect()}
    sent = {(m["topic"], m["partition"], m["offset"]): m for m in brute.messages(odd) if m["topic"] in TABLES.values()}
    assert got.keys() == sent.keys() and len({bytes(row.key) for row in got.values()}) == len(got)
    for position, message in sent.items():
        text = brute.text_of(message["value"])
        parsed, value = brute.strict(text)
        back = got[position].value
        assert back is None if text is None else (json.loads(bytes(back)) == value if parsed else bytes(back).decode() == text)




def test_restored_numbers_nulls_and_empty_texts(spark, work_dir):
    values = ["null", "", "123456789012345678901234567890", '{"a": [1.5, 7]}', None]
    rows = spark.createDataFrame([(value, i) for i, value in enumerate(values)], "text string, offset bigint").select(
        F.lit(None).cast("binary").alias("key"), F.col("text").cast("binary").alias("value"), F.lit("logs").alias("topic"), F.lit(0).alias("partition"),
        "offset", F.timestamp_seconds("offset").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    rows.write.parquet(f"{work_dir}/messages.parquet")
    got = {row.offset: row.value if row.value is None else bytes(row.value).decode() for row in jobs.archive_restore_job(spark, work_dir).collect()}
    assert got == {0: "null", 1: "", 2: values[2], 3: '{"a":[1.5,7]}', 4: None}


def test_marks_go_on_after_a_restart(spark, sf001, work_dir):
    stored = log_reports.tail_from_committed(spark, sf001).count()
    for _ in range(2):
        marks = jobs.archive_thousand_marks_stream(spark, sf001, work_dir=work_dir).collect()
        assert sorted(row.total for row in marks) == list(range(1000, stored + 1, 1000))
        assert len({(row.topic, row.partition, row.offset) for row in marks}) == len(marks)


def test_generated_feed_is_the_same_for_a_seed(spark, odd):
    def feed(seed, slices):
        spark.conf.set("spark.sql.shuffle.partitions", slices)
        return {(row.topic, row.copy, bytes(row.key), bytes(row.value)) for row in jobs.generate_feed(spark, odd, 3, seed).collect()}

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        one, same, other = feed(1, 8), feed(1, 3), feed(2, 8)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    size = 3 * sum(len(brute.table(odd, table)) for table in TABLES)
    assert one == same and len(one) == size == len({row[2] for row in one})
    assert not {row[2] for row in one} & {row[2] for row in other}
    # Apart from its id, every record is there once for each copy; ids repeat as they did.
    plain = lambda value: said(json.dumps({k: v for k, v in json.loads(value).items() if k != "id_cliente"}))
    customers = [row for row in one if row[0] == "clientes_sql"]
    known = Counter(plain(bytes(row.value)) for row in jobs.encoded_feed(spark, odd).where("topic = 'clientes_sql'").collect())
    assert Counter((row[1], plain(row[3])) for row in customers) == Counter({(copy, text): n for text, n in known.items() for copy in (1, 2, 3)})
    ids = defaultdict(Counter)
    for row in customers:
        ids[row[1]][json.loads(row[3]).get("id_cliente")] += 1
    old = Counter(row["id_cliente"] for row in brute.table(odd, "clientes"))
    assert all(sorted(found.values()) == sorted(old.values()) and not found.keys() & (old.keys() - {None}) for found in ids.values())


def test_forecast_follows_weekdays_and_beats_repeating_the_last_week(spark, sf001):
    chance = np.random.default_rng(2)
    days = np.arange(56)
    amounts = 100 + days + 40 * (days % 7 == 5) + chance.normal(0, 10, 56)
    expected, _ = predict(amounts, 7)
    assert np.abs(expected - (100 + np.arange(56, 63) + 40 * (np.arange(56, 63) % 7 == 5))).max() < 20
    series = spark.createDataFrame([("a", int(i), float(v)) for i, v in enumerate(amounts)], "sucursal string, n int, amount double")
    rows = forecast_sales(series.select("sucursal", F.date_add(F.lit("2026-01-01").cast("date"), F.col("n")).alias("day"), "amount")).collect()
    assert len(rows) == 7 and rows[0].holdout_error < rows[0].naive_error and all(row.low <= row.amount <= row.high for row in rows)

    real = tables.sales_forecast(spark, sf001).collect()
    assert real and len(real) == 7 * len({row.sucursal for row in real})
    assert sum(row.holdout_error for row in real) < sum(row.naive_error for row in real)


def test_archiver_starts_after_a_broken_first_write(spark, sf001, work_dir):
    os.makedirs(os.path.join(work_dir, "start_positions"))
    assert jobs.topic_archiver_job(spark, sf001, work_dir=work_dir).count() == log_reports.tail_from_committed(spark, sf001).count()
