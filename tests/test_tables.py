"""Keyed tables, masters, the warehouse, incidents and moved topics against brute force and after breaks."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_df, assert_rows
from topiclake.operators.incidents import find_incidents, incident_impact
from topiclake.operators.warehouse import DIMENSIONS, SalesWarehouse
from topiclake.plans import record_reports, tables
from topiclake.sources.keyed import KeyedTable
from topiclake.sources.tables import read_messages, stream_messages
from topiclake.streaming.upserts import customer_upsert_writer, run_customer_upserts


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def total(rows, keys):
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"))


def test_keyed_table_counts_each_merge_once(spark, work_dir):
    table = KeyedTable(spark, work_dir, "k string, n bigint", "k", buckets=4)
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, n bigint")
    assert table.read().collect() == []
    assert table.merge(rows(("a", 1), ("b", 2), ("a", 3), (None, 1)), total, "one")
    assert not table.merge(rows(("a", 1)), total, "one")
    # A merge that broke off after writing data is not seen, and is made again.
    rows(("a", 99)).write.parquet(os.path.join(work_dir, "data", "merge=1", "bucket=0"))
    os.makedirs(os.path.join(work_dir, "merges", "merge=1"))
    assert table.merge(rows(("a", 10), ("c", 5)), total, "two")
    assert table.merge(rows(), total, "nothing") and not table.merge(rows(), total, "nothing")
    assert_df(table.read(), [("a", 14), ("b", 2), ("c", 5), (None, 1)])


def test_merge_writes_touched_buckets_only(spark, work_dir):
    table = KeyedTable(spark, work_dir, "k string, n bigint", "k", buckets=16)
    table.merge(spark.range(200).selectExpr("cast(id as string) as k", "id as n"), total, "all")
    table.merge(spark.createDataFrame([("7", 1)], "k string, n bigint"), total, "one")
    written = [name for name in os.listdir(os.path.join(work_dir, "data", "merge=1")) if name.startswith("bucket=")]
    assert len(written) == 1
    assert table.read().where("k = '7'").first()["n"] == 8


def test_customer_stream_equals_batch_after_breaks(spark, base, work_dir):
    folder = os.path.join(work_dir, "feed")
    read_messages(spark, base).repartition(5).write.parquet(f"{folder}/messages.parquet")
    write, calls = customer_upsert_writer(work_dir), []

    def breaking(batch, number):
        calls.append(number)
        if len(calls) in (1, 4):
            raise RuntimeError("stopped before the write")
        write(batch, number)
        if len(calls) == 2:
            raise RuntimeError("stopped after the write")

    for _ in range(4):
        query = stream_messages(spark, folder, max_files_per_trigger=1).writeStream.foreachBatch(breaking)
        query = query.option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        except Exception as error:
            assert "stopped" in str(error)
    assert len(calls) == 8
    want = [tuple(row) for row in record_reports.customer_upsert(spark, base).collect()]
    assert_df(run_customer_upserts(stream_messages(spark, folder), work_dir), want)


def test_customer_masters(spark, base, work_dir):
    current = [row.asDict() for row in record_reports.customer_upsert(spark, base).collect()]
    masters = tables.customer_master_job(spark, base, work_dir)
    member = {row.id_cliente: row.master_id for row in spark.read.parquet(f"{work_dir}/members").collect()}
    assert member.keys() == {row["id_cliente"] for row in current}

    # Whoever shares a contact key is in one group, named by its smallest id.
    keys, groups = defaultdict(set), defaultdict(list)
    for row in current:
        groups[member[row["id_cliente"]]].append(row)
        if row["correo"] is not None:
            keys["e", row["correo"].strip().lower()].add(member[row["id_cliente"]])
        phone = "".join(c for c in (row["telefono"] or "").lower().split("x")[0] if c in "0123456789")
        if len(phone) >= 7:
            keys["p", phone].add(member[row["id_cliente"]])
    assert all(len(found) == 1 for found in keys.values())
    want = []
    for master, rows in groups.items():
        assert master == min((row["id_cliente"] for row in rows), key=str.encode)
        rows.sort(key=lambda row: (row["updated_at"], row["id_cliente"].encode()), reverse=True)
        latest = lambda name: next((row[name] for row in rows if row[name] is not None), None)
        home = next((row for row in rows if row["direccion"] is not None), rows[0])
        want.append((
            master, len(rows), latest("nombre"), latest("apellido"), latest("correo"), latest("telefono"),
            home["direccion"], home["ciudad"], home["pais"], latest("fecha_registro"), latest("estado"), rows[0]["updated_at"],
        ))
    assert_df(masters, want)


def warehouse_rows(base):
    for sale, kept in brute.dedup_sales(base).items():
        said = lambda name: brute.string_member(kept["v"], name)
        clean = lambda text: None if text is None else unicodedata.normalize("NFC", text.strip()).lower()
        count = brute.number_member(kept["v"], "cantidad")
        count = int(count) if count is not None and count == int(count) and abs(count) < 2**31 else None
        name = said("cliente")
        yield (
            sale, brute.number_member(kept["v"], "monto"), count, brute.naive(brute.iso(said("fecha"))), clean(said("sucursal")),
            None if name is None else clean(" ".join(name.split())), clean(said("producto")), clean(said("pais")), clean(said("metodo_pago")),
            said("moneda"), said("maquina"),
        )


def test_warehouse_equals_plain_reading(spark, base):
    assert_df(tables.sales_warehouse_job(spark, base), warehouse_rows(base))


def test_warehouse_loads_in_parts_in_any_order_or_again(spark, odd, work_dir):
    warehouse, messages = SalesWarehouse(spark, work_dir, buckets=4), read_messages(spark, odd)
    part = lambda number: messages.where(F.pmod("offset", F.lit(3)) == number)
    warehouse.load(part(2), "two")
    numbers = {name: {row["value"]: row["id"] for row in warehouse.dimension(name).read().collect()} for name in DIMENSIONS}
    warehouse.load(part(0), "zero")
    warehouse.load(part(1), "one")
    warehouse.load(part(0), "zero")
    warehouse.load(messages, "everything once more")
    assert_df(warehouse.sales(), warehouse_rows(odd))
    for name, before in numbers.items():
        after = [(row["value"], row["id"]) for row in warehouse.dimension(name).read().collect()]
        assert before.items() <= dict(after).items()
        assert sorted(number for _, number in after) == list(range(1, len(after) + 1)) and len(dict(after)) == len(after)


def test_incidents_overlap_and_may_have_no_service(spark):
    at = lambda minutes: dt.datetime(2026, 11, 1) + dt.timedelta(minutes=minutes)
    rates = [("DB", 0, 5, 1.0), ("DB", 5, 9, 0.5), ("DB", 10, 4, 1.0), ("DB", 15, 6, 0.6), ("API", 5, 7, 0.9), ("API", 20, 50, 0.49), (None, 5, 5, 0.5)]
    rates = spark.createDataFrame([(s, at(m), e, r) for s, m, e, r in rates], "servicio string, window_start timestamp, errors bigint, error_rate double")
    readings = spark.createDataFrame([(at(0), 50.0), (at(9), 70.0), (at(10), 99.0), (None, 100.0), (at(6), None)], "reading_time timestamp, cpu double")
    sales = spark.createDataFrame([(at(-10), 1.0), (at(-1), 2.0), (at(0), 4.0), (at(5), 8.0), (at(9.99), 16.0), (at(10), 32.0)], "timestamp timestamp, monto double")
    assert_df(incident_impact(find_incidents(rates), readings, sales), [
        ("DB", at(0), at(10), 14, 70.0, 3, 28.0, 2, 3.0),
        ("DB", at(15), at(20), 6, None, 0, 0.0, 1, 32.0),
        ("API", at(5), at(10), 7, 70.0, 2, 24.0, 1, 4.0),
        (None, at(5), at(10), 5, 70.0, 2, 24.0, 1, 4.0),
    ])


def test_incident_job_counts_what_lies_in_its_spans(spark, base):
    got = [row.asDict() for row in tables.incident_impact_job(spark, base).collect()]
    sales = [(kept["m"]["timestamp"], brute.number_member(kept["v"], "monto")) for kept in brute.dedup_sales(base).values()]
    assert got
    for row in got:
        size = row["incident_end"] - row["incident_start"]
        for suffix, begin in (("", row["incident_start"]), ("_before", row["incident_start"] - size)):
            inside = [amount for time, amount in sales if begin <= brute.naive(time) < begin + size]
            assert_rows([(row[f"sales{suffix}"], row[f"amount{suffix}"])], [(len(inside), float(sum(inside)))])


def test_moved_topics_keep_order_and_readers_miss_nothing(spark, base, work_dir, monkeypatch):
    monkeypatch.setattr("topiclake.operators.repartition.BLOCK_OFFSETS", 50)
    moved = tables.topic_repartition_job(spark, base, 6, work_dir).collect()
    messages = {(m["topic"], m["partition"], m["offset"]): m for m in brute.messages(base)}
    assert len(moved) == len(messages) and {tuple(row[:3]) for row in moved} == messages.keys()
    placed, routes = defaultdict(list), defaultdict(list)
    for row in moved:
        placed[row.topic, row.new_partition].append(row.new_offset)
        routes[row.topic, row.partition, row.new_partition].append((row.offset, row.new_offset))
    assert all(sorted(found) == list(range(len(found))) for found in placed.values())
    assert all([new for _, new in sorted(found)] == sorted(new for _, new in found) for found in routes.values())

    stored = {(row.topic, row.old_partition, row.old_offset): row for row in spark.read.parquet(f"{work_dir}/log").collect()}
    for position, message in messages.items():
        assert (stored[position].key, stored[position].value) == (message["key"], message["value"])
    latest = {}
    for row in sorted(brute.table(base, "group_commits"), key=lambda row: row["commit_id"]):
        latest[row["group_id"], row["topic"], row["partition"]] = row["committed_offset"]
    starts = {tuple(row)[:3]: row.start_offset for row in spark.read.parquet(f"{work_dir}/start_positions").collect()}
    assert len(starts) == 6 * len({(group, topic) for group, topic, _ in latest})
    for (group, topic, partition), start in starts.items():
        unread = [r.new_offset for r in moved if (r.topic, r.new_partition) == (topic, partition) and r.offset >= latest.get((group, topic, r.partition), 1 << 60)]
        assert start == min(unread, default=len(placed[topic, partition]))


def test_moved_topic_without_keys_or_commits_in_some_partitions(spark, work_dir):
    rows = [(b"a", b"1", "t", 0, 5), (b"a", None, "t", 0, 9), (None, b"2", "t", 1, 0), (b"a", b"3", "t", 1, 2)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
    messages = messages.withColumn("timestamp", F.timestamp_seconds("offset")).withColumn("timestampType", F.lit(0))
    messages.write.parquet(f"{work_dir}/messages.parquet")
    commits = spark.createDataFrame([(1, "g", "t", 0, 9)], "commit_id bigint, group_id string, topic string, partition int, committed_offset bigint")
    commits.withColumn("commit_time", F.timestamp_seconds("commit_id")).withColumn("metadata", F.lit("")).write.parquet(f"{work_dir}/group_commits.parquet")
    moved = tables.topic_repartition_job(spark, work_dir, 1, f"{work_dir}/moved")
    assert_df(moved, [("t", 0, 5, 0, 0), ("t", 0, 9, 0, 1), ("t", 1, 0, 0, 2), ("t", 1, 2, 0, 3)])
    assert_df(spark.read.parquet(f"{work_dir}/moved/start_positions"), [("g", "t", 0, 1)])


def test_stock_cover(spark, base):
    held, sold, days = defaultdict(int), defaultdict(int), set()
    for row in record_reports.inventory_current_stock(spark, base).collect():
        if row["product"] is not None:
            held[brute.label(row["product"])] += row["quantity"] or 0
    for kept in brute.dedup_sales(base).values():
        days.add(brute.naive(kept["m"]["timestamp"]).date())
        name, count = brute.string_member(kept["v"], "producto"), brute.number_member(kept["v"], "cantidad")
        if name is not None:
            sold[brute.label(name)] += int(count) if count is not None and count == int(count) and abs(count) < 2**31 else 0
    span = (max(days) - min(days)).days + 1
    want = [(name, held[name], sold[name], held[name] * span / sold[name] if sold[name] > 0 else None) for name in held.keys() | sold.keys()]
    assert_df(tables.product_stock_cover(spark, base), want)
