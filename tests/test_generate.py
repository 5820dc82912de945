"""Generated tables: reproducible, independent of partitioning, within their domains."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from topiclake.operators import generate as G
from topiclake.operators.encode import publish_progress

NOW = dt.datetime(2026, 11, 30, 12, 0, tzinfo=dt.timezone.utc)


def test_same_rows_for_any_partitioning(spark):
    a = G.generate_sales(spark, 500, seed=3, now=NOW).collect()
    b = G.generate_sales(spark, 500, seed=3, now=NOW).repartition(7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    c = G.generate_sales(spark, 500, seed=4, now=NOW).collect()
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))


def test_sales_domains(spark):
    rows = G.generate_sales(spark, 2000, seed=1, now=NOW).collect()
    assert len({r.id_transaccion for r in rows}) == 2000
    assert all(uuid.UUID(r.id_transaccion).version == 4 for r in rows)
    assert all(1 <= r.monto <= 1000 and round(r.monto, 2) == r.monto for r in rows)
    assert all(1 <= r.cantidad <= 20 for r in rows)
    assert {r.moneda for r in rows} == {"MXN"}
    assert {r.metodo_pago for r in rows} == set(G.PAYMENT_METHODS)
    assert {r.maquina for r in rows} == set(G.MACHINES)
    now = NOW.replace(tzinfo=None)
    assert all(now - dt.timedelta(days=30) <= r.fecha <= now for r in rows)


def test_other_tables(spark):
    inv = G.generate_inventory(spark, 300, now=NOW).collect()
    assert all(1 <= r.quantity <= 100 and 1 <= r.price <= 1000 for r in inv)
    cust = G.generate_customers(spark, 300, now=NOW).collect()
    assert {r.estado for r in cust} <= set(G.STATUSES) and all("@" in r.correo for r in cust)
    logs = G.generate_logs(spark, 300, now=NOW).collect()
    assert {r.nivel for r in logs} <= set(G.LEVELS) and all(3 <= len(r.mensaje.split()) <= 12 for r in logs)
    mets = G.generate_host_metrics(spark, 300, now=NOW).collect()
    assert all(0 <= r.cpu < 100 and 0 <= r.memoria < 100 and 0 <= r.disco < 100 for r in mets)


def test_feed_rounds_and_values(spark):
    feed = G.generate_feed(spark, 2500, round_size=1000, seed=5, now=NOW)
    rows = feed.collect()
    assert len(rows) == 5 * 2500
    assert len({bytes(r.key) for r in rows}) == len(rows)
    for r in rows:
        obj = json.loads(bytes(r.value))
        if r.topic == "inventario_csv":
            assert list(obj) == ["csv"] and len(obj["csv"].split(",")) == 10
        else:
            assert isinstance(obj, dict)
    per = feed.groupBy("topic", "round").count().collect()
    assert sorted((r.topic, r["round"], r["count"]) for r in per if r.topic == "logs") == [
        ("logs", 1, 1000), ("logs", 2, 1000), ("logs", 3, 500)
    ]
    counts = feed.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    progress = sorted(tuple(r) for r in publish_progress(counts).where(F.col("topic") == "metricas").collect())
    assert progress == [("metricas", 1, 1000), ("metricas", 2, 2000), ("metricas", 3, 2500)]


def test_draws_match_an_independent_md5_computation(spark):
    import duckdb

    got = [r.h for r in spark.range(1000).select(G.draw(42, "monto", F.col("id")).alias("h")).orderBy("id").collect()]
    want = [
        r[0]
        for r in duckdb.sql(
            "SELECT ('0x' || substr(md5('42:monto:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT "
            "FROM range(1000) t(i) ORDER BY i"
        ).fetchall()
    ]
    assert got == want
    assert got[:3] == [2217593344, 1170846045, 3375687881]
