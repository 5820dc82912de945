"""Customer state, history, counts and identity groups against brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_df, assert_rows, run_plan
from topiclake.operators.customers import customer_identity_groups, master_records
from topiclake.plans import record_reports as R

DATASETS = ["sf001", "odd"]
FIELDS = ["nombre", "apellido", "correo", "telefono", "direccion", "ciudad", "pais", "fecha_registro", "estado"]


@pytest.fixture(params=DATASETS)
def base(request):
    return request.getfixturevalue(request.param)


def customer_rows(base):
    rows = []
    for m, v in brute.objects(base, "clientes_sql"):
        cid = brute.string_member(v, "id_cliente")
        if cid is None:
            continue
        vals = [brute.string_member(v, f) for f in FIELDS]
        vals[7] = brute.naive(brute.iso(vals[7]))
        rows.append(((m["timestamp"], m["partition"], m["offset"]), cid, vals))
    return rows


def test_customer_upsert(spark, base):
    latest = {}
    counts = {}
    for order, cid, vals in customer_rows(base):
        counts[cid] = counts.get(cid, 0) + 1
        if cid not in latest or order > latest[cid][0]:
            latest[cid] = (order, vals)
    want = [(cid, *vals, order[0], counts[cid]) for cid, (order, vals) in latest.items()]
    assert_df(R.customer_upsert(spark, base), want)


def test_customer_history_scd2(spark, base):
    by_id = {}
    for order, cid, vals in customer_rows(base):
        by_id.setdefault(cid, []).append((order, vals))
    want = []
    for cid, rows in by_id.items():
        rows.sort(key=lambda r: r[0])
        versions = []
        for order, vals in rows:
            if not versions or versions[-1][1] != vals:
                versions.append((order[0], vals))
        for i, (start, vals) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            want.append((cid, i + 1, *vals, start, end, end is None))
    assert_df(R.customer_history_scd2(spark, base), want)


def test_customer_status_counts(spark, base):
    latest = {}
    for order, cid, vals in customer_rows(base):
        if cid not in latest or order > latest[cid][0]:
            latest[cid] = (order, vals)
    acc = {}
    for _, vals in latest.values():
        estado = vals[8].strip().upper() if vals[8] is not None else None
        key = (brute.label(vals[6]), estado)
        acc[key] = acc.get(key, 0) + 1
    want = [(p, e, n) for (p, e), n in acc.items()]
    assert_df(R.customer_status_counts(spark, base), want)


def _components(clientes):
    import re

    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for r in clientes:
        cid = r["id_cliente"]
        parent.setdefault(cid, cid)
        keys = []
        if r["correo"] is not None:
            keys.append("e:" + r["correo"].strip().lower())
        if r["telefono"] is not None:
            digits = re.sub(r"[^0-9]", "", re.split(r"[xX]", r["telefono"], maxsplit=1)[0])
            if len(digits) >= 7:
                keys.append("p:" + digits)
        for k in keys:
            if k in owner:
                union(cid, owner[k])
            else:
                owner[k] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    out = []
    for members in groups.values():
        root = min(members)
        out += [(m, root, len(members)) for m in members]
    return out


def test_customer_identity_groups(spark, base):
    want = _components(brute.table(base, "clientes"))
    assert_df(R.customer_identity_groups(spark, base), want)


def test_identity_groups_follow_long_chains(spark):
    # Made-up customers: a chain where each id shares a phone with the next
    # and an email with the one after, plus an unlinked id.
    rows = []
    for i in range(40):
        rows.append((f"id{i:03d}", f"mail{i // 2}@example.test", f"555-000-{(i + 1) // 2:04d}"))
    rows.append(("lonely", None, "12"))
    df = spark.createDataFrame(rows, "id_cliente string, correo string, telefono string")
    from topiclake.operators.customers import customer_identity_groups

    got = {r.id_cliente: (r.group_id, r.group_size) for r in customer_identity_groups(df).collect()}
    assert got["lonely"] == ("lonely", 1)
    assert all(got[f"id{i:03d}"] == ("id000", 40) for i in range(40))


def test_customer_upsert_is_idempotent_and_order_free(spark, sf001, work_dir):
    from pyspark.sql import functions as F

    from topiclake.operators.customers import customer_current, upsert_customers
    from topiclake.operators.payloads import extract_customers
    from topiclake.sources.tables import read_messages

    rows = extract_customers(read_messages(spark, sf001))
    once = customer_current(rows)
    table = f"{work_dir}/table"
    upsert_customers(table, rows.where(F.col("partition") == 1))
    upsert_customers(table, rows.where(F.col("partition") != 0))
    upsert_customers(table, rows)
    final = upsert_customers(table, rows).drop("_partition", "_offset")
    assert_rows([tuple(r) for r in final.collect()], [tuple(r) for r in once.collect()])


def test_history_merge_matches_full_rebuild(spark, base, work_dir):
    from pyspark.sql import functions as F

    from topiclake.operators.customers import customer_history, upsert_history
    from topiclake.operators.payloads import extract_customers
    from topiclake.sources.tables import read_messages

    rows = extract_customers(read_messages(spark, base))
    table = f"{work_dir}/history"
    # Later messages first, then the rest, then everything again.
    upsert_history(table, rows.where(F.col("timestamp") >= "2026-11-15"))
    upsert_history(table, rows)
    final = upsert_history(table, rows)
    want = customer_history(rows)
    assert_rows([tuple(r) for r in final.collect()], [tuple(r) for r in want.collect()])


def test_customers_are_grouped_and_merged_off_the_driver(spark):
    # Made-up customers: a chain through a shared email and a shared phone, and one alone.
    rows = [("d", "x@example.org", None), ("c", "X@example.org ", "555 12 34"), ("b", None, "5551234"), ("a", None, None)]
    fields = {name: F.lit(None).cast("string") for name in FIELDS if name not in ("correo", "telefono")}
    customers = spark.createDataFrame(rows, "id_cliente string, correo string, telefono string").withColumns(fields)
    customers = customers.withColumn("updated_at", F.timestamp_seconds(F.ascii("id_cliente")))
    groups = customer_identity_groups(customers)
    assert "Broadcast" not in run_plan(groups)
    assert_df(groups, [("a", "a", 1), ("b", "b", 3), ("c", "b", 3), ("d", "b", 3)])
    masters = master_records(customers, groups)
    assert "Broadcast" not in run_plan(masters)
    assert_df(masters.select("master_id", "customers", "correo", "telefono"), [("a", 1, None, None), ("b", 3, "x@example.org", "555 12 34")])
