"""Log, metric and log-statistics queries against brute force."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests import brute
from tests.compare import assert_df
from topiclake.functions.hashing import murmur2_many
from topiclake.plans import jobs as J
from topiclake.plans import log_reports as L
from topiclake.plans import record_reports as R

DATASETS = ["sf001", "odd"]


@pytest.fixture(params=DATASETS)
def base(request):
    return request.getfixturevalue(request.param)


def app_logs(base):
    for m, v in brute.objects(base, "logs"):
        yield {
            "log_time": brute.naive(brute.iso(brute.string_member(v, "timestamp"))),
            "nivel": brute.string_member(v, "nivel"),
            "servicio": brute.string_member(v, "servicio"),
        }


def up(s):
    return None if s is None else s.strip().upper()


def test_log_level_counts(spark, base):
    acc = {}
    for r in app_logs(base):
        k = (up(r["servicio"]), up(r["nivel"]))
        acc[k] = acc.get(k, 0) + 1
    assert_df(R.log_level_counts(spark, base), [(s, n, c) for (s, n), c in acc.items()])


def errors(base):
    return [
        (up(r["servicio"]), r["log_time"])
        for r in app_logs(base)
        if up(r["nivel"]) == "ERROR" and r["log_time"] is not None
    ]


@pytest.mark.parametrize("k", [1, 2, 5])
def test_error_bursts(spark, base, k):
    acc = {}
    for svc, t in errors(base):
        key = (t.replace(second=0, microsecond=0), svc)
        acc[key] = acc.get(key, 0) + 1
    want = [(w, s, n) for (w, s), n in acc.items() if n >= k]
    from topiclake.operators.logs import error_bursts
    from topiclake.operators.payloads import extract_app_logs
    from topiclake.sources.tables import read_messages

    assert_df(error_bursts(extract_app_logs(read_messages(spark, base)), k), want)


def test_error_sessions(spark, base):
    by_svc = {}
    for svc, t in errors(base):
        by_svc.setdefault(svc, []).append(t)
    want = []
    gap = dt.timedelta(minutes=5)
    for svc, times in by_svc.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                want.append((svc, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        want.append((svc, start, prev, n))
    assert_df(R.error_sessions(spark, base), want)


def test_error_sessions_gap_of_exactly_five_minutes_continues(spark):
    from topiclake.operators.logs import error_sessions

    # Made-up error records around the five-minute boundary.
    t0 = dt.datetime(2026, 11, 1, 0, 0, 0)
    rows = [
        ("DB", "ERROR", t0),
        ("DB", "ERROR", t0 + dt.timedelta(minutes=5)),
        ("DB", "ERROR", t0 + dt.timedelta(minutes=5)),
        ("DB", "ERROR", t0 + dt.timedelta(minutes=10, microseconds=1)),
        (None, "error", t0),
    ]
    df = spark.createDataFrame(rows, "servicio string, nivel string, log_time timestamp")
    got = sorted(
        (r.servicio or "", r.session_start, r.errors) for r in error_sessions(df).collect()
    )
    assert got == [("", t0, 1), ("DB", t0, 3), ("DB", t0 + dt.timedelta(minutes=10, microseconds=1), 1)]


def test_payload_time_skew(spark, base):
    acc = {}
    member = {"ventas_json": "fecha", "logs": "timestamp", "metricas": "timestamp"}
    for m in brute.messages(base):
        if m["topic"] not in member:
            continue
        ok, v = brute.strict(brute.text_of(m["value"]))
        if not ok or not isinstance(v, dict):
            continue
        pt = brute.iso(brute.string_member(v, member[m["topic"]]))
        if pt is None:
            continue
        skew = (m["timestamp"] - pt).total_seconds()
        acc.setdefault(m["topic"], []).append((skew, pt > m["timestamp"]))
    want = [
        (t, len(x), min(s for s, _ in x), sum(s for s, _ in x) / len(x), max(s for s, _ in x), sum(a for _, a in x))
        for t, x in acc.items()
    ]
    assert_df(L.payload_time_skew(spark, base), want)


def test_payload_size_quantiles(spark, base):
    sizes = {}
    for m in brute.messages(base):
        sizes.setdefault(m["topic"], [])
        if m["value"] is not None:
            sizes[m["topic"]].append(len(m["value"]))
    got = {r.topic: r for r in L.payload_size_quantiles(spark, base).collect()}
    assert set(got) == set(sizes)
    for t, vals in sizes.items():
        r = got[t]
        assert r.messages == len(vals)
        if not vals:
            assert r.p50 is None and r.max_bytes is None
            continue
        assert r.max_bytes == max(vals)
        s = sorted(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in s
            lo, hi = s.index(v) + 1, len(s) - s[::-1].index(v)
            assert lo - 0.01 * len(s) - 1 <= q * len(s) <= hi + 0.01 * len(s)


def test_approx_distinct_keys_per_topic(spark, base):
    keys, counts = {}, {}
    for m in brute.messages(base):
        counts[m["topic"]] = counts.get(m["topic"], 0) + 1
        ks = keys.setdefault(m["topic"], set())
        if m["key"] is not None:
            ks.add(bytes(m["key"]))
    for r in L.approx_distinct_keys_per_topic(spark, base).collect():
        assert r.messages == counts[r.topic]
        assert abs(r.distinct_keys - len(keys[r.topic])) <= 0.03 * len(keys[r.topic])


def test_partition_by_key(spark, base):
    got = {(r.topic, r.partition, r.offset): r.new_partition for r in L.partition_by_key(spark, base).collect()}
    msgs = brute.messages(base)
    keyed = [m for m in msgs if m["key"] is not None]
    hashes = murmur2_many([bytes(m["key"]) for m in keyed])
    for m, h in zip(keyed, hashes):
        assert got[(m["topic"], m["partition"], m["offset"])] == (int(h) & 0x7FFFFFFF) % 3
    assert all(0 <= p < 3 for p in got.values())


def test_murmur2_matches_the_clients_published_values():
    # Published test vectors of the clients' partitioner hash (signed 32-bit).
    vectors = {
        b"21": -973932308,
        b"foobar": -790332482,
        b"a-little-bit-long-string": -985981536,
        b"a-little-bit-longer-string": -1486304829,
        b"lkjh234lh9fiuh90y23oiuhsafujhadof229phr9h19h89h8": -58897971,
        b"abc": 479470107,
    }
    got = murmur2_many(list(vectors))
    assert [int(g) for g in got] == [v & 0xFFFFFFFF for v in vectors.values()]


def test_host_metric_quantiles_hourly(spark, base):
    hours = {}
    for r in brute.table(base, "metricas"):
        if r["cpu"] is None:
            continue
        h = brute.naive(r["timestamp"]).replace(minute=0, second=0, microsecond=0)
        hours.setdefault(h, []).append(r["cpu"])
    got = {r.hour: r for r in R.host_metric_quantiles_hourly(spark, base).collect()}
    assert set(got) == set(hours)
    for h, vals in hours.items():
        s = sorted(vals)
        r = got[h]
        assert r.readings == len(s)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo, hi = s.index(v) + 1, len(s) - s[::-1].index(v)
            assert lo - 0.01 * len(s) - 1 <= q * len(s) <= hi + 0.01 * len(s)


def test_pack_inventory_csv_round_trip(spark, base):
    rows = brute.table(base, "inventario")
    got = R.pack_inventory_csv(spark, base).collect()
    assert len(got) == len(rows)
    packed = sorted((r.item_id or "", r.csv, r.value) for r in got)
    want = []
    for r in rows:
        fields = [
            r["item_id"], r["product"], None if r["quantity"] is None else str(r["quantity"]), r["department"],
            r["company"], r["city"], r["country"], r["price"],
            None if r["updated_at"] is None else brute.naive(r["updated_at"]),
            r["contact"],
        ]
        want.append((r["item_id"] or "", fields))
    want.sort(key=lambda x: x[0])
    by_id = {}
    for item, line, value in packed:
        by_id.setdefault(item, []).append((line, value))
    for item, fields in want:
        lines = by_id[item]
        assert any(_line_matches(line, value, fields) for line, value in lines), (item, lines)


def _line_matches(line, value, fields) -> bool:
    if json.loads(value) != {"csv": line}:
        return False
    parts = line.split(",")
    extra = len(parts) - 10
    if extra < 0:
        return False
    # Company and country may hold commas; compare the fields around them.
    head = parts[:4]
    tail = parts[len(parts) - 3 :]
    if head != [f or "" for f in fields[:4]]:
        return False
    price, updated, contact = tail
    if contact != (fields[9] or ""):
        return False
    if fields[7] is None:
        if price != "":
            return False
    elif "e" in price.lower() or float(price) != fields[7]:
        return False
    if fields[8] is None:
        return updated == ""
    return updated == fields[8].strftime("%Y-%m-%dT%H:%M:%S.") + f"{fields[8].microsecond // 1000:03d}Z"


def test_encode_messages_round_trip(spark, base):
    rows = brute.table(base, "ventas")
    got = J.encode_messages(spark, base).collect()
    assert len(got) == len(rows)
    keys = [bytes(r.key).decode() for r in got]
    assert len(set(keys)) == len(keys)
    import uuid

    assert all(uuid.UUID(k).version == 4 for k in keys)
    decoded = sorted(json.dumps(json.loads(bytes(r.value)), sort_keys=True) for r in got)
    want = []
    for r in rows:
        obj = {}
        for k, v in r.items():
            if v is None:
                continue
            if isinstance(v, dt.datetime):
                v = brute.naive(v)
                v = v.strftime("%Y-%m-%dT%H:%M:%S.") + f"{v.microsecond // 1000:03d}Z"
            obj[k] = v
        want.append(json.dumps(obj, sort_keys=True))
    assert decoded == sorted(want)
    assert all(r.topic == "ventas_json" for r in got)


def test_partition_key_mismatch(spark, base):
    msgs = brute.messages(base)
    parts = {}
    for m in msgs:
        parts[m["topic"]] = max(parts.get(m["topic"], 0), m["partition"] + 1)
    keyed = [m for m in msgs if m["key"] is not None]
    hashes = murmur2_many([bytes(m["key"]) for m in keyed])
    acc = {t: [0, 0] for t in parts}
    for m, h in zip(keyed, hashes):
        a = acc[m["topic"]]
        a[0] += 1
        a[1] += int(m["partition"] != (int(h) & 0x7FFFFFFF) % parts[m["topic"]])
    want = [(t, parts[t], n, x, (x / n) if n else None) for t, (n, x) in acc.items()]
    assert_df(L.partition_key_mismatch(spark, base), want)


def test_stock_upsert_in_batches_equals_one_shot(spark, base):
    from pyspark.sql import functions as F

    from topiclake.operators.inventory import current_stock, merge_stock
    from topiclake.sources.tables import read_table

    snapshots = read_table(spark, base, "inventario")
    early = snapshots.where(F.col("updated_at") < "2026-11-15")
    late = snapshots.where(F.col("updated_at") >= "2026-11-15")
    merged = merge_stock(current_stock(early), late)
    want = current_stock(snapshots)
    assert_df(merged, [tuple(r) for r in want.collect()])


def test_stock_table_upserts_versions(spark, sf001, work_dir):
    from pyspark.sql import functions as F

    from topiclake.operators.inventory import current_stock, upsert_stock
    from topiclake.sources.tables import read_table

    snapshots = read_table(spark, sf001, "inventario")
    table = f"{work_dir}/stock"
    upsert_stock(table, snapshots.where(F.col("updated_at") < "2026-11-20"))
    final = upsert_stock(table, snapshots.where(F.col("updated_at") >= "2026-11-20"))
    assert_df(final, [tuple(r) for r in current_stock(snapshots).collect()])
    again = snapshots.where(F.col("updated_at") < "2026-11-20").orderBy(F.desc("updated_at"))
    final = upsert_stock(table, again)  # merged before, in another order: nothing changes
    assert_df(final, [tuple(r) for r in current_stock(snapshots).collect()])
