"""Payload decoding, strict JSON, typed extraction and quality checks against brute force."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_df, normalize, spark_rows
from topiclake.operators.payloads import with_payload
from topiclake.plans import log_reports as L
from topiclake.sources.tables import read_messages

DATASETS = ["sf001", "odd"]


@pytest.fixture(params=DATASETS)
def base(request):
    return request.getfixturevalue(request.param)


def test_decode_payload(spark, base):
    want = normalize(
        (m["topic"], m["partition"], m["offset"], brute.text_of(m["value"])) for m in brute.messages(base)
    )
    assert spark_rows(L.decode_payload(spark, base)) == want


def test_strict_json_and_kind(spark, base):
    rows = with_payload(read_messages(spark, base)).select(
        "topic", "partition", "offset", F.col("_data").isNotNull(), "_kind"
    )
    want = []
    for m in brute.messages(base):
        ok, v = brute.strict(brute.text_of(m["value"]))
        want.append((m["topic"], m["partition"], m["offset"], ok, brute.kind(v) if ok else None))
    assert_df(rows, want)


def test_parse_or_raw_splits_values(spark, base):
    df = L.parse_or_raw(spark, base).select(
        "topic", "partition", "offset", F.to_json("data").alias("j"), "raw"
    )
    got = {(r.topic, r.partition, r.offset): (r.j, r.raw) for r in df.collect()}
    for m in brute.messages(base):
        text = brute.text_of(m["value"])
        ok, v = brute.strict(text)
        j, raw = got[(m["topic"], m["partition"], m["offset"])]
        if m["value"] is None:
            assert j is None and raw is None
        elif ok:
            assert raw is None and j is not None
            assert json.loads(j) == v
        else:
            assert j is None and raw == text


def test_extract_customers(spark, base):
    want = []
    for m, v in brute.objects(base, "clientes_sql"):
        row = [m["partition"], m["offset"], m["timestamp"], brute.string_member(v, "id_cliente")]
        for name in ["nombre", "apellido", "correo", "telefono", "direccion", "ciudad", "pais"]:
            row.append(brute.string_member(v, name))
        row.append(brute.naive(brute.iso(brute.string_member(v, "fecha_registro"))))
        row.append(brute.string_member(v, "estado"))
        want.append(tuple(row))
    assert_df(L.extract_customers(spark, base), want)


def test_extract_app_logs(spark, base):
    want = [
        (
            m["partition"], m["offset"], m["timestamp"],
            brute.naive(brute.iso(brute.string_member(v, "timestamp"))),
            brute.string_member(v, "nivel"), brute.string_member(v, "servicio"), brute.string_member(v, "mensaje"),
        )
        for m, v in brute.objects(base, "logs")
    ]
    assert_df(L.extract_app_logs(spark, base), want)


def test_extract_host_metrics(spark, base):
    want = [
        (
            m["partition"], m["offset"], m["timestamp"],
            brute.naive(brute.iso(brute.string_member(v, "timestamp"))),
            brute.number_member(v, "cpu"), brute.number_member(v, "memoria"), brute.number_member(v, "disco"),
        )
        for m, v in brute.objects(base, "metricas")
    ]
    assert_df(L.extract_host_metrics(spark, base), want)


def test_unpack_inventory_csv(spark, base):
    import re

    want = []
    for m, v in brute.objects(base, "inventario_csv"):
        line = v.get("csv")
        if not isinstance(line, str):
            continue
        f = line.split(",")
        if len(f) != 10:
            continue
        qty = int(f[2]) if re.fullmatch(r"[+-]?[0-9]+", f[2]) and -(2**31) <= int(f[2]) < 2**31 else None
        price = None
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", f[7]):
            x = float(f[7])
            price = x if brute.is_finite(x) else None
        want.append(
            (m["partition"], m["offset"], f[0], f[1], qty, f[3], f[4], f[5], f[6], price,
             brute.naive(brute.iso(f[8])), f[9])
        )
    assert_df(L.unpack_inventory_csv(spark, base), want)


def test_sales_quarantine(spark, base):
    want = []
    for m in brute.messages(base):
        if m["topic"] != "ventas_json":
            continue
        reason, _ = brute.sale_reason(m)
        if reason is not None:
            want.append((m["partition"], m["offset"], reason, brute.text_of(m["value"])))
    assert_df(L.sales_quarantine(spark, base), want)


def test_malformed_rate_by_topic(spark, base):
    acc: dict[str, list[int]] = {}
    for m in brute.messages(base):
        a = acc.setdefault(m["topic"], [0, 0, 0, 0])
        a[0] += 1
        if m["value"] is None:
            a[1] += 1
            continue
        ok, v = brute.strict(brute.text_of(m["value"]))
        if not ok:
            a[2] += 1
        elif not isinstance(v, dict):
            a[3] += 1
    want = [(t, n, a, b, c, (a + b + c) / n) for t, (n, a, b, c) in acc.items()]
    assert_df(L.malformed_rate_by_topic(spark, base), want)


SALE_TYPES = {
    "id_transaccion": "string", "monto": "number", "sucursal": "string", "cliente": "string",
    "producto": "string", "cantidad": "integer", "moneda": "string", "pais": "string",
    "metodo_pago": "string", "fecha": "string", "maquina": "string",
}


def test_sales_field_type_violations(spark, base):
    counts: dict[tuple[str, str], int] = {}
    for _, v in brute.objects(base, "ventas_json"):
        for field, expected in SALE_TYPES.items():
            k = brute.member_kind(v, field)
            if k in ("missing", "null"):
                problem = k
            elif expected == "number":
                problem = None if k in ("integer", "number") else "wrong_type"
            else:
                problem = None if k == expected else "wrong_type"
            if problem:
                counts[(field, problem)] = counts.get((field, problem), 0) + 1
    want = [(f, p, n) for (f, p), n in counts.items()]
    assert_df(L.sales_field_type_violations(spark, base), want)


def test_invalid_utf8_messages(spark, base):
    want = []
    for m in brute.messages(base):
        raw = m["value"]
        if raw is None:
            continue
        try:
            bytes(raw).decode("utf-8")
        except UnicodeDecodeError:
            n = bytes(raw).decode("utf-8", "replace").count("�") - bytes(raw).count(b"\xef\xbf\xbd")
            want.append((m["topic"], m["partition"], m["offset"], n))
    assert_df(L.invalid_utf8_messages(spark, base), want)


def test_metric_range_violations(spark, base):
    objs = [v for _, v in brute.objects(base, "metricas")]
    want = []
    for g in ["cpu", "memoria", "disco"]:
        kinds = [brute.member_kind(v, g) for v in objs]
        nums = [brute.number_member(v, g) for v in objs]
        want.append(
            (
                g, len(objs),
                sum(k in ("missing", "null") for k in kinds),
                sum(k not in ("missing", "null", "integer", "number") for k in kinds),
                sum(x is not None and x < 0 for x in nums),
                sum(x is not None and x > 100 for x in nums),
            )
        )
    assert_df(L.metric_range_violations(spark, base), want)


def test_extract_typed_sales_keeps_every_sale_message(spark, base):
    df = L.extract_typed_sales(spark, base)
    n = sum(1 for m in brute.messages(base) if m["topic"] == "ventas_json")
    assert df.count() == n
    # A well-formed sale object reads its four fields unchanged.
    got = {(r.partition, r.offset): r for r in df.collect()}
    for m, v in brute.objects(base, "ventas_json"):
        r = got[(m["partition"], m["offset"])]
        if isinstance(v.get("id_transaccion"), str):
            assert r.id_transaccion == v["id_transaccion"]
        if isinstance(v.get("pais"), str):
            assert r.pais == v["pais"]
        if brute.member_kind(v, "monto") in ("integer", "number"):
            assert r.monto == pytest.approx(float(v["monto"]))
