"""Hand-made payloads covering each reading rule of the two JSON dialects.

The messages below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from topiclake.operators import payloads
from topiclake.schemas import ENVELOPE
from topiclake.sources import kafka

T0 = dt.datetime(2026, 11, 1, 0, 0, 0)

# (value, lenient four fields, strict kind or None when not strict JSON)
CASES = [
    (b'{"id_transaccion":"a","monto":10.5,"pais":"Peru","metodo_pago":"paypal","cantidad":2}',
     ("a", 10.5, "Peru", "paypal"), "object"),
    (b'{"id_transaccion":"b","monto":7}', ("b", 7.0, None, None), "object"),
    (b'{"id_transaccion":"c","monto":"12.5","pais":"Chile"}', ("c", None, "Chile", None), "object"),
    (b'{"id_transaccion":5,"pais":{"x":1}}', ("5", None, '{"x":1}', None), "object"),
    (b'{"ID_TRANSACCION":"e"}', (None, None, None, None), "object"),
    (b'{"id_transaccion":"f","monto":', (None, None, None, None), None),
    (b'[{"id_transaccion":"g"}]', (None, None, None, None), "array"),
    (b'{"id_transaccion":"h"} tail', ("h", None, None, None), None),
    (b"{'id_transaccion':'i'}", ("i", None, None, None), None),
    (b'{"monto":1,"monto":2}', (None, 2.0, None, None), "object"),
    (b'42', (None, None, None, None), "number"),
    (b'1 2', (None, None, None, None), None),
    (b'null', (None, None, None, None), "null"),
    (b'not json', (None, None, None, None), None),
    (b'', (None, None, None, None), None),
    (b' \t{"a":1}\r\n', (None, None, None, None), "object"),
    (b'"text"', (None, None, None, None), "string"),
    (b'12345678901234567890123', (None, None, None, None), "number"),
    (b'{"a":1}{"b":2}', (None, None, None, None), None),
    (b'[1,]', (None, None, None, None), None),
    (b'\xff\x41', (None, None, None, None), None),
    (None, (None, None, None, None), None),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(b"k", v, "ventas_json", 0, i, T0, 0) for i, (v, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_lenient_sales_reading(log):
    got = {r.offset: (r.id_transaccion, r.monto, r.pais, r.metodo_pago) for r in payloads.typed_sales(log).collect()}
    for i, (value, want, _) in enumerate(CASES):
        assert got[i] == want, value


def test_nan_is_lenient_only(spark):
    df = spark.createDataFrame([(b"k", b'{"monto":NaN}', "ventas_json", 0, 0, T0, 0)], ENVELOPE)
    lenient = payloads.typed_sales(df).first()
    assert lenient.monto != lenient.monto
    assert payloads.parse_or_raw(df).first().raw == '{"monto":NaN}'


def test_strict_reading(log):
    got = {r.offset: r for r in payloads.with_payload(log).select("offset", "_kind", "_text").collect()}
    for i, (value, _, kind) in enumerate(CASES):
        assert got[i]._kind == kind, value


def test_parse_or_raw_keeps_exact_digits_and_last_duplicate(log):
    rows = {r.offset: r for r in payloads.parse_or_raw(log).select("offset", F.to_json("data").alias("j"), "raw").collect()}
    big = [i for i, c in enumerate(CASES) if c[0] == b"12345678901234567890123"][0]
    assert rows[big].j == "12345678901234567890123"
    dup = [i for i, c in enumerate(CASES) if c[0] == b'{"monto":1,"monto":2}'][0]
    assert rows[dup].j == '{"monto":2}'
    bad = [i for i, c in enumerate(CASES) if c[0] == b"\xff\x41"][0]
    assert rows[bad].raw == "�A"
    null = [i for i, c in enumerate(CASES) if c[0] is None][0]
    assert rows[null].j is None and rows[null].raw is None


def test_quarantine_reasons(log):
    got = {r.offset: r.reason for r in payloads.sales_quarantine(log).collect()}
    expected = {}
    for i, (value, _, kind) in enumerate(CASES):
        if value is None:
            expected[i] = "null_value"
        elif kind is None:
            expected[i] = "not_json"
        elif kind != "object":
            expected[i] = "not_object"
    # Objects: the first one is valid; the others lack a string id or a numeric amount.
    expected.update({1: None, 2: "bad_amount", 3: "bad_id", 4: "bad_id", 9: "bad_id", 15: "bad_id"})
    expected = {k: v for k, v in expected.items() if v is not None}
    expected.pop(0, None)
    assert got == expected


def test_kafka_option_maps():
    src = kafka.source_options("b1:9092,b2:9092", ["ventas_json", "logs"], max_offsets_per_trigger=1000)
    assert src["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert src["subscribe"] == "ventas_json,logs"
    assert src["startingOffsets"] == "earliest"
    assert src["maxOffsetsPerTrigger"] == "1000"
    sink = kafka.sink_options("b1:9092")
    assert sink["kafka.acks"] == "all" and sink["kafka.retries"] == "10" and sink["kafka.retry.backoff.ms"] == "300"
    assert kafka.offsets_json([("logs", 1, 5), ("logs", 0, 3)]) == '{"logs": {"0": 3, "1": 5}}'


def test_key_ties_break_on_unsigned_bytes(spark):
    from topiclake.operators.log_stats import top_keys_by_topic

    # Made-up keys: equal counts, so the order is decided by the bytes alone.
    keys = [b"\x80", b"\x01", b"\xff\x00", b"A"]
    rows = [(k, b"v", "t", 0, i, T0, 0) for i, k in enumerate(keys)]
    got = [bytes(r.key) for r in top_keys_by_topic(spark.createDataFrame(rows, ENVELOPE)).orderBy("rank").collect()]
    assert got == [b"\x01", b"A", b"\x80", b"\xff\x00"]


def test_group_start_offsets_for_a_kafka_start(spark):
    from topiclake.plans.live import group_start_offsets

    # Made-up commit history: the latest commit id decides, even when it rewinds.
    commits = spark.createDataFrame(
        [(1, "g", "logs", 0, 10, T0), (2, "g", "logs", 0, 4, T0), (3, "g", "logs", 1, 7, T0), (4, "h", "logs", 0, 99, T0)],
        "commit_id long, group_id string, topic string, partition int, committed_offset long, commit_time timestamp",
    )
    assert group_start_offsets(commits, "g", ["logs"]) == '{"logs": {"0": 4, "1": 7}}'
