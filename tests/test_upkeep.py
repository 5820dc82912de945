"""Payload fields, reading delays, standstills and shareable copies against brute force."""

from __future__ import annotations

import datetime as dt
import json
import os
from bisect import bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_df, assert_rows
from topiclake.operators.payload_fields import payload_fields
from topiclake.operators.read_delay import consumer_read_delay
from topiclake.operators.stand_ins import PERSONAL, hide_people, shareable_log, stand_in
from topiclake.operators.standstills import standstills
from topiclake.plans import upkeep
from topiclake.schemas import ENVELOPE

START = dt.datetime(2024, 5, 1, 10)


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def log(spark, *rows):
    """Messages from (topic, partition, offset, seconds after START, value)."""
    full = [(None, v.encode() if v is not None else None, t, p, o, START + dt.timedelta(seconds=s), 0) for t, p, o, s, v in rows]
    return spark.createDataFrame(full, ENVELOPE)


def fields_of(value, path=""):
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    whole = number and value == value // 1 and -(2**63) <= value < 2**63
    yield path, ("integer" if whole else "number") if number else brute.kind(value)
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from fields_of(inner, f"{path}/{name.replace('~', '~0').replace('/', '~1')}")
    elif isinstance(value, list):
        for inner in value:
            yield from fields_of(inner, f"{path}/~")


def test_payload_fields(spark, base):
    times, totals = defaultdict(list), defaultdict(int)
    for m in brute.messages(base):
        ok, value = brute.strict(brute.text_of(m["value"]))
        if ok:
            totals[m["topic"]] += 1
            for path, kind in set(fields_of(value)):
                times[m["topic"], path, kind].append(m["timestamp"])
    want = [(*key, len(t), len(t) / totals[key[0]], min(t), max(t)) for key, t in times.items()]
    assert_df(upkeep.payload_schema_job(spark, base), want)


def test_payload_fields_at_any_depth(spark, work_dir):
    deep = "[" * 11 + "1.5" + "]" * 11
    values = ['{"a/b~": [1, "x", null, 2], "A": {"": 5.0}, "a": 1e1}', '{"a": 1, "a": 2.5}', deep, "12 13", None, "9223372036854775808"]
    found = payload_fields(log(spark, *[("t", 0, i, i, v) for i, v in enumerate(values)]), work_dir)
    got = {(r["path"], r["type"]): (r["messages"], r["share"]) for r in found.collect()}
    once = (1, 0.25)
    want = {
        ("", "object"): (2, 0.5), ("", "array"): once, ("", "number"): once, ("/a~1b~0", "array"): once, ("/a~1b~0/~", "integer"): once,
        ("/a~1b~0/~", "string"): once, ("/a~1b~0/~", "null"): once, ("/A", "object"): once, ("/A/", "integer"): once,
        ("/a", "integer"): once, ("/a", "number"): once, ("/~" * 11, "number"): once,
    }
    assert got == want | {("/~" * i, "array"): once for i in range(1, 11)}


def delays(messages, commits):
    """(group, topic, hour) -> seconds until each message was read, None where it was not."""
    steps = defaultdict(list)
    for c in sorted(commits, key=lambda c: c["commit_id"]):
        steps[c["group_id"], c["topic"], c["partition"]].append((c["committed_offset"], c["commit_time"]))
    parts, found = defaultdict(list), defaultdict(list)
    for m in messages:
        parts[m["topic"], m["partition"]].append(m)
    for (group, topic, partition), passed in steps.items():
        highest = []
        for offset, when in passed:
            if not highest or offset > highest[-1][0]:
                highest.append((offset, when))
        for m in parts[topic, partition]:
            if m["offset"] >= highest[0][0]:
                at = bisect_right([offset for offset, _ in highest], m["offset"])
                hour = m["timestamp"].replace(minute=0, second=0, microsecond=0)
                found[group, topic, hour].append((highest[at][1] - m["timestamp"]).total_seconds() if at < len(highest) else None)
    return found


def assert_delays(result, want):
    got = [r.asDict() for r in result.collect()]
    rows = []
    for key, waited in want.items():
        read = sorted(w for w in waited if w is not None)
        rows.append((*key, len(read), len(waited) - len(read), sum(read) / len(read) if read else None, read[-1] if read else None))
    assert_rows([tuple(r.values())[:-1] for r in got], rows)
    for r in got:
        read = sorted(w for w in want[r["group_id"], r["topic"], r["hour"].replace(tzinfo=next(iter(want))[2].tzinfo)] if w is not None)
        if read:
            ranks = [i for i, w in enumerate(read, 1) if abs(w - r["p95_delay"]) < 1e-6]
            assert ranks and min(abs(i - 0.95 * len(read)) for i in ranks) <= 0.01 * len(read) + 1
        else:
            assert r["p95_delay"] is None


def test_read_delay(spark, base):
    assert_delays(upkeep.consumer_read_delay(spark, base), delays(brute.messages(base), brute.table(base, "group_commits")))


def test_read_delay_across_blocks_and_rewinds(spark):
    rows = [("t", 0, o, i, None) for i, o in enumerate([5, 9, 10, 65535, 65536, 200000, 200001, 200001])]
    at = lambda s: START + dt.timedelta(seconds=s)
    commits = [(1, "g", 10, 0), (2, "g", 65536, 50), (3, "g", 7, 60), (4, "g", 60000, 70), (5, "g", 200001, 3), (6, "h", 10**15, 9)]
    commits = [{"commit_id": i, "group_id": g, "topic": "t", "partition": 0, "committed_offset": o, "commit_time": at(s)} for i, g, o, s in commits]
    messages = log(spark, *rows)
    schema = "commit_id long, group_id string, topic string, partition int, committed_offset long, commit_time timestamp"
    want = delays([r.asDict() for r in messages.collect()], commits)
    assert want["g", "t", START] == [48, 47, -1, -2, None, None]
    assert_delays(consumer_read_delay(messages, spark.createDataFrame(commits, schema)), want)


def standing(messages, commits, seconds):
    parts, active = defaultdict(list), defaultdict(list)
    for m in messages:
        parts[m["topic"], m["partition"]].append(m["timestamp"])
    for c in commits:
        active[c["topic"], c["partition"], c["group_id"]].append(c["commit_time"])
    latest = max(m["timestamp"] for m in messages)
    for (topic, partition), times in parts.items():
        times.sort()
        for stop, go in zip(times, [*times[1:], None]):
            length = ((go or latest) - stop).total_seconds()
            if length > seconds:
                others = [t for (name, p), ts in parts.items() if name == topic and p != partition for t in ts]
                groups = [ts for (name, p, _), ts in active.items() if (name, p) == (topic, partition) and min(ts) <= stop]
                elsewhere = sum(stop < t and (go is None or t < go) for t in others)
                yield topic, partition, stop, go, length, elsewhere, len(groups), sum(max(ts) <= stop for ts in groups)


def test_standstills(spark, odd, sf0001, work_dir):
    for base, seconds in [(odd, 300), (odd, 7200), (sf0001, 20000)]:
        want = list(standing(brute.messages(base), brute.table(base, "group_commits"), seconds))
        assert want
        assert_df(upkeep.failover_check_job(spark, base, seconds), want)


def test_standstill_limits(spark, work_dir):
    rows = [("t", 0, 0, 0, None), ("t", 0, 1, 300, None), ("t", 0, 2, 601, None), ("t", 1, 0, 300, None), ("t", 1, 1, 450, None), ("u", 0, 0, 950, None)]
    at = lambda s: START + dt.timedelta(seconds=s)
    schema = "group_id string, topic string, partition int, commit_time timestamp"
    commits = spark.createDataFrame([("g", "t", 0, at(300)), ("h", "t", 0, at(10)), ("h", "t", 0, at(700)), ("i", "t", 0, at(301))], schema)
    want = [("t", 0, at(300), at(601), 301.0, 1, 2, 1), ("t", 0, at(601), None, 349.0, 0, 3, 2), ("t", 1, at(450), None, 500.0, 1, 0, 0)]
    assert_df(standstills(log(spark, *rows), commits, work_dir), want)
    assert standstills(log(spark), commits, os.path.join(work_dir, "none")).collect() == []


def hidden(value, name=""):
    """The value as a shareable copy holds it (secret: b"s")."""
    if name.lower() in PERSONAL and value is not None:
        return stand_in(value, b"s") if isinstance(value, str) else None
    if isinstance(value, dict):
        return {inner: hidden(v, inner) for inner, v in value.items()}
    return [hidden(v) for v in value] if isinstance(value, list) else value


def test_shareable_log(spark, base, work_dir):
    want = {}
    for m in brute.messages(base):
        place, value = (m["topic"], m["partition"], m["offset"]), m["value"]
        if m["topic"] in ("logs", "metricas"):
            want[place] = value
        elif m["topic"] in ("ventas_json", "clientes_sql", "inventario_csv"):
            ok, data = brute.strict(brute.text_of(value))
            if value is None:
                want[place] = None
            elif ok and isinstance(data, dict):
                if m["topic"] == "inventario_csv":
                    fields = data["csv"].split(",") if isinstance(data.get("csv"), str) else []
                    if len(fields) != 10:
                        continue
                    data["csv"] = ",".join([*fields[:9], stand_in(fields[9], b"s")])
                want[place] = hidden(data)
    copy = upkeep.shareable_log_job(spark, base, b"s", work_dir)
    assert copy.schema.names == ENVELOPE.names
    got = {}
    for r in copy.collect():
        raw = None if r["value"] is None else bytes(r["value"])
        got[r["topic"], r["partition"], r["offset"]] = raw if raw is None or r["topic"] in ("logs", "metricas") else json.loads(raw)
    assert got == want
    kept = copy.select("topic", "partition", "offset", "key", "timestamp", "timestampType")
    assert kept.exceptAll(spark.read.parquet(f"{base}/messages.parquet").select(kept.columns)).isEmpty()


def test_hidden_members():
    # All names and numbers here are made up for the test.
    hide = lambda text, packed=False: hide_people(text, b"s", packed)
    ana = stand_in("ana", b"s")
    assert hide('{"CLIENTE" : " Ana ", "n": 1.10, "x": [{"nombre":"ANA\\u00a0"}]}') == f'{{"CLIENTE" : "{ana}", "n": 1.10, "x": [{{"nombre":"{ana}"}}]}}'
    assert hide('{"correo": {"a": ["}", {}]}, "telefono": 5, "Direccion": [1], "\\u0063liente": true, "apellido": "  "}') == (
        '{"correo": null, "telefono": null, "Direccion": null, "\\u0063liente": null, "apellido": "  "}'
    )
    assert hide('{"nombre": "Ana", "nombre": null, "a": "nombre", "b": 1e400}') == f'{{"nombre": "{ana}", "nombre": null, "a": "nombre", "b": 1e400}}'
    assert hide('{"csv": "0,1,2,3,4,5,6,7,8,Ana", "in": {"csv": "Ana"}}', True) == f'{{"csv": "0,1,2,3,4,5,6,7,8,{ana}", "in": {{"csv": "Ana"}}}}'
    assert hide('{"csv": "Ana", "csv": 5}', True) == '{"csv": null, "csv": null}'
    nested = '{"a":' * 5000 + '{"nombre":"Ana"}' + "}" * 5000
    assert hide(nested) == nested.replace("Ana", ana)
    assert stand_in("ana", b"other") != ana and stand_in("anna", b"s") != ana


def test_own_secret_for_each_run(spark, sf0001):
    first, second = (upkeep.shareable_log_job(spark, sf0001).where("topic = 'clientes_sql'") for _ in range(2))
    same = first.join(second.select("partition", "offset", F.col("value").alias("other")), ["partition", "offset"])
    assert same.where("value like '%nombre%' and value != other").count() > 0
