"""Learned views: k-means states, level classifier, anomaly scores, near duplicates."""

from __future__ import annotations

import math

import pytest
import regex

from tests import brute
from tests.compare import run_plan
from topiclake.operators.similarity import near_duplicate_log_messages
from topiclake.plans import record_reports as R

DATASETS = ["sf001", "odd"]


@pytest.fixture(params=DATASETS)
def base(request):
    return request.getfixturevalue(request.param)


def test_host_metric_clusters_assign_nearest_center(spark, base):
    rows = R.host_metric_clusters(spark, base).collect()
    complete = [
        r for r in brute.table(base, "metricas")
        if r["cpu"] is not None and r["memoria"] is not None and r["disco"] is not None
    ]
    assert len(rows) == len(complete)
    centers = {(r.state, r.center_cpu, r.center_memoria, r.center_disco) for r in rows}
    assert {c[0] for c in centers} <= {"idle", "normal", "saturated"}
    by_state = {c[0]: c[1:] for c in centers}
    assert len(by_state) == len(centers)
    load = {s: sum(c) for s, c in by_state.items()}
    order = [s for s in ["idle", "normal", "saturated"] if s in load]
    assert [load[s] for s in order] == sorted(load.values())
    for r in rows:
        x = (r.cpu, r.memoria, r.disco)
        d = {s: math.dist(x, c) for s, c in by_state.items()}
        assert d[r.state] <= min(d.values()) + 1e-9
        assert r.distance == pytest.approx(d[r.state])


def test_log_level_classifier_beats_the_majority_level(spark, base):
    rows = R.log_level_classifier(spark, base).collect()
    logs = [r for r in brute.table(base, "logs") if r["mensaje"] is not None]
    assert len(rows) == len(logs)
    levels = [r.nivel.strip().upper() for r in rows if r.nivel and r.nivel.strip().upper() in ("INFO", "WARN", "ERROR")]
    majority = max(levels.count(x) for x in set(levels)) / len(levels)
    accuracy = rows[0].holdout_accuracy
    assert accuracy >= max(0.8, majority)
    for r in rows:
        assert r.predicted_level in ("INFO", "WARN", "ERROR")
        if r.flagged:
            assert r.predicted_level != r.nivel.strip().upper() and r.confidence >= 0.9


def _lower_median(values):
    s = sorted(values)
    return s[max(1, math.ceil(0.5 * len(s))) - 1]


def test_sales_anomaly_scores(spark, base):
    groups = {}
    sales = []
    for k, d in brute.dedup_sales(base).items():
        v = d["v"]
        key = (brute.label(brute.string_member(v, "sucursal")), brute.label(brute.string_member(v, "producto")))
        qty = brute.number_member(v, "cantidad")
        sales.append((k, key, float(v["monto"]), qty))
        groups.setdefault(key, []).append((float(v["monto"]), qty))
    stats = {}
    for key, vals in groups.items():
        amounts = [a for a, _ in vals]
        qtys = [q for _, q in vals if q is not None]
        ma = _lower_median(amounts)
        mq = _lower_median(qtys) if qtys else None
        mad_a = _lower_median([abs(a - ma) for a in amounts])
        mad_q = _lower_median([abs(q - mq) for q in qtys]) if qtys else None
        stats[key] = (ma, mq, mad_a, mad_q)

    def robust(x, m, mad):
        if x is None or m is None:
            return None
        d = abs(x - m)
        if mad and mad > 0:
            return d / (1.4826 * mad)
        return 0.0 if d == 0 else None

    got = {r.id_transaccion: r for r in R.sales_anomaly_scores(spark, base).collect()}
    assert set(got) == {k for k, *_ in sales}
    for k, key, amount, qty in sales:
        ma, mq, mad_a, mad_q = stats[key]
        r = got[k]
        for want, have in ((robust(amount, ma, mad_a), r.amount_score), (robust(qty, mq, mad_q), r.quantity_score)):
            if want is None:
                assert have is None
            else:
                assert have == pytest.approx(want)


WORD = regex.compile(r"[^\p{L}\p{N}]+")


def pairs_of(text):
    w = [t for t in WORD.split(text.lower()) if t]
    if len(w) <= 1:
        return set(w)
    return {f"{a} {b}" for a, b in zip(w, w[1:])}


def test_near_duplicate_log_messages(spark, base):
    msgs = sorted({
        r["mensaje"] for r in brute.table(base, "logs")
        if r["mensaje"] is not None and r["nivel"] is not None and r["nivel"].strip().upper() == "ERROR"
    })
    sets = {m: pairs_of(m) for m in msgs if pairs_of(m)}
    got = R.near_duplicate_log_messages(spark, base).collect()
    parent = {m: m for m in sets}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in got:
        a, b = sets[r.message], sets[r.representative]
        j = len(a & b) / len(a | b)
        assert j >= 0.6 and r.similarity == pytest.approx(j)
        parent[find(r.message)] = find(r.representative)
    names = list(sets)
    near = [
        (x, y) for i, x in enumerate(names) for y in names[i + 1 :]
        if len(sets[x] & sets[y]) / len(sets[x] | sets[y]) >= 0.8
    ]
    if near:
        found = sum(find(x) == find(y) for x, y in near)
        assert found / len(near) >= 0.9


def test_near_copies_keep_texts_off_the_driver(spark):
    # Made-up log messages.
    one, three, two = (f"disk full on host alpha while writing block number {n}" for n in ("one", "three", "two"))
    logs = spark.createDataFrame([(" error", text) for text in (one, two, three, one, "connection refused")], "nivel string, mensaje string")
    found = near_duplicate_log_messages(logs)
    assert "Broadcast" not in run_plan(found)
    rows = {tuple(row) for row in found.collect()}
    assert {(two, one, 0.8, 1, 2), (three, one, 0.8, 1, 2)} <= rows <= {(two, one, 0.8, 1, 2), (three, one, 0.8, 1, 2), (two, three, 0.8, 1, 1)}


def test_learned_views_on_tiny_inputs(spark):
    import datetime as dt

    from topiclake.operators import models

    t = dt.datetime(2026, 11, 1)
    # Made-up readings and log records, too few to learn from.
    one = spark.createDataFrame([(10.0, 20.0, 30.0, t)] * 3, "cpu double, memoria double, disco double, timestamp timestamp")
    assert {r.state for r in models.host_metric_clusters(one).collect()} == {"normal"}
    two = spark.createDataFrame(
        [(10.0, 20.0, 30.0, t), (90.0, 95.0, 99.0, t)], "cpu double, memoria double, disco double, timestamp timestamp"
    )
    assert sorted(r.state for r in models.host_metric_clusters(two).collect()) == ["idle", "saturated"]
    logs = spark.createDataFrame(
        [(t, "DEBUG", "API", "hola"), (t, " info ", "API", "todo bien")],
        "timestamp timestamp, nivel string, servicio string, mensaje string",
    )
    got = {r.nivel: r for r in models.log_level_classifier(logs).collect()}
    assert got["DEBUG"].predicted_level == "INFO" and not got["DEBUG"].flagged
