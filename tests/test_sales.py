"""Sales deduplication and reports against brute force."""

from __future__ import annotations

import unicodedata

import pytest

from tests import brute
from tests.compare import assert_df, assert_rows
from topiclake.plans import record_reports as R

DATASETS = ["sf001", "odd"]


@pytest.fixture(params=DATASETS)
def base(request):
    return request.getfixturevalue(request.param)


def test_dedup_sales_transactions(spark, base):
    want = []
    for k, d in brute.dedup_sales(base).items():
        m, v = d["m"], d["v"]
        want.append(
            (k, float(v["monto"]), brute.string_member(v, "pais"), brute.string_member(v, "metodo_pago"),
             m["partition"], m["offset"], m["timestamp"], d["copies"])
        )
    assert_df(R.dedup_sales_transactions(spark, base), want)


def _grouped(base, member):
    acc = {}
    for d in brute.dedup_sales(base).values():
        key = brute.label(brute.string_member(d["v"], member))
        a = acc.setdefault(key, [0, 0.0])
        a[0] += 1
        a[1] += float(d["v"]["monto"])
    return acc


def test_sales_by_country(spark, base):
    want = [(k, n, s, s / n) for k, (n, s) in _grouped(base, "pais").items()]
    assert_df(R.sales_by_country(spark, base), want)


def test_sales_by_payment_method(spark, base):
    want = [(k, n, s) for k, (n, s) in _grouped(base, "metodo_pago").items()]
    assert_df(R.sales_by_payment_method(spark, base), want)


def test_daily_revenue_by_branch(spark, base):
    acc = {}
    for d in brute.dedup_sales(base).values():
        t = brute.iso(brute.string_member(d["v"], "fecha"))
        day = t.date() if t else None
        key = (day, brute.label(brute.string_member(d["v"], "sucursal")))
        a = acc.setdefault(key, [0, 0.0])
        a[0] += 1
        a[1] += float(d["v"]["monto"])
    want = [(day, b, n, s) for (day, b), (n, s) in acc.items()]
    assert_df(R.daily_revenue_by_branch(spark, base), want)


def test_top_products_by_revenue(spark, base):
    acc = {}
    for d in brute.dedup_sales(base).values():
        p = brute.label(brute.string_member(d["v"], "producto"))
        if p is None:
            continue
        a = acc.setdefault(p, [0.0, 0])
        a[0] += float(d["v"]["monto"])
        a[1] += 1
    ranked = sorted(acc.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
    want = [(i + 1, p, a, n) for i, (p, (a, n)) in enumerate(ranked)]
    got = [tuple(r) for r in R.top_products_by_revenue(spark, base).orderBy("rank").collect()]
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert_rows(got, want)


def test_sales_by_machine(spark, base):
    acc = {}
    total = 0
    for m in brute.messages(base):
        if m["topic"] != "ventas_json":
            continue
        reason, v = brute.sale_reason(m)
        if reason is None:
            k = brute.string_member(v, "maquina")
            acc[k] = acc.get(k, 0) + 1
            total += 1
    want = [(k, n, n / total) for k, n in acc.items()]
    assert_df(R.sales_by_machine(spark, base), want)


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    """got is one of the values and its rank lies within 1% of n of q * n."""
    s = sorted(values)
    n = len(s)
    if got not in s:
        return False
    lo = s.index(got) + 1
    hi = n - s[::-1].index(got)
    target = q * n
    tol = 0.01 * n
    return lo - tol - 1 <= target <= hi + tol


def test_sales_amount_quantiles(spark, base):
    groups = {}
    for d in brute.dedup_sales(base).values():
        groups.setdefault(brute.label(brute.string_member(d["v"], "pais")), []).append(float(d["v"]["monto"]))
    got = {r.pais: r for r in R.sales_amount_quantiles(spark, base).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        r = got[k]
        assert r.sales == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (k, q, v)


def test_distinct_customers_approx(spark, base):
    groups = {}
    for d in brute.dedup_sales(base).values():
        country = brute.label(brute.string_member(d["v"], "pais"))
        names = groups.setdefault(country, set())
        c = brute.string_member(d["v"], "cliente")
        if c is not None:
            names.add(unicodedata.normalize("NFC", " ".join(c.split())).lower())
    got = {r.pais: r.customers for r in R.distinct_customers_approx(spark, base).collect()}
    assert set(got) == set(groups)
    for k, names in groups.items():
        assert abs(got[k] - len(names)) <= 0.05 * len(names), (k, got[k], len(names))
