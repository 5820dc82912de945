"""Benchmark passages against a word-by-word search, on rows made up for the test."""

from __future__ import annotations

import re

from topiclake.llm import decontamination
from topiclake.llm.decontamination import find_benchmark_passages

LONG = " ".join(f"w{i}" for i in range(23))
ITEMS = [
    (1, LONG),
    (2, "Short ITEM, of six-words"),
    (3, "ñandú"),
    (4, None),
    (5, "... !"),
    (6, "w3 w4 w5 w6 w7 w8 w9 w10 w11 w12"),
    (6, "w3 w4 w5 w6 w7 w8 w9 w10 w11 w12"),
    (None, "only nine words make up this one window here"),
]
DOCUMENTS = [
    (1, f"before {LONG.upper()} after"),
    (2, " ".join(LONG.split()[:9])),
    (3, "a short item of six words; SHORT item of six words"),
    (4, "el Ñandú no es el ñandú"),
    (5, None),
    (6, ""),
    (7, "w3 w4 w5 w6 w7 w8 w9 w10 w11 w99 w12"),
    (7, "w3 w4 w5 w6 w7 w8 w9 w10 w11 w12"),
    (None, "only nine words make up this one window here"),
    (8, ("w0 w1 w2 w3 w4 " * 2000) + " ".join(LONG.split()[2:14])),
]


def words(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def expected(documents, items):
    rows = []
    for doc_id, text in documents:
        said, hit, found = words(text), set(), set()
        for item, passage in items:
            own = words(passage)
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for at in range(len(said) - size + 1):
                if tuple(said[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add("" if item is None else str(item))
        rows.append((str(doc_id), len(said), len(hit), sorted(found)))
    return sorted(rows)


def found(spark, items=ITEMS):
    documents = spark.createDataFrame([(i, t, "x", 0) for i, t in DOCUMENTS], "doc_id int, text string, words string, row int")
    result = find_benchmark_passages(documents, spark.createDataFrame(items, "item_id int, text string"))
    return sorted((str(r.doc_id), r.n_words, r.n_hit, list(r["items"])) for r in result.collect())


def test_passages_equal_a_search_of_every_window(spark):
    assert found(spark) == expected(DOCUMENTS, ITEMS)


def test_items_in_several_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1000)
    assert found(spark) == expected(DOCUMENTS, ITEMS)


def test_without_items_nothing_is_hit(spark):
    assert found(spark, []) == expected(DOCUMENTS, [])


def test_main_path_has_no_python_workers(spark):
    table = spark.createDataFrame([(1, LONG)], "doc_id int, text string")
    plan = find_benchmark_passages(table, table, item_column="doc_id")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
