"""The Merkle tree against one built node by node, on rows made up for the test."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from topiclake.llm.manifest import check_rows, row_digest


def digest(*nodes):
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def siblings(nodes, at):
    found = []
    while len(nodes) > 1:
        first = at - at % 16
        found += [node for i, node in enumerate(nodes[first : first + 16], first) if i != at]
        nodes, at = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], at // 16
    return found


def test_tree_equals_one_built_node_by_node(spark):
    groups = {None: 1, "": 2, "b": 17, "B": 256, "é": 257, "z": 1030}
    rows, number = [], 0
    for name, size in groups.items():
        for _ in range(size):
            rows.append((number, name, digest("row", str(number)), digest("changed", str(number)) if number % 7 == 3 else digest("row", str(number))))
            number += 1
    rows.append((rows[-1][0], "z", rows[-1][2], rows[-1][2]))  # a repeated row is a leaf of its own
    groups["z"] += 1
    table = spark.createDataFrame([(*row, 1, 1) for row in rows], "doc_id int, source string, leaf string, current string, position int, root int")
    got = sorted(map(tuple, check_rows(table.repartition(5)).collect()))

    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    leaves = {name: [row[2] for row in rows if row[1] == name] for name in names}
    tops = [top(leaves[name]) for name in names]
    want = []
    for place, name in enumerate(names):
        for at, (number, _, leaf, current) in enumerate(row for row in rows if row[1] == name):
            proof = digest(*siblings(leaves[name], at), *siblings(tops, place))
            changed = leaves[name][:at] + [current] + leaves[name][at + 1 :]
            folded = top(tops[:place] + [top(changed)] + tops[place + 1 :]) if current != leaf else top(tops)
            want.append((number, leaf, tops[place], top(tops), proof, folded, folded == top(tops)))
    assert got == sorted(want)


def test_no_rows(spark):
    assert check_rows(spark.createDataFrame([], "doc_id long, source string, leaf string, current string")).collect() == []


def test_row_digest_tells_null_from_text_and_keeps_fields_apart(spark):
    table = spark.createDataFrame([("é", None), ("-", "a"), (None, ""), ("", None)], "a string, b string")
    got = [row[0] for row in table.select(row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [digest("2:é", "-"), digest("1:-", "1:a"), digest("-", "0:"), digest("0:", "-")]
