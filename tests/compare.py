"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "messages", "group_commits", "ventas", "inventario", "clientes", "logs", "metricas",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key_value(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    return v


def sort_key(row):
    return tuple((v is None, str(type(v)), _key_value(v) if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows(got, want) -> None:
    """Both row lists hold the same rows, floats equal within 1e-9 relative."""
    g = normalize(got)
    w = normalize(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"


def normalize(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=sort_key)


def spark_rows(df) -> list[tuple]:
    return normalize([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return normalize(con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    assert_rows([tuple(r) for r in df.collect()], con.execute(sql).fetchall())


def assert_df(df, want) -> None:
    assert_rows([tuple(r) for r in df.collect()], list(want))


def run_plan(df) -> str:
    """The physical plan that ran, after adaptive changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
