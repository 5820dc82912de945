"""Plain-Python readings of the message log, used as brute-force references.

They follow the definitions literally, row by row, on small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import unicodedata

import pyarrow.parquet as pq

UTC = dt.timezone.utc
JSON_WS = " \t\n\r"


def table(base_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base_dir, f"{name}.parquet")).to_pylist()


def messages(base_dir: str) -> list[dict]:
    return table(base_dir, "messages")


def text_of(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", "replace")


def _no_constants(name):
    raise ValueError(name)


_MISSING = object()


def strict(text: str | None):
    """(ok, value): strict RFC 8259 reading, repeated names keep the last."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return False, None


def kind(v) -> str:
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def member_kind(obj: dict, name: str) -> str:
    if name not in obj:
        return "missing"
    v = obj[name]
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    return kind(v)


def string_member(obj: dict, name: str):
    v = obj.get(name)
    return v if isinstance(v, str) else None


def number_member(obj: dict, name: str):
    v = obj.get(name)
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def iso(text):
    """ISO-8601 text -> aware UTC datetime, None if it does not read."""
    if not isinstance(text, str):
        return None
    t = text.strip()
    try:
        d = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None
    if d.tzinfo is None:
        d = d.replace(tzinfo=UTC)
    return d.astimezone(UTC)


def naive(d):
    if d is None:
        return None
    if d.tzinfo is not None:
        d = d.astimezone(UTC).replace(tzinfo=None)
    return d


def label(s):
    return None if s is None else unicodedata.normalize("NFC", s.strip()).lower()


def objects(base_dir: str, topic: str):
    for m in messages(base_dir):
        if m["topic"] != topic:
            continue
        ok, v = strict(text_of(m["value"]))
        if ok and isinstance(v, dict):
            yield m, v


def sale_reason(m) -> tuple[str | None, dict | None]:
    if m["value"] is None:
        return "null_value", None
    ok, v = strict(text_of(m["value"]))
    if not ok:
        return "not_json", None
    if not isinstance(v, dict):
        return "not_object", None
    if not isinstance(v.get("id_transaccion", _MISSING), str):
        return "bad_id", None
    if member_kind(v, "monto") not in ("integer", "number"):
        return "bad_amount", None
    return None, v


def dedup_sales(base_dir: str) -> dict[str, dict]:
    kept: dict[str, dict] = {}
    for m in messages(base_dir):
        if m["topic"] != "ventas_json":
            continue
        reason, v = sale_reason(m)
        if reason is not None:
            continue
        k = v["id_transaccion"]
        order = (m["timestamp"], m["partition"], m["offset"])
        cur = kept.get(k)
        if cur is None or order < cur["_order"]:
            kept[k] = {"_order": order, "m": m, "v": v, "copies": (cur["copies"] if cur else 0) + 1}
        else:
            cur["copies"] += 1
    return kept


def is_finite(x) -> bool:
    return x is not None and not (isinstance(x, float) and (math.isnan(x) or math.isinf(x)))
