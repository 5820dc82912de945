"""A copy of the log in which stand-ins replace what names or reaches a person."""

from __future__ import annotations

import hashlib
import hmac
import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.functions import jsonvalue as J
from topiclake.functions.text import normalize_label
from topiclake.operators.payloads import filter_topics, with_payload
from topiclake.schemas import CUSTOMERS_TOPIC, INVENTORY_TOPIC, LOGS_TOPIC, METRICS_TOPIC, SALES_TOPIC

#: Members that hold a person's name or address, at any depth and in any letter case.
PERSONAL = frozenset(["cliente", "nombre", "apellido", "correo", "telefono", "direccion"])

# The tokens of a valid JSON text; white space between them matches nothing and stays.
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\]:,]|[^\s{}\[\]:,"]+')


def stand_in(text: str, secret: bytes) -> str:
    """The same 32 hexadecimal digits for texts that differ only in case, form or surrounding space."""
    if not text.strip():
        return text
    return hmac.new(secret, normalize_label(text).encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest()[:32]


def _hidden(value: str, secret: bytes) -> str:
    return json.dumps(stand_in(json.loads(value), secret)) if value.startswith('"') else "null"


def _hidden_line(value: str, secret: bytes) -> str:
    """An inventory line with a stand-in for its tenth field, the contact."""
    fields = json.loads(value).split(",") if value.startswith('"') else []
    return json.dumps(",".join([*fields[:9], stand_in(fields[9], secret)])) if len(fields) == 10 else "null"


def hide_people(text: str, secret: bytes, packed: bool = False) -> str:
    """A JSON text with its personal members replaced and all else as written.

    ``packed`` says that the top-level member ``csv`` is an inventory line.  The
    text is read token by token, so numbers keep their digits and any depth will do.
    """
    out, done, depth = [], 0, 0
    tokens = list(_TOKEN.finditer(text))
    i = 0
    while i < len(tokens):
        token = tokens[i].group()
        depth += (token in "{[") - (token in "}]")
        i += 1
        if not (token.startswith('"') and i < len(tokens) and tokens[i].group() == ":"):
            continue
        name = json.loads(token)
        line = packed and depth == 1 and name == "csv"
        if not line and name.lower() not in PERSONAL:
            continue
        first = last = i + 1
        inside = tokens[first].group() in "{["
        while inside:  # up to the bracket that closes the value
            last += 1
            inside += (tokens[last].group() in "{[") - (tokens[last].group() in "}]")
        value = tokens[first].group()
        out += [text[done : tokens[first].start()], (_hidden_line if line else _hidden)(value, secret)]
        done, i = tokens[last].end(), last + 1
    return "".join([*out, text[done:]])


def shareable_log(messages: DataFrame, secret: bytes) -> DataFrame:
    """Messages of the five business topics without personal data.

    Logs and metrics stay as they are.  Of sales, customers and inventory, only
    null values and objects are kept (inventory: with a line of ten fields):
    nobody can tell where other payloads name people.  Without ``secret``, a
    stand-in can be neither turned back nor tested against a guess.
    """

    @F.pandas_udf("string")
    def hidden(texts: pd.Series, packed: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else hide_people(t, secret, p) for t, p in zip(texts, packed)], dtype=object)

    open_topics = filter_topics(messages, [LOGS_TOPIC, METRICS_TOPIC])
    parsed = with_payload(filter_topics(messages, [SALES_TOPIC, CUSTOMERS_TOPIC, INVENTORY_TOPIC]))
    packed = F.col("topic") == INVENTORY_TOPIC
    readable = (F.col("_kind") == "object") & (~packed | (F.size(F.split(J.member_string(F.col("_data"), "csv"), ",", -1)) == 10))
    kept = parsed.where(F.col("value").isNull() | readable)
    return open_topics.unionByName(kept.withColumn("value", hidden("_text", packed).cast("binary")).select(*messages.columns))
