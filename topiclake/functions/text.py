"""Byte and text expressions: UTF-8 decoding, byte counts and text keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

REPLACEMENT = "�"


def decode_utf8(value: Column) -> Column:
    """Bytes -> text, each maximal ill-formed UTF-8 subsequence becoming U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    return F.is_valid_utf8(value.cast("string"))


def byte_length(value: Column) -> Column:
    return F.octet_length(value).cast("long")


def bad_utf8_sequences(value: Column) -> Column:
    """Number of maximal ill-formed UTF-8 subsequences in a binary value.

    Each one becomes one U+FFFD when decoded, so the count is the number of
    U+FFFD in the decoded text less those already present as the well-formed
    bytes EF BF BD.  The hex form is spaced per byte so a match can only start
    on a byte boundary.
    """
    decoded = decode_utf8(value)
    replaced = F.length(decoded) - F.length(F.replace(decoded, F.lit(REPLACEMENT), F.lit("")))
    spaced = F.regexp_replace(F.hex(value), "(..)", "$1 ")
    literal = F.regexp_count(spaced, F.lit("EF BF BD "))
    return (replaced - literal).cast("long")


def strip_ws(text: Column) -> Column:
    """Remove surrounding Unicode white space, no-break spaces included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def trim_upper(text: Column) -> Column:
    return F.upper(strip_ws(text))


def normalize_label(value: str | None) -> str | None:
    """Surrounding white space removed, Unicode NFC, lower case."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value.strip()).lower()


def normalize_name(value: str | None) -> str | None:
    """As normalize_label, with inner runs of white space made one space."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", " ".join(value.split())).lower()


@pandas_udf(T.StringType())
def _label_udf(values: pd.Series) -> pd.Series:
    return values.map(normalize_label, na_action="ignore")


@pandas_udf(T.StringType())
def _name_udf(values: pd.Series) -> pd.Series:
    return values.map(normalize_name, na_action="ignore")


_NORMALIZERS = {"label": _label_udf, "name": _name_udf}


def normalized(col: str, kind: str = "label") -> Column:
    """Normalized text of ``col`` computed row by row (for frames already reduced
    to one row per spelling, such as a pre-aggregated report)."""
    return _NORMALIZERS[kind](F.col(col))


def with_normalized(df: DataFrame, src: str, dst: str, kind: str = "label") -> DataFrame:
    """Add column ``dst`` holding the normalized form of text column ``src``.

    Unicode normalization has no built-in Spark expression, so it runs as an
    Arrow-batched pandas UDF -- but only over the distinct values of ``src``
    (country, branch and method names repeat heavily), and the result is
    joined back.  Adaptive execution broadcasts the small value map when its
    measured size allows and falls back to a shuffle join otherwise.
    """
    udf = _NORMALIZERS[kind]
    values = df.select(F.col(src).alias("_raw")).where(F.col("_raw").isNotNull()).distinct()
    mapping = values.select("_raw", udf(F.col("_raw")).alias("_norm"))
    joined = df.join(mapping, df[src] == mapping["_raw"], "left")
    return joined.drop("_raw").withColumnRenamed("_norm", dst)
