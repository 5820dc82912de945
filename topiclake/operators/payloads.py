"""Decoding, filtering, parsing and typed extraction of message payloads.

All functions take envelope rows (key, value, topic, partition, offset,
timestamp, timestampType) and are stateless, so they work unchanged on
streams.  The payload is decoded and parsed once, into the helper columns
``_text`` (UTF-8 text, ill-formed bytes as U+FFFD), ``_data`` (the strict JSON
value as a VARIANT, or null) and ``_kind`` (its JSON kind).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclake.functions import jsonvalue as J
from topiclake.functions.text import decode_utf8
from topiclake.functions.timefmt import parse_iso
from topiclake.schemas import (
    CUSTOMER_FIELDS,
    CUSTOMERS_TOPIC,
    INVENTORY_TOPIC,
    LOGS_TOPIC,
    METRICS_TOPIC,
    SALES_TOPIC,
    TYPED_SALE,
)

POSITION = ["topic", "partition", "offset"]


def filter_topic(df: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic: exact, case-sensitive match, no trimming."""
    return df.where(F.col("topic") == F.lit(topic))


def filter_topics(df: DataFrame, topics: list[str]) -> DataFrame:
    return df.where(F.col("topic").isin(list(topics)))


def decode_payload(df: DataFrame) -> DataFrame:
    """(topic, partition, offset, value_text): value bytes as UTF-8 text."""
    return df.select(*POSITION, decode_utf8(F.col("value")).alias("value_text"))


def computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated exactly once per row.

    Catalyst inlines a projected expression into every later reference and
    into filters pushed below the projection, so an expensive expression
    used several times would run several times.  Producing it from a
    one-element generator makes it an opaque attribute instead: later
    filters and projections read the value rather than recompute it.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def with_payload(df: DataFrame) -> DataFrame:
    """Add ``_text``, ``_data`` (strict JSON or null) and ``_kind``.

    The payload is decoded once and parsed once per row, however many
    members, checks and filters are later derived from it.
    """
    text = df.withColumn("_text", decode_utf8(F.col("value")))
    wrapped = computed_once(text, "_wrapped", J.wrapped_for_strict_check(F.col("_text")))
    parsed = computed_once(wrapped, "_data", J.strict_from_wrapped(F.col("_text"), F.col("_wrapped")))
    parsed = parsed.drop("_wrapped")
    return parsed.withColumn("_kind", J.json_kind(F.col("_text"), F.col("_data")))


def objects_only(df: DataFrame) -> DataFrame:
    """Rows whose payload is exactly one strict JSON object."""
    return with_payload(df).where(F.col("_kind") == "object")


def parse_or_raw(df: DataFrame) -> DataFrame:
    """(topic, partition, offset, data, raw): strict JSON value, else the text."""
    p = with_payload(df)
    return p.select(
        *POSITION,
        F.col("_data").alias("data"),
        F.when(F.col("_data").isNull(), F.col("_text")).alias("raw"),
    )


def archive_rows(df: DataFrame, inserted_at: Column | None = None) -> DataFrame:
    """Archive documents: log position, parsed payload or raw text, insertion time."""
    p = with_payload(df)
    when = inserted_at if inserted_at is not None else F.current_timestamp()
    return p.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("_data").alias("data"),
        F.when(F.col("_data").isNull(), F.col("_text")).alias("raw"),
        when.alias("fechaInsercion"),
    )


# ---------------------------------------------------------------- sales


def typed_sales(df: DataFrame, keep_position: bool = True) -> DataFrame:
    """The sales job's reading: four fields parsed leniently, one row per message.

    Malformed, null and non-object payloads give all-null rows; nothing is
    trimmed or deduplicated.
    """
    s = df.select(
        "partition",
        "offset",
        J.lenient_struct(decode_utf8(F.col("value")), TYPED_SALE).alias("_s"),
    )
    cols = [F.col(f"_s.{f.name}").alias(f.name) for f in TYPED_SALE.fields]
    if keep_position:
        return s.select("partition", "offset", *cols)
    return s.select(*cols)


def typed_sales_from_objects(p: DataFrame) -> DataFrame:
    """The sales job's four columns for rows already known to be JSON objects."""
    s = p.select("partition", "offset", J.lenient_struct(F.col("_text"), TYPED_SALE).alias("_s"))
    return s.select("partition", "offset", *[F.col(f"_s.{f.name}").alias(f.name) for f in TYPED_SALE.fields])


def sale_checks(p: DataFrame) -> DataFrame:
    """Add ``_reason``: the first failed sale check, null for a valid sale.

    Checks in order: null_value, not_json, not_object, bad_id, bad_amount.
    Expects the columns of ``with_payload``.
    """
    data = F.col("_data")
    id_type = J.member_type(data, "id_transaccion")
    amount_type = J.member_type(data, "monto")
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(data.isNull(), "not_json")
        .when(F.col("_kind") != "object", "not_object")
        .when(id_type != "string", "bad_id")
        .when(~J.is_number_type(amount_type), "bad_amount")
    )
    return p.withColumn("_reason", reason)


def sales_quarantine(df: DataFrame) -> DataFrame:
    """Sale messages that are not valid sales, with the first reason and raw text."""
    p = sale_checks(with_payload(filter_topic(df, SALES_TOPIC)))
    return p.where(F.col("_reason").isNotNull()).select(
        "partition", "offset", F.col("_reason").alias("reason"), F.col("_text").alias("raw")
    )


def valid_sales(df: DataFrame) -> DataFrame:
    """Valid sale messages with their members read by JSON type.

    Columns: partition, offset, timestamp, id_transaccion, monto, cantidad,
    pais, metodo_pago, sucursal, cliente, producto, fecha (text), maquina, moneda.
    """
    p = sale_checks(with_payload(filter_topic(df, SALES_TOPIC))).where(F.col("_reason").isNull())
    data = F.col("_data")
    return p.select(
        "partition",
        "offset",
        "timestamp",
        J.member_string(data, "id_transaccion").alias("id_transaccion"),
        J.member_double(data, "monto").alias("monto"),
        J.member_double(data, "cantidad").alias("cantidad"),
        *[
            J.member_string(data, name).alias(name)
            for name in ["pais", "metodo_pago", "sucursal", "cliente", "producto", "fecha", "maquina", "moneda"]
        ],
    )


# ---------------------------------------------------------------- other topics


def extract_customers(df: DataFrame) -> DataFrame:
    """Typed customer rows from strict JSON objects of the customers topic."""
    return customers_from_objects(objects_only(filter_topic(df, CUSTOMERS_TOPIC)))


def customers_from_objects(p: DataFrame) -> DataFrame:
    """Customer columns of rows already parsed as objects (``with_payload``)."""
    data = F.col("_data")
    cols = [J.member_string(data, "id_cliente").alias("id_cliente")]
    for name in CUSTOMER_FIELDS:
        if name == "fecha_registro":
            cols.append(parse_iso(J.member_string(data, name)).alias(name))
        else:
            cols.append(J.member_string(data, name).alias(name))
    return p.select("partition", "offset", "timestamp", *cols)


def extract_app_logs(df: DataFrame) -> DataFrame:
    """Typed log rows from strict JSON objects of the logs topic."""
    return app_logs_from_objects(objects_only(filter_topic(df, LOGS_TOPIC)))


def app_logs_from_objects(p: DataFrame) -> DataFrame:
    data = F.col("_data")
    return p.select(
        "partition",
        "offset",
        "timestamp",
        parse_iso(J.member_string(data, "timestamp")).alias("log_time"),
        J.member_string(data, "nivel").alias("nivel"),
        J.member_string(data, "servicio").alias("servicio"),
        J.member_string(data, "mensaje").alias("mensaje"),
    )


def extract_host_metrics(df: DataFrame) -> DataFrame:
    """Typed gauge rows from strict JSON objects of the metrics topic."""
    return host_metrics_from_objects(objects_only(filter_topic(df, METRICS_TOPIC)))


def host_metrics_from_objects(p: DataFrame) -> DataFrame:
    data = F.col("_data")
    return p.select(
        "partition",
        "offset",
        "timestamp",
        parse_iso(J.member_string(data, "timestamp")).alias("reading_time"),
        J.member_double(data, "cpu").alias("cpu"),
        J.member_double(data, "memoria").alias("memoria"),
        J.member_double(data, "disco").alias("disco"),
    )


_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def csv_lines(df: DataFrame) -> DataFrame:
    """Inventory messages holding an object with a string ``csv`` member, split on commas."""
    return csv_lines_from_objects(objects_only(filter_topic(df, INVENTORY_TOPIC)))


def csv_lines_from_objects(p: DataFrame) -> DataFrame:
    line = J.member_string(F.col("_data"), "csv")
    return p.select(
        "topic", "partition", "offset", "timestamp", "value", "_text",
        line.alias("_line"),
        F.split(line, ",", -1).alias("_fields"),
    )


def unpack_inventory_csv(df: DataFrame) -> DataFrame:
    """Typed inventory rows from packed lines of exactly ten fields."""
    return inventory_from_lines(csv_lines(df))


def inventory_from_lines(lines: DataFrame) -> DataFrame:
    lines = lines.where(F.size("_fields") == 10)
    f = [F.col("_fields")[i] for i in range(10)]
    qty, price, updated = f[2], f[7], f[8]
    price_num = F.expr("try_cast(_fields[7] as double)")
    return lines.select(
        "partition",
        "offset",
        f[0].alias("item_id"),
        f[1].alias("product"),
        F.when(qty.rlike(_INT_TEXT), F.expr("try_cast(_fields[2] as int)")).alias("quantity"),
        f[3].alias("department"),
        f[4].alias("company"),
        f[5].alias("city"),
        f[6].alias("country"),
        F.when(
            price.rlike(_DECIMAL_TEXT) & ~F.isnan(price_num) & (F.abs(price_num) < F.lit(float("inf"))),
            price_num,
        ).alias("price"),
        parse_iso(updated).alias("updated_at"),
        f[9].alias("contact"),
    )

