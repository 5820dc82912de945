"""Reproducible synthetic record tables and feeds at any size.

Every value is a function of (seed, field, row id) through an MD5-based
draw, so the same seed gives the same rows however the job is partitioned,
and ``spark.range(n)`` spreads the work over the cluster.  The word lists
below are this library's own.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.operators.encode import json_value
from topiclake.operators.inventory import inventory_line
from topiclake.schemas import (
    CUSTOMERS_TOPIC,
    INVENTORY_TOPIC,
    LOGS_TOPIC,
    METRICS_TOPIC,
    SALES_TOPIC,
)

# Word lists used by the generators.
FIRST_NAMES = ["Ana", "Luis", "Marta", "Jorge", "Lucía", "Diego", "Elena", "Pablo", "Sofía", "Andrés"]
LAST_NAMES = ["García", "López", "Martínez", "Hernández", "Pérez", "Sánchez", "Ramírez", "Torres", "Flores", "Rivera"]
CITIES = ["Monterrey", "Guadalajara", "Puebla", "Mérida", "Querétaro", "Toluca", "León", "Oaxaca"]
COUNTRIES = ["México", "Colombia", "Perú", "Chile", "Argentina", "España"]
PRODUCTS = ["Silla", "Mesa", "Lámpara", "Teclado", "Mochila", "Reloj", "Taza", "Cuaderno"]
PRODUCT_STYLES = ["Moderno", "Clásico", "Compacto", "Ergonómico"]
MATERIALS = ["Madera", "Metal", "Vidrio", "Algodón"]
DEPARTMENTS = ["Hogar", "Oficina", "Electrónica", "Deportes", "Jardín"]
COMPANIES = ["Grupo Norte", "Comercial del Valle", "Industrias Sur", "Distribuidora Centro"]
STREETS = ["Calle", "Avenida", "Boulevard", "Callejón"]
MAIL_DOMAINS = ["correo.example", "buzon.example"]
# Payment methods, machine labels, customer statuses, log levels and services
# as the producer publishes them.
PAYMENT_METHODS = ["tarjeta", "efectivo", "paypal", "transferencia"]
MACHINES = ["kafka1", "kafka2", "kafka3"]
STATUSES = ["ACTIVO", "INACTIVO"]
LEVELS = ["INFO", "WARN", "ERROR"]
SERVICES = ["API", "AUTH", "DB"]
FILLER = ["lorem", "ipsum", "dolor", "sit", "amet", "consectetur", "adipiscing", "elit", "sed", "do"]

DAY_MS = 86_400_000


def draw(seed: int, field: str, row_id: Column) -> Column:
    """Unsigned 32-bit draw from md5("<seed>:<field>:<id>"), independent of partitioning."""
    text = F.concat(F.lit(f"{seed}:{field}:"), row_id.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def unit(seed: int, field: str, row_id: Column) -> Column:
    """Uniform draw in [0, 1)."""
    return draw(seed, field, row_id) / F.lit(4_294_967_296.0)


def pick(values: list[str], seed: int, field: str, row_id: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(draw(seed, field, row_id), F.lit(len(values))) + 1).cast("int"))


def int_between(lo: int, hi: int, seed: int, field: str, row_id: Column) -> Column:
    return (F.lit(lo) + F.pmod(draw(seed, field, row_id), F.lit(hi - lo + 1))).cast("int")


def uuid_v4(seed: int, field: str, row_id: Column) -> Column:
    """A version-4-shaped UUID from the full 128-bit digest (no 32-bit collisions)."""
    h = F.md5(F.concat(F.lit(f"{seed}:{field}:"), row_id.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.pmod(F.conv(F.substring(h, 17, 1), 16, 10).cast("int"), F.lit(4)) + 1), 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def _recent(now_ms: int, span_ms: int, seed: int, field: str, row_id: Column) -> Column:
    offset = F.floor(unit(seed, field, row_id) * F.lit(span_ms)).cast("long")
    return F.timestamp_millis(F.lit(now_ms) - offset)


def _now_ms(now: datetime | None) -> int:
    t = now or datetime.now(timezone.utc)
    return int(t.timestamp() * 1000)


def _person(seed: int, prefix: str, rid: Column) -> Column:
    return F.concat_ws(" ", pick(FIRST_NAMES, seed, f"{prefix}_first", rid), pick(LAST_NAMES, seed, f"{prefix}_last", rid))


def generate_sales(spark: SparkSession, n: int, seed: int = 42, now: datetime | None = None, keep_id: bool = False) -> DataFrame:
    """Sales: id, amount 1-1000 (cents), branch, customer, product, quantity 1-20, MXN,
    country, payment method, a time in the last 30 days, machine label."""
    rid = F.col("id")
    now_ms = _now_ms(now)
    return spark.range(n).select(
        *([rid] if keep_id else []),
        uuid_v4(seed, "id_transaccion", rid).alias("id_transaccion"),
        F.round(F.lit(1.0) + unit(seed, "monto", rid) * F.lit(999.0), 2).alias("monto"),
        pick(CITIES, seed, "sucursal", rid).alias("sucursal"),
        _person(seed, "cliente", rid).alias("cliente"),
        F.concat_ws(
            " ",
            pick(PRODUCTS, seed, "producto", rid),
            pick(PRODUCT_STYLES, seed, "estilo", rid),
            F.lit("de"),
            pick(MATERIALS, seed, "material", rid),
        ).alias("producto"),
        int_between(1, 20, seed, "cantidad", rid).alias("cantidad"),
        F.lit("MXN").alias("moneda"),
        pick(COUNTRIES, seed, "pais", rid).alias("pais"),
        pick(PAYMENT_METHODS, seed, "metodo_pago", rid).alias("metodo_pago"),
        _recent(now_ms, 30 * DAY_MS, seed, "fecha", rid).alias("fecha"),
        pick(MACHINES, seed, "maquina", rid).alias("maquina"),
    )


def generate_inventory(spark: SparkSession, n: int, seed: int = 42, now: datetime | None = None, keep_id: bool = False) -> DataFrame:
    """Inventory snapshots with the ten packed columns."""
    rid = F.col("id")
    now_ms = _now_ms(now)
    return spark.range(n).select(
        *([rid] if keep_id else []),
        uuid_v4(seed, "item_id", rid).alias("item_id"),
        F.concat_ws(" ", pick(PRODUCTS, seed, "product", rid), pick(MATERIALS, seed, "material", rid)).alias("product"),
        int_between(1, 100, seed, "quantity", rid).alias("quantity"),
        pick(DEPARTMENTS, seed, "department", rid).alias("department"),
        pick(COMPANIES, seed, "company", rid).alias("company"),
        pick(CITIES, seed, "city", rid).alias("city"),
        pick(COUNTRIES, seed, "country", rid).alias("country"),
        (F.lit(1.0) + unit(seed, "price", rid) * F.lit(999.0)).alias("price"),
        _recent(now_ms, DAY_MS, seed, "updated_at", rid).alias("updated_at"),
        _person(seed, "contact", rid).alias("contact"),
    )


def generate_customers(spark: SparkSession, n: int, seed: int = 42, now: datetime | None = None, keep_id: bool = False) -> DataFrame:
    """Customers: id, names, email and phone drawn independently, address, place, a
    registration time within the last year, status."""
    rid = F.col("id")
    now_ms = _now_ms(now)
    first = pick(FIRST_NAMES, seed, "nombre", rid)
    last = pick(LAST_NAMES, seed, "apellido", rid)
    mail_user = F.concat(
        F.lower(pick(FIRST_NAMES, seed, "correo_nombre", rid)), F.lit("."), draw(seed, "correo_num", rid) % 10_000
    )
    phone = F.format_string(
        "(%03d) %03d-%04d",
        int_between(200, 999, seed, "tel_a", rid),
        int_between(200, 999, seed, "tel_b", rid),
        int_between(0, 9999, seed, "tel_c", rid),
    )
    return spark.range(n).select(
        *([rid] if keep_id else []),
        uuid_v4(seed, "id_cliente", rid).alias("id_cliente"),
        first.alias("nombre"),
        last.alias("apellido"),
        F.concat(mail_user, F.lit("@"), pick(MAIL_DOMAINS, seed, "dominio", rid)).alias("correo"),
        phone.alias("telefono"),
        F.concat_ws(
            " ", pick(STREETS, seed, "calle", rid), pick(LAST_NAMES, seed, "calle_nombre", rid),
            int_between(1, 9999, seed, "numero", rid).cast("string"),
        ).alias("direccion"),
        pick(CITIES, seed, "ciudad", rid).alias("ciudad"),
        pick(COUNTRIES, seed, "pais", rid).alias("pais"),
        _recent(now_ms, 365 * DAY_MS, seed, "fecha_registro", rid).alias("fecha_registro"),
        pick(STATUSES, seed, "estado", rid).alias("estado"),
    )


def generate_logs(spark: SparkSession, n: int, seed: int = 42, now: datetime | None = None, keep_id: bool = False) -> DataFrame:
    """Log records: time, level, service and a filler sentence of 3-12 words."""
    rid = F.col("id")
    now_ms = _now_ms(now)
    length = int_between(3, 12, seed, "largo", rid)
    words = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.element_at(
            F.array(*[F.lit(w) for w in FILLER]),
            (F.pmod(F.xxhash64(F.lit(seed), rid, i), F.lit(len(FILLER))) + 1).cast("int"),
        ),
    )
    return spark.range(n).select(
        *([rid] if keep_id else []),
        F.timestamp_millis(F.lit(now_ms)).alias("timestamp"),
        pick(LEVELS, seed, "nivel", rid).alias("nivel"),
        pick(SERVICES, seed, "servicio", rid).alias("servicio"),
        F.concat(F.array_join(words, " "), F.lit(".")).alias("mensaje"),
    )


def generate_host_metrics(spark: SparkSession, n: int, seed: int = 42, now: datetime | None = None, keep_id: bool = False) -> DataFrame:
    """Gauge readings: CPU, memory and disk in [0, 100) and the reading time."""
    rid = F.col("id")
    now_ms = _now_ms(now)
    return spark.range(n).select(
        *([rid] if keep_id else []),
        (unit(seed, "cpu", rid) * F.lit(100.0)).alias("cpu"),
        (unit(seed, "memoria", rid) * F.lit(100.0)).alias("memoria"),
        (unit(seed, "disco", rid) * F.lit(100.0)).alias("disco"),
        F.timestamp_millis(F.lit(now_ms)).alias("timestamp"),
    )


def generate_feed(
    spark: SparkSession, per_topic: int, round_size: int = 1000, seed: int = 42, now: datetime | None = None
) -> DataFrame:
    """The producer's feed: ``per_topic`` records of each of the five topics as keyed JSON.

    Columns: topic, key (seeded UUID text, unrelated to the record), value
    (UTF-8 JSON; inventory as {"csv": line}), round (1-based publishing
    round of ``round_size`` records per topic; the last may be short).
    """
    makers = [
        (SALES_TOPIC, generate_sales),
        (INVENTORY_TOPIC, generate_inventory),
        (CUSTOMERS_TOPIC, generate_customers),
        (LOGS_TOPIC, generate_logs),
        (METRICS_TOPIC, generate_host_metrics),
    ]
    feed = None
    for topic, make in makers:
        records = make(spark, per_topic, seed, now, keep_id=True)
        payload = records.drop("id")
        if topic == INVENTORY_TOPIC:
            value = F.to_json(F.struct(inventory_line(payload).alias("csv")))
        else:
            value = json_value(payload)
        frame = records.select(
            F.lit(topic).alias("topic"),
            uuid_v4(seed, f"key:{topic}", F.col("id")).cast("binary").alias("key"),
            value.cast("binary").alias("value"),
            (F.floor(F.col("id") / F.lit(round_size)) + 1).cast("long").alias("round"),
        )
        feed = frame if feed is None else feed.unionByName(frame)
    return feed
