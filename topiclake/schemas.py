"""Topic names, record schemas and the broker row shape."""

from __future__ import annotations

from pyspark.sql import types as T

SALES_TOPIC = "ventas_json"
INVENTORY_TOPIC = "inventario_csv"
CUSTOMERS_TOPIC = "clientes_sql"
LOGS_TOPIC = "logs"
METRICS_TOPIC = "metricas"

# The five business topics, in the order the producer publishes them.
BUSINESS_TOPICS = [SALES_TOPIC, INVENTORY_TOPIC, CUSTOMERS_TOPIC, LOGS_TOPIC, METRICS_TOPIC]
# Topics the sales job subscribes to.
SALES_JOB_TOPICS = [SALES_TOPIC, LOGS_TOPIC, METRICS_TOPIC]

# Record table -> topic it is published to.
TABLE_TOPICS = {
    "ventas": SALES_TOPIC,
    "inventario": INVENTORY_TOPIC,
    "clientes": CUSTOMERS_TOPIC,
    "logs": LOGS_TOPIC,
    "metricas": METRICS_TOPIC,
}

DEFAULT_ARCHIVE_GROUP = "archivador-documentos"

# The row type of Spark's Kafka source.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# The four sale fields the sales job reads.
TYPED_SALE = T.StructType(
    [
        T.StructField("id_transaccion", T.StringType()),
        T.StructField("monto", T.DoubleType()),
        T.StructField("pais", T.StringType()),
        T.StructField("metodo_pago", T.StringType()),
    ]
)

BATCH_METRIC = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("fecha", T.StringType()),
        T.StructField("registros_procesados", T.LongType()),
        T.StructField("tiempo_segundos", T.DoubleType()),
        T.StructField("registros_por_segundo", T.DoubleType()),
    ]
)

# Customer payload members after the id, in payload order.
CUSTOMER_FIELDS = [
    "nombre", "apellido", "correo", "telefono", "direccion", "ciudad", "pais",
    "fecha_registro", "estado",
]

# Names of the ten unnamed values of a packed inventory line, in order.
INVENTORY_FIELDS = [
    "item_id", "product", "quantity", "department", "company", "city", "country",
    "price", "updated_at", "contact",
]

# Expected JSON type of each sale payload member.
SALE_MEMBER_TYPES = {
    "id_transaccion": "string",
    "monto": "number",
    "sucursal": "string",
    "cliente": "string",
    "producto": "string",
    "cantidad": "integer",
    "moneda": "string",
    "pais": "string",
    "metodo_pago": "string",
    "fecha": "string",
    "maquina": "string",
}

GAUGES = ["cpu", "memoria", "disco"]
