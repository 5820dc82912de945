"""The fields that payloads really hold, at any depth, with their types."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.operators.payloads import computed_once, with_payload
from topiclake.sources.tables import stored

#: Levels of nesting that one pass over the payloads looks at.
LEVELS = 4

_CHILDREN = """flatten(transform({nodes}, n -> concat(
    coalesce(transform(map_entries(try_variant_get(n.value, '$', 'map<string,variant>')),
        e -> struct(concat(n.path, '/', replace(replace(e.key, '~', '~0'), '/', '~1')) as path, e.value as value)), array()),
    coalesce(transform(try_variant_get(n.value, '$', 'array<variant>'),
        e -> struct(concat(n.path, '/~') as path, e as value)), array()))))"""

# A number is an integer if it has no fraction and fits a bigint, however it is written.
_TYPES = """array_distinct(transform(
    transform({nodes}, n -> struct(n.path as path, n.value as value, schema_of_variant(n.value) as shape)),
    n -> struct(n.path as path, case
        when n.shape like 'OBJECT%' then 'object'
        when n.shape like 'ARRAY%' then 'array'
        when n.shape = 'STRING' then 'string'
        when n.shape = 'BOOLEAN' then 'boolean'
        when n.shape = 'VOID' then 'null'
        when n.shape = 'BIGINT' then 'integer'
        when n.shape like 'DECIMAL(%,0)' and try_variant_get(n.value, '$', 'bigint') is not null then 'integer'
        when n.shape = 'DOUBLE' and try_variant_get(n.value, '$', 'double') = floor(try_variant_get(n.value, '$', 'double'))
            and try_variant_get(n.value, '$', 'double') >= -9223372036854775808D
            and try_variant_get(n.value, '$', 'double') < 9223372036854775808D then 'integer'
        else 'number' end as type)))"""


def payload_fields(messages: DataFrame, work_dir: str) -> DataFrame:
    """One row per topic, path and type found in strict JSON payloads.

    A path adds ``/name`` for a member (``~`` and ``/`` in names as ``~0`` and
    ``~1``) and ``/~`` for any array element; the whole value has the empty
    path.  A message counts once for each path and type that it holds.

    Nodes stay in the row of their message, so only counts are shuffled.  Each
    path lies at one depth, so levels are counted apart: payloads nested deeper
    than ``LEVELS`` go on, from a stored table, in further passes.
    """
    parsed = with_payload(messages).where(F.col("_data").isNotNull())
    rows = parsed.select("topic", "timestamp", F.array(F.struct(F.lit("").alias("path"), F.col("_data").alias("value"))).alias("level0"))
    passes = []
    while True:
        for depth in range(LEVELS):
            rows = computed_once(rows, f"level{depth + 1}", F.expr(_CHILDREN.format(nodes=f"level{depth}")))
        found = [F.expr(_TYPES.format(nodes=f"level{depth}")) for depth in range(LEVELS)]
        deeper = F.expr(f"if(size(level{LEVELS}) > 0, array(named_struct('path', cast(null as string), 'type', 'deeper')), array())")
        each = rows.select("topic", "timestamp", F.inline(F.concat(*found, deeper)))
        counted = each.groupBy("topic", "path", "type").agg(
            F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")
        )
        counted = stored(counted, os.path.join(work_dir, f"fields-{len(passes)}"))
        passes.append(counted.where("path is not null"))
        if counted.where("path is null").isEmpty():
            break
        rest = rows.where(F.size(f"level{LEVELS}") > 0).select("topic", "timestamp", F.col(f"level{LEVELS}").alias("level0"))
        rows = stored(rest, os.path.join(work_dir, f"deeper-{len(passes)}"))
    fields = passes[0]
    for more in passes[1:]:
        fields = fields.unionByName(more)
    totals = passes[0].where("path = ''").groupBy("topic").agg(F.sum("messages").alias("total"))
    return fields.join(totals, "topic").select(
        "topic", "path", "type", "messages", (F.col("messages") / F.col("total")).alias("share"), "first_time", "last_time"
    )
