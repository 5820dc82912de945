"""Record tables at many times their size, and their feed, to load-test a publisher.

Everything new is derived from the seed and the record itself, never from where
a row happens to be processed, so the same input gives the same output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named_uuid(*parts: Column) -> Column:
    """The text of a version-4 UUID that follows from its parts (taken as text; a null is no text)."""
    texts = [F.coalesce(F.concat(F.length(part.cast("string")), F.lit(":"), part.cast("string")), F.lit("-")) for part in parts]
    digest = F.sha2(F.concat(*texts).cast("binary"), 256)
    piece = lambda start, size: F.substring(digest, start, size)
    variant = F.substring(F.lit("89ab"), F.ascii(piece(17, 1)) % 4 + 1, F.lit(1))
    last = F.concat(variant, piece(18, 3))
    return F.concat_ws("-", piece(1, 8), piece(9, 4), F.concat(F.lit("4"), piece(14, 3)), last, piece(21, 12))


def enlarge(records: DataFrame, name: str, factor: int, seed: int, id_column: str | None = None) -> DataFrame:
    """Every row ``factor`` times, as ``copy`` 1 to ``factor``, with a distinct ``message_key`` for each.

    An id becomes a new one for each pair of id and copy, so ids that repeat in
    the table repeat in every copy.  Equal rows are counted and numbered, which
    gives them different keys however the table is split.
    """
    columns = records.columns
    counted = records.groupBy(*columns).agg(F.count("*").alias("_rows"))
    numbered = counted.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_rows"))).alias("_row"))
    copies = numbered.select("*", F.explode(F.sequence(F.lit(1), F.lit(factor))).alias("copy"))
    key = named_uuid(F.lit(seed), F.lit("key"), F.lit(name), F.col("copy"), F.col("_row"), *map(F.col, columns))
    made = copies.withColumn("message_key", key)
    if id_column:
        new_id = named_uuid(F.lit(seed), F.lit("id"), F.lit(name), F.col("copy"), F.col(id_column))
        made = made.withColumn(id_column, F.when(F.col(id_column).isNotNull(), new_id))
    return made.select(*columns, "copy", "message_key")
