"""Documents as token ids in compressed files, in ascending order of their ids.

The files are Parquet tables; each row is a group of range-coded blocks
(``range_coder``) with the index of the documents in it.  Blocks are decoded
independently and checked against their checksums.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.llm.range_coder import decode, encode
from topiclake.llm.words import slices

#: Ids of a group; a longer document is a group of its own.
GROUP_IDS = 1 << 22

_CODED = "count bigint, values binary, shares binary, data binary, sizes array<bigint>, checksums array<bigint>"
_NAMES = ["part", "start", "count", "values", "shares", "data", "sizes", "checksums", "documents", "lengths"]


def write_tokens(
    documents: DataFrame, definition: str, folder: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every whole text, append ``end_id``, and write the ids to a new folder.

    A null or empty text is just ``end_id``.  ``definition`` is a tokenizers JSON text.
    """
    kind = documents.schema[id_column].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from topiclake.llm.tokens import process_encoder

        encoder, part, end = process_encoder(definition), TaskContext.get().partitionId(), np.array([end_id], "<u4")
        owners: list[pa.Array] = []
        waiting: list[np.ndarray] = []
        start = 0

        def group() -> pa.RecordBatch:
            lengths = pa.array([len(ids) + 1 for ids in waiting], pa.int64())
            coded = encode(np.concatenate([x for ids in waiting for x in (ids, end)]))
            as_list = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            columns = [
                pa.array([part], pa.int32()),
                pa.array([start], pa.int64()),
                *(pa.array([coded[name]]) for name in ("count", "values", "shares", "data")),
                *(as_list(pa.array(coded[name], pa.int64())) for name in ("sizes", "checksums")),
                as_list(pa.concat_arrays(owners)),
                as_list(lengths),
            ]
            return pa.RecordBatch.from_arrays(columns, _NAMES)

        for batch in batches:
            for first, stop in slices(batch.column(1), 1 << 23):
                found = encoder.encode(batch.column(1).slice(first, stop - first))
                if waiting and sum(map(len, waiting)) + sum(map(len, found)) > GROUP_IDS:
                    yield group()
                    start += sum(map(len, waiting)) + len(waiting)
                    owners, waiting = [], []
                owners.append(batch.column(0).slice(first, stop - first))
                waiting.extend(found)
        if waiting:
            yield group()

    rows = documents.select(id_column, documents[text_column].cast("string"))
    ordered = rows.repartitionByRange(id_column).sortWithinPartitions(id_column)
    ordered.mapInArrow(write, f"part int, start bigint, {_CODED}, documents array<{kind}>, lengths array<bigint>").write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str, id_column: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """One row per document: id, start, n_tokens, ids_crc32, and its ids array<bigint>.

    ``start`` counts the ids of all documents before it.  The crc32 is that of
    the ids as little-endian unsigned 32-bit integers.  Raises CorruptBlock
    where a block does not have its checksum.
    """
    stored = spark.read.parquet(folder)
    kind = stored.schema["documents"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                group = {name: batch.column(name)[row].as_py() for name in ("count", "values", "shares", "data", "sizes", "checksums")}
                ids = decode(group)
                lengths = batch.column("lengths")[row].values.to_numpy()
                stops = np.cumsum(lengths)
                begins = stops - lengths
                data = memoryview(ids.tobytes())
                columns = {
                    "id": batch.column("documents")[row].values,
                    "part": pa.array(np.full(len(lengths), batch.column("part")[row].as_py(), np.int32)),
                    "start": pa.array(begins + batch.column("start")[row].as_py()),
                    "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begins.tolist(), stops.tolist(), strict=True)], pa.int64()),
                }
                if with_ids:
                    bounds = pa.array(np.concatenate([[0], stops]).astype(np.int32))
                    columns["ids"] = pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int64)))
                yield pa.RecordBatch.from_pydict(columns)

    fields = f"id {kind}, part int, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    found = stored.mapInArrow(read, fields)
    # One row per written file: the ids of all files before it.
    totals = stored.groupBy("part").agg(F.sum("count").alias("count")).orderBy("part").collect()
    before, offsets = 0, []
    for row in totals:
        offsets.append((row["part"], before))
        before += row["count"]
    files = spark.createDataFrame(offsets, "part int, before bigint")
    placed = found.join(F.broadcast(files), "part").withColumn("start", F.col("start") + F.col("before"))
    return placed.drop("part", "before").withColumnRenamed("id", id_column)
