"""Exact top-k search by inner product over an impact-ordered index.

Components are whole numbers, floor(scale * x).  The index holds blocks of
vectors; a block's postings (vector, dimension, value) are ordered by impact,
the number of bits of |value|.  Queries take the segments of equal impact from
the highest down and add up scores.  A query stops as soon as what the lower
segments can still add proves which vectors cannot be among the best; the
others are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclake.llm.staging import Staging

BLOCK_VECTORS = 8192
QUERIES_AT_ONCE = 256
_PARTS = 64  # of the index; every query block meets every part


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _blocks(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and whole-number components, in blocks of vectors of one size."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(size: int) -> tuple[np.ndarray, np.ndarray]:
        ids, vectors = zip(*waiting.pop(size), strict=True)
        return np.concatenate(ids), np.concatenate(vectors)

    for batch in batches:
        ids, vectors = batch.column(0).to_numpy(), batch.column(1)
        sizes = np.diff(vectors.offsets.to_numpy())
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        begins = np.cumsum(sizes) - sizes
        for size in np.unique(sizes[sizes > 0]).tolist():
            rows = np.flatnonzero(sizes == size)
            whole = np.floor(scale * flat[begins[rows][:, None] + np.arange(size)]).astype(np.int64)
            for start in range(0, len(rows), BLOCK_VECTORS):
                waiting.setdefault(size, []).append((ids[rows[start : start + BLOCK_VECTORS]], whole[start : start + BLOCK_VECTORS]))
                if sum(len(own) for own, _ in waiting[size]) >= BLOCK_VECTORS:
                    yield merged(size)
    for size in list(waiting):
        yield merged(size)


def _index_block(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Postings (places in the flat block) by falling impact, and each segment's impact and end."""
    impact = np.frexp(np.abs(vectors).ravel().astype(np.float64))[1]
    order = np.argsort(-impact, kind="stable").astype(np.int32)
    levels, counts = np.unique(-impact, return_counts=True)
    return order, np.stack([-levels, np.cumsum(counts)])


def _best(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, segments: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its id, the k best ids of the block besides its own, and their exact scores."""
    scores = np.where(query_ids[:, None] == ids[None, :], -np.inf, 0.0)
    size, active, start = np.abs(queries).sum(axis=1), np.arange(len(queries)), 0
    for impact, stop in segments.T.tolist():
        segment = np.zeros(vectors.size)
        segment[order[start:stop]] = vectors.ravel()[order[start:stop]]
        scores[active] += queries[active].astype(np.float64) @ segment.reshape(vectors.shape).T
        start = stop
        # Values not yet seen are below 2 ** (impact - 1).
        left = size[active] * max(2 ** (impact - 1) - 1, 0) if stop < vectors.size else np.zeros(len(active))
        place = max(len(ids) - k, 0)
        least = np.partition(scores[active], place, axis=1)[:, place] - 2 * left
        possible = (scores[active] >= least[:, None]) & (scores[active] > -np.inf)
        done = (possible.sum(axis=1) <= max(k, len(ids) // 64)) | (stop == vectors.size)
        for row in np.flatnonzero(done).tolist():
            at = np.flatnonzero(possible[row])
            exact = vectors[at] @ queries[active[row]]
            first = np.lexsort((ids[at], -exact))[:k]
            yield int(query_ids[active[row]]), ids[at][first], exact[first]
        active = active[~done]
        if not len(active):
            break


def top_vectors(
    queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(query_id, rank, id, score): for each query row the k vectors with the highest inner product.

    Equal scores go by the smaller id.  A vector is never its own result (by
    id).  Vectors that are null, empty, or hold nulls or non-finite numbers take
    no part, nor do vectors of another size than the query's.
    """
    staging = Staging(vectors.sparkSession, "vector-search")

    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))
        return rows.repartition(max(1, math.ceil(rows.count() / BLOCK_VECTORS)), "id")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _blocks(batches, scale):
            order, segments = _index_block(rows)
            columns = [rows.shape[1], ids.astype(np.int64).tobytes(), rows.tobytes(), order.tobytes(), segments.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in columns], ["size", "ids", "vectors", "order", "segments"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _blocks(batches, scale):
            columns = [rows.shape[1], ids.astype(np.int64).tobytes(), rows.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in columns], ["size", "query_ids", "queries"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                read = lambda name, kind=np.int64: np.frombuffer(batch.column(name)[row].as_buffer(), kind)  # noqa: B023
                size = batch.column("size")[row].as_py()
                ids, rows = read("ids"), read("vectors").reshape(-1, size)
                order, segments = read("order", np.int32), read("segments").reshape(2, -1)
                asked_ids, asked = read("query_ids"), read("queries").reshape(-1, size)
                for start in range(0, len(asked), QUERIES_AT_ONCE):
                    part = slice(start, start + QUERIES_AT_ONCE)
                    found = list(_best(asked_ids[part], asked[part], ids, rows, order, segments, k))
                    columns = [np.repeat([q for q, _, _ in found], [len(own) for _, own, _ in found])]
                    columns += [np.concatenate([one[i] for one in found]) for i in (1, 2)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])

    index = usable(vectors).mapInArrow(build, "size bigint, ids binary, vectors binary, order binary, segments binary")
    index = staging.keep(index.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(_PARTS))))
    asked = staging.keep(usable(queries).mapInArrow(gather, "size bigint, query_ids binary, queries binary"))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(_PARTS - 1).cast("bigint"))))
    met = index.join(asked, ["part", "size"]).mapInArrow(search, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    best = met.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_column), "score")
