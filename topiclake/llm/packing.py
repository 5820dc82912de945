"""Packing documents into training sequences of a fixed number of tokens.

Pieces of equal length are interchangeable, so the packing is planned on the
histogram of lengths (at most ``capacity`` rows, whatever the data's size).
The best-fit-decreasing plan and one of least-waste fillings come first; while
the better one has more sequences than the tokens need, a branch and bound
search over fillings looks for a plan with fewer.  Spark then gives every piece
its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclake.llm.staging import Staging
from topiclake.llm.words import slices

#: Branches of one search; beyond them the best filling found so far is used.
MOST_BRANCHES = 20_000

#: Steps of the search for a plan with fewer sequences; beyond them the best plan found so far is used.
MOST_STEPS = 300_000

Patterns = list[tuple[int, list[int]]]


def best_filling(room: int, lengths: list[int], counts: dict[int, int]) -> list[int]:
    """The lengths, longest first, that fill ``room`` with least waste.

    Longer pieces are tried first, so the first filling found is the best-fit
    one and, of fillings with equal waste, the one of fewer and longer pieces
    wins; those it dominates are not visited.  A branch ends when even all
    pieces still allowed in it could not beat the best filling so far.
    """
    best: list[int] = []
    most = branches = 0
    rest = [0] * (len(lengths) + 1)
    for i in range(len(lengths) - 1, -1, -1):
        rest[i] = rest[i + 1] + lengths[i] * counts[lengths[i]]
    stack: list[tuple[int, int, tuple[int, ...]]] = [(0, 0, ())]
    while stack and most < room and branches < MOST_BRANCHES:
        start, used, chosen = stack.pop()
        branches += 1
        if used > most:
            best, most = list(chosen), used
        while start < len(lengths) and lengths[start] > room - used:
            start += 1
        if start == len(lengths) or used + min(rest[start], room - used) <= most:
            continue
        length = lengths[start]
        stack.append((start + 1, used, chosen))
        if chosen.count(length) < counts[length]:
            stack.append((start, used + length, (*chosen, length)))
    return best


def best_fit_decreasing(histogram: dict[int, int], capacity: int) -> Patterns:
    """Every piece, longest first, goes where it leaves least room; equal sequences are filled together."""
    rooms: list[int] = []
    filled: dict[int, Patterns] = {}

    def put(room: int, times: int, pattern: list[int]) -> None:
        if times and room not in filled:
            insort(rooms, room)
        if times:
            filled.setdefault(room, []).append((times, pattern))

    for length in sorted(histogram, reverse=True):
        count = histogram[length]
        while count:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                times, pattern = filled[room].pop()
                if not filled[room]:
                    del filled[room], rooms[at]
            else:
                room, times, pattern = capacity, max(1, count // (capacity // length)), []
            uses = min(room // length, count)
            full = min(times, count // uses)
            put(room - uses * length, full, [*pattern, *[length] * uses])
            put(room, times - full, pattern)
            count -= full * uses
    return [entry for entries in filled.values() for entry in entries]


def _choices(counts: dict[int, int], capacity: int, waste: int) -> Iterator[tuple[int, list[int]] | None]:
    """(times, pattern) for the longest piece, wasting at most ``waste`` in all; None for a step without one.

    Only fillings that no remaining piece could be added to are visited.
    """
    longest = max(length for length, count in counts.items() if count)
    lengths = sorted((length for length, count in counts.items() if count), reverse=True)
    rest = [0] * (len(lengths) + 1)
    for i in range(len(lengths) - 1, -1, -1):
        rest[i] = rest[i + 1] + lengths[i] * counts[lengths[i]]
    stack: list[tuple[int, int, list[int]]] = [(0, capacity - longest, [longest])]
    while stack:
        yield None
        start, room, pattern = stack.pop()
        while start < len(lengths) and lengths[start] > room:
            start += 1
        if room - rest[start] > waste:
            continue
        if start < len(lengths):
            stack.append((start + 1, room, pattern))
            if pattern.count(lengths[start]) < counts[lengths[start]]:
                stack.append((start, room - lengths[start], [*pattern, lengths[start]]))
        elif room <= waste and not any(x <= room and pattern.count(x) < counts[x] for x in lengths):
            times = min(counts[x] // pattern.count(x) for x in set(pattern))
            for fewer in range(min(times, waste // room) if room else times, 0, -1):
                yield fewer, pattern


def search(histogram: dict[int, int], capacity: int, most: int) -> Patterns | None:
    """A plan of at most ``most`` sequences, or None if there is none or the steps run out."""
    counts = dict(histogram)
    waste = most * capacity - sum(length * count for length, count in counts.items())
    if waste < 0:
        return None
    patterns: Patterns = []
    levels = [_choices(counts, capacity, waste)]
    for _ in range(MOST_STEPS):
        choice = next(levels[-1], False)
        if choice is None:
            continue
        if choice is False:
            levels.pop()
            if not levels:
                return None
            times, pattern = patterns.pop()
            sign = 1
        else:
            times, pattern = choice
            patterns.append(choice)
            sign = -1
        for length in pattern:
            counts[length] += sign * times
        waste += sign * times * (capacity - sum(pattern))
        if choice:
            if not any(counts.values()):
                return patterns
            levels.append(_choices(counts, capacity, waste))
    return None


def plan(histogram: dict[int, int], capacity: int) -> Patterns:
    """(number of sequences, lengths in them) so that every piece has a place, in as few sequences as found."""
    histogram = {length: count for length, count in histogram.items() if count}
    size = lambda patterns: sum(times for times, _ in patterns)
    best = min(least_waste(histogram, capacity), best_fit_decreasing(histogram, capacity), key=size)
    while better := search(histogram, capacity, size(best) - 1):
        best = better
    return best


def least_waste(histogram: dict[int, int], capacity: int) -> Patterns:
    """The longest piece's best filling, as often as the counts allow, then the next."""
    counts = {length: count for length, count in histogram.items() if count}
    patterns = []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        room = capacity - longest
        lengths = sorted((x for x, count in counts.items() if count and x <= room), reverse=True)
        pattern = [longest, *best_filling(room, lengths, counts)]
        counts[longest] += 1
        times = min(counts[x] // pattern.count(x) for x in set(pattern))
        for length in set(pattern):
            counts[length] -= times * pattern.count(length)
            if not counts[length]:
                del counts[length]
        patterns.append((times, pattern))
    return patterns


def _places(patterns: list[tuple[int, list[int]]]) -> dict[str, np.ndarray]:
    """For each length and range of ranks: uses per sequence, first sequence, first offset."""
    rows, taken, sequence = [], {}, 0
    for times, pattern in patterns:
        offset = 0
        for length in sorted(set(pattern), reverse=True):
            uses = pattern.count(length)
            rows.append((length, taken.get(length, 0), uses, sequence, offset))
            taken[length] = taken.get(length, 0) + times * uses
            offset += length * uses
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "uses", "sequence", "offset"), table.T.copy(), strict=True))


def cut_documents(documents: DataFrame, definition: str, capacity: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """(id, piece, start, length, ids_crc32, slice, rank): the rank counts equal lengths within the slice."""
    kind = documents.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from topiclake.llm.tokens import process_encoder

        encoder, task = process_encoder(definition), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4")
        for batch in batches:
            for first, stop in slices(batch.column(1), 1 << 22):
                row, piece, start, length, crc = [], [], [], [], []
                for i, ids in enumerate(encoder.encode(batch.column(1).slice(first, stop - first))):
                    ids = np.concatenate([ids, end])
                    for number, begin in enumerate(range(0, len(ids), capacity)):
                        part = ids[begin : begin + capacity]
                        row.append(first + i), piece.append(number), start.append(begin)
                        length.append(len(part)), crc.append(zlib.crc32(part.tobytes()))
                lengths = np.array(length, np.int64)
                order = np.argsort(lengths, kind="stable")
                grouped = lengths[order]
                heads = np.searchsorted(grouped, grouped)
                rank = np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order)) - heads + seen[grouped]
                seen += np.bincount(lengths, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row, pa.int64())),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(lengths),
                        pa.array(crc, pa.int64()),
                        pa.array(np.full(len(row), task, np.int32)),
                        pa.array(rank),
                    ],
                    ["id", "piece", "start", "length", "ids_crc32", "slice", "rank"],
                )

    return documents.select(id_column, documents[text_column].cast("string")).mapInArrow(
        cut, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, slice int, rank bigint"
    )


def pack_documents(
    documents: DataFrame,
    definition: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document: id, piece, start, length, ids_crc32, sequence_id, offset.

    Every document is its token ids and ``end_id`` (a null or empty text is just
    that).  Only documents longer than ``capacity`` are cut.  Pieces of one
    sequence lie in it without gaps.  ``definition`` is a tokenizers JSON text.
    """
    staging = Staging(documents.sparkSession, "packing")
    pieces = staging.keep(cut_documents(documents, definition, capacity, end_id, id_column, text_column))
    counts = staging.keep(pieces.groupBy("slice", "length").count())
    histogram = {row["length"]: row["count"] for row in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    places = _places(plan(histogram, capacity))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("slice")) - F.col("count")
    ranked = pieces.join(staging.keep(counts.select("slice", "length", before.alias("before"))), ["slice", "length"])
    kind = pieces.schema["id"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (places["length"] << 44) + places["rank"]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = np.searchsorted(key, (length << 44) + rank, side="right") - 1
            sequence, slot = np.divmod(rank - places["rank"][row], places["uses"][row])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(name) for name in ("id", "piece", "start", "length", "ids_crc32")),
                    pa.array(places["sequence"][row] + sequence),
                    pa.array(places["offset"][row] + slot * length),
                ],
                ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    placed = ranked.select("id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank")).mapInArrow(
        place, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    )
    return placed.withColumnRenamed("id", id_column)
