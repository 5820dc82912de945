"""Groups of near-duplicate documents: banded MinHash candidates, sequential
Bayesian pruning of signatures, exact confirmation, connected components.

Documents are compared as sets of word shingles; two are linked when the
Jaccard similarity of their full sets reaches the threshold.

1. Every text is reduced to its set's size, a digest of the set and band keys.
   Documents with equal sets are one class from then on.
2. Classes that share a band key form a bucket.  A bucket is never expanded
   into all pairs: its members are compared with pivots, first the member that
   shares most buckets with others (the least edited copy) and the smallest
   id, then, in each later round, another member.  Only members that are not
   yet in one component are compared, and rounds go on until one adds no link.
3. What pivots cannot tell is compared in full: in every bucket that still has
   members of several components, each pair across them.  Large buckets are
   dealt out in cells, the pairs between two blocks of members.
4. A pair's signatures are compared batch by batch; it is dropped as soon as
   the posterior probability of reaching the threshold falls below
   ``miss_probability``.  Survivors are confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.llm.staging import Staging
from topiclake.llm.words import ShingleSets, mix, shingle_sets, slices

MOST_HASHES = 288

#: Bytes of signatures and sets in a block of members; a cell holds two blocks.
BLOCK_BYTES = 1 << 21


@dataclass(frozen=True)
class Similarity:
    """Linked when least_percent * |union| <= 100 * |intersection|.

    Rows per band and bands follow from the threshold: the longest bands for
    which a pair exactly at the threshold shares none of them with at most
    ``miss_probability``, within MOST_HASHES hash functions.
    """

    shingle_words: int = 5
    least_percent: int = 80
    miss_probability: float = 1e-6

    @property
    def bands(self) -> tuple[int, int]:
        """(rows per band, number of bands)"""
        best = (1, 1)
        for rows in range(1, 33):
            shared = (self.least_percent / 100) ** rows
            count = 1 if shared >= 1 else math.ceil(math.log(self.miss_probability) / math.log1p(-shared))
            if rows * count > MOST_HASHES:
                break
            best = (rows, count)
        return best

    def fewest_matches(self, batch: int = 32) -> list[tuple[int, int]]:
        """(hashes compared, matches below which the pair is dropped), per batch.

        With m of n hashes equal and a uniform prior, the similarity has a
        Beta(m + 1, n - m + 1) posterior; its tail above the threshold equals
        the chance of at most m successes in n + 1 trials at the threshold.
        """
        rows, count = self.bands
        at = self.least_percent / 100
        limits = []
        for n in [*range(batch, rows * count, batch), rows * count]:
            tail, m = 0.0, 0
            while m <= n:
                logs = math.lgamma(n + 2) - math.lgamma(m + 1) - math.lgamma(n + 2 - m)
                tail += math.exp(logs + m * math.log(at) + (n + 1 - m) * math.log1p(-at)) if at < 1 else 0.0
                if tail >= self.miss_probability:
                    break
                m += 1
            limits.append((n, m))
        return limits


def signatures(sets: ShingleSets, hashes: int) -> np.ndarray:
    """MinHash values, one row per non-empty set."""
    draw = np.random.default_rng(20240601)
    flips = draw.integers(0, 1 << 32, hashes, dtype=np.uint64).astype(np.uint32)
    factors = (draw.integers(0, 1 << 32, hashes, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
    short = (sets.values >> np.uint64(32)).astype(np.uint32)
    starts = sets.bounds[:-1][sets.sizes() > 0]
    found = np.empty((len(starts), hashes), np.uint32)
    if len(starts):
        for i in range(hashes):
            found[:, i] = np.minimum.reduceat((short ^ flips[i]) * factors[i], starts)
    return found


def _band_keys(found: np.ndarray, rows: int, count: int) -> np.ndarray:
    keys = np.empty((len(found), count), np.uint64)
    for band in range(count):
        key = np.full(len(found), band + 1, np.uint64)
        for column in range(band * rows, (band + 1) * rows):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + found[:, column])
        keys[:, band] = key
    return keys.view(np.int64)


def _sketcher(rule: Similarity):
    """(id, text) -> (id, n_shingles, digest, bands)"""
    rows, count = rule.bands

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                sets = shingle_sets(batch.column(1).slice(start, stop - start), rule.shingle_words)
                sizes = sets.sizes()
                keys = _band_keys(signatures(sets, rows * count), rows, count)
                digests = [
                    hashlib.blake2b(sets.of(i).tobytes(), digest_size=16).digest() if sizes[i] else None
                    for i in range(len(sizes))
                ]
                bounds = np.concatenate([[0], np.cumsum((sizes > 0) * count)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, stop - start),
                        pa.array(sizes),
                        pa.array(digests, pa.binary()),
                        pa.ListArray.from_arrays(bounds, keys.ravel()),
                    ],
                    ["id", "n_shingles", "digest", "bands"],
                )

    return sketch


def _set_reader(rule: Similarity):
    """(id, text) -> (id, signature, shingles), for documents in some pair"""
    rows, count = rule.bands

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                sets = shingle_sets(batch.column(1).slice(start, stop - start), rule.shingle_words)
                full = np.flatnonzero(sets.sizes())
                found = signatures(sets, rows * count)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, stop - start).take(pa.array(full)),
                        pa.array([row.tobytes() for row in found], pa.binary()),
                        pa.array([sets.of(i).tobytes() for i in full], pa.binary()),
                    ],
                    ["id", "signature", "shingles"],
                )

    return read


def _confirmer(rule: Similarity):
    """(a, b, signatures, shingles) -> the pairs (a, b) that are linked"""
    limits = rule.fewest_matches()

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left_signature"), batch.column("right_signature")
            linked = []
            for row in range(batch.num_rows):
                same = np.frombuffer(left[row].as_buffer(), np.uint32) == np.frombuffer(right[row].as_buffer(), np.uint32)
                done, matches, possible = 0, 0, True
                for upto, least in limits:
                    matches += int(np.count_nonzero(same[done:upto]))
                    done = upto
                    if matches < least:
                        possible = False
                        break
                if not possible:
                    continue
                one = np.frombuffer(batch.column("left_shingles")[row].as_buffer(), np.uint64)
                two = np.frombuffer(batch.column("right_shingles")[row].as_buffer(), np.uint64)
                both = len(np.intersect1d(one, two, assume_unique=True))
                if 100 * both >= rule.least_percent * (len(one) + len(two) - both):
                    linked.append(row)
            yield batch.select(["a", "b"]).take(pa.array(linked, pa.int64()))

    return confirm


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell (band, left, right); they come sorted by it."""
    held, key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(name).to_numpy() for name in ("band", "left", "right")])
        edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, stop in pairwise([0, *edges.tolist(), batch.num_rows]):
            if held and tuple(keys[:, start]) != key:
                yield pa.Table.from_batches(held)
                held = []
            key = tuple(keys[:, start])
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def _candidates(cell: pa.Table, limits: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the pairs across components that the signatures leave possible, sorted by the first."""
    found = np.frombuffer(b"".join(cell["signature"].to_pylist()), np.uint32).reshape(cell.num_rows, -1).T.copy()
    root = cell["root"].combine_chunks().dictionary_encode().indices.to_numpy()
    block, left, right = cell["block"].to_numpy(), cell["left"][0].as_py(), cell["right"][0].as_py()
    one, two = np.flatnonzero(block == left), np.flatnonzero(block == right)
    possible = root[one][:, None] != root[two]
    if left == right:
        possible &= one[:, None] < two
    matches = np.zeros(possible.shape, np.uint16)
    for column in found[: limits[0][0]]:
        matches += column[one][:, None] == column[two]
    x, y = np.nonzero(possible & (matches >= limits[0][1]))
    matches, x, y = matches[x, y], one[x], two[y]
    for (done, _), (upto, least) in pairwise(limits):
        for column in found[done:upto]:
            matches += column[x] == column[y]
        still = matches >= least
        matches, x, y = matches[still], x[still], y[still]
    return x, y


def _comparer(rule: Similarity):
    """(band, left, right, block, id, root, signature, shingles) -> the linked pairs (a, b) across components"""
    limits = rule.fewest_matches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            x, y = _candidates(cell, limits)
            if not len(x):
                continue
            sets = [np.frombuffer(value, np.uint64) for value in cell["shingles"].to_pylist()]
            sizes = np.array([len(values) for values in sets])
            distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
            sets = np.split(codes, np.cumsum(sizes)[:-1])
            linked = np.zeros(len(x), bool)
            for start, stop in pairwise([0, *(np.flatnonzero(np.diff(x)) + 1).tolist(), len(x)]):
                own = np.zeros(len(distinct), np.int64)
                own[sets[x[start]]] = 1
                others = y[start:stop]
                starts = np.cumsum(sizes[others]) - sizes[others]
                both = np.add.reduceat(own[np.concatenate([sets[i] for i in others])], starts)
                linked[start:stop] = 100 * both >= rule.least_percent * (sizes[x[start]] + sizes[others] - both)
            ids = cell["id"].combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(x[linked])), ids.take(pa.array(y[linked]))], ["a", "b"])

    return compare


def _in_cells(members: DataFrame) -> DataFrame:
    """``members`` (band, id, root, bytes) with block, and once for each cell (left, right) they are in.

    The largest component of a large bucket has blocks of its own, which are
    never compared with each other: a few others cost a few comparisons each.
    """
    blocks = lambda size: F.ceil(size / BLOCK_BYTES).cast("int")
    roots = members.groupBy("band", "root").agg(F.sum("bytes").alias("bytes"))
    buckets = roots.groupBy("band").agg(
        F.max_by("root", F.struct("bytes", "root")).alias("main"), F.max("bytes").alias("inside"), F.sum("bytes").alias("all")
    )
    small = F.col("all") <= BLOCK_BYTES
    buckets = buckets.select(
        "band",
        F.when(~small, F.col("main")).alias("main"),
        F.when(small, 0).otherwise(blocks(F.col("inside"))).alias("inner"),
        F.when(small, 1).otherwise(blocks(F.col("all") - F.col("inside"))).alias("outer"),
    )
    draw = lambda count: F.pmod(F.xxhash64("id", F.lit("block")), F.col(count)).cast("int")
    is_main = F.equal_null("root", "main") & F.col("main").isNotNull()
    placed = members.join(buckets, "band").withColumn("block", F.when(is_main, F.col("outer") + draw("inner")).otherwise(draw("outer")))
    last = F.when(F.col("block") >= F.col("outer"), F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    return placed.select("band", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "id", "root")


def connect(staging: Staging, links: DataFrame) -> DataFrame:
    """(id, root) of every id in ``links`` (a, b): equal roots, same component.

    Each round merges every id into the neighbour that comes first in an order
    drawn anew for the round, and goes on with the merged links; the number of
    ids shrinks by a constant factor a round, whatever the links' shape.
    """
    links = staging.keep(links.select("a", "b").where("a <> b").distinct())
    roots = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("root", F.col("id"))
    turn = 0
    while not links.isEmpty():
        turn += 1
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("h"), F.col(c).alias("id"))  # noqa: B023
        both = links.union(links.select("b", "a"))
        into = staging.keep(
            both.groupBy(F.col("a").alias("old")).agg(F.least(F.min(order("b")), F.first(order("a"))).getField("id").alias("new"))
        )
        roots = staging.keep(
            roots.join(into, roots["root"] == into["old"], "left").select("id", F.coalesce("new", "root").alias("root"))
        )
        one, two = into.toDF("a", "left"), into.toDF("b", "right")
        links = staging.keep(
            links.join(one, "a").join(two, "b").where("left <> right").select(F.col("left").alias("a"), F.col("right").alias("b")).distinct()
        )
    return roots


def near_duplicate_groups(
    documents: DataFrame, rule: Similarity = Similarity(), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: id, n_shingles, component_id, kept.

    component_id is the smallest id that the document is linked with, directly
    or through others; ``kept`` marks the document that has that id.  Documents
    without words, or with a null text, are linked with nothing.  Ids should be
    unique; rows that repeat an id come back as often as they went in.
    """
    staging = Staging(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketches = staging.keep(
        texts.mapInArrow(_sketcher(rule), f"id {kind}, n_shingles bigint, digest binary, bands array<bigint>")
    )
    classes = staging.keep(
        sketches.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    )
    members = sketches.where("digest is not null").select("id", "digest", "bands")
    chosen = members.join(classes, (members["digest"] == classes["digest"]) & (members["id"] == classes["first"]), "left_semi")
    banded = staging.keep(chosen.select("id", F.explode("bands").alias("band")).distinct())
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = staging.keep(shared)
    buckets = staging.keep(banded.join(shared, "band"))

    in_some = staging.keep(buckets.groupBy("id").agg(F.sum("size").alias("near")))
    sets = staging.keep(
        texts.join(in_some, "id", "left_semi").mapInArrow(_set_reader(rule), f"id {kind}, signature binary, shingles binary")
    )
    left = sets.toDF("a", "left_signature", "left_shingles")
    right = sets.toDF("b", "right_signature", "right_shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return staging.keep(pairs.join(right, "b").join(left, "a").mapInArrow(_confirmer(rule), f"a {kind}, b {kind}"))

    def pairs_with(pivots: DataFrame, rows: DataFrame) -> DataFrame:
        ordered = rows.join(pivots, "band").where("id <> pivot")
        return ordered.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()

    central = buckets.join(in_some, "id").groupBy("band").agg(
        F.array_distinct(F.array(F.max_by("id", F.struct("near", "id")), F.min("id"))).alias("pivots")
    )
    pivots = staging.keep(central.select("band", F.explode("pivots").alias("pivot")))
    tried = staging.keep(pairs_with(pivots, buckets))
    links = confirmed(tried)
    turn = 0
    while True:
        roots = connect(staging, links)
        turn += 1
        placed = buckets.join(roots, "id", "left").select("band", "id", F.coalesce("root", "id").alias("root"))
        placed = staging.keep(placed)
        first = lambda what: F.min(F.struct(F.xxhash64("id", "band", F.lit(turn)), F.col("id"), F.col("root")))[what]  # noqa: B023
        split = placed.groupBy("band").agg(
            first("id").alias("pivot"), first("root").alias("pivot_root"), F.min("root").alias("low"), F.max("root").alias("high")
        )
        split = staging.keep(split.where("low <> high").select("band", "pivot", "pivot_root"))
        apart = placed.join(split, "band").where("root <> pivot_root").select("band", "id")
        untried = pairs_with(split.select("band", "pivot"), apart).join(tried, ["a", "b"], "left_anti")
        untried = staging.keep(untried)
        more = confirmed(untried)
        if more.isEmpty():
            break
        tried, links = tried.union(untried), links.union(more)

    # Pairs of buckets of two have all been tried, and equal buckets of several bands need one comparison.
    open_buckets = placed.join(split.select("band"), "band").groupBy("band").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")
    )
    open_buckets = staging.keep(open_buckets.where("size > 2").groupBy("size", "x", "y").agg(F.min("band").alias("band")).select("band"))
    weights = sets.select("id", (F.length("signature") + F.length("shingles")).cast("bigint").alias("bytes"))
    members = staging.keep(placed.join(open_buckets, "band").join(weights, "id"))
    cells = staging.keep(_in_cells(members)).join(sets, "id").select("band", "left", "right", "block", "id", "root", "signature", "shingles")
    cells = cells.repartition("band", "left", "right").sortWithinPartitions("band", "left", "right")
    across = staging.keep(cells.mapInArrow(_comparer(rule), f"a {kind}, b {kind}"))
    if not across.isEmpty():
        roots = connect(staging, links.union(across))

    label = roots.groupBy("root").agg(F.min("id").alias("low"))
    of_class = staging.keep(roots.join(label, "root").select(F.col("id").alias("first"), "low"))
    named = staging.keep(
        classes.where("copies > 1").select("digest", "first").join(of_class, "first", "full").select(
            "first", "digest", F.coalesce("low", "first").alias("component")
        )
    )
    # Copies find their class by the digest; documents without copies find their component by id.
    by_digest = named.where("digest is not null").select("digest", F.col("component").alias("of_copies"))
    by_id = named.select(F.col("first").alias("id"), F.col("component").alias("of_links"))
    found = sketches.select("id", "n_shingles", "digest").join(by_digest, "digest", "left").join(by_id, "id", "left")
    component = F.coalesce("of_copies", "of_links", "id")
    return found.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.equal_null("id", component).alias("kept")
    )
