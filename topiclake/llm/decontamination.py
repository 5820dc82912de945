"""Finds passages of benchmark items in documents, with DataFrame functions only.

An item is found by its windows of ten words (an item with fewer words is one
window).  A window is contained in a document only if all its shingles, runs of
five words, are, so it is enough to look for the one that is rarest in the
documents:

1. every place where a document has a shingle of any item is stored, once;
2. each window is looked up by its rarest shingle (a window with a shingle that
   occurs nowhere is dropped), and must fit between the document's ends;
3. what is left is confirmed by shingles that cover the window's every word.

Shingles are matched by hash and then compared word by word.  Only the items'
shingles are broadcast, in blocks of bounded size; the documents are gone
through once per block, and their texts are never shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclake.llm.staging import Staging

WINDOW_WORDS = 10
SHINGLE_WORDS = 5

#: Text of the shingles in one broadcast.
BLOCK_BYTES = 32 << 20

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z read as a-z; none for null."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS, -1), "")


def _computed(table: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions read instead of computing them again."""
    return table.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))


def _runs(name: str, length: Column) -> Column:
    """Where runs of ``length`` words of an array may begin, from 0."""
    last = F.size(name) - length
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))


class _Items:
    """Windows and shingles of the benchmark, each distinct one numbered."""

    def __init__(self, staging: Staging, benchmark: DataFrame, item_column: str, text_column: str, window_words: int):
        item = F.coalesce(F.col(item_column).cast("string"), F.lit(""))
        texts = _computed(benchmark.select(item.alias("item"), F.col(text_column).alias("text")), words=words(F.col("text"))).where("size(words) > 0")
        texts = texts.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        windows = texts.select("item", F.col("length"), "words", F.explode(_runs("words", F.col("length"))).alias("at"))
        windows = staging.keep(windows.select("item", F.expr("slice(words, at + 1, length)").alias("window")))
        numbered = staging.keep(windows.select("window").distinct().withColumn("number", F.monotonically_increasing_id()))
        self.of_window = staging.keep(windows.join(numbered, "window").select(F.col("number").alias("window"), "item").distinct())

        width = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
        parts = numbered.select(F.col("number"), "window", width.alias("width"), F.explode(_runs("window", width)).alias("offset"))
        parts = staging.keep(
            parts.select(F.col("number").alias("window"), F.size("window").alias("length"), "offset", F.expr("slice(window, offset + 1, width)").alias("said"))
        )
        self.shingles = staging.keep(parts.select("said").distinct().withColumn("shingle", F.monotonically_increasing_id()))
        self.parts = staging.keep(parts.join(self.shingles, "said").select("window", "length", "offset", "shingle", F.size("said").alias("width")))


def _places(staging: Staging, documents: DataFrame, shingles: DataFrame) -> DataFrame:
    """(row, id, n_words, at, shingle): where documents have the shingles, and a row without one per document."""
    size = shingles.agg(F.sum(F.length(F.array_join("said", " ")) + 64)).first()[0] or 0
    blocks = 1 if size <= BLOCK_BYTES else 2 * -(-size // BLOCK_BYTES)
    widths = sorted(row[0] for row in shingles.select(F.size("said")).distinct().collect())  # at most five numbers
    read = documents.withColumn("row", F.monotonically_increasing_id())
    read = _computed(read, words=words(F.col("text"))).select("row", "id", "words")
    if blocks > 1:
        read = staging.keep(read)

    # All shingles of a document, one width after the other; a null before them stands for the document.
    hashes, begins, begin = [F.array(F.lit(None).cast("bigint"))], F.lit(None).cast("int"), F.lit(1)
    for width in widths:
        run = ", ".join(f"words[i + {step}]" for step in range(width))
        hashes.append(F.expr(f"if(size(words) >= {width}, transform(sequence(0, greatest(size(words) - {width}, 0)), i -> xxhash64({run})), cast(array() as array<bigint>))"))
        begins = F.when(F.size("said") == width, begin).otherwise(begins)
        begin = begin + F.greatest(F.size("words") - width + 1, F.lit(0))
    hashed = read.select("row", "id", "words", F.posexplode(F.concat(*hashes)).alias("place", "hash"))

    found = None
    for block in range(blocks):
        own = shingles.where(F.pmod("shingle", F.lit(blocks)) == block) if blocks > 1 else shingles
        own = own.withColumn("own_hash", F.expr(_hash_of("said", widths)))
        at = F.col("place") - begins
        same = (F.col("hash") == F.col("own_hash")) & (F.slice("words", at + 1, F.size("said")) == F.col("said"))
        matched = hashed.join(F.broadcast(own), same, "left").where("shingle is not null or place = 0" if block == 0 else "shingle is not null")
        matched = staging.keep(matched.select("row", "id", F.size("words").alias("n_words"), at.alias("at"), "shingle"))
        found = matched if found is None else found.unionByName(matched)
    return found


def _hash_of(name: str, widths: list[int]) -> str:
    cases = " ".join(f"when {width} then xxhash64({', '.join(f'{name}[{step}]' for step in range(width))})" for width in widths)
    return f"case size({name}) {cases} end" if widths else "cast(null as bigint)"


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any occurrence of a window; ``items`` are
    the ids (as strings, sorted) of the items with occurring windows.  Null and
    empty texts have no words and are never hit; repeated documents are judged
    each on its own; a null item id is read as empty.  Without items nothing is
    hit.  Other columns are ignored.
    """
    staging = Staging(documents.sparkSession, "decontamination")
    items = _Items(staging, benchmark, item_column, text_column, window_words)
    found = _places(staging, documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), items.shingles)
    places = found.where("shingle is not null")

    counted = items.parts.join(staging.keep(places.groupBy("shingle").agg(F.count("*").alias("n"))), "shingle", "left")
    rarest = counted.groupBy("window", "length").agg(
        F.min(F.struct("n", "offset", "shingle")).alias("rarest"), F.count_if(F.col("n").isNull()).alias("absent")
    )
    keys = staging.keep(rarest.where("absent = 0").select("window", "length", "rarest.offset", "rarest.shingle"))
    begin = F.col("at") - F.col("offset")
    possible = places.join(keys, "shingle").select("row", "n_words", "window", "length", begin.alias("begin"))
    possible = staging.keep(possible.where("begin >= 0 and begin + length <= n_words").drop("n_words"))

    covering = items.parts.where("offset % width = 0 or offset = length - width")
    covering = staging.keep(covering.groupBy("window").agg(F.collect_list(F.struct("offset", "shingle")).alias("parts")))  # a few per window
    wanted = possible.join(covering, "window").select("row", "window", "length", "begin", F.size("parts").alias("parts"), F.inline("parts"))
    wanted = wanted.withColumn("at", F.col("begin") + F.col("offset"))
    confirmed = wanted.join(places.select("row", "at", "shingle"), ["row", "at", "shingle"]).groupBy("row", "window", "length", "begin", "parts").count()
    hits = staging.keep(confirmed.where("count = parts").select("row", "window", "begin", (F.col("begin") + F.col("length")).alias("end")))

    earlier = Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.lit(0))), F.lit(0))
    covered = hits.select("row", fresh.alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    named = hits.select("row", "window").distinct().join(items.of_window, "window").groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))

    judged = found.where("shingle is null").join(covered, "row", "left").join(named, "row", "left")
    return judged.select(
        F.col("id").alias(id_column),
        F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
