"""Runnable jobs of this package: (spark, base_dir) -> DataFrame over whole tables.

``base_dir`` holds documents, labels and embeddings as ``<name>.parquet``; jobs
that tokenize read their vocabulary from the folder in $TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.llm import byte_bpe, private_data, quality_rules, toxicity
from topiclake.llm.decontamination import find_benchmark_passages
from topiclake.llm.near_duplicates import Similarity, near_duplicate_groups
from topiclake.llm.packing import pack_documents
from topiclake.llm.site_quality import SiteQuality
from topiclake.llm.staging import Staging
from topiclake.llm.token_store import read_tokens, write_tokens
from topiclake.llm.tokens import tokenizer_file
from topiclake.llm.vector_search import top_vectors
from topiclake.session import configure


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{base_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % alike."""
    return near_duplicate_groups(_table(spark, base_dir, "documents"), Similarity(shingle_words=3, least_percent=85))


def private_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data and secrets of each document: counts, and spans as kind:start:end.

    ``base_sha256`` covers the spans of the checked patterns alone.
    """
    documents = _table(spark, base_dir, "documents")
    found = private_data.find_private_data(documents.select("doc_id", "text"), private_data.fit_trees(documents))
    base = F.filter("private_data", lambda s: s["kind"].isin(*private_data.BASE_KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("private_data", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, private_data.KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("private_data")).alias("spans")
    )


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files and index what is read back."""
    folder = f"{Staging(spark, 'token-store').folder}/tokens"
    write_tokens(_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return read_tokens(spark, folder, with_ids=False)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place every document in training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all."""
    vectors = _table(spark, base_dir, "embeddings")
    return top_vectors(vectors.where("vec_id % 50 = 0"), vectors, k=5).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score of every document; labels of the held-out quarter are never read."""
    documents, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    detector = toxicity.fit_on_labels(documents, labels.where(~held_out))
    scored = toxicity.score_documents(documents, detector)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic_windows"
    )


def site_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability that each document is good, from its text, source and language."""
    documents, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    scored = SiteQuality(documents, labels).score(documents)
    return scored.select("doc_id", "source", "lang", "evidence", "quality", (F.col("quality") >= 0.5).alias("kept"))


def quality_rule_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements and failed rules of every document, and what the policies decide."""
    ledger = quality_rules.rule_ledger(_table(spark, base_dir, "documents"))
    return ledger.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failures"),
        (~quality_rules.passes(quality_rules.BASE_POLICY)).alias("base_failed"),
        quality_rules.passes(quality_rules.FULL_POLICY).alias("kept"),
    )


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document by rank, decode the ids, and return digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    documents = _table(spark, base_dir, "documents")
    kind = documents.schema["doc_id"].dataType.simpleString()
    table = byte_bpe.TokenBytes(byte_bpe.read_ranks(ranks))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            ids = [one.values.to_numpy() for one in batch.column(1)]
            columns = [[len(one) for one in ids], [sha(one.astype("<u4").tobytes()) for one in ids], [sha(table.join(one)) for one in ids]]
            types = [pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    encoded = byte_bpe.encode_documents(documents, ranks).select("doc_id", "ids")
    return encoded.mapInArrow(digest, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that repeat ten-word passages of benchmark items, and which items."""
    found = find_benchmark_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        *("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items")),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
