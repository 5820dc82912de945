"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes
it as Parquet and hands what it reads back to the next.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.llm import private_data, toxicity
from topiclake.llm.near_duplicates import Similarity, near_duplicate_groups
from topiclake.llm.packing import pack_documents
from topiclake.llm.site_quality import SiteQuality
from topiclake.llm.staging import Staging
from topiclake.llm.tokens import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.3."""
    detector = toxicity.fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.keep_clean(docs, detector, most=0.3)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than not."""
    return SiteQuality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).keep_good(docs, least=0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, at least 80 % alike.

    Where ids are missing or repeated, a row is told by its id and text together.
    """
    rule, rows, key = Similarity(shingle_words=5, least_percent=80), docs, "doc_id"
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        digest = F.coalesce(F.sha2(F.col("text").cast("binary"), 256), F.lit(""))
        row = F.struct(F.isnull("doc_id").alias("missing"), F.col("doc_id"), digest.alias("digest"))  # present ids come first
        rows, key = docs.dropDuplicates(["doc_id", "text"]).withColumn("_row", row), "_row"
    kept = near_duplicate_groups(rows, rule, key).where("kept").select(key)
    return rows.join(kept, key, "left_semi").select(*docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind."""
    clean = private_data.redact(docs, private_data.fit_trees(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("private data", redact_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    staging = Staging(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staging.keep(stage(spark, docs, sf_dir))
    return docs
