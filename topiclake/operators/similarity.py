"""Near-duplicate detection for error messages with MinHash locality-sensitive hashing.

Messages are compared as sets of adjacent word pairs (Jaccard similarity).  Each
distinct message gets a MinHash signature; signatures are cut into bands,
and messages sharing a band value are candidates.  Instead of emitting every
pair inside a band bucket (quadratic in the bucket size), each member is
linked only to the bucket's smallest member, and each link is verified with
the exact Jaccard similarity.  The verified links connect every group of
near copies while their number stays linear in the number of messages.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from topiclake.functions.text import trim_upper
from topiclake.operators.payloads import computed_once
from topiclake.sources.tables import measured

# Large prime for the universal hash family h(x) = (a*x + b) mod P.
_PRIME = 2_147_483_647


def words(text: Column) -> Column:
    """Lower-cased word tokens (letters and digits) of a text."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_pairs(tokens: Column) -> Column:
    """Distinct adjacent word pairs of a token array; a single word stands for itself.

    ``tokens`` should be a column (not an expression), since it is read
    more than once.
    """
    pairs = F.zip_with(tokens, F.slice(tokens, 2, F.size(tokens)), lambda x, y: F.concat(x, F.lit(" "), y))
    pairs = F.filter(pairs, lambda p: p.isNotNull())
    return F.array_distinct(F.when(F.size(tokens) <= 1, tokens).otherwise(pairs))


def _hash_params(hashes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a = rng.integers(1, _PRIME, size=hashes, dtype=np.int64)
    b = rng.integers(0, _PRIME, size=hashes, dtype=np.int64)
    return a, b


def _minhash_udf(hashes: int, seed: int):
    a, b = _hash_params(hashes, seed)

    @pandas_udf(T.ArrayType(T.LongType()))
    def signature(codes: pd.Series) -> pd.Series:
        out = []
        for c in codes:
            x = np.asarray(c, dtype=np.int64)
            if x.size == 0:
                out.append(None)
                continue
            # (a * x + b) mod P for every hash function and shingle; min per function.
            out.append(((a[:, None] * x[None, :] + b[:, None]) % _PRIME).min(axis=1))
        return pd.Series(out)

    return signature


def minhash_signature(grams: Column, hashes: int, seed: int) -> Column:
    """``hashes`` MinHash values of a shingle set (null for an empty set).

    Shingles are hashed on the JVM; the universal-hash minima over each
    message's codes are one vectorized numpy expression per message.
    """
    codes = F.transform(grams, lambda g: F.pmod(F.xxhash64(g, F.lit(seed)), F.lit(_PRIME)))
    return _minhash_udf(hashes, seed)(codes)


def near_duplicate_log_messages(
    logs: DataFrame,
    threshold: float = 0.6,
    bands: int = 16,
    rows_per_band: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Pairs (message, representative) of ERROR messages that are near copies.

    Exact repeats are collapsed first and counted (``records``).  The
    representative is the smallest message text sharing an LSH band with
    the message; a pair is kept when their shingle sets have Jaccard
    similarity >= ``threshold``.
    """
    errors = logs.where((trim_upper(F.col("nivel")) == "ERROR") & F.col("mensaje").isNotNull())
    distinct = errors.groupBy("mensaje").agg(F.count(F.lit(1)).alias("records"))
    tokens = computed_once(distinct, "_w", words(F.col("mensaje")))
    sets = tokens.withColumn("_sh", word_pairs(F.col("_w"))).drop("_w").where(F.size("_sh") > 0)
    sets = sets.withColumn("_sig", minhash_signature(F.col("_sh"), bands * rows_per_band, seed))
    # Within the bands a message goes by a 128-bit digest, a small part of its length.
    sets = measured(sets.where(F.col("_sig").isNotNull()).withColumn("_id", F.unhex(F.md5(F.col("mensaje").cast("binary")))))
    banded = sets.select(
        "_id",
        "mensaje",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice(F.col("_sig"), b * rows_per_band + 1, rows_per_band)),
            )
        ).alias("_band", "_bucket"),
    )
    reps = banded.groupBy("_band", "_bucket").agg(F.min_by("_id", "mensaje").alias("_rep"))
    links = (
        banded.drop("mensaje")
        .join(reps.hint("merge"), ["_band", "_bucket"])
        .where(F.col("_id") != F.col("_rep"))
        .select("_id", "_rep")
        .distinct()
    )
    # Texts and sets compress so well that Spark takes them for small; merge joins keep them off the driver.
    a = sets.select("_id", "mensaje", F.col("_sh").alias("_sa"), F.col("records").alias("records_a"))
    b = sets.select(F.col("_id").alias("_rep"), F.col("mensaje").alias("representative"), F.col("_sh").alias("_sb"), F.col("records").alias("records_b"))
    pairs = links.join(a.hint("merge"), "_id").join(b.hint("merge"), "_rep")
    inter = F.size(F.array_intersect("_sa", "_sb"))
    union = F.size(F.array_union("_sa", "_sb"))
    jaccard = inter / union
    return pairs.where(jaccard >= threshold).select(
        F.col("mensaje").alias("message"),
        "representative",
        jaccard.alias("similarity"),
        "records_a",
        "records_b",
    )
