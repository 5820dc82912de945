"""Key hashing: the broker clients' default partitioner (32-bit MurmurHash2)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Constants of 32-bit MurmurHash2 as used by the Kafka clients for keys.
MURMUR2_SEED = 0x9747B28C
MURMUR2_M = 0x5BD1E995
MURMUR2_R = 24
_MASK = np.uint64(0xFFFFFFFF)


def _mul32(a: np.ndarray, b: int) -> np.ndarray:
    return (a.astype(np.uint64) * np.uint64(b)) & _MASK


def murmur2_many(keys: list[bytes]) -> np.ndarray:
    """MurmurHash2 of each key, vectorized over keys of equal length."""
    out = np.zeros(len(keys), dtype=np.int64)
    lengths = np.fromiter((len(k) for k in keys), dtype=np.int64, count=len(keys))
    for length in np.unique(lengths):
        idx = np.nonzero(lengths == length)[0]
        n = int(length)
        buf = np.frombuffer(b"".join(keys[i] for i in idx), dtype=np.uint8).reshape(len(idx), n)
        h = np.full(len(idx), (MURMUR2_SEED ^ n) & 0xFFFFFFFF, dtype=np.uint64)
        words = n // 4
        for w in range(words):
            b = buf[:, 4 * w : 4 * w + 4].astype(np.uint64)
            k = b[:, 0] | (b[:, 1] << np.uint64(8)) | (b[:, 2] << np.uint64(16)) | (b[:, 3] << np.uint64(24))
            k = _mul32(k, MURMUR2_M)
            k ^= k >> np.uint64(MURMUR2_R)
            k = _mul32(k, MURMUR2_M)
            h = _mul32(h, MURMUR2_M)
            h ^= k
        tail = n % 4
        base = 4 * words
        if tail >= 3:
            h ^= buf[:, base + 2].astype(np.uint64) << np.uint64(16)
        if tail >= 2:
            h ^= buf[:, base + 1].astype(np.uint64) << np.uint64(8)
        if tail >= 1:
            h ^= buf[:, base].astype(np.uint64)
            h = _mul32(h, MURMUR2_M)
        h ^= h >> np.uint64(13)
        h = _mul32(h, MURMUR2_M)
        h ^= h >> np.uint64(15)
        out[idx] = h.astype(np.int64)
    return out


@pandas_udf(T.LongType())
def _murmur2_udf(keys: pd.Series) -> pd.Series:
    present = keys.notna().to_numpy()
    result = pd.Series(np.zeros(len(keys), dtype=np.int64))
    if present.any():
        vals = [bytes(k) for k in keys[present]]
        result[present] = murmur2_many(vals)
    return result.where(present, None).astype("Int64")


def murmur2(key: Column) -> Column:
    """Unsigned 32-bit MurmurHash2 of a binary key, as a long; null for null."""
    return _murmur2_udf(key)


def default_partition(key: Column, partitions: int) -> Column:
    """(murmur2(key) AND 0x7fffffff) mod partitions, the clients' key partitioner."""
    return F.pmod(murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)), F.lit(partitions)).cast("int")
