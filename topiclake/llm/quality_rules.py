"""A ledger of quality rules: measure every document once, decide many times.

Each rule owns one bit.  The ledger keeps a document's measurements and the
bits of the rules that it fails; policies are sets of rules with a version,
and applying one, comparing two, or asking what a rule alone removes are
bitwise operations on the ledger, without reading texts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclake.llm.words import Texts, mix, slices

MEASURES = (
    "n_words",  # runs of non-blank characters
    "word_chars",  # code points in words
    "n_symbols",  # characters of #*$%&|<>
    "n_lines",  # lines with a word
    "n_dup_lines",  # of those, equal to an earlier line
    "n_repeat_words",  # words in runs of three that the text holds twice or more
    "n_capitals",  # A-Z
    "n_small",  # a-z
)

#: A rule's bit is its place here; append new rules, never reorder.  A document fails where the condition holds.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 30 * n_lines",
    "capitals": "2 * n_capitals > n_capitals + n_small",
    "long_words": "word_chars > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
}


@dataclass(frozen=True)
class Policy:
    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE_POLICY = Policy("base", ("few_words", "repeated_phrases"))
FULL_POLICY = Policy("2024-1", tuple(RULES))

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks: keys that occur elsewhere too, and those that occurred before."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[1:] = keys[order][1:] == keys[order][:-1]
    later, any_of = np.zeros(len(keys), bool), again.copy()
    any_of[:-1] |= again[1:]
    elsewhere = np.zeros(len(keys), bool)
    elsewhere[order], later[order] = any_of, again
    return elsewhere, later


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """MEASURES of each text, over the whole text; a null text counts as empty."""
    read = Texts(texts)
    count = len(read)
    per_text = lambda marks: np.diff(read.count_before(marks)[read.offsets])
    salt = mix(np.arange(1, count + 1, dtype=np.uint64))
    starts, ends, owner = read.words()
    words = read.hashes(starts, ends)

    windows = np.flatnonzero(owner[2:] == owner[:-2]) if len(words) > 2 else np.zeros(0, np.int64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    key = mix(mix(mix(words[windows] + salt[owner[windows]]) * factor + words[windows + 1]) * factor + words[windows + 2])
    twice = windows[_repeated(key)[0]]
    covered = np.zeros(len(words), bool)
    for step in range(3):
        covered[twice + step] = True

    breaks = np.flatnonzero(read.data == 0x0A)
    line_starts = np.sort(np.concatenate([read.offsets[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([read.offsets[1:], breaks]))
    line_owner = np.sort(np.concatenate([np.arange(count), read.text_of(breaks)]))
    solid = read.count_before(~Texts._blank[read.data])
    full = solid[line_ends] > solid[line_starts]
    line_starts, line_ends, line_owner = line_starts[full], line_ends[full], line_owner[full]
    duplicate = _repeated(mix(read.hashes(line_starts, line_ends) + salt[line_owner]))[1]

    leads = ((read.data & 0xC0) != 0x80) & ~Texts._blank[read.data]
    number = lambda of: np.bincount(of, minlength=count).astype(np.int64)
    return {
        "n_words": number(owner),
        "word_chars": per_text(leads),
        "n_symbols": per_text(_SYMBOLS[read.data]),
        "n_lines": number(line_owner),
        "n_dup_lines": number(line_owner[duplicate]),
        "n_repeat_words": number(owner[covered]),
        "n_capitals": per_text((read.data >= 65) & (read.data <= 90)),
        "n_small": per_text((read.data >= 97) & (read.data <= 122)),
    }


def rule_ledger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, MEASURES, and ``failures``, the bits of the rules it fails."""
    kind = documents.schema[id_column].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                found = measure(batch.column(1).slice(start, stop - start))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), *(pa.array(found[name]) for name in MEASURES)], ["id", *MEASURES]
                )

    measured = documents.select(id_column, documents[text_column].cast("string")).mapInArrow(
        read, f"id {kind}, " + ", ".join(f"{name} bigint" for name in MEASURES)
    )
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, condition in enumerate(RULES.values())]
    failures = bits[0].cast("bigint")
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit.cast("bigint"))
    return measured.withColumn("failures", failures).withColumnRenamed("id", id_column)


def passes(policy: Policy, failures: str = "failures") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failures).bitwiseAND(F.lit(policy.mask).cast("bigint")) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and that only it removes."""
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask).cast("bigint"))
    counts = ledger.groupBy(failed.alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(Policy("", (r,)).mask).cast("bigint").alias("bit")) for r in policy.rules]))
    each = counts.select("failed", "count", rules.alias("r")).select("failed", "count", "r.*")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return each.groupBy("rule").agg(
        total(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("failed"), total(F.col("failed") == F.col("bit")).alias("failed_alone")
    )
