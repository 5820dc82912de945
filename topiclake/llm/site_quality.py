"""Document quality from the text and from where it was found.

A naive Bayes classifier turns a few measurements of a text into evidence
(log odds).  What the documents of a site, and of a section of it, show on
average shifts the odds of each document there: every site's mean is shrunk
towards the global one, every section's towards its site's, the more the fewer
documents they have (hierarchical empirical Bayes).  All of it is grouped
aggregation of DataFrame functions; the tables that are joined back hold one
row per site or section.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclake.llm.staging import Staging

#: Measurements of a text ``t`` with words ``w``, each cut into classes.
SIGNALS = {
    "symbols": "least(9, floor(20 * length(regexp_replace(t, '[^#*$%&|<>!]', '')) / size(w)))",
    "variety": "floor(10 * size(array_distinct(w)) / size(w))",
    "capitals": "floor(10 * length(regexp_replace(t, '[^A-Z]', '')) / (1 + length(t)))",
    "word_length": "least(30, floor(length(t) / size(w)))",
    "size": "floor(log2(size(w)) / 2)",
}

#: Documents that each class of a measurement starts with, so that rare classes say little.
SMOOTHING = 1.0


def _with_signals(documents: DataFrame, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    one = F.array(F.struct(text.alias("t"), F.split(text, r"\s+").alias("w")))
    fields = ", ".join(f"cast({e.replace('(t', '(x.t').replace('(w', '(x.w')} as int) as {name}" for name, e in SIGNALS.items())
    return documents.withColumn("_one", one).withColumn("_signals", F.expr(f"transform(_one, x -> struct({fields}))[0]")).drop("_one")


class SiteQuality:
    """Fitted on labelled documents; adds ``evidence`` and ``quality`` (a probability) to documents."""

    def __init__(self, documents: DataFrame, labels: DataFrame, levels: tuple[str, ...] = ("source", "lang"), id_column: str = "doc_id", text_column: str = "text"):
        self.text_column, self.levels = text_column, levels
        staging = Staging(documents.sparkSession, "site-quality")
        keys = [F.col(name).alias(f"level{i}") for i, name in enumerate(levels)]
        measured = staging.keep(_with_signals(documents, text_column).select(F.col(id_column).alias("id"), *keys, "_signals"))
        known = labels.where("quality in (0, 1)").groupBy(F.col(id_column).alias("id")).agg(F.max("quality").alias("good"))
        self.odds, self.base = self._learn(measured.join(known, "id"))
        scored = measured.withColumn("chance", _probability(self._evidence() + F.lit(self.base)))
        self.sites = self._shrink(staging, scored)

    @staticmethod
    def _learn(labelled: DataFrame) -> tuple[dict[tuple[str, int], float], float]:
        """Log odds of good against bad for each class of each signal (a few dozen rows), and overall."""
        pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("signal"), F.col(f"_signals.{n}").alias("class")) for n in SIGNALS])).alias("s")
        counts = labelled.select(pairs, "good").groupBy("s.signal", "s.class").agg(F.sum("good").alias("good"), F.count("*").alias("all")).collect()
        good = sum(row["good"] for row in counts) / len(SIGNALS)
        bad = sum(row["all"] for row in counts) / len(SIGNALS) - good
        odds = {}
        for row in counts:
            share = lambda part, whole: (part + SMOOTHING * (whole + 1) / (good + bad + 2)) / (whole + 1)
            odds[row["signal"], row["class"]] = math.log(share(row["good"], good) / share(row["all"] - row["good"], bad))
        return odds, math.log((good + 1) / (bad + 1))

    def _evidence(self) -> Column:
        total = F.lit(0.0)
        for name in SIGNALS:
            odds = {number: odds for (signal, number), odds in self.odds.items() if signal == name and number is not None}
            if odds:
                table = F.map_from_arrays(F.lit(list(odds)), F.lit(list(odds.values())))
                total = total + F.coalesce(F.try_element_at(table, F.col(f"_signals.{name}")), F.lit(0.0))
        return total

    def _shrink(self, staging: Staging, scored: DataFrame) -> list[DataFrame]:
        """Per level: one row per group with its shrunken mean chance."""
        names = [f"level{i}" for i in range(len(self.levels))]
        sums = staging.keep(scored.groupBy(*names).agg(F.sum("chance").alias("chance"), F.count("*").alias("n")))
        parent = sums.agg((F.sum("chance") / F.sum("n")).alias("mean")).first()["mean"]
        tables: list[DataFrame] = []
        for depth in range(1, len(names) + 1):
            groups = sums.groupBy(*names[:depth]).agg(F.sum("chance").alias("chance"), F.sum("n").alias("n"))
            above = F.lit(parent if parent is not None else 0.5)
            if tables:
                up = tables[-1].select(*[F.col(name).alias(f"up_{name}") for name in names[: depth - 1]], F.col("mean").alias("above"))
                groups = groups.join(up, _same([F.col(name) for name in names[: depth - 1]], [F.col(f"up_{name}") for name in names[: depth - 1]]))
                above = F.col("above")
            # Prior weight by the method of moments: how much groups differ beyond what their sizes explain.
            groups = staging.keep(groups.select(*names[:depth], "chance", "n", above.alias("above")))
            spread = groups.agg(
                F.sum(F.col("n") * F.pow(F.col("chance") / F.col("n") - F.col("above"), 2)).alias("between"),
                F.sum(F.col("above") * (1 - F.col("above"))).alias("within"),
                F.sum("n").alias("n"),
            ).first()
            excess = max((spread["between"] or 0) - (spread["within"] or 0), 0.0) / max(spread["n"] or 1, 1)
            variance = (spread["within"] or 0) / max(groups.count(), 1)
            weight = min(max(variance / excess if excess > 0 else 1e6, 10.0), 1e6)
            mean = (F.col("chance") + F.lit(weight) * F.col("above")) / (F.col("n") + F.lit(weight))
            tables.append(staging.keep(groups.select(*names[:depth], mean.alias("mean"))))
        return tables

    def score(self, documents: DataFrame) -> DataFrame:
        """All rows and columns, with ``evidence`` and ``quality``; columns of these names are replaced."""
        scored = self._scored(documents)
        kept = [F.col("_row")[name].alias(name) for name in documents.columns if name not in ("evidence", "quality")]
        return scored.select(*kept, F.col("_evidence").alias("evidence"), F.col("_quality").alias("quality"))

    def keep_good(self, documents: DataFrame, least: float) -> DataFrame:
        """The rows, with all their columns, whose quality is at least ``least``."""
        return self._scored(documents).where(F.col("_quality") >= least).select([F.col("_row")[name].alias(name) for name in documents.columns])

    def _scored(self, documents: DataFrame) -> DataFrame:
        names = [f"_level{i}" for i in range(len(self.levels))]
        sections = self.sites[-1].select(*[F.col(name[1:]).alias(f"_known{name}") for name in names], F.col("mean").alias("_mean"))
        # The row travels as one column, so that no name of its own can clash.
        rows = documents.select(F.struct("*").alias("_row"), F.col(self.text_column).alias("_text"), *[F.col(level).alias(name) for level, name in zip(self.levels, names, strict=True)])
        joined = _with_signals(rows, "_text").join(sections, _same([F.col(name) for name in names], [F.col(f"_known{name}") for name in names]), "left")
        prior = F.coalesce(F.log(F.col("_mean") / (1 - F.col("_mean"))), F.lit(self.base))
        evidence = joined.select("_row", self._evidence().alias("_evidence"), prior.alias("_prior"))
        return evidence.select("_row", "_evidence", _probability(F.col("_evidence") + F.col("_prior")).alias("_quality"))


def _same(left: list[Column], right: list[Column]) -> Column:
    condition = F.lit(True)
    for one, two in zip(left, right, strict=True):
        condition = condition & one.eqNullSafe(two)
    return condition


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
