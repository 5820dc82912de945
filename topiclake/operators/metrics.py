"""Host gauge analytics: sliding and tumbling averages, hourly quantiles, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.schemas import GAUGES


def cpu_alerts(metricas: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Readings whose CPU exceeds the threshold (null CPU never alerts)."""
    return metricas.where(F.col("cpu") > F.lit(threshold)).select("timestamp", "cpu", "memoria", "disco")


def sliding_averages(metricas: DataFrame, minutes: int = 10) -> DataFrame:
    """Windows of ``minutes`` starting at every whole UTC minute.

    Expanding every reading into ``minutes`` windows would multiply the
    data.  Readings are first reduced to one row per minute (sums, counts,
    max), and only those minute rows are expanded and re-aggregated.
    """
    minute = F.date_trunc("minute", F.col("timestamp"))
    per_min = metricas.where(F.col("timestamp").isNotNull()).groupBy(minute.alias("_m")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(g).alias(f"_s_{g}") for g in GAUGES],
        *[F.count(g).alias(f"_c_{g}") for g in GAUGES],
        F.max("cpu").alias("_max"),
    )
    shifted = per_min.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(minutes - 1))))
    start = F.col("_m") - F.make_interval(mins=F.col("_k"))
    agg = shifted.groupBy(start.alias("window_start")).agg(
        F.sum("_n").cast("long").alias("readings"),
        *[F.sum(f"_s_{g}").alias(f"_s_{g}") for g in GAUGES],
        *[F.sum(f"_c_{g}").alias(f"_c_{g}") for g in GAUGES],
        F.max("_max").alias("max_cpu"),
    )
    return agg.select(
        "window_start",
        "readings",
        *[(F.col(f"_s_{g}") / F.col(f"_c_{g}")).alias(f"avg_{g}") for g in GAUGES],
        "max_cpu",
    )


def minute_averages(readings: DataFrame, time_col: str = "reading_time") -> DataFrame:
    """One-minute tumbling averages of the gauges by ``time_col``."""
    rows = readings.where(F.col(time_col).isNotNull())
    return rows.groupBy(F.window(time_col, "1 minute").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(g).alias(f"avg_{g}") for g in GAUGES],
    )


def hourly_cpu_quantiles(metricas: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour: count of non-null CPU readings and approximate p50/p95/p99."""
    rows = metricas.where(F.col("cpu").isNotNull())
    q = F.percentile_approx("cpu", [0.5, 0.95, 0.99], accuracy)
    agg = rows.groupBy(F.date_trunc("hour", F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    )
    return agg.select(
        "hour", "readings",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
    )
