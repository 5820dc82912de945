"""Application log analytics: level counts, error bursts, sessions, headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.functions.text import strip_ws, trim_upper
from topiclake.operators.ordered import max_before, previous_value, time_block
from topiclake.operators.ranking import top_k


def normalized_levels(app_logs: DataFrame) -> DataFrame:
    """Add ``svc`` and ``lvl``: service and level trimmed and upper-cased."""
    return app_logs.withColumn("svc", trim_upper(F.col("servicio"))).withColumn(
        "lvl", trim_upper(F.col("nivel"))
    )


def log_level_counts(app_logs: DataFrame) -> DataFrame:
    n = normalized_levels(app_logs)
    return n.groupBy(F.col("svc").alias("servicio"), F.col("lvl").alias("nivel")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def error_records(app_logs: DataFrame) -> DataFrame:
    """ERROR records with a log time: (svc, log_time)."""
    n = normalized_levels(app_logs)
    return n.where((F.col("lvl") == "ERROR") & F.col("log_time").isNotNull())


def error_bursts(app_logs: DataFrame, k: int = 5) -> DataFrame:
    """(minute, service) cells with at least k errors."""
    errs = error_records(app_logs)
    per = errs.groupBy(
        F.window("log_time", "1 minute").start.alias("window_start"), F.col("svc").alias("servicio")
    ).agg(F.count(F.lit(1)).alias("errors"))
    return per.where(F.col("errors") >= k)


def error_sessions(app_logs: DataFrame, gap_seconds: int = 300, block_seconds: int = 3600) -> DataFrame:
    """Per service, errors grouped into sessions split by more than ``gap_seconds`` of quiet.

    Errors are first counted per (service, exact time), which makes the time
    order strict and shrinks repeated bursts.  The previous error time and
    each time's session start then come from block-wise scans (hours of log
    time), so a service holding most of the errors is never sorted in one
    task.
    """
    times = error_records(app_logs).groupBy("svc", "log_time").agg(F.count(F.lit(1)).alias("_n"))
    block = time_block("log_time", block_seconds)
    prev = previous_value(times, ["svc"], ["log_time"], "log_time", block, "_prev")
    gap = F.unix_micros("log_time") - F.unix_micros("_prev")
    opens = F.col("_prev").isNull() | (gap > F.lit(gap_seconds * 1_000_000))
    starts = prev.withColumn("_start_mark", F.when(opens, F.col("log_time")))
    # The session of a time is the latest start mark at or before it.
    marked = max_before(starts, ["svc"], ["log_time"], "_start_mark", block, "_prior_start")
    session = F.coalesce(F.col("_start_mark"), F.col("_prior_start"))
    grouped = marked.groupBy(F.col("svc").alias("servicio"), session.alias("session_start")).agg(
        F.max("log_time").alias("session_end"), F.sum("_n").cast("long").alias("errors")
    )
    return grouped.select("servicio", "session_start", "session_end", "errors")


def headline(mensaje):
    """First line of a message, trimmed."""
    return strip_ws(F.split(mensaje, r"\r\n|\r|\n", 2)[0])


def top_error_messages(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent headlines of ERROR messages (first line, trimmed)."""
    errs = logs.where((trim_upper(F.col("nivel")) == "ERROR") & F.col("mensaje").isNotNull())
    counts = errs.groupBy(headline(F.col("mensaje")).alias("headline")).agg(F.count(F.lit(1)).alias("errors"))
    best = top_k(counts, [F.col("errors").desc(), F.col("headline").asc()], k)
    return best.select("rank", "headline", "errors")


def _minute(col: str):
    return F.date_trunc("minute", F.col(col))


def error_cpu_by_minute(logs: DataFrame, metricas: DataFrame) -> DataFrame:
    """Per UTC minute: errors logged, metric readings and the highest CPU.

    Both tables are reduced to one row per minute first and then combined
    by a union and a second aggregation, so no join is needed.
    """
    from_logs = logs.groupBy(_minute("timestamp").alias("minute")).agg(
        F.count_if(trim_upper(F.col("nivel")) == "ERROR").alias("errors"),
        F.lit(0).cast("long").alias("readings"),
        F.lit(None).cast("double").alias("max_cpu"),
    )
    from_metrics = metricas.groupBy(_minute("timestamp").alias("minute")).agg(
        F.lit(0).cast("long").alias("errors"),
        F.count(F.lit(1)).alias("readings"),
        F.max("cpu").alias("max_cpu"),
    )
    both = from_logs.unionByName(from_metrics).where(F.col("minute").isNotNull())
    return both.groupBy("minute").agg(
        F.sum("errors").cast("long").alias("errors"),
        F.sum("readings").cast("long").alias("readings"),
        F.max("max_cpu").alias("max_cpu"),
    )
