"""Service outages and what they cost: errors, host load, and sales against those just before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARK_SECONDS = 300


def _mark(time: Column) -> Column:
    """The five-minute window, counted from the epoch, that holds a time."""
    return F.floor(F.unix_micros(time) / (MARK_SECONDS * 1_000_000))


def find_incidents(error_rates: DataFrame, least_errors: int = 5, least_rate: float = 0.5) -> DataFrame:
    """(servicio, first, last, errors): maximal runs of bad five-minute windows of a service.

    ``error_rates`` has a row per window and service with records.  ``first`` and
    ``last`` are window numbers, both included.  A null service is a group of its own.
    """
    bad = error_rates.where((F.col("errors") >= least_errors) & (F.col("error_rate") >= least_rate))
    bad = bad.select("servicio", "errors", _mark(F.col("window_start")).alias("mark"))
    # Windows that follow each other have the same difference between number and rank.
    run = F.col("mark") - F.row_number().over(Window.partitionBy("servicio").orderBy("mark"))
    runs = bad.withColumn("run", run).groupBy("servicio", "run")
    return runs.agg(F.min("mark").alias("first"), F.max("mark").alias("last"), F.sum("errors").alias("errors")).drop("run")


def incident_impact(incidents: DataFrame, readings: DataFrame, sales: DataFrame) -> DataFrame:
    """Each incident with the largest CPU reading, and the sales during it and in the equally long span before.

    Incidents begin and end on five-minute marks, so readings and sales are first
    summed up per mark.  An incident is then joined to the few marks it spans, on
    equality; overlapping incidents each get their own copy of a mark.
    """
    load = readings.where(F.col("reading_time").isNotNull()).groupBy(_mark(F.col("reading_time")).alias("mark")).agg(F.max("cpu").alias("cpu"))
    sold = sales.groupBy(_mark(F.col("timestamp")).alias("mark")).agg(F.count("*").alias("sales"), F.sum("monto").alias("amount"))
    marks = load.join(sold, "mark", "full")

    size = F.col("last") - F.col("first") + 1
    spans = incidents.withColumn("mark", F.explode(F.sequence(F.col("first") - size, F.col("last"))))
    during = F.col("mark") >= F.col("first")
    total = lambda name, when, kind: F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0)).cast(kind)
    found = spans.join(marks, "mark", "left").groupBy("servicio", "first", "last", "errors").agg(
        F.max(F.when(during, F.col("cpu"))).alias("max_cpu"),
        total("sales", during, "bigint").alias("sales"),
        total("amount", during, "double").alias("amount"),
        total("sales", ~during, "bigint").alias("sales_before"),
        total("amount", ~during, "double").alias("amount_before"),
    )
    time = lambda mark: F.timestamp_seconds(mark * MARK_SECONDS)
    return found.select(
        "servicio", time(F.col("first")).alias("incident_start"), time(F.col("last") + 1).alias("incident_end"),
        "errors", "max_cpu", "sales", "amount", "sales_before", "amount_before",
    )
