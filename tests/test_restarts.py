"""Restarts, broken state files, table paths and number texts; all rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from topiclake.operators.inventory import plain_number
from topiclake.operators.ordered import previous_value, time_block
from topiclake.plans import jobs


def _log(spark, offsets):
    rows = spark.createDataFrame([(o,) for o in offsets], "offset bigint")
    return rows.select(
        F.lit(None).cast("binary").alias("key"), F.lit("{}").cast("binary").alias("value"), F.lit("logs").alias("topic"),
        F.lit(0).alias("partition"), "offset", F.timestamp_seconds(F.col("offset")).alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def _commit(spark, base, number, offset):
    rows = [(number, "g", "logs", 0, offset)]
    spark.createDataFrame(rows, "commit_id bigint, group_id string, topic string, partition int, committed_offset bigint").withColumn(
        "commit_time", F.timestamp_seconds(F.lit(number))
    ).withColumn("metadata", F.lit("")).write.mode("append").parquet(f"{base}/group_commits.parquet")


def test_archiver_restart_keeps_every_message(spark, work_dir):
    base, state = os.path.join(work_dir, "feed"), os.path.join(work_dir, "state")
    _log(spark, range(10)).coalesce(1).write.parquet(f"{base}/messages.parquet")
    _commit(spark, base, 1, 2)
    jobs.topic_archiver_job(spark, base, "g", state)
    _log(spark, range(10, 20)).coalesce(1).write.mode("append").parquet(f"{base}/messages.parquet")
    _commit(spark, base, 2, 15)
    got = jobs.topic_archiver_job(spark, base, "g", state)
    assert sorted(r["offset"] for r in got.select("offset").collect()) == list(range(2, 20))


def test_null_group_carries_state_over_blocks(spark):
    rows = spark.createDataFrame([(None, 3500, 1), (None, 3700, 2), ("DB", 3500, 3), ("DB", 3700, 4)], "g string, t long, v int")
    rows = rows.withColumn("at", F.timestamp_seconds("t"))
    got = previous_value(rows, ["g"], ["at"], "v", time_block("at"), "before").select("g", "v", "before").collect()
    assert {(r["g"], r["v"]): r["before"] for r in got} == {(None, 1): None, (None, 2): 1, ("DB", 3): None, ("DB", 4): 3}


def test_numbers_read_back_without_exponent(spark):
    values = [0.00012345678901234567, 1e-20, 1e21, 1.5, -2.5e-7, 12345678.9, 1.2345678912345e9, 5e-324, 1.7976931348623157e308, 0.0, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_number(F.col("v")).alias("text")).collect()
    for row in rows:
        assert row["text"] is None if row["v"] is None else (float(row["text"]) == row["v"] and "E" not in row["text"])
