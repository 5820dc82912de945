"""Block-wise ordered scans give the same answers with tiny blocks.

Tiny blocks force nearly every carried value (previous row, running max,
running count) to cross a block boundary, which is the path that keeps a
hot partition or service from being sorted in one task.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows
from topiclake.operators import log_stats, logs
from topiclake.operators.customers import customer_history
from topiclake.operators.ordered import max_before, offset_block, previous_value, running_count, time_block
from topiclake.operators.payloads import extract_app_logs, extract_customers
from topiclake.sources.tables import read_messages

T0 = dt.datetime(2026, 11, 1)


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up offsets: one hot partition holding most rows, gaps and repeated flags."""
    rnd = random.Random(5)
    rows = []
    for part, n in ((0, 900), (1, 40), (2, 3)):
        off = 0
        for _ in range(n):
            off += rnd.choice([1, 1, 1, 2, 5])
            rows.append(("t", part, off, T0 + dt.timedelta(seconds=rnd.randint(0, 5000)), rnd.random() < 0.3))
    return spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp, flag boolean")


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_scans_match_plain_windows(skewed, block):
    w = Window.partitionBy("topic", "partition").orderBy("offset")
    plain = skewed.select(
        "partition", "offset",
        F.lag("offset").over(w).alias("prev"),
        F.max("ts").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"),
        F.sum(F.col("flag").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cnt"),
    )
    g, o, b = ["topic", "partition"], ["offset"], offset_block(block)
    got = previous_value(skewed, g, o, "offset", b, "prev")
    got = max_before(got, g, o, "ts", b, "mx")
    got = running_count(got, g, o, "flag", b, "cnt").select("partition", "offset", "prev", "mx", "cnt")
    assert_rows([tuple(r) for r in got.collect()], [tuple(r) for r in plain.collect()])


@pytest.mark.parametrize("block", [2, 17])
def test_log_reports_with_small_blocks(spark, sf001, block):
    msgs = read_messages(spark, sf001)
    big = log_stats.offset_gap_report(msgs)
    small = log_stats.offset_gap_report(msgs, block_size=block)
    assert_rows([tuple(r) for r in small.collect()], [tuple(r) for r in big.collect()])
    big = log_stats.late_message_report(msgs)
    small = log_stats.late_message_report(msgs, block_size=block)
    assert_rows([tuple(r) for r in small.collect()], [tuple(r) for r in big.collect()])


@pytest.mark.parametrize("seconds", [1, 60])
def test_sessions_and_history_with_small_time_blocks(spark, sf001, seconds):
    app = extract_app_logs(read_messages(spark, sf001))
    big = logs.error_sessions(app)
    small = logs.error_sessions(app, block_seconds=seconds)
    assert_rows([tuple(r) for r in small.collect()], [tuple(r) for r in big.collect()])
    rows = extract_customers(read_messages(spark, sf001))
    big = customer_history(rows)
    small = customer_history(rows, block_seconds=seconds * 60)
    assert_rows([tuple(r) for r in small.collect()], [tuple(r) for r in big.collect()])


def test_time_block_is_monotonic(spark):
    df = spark.createDataFrame([(T0 + dt.timedelta(seconds=s),) for s in (0, 59, 60, 3599, 3600)], "t timestamp")
    got = [r.b for r in df.select(time_block("t", 60).alias("b")).collect()]
    assert got == sorted(got) and got[0] == got[1] and got[2] > got[1]
