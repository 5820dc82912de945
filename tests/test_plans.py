"""Plan-level guards: no cross products, filters reach the scan."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest
from pyspark.sql import functions as F

from topiclake.functions.text import strip_ws
from topiclake.plans import log_reports, record_reports

# Reports computed as a single DataFrame plan (jobs that write are checked by their tests).
REPORTS = [
    (name, fn)
    for module in (log_reports, record_reports)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
    and name not in ("customer_upsert", "customer_history_scd2", "customer_identity_groups",
                     "running_message_count", "host_metric_clusters", "log_level_classifier")
]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name,fn", REPORTS, ids=[n for n, _ in REPORTS])
def test_no_cross_products(spark, sf0001, name, fn):
    plan = physical_plan(fn(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_topic_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = physical_plan(log_reports.extract_app_logs(spark, sf0001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,logs)]" in plan
    scan = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert scan and "key" not in scan[0]


def test_messages_are_not_shuffled_to_join_positions(spark, sf001):
    # With a limit this low, only tables whose real size is known to be small are sent to every task.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        for result in (log_reports.tail_from_committed(spark, sf001), log_reports.replay_time_range(spark, sf001)):
            text = physical_plan(result)
            assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text and "hashpartitioning" not in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_surrounding_white_space_of_any_kind_is_removed(spark):
    texts = spark.createDataFrame([("\u00a0 a\u00a0b\n\u3000",)], "t string")
    assert texts.select(strip_ws(F.col("t"))).first()[0] == "a\u00a0b"
