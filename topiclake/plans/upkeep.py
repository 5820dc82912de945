"""Jobs that look after the log: what its payloads hold, outages, reading delays, copies to hand on."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from topiclake.operators import payload_fields, read_delay, stand_ins
from topiclake.operators.standstills import standstills
from topiclake.session import new_work_dir
from topiclake.sources.tables import read_messages, read_table, stored


def payload_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fields that each topic's payloads hold, with type, share of messages, first and last appearance."""
    return payload_fields.payload_fields(read_messages(spark, base_dir), new_work_dir(spark, "payload-fields"))


def consumer_read_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per consumer group, topic and hour: how long messages waited until the group had read them."""
    return read_delay.consumer_read_delay(read_messages(spark, base_dir), read_table(spark, base_dir, "group_commits"))


def failover_check_job(spark: SparkSession, base_dir: str, seconds: int = 300) -> DataFrame:
    """Partitions without messages for more than ``seconds``, and who carried on meanwhile."""
    commits = read_table(spark, base_dir, "group_commits")
    return standstills(read_messages(spark, base_dir), commits, new_work_dir(spark, "standstills"), seconds)


def shareable_log_job(spark: SparkSession, base_dir: str, secret: bytes | None = None, out_dir: str | None = None) -> DataFrame:
    """Write a copy of the log for testers, with stand-ins for personal data.

    Runs with the same ``secret`` give the same stand-ins; without one, the run draws its own and forgets it.
    """
    out = out_dir or new_work_dir(spark, "shareable-log")
    copy = stand_ins.shareable_log(read_messages(spark, base_dir), secret or secrets.token_bytes(32))
    return stored(copy, os.path.join(out, "messages.parquet"))
