"""Jobs over the broker log: reading, decoding, health and partition reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiclake.operators import consumers, log_stats, payloads, quality
from topiclake.schemas import BUSINESS_TOPICS, SALES_JOB_TOPICS, SALES_TOPIC
from topiclake.sources.tables import read_messages, read_table


def scan_topics(spark: SparkSession, base_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Envelope rows of the chosen topics (default: the sales job's three), all offsets."""
    return payloads.filter_topics(read_messages(spark, base_dir), topics or SALES_JOB_TOPICS)


def filter_topic(spark: SparkSession, base_dir: str, topic: str = SALES_TOPIC) -> DataFrame:
    """Envelope rows of one topic, matched exactly."""
    return payloads.filter_topic(read_messages(spark, base_dir), topic)


def decode_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message's value as UTF-8 text with its log position."""
    return payloads.decode_payload(read_messages(spark, base_dir))


def parse_or_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message's value as a strict JSON value, or its raw text."""
    return payloads.parse_or_raw(read_messages(spark, base_dir))


def extract_typed_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales job's four typed fields for each sale message, with its position."""
    return payloads.typed_sales(payloads.filter_topic(read_messages(spark, base_dir), SALES_TOPIC))


def extract_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed customer rows from strict JSON objects of the customers topic, with log position.

    Members are read by JSON type: a string member gives its text, anything else null.
    """
    return payloads.extract_customers(read_messages(spark, base_dir))


def extract_app_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed log rows (log time, level, service, message) from strict JSON objects of the logs topic."""
    return payloads.extract_app_logs(read_messages(spark, base_dir))


def extract_host_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed gauge rows from strict JSON objects of the metrics topic.

    cpu, memoria and disco are read only when they are JSON numbers.
    """
    return payloads.extract_host_metrics(read_messages(spark, base_dir))


def unpack_inventory_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed inventory rows from packed lines of exactly ten comma-separated fields; other lines are left out."""
    return payloads.unpack_inventory_csv(read_messages(spark, base_dir))


def sales_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale messages that are not valid sales, with the first failed check and the raw text."""
    return payloads.sales_quarantine(read_messages(spark, base_dir))


def malformed_rate_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: null values, non-JSON payloads, JSON non-objects and their share of all messages."""
    return quality.malformed_rate_by_topic(read_messages(spark, base_dir))


def sales_field_type_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each expected sale member: objects missing it, holding null, or holding the wrong JSON type."""
    return quality.sales_field_type_violations(read_messages(spark, base_dir))


def invalid_utf8_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages whose value is not well-formed UTF-8, with the number of ill-formed sequences."""
    return quality.invalid_utf8_messages(read_messages(spark, base_dir))


def metric_range_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gauge: readings, missing, non-numeric, negative and above-100 values."""
    return quality.metric_range_violations(read_messages(spark, base_dir))


def payload_time_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: message time minus payload time (seconds), minimum, mean, maximum and payloads ahead of the log."""
    return quality.payload_time_skew(read_messages(spark, base_dir))


def topic_partition_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: size, offset and time range, null keys, tombstones and payload bytes."""
    return log_stats.topic_partition_stats(read_messages(spark, base_dir))


def offset_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximal runs of missing offsets inside each topic partition."""
    return log_stats.offset_gap_report(read_messages(spark, base_dir))


def late_message_report(spark: SparkSession, base_dir: str, lateness_seconds: float = 60.0) -> DataFrame:
    """Messages timed more than L seconds behind an earlier-appended message of their partition."""
    return log_stats.late_message_report(read_messages(spark, base_dir), lateness_seconds)


def producer_retry_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of messages with the same topic, key bytes and value bytes (producer retries)."""
    return log_stats.producer_retry_duplicates(read_messages(spark, base_dir))


def top_keys_by_topic(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent keys of each topic with their share of the topic."""
    return log_stats.top_keys_by_topic(read_messages(spark, base_dir), k)


def approx_distinct_keys_per_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: exact message count and an estimate of distinct keys (within a few percent)."""
    return log_stats.approx_distinct_keys_per_topic(read_messages(spark, base_dir))


def payload_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: count, approximate median, p90 and p99, and exact maximum payload bytes."""
    return log_stats.payload_size_quantiles(read_messages(spark, base_dir))


# Default replay window: two days inside the log's month.
DEFAULT_REPLAY_FROM = "2026-11-10 00:00:00"
DEFAULT_REPLAY_TO = "2026-11-12 00:00:00"


def replay_time_range(
    spark: SparkSession,
    base_dir: str,
    t0: str = DEFAULT_REPLAY_FROM,
    t1: str = DEFAULT_REPLAY_TO,
    topics: list[str] | None = None,
) -> DataFrame:
    """Per partition, the messages from the first offset timed at or after t0 up to the first at or after t1."""
    return log_stats.replay_time_range(read_messages(spark, base_dir), t0, t1, topics)


def partition_by_key(spark: SparkSession, base_dir: str, partitions: int = 3) -> DataFrame:
    """The partition the clients' default key partitioner (murmur2) picks for each message."""
    return log_stats.partition_by_key(read_messages(spark, base_dir), partitions)


def running_message_count(spark: SparkSession, base_dir: str, every: int = 1000) -> DataFrame:
    """The position of every 1,000th message of the business topics in (time, topic, partition, offset) order."""
    return log_stats.running_message_count(read_messages(spark, base_dir), BUSINESS_TOPICS, every)


def partition_key_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed messages stored outside the partition their key hashes to, per topic."""
    return log_stats.partition_key_mismatch(read_messages(spark, base_dir))


def topic_retry_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each topic's messages that are producer retry copies."""
    return log_stats.topic_retry_share(read_messages(spark, base_dir))


def consumer_commit_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits and newly committed offsets per consumer group per hour."""
    return consumers.consumer_commit_rate(read_table(spark, base_dir, "group_commits"))


def consumer_group_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partitions of each committed topic that a consumer group never committed."""
    commits = read_table(spark, base_dir, "group_commits")
    return consumers.consumer_group_coverage(read_messages(spark, base_dir), commits)


def group_latest_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest committed position (largest commit id) of every group on every partition it committed."""
    return consumers.group_latest_positions(read_table(spark, base_dir, "group_commits"))


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many offsets each group is behind the end of each partition it committed."""
    return consumers.consumer_lag(read_messages(spark, base_dir), read_table(spark, base_dir, "group_commits"))


def offset_reset_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits that moved a group backwards on a partition, with how far."""
    return consumers.offset_reset_events(read_table(spark, base_dir, "group_commits"))


def tail_from_committed(
    spark: SparkSession,
    base_dir: str,
    group: str = "archivador-documentos",
    topics: list[str] | None = None,
) -> DataFrame:
    """Messages at or after a group's last committed offset of each partition it committed."""
    return consumers.tail_from_committed(
        read_messages(spark, base_dir), read_table(spark, base_dir, "group_commits"), group, topics or BUSINESS_TOPICS
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables (registered as views under their
# names) that state what the queries above return; the tests compare them.

FIVE_TOPICS_SQL_LIST = "('ventas_json', 'inventario_csv', 'clientes_sql', 'logs', 'metricas')"

SCAN_TOPICS_SQL = """
SELECT key, value, topic, partition, "offset", timestamp, timestampType
FROM messages WHERE topic IN ('ventas_json', 'logs', 'metricas')
"""

FILTER_TOPIC_SQL = """
SELECT key, value, topic, partition, "offset", timestamp, timestampType
FROM messages WHERE topic = 'ventas_json'
"""

TOPIC_PARTITION_STATS_SQL = """
SELECT topic, partition, count(*) AS messages,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min(timestamp) AS first_time, max(timestamp) AS last_time,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       coalesce(sum(octet_length(value)), 0) AS value_bytes
FROM messages GROUP BY topic, partition
"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM messages),
l AS (SELECT topic, partition, "offset",
             lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
      FROM o)
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

LATE_MESSAGE_REPORT_SQL = """
WITH x AS (
  SELECT topic, partition, "offset", timestamp,
         max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM messages)
SELECT topic, partition, "offset", timestamp, prior_max,
       (epoch_us(prior_max) - epoch_us(timestamp)) / 1000000.0 AS lateness_seconds
FROM x
WHERE prior_max IS NOT NULL AND epoch_us(prior_max) - epoch_us(timestamp) > 60000000
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
WITH g AS (
  SELECT topic, partition, "offset",
         count(*) OVER w AS copies,
         row_number() OVER (PARTITION BY topic, key, value ORDER BY partition, "offset") AS rn,
         max(timestamp) OVER w AS tmax, min(timestamp) OVER w AS tmin
  FROM messages WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY topic, key, value))
SELECT topic, partition AS first_partition, "offset" AS first_offset, copies,
       (epoch_us(tmax) - epoch_us(tmin)) / 1000000.0 AS last_gap_seconds
FROM g WHERE rn = 1 AND copies > 1
"""

TOP_KEYS_BY_TOPIC_SQL = """
WITH c AS (SELECT topic, key, count(*) AS messages FROM messages GROUP BY topic, key),
t AS (SELECT topic, sum(messages) AS total FROM c GROUP BY topic),
r AS (SELECT topic, key, messages,
             row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key ASC) AS rk
      FROM c WHERE key IS NOT NULL)
SELECT r.topic, CAST(r.rk AS INTEGER) AS rank, r.key, r.messages,
       CAST(r.messages AS DOUBLE) / CAST(t.total AS DOUBLE) AS share
FROM r JOIN t ON r.topic = t.topic WHERE r.rk <= 10
"""

GROUP_LATEST_POSITIONS_SQL = """
SELECT group_id, topic, partition, max(commit_id) AS commit_id,
       arg_max(committed_offset, commit_id) AS committed_offset,
       arg_max(commit_time, commit_id) AS commit_time, count(*) AS commits
FROM group_commits GROUP BY group_id, topic, partition
"""

CONSUMER_LAG_SQL = """
WITH p AS (
  SELECT group_id, topic, partition, arg_max(committed_offset, commit_id) AS committed_offset
  FROM group_commits GROUP BY group_id, topic, partition),
e AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM messages GROUP BY topic, partition)
SELECT p.group_id, p.topic, p.partition, coalesce(e.end_offset, 0) AS end_offset,
       p.committed_offset, coalesce(e.end_offset, 0) - p.committed_offset AS lag
FROM p LEFT JOIN e ON p.topic = e.topic AND p.partition = e.partition
"""

OFFSET_RESET_EVENTS_SQL = """
WITH x AS (
  SELECT commit_id, group_id, topic, partition, committed_offset,
         lag(committed_offset) OVER (PARTITION BY group_id, topic, partition ORDER BY commit_id) AS prev
  FROM group_commits)
SELECT commit_id, group_id, topic, partition, prev AS from_offset,
       committed_offset AS to_offset, prev - committed_offset AS rewound
FROM x WHERE committed_offset < prev
"""

TAIL_FROM_COMMITTED_SQL = f"""
WITH s AS (
  SELECT topic, partition, arg_max(committed_offset, commit_id) AS start_offset
  FROM group_commits
  WHERE group_id = 'archivador-documentos' AND topic IN {FIVE_TOPICS_SQL_LIST}
  GROUP BY topic, partition)
SELECT m.key, m.value, m.topic, m.partition, m."offset", m.timestamp, m.timestampType
FROM messages m JOIN s ON m.topic = s.topic AND m.partition = s.partition
WHERE m."offset" >= s.start_offset
"""

REPLAY_TIME_RANGE_SQL = """
WITH b AS (
  SELECT topic, partition,
         min("offset") FILTER (WHERE timestamp >= TIMESTAMPTZ '2026-11-10 00:00:00+00') AS s,
         min("offset") FILTER (WHERE timestamp >= TIMESTAMPTZ '2026-11-12 00:00:00+00') AS e
  FROM messages GROUP BY topic, partition)
SELECT m.key, m.value, m.topic, m.partition, m."offset", m.timestamp, m.timestampType
FROM messages m JOIN b ON m.topic = b.topic AND m.partition = b.partition
WHERE b.s IS NOT NULL AND m."offset" >= b.s AND (b.e IS NULL OR m."offset" < b.e)
"""

TOPIC_RETRY_SHARE_SQL = """
WITH g AS (
  SELECT topic, count(*) AS copies FROM messages WHERE value IS NOT NULL GROUP BY topic, key, value),
e AS (SELECT topic, sum(copies - 1) AS extra FROM g WHERE copies > 1 GROUP BY topic),
t AS (SELECT topic, count(*) AS messages FROM messages GROUP BY topic)
SELECT t.topic, t.messages, CAST(coalesce(e.extra, 0) AS BIGINT) AS extra_copies,
       coalesce(e.extra, 0) / t.messages AS retry_share
FROM t LEFT JOIN e ON t.topic = e.topic
"""

CONSUMER_COMMIT_RATE_SQL = """
WITH s AS (
  SELECT group_id, commit_time, committed_offset,
         lag(committed_offset) OVER (PARTITION BY group_id, topic, partition ORDER BY commit_id) AS prev
  FROM group_commits)
SELECT group_id, date_trunc('hour', commit_time) AS hour, count(*) AS commits,
       coalesce(sum(greatest(committed_offset - prev, 0)), 0) AS offsets_committed
FROM s GROUP BY group_id, date_trunc('hour', commit_time)
"""

CONSUMER_GROUP_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT topic, partition FROM messages),
c AS (SELECT DISTINCT group_id, topic, partition FROM group_commits),
g AS (SELECT DISTINCT group_id, topic FROM c)
SELECT g.group_id, g.topic,
       (SELECT count(*) FROM l WHERE l.topic = g.topic) AS log_partitions,
       (SELECT count(*) FROM c WHERE c.group_id = g.group_id AND c.topic = g.topic) AS committed_partitions,
       (SELECT count(*) FROM l WHERE l.topic = g.topic AND NOT EXISTS (
           SELECT 1 FROM c WHERE c.group_id = g.group_id AND c.topic = l.topic AND c.partition = l.partition
       )) AS uncommitted
FROM g
"""

RUNNING_MESSAGE_COUNT_SQL = f"""
WITH x AS (
  SELECT topic, partition, "offset", timestamp,
         row_number() OVER (ORDER BY timestamp, topic, partition, "offset") AS total
  FROM messages WHERE topic IN {FIVE_TOPICS_SQL_LIST})
SELECT total, topic, partition, "offset", timestamp FROM x WHERE total % 1000 = 0
"""
