"""Analyses of the broker log itself: partitions, offsets, keys, sizes and order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclake.functions.hashing import default_partition, murmur2
from topiclake.functions.text import byte_length
from topiclake.functions.timefmt import seconds_between
from topiclake.operators.ordered import max_before, offset_block, previous_value
from topiclake.operators.ranking import top_k_per_group
from topiclake.session import checkpoint_root
from topiclake.sources.tables import measured

PART = ["topic", "partition"]


def topic_partition_stats(df: DataFrame) -> DataFrame:
    """Per (topic, partition): size, offset and time range, null keys, tombstones, bytes."""
    return df.groupBy(*PART).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.coalesce(F.sum(byte_length(F.col("value"))), F.lit(0)).cast("long").alias("value_bytes"),
    )


def offset_gap_report(df: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Maximal runs of missing offsets inside each (topic, partition)."""
    offsets = df.select(*PART, "offset").distinct()
    with_prev = previous_value(offsets, PART, ["offset"], "offset", offset_block(block_size), "_prev")
    gaps = with_prev.where(F.col("offset") - F.col("_prev") > 1)
    return gaps.select(
        *PART,
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("_prev") - 1).alias("missing"),
    )


def late_message_report(df: DataFrame, lateness_seconds: float = 60.0, block_size: int = 1 << 16) -> DataFrame:
    """Messages timed more than L seconds before an earlier-appended message of their partition."""
    rows = df.select(*PART, "offset", "timestamp")
    prior = max_before(rows, PART, ["offset"], "timestamp", offset_block(block_size), "prior_max")
    lag = seconds_between(F.col("prior_max"), F.col("timestamp"))
    return prior.where(F.col("prior_max").isNotNull() & (lag > F.lit(lateness_seconds))).select(
        *PART, "offset", "timestamp", "prior_max", lag.alias("lateness_seconds")
    )


def producer_retry_duplicates(df: DataFrame) -> DataFrame:
    """Groups of two or more messages with the same topic, key bytes and value bytes.

    Values can be tens of kilobytes, so grouping on them directly would
    shuffle every payload.  Candidates are found on a 64-bit hash of the
    value first; only messages of candidate groups are then grouped on the
    exact bytes, which also keeps hash collisions from merging groups.
    The hash also spreads a hot key over many groups.
    """
    msgs = df.where(F.col("value").isNotNull()).withColumn("_h", F.xxhash64("value"))
    cand = (
        msgs.groupBy("topic", "key", "_h")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.col("topic").alias("_t"), F.col("key").alias("_k"), F.col("_h").alias("_hh"))
    )
    hits = msgs.join(
        cand,
        (msgs["topic"] == cand["_t"]) & msgs["key"].eqNullSafe(cand["_k"]) & (msgs["_h"] == cand["_hh"]),
        "left_semi",
    )
    groups = hits.groupBy("topic", "key", "_h", "value").agg(
        F.min(F.struct("partition", "offset")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.max("timestamp").alias("_tmax"),
        F.min("timestamp").alias("_tmin"),
    )
    return groups.where(F.col("copies") > 1).select(
        "topic",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "copies",
        seconds_between(F.col("_tmax"), F.col("_tmin")).alias("last_gap_seconds"),
    )


def top_keys_by_topic(df: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent non-null keys per topic with their share of the topic."""
    per_key = df.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    totals = per_key.groupBy("topic").agg(F.sum("messages").alias("_total"))
    keyed = per_key.where(F.col("key").isNotNull())
    best = top_k_per_group(
        keyed, ["topic"], [F.col("messages").desc(), F.col("key").asc()], k, spread_on=F.col("key")
    )
    return best.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "key",
        "messages",
        (F.col("messages") / F.col("_total")).alias("share"),
    )


def approx_distinct_keys_per_topic(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic: exact message count and a HyperLogLog++ estimate of distinct keys."""
    return df.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("key", rsd).cast("long").alias("distinct_keys"),
    )


def payload_size_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: count, approximate p50/p90/p99 and exact maximum of value sizes."""
    size = byte_length(F.col("value"))
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    agg = df.groupBy("topic").agg(
        F.count(size).alias("messages"), q.alias("_q"), F.max(size).alias("max_bytes")
    )
    return agg.select(
        "topic",
        "messages",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
        F.col("max_bytes").cast("long"),
    )


def replay_time_range(
    df: DataFrame, t0: datetime | str, t1: datetime | str, topics: list[str] | None = None
) -> DataFrame:
    """Per partition, messages from the first offset timed at/after t0 to the first at/after t1.

    Positions come from a per-partition aggregate (one row per partition),
    joined back to the log without a shuffle of its messages.
    """
    src = df if topics is None else df.where(F.col("topic").isin(list(topics)))
    start = F.lit(t0).cast("timestamp")
    end = F.lit(t1).cast("timestamp")
    bounds = src.groupBy(*PART).agg(
        F.min(F.when(F.col("timestamp") >= start, F.col("offset"))).alias("_s"),
        F.min(F.when(F.col("timestamp") >= end, F.col("offset"))).alias("_e"),
    ).where(F.col("_s").isNotNull())
    joined = src.join(measured(bounds), PART)
    keep = (F.col("offset") >= F.col("_s")) & (F.col("_e").isNull() | (F.col("offset") < F.col("_e")))
    return joined.where(keep).select(*src.columns)


def partition_by_key(df: DataFrame, partitions: int = 3, keep: list[str] | None = None) -> DataFrame:
    """The partition the clients' default key partitioner picks for each message.

    Null keys have no hash; they are spread by offset.  The result has the
    message's position, or the columns named in ``keep``.
    """
    chosen = F.when(
        F.col("key").isNotNull(), default_partition(F.col("key"), partitions)
    ).otherwise(F.pmod(F.col("offset"), F.lit(partitions)).cast("int"))
    return df.select(*(keep or [*PART, "offset"]), chosen.alias("new_partition"))


def running_message_count(
    df: DataFrame,
    topics: list[str],
    every: int = 1000,
    slices: int | None = None,
    start: int = 0,
    staging_dir: str | None = None,
) -> DataFrame:
    """Every ``every``-th message in (timestamp, topic, partition, offset) order.

    ``start`` is the count already reached before these messages (a stream
    reports across micro-batches by passing the previous batch's total).
    With ``staging_dir`` the numbered rows are written there (replacing what
    a previous call left) instead of being checkpointed, which suits a
    long-running caller that would otherwise pile up checkpoint files.

    A global ``row_number`` would sort the whole log in one task.  Instead
    the log is range-partitioned on the order key (which splits any hot time
    span across tasks) and sorted within each slice; each row gets its index
    in the slice, the slice sizes give each slice's starting position, and
    the global position is their sum.  The numbered rows are checkpointed to
    the shared folder first, so that slice boundaries cannot change between
    the two passes (or after a lost executor).  The slice-size table has one
    row per slice, a bound fixed by ``slices``.
    """
    order = ["timestamp", "topic", "partition", "offset"]
    src = df.where(F.col("topic").isin(list(topics))).select(*order)
    spark = df.sparkSession
    if not staging_dir:
        checkpoint_root(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        src.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
    )
    if staging_dir:
        numbered.write.mode("overwrite").parquet(staging_dir)
        numbered = spark.read.parquet(staging_dir)
    else:
        numbered = numbered.checkpoint(eager=True)
    mask = (1 << 33) - 1
    numbered = numbered.withColumn("_slice", F.shiftright("_id", 33)).withColumn(
        "_idx", F.col("_id").bitwiseAND(F.lit(mask))
    )
    sizes = numbered.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_slice", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    pos = numbered.join(F.broadcast(starts), "_slice").withColumn(
        "total", F.lit(start) + F.col("_start") + F.col("_idx") + 1
    )
    return pos.where(F.col("total") % every == 0).select("total", "topic", "partition", "offset", "timestamp")


def messages_per_minute(df: DataFrame) -> DataFrame:
    """Messages and payload bytes per topic per UTC minute of log time."""
    return df.groupBy("topic", F.window("timestamp", "1 minute").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(byte_length(F.col("value"))), F.lit(0)).cast("long").alias("value_bytes"),
    )


def partition_key_mismatch(df: DataFrame) -> DataFrame:
    """Per topic: keyed messages not stored in the partition the default key partitioner picks.

    The partition count of a topic is taken as 1 + its largest partition
    number in the log.  A non-zero share means some producer used another
    partitioner (or the topic was resized), which breaks per-key ordering.
    """
    keyed = df.where(F.col("key").isNotNull()).select("topic", "partition", "key")
    counts = measured(df.groupBy("topic").agg((F.max("partition") + 1).alias("partitions")))
    joined = keyed.join(counts, "topic")
    chosen = F.pmod(murmur2(F.col("key")).bitwiseAND(F.lit(0x7FFFFFFF)), F.col("partitions")).cast("int")
    agg = joined.groupBy("topic", "partitions").agg(
        F.count(F.lit(1)).alias("keyed_messages"),
        F.count_if(F.col("partition") != chosen).alias("mismatched"),
    )
    return counts.join(agg, ["topic", "partitions"], "left").select(
        "topic",
        F.col("partitions").cast("int"),
        F.coalesce("keyed_messages", F.lit(0)).alias("keyed_messages"),
        F.coalesce("mismatched", F.lit(0)).alias("mismatched"),
        F.try_divide(F.coalesce("mismatched", F.lit(0)), F.col("keyed_messages")).alias("mismatch_share"),
    )


def topic_retry_share(df: DataFrame) -> DataFrame:
    """Per topic: messages, extra copies from producer retries and their share.

    A message is an extra copy when an earlier message (smaller partition,
    offset) of the same topic has the same key and value bytes; null values
    never count.  Built on the same hash-then-verify grouping as
    ``producer_retry_duplicates``.
    """
    dupes = producer_retry_duplicates(df).groupBy("topic").agg(
        F.sum(F.col("copies") - 1).alias("extra_copies")
    )
    totals = df.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    joined = totals.join(dupes, "topic", "left")
    extra = F.coalesce(F.col("extra_copies"), F.lit(0)).cast("long")
    return joined.select("topic", "messages", extra.alias("extra_copies"), (extra / F.col("messages")).alias("retry_share"))
