"""topiclake: ingest, check and analyse multi-topic message logs on Spark.

The package works on the broker's row shape (key, value, topic, partition,
offset, timestamp, timestampType), whether it comes from a live Kafka stream
or from a Parquet copy of the log, and on the typed record tables a producer
publishes.  Every transform is a plain DataFrame function, so the same code
serves batch tables and Structured Streaming.

Layout:
    functions/  column expressions (UTF-8 decoding, strict JSON, text keys, hashing)
    sources/    readers for the log, commit history and record tables
    operators/  DataFrame -> DataFrame transforms grouped by domain
    streaming/  Structured Streaming runners and streaming aggregations
    plans/      runnable jobs: (spark, base_dir) -> DataFrame
"""

from topiclake.session import configure

__all__ = ["configure"]
