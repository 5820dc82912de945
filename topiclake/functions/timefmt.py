"""Time expressions: ISO-8601 text in and out, UTC minute and hour buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def to_iso_millis(ts: Column) -> Column:
    """Instant -> ``2026-11-01T00:00:00.123Z`` (UTC, milliseconds, truncated).

    Relies on the session time zone being UTC (see ``topiclake.configure``).
    """
    return F.date_format(ts, ISO_MILLIS)


def parse_iso(text: Column) -> Column:
    """ISO-8601 text -> instant, null when it does not read.

    Text without an offset is read as UTC (the session zone).
    """
    looks_iso = text.rlike(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return F.when(looks_iso, F.try_to_timestamp(text))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference in seconds (microsecond precision) as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
