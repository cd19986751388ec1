"""Timestamp expressions. Timestamps are UTC ``timestamp_ntz`` values, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, timestamp_add, unix_micros


def moment(text: str) -> Column:
    """Build a timestamp literal from a string such as ``2025-06-01`` or ``2025-06-01 12:30``."""
    return lit(text).cast("timestamp_ntz")


def to_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), moment("1970-01-01"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(18,6)")
