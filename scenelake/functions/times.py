"""Timestamp helpers independent of the session time zone. Archive timestamps are ``timestamp_ntz`` values in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def to_instant(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a ``timestamp``."""
    return F.timestamp_seconds(seconds_between(F.expr(_EPOCH), timestamp_ntz))


def to_utc_clock(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.expr(_EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def format_month(timestamp_ntz: Column) -> Column:
    """Format a timestamp as 'yyyy-MM'."""
    return F.substring(timestamp_ntz.cast("date").cast("string"), 1, 7)


def format_file_timestamp(timestamp_ntz: Column) -> Column:
    """Format a whole-second timestamp as 'yyyyMMddTHHmmss', the format used in file names."""
    return F.translate(timestamp_ntz.cast("string"), " -:", "T")
