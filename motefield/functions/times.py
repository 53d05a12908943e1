"""Timestamp parsing, formatting and bucketing. All functions use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400
HOURS_PER_DAY = 24

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _parse_utc(text: Column, pattern: str) -> Column:
    return F.when(
        text.rlike(rf"\A{pattern}\z"), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def parse_time(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null for anything else."""
    return _parse_utc(text, _TIMESTAMP_PATTERN)


def parse_precise_time(text: Column) -> Column:
    """Parse like :func:`parse_time`, allowing up to nine fractional digits and truncating to microseconds."""
    return _parse_utc(text, _TIMESTAMP_PATTERN + r"(?:\.[0-9]{1,9})?")


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its period."""
    return F.timestamp_seconds(
        period_number(timestamp, period_seconds) * period_seconds
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to the timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS


def micros_to_datetime(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a timezone-aware datetime."""
    return EPOCH + timedelta(microseconds=micros)
