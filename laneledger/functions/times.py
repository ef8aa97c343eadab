"""Timestamp and date helpers that use UTC regardless of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    rpad,
    unix_micros,
    unix_seconds,
    when,
)

from laneledger.functions.columns import ColumnOrName, as_column
from laneledger.functions.text import regex_full_match

TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
SECONDS_PER_DAY = 86_400


def read_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd``, with optional ``HH:mm:ss`` after a ``T`` or space, as a UTC timestamp; null if invalid."""
    utc_text = concat(rpad(text, len("yyyy-MM-ddTHH:mm:ss"), "T00:00:00"), lit("Z"))
    return when(
        regex_full_match(text, TIMESTAMP_PATTERN), utc_text.try_cast("timestamp")
    )


def read_date(text: ColumnOrName) -> Column:
    """Parse a date from any format that ``read_time`` accepts; null if invalid."""
    return when(
        regex_full_match(text, TIMESTAMP_PATTERN), as_column(text).try_cast("date")
    )


def utc_timestamp_literal(value: str | date) -> Column:
    """Convert a date, datetime or ISO string to a timestamp literal. Naive values are treated as UTC."""
    parsed = datetime.fromisoformat(str(value))
    return lit(parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc))


def date_literal(value: str | date) -> Column:
    """Convert a date or ``yyyy-MM-dd`` string to a date literal."""
    return lit(date.fromisoformat(str(value)).isoformat()).cast("date")


def to_utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the unrounded hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def transit_hours(shipped_at: ColumnOrName, delivered_at: ColumnOrName) -> Column:
    """Return the transit time in hours, rounded to one decimal. Timestamps are first truncated to whole seconds."""
    return F.round((unix_seconds(delivered_at) - unix_seconds(shipped_at)) / 3600, 1)
