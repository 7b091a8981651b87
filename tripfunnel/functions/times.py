"""Strict parsing and arithmetic for timestamps without a time zone (``timestamp_ntz``)."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import floor, hour, lit, make_dt_interval, when

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``; null if invalid."""
    return _parse_strict(text, f"{_DATE_PATTERN} {_TIME_PATTERN}")


def parse_date(text: Column) -> Column:
    """Parse a date formatted exactly as ``yyyy-MM-dd`` to a midnight timestamp; null if invalid."""
    return _parse_strict(text, _DATE_PATTERN)


def _parse_strict(text: Column, pattern: str) -> Column:
    # The cast validates the date but accepts padding and short forms, which the regex rejects.
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp_ntz"))


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` alone would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, floored: -10 hours gives -1."""
    return floor(seconds_between(start, end) / SECONDS_PER_DAY).cast("int")


def truncate_to_hour(ts: Column) -> Column:
    """Truncate ``ts`` to the start of the hour."""
    midnight = ts.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(ts))
