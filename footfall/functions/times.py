"""Date and timestamp helpers, all independent of the session time zone."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_iso_date(text: str = "date") -> Column:
    """Parse the named column as a strict yyyy-MM-dd date, returning null if it is invalid."""
    column = F.col(text)
    return F.when(column.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), column.try_cast("date"))


def parse_day(text: str) -> date | None:
    """Parse a Python string, such as a partition value, using the ``parse_iso_date`` rules."""
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(_ISO_DATE_PATTERN, text) else None
        )
    except ValueError:
        return None


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's fixed-length period, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its UTC-aligned period."""
    return F.timestamp_seconds(period_number(timestamp, seconds) * seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def make_utc_timestamp(day: Column | str, seconds: Column | int = 0) -> Column:
    """Build the timestamp ``seconds`` after 00:00 UTC on ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY + seconds)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating both to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))
