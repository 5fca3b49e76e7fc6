"""Expressions for dates and ``timestamp_ntz`` values. All results are independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    make_ym_interval,
    regexp_replace,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Formats of manually entered dates: day/month/year, day-month-year and ISO.
DAY_FIRST_PATTERNS = (
    r"(?<day>[0-9]{1,2})/(?<month>[0-9]{1,2})/(?<year>[0-9]{4})",
    r"(?<day>[0-9]{1,2})-(?<month>[0-9]{1,2})-(?<year>[0-9]{4})",
    r"(?<year>[0-9]{4})-(?<month>[0-9]{2})-(?<day>[0-9]{2})",
)

# Spreadsheet serial dates count days since 1899-12-30. This range covers years 1 to 9999.
_SPREADSHEET_SERIAL_RANGE = (-693593, 2958465)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a string like 2025-03-10 as a date. Return null for anything else."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_time(text: Column) -> Column:
    """Parse a string like 2025-03-10 06:00:00 as a timestamp. Return null for anything else."""
    return _cast_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")


def parse_utc_time(text: Column) -> Column:
    """Parse a string like 2025-03-10T06:00:00Z without time zone conversion. Return null for anything else."""
    return _cast_if_matches(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z", "timestamp_ntz")


def parse_day_first(
    text: Column, layouts: Sequence[str] = DAY_FIRST_PATTERNS
) -> Column:
    """Parse a manually entered date with an optional time. Return null if no format yields a valid date.

    Each value is parsed independently, so the result never depends on other rows. Each item in ``layouts``
    is a regular expression with the named groups ``year``, ``month`` and ``day``.
    """
    candidates = []
    for layout in layouts:
        pattern = rf"\A{layout}(?<time>[ T]{_TIME_PATTERN})?\z"
        iso_text = regexp_replace(text, pattern, "${year}-${month}-${day}${time}")
        candidates.append(
            when(text.rlike(pattern), _cast_if_matches(iso_text, ".*", "timestamp_ntz"))
        )
    return coalesce(*candidates)


def spreadsheet_date(days: Column) -> Column:
    """Convert a spreadsheet serial number to a date."""
    return when(
        days.between(*_SPREADSHEET_SERIAL_RANGE),
        date_add(expr("DATE '1899-12-30'"), floor(days).cast("int")),
    )


def add_years(timestamp: Column, years: int) -> Column:
    """Add calendar years, preserving the time of day. 29 February becomes 28 February in non-leap years."""
    return timestamp + make_ym_interval(lit(years))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def minute_number(timestamp: Column) -> Column:
    """Return the number of whole minutes since 0001-01-01 00:00:00."""
    return (
        (timestamp - timestamp_ntz_literal(datetime.min))
        .cast("interval minute")
        .cast("bigint")
    )


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    # Validate the format first, because Spark's cast accepts partial dates, trailing text and year 0.
    return when(text.rlike(rf"\A(?!0000){pattern}\z"), text.try_cast(data_type))
