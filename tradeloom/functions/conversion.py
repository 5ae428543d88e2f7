"""Strict type conversion. Invalid input becomes null, or raises an error when wrapped in :func:`or_fail`."""

from datetime import date
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_dt_interval,
    raise_error,
    regexp_replace,
    try_make_timestamp_ntz,
    when,
)

from tradeloom.functions.columns import ColumnOrName, all_of, as_column, holds
from tradeloom.functions.dates import between_dates
from tradeloom.functions.numbers import int_div

# Inclusive date ranges supported by the narrower date types in downstream databases.
DATETIME_RANGE = (date(1753, 1, 1), date(9999, 12, 31))
SMALL_DATETIME_RANGE = (date(1900, 1, 1), date(2079, 6, 6))

TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


class DateFormat(Enum):
    """Regex patterns for the supported input date formats."""

    ISO = r"(?<y>(?!0000)\d{4})-(?<m>\d\d)-(?<d>\d\d)"
    COMPACT = r"(?<y>(?!0000)\d{4})(?<m>\d\d)(?<d>\d\d)"
    MONTH_FIRST = r"(?<m>\d\d?)/(?<d>\d\d?)/(?<y>(?!0000)\d{4})"


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    return when(as_column(text).rlike(rf"\A{pattern}\z"), as_column(text))


def try_int(text: ColumnOrName) -> Column:
    """Parse an optionally signed 32-bit integer. An empty string becomes 0."""
    return when(as_column(text) == "", 0).otherwise(
        _null_unless_matches(text, r"[+-]?\d+").try_cast("int")
    )


def try_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse an optionally signed decimal that fits the precision and scale without rounding."""
    fraction_pattern = rf"(\.\d{{1,{scale}}})?" if scale else ""
    return _null_unless_matches(
        text, rf"[+-]?\d{{1,{precision - scale}}}{fraction_pattern}"
    ).try_cast(f"decimal({precision},{scale})")


def try_date(text: ColumnOrName, *formats: DateFormat) -> Column:
    """Parse a valid date in any of the given formats."""
    iso_candidates = (
        regexp_replace(
            _null_unless_matches(text, fmt.value), fmt.value, "${y}-${m}-${d}"
        )
        for fmt in formats
    )
    return coalesce(*iso_candidates).try_cast("date")


def try_timestamp(
    text: ColumnOrName, *, separator: str = " ", fraction: bool = False
) -> Column:
    """Parse an ISO date and HH:mm:ss time with no time zone. Fractional seconds are truncated to microseconds."""
    pattern = (
        DateFormat.ISO.value
        + separator
        + TIME_PATTERN
        + (r"(\.\d+)?" if fraction else "")
    )
    return _null_unless_matches(text, pattern).try_cast("timestamp_ntz")


def try_compact_time(text: ColumnOrName) -> Column:
    """Parse an HHmmss time into an interval since midnight. Leading zeros are optional, so 905 is 00:09:05."""
    hhmmss = _null_unless_matches(
        text, r"(((([01]?\d|2[0-3])?[0-5])?\d)?[0-5])?\d"
    ).cast("int")
    return make_dt_interval(
        lit(0), int_div(hhmmss, 10_000), int_div(hhmmss, 100) % 100, hhmmss % 100
    )


def try_date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null if it is invalid or outside the years 1 to 9999."""
    midnight = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    return when(year.between(1, 9999), midnight.cast("date"))


def try_time_from_parts(hour: Column, minute: Column, second: Column) -> Column:
    """Build an interval since midnight, or return null if the time is invalid. Seconds may be fractional."""
    is_valid = (
        hour.between(0, 23) & minute.between(0, 59) & (second >= 0) & (second < 60)
    )
    return when(is_valid, make_dt_interval(lit(0), hour, minute, second))


def conversion_failed(converted: ColumnOrName, *given: ColumnOrName) -> Column:
    """Check whether a conversion returned null even though all of its inputs are non-null."""
    return as_column(converted).isNull() & all_of(
        as_column(input_col).isNotNull() for input_col in given
    )


def or_fail(converted: ColumnOrName, *given: ColumnOrName, message: Column) -> Column:
    """Return the converted value, raising on invalid input regardless of ANSI mode. Null input still returns null."""
    return when(conversion_failed(converted, *given), raise_error(message)).otherwise(
        as_column(converted)
    )


def in_date_range(timestamp: ColumnOrName, date_range: tuple[date, date]) -> Column:
    """Check whether a timestamp is within a range such as ``SMALL_DATETIME_RANGE``. Null input returns false."""
    return holds(between_dates(timestamp, *date_range))
