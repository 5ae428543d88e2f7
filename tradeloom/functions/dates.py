"""Date and time helpers. Weeks run from Sunday to Saturday and fiscal years from April to March.

All functions are independent of the session time zone and the system locale.
"""

from datetime import date, datetime, timedelta
from string import Formatter
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    convert_timezone,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    extract,
    floor,
    last_day,
    lit,
    replace,
    struct,
    substring_index,
    timestamp_add,
    to_csv,
    to_date,
    trunc,
    when,
    year,
)

from tradeloom.functions.columns import ColumnOrName, all_of, as_column, choose
from tradeloom.functions.numbers import int_div

FIRST_FISCAL_MONTH = 4
MONTH_ABBREVIATIONS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

# Long date format for each supported locale.
LONG_DATE_FORMATS = {
    "de-DE": "{weekday}, {day}. {month} {year}",
    "en-GB": "{weekday}, {day} {month} {year}",
    "en-US": "{weekday}, {month} {day}, {year}",
    "fr-FR": "{weekday} {day} {month} {year}",
    "hi-IN": "{weekday}, {day} {month} {year}",
    "nb-NO": "{weekday} {day}. {month} {year}",
    "zu-ZA": "{weekday}, {month} {day}, {year}",
}
_YEAR_STARTING_ON_SUNDAY = 2017


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def between_dates(
    timestamp: ColumnOrName, first: date | None = None, last: date | None = None
) -> Column:
    """Check whether a date or timestamp falls on the days ``first`` to ``last``, inclusive. Both bounds are optional.

    The column is compared without a cast, so the predicate is pushed down to the Parquet scan.
    """
    timestamp = as_column(timestamp)
    conditions = [timestamp >= lit(first)] if first else []
    conditions += [timestamp < date_add(lit(last), 1)] if last else []
    return all_of(conditions)


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Sunday on or before the date."""
    return date_sub(date_col, dayofweek(date_col) - 1)


def week_number(date_col: ColumnOrName, period: Literal["year", "month"]) -> Column:
    """Return the week number within the year or month. Week 1 contains the first day of the period."""
    return (
        int_div(datediff(date_col, week_start(trunc(date_col, period))), 7) + 1
    ).cast("int")


def _format_with_locale(locale: str, pattern: str, value: date) -> Column:
    """Format a date literal with ``to_csv``, the only Spark formatter that accepts a locale.

    The input is a literal, so the expression is evaluated once during query planning.
    """
    return to_csv(struct(lit(value)), {"dateFormat": pattern, "locale": locale})


def weekday_name(date_col: ColumnOrName, locale: str = "en-US") -> Column:
    weekdays = (date(_YEAR_STARTING_ON_SUNDAY, 1, day) for day in range(1, 8))
    return choose(
        dayofweek(date_col),
        (_format_with_locale(locale, "EEEE", weekday) for weekday in weekdays),
    )


def month_name(date_col: ColumnOrName, locale: str = "en-US") -> Column:
    month_starts = (date(_YEAR_STARTING_ON_SUNDAY, month, 1) for month in range(1, 13))
    return choose(
        F.month(date_col),
        (
            _format_with_locale(locale, "MMMM", month_start)
            for month_start in month_starts
        ),
    )


def month_abbreviation(date_col: ColumnOrName) -> Column:
    return choose(F.month(date_col), MONTH_ABBREVIATIONS)


def month_end(date_col: ColumnOrName, month_offset: int = 0) -> Column:
    return last_day(add_months(date_col, month_offset))


def fiscal_year(date_col: ColumnOrName) -> Column:
    """Return the calendar year in which the date's fiscal year starts."""
    return year(date_col) - (F.month(date_col) < FIRST_FISCAL_MONTH).cast("int")


def fiscal_year_label(date_col: ColumnOrName) -> Column:
    """Format the date's fiscal year as a label, e.g. '2021-2022'."""
    start_year = fiscal_year(date_col)
    return concat(start_year.cast("string"), lit("-"), (start_year + 1).cast("string"))


def count_date_boundaries(
    unit: Literal["year", "month", "day"], start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Count the unit boundaries crossed from start to end. 31 December to 1 January counts as 1 in every unit."""
    years = year(end) - year(start)
    return {
        "year": years,
        "month": 12 * years + F.month(end) - F.month(start),
        "day": datediff(end, start),
    }[unit]


def completed_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full months: month boundaries crossed, minus one if the end's day of month is before the start's."""
    return count_date_boundaries("month", start, end) - (
        dayofmonth(end) < dayofmonth(start)
    ).cast("int")


def completed_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    return floor(completed_months(start, end) / 12).cast("int")


class Age(NamedTuple):
    years: Column
    months: Column
    days: Column


def age(birth_date: ColumnOrName, as_of: ColumnOrName) -> Age:
    """Return the age in completed years, months and days. All fields are null if ``birth_date`` is after ``as_of``."""
    birth_date = when(as_column(birth_date) <= as_column(as_of), as_column(birth_date))
    years = completed_years(birth_date, as_of)
    months = completed_months(birth_date, as_of) % 12
    last_birthday = add_months(birth_date, 12 * years)
    return Age(years, months, datediff(as_of, add_months(last_birthday, months)))


def round_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round a time to the nearest step, halves going up. The step must divide a minute."""
    if timedelta(minutes=1) % step:
        raise ValueError(f"a step of {step} does not divide a minute")
    step_micros = step // timedelta(microseconds=1)
    remainder = (extract(lit("second"), timestamp) * 1_000_000).cast(
        "int"
    ) % step_micros
    return timestamp_add(
        "MICROSECOND",
        when(2 * remainder >= step_micros, step_micros).otherwise(0) - remainder,
        timestamp,
    )


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Return the time since midnight as an interval."""
    return as_column(timestamp) - to_date(timestamp).cast("timestamp_ntz")


def utc_offset_minutes(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Return the time zone's UTC offset in minutes at the given local timestamp."""
    utc_timestamp = convert_timezone(lit(time_zone), lit("UTC"), timestamp)
    return (as_column(timestamp) - utc_timestamp).cast("interval minute").cast("int")


def format_date_digits(date_col: ColumnOrName, separator: str = "") -> Column:
    """Format a date as yyyyMMdd with an optional separator, e.g. 20191120 or 2019/11/20."""
    return replace(as_column(date_col).cast("string"), lit("-"), lit(separator))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a ``timestamp_ntz`` as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def calendar_month_label(date_col: ColumnOrName) -> Column:
    """Format a date or timestamp as yyyy-MM, e.g. '2019-11'."""
    return substring_index(to_date(date_col).cast("string"), "-", 2)


def long_date(date_col: ColumnOrName, locale: str) -> Column:
    """Format a date using the locale's template in ``LONG_DATE_FORMATS``."""
    if locale not in LONG_DATE_FORMATS:
        raise ValueError(
            f"unknown culture {locale!r}; use one of {', '.join(LONG_DATE_FORMATS)}"
        )
    fields = {
        "weekday": weekday_name(date_col, locale),
        "day": dayofmonth(date_col).cast("string"),
        "month": month_name(date_col, locale),
        "year": year(date_col).cast("string"),
    }
    parsed_format = Formatter().parse(LONG_DATE_FORMATS[locale])
    return concat(
        *(
            concat(lit(literal_text), fields[field_name])
            for literal_text, field_name, *_ in parsed_format
        )
    )
