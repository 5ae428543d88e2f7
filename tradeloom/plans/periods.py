"""Reporting weeks (Sunday to Saturday) and business months (four or five reporting weeks)."""

from datetime import date, timedelta
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, lpad, struct, to_date

from tradeloom.functions.columns import ColumnOrName
from tradeloom.functions.dates import between_dates
from tradeloom.operators.joins import lookup_join

# The default as-of date is fixed so that no result depends on the system clock and every run is reproducible.
DEFAULT_AS_OF = date(2019, 11, 20)

_SATURDAY = 6


class WeekRange(NamedTuple):
    """An inclusive range of full reporting weeks, from a Sunday (or unbounded if ``None``) to a Saturday."""

    first_day: date | None
    last_day: date

    @classmethod
    def ended_by(cls, as_of: date, *, last_only: bool = False) -> Self:
        """Return all weeks that ended on or before ``as_of``, or only the latest if ``last_only`` is set."""
        last_day = as_of - timedelta(days=(as_of.isoweekday() - _SATURDAY) % 7)
        return cls(last_day - timedelta(days=6) if last_only else None, last_day)

    def include(self, week_start: str) -> bool:
        """Return whether the week starting on the given ISO date is in this range."""
        return str(self.first_day or "") <= week_start <= str(self.last_day)


class BusinessMonth(NamedTuple):
    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a month in 'YYYY-MM' format."""
        year, month = text.split("-")
        return cls(int(year), int(month))

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    def previous(self) -> Self:
        return (
            self._replace(month=self.month - 1)
            if self.month > 1
            else self._make((self.year - 1, 12))
        )

    def literal(self) -> Column:
        """Return this month as a struct literal comparable with :func:`business_month`."""
        return struct(
            lit(self.year).alias("biz_year"), lit(self.month).alias("biz_month")
        )

    def holds_row(self) -> Column:
        """Return a predicate that is true where ``biz_year`` and ``biz_month`` match this month."""
        return (col("biz_year") == self.year) & (col("biz_month") == self.month)


class BusinessDay(NamedTuple):
    day: date
    month: BusinessMonth
    week: int


def business_month() -> Column:
    """Return ``biz_year`` and ``biz_month`` as a sortable struct."""
    return struct("biz_year", "biz_month")


def month_label() -> Column:
    """Format a row's business month as 'YYYY-MM', which is its partition name in stored tables."""
    return concat_ws("-", lpad("biz_year", 4, "0"), lpad("biz_month", 2, "0"))


def get_business_day(calendar: DataFrame, day: date) -> BusinessDay:
    """Look up the business month and week of a date."""
    row = calendar.filter(col("cal_date") == day).first()
    if row is None:
        raise ValueError(f"{day} is not in the business calendar")
    return BusinessDay(day, BusinessMonth(row.biz_year, row.biz_month), row.biz_week)


def get_month_bounds(calendar: DataFrame, month: BusinessMonth) -> tuple[date, date]:
    """Return the first and last day of a business month."""
    first_day, last_day = (
        calendar.filter(month.holds_row())
        .agg(F.min("cal_date"), F.max("cal_date"))
        .first()
    )
    if first_day is None:
        raise ValueError(f"{month} is not in the business calendar")
    return first_day, last_day


def with_calendar(
    df: DataFrame,
    calendar: DataFrame,
    date_col: ColumnOrName = "doc_date",
    *,
    month: BusinessMonth | None = None,
) -> DataFrame:
    """Join the calendar on a date or timestamp column, dropping rows outside the calendar or ``month``."""
    if month:
        df = df.filter(between_dates(date_col, *get_month_bounds(calendar, month)))
    return lookup_join(
        df.withColumn("cal_date", to_date(date_col)), calendar, "cal_date", "inner"
    ).drop("cal_date")
