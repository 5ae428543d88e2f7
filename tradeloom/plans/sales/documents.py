"""Fields derived from individual document lines, for exports and printing."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    atan,
    ceil,
    col,
    dayofmonth,
    dayofweek,
    floor,
    inline,
    lit,
    make_date,
    month,
    struct,
    to_date,
    try_divide,
    year,
)

from tradeloom.functions import dates, numbers
from tradeloom.plans.trade import INVOICE_KEY
from tradeloom.sources.schemas import MONEY_TOTAL
from tradeloom.sources.tables import read_table


def document_date_fields(
    spark: SparkSession, data_dir: str, *, credit_months: int = 2
) -> DataFrame:
    """Derive calendar, fiscal, month-end and load-delay fields for every document line."""
    return read_table(spark, data_dir, "trade_lines").select(
        "line_id",
        dayofweek("doc_date").alias("weekday_no"),
        dates.weekday_name("doc_date").alias("weekday_name"),
        dates.month_abbreviation("doc_date").alias("month_label"),
        dates.week_number("doc_date", "year").alias("week_of_year"),
        dates.fiscal_year_label("doc_date").alias("fiscal_year"),
        dates.format_date_digits("doc_date", "/").alias("slash_date"),
        dates.month_end("doc_date").alias("month_end"),
        dates.month_end("doc_date", -1).alias("previous_month_end"),
        add_months("doc_date", credit_months).alias("due_date"),
        dates.count_date_boundaries("day", "doc_date", "created_at").alias(
            "delay_days"
        ),
        dates.count_date_boundaries("month", "doc_date", "created_at").alias(
            "delay_months"
        ),
        dates.round_time("created_at", timedelta(minutes=1)).alias("created_minute"),
    )


def load_time_fields(
    spark: SparkSession, data_dir: str, *, zone: str = "UTC"
) -> DataFrame:
    """Derive date parts, values rounded to lower precisions and the UTC offset in ``zone`` from each load timestamp."""
    precisions = {
        "to_millisecond": timedelta(milliseconds=1),
        "to_second": timedelta(seconds=1),
    }
    return read_table(spark, data_dir, "trade_lines").select(
        "line_id",
        to_date("created_at").alias("load_day"),
        make_date(year("created_at"), month("created_at"), lit(1)).alias("load_month"),
        dayofmonth(dates.month_end("created_at")).alias("days_in_month"),
        dates.time_of_day("created_at").cast("decimal(11,6)").alias("seconds_into_day"),
        *(
            dates.round_time("created_at", precision).alias(name)
            for name, precision in precisions.items()
        ),
        dates.utc_offset_minutes("created_at", zone).alias("utc_offset_minutes"),
    )


def localized_document_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    cultures: Sequence[str] = ("en-US", "nb-NO", "zu-ZA")
) -> DataFrame:
    """Return each document's date in long format, with one row per locale in ``cultures``."""
    localized_dates = [
        struct(
            lit(culture).alias("culture"),
            dates.long_date("doc_date", culture).alias("long_date"),
        )
        for culture in cultures
    ]
    documents = (
        read_table(spark, data_dir, "trade_lines")
        .select(*INVOICE_KEY, "doc_date")
        .distinct()
    )
    return documents.select("*", inline(array(*localized_dates)))


def billing_arithmetic(
    spark: SparkSession, data_dir: str, *, years: int = 8, percent: int = 5
) -> DataFrame:
    """Compute rounded quantities, unit price and interest over ``years`` at ``percent`` per distinct billing line."""
    lines = read_table(spark, data_dir, "billing_lines")
    qty = col("qty")
    tax = col("tax")
    subtotal = col("subtotal")
    floored_qty = floor(qty).cast("bigint")
    return (
        lines.select("doc_no", "line_no", qty, tax, "discount", subtotal)
        .distinct()
        .select(
            "doc_no",
            "line_no",
            ceil(qty).cast("bigint").alias("qty_up"),
            floored_qty.alias("qty_down"),
            numbers.int_div(floored_qty, 12).alias("dozens"),
            (floored_qty % 12).alias("loose"),
            F.abs("discount").alias("discount_size"),
            F.round(subtotal + tax).cast("bigint").alias("rounded_total"),
            numbers.truncate(try_divide(subtotal, qty), 2)
            .cast(MONEY_TOTAL)
            .alias("unit_price"),
            numbers.simple_interest(subtotal, years, percent).alias("simple_interest"),
            numbers.compound_amount(subtotal, years, percent).alias("compounded"),
            atan(try_divide(tax.cast("double"), subtotal.cast("double"))).alias(
                "tax_angle"
            ),
        )
    )
