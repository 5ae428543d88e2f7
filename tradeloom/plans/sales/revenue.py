"""Sales volume and revenue reports."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add

from tradeloom.functions.columns import first_matching_case, null_to_zero
from tradeloom.functions.dates import between_dates
from tradeloom.operators.joins import lookup_join
from tradeloom.plans.periods import BusinessMonth, with_calendar
from tradeloom.plans.trade import (
    DISCOUNT_COLUMNS,
    RETAILER_KEY,
    STANDARD_INVOICE,
    money_total,
    compute_net_value_lines,
    filter_by_kind,
    split_money_totals,
)
from tradeloom.session import run_concurrently
from tradeloom.sources.schemas import MONEY_TOTAL
from tradeloom.sources.scratch import stage_temp_table
from tradeloom.sources.tables import read_table, read_tables

NET_SALES_TAGS = {"d": "sale", "u": "undelivered", "s": "return"}
_MONTHLY_KEY = ["biz_year", "biz_month", "distributor_id", "sku_id"]


def net_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    distributor_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Aggregate daily quantity and net value per distributor, retailer and product.

    The tag is 'd' for delivered sales, 'u' for undelivered bills that are still open and 's' for returns.
    """
    lines = read_table(spark, data_dir, "trade_lines").filter(
        between_dates("doc_date", first_day, last_day)
    )
    if distributor_ids is not None:
        lines = lines.filter(col("distributor_id").isin(list(distributor_ids)))
    tag = first_matching_case(
        {tag: col("kind") == kind for tag, kind in NET_SALES_TAGS.items()}
    )
    return (
        compute_net_value_lines(lines)
        .groupBy("doc_date", *RETAILER_KEY, "sku_id", tag.alias("tag"))
        .agg(F.sum("pieces").alias("qty"), money_total("net_value").alias("net_value"))
    )


def gross_vs_list(
    spark: SparkSession, data_dir: str, *, month: BusinessMonth | None = None
) -> DataFrame:
    """Compare gross sales with list value and sum the discounts, per business month, distributor and product."""
    trade_lines, calendar, distributors, skus = read_tables(
        spark, data_dir, "trade_lines", "business_calendar", "distributors", "skus"
    )
    list_value = col("list_price") * col("qty")
    amounts = {
        "list_value": list_value,
        "gross": "gross",
        "gross_minus_list": col("gross") - list_value,
    }
    amounts |= {discount: discount for discount in DISCOUNT_COLUMNS}
    partial_sums, total_cols = split_money_totals(
        amounts, wide=["list_value", "gross_minus_list"]
    )
    totals = (
        with_calendar(filter_by_kind(trade_lines, "sale"), calendar, month=month)
        .groupBy(*_MONTHLY_KEY)
        .agg(F.sum("qty").alias("qty"), *partial_sums)
        .join(
            distributors.select("distributor_id", "distributor_name"),
            "distributor_id",
            "left",
        )
    )
    # The join above reshuffles the totals if the distributor table is large, so widen the rows only after it.
    enriched = lookup_join(
        totals, skus.select("sku_id", "sku_name"), "sku_id", hot_in=trade_lines
    )
    return enriched.select(
        *_MONTHLY_KEY, "distributor_name", "sku_name", "qty", *total_cols
    )


def sell_in_vs_sell_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each distributor's purchases (sell-in) with its sales (sell-out), per product and business month.

    Both aggregates remain in the session as the temporary tables ``monthly_sell_in`` and ``monthly_sell_out``.
    """
    billing_lines, trade_lines, calendar = read_tables(
        spark, data_dir, "billing_lines", "trade_lines", "business_calendar"
    )
    purchases = (
        billing_lines.filter(
            (col("bill_type") == STANDARD_INVOICE) & col("sku_id").isNotNull()
        )
        .select(
            "doc_no",
            "line_no",
            "doc_date",
            "distributor_id",
            "sku_id",
            col("subtotal").alias("sell_in"),
        )
        .distinct()
    )
    sales = filter_by_kind(trade_lines, "sale").withColumn(
        "sell_out", col("qty") * col("net_rate")
    )

    def stage_monthly(df: DataFrame, column: str) -> DataFrame:
        totals = (
            with_calendar(df, calendar)
            .groupBy(*_MONTHLY_KEY)
            .agg(money_total(null_to_zero(column)).alias(column))
        )
        return stage_temp_table(totals, f"monthly_{column}")

    sell_in, sell_out = run_concurrently(
        spark,
        [
            partial(stage_monthly, purchases, "sell_in"),
            partial(stage_monthly, sales, "sell_out"),
        ],
    )
    side = first_matching_case(
        {"in_only": col("sell_out").isNull(), "out_only": col("sell_in").isNull()},
        "both",
    )
    gap = (null_to_zero("sell_in") - null_to_zero("sell_out")).cast(MONEY_TOTAL)
    return sell_in.join(sell_out, _MONTHLY_KEY, "full").withColumns(
        {"side": side, "gap": gap}
    )


def business_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business month's start and end dates, its sales and the previous month's gross sales."""
    trade_lines, calendar = read_tables(
        spark, data_dir, "trade_lines", "business_calendar"
    )
    daily = filter_by_kind(trade_lines, "sale").groupBy(
        col("doc_date").alias("cal_date")
    )
    months = (
        calendar.join(
            daily.agg(count("*").alias("line_count"), F.sum("gross").alias("gross")),
            "cal_date",
            "left",
        )
        .groupBy("biz_year", "biz_month")
        .agg(
            F.min("cal_date").alias("period_start"),
            F.max("cal_date").alias("period_end"),
            F.sum(null_to_zero("line_count")).alias("line_count"),
            money_total("gross").alias("gross"),
        )
    )
    previous = months.select(
        date_add("period_end", 1).alias("period_start"),
        col("gross").alias("previous_gross"),
    )
    return months.join(previous, "period_start", "left").select(
        *months.columns, "previous_gross"
    )
