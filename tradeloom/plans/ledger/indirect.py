"""Sales and returns between distributors and the retailers that are key or transferred accounts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tradeloom.functions.columns import first_matching_case, all_flags_set, null_to_zero
from tradeloom.functions.dates import week_number, week_start
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.mutations import update_where
from tradeloom.plans.periods import (
    DEFAULT_AS_OF,
    get_business_day,
    business_month,
    with_calendar,
)
from tradeloom.plans.products import filter_known_products
from tradeloom.plans.trade import INVOICE_KEY, RETAILER_KEY, money_total, filter_by_kind
from tradeloom.sources.tables import read_tables

_RETURN_COLUMNS = ("sku_id", "pieces", "rate", "tax", "net_rate", "confirmed")


def sale_amount() -> Column:
    """Return the ledger amount of a sales line: quantity times selling rate, plus tax."""
    return col("qty") * col("rate") + col("tax")


def normalize_confirm_flag() -> Column:
    """Map a master table's ``confirm_flag`` to its ledger value: C to Y, U to N, and other values unchanged."""
    flag = col("confirm_flag")
    return first_matching_case({"Y": flag == "C", "N": flag == "U"}, flag)


def build_account_lines(
    lines: DataFrame, retailers: DataFrame, skus: DataFrame
) -> DataFrame:
    """Return the lines of known products, with one row per ``account_list`` that the retailer belongs to.

    The 'key' list contains active key accounts. The 'transfer' list contains transferred accounts regardless
    of status, and their confirmation flag is not normalized.
    """
    key_accounts = retailers.filter(
        all_flags_set("key_account", "account_active")
    ).withColumns({"account_list": lit("key"), "confirmed": normalize_confirm_flag()})
    transferred_accounts = retailers.filter(all_flags_set("transferred")).withColumns(
        {"account_list": lit("transfer"), "confirmed": col("confirm_flag")}
    )
    accounts = key_accounts.unionByName(transferred_accounts).select(
        *RETAILER_KEY, "category", "account_list", "confirmed"
    )
    return lookup_join(
        filter_known_products(lines, skus),
        accounts,
        RETAILER_KEY,
        "inner",
        hot_in=lines,
    )


def get_first_invoice_lines(sales: DataFrame) -> DataFrame:
    """Return ``line_id`` and ``account_list`` of each invoice's first line, ordered 'key' before 'transfer', then by id."""
    min_key_line_id = F.min(when(col("account_list") == "key", col("line_id")))
    account_list = when(min_key_line_id.isNull(), "transfer").otherwise("key")
    agg_exprs = coalesce(min_key_line_id, F.min("line_id")).alias(
        "line_id"
    ), account_list.alias("account_list")
    return sales.groupBy(*INVOICE_KEY).agg(*agg_exprs).drop(*INVOICE_KEY)


def deduplicate_invoice_amount(lines: DataFrame, first_lines: DataFrame) -> DataFrame:
    """Flag the rows from :func:`get_first_invoice_lines` as ``opens_invoice`` and zero ``invoice_amount`` on all others.

    Uploads repeat this invoice-level allowance on every line, so summing it would otherwise overcount.
    """
    flagged_lines = lines.join(
        first_lines.withColumn("opens_invoice", lit(True)),
        ["line_id", "account_list"],
        "left",
    )
    return update_where(
        flagged_lines.fillna({"opens_invoice": False}),
        ~col("opens_invoice"),
        {"invoice_amount": lit(0)},
    )


def with_signed_values(lines: DataFrame) -> DataFrame:
    """Add ``pieces`` and default a null net rate to 0. For returns, negate pieces (saleable plus unsaleable) and tax."""
    return_updates = {
        "pieces": -(null_to_zero("qty") + null_to_zero("unsaleable_qty")),
        "tax": -col("tax"),
    }
    unsigned_lines = lines.withColumns(
        {"pieces": col("qty"), "net_rate": null_to_zero("net_rate")}
    )
    return update_where(unsigned_lines, col("kind") == "return", return_updates)


def build_account_returns(
    trade_lines: DataFrame, retailers: DataFrame, skus: DataFrame
) -> DataFrame:
    """Build signed return lines for key and transferred accounts."""
    return with_signed_values(
        build_account_lines(filter_by_kind(trade_lines, "return"), retailers, skus)
    )


def ledger_indirect_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distributor sales to key and transferred accounts by reporting week, with invoice amounts deduplicated."""
    trade_lines, retailers, skus = read_tables(
        spark, data_dir, "trade_lines", "retailers", "skus"
    )
    account_lines = build_account_lines(
        filter_by_kind(trade_lines, "sale"), retailers, skus
    )
    sales = deduplicate_invoice_amount(
        account_lines, get_first_invoice_lines(account_lines)
    )
    return sales.withColumn("week_start", week_start("doc_date")).select(
        "line_id",
        "account_list",
        "week_start",
        week_number("week_start", "month").alias("week_no"),
        *RETAILER_KEY,
        "doc_no",
        "sku_id",
        "qty",
        null_to_zero("net_rate").alias("net_rate"),
        "invoice_amount",
        "confirmed",
    )


def ledger_indirect_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List returns from key and transferred accounts by reporting week, with pieces and tax negated."""
    return build_account_returns(
        *read_tables(spark, data_dir, "trade_lines", "retailers", "skus")
    ).select(
        "line_id",
        "account_list",
        week_start("doc_date").alias("week_start"),
        *RETAILER_KEY,
        "doc_no",
        *_RETURN_COLUMNS,
    )


def accounts_on_both_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retailers that are both key and transferred accounts, with the sales that the ledger double-counts."""
    trade_lines, retailers, skus = read_tables(
        spark, data_dir, "trade_lines", "retailers", "skus"
    )
    overlapping_accounts = retailers.filter(
        all_flags_set("key_account", "account_active", "transferred")
    )
    sales = (
        filter_known_products(filter_by_kind(trade_lines, "sale"), skus)
        .groupBy(*RETAILER_KEY)
        .agg(count("*").alias("line_count"), money_total(sale_amount()).alias("amount"))
    )
    return overlapping_accounts.join(sales, RETAILER_KEY, "left").select(
        "retailer_id",
        *RETAILER_KEY,
        null_to_zero("line_count").alias("line_count"),
        null_to_zero("amount").alias("amount"),
    )


def monthly_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    last_month_only: bool = False
) -> DataFrame:
    """List returns from key and transferred accounts in the business months that closed before ``as_of``."""
    trade_lines, retailers, skus, calendar = read_tables(
        spark, data_dir, "trade_lines", "retailers", "skus", "business_calendar"
    )
    last_closed_month = get_business_day(calendar, as_of).month.previous()
    month_window = Window.partitionBy("biz_year", "biz_month")
    closed_days = calendar.filter(
        business_month() <= last_closed_month.literal()
    ).withColumns(
        {
            "period_start": F.min("cal_date").over(month_window),
            "period_end": F.max("cal_date").over(month_window),
        }
    )
    lines = with_calendar(
        trade_lines, closed_days, month=last_closed_month if last_month_only else None
    )
    return build_account_returns(lines, retailers, skus).select(
        "line_id",
        "account_list",
        "period_start",
        "period_end",
        *RETAILER_KEY,
        "category",
        *_RETURN_COLUMNS,
    )
