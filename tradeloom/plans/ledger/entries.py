"""Ledger entries in a common schema: indirect sales (IS) and returns (IR), direct sales (DS) and credits (G2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tradeloom.functions.dates import between_dates, week_number, week_start
from tradeloom.plans.ledger.direct import PIECES_TYPE, build_direct_lines
from tradeloom.plans.ledger.indirect import (
    build_account_lines,
    get_first_invoice_lines,
    sale_amount,
    deduplicate_invoice_amount,
    with_signed_values,
)
from tradeloom.plans.periods import WeekRange
from tradeloom.plans.trade import DISCOUNT_COLUMNS, INVOICE_KEY, filter_by_kind
from tradeloom.sources.schemas import MONEY_TOTAL
from tradeloom.sources.scratch import materialize_to_parquet

_INDIRECT_DETAIL_COLUMNS = (
    "line_id",
    "account_list",
    "retailer_code",
    "category",
    "rate",
    *DISCOUNT_COLUMNS,
)


def _to_ledger_entries(lines: DataFrame, *detail_cols: str) -> DataFrame:
    return lines.withColumn("week_start", week_start("line_date")).select(
        *INVOICE_KEY,
        "week_start",
        week_number("week_start", "month").alias("week_no"),
        "sale_flag",
        "line_date",
        "sku_id",
        col("pieces").cast(PIECES_TYPE),
        col("amount").cast(MONEY_TOTAL),
        "tax",
        col("net_rate").cast("double"),
        "confirmed",
        *detail_cols,
    )


def _build_indirect_lines(
    lines: DataFrame, retailers: DataFrame, skus: DataFrame, weeks: WeekRange
) -> DataFrame:
    is_sale = col("kind") == "sale"
    signed_lines = with_signed_values(
        build_account_lines(
            lines.filter(between_dates("doc_date", *weeks)), retailers, skus
        )
    ).withColumns(
        {
            "sale_flag": when(is_sale, "IS").otherwise("IR"),
            "amount": when(is_sale, sale_amount()),
            "line_date": col("doc_date"),
        }
    )
    return _to_ledger_entries(signed_lines, *_INDIRECT_DETAIL_COLUMNS, "invoice_amount")


def build_indirect_sales_entries(
    trade_lines: DataFrame, retailers: DataFrame, skus: DataFrame, weeks: WeekRange
) -> DataFrame:
    """Build IS entries for aggregation, valued at the selling rate plus tax, without ``invoice_amount``."""
    return _build_indirect_lines(
        filter_by_kind(trade_lines, "sale"), retailers, skus, weeks
    ).drop("invoice_amount")


def build_indirect_entries(
    trade_lines: DataFrame, retailers: DataFrame, skus: DataFrame, weeks: WeekRange
) -> DataFrame:
    """Build IS and IR entries with ``invoice_amount`` deduplicated per invoice. IR entries have pieces but no amount.

    An invoice may have lines outside ``weeks``. Their keys are looked up in the input, so the line that keeps the
    invoice amount does not depend on which weeks were loaded previously.
    """
    entries = materialize_to_parquet(
        _build_indirect_lines(
            filter_by_kind(trade_lines, "sale", "return"), retailers, skus, weeks
        )
    )
    sales = entries.filter(col("sale_flag") == "IS").select(
        *INVOICE_KEY, "line_id", "account_list"
    )
    other_week_sales = filter_by_kind(trade_lines, "sale").filter(
        ~between_dates("doc_date", *weeks)
    )
    # Lines with the same retailer and product share account lists, so only the lowest line_id can be the invoice's first line.
    related_lines = other_week_sales.join(
        sales.select(*INVOICE_KEY), INVOICE_KEY, "semi"
    )
    related_lines = materialize_to_parquet(
        related_lines.groupBy(*INVOICE_KEY, "retailer_code", "sku_id").agg(
            F.min("line_id").alias("line_id")
        )
    )
    first_line_candidates = build_account_lines(related_lines, retailers, skus).select(
        *sales.columns
    )
    return deduplicate_invoice_amount(
        entries, get_first_invoice_lines(sales.union(first_line_candidates))
    )


def build_direct_entries(
    billing_lines: DataFrame, distributors: DataFrame, skus: DataFrame, weeks: WeekRange
) -> DataFrame:
    """Build DS and G2 entries, valued at their signed subtotal."""
    # Pre-filter on the stored dates for predicate pushdown; the filter on the derived line_date cannot be pushed down.
    candidates = billing_lines.filter(
        between_dates("doc_date", *weeks) | between_dates("alt_date", *weeks)
    )
    lines = build_direct_lines(candidates, distributors, skus).filter(
        between_dates("line_date", *weeks)
    )
    return _to_ledger_entries(
        lines.withColumnRenamed("subtotal", "amount"), "line_no", "discount"
    )
