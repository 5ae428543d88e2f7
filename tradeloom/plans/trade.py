"""Shared keys and business rules for the trade lines that distributors upload. Lines are not deduplicated."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tradeloom.functions.columns import ColumnOrName, as_column
from tradeloom.functions.numbers import int_div
from tradeloom.sources.schemas import MONEY, MONEY_TOTAL

DISCOUNT_COLUMNS = ("scheme_disc", "special_disc", "db_disc", "cash_disc")

# The bill type of the manufacturer's standard invoice, which is a purchase for the distributor.
STANDARD_INVOICE = "ZF2D"

# Retailer codes and document numbers are only unique within a distributor, so the keys are composite.
RETAILER_KEY = ["distributor_id", "retailer_code"]
INVOICE_KEY = ["distributor_id", "doc_no"]
STOCK_KEY = ["distributor_id", "sku_id"]

# The highest-precision decimal that Spark sums as a bigint. It holds any amount below one million.
_COMPACT_MONEY_TYPE = "decimal(8,2)"
_MILLION = 1_000_000


def filter_by_kind(df: DataFrame, *kinds: str) -> DataFrame:
    """Filter a union of source tables by its ``kind`` discriminator column."""
    return df.filter(col("kind").isin(*kinds))


def money_total(amount: ColumnOrName) -> Column:
    """Return an exact decimal sum that ignores nulls, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def split_money_totals(
    amounts: Mapping[str, ColumnOrName], *, wide: Collection[str]
) -> tuple[list[Column], list[Column]]:
    """Return aggregates that sum each amount as low and high parts, and the columns that recombine them exactly.

    Spark stores a high-precision decimal sum in 32 bytes that compress poorly. The low part (below one million)
    takes 8 bytes and the high part compresses well, which reduces shuffle size. Amounts are ``MONEY``, whose whole
    millions fit in a bigint, unless listed in ``wide``: those are ``MONEY_TOTAL``, and each value is assigned
    entirely to one part or the other.
    """
    low_sums, high_sums, totals = [], [], []
    for name, value in amounts.items():
        amount = as_column(value)
        low = col(f"{name}_low")
        high = col(f"{name}_high")
        if name in wide:
            compact_amount = amount.try_cast(_COMPACT_MONEY_TYPE)
            high_sum = money_total(when(compact_amount.isNull(), amount))
        else:
            millions = int_div(amount.cast("bigint"), _MILLION)
            compact_amount = (amount - millions * _MILLION).cast(_COMPACT_MONEY_TYPE)
            high_sum = money_total(millions).cast("bigint")
            high = high.cast(MONEY_TOTAL) * _MILLION
        low_sums.append(money_total(compact_amount).cast(MONEY).alias(f"{name}_low"))
        high_sums.append(high_sum.alias(f"{name}_high"))
        totals.append(coalesce(low + high, low, high).cast(MONEY_TOTAL).alias(name))
    # Keep the high parts adjacent so that their zeros compress as a single run.
    return low_sums + high_sums, totals


def aggregate_invoices(trade_lines: DataFrame) -> DataFrame:
    """Aggregate sales lines to one row per invoice, with its earliest date and total gross value."""
    return (
        filter_by_kind(trade_lines, "sale")
        .groupBy(*INVOICE_KEY)
        .agg(
            F.min("doc_date").alias("invoice_date"), money_total("gross").alias("gross")
        )
    )


def compute_net_value_lines(trade_lines: DataFrame) -> DataFrame:
    """Filter to delivered sales, open bills and returns, and add ``pieces`` and ``net_value`` columns.

    Returns include both saleable and unsaleable pieces. Their ``net_value`` is negated, but ``pieces`` is not.
    """
    is_return = col("kind") == "return"
    is_open_bill = (col("kind") == "undelivered") & (col("bill_status") < 3)
    pieces = when(is_return, col("qty") + col("unsaleable_qty")).otherwise(col("qty"))
    net_value = when(is_return, -pieces).otherwise(pieces) * col("net_rate")
    filtered_lines = trade_lines.filter(
        col("kind").isin("sale", "return") | is_open_bill
    )
    return filtered_lines.withColumns({"pieces": pieces, "net_value": net_value})
