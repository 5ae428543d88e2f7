"""Reports on discounts, free-goods schemes and promotion payouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, when

from tradeloom.functions.columns import all_of
from tradeloom.functions.dates import format_date_digits
from tradeloom.functions.numbers import int_div
from tradeloom.operators.joins import lookup_join
from tradeloom.plans.periods import BusinessMonth, month_label, with_calendar
from tradeloom.plans.products import get_active_schemes
from tradeloom.plans.trade import DISCOUNT_COLUMNS, RETAILER_KEY, filter_by_kind
from tradeloom.sources.store import TableStore
from tradeloom.sources.tables import read_table, read_tables

SCHEME_PAYOUTS = "scheme_payouts"


def scheme_payout(
    spark: SparkSession,
    data_dir: str,
    *,
    month: BusinessMonth | None = None,
    store_dir: str | None = None
) -> DataFrame:
    """Extract promotion payouts by the business month in which their payout run started.

    The output is partitioned by month. Passing ``month`` overwrites only that partition.
    """
    store = TableStore(spark, store_dir)
    with store.commit("scheme_payout") as txn:
        trade_lines, calendar = read_tables(
            spark, data_dir, "trade_lines", "business_calendar", verify=True
        )
        entries = trade_lines.select(
            "*", posexplode("payouts").alias("index", "payout")
        )
        payouts = with_calendar(
            entries, calendar, "payout.run_started_at", month=month
        ).select(
            "line_id",
            (col("index") + 1).alias("entry_no"),
            "biz_year",
            "biz_month",
            *RETAILER_KEY,
            "doc_no",
            "sku_id",
            format_date_digits("doc_date").alias("invoice_day"),
            "payout.scheme_code",
            "payout.scheme_type",
            "payout.amount",
            "payout.claimable",
        )
        txn.replace_parts(
            SCHEME_PAYOUTS,
            payouts,
            part=month_label(),
            replaces=lambda partition: not month or partition == str(month),
        )
    return store.read(SCHEME_PAYOUTS, [str(month)] if month else None)


def sales_under_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to every free-goods scheme in effect for its zone and date, and compute the free pieces."""
    trade_lines, distributors, skus = read_tables(
        spark, data_dir, "trade_lines", "distributors", "skus"
    )
    zones = distributors.select("distributor_id", "zone_code")
    sales = lookup_join(
        filter_by_kind(trade_lines, "sale"), zones, "distributor_id", "inner"
    )
    is_effective = col("doc_date").between(col("from_date"), col("to_date"))
    is_eligible = all_of(col(name) > 0 for name in ("qty", "base_qty", "free_qty"))
    free_pieces = when(
        is_eligible, int_div("qty", col("base_qty")) * col("free_qty")
    ).otherwise(0)
    return lookup_join(
        sales,
        get_active_schemes(skus),
        ["sku_id", "zone_code"],
        "inner",
        where=is_effective,
    ).select(
        "line_id",
        "entry_no",
        "sku_id",
        "zone_code",
        "qty",
        free_pieces.alias("free_pieces"),
    )


def unpivot_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the discount columns of sales lines into name and amount rows, dropping null amounts."""
    return (
        filter_by_kind(read_table(spark, data_dir, "trade_lines"), "sale")
        .unpivot(
            ["line_id", "distributor_id"],
            list(DISCOUNT_COLUMNS),
            "discount_name",
            "amount",
        )
        .filter(col("amount").isNotNull())
        .select("line_id", "discount_name", "distributor_id", "amount")
    )
