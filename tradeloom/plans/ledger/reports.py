"""Reports published with the ledger: control totals and sales per representative."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tradeloom.operators.joins import lookup_join
from tradeloom.plans.ledger.entries import (
    build_direct_entries,
    build_indirect_sales_entries,
)
from tradeloom.plans.periods import DEFAULT_AS_OF, WeekRange
from tradeloom.plans.staff.people import display_name
from tradeloom.plans.trade import money_total
from tradeloom.sources.tables import read_table, read_tables


def compute_control_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate amount and line count by week, distributor, line type and confirmation flag, excluding IR lines."""
    return (
        ledger.filter(col("sale_flag") != "IR")
        .groupBy("week_start", "distributor_id", "sale_flag", "confirmed")
        .agg(money_total("amount").alias("total"), count("sku_id").alias("line_count"))
    )


def build_rep_details(ledger: DataFrame, retailers: DataFrame) -> DataFrame:
    """Return each distributor's weekly indirect sales, repeated for every representative assigned to any of its retailers."""
    rep_distributors = (
        retailers.filter(col("rep_id") != 0)
        .select("rep_id", "distributor_id")
        .distinct()
    )
    weekly_sales = (
        ledger.filter(col("sale_flag") == "IS")
        .groupBy("distributor_id", "week_start")
        .agg(money_total("amount").alias("total_sales"))
    )
    return lookup_join(
        rep_distributors, weekly_sales, "distributor_id", "inner", hot_in=retailers
    )


def build_rep_headers(details: DataFrame, staff: DataFrame) -> DataFrame:
    """Aggregate the detail rows to one row per representative and week."""
    return (
        details.groupBy("rep_id", "week_start")
        .agg(
            money_total("total_sales").alias("total_sales"),
            count("*").alias("distributor_count"),
        )
        .join(
            staff.select(
                col("staff_id").alias("rep_id"), display_name().alias("rep_name")
            ),
            "rep_id",
            "left",
        )
        .select("rep_id", "week_start", "rep_name", "total_sales", "distributor_count")
    )


def ledger_control_totals(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute ledger control totals for every completed week, directly from the input tables."""
    trade_lines, billing_lines, retailers, distributors, skus = read_tables(
        spark,
        data_dir,
        "trade_lines",
        "billing_lines",
        "retailers",
        "distributors",
        "skus",
    )
    weeks = WeekRange.ended_by(as_of)
    indirect_entries = build_indirect_sales_entries(trade_lines, retailers, skus, weeks)
    direct_entries = build_direct_entries(billing_lines, distributors, skus, weeks)
    return compute_control_totals(
        indirect_entries.unionByName(direct_entries, allowMissingColumns=True)
    )


def rep_sales_details(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute weekly key-account sales per representative and distributor, directly from the input tables."""
    trade_lines, retailers, skus = read_tables(
        spark, data_dir, "trade_lines", "retailers", "skus"
    )
    return build_rep_details(
        build_indirect_sales_entries(
            trade_lines, retailers, skus, WeekRange.ended_by(as_of)
        ),
        retailers,
    )


def rep_sales_summary(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Credit each representative with the weekly key-account sales of the distributors they serve."""
    return build_rep_headers(
        rep_sales_details(spark, data_dir, as_of=as_of),
        read_table(spark, data_dir, "staff"),
    )
