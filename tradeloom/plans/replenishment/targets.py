"""Target stock levels for distributors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, inline, lit, max_by, nullifzero

from tradeloom.functions.columns import deduplicate_entries, null_to_zero
from tradeloom.functions.numbers import truncated_percent_of
from tradeloom.operators.mutations import delete_where
from tradeloom.operators.selection import first_per_key
from tradeloom.plans.periods import (
    DEFAULT_AS_OF,
    BusinessDay,
    get_business_day,
    business_month,
)
from tradeloom.plans.replenishment.scope import OrderRunScope
from tradeloom.plans.trade import STOCK_KEY, filter_by_kind
from tradeloom.sources.tables import read_table, read_tables

# Sales peak towards the end of a business month, so these weeks carry extra stock.
UPLIFT_COLUMNS = {4: "w4_pct", 5: "w5_pct", 6: "w6_pct"}


def get_effective_overrides(
    plan_inputs: DataFrame, business_day: BusinessDay
) -> DataFrame:
    """Return the latest override per distributor and product that starts in or before the day's business month.

    An override with neither safety days nor target pieces cancels earlier ones and is not returned itself.
    """
    overrides = filter_by_kind(plan_inputs, "override").dropna(
        subset=["biz_year", "biz_month"]
    )
    overrides = overrides.filter(business_month() <= business_day.month.literal())
    latest = first_per_key(
        overrides, STOCK_KEY, [desc("biz_year"), desc("biz_month"), desc("input_id")]
    )
    return latest.filter((col("safety_days") != 0) | (col("target_pieces") != 0))


def with_target_stock(
    lines: DataFrame, scope: OrderRunScope, business_day: BusinessDay
) -> DataFrame:
    """Add the target before (``plain_qty``) and after (``target_qty``) the uplift, and drop expired promotions.

    The base target is the override's ``target_pieces`` if non-zero, otherwise safety days times average daily demand.
    """
    demand = filter_by_kind(scope.inputs, "demand").groupBy(*STOCK_KEY)
    demand = demand.agg(max_by("avg_daily_qty", "input_id").alias("avg_daily_qty"))
    overrides = get_effective_overrides(scope.inputs, business_day).select(
        *STOCK_KEY, "target_pieces", "safety_days"
    )
    uplifts = scope.skus.select(
        "sku_id", inline(deduplicate_entries("uplifts", lambda entry: entry.zone_code))
    ).select(
        "sku_id",
        "zone_code",
        null_to_zero(UPLIFT_COLUMNS.get(business_day.week, lit(0))).alias("uplift_pct"),
    )
    active_lines = delete_where(lines, col("promo_end") < business_day.day)
    safety_stock_qty = col("avg_daily_qty") * col("safety_days")
    return (
        active_lines.join(demand, STOCK_KEY, "left")
        .join(overrides, STOCK_KEY, "left")
        .join(uplifts, ["sku_id", "zone_code"], "left")
        .fillna(0, ["avg_daily_qty", "safety_days", "uplift_pct"])
        .withColumn(
            "plain_qty", coalesce(nullifzero("target_pieces"), safety_stock_qty)
        )
        .withColumn(
            "target_qty",
            col("plain_qty") + truncated_percent_of("plain_qty", col("uplift_pct")),
        )
    )


def effective_overrides(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the effective planning override for each distributor and product that has one."""
    plan_inputs, calendar = read_tables(
        spark, data_dir, "plan_inputs", "business_calendar"
    )
    return get_effective_overrides(
        plan_inputs, get_business_day(calendar, as_of)
    ).select(
        *STOCK_KEY,
        "input_id",
        "biz_year",
        "biz_month",
        "avg_daily_qty",
        "target_pieces",
        "safety_days"
    )


def target_stock(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute target stock per due distributor and planning product."""
    scope = OrderRunScope.read(spark, data_dir, as_of)
    business_day = get_business_day(
        read_table(spark, data_dir, "business_calendar"), as_of
    )
    return with_target_stock(scope.blank_lines(), scope, business_day).select(
        *STOCK_KEY, "avg_daily_qty", "plain_qty", "uplift_pct", "target_qty"
    )
