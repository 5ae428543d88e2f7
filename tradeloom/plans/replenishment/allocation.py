"""Order quantity constraints: monthly allocations of scarce products, and order multiples."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    least,
    lit,
    max_by,
    try_divide,
    when,
)

from tradeloom.functions.columns import first_matching_case, all_flags_set
from tradeloom.operators.joins import lookup_join
from tradeloom.plans.periods import BusinessMonth
from tradeloom.plans.replenishment.scope import OrderRunScope
from tradeloom.plans.trade import STOCK_KEY, filter_by_kind
from tradeloom.sources.tables import read_tables

# Returns the order quantity, in pieces, for lines whose ``adjust_rule`` is not 'none'. The expression may reference
# ``adjust_rule``, ``net_qty``, ``ratio``, ``pack_qty``, ``multiplier`` and ``remaining`` (the allocation balance).
Adjustment = Callable[[], Column]

_MONTH_KEY = ["biz_year", "biz_month"]


def compute_remaining_allocations(plan_inputs: DataFrame, skus: DataFrame) -> DataFrame:
    """Compute each allocation's balance after the month's invoices and returns. The balance may be negative.

    Invoices are summed over all products with the same ``planning_sku_id``, returns only over the active ones.
    """
    monthly_inputs = plan_inputs.dropna(subset=_MONTH_KEY)
    sku_families = skus.dropna(subset="planning_sku_id").select(
        "sku_id",
        "planning_sku_id",
        (all_flags_set("active") & (col("deleted") == "N")).alias("live"),
    )
    family_key = ["distributor_id", "planning_sku_id", *_MONTH_KEY]
    usage = (
        lookup_join(
            filter_by_kind(monthly_inputs, "invoiced"), sku_families, "sku_id", "inner"
        )
        .groupBy(*family_key)
        .agg(
            F.sum("invoiced_qty").alias("invoiced_qty"),
            F.sum(when(col("live"), col("returned_qty"))).alias("returned_qty"),
        )
    )
    qty_columns = ["allocated_qty", "invoiced_qty", "returned_qty"]
    remaining = col("allocated_qty") - (col("invoiced_qty") - col("returned_qty"))
    return (
        lookup_join(
            filter_by_kind(monthly_inputs, "allocation"), sku_families, "sku_id"
        )
        .groupBy(*family_key, "sku_id")
        .agg(max_by("allocated_qty", "input_id").alias("allocated_qty"))
        .join(usage, family_key, "left")
        .fillna(0, qty_columns)
        .select(*STOCK_KEY, *_MONTH_KEY, *qty_columns, remaining.alias("remaining"))
    )


def with_adjust_rule(
    lines: DataFrame, scope: OrderRunScope, month: BusinessMonth
) -> DataFrame:
    """Add the ``remaining`` allocation and ``adjust_rule``. Order multiples take precedence over allocations."""
    allocations = compute_remaining_allocations(
        scope.inputs.filter(month.holds_row()), scope.skus
    ).filter(col("allocated_qty") > 0)
    rule = first_matching_case(
        {
            "multiplier": col("multiplier") > 0,
            "allocation": col("remaining").isNotNull(),
        },
        "none",
    )
    return lines.join(
        allocations.select(*STOCK_KEY, "remaining"), STOCK_KEY, "left"
    ).withColumn("adjust_rule", rule)


def standard_adjustment() -> Column:
    """Round the net requirement up to the order multiple, or cap it at the whole packs left in the allocation."""
    pack_size = when(col("ratio") > 0, col("ratio"))
    lot_size = pack_size * col("multiplier")
    rounded_qty = ceil(try_divide("net_qty", lot_size)).cast("bigint") * lot_size
    allocation_cap = (
        floor(greatest("remaining", lit(0)) / pack_size).cast("bigint") * pack_size
    )
    return when(col("adjust_rule") == "multiplier", rounded_qty).otherwise(
        least("pack_qty", allocation_cap)
    )


def allocation_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining allocation per distributor, product and month."""
    return compute_remaining_allocations(
        *read_tables(spark, data_dir, "plan_inputs", "skus")
    )
