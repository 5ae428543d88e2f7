"""Resolve the unit of measure in which a distributor orders a product."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, nullif, struct

from tradeloom.functions.columns import first_matching_case, null_to_zero
from tradeloom.operators.selection import first_per_key
from tradeloom.plans.periods import DEFAULT_AS_OF
from tradeloom.plans.products import piece_ratios, pieces_per_unit, with_piece_ratio
from tradeloom.plans.replenishment.scope import OrderRunScope
from tradeloom.plans.trade import STOCK_KEY, filter_by_kind

_DEFAULT_UNIT_COLUMNS = ("planning_unit", "sale_unit", "base_unit")


def _get_default_units(scope: OrderRunScope) -> DataFrame:
    """Return the default unit and ratio of each product for which any due distributor has demand or an override."""
    unit = coalesce(*(nullif(name, lit("")) for name in _DEFAULT_UNIT_COLUMNS))
    default_unit = struct(
        unit.alias("unit"), pieces_per_unit(unit, piece_ratios()).alias("ratio")
    )
    return scope.skus.join(scope.wanted, "sku_id", "semi").select(
        "sku_id", default_unit.alias("default")
    )


def _get_distributor_units(scope: OrderRunScope) -> DataFrame:
    """Return each distributor's latest unit selection per product, with its ratio."""
    unit_inputs = with_piece_ratio(
        filter_by_kind(scope.inputs, "unit").dropna(subset="unit"), scope.skus
    )
    latest = first_per_key(unit_inputs, STOCK_KEY, [desc("input_id")])
    return latest.select(*STOCK_KEY, struct("unit", "ratio").alias("own"))


def with_order_unit(lines: DataFrame, scope: OrderRunScope) -> DataFrame:
    """Add ``unit``, its ``ratio`` to pieces and ``exception_flag``. A distributor's unit overrides the default.

    The flag is product-level: 'P' if no due distributor has demand or an override for the product, so it
    has no default unit; 'U' if its default unit is missing or has no usable ratio; otherwise 'N'.
    """
    joined = lines.join(_get_distributor_units(scope), STOCK_KEY, "left").join(
        _get_default_units(scope), "sku_id", "left"
    )
    resolved = coalesce("own", "default")
    flag = first_matching_case(
        {"P": col("default").isNull(), "U": null_to_zero("default.ratio") == 0}, "N"
    )
    return joined.withColumns(
        {"unit": resolved.unit, "ratio": resolved.ratio, "exception_flag": flag}
    ).drop("own", "default")


def order_units(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the order unit and its size in pieces per due distributor and planning product."""
    scope = OrderRunScope.read(spark, data_dir, as_of)
    return with_order_unit(scope.blank_lines(), scope).select(
        *STOCK_KEY, "unit", "ratio", "exception_flag"
    )
