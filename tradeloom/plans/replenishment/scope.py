"""Selection of the distributors and products in scope for an order run."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    nullifzero,
)

from tradeloom.functions.columns import holds, all_flags_set
from tradeloom.operators.joins import cross_join_dimension, lookup_join
from tradeloom.operators.mutations import align_to_schema
from tradeloom.plans.periods import DEFAULT_AS_OF
from tradeloom.plans.trade import filter_by_kind
from tradeloom.sources.tables import read_table, read_tables


def _is_active_product() -> Column:
    return all_flags_set("active") & (col("deleted") != "Y")


def _resolve_planning_sku_id() -> Column:
    """Return the explicit planning product ID, falling back to the parent's, then the product's own. Not recursive."""
    return coalesce("planning_sku_id", nullifzero("parent_id"), "sku_id")


def get_planning_products(skus: DataFrame) -> DataFrame:
    """Return the active, planning-enabled products that are the planning product of at least one such product."""
    enabled_skus = skus.filter(_is_active_product() & all_flags_set("planning_enabled"))
    return enabled_skus.join(
        enabled_skus.select(_resolve_planning_sku_id().alias("sku_id")),
        "sku_id",
        "semi",
    )


def build_planning_map(skus: DataFrame) -> DataFrame:
    """Map each active product to its planning product. A planning product also maps to itself."""
    candidate_ids = explode(
        array_distinct(array(_resolve_planning_sku_id(), "sku_id"))
    ).alias("planning_sku_id")
    planning_skus = get_planning_products(skus).select(
        col("sku_id").alias("planning_sku_id")
    )
    return (
        skus.filter(_is_active_product())
        .select("sku_id", candidate_ids)
        .join(planning_skus, "planning_sku_id", "semi")
    )


def with_planning_product(
    df: DataFrame, skus: DataFrame, *, hot_in: DataFrame | None = None
) -> DataFrame:
    """Join each row to every ``planning_sku_id`` of its product, dropping rows with no planning product."""
    return lookup_join(df, build_planning_map(skus), "sku_id", "inner", hot_in=hot_in)


def get_current_inputs(plan_inputs: DataFrame) -> DataFrame:
    """Return the planning inputs, keeping demand rows from the latest run only."""
    latest_run_id = (
        filter_by_kind(plan_inputs, "demand").agg(F.max("run_id")).first()[0]
    )
    return plan_inputs.filter(
        (col("kind") != "demand") | (col("run_id") == latest_run_id)
    )


def get_due_distributors(
    distributors: DataFrame, inputs: DataFrame, day: date
) -> DataFrame:
    """Return the active, enabled distributors scheduled for ``day`` that have current demand or a positive override."""
    is_positive_override = (col("kind") == "override") & (
        greatest("avg_daily_qty", "safety_days") > 0
    )
    eligibility_flags = (
        inputs.filter((col("kind") == "demand") | is_positive_override)
        .groupBy("distributor_id")
        .agg(
            bool_or(col("kind") == "demand").alias("has_demand"),
            bool_or(holds(is_positive_override)).alias("has_override"),
        )
    )
    return get_scheduled_distributors(distributors, day).join(
        eligibility_flags, "distributor_id"
    )


def get_scheduled_distributors(distributors: DataFrame, day: date) -> DataFrame:
    return distributors.filter(
        all_flags_set("active", "planning_enabled") & array_contains("order_dates", day)
    )


def filter_by_distributors(
    df: DataFrame, distributor_ids: Sequence[int] | None
) -> DataFrame:
    """Filter to the given distributors, or return all rows if ``distributor_ids`` is None."""
    return (
        df
        if distributor_ids is None
        else df.filter(col("distributor_id").isin(list(distributor_ids)))
    )


@dataclass(frozen=True)
class OrderRunScope:
    """Inputs shared by the stages of one day's order run.

    ``inputs`` and ``due`` may be filtered to a subset of distributors. ``wanted`` never is: it lists the products for
    which any due distributor has demand or an override, so an order is identical in filtered and full runs.
    """

    day: date
    skus: DataFrame
    inputs: DataFrame
    due: DataFrame
    wanted: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        day: date,
        *,
        distributor_ids: Sequence[int] | None = None,
        demand: DataFrame | None = None,
        verify: bool = False,
    ) -> Self:
        """Load the scope. If given, ``demand`` (``avg_daily_qty`` by distributor and product) is rounded and replaces the input demand."""
        distributors, skus, plan_inputs = read_tables(
            spark, data_dir, "distributors", "skus", "plan_inputs", verify=verify
        )
        if demand is None:
            inputs = get_current_inputs(plan_inputs)
        else:
            demand_inputs = demand.withColumns(
                {"kind": lit("demand"), "input_id": lit(0)}
            )
            rounded_demand = demand_inputs.withColumn(
                "avg_daily_qty", F.round("avg_daily_qty").cast("bigint")
            )
            inputs = plan_inputs.filter(col("kind") != "demand").union(
                align_to_schema(rounded_demand, plan_inputs)
            )
        due = get_due_distributors(distributors, inputs, day)
        due_inputs = lookup_join(
            filter_by_kind(inputs, "demand", "override"),
            due.select("distributor_id"),
            "distributor_id",
            "semi",
        )
        filtered_inputs, filtered_due = (
            filter_by_distributors(df, distributor_ids) for df in (inputs, due)
        )
        return cls(
            day,
            skus,
            filtered_inputs,
            filtered_due,
            due_inputs.select("sku_id").distinct(),
        )

    def blank_lines(self, distributors: DataFrame | None = None) -> DataFrame:
        """Cross join planning products with ``distributors``, which defaults to the due distributors.

        Lines are evenly distributed across products and distributors, so joins on them need no skew handling.
        """
        products = get_planning_products(self.skus).select(
            "sku_id", "promo_end", "channels", "multiplier"
        )
        return cross_join_dimension(
            self.due if distributors is None else distributors, products
        )


def planning_sku_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every active product to the product under which its stock and demand are planned."""
    return build_planning_map(read_table(spark, data_dir, "skus")).select(
        "sku_id", "planning_sku_id"
    )


def due_distributors(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the distributors due a replenishment order on ``as_of``, with flags showing why they qualify."""
    distributors, plan_inputs = read_tables(
        spark, data_dir, "distributors", "plan_inputs"
    )
    return get_due_distributors(
        distributors, get_current_inputs(plan_inputs), as_of
    ).select("distributor_id", "has_demand", "has_override")
