"""Sales coverage and gap analysis across distributors, retailers and products."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    xxhash64,
)

from tradeloom.functions.columns import holds, all_flags_set, null_to_zero
from tradeloom.functions.dates import (
    FIRST_FISCAL_MONTH,
    calendar_month_label,
    between_dates,
)
from tradeloom.operators.joins import cross_join_dimension, lookup_join
from tradeloom.plans.periods import DEFAULT_AS_OF
from tradeloom.plans.trade import RETAILER_KEY, filter_by_kind
from tradeloom.sources.tables import read_table, read_tables

# 2**14 registers give a standard error below 1% and take 8 KB per sketch.
REACH_SKETCH_BITS = 14


def unsold_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each active distributor, return the brands it has never sold that have at least one active product."""
    distributors, skus, trade_lines = read_tables(
        spark, data_dir, "distributors", "skus", "trade_lines"
    )
    branded_skus = skus.filter(col("brand").isNotNull())
    brands = (
        branded_skus.filter(all_flags_set("active"))
        .groupBy("brand")
        .agg(count("*").alias("active_skus"))
    )
    # Apply the anti join's implied null filter explicitly, so both uses of this DataFrame share one shuffle.
    sold_pairs = (
        lookup_join(
            filter_by_kind(trade_lines, "sale"),
            branded_skus.select("sku_id", "brand"),
            "sku_id",
            "inner",
        )
        .select("distributor_id", "brand")
        .filter(col("distributor_id").isNotNull())
        .distinct()
    )
    seller_counts = sold_pairs.groupBy("brand").agg(
        count("*").alias("selling_distributors")
    )
    all_pairs = cross_join_dimension(
        distributors.filter(all_flags_set("active")).select("distributor_id"), brands
    )
    return lookup_join(
        all_pairs.join(sold_pairs, ["distributor_id", "brand"], "anti"),
        seller_counts,
        "brand",
        hot_in=all_pairs,
    ).select(
        "distributor_id",
        "brand",
        "active_skus",
        null_to_zero("selling_distributors").alias("selling_distributors"),
    )


def idle_retailers(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Return retailers with no sale in the last ``days`` days, along with their last sale date.

    ``certain`` is false if the retailer's distributor has a sale with a null ``retailer_code`` in that window.
    """
    retailers, trade_lines = read_tables(spark, data_dir, "retailers", "trade_lines")
    window_start = as_of - timedelta(days=days - 1)
    sales = filter_by_kind(trade_lines, "sale").filter(
        between_dates("doc_date", last=as_of)
    )
    last_sales = sales.groupBy(*RETAILER_KEY).agg(
        F.max("doc_date").alias("last_sale_date")
    )
    distributors_with_unattributed_sales = (
        sales.filter(
            col("retailer_code").isNull() & between_dates("doc_date", window_start)
        )
        .select("distributor_id", lit(False).alias("certain"))
        .distinct()
    )
    idle = retailers.join(last_sales, RETAILER_KEY, "left").filter(
        ~holds(between_dates("last_sale_date", window_start))
    )
    return (
        lookup_join(
            idle,
            distributors_with_unattributed_sales,
            "distributor_id",
            hot_in=retailers,
        )
        .fillna({"certain": True})
        .select("retailer_id", *RETAILER_KEY, "certain", "last_sale_date")
    )


def assortment_retention(
    spark: SparkSession, data_dir: str, *, first_year: int = 2018
) -> DataFrame:
    """Count the retailer-product pairs retained, lost and gained per distributor from one fiscal year to the next."""
    start, second_year_start, end = (
        date(first_year + offset, FIRST_FISCAL_MONTH, 1) for offset in range(3)
    )
    sales = filter_by_kind(read_table(spark, data_dir, "trade_lines"), "sale")
    pairs = (
        sales.filter((col("doc_date") >= start) & (col("doc_date") < end))
        .groupBy(*RETAILER_KEY, "sku_id")
        .agg(
            (F.min("doc_date") < second_year_start).alias("before"),
            (F.max("doc_date") >= second_year_start).alias("after"),
            count("*").alias("line_count"),
        )
    )
    return pairs.groupBy("distributor_id").agg(
        count_if(col("before") & col("after")).alias("kept"),
        count_if(~col("after")).alias("lost"),
        count_if(~col("before")).alias("gained"),
        count("*").alias("either_count"),
        F.sum("line_count").alias("line_count"),
    )


def approx_retailer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct retailers that bought each product, per calendar month and overall (period 'ALL').

    The trade lines are scanned once: the overall estimate comes from the union of the monthly HyperLogLog sketches.
    """
    monthly_sketches = (
        filter_by_kind(read_table(spark, data_dir, "trade_lines"), "sale")
        .filter(col("retailer_code").isNotNull())
        .groupBy("sku_id", trunc("doc_date", "month").alias("month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg(xxhash64(*RETAILER_KEY), REACH_SKETCH_BITS).alias(
                "retailers"
            ),
        )
    )
    periods = array(calendar_month_label("month"), lit("ALL"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("sku_id", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("retailers")).alias("reach"),
        )
    )


def product_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total pieces sold and last sale date per product. Both are null for products with no sales."""
    skus, trade_lines = read_tables(spark, data_dir, "skus", "trade_lines")
    sales_by_sku = filter_by_kind(trade_lines, "sale").groupBy("sku_id")
    totals = sales_by_sku.agg(
        F.sum("qty").alias("qty_sold"), F.max("doc_date").alias("last_sale_date")
    )
    return skus.select("sku_id", "sku_name").join(totals, "sku_id", "left")
