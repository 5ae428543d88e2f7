"""Sales totals by geography, channel and brand.

Lines are pre-aggregated per distributor before the distributor join, and to the finest grain before
subtotals expand the rows, so neither step processes a skewed key or the full table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count, grouping_id, lit, lpad, trunc

from tradeloom.functions.text import fold
from tradeloom.operators.joins import lookup_join
from tradeloom.plans.trade import RETAILER_KEY, money_total, filter_by_kind
from tradeloom.sources.tables import read_tables

AREA_LEVELS = ("region_code", "zone_code", "territory_code")
CUBE_DIMENSIONS = ("region_code", "channel", "brand")
MAIN_CHANNELS = ("general", "modern", "pharmacy")


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and distinct buying retailers by territory, zone and region, with a grand total.

    Rolled-up levels show 'ALL' and missing codes show 'UNKNOWN'; ``depth`` is the number of levels grouped by.
    """
    trade_lines, distributors = read_tables(
        spark, data_dir, "trade_lines", "distributors"
    )
    aggs = [
        F.sum("line_count").alias("line_count"),
        money_total("gross").alias("gross"),
    ]
    # A retailer belongs to one distributor, so per-distributor distinct counts are additive at every level.
    per_distributor = (
        filter_by_kind(trade_lines, "sale")
        .groupBy(*RETAILER_KEY)
        .agg(count("*").alias("line_count"), F.sum("gross").alias("gross"))
        .groupBy("distributor_id")
        .agg(*aggs, count("retailer_code").alias("retailer_count"))
    )
    depth = (len(AREA_LEVELS) - bit_count(grouping_id())).alias("depth")
    return (
        per_distributor.join(distributors, "distributor_id", "left")
        .fillna("UNKNOWN", list(AREA_LEVELS))
        .rollup(*AREA_LEVELS)
        .agg(depth, *aggs, F.sum("retailer_count").alias("retailer_count"))
        .fillna("ALL", list(AREA_LEVELS))
        .select("depth", *AREA_LEVELS, "line_count", "gross", "retailer_count")
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of region, channel and brand.

    ``level_id`` is the grouping ID bitmask: 4, 2 and 1 are set when region, channel and brand are rolled up,
    which distinguishes subtotal nulls from missing values.
    """
    trade_lines, distributors, skus = read_tables(
        spark, data_dir, "trade_lines", "distributors", "skus"
    )
    aggs = [
        F.sum("line_count").alias("line_count"),
        F.sum("qty").alias("qty"),
        money_total("gross").alias("gross"),
    ]
    pre_aggregated = (
        lookup_join(
            filter_by_kind(trade_lines, "sale"),
            skus.select("sku_id", "brand"),
            "sku_id",
        )
        .withColumn("line_count", lit(1))
        .groupBy("distributor_id", "brand")
        .agg(*aggs)
        .join(distributors, "distributor_id", "left")
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*aggs)
    )
    level_bits = lpad(F.bin("level_id"), len(CUBE_DIMENSIONS), "0").alias("level_bits")
    return (
        pre_aggregated.cube(*CUBE_DIMENSIONS)
        .agg(grouping_id().cast("int").alias("level_id"), *aggs)
        .select("level_id", *CUBE_DIMENSIONS, level_bits, "line_count", "qty", "gross")
    )


def sales_pivot_by_channel(
    spark: SparkSession, data_dir: str, *, channels: Sequence[str] = MAIN_CHANNELS
) -> DataFrame:
    """Pivot gross sales per product and calendar month into one column per channel (named in lower case)."""
    trade_lines, distributors = read_tables(
        spark, data_dir, "trade_lines", "distributors"
    )
    return (
        filter_by_kind(trade_lines, "sale")
        .groupBy(
            "distributor_id", "sku_id", trunc("doc_date", "month").alias("month_start")
        )
        .agg(F.sum("gross").alias("gross"))
        .join(
            distributors.select("distributor_id", fold("channel").alias("channel")),
            "distributor_id",
            "left",
        )
        .groupBy("sku_id", "month_start")
        .pivot("channel", list(channels))
        .agg(money_total("gross"))
    )
