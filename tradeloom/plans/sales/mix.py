"""Metrics for finding distributors whose sales mix deviates from the overall network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    asin,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from tradeloom.operators.joins import lookup_join
from tradeloom.plans.trade import STOCK_KEY, filter_by_kind
from tradeloom.sources.scratch import checkpoint
from tradeloom.sources.tables import read_table


def sales_mix_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product mix deviation and return rate as angles, in radians, for each distributor with sales.

    ``mix_angle`` is the angle between the distributor's and the network's vectors of pieces sold per product,
    and is 0 if they are proportional. ``return_angle`` is ``asin(sqrt(returned / (sold + returned)))``.
    """
    lines = filter_by_kind(read_table(spark, data_dir, "trade_lines"), "sale", "return")
    qty, unsaleable_qty = (greatest(name, lit(0)) for name in ("qty", "unsaleable_qty"))
    is_sale = col("kind") == "sale"
    sku_totals = checkpoint(
        lines.groupBy(*STOCK_KEY).agg(
            F.sum(when(is_sale, qty).otherwise(0)).alias("sold"),
            F.sum(when(is_sale, 0).otherwise(qty + unsaleable_qty)).alias("returned"),
        )
    )
    network = (
        sku_totals.filter(col("sold") > 0)
        .groupBy("sku_id")
        .agg(F.sum("sold").alias("all_sold"))
    )
    # Zero-scale decimals keep the sums exact, so they do not depend on row order.
    sku_sold, all_sold = (
        col(name).cast("decimal(18,0)") for name in ("sold", "all_sold")
    )
    overall = network.select(
        struct(F.sum(all_sold * all_sold).alias("square"), count("*").alias("skus"))
    ).scalar()
    share = when(col("sold") > 0, col("sold") / col("all_sold"))
    totals = (
        lookup_join(sku_totals, network, "sku_id")
        .groupBy("distributor_id")
        .agg(
            F.sum("sold").alias("sold_pieces"),
            F.sum("returned").alias("returned_pieces"),
            F.sum(sku_sold * all_sold).alias("product"),
            F.sum(sku_sold * sku_sold).alias("square"),
            when(F.min(share) == F.max(share), count(share)).alias(
                "skus_in_proportion"
            ),
        )
    )
    sold = col("sold_pieces")
    returned = col("returned_pieces")
    cosine = least(
        col("product") / (sqrt("square") * sqrt(overall["square"])), lit(1.0)
    )
    # acos amplifies floating-point error near 1, so an exactly proportional mix is special-cased to 0.
    mix_angle = when(col("skus_in_proportion") == overall["skus"], 0.0).otherwise(
        acos(cosine)
    )
    return_angle = asin(sqrt(returned / (sold + returned)))
    return totals.filter(sold > 0).select(
        "distributor_id",
        sold,
        returned,
        mix_angle.alias("mix_angle"),
        return_angle.alias("return_angle"),
    )
