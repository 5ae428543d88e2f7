"""Sales rankings and comparisons: top products, retailer ranks, above-average lines and running totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, try_divide

from tradeloom.functions.columns import null_to_zero
from tradeloom.functions.numbers import floor_div
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.ordering import (
    GroupAggregate,
    OrderedRows,
    RunningSum,
    ntile_bucket,
)
from tradeloom.operators.selection import top_n_per_key
from tradeloom.plans.trade import RETAILER_KEY, STOCK_KEY, money_total, filter_by_kind
from tradeloom.sources.schemas import MONEY_TOTAL, require_schema
from tradeloom.sources.scratch import checkpoint
from tradeloom.sources.tables import read_table, read_tables

BEST_SELLERS_SCHEMA = f"distributor_id bigint, place int, sku_id bigint, sku_name string, gross {MONEY_TOTAL}"


def get_best_sellers(
    distributors: DataFrame,
    sales: DataFrame,
    skus: DataFrame,
    *,
    count: int,
    keep_unsold: bool,
) -> DataFrame:
    """Return each distributor's top ``count`` products by gross sales, conforming to ``BEST_SELLERS_SCHEMA``.

    With ``keep_unsold``, a distributor with no sales gets a single row with ``place`` 0.
    """
    totals = (
        sales.dropna(subset="gross")
        .groupBy(*STOCK_KEY)
        .agg(money_total("gross").alias("gross"))
    )
    top_skus = top_n_per_key(
        totals, ["distributor_id"], [desc("gross"), "sku_id"], count
    )
    enriched = lookup_join(
        top_skus, skus.select("sku_id", "sku_name"), "sku_id", hot_in=sales
    )
    result = distributors.select("distributor_id").join(
        enriched, "distributor_id", "left" if keep_unsold else "inner"
    )
    return require_schema(
        result.fillna({"place": 0}), BEST_SELLERS_SCHEMA, "best sellers"
    )


def top_skus_per_distributor(
    spark: SparkSession, data_dir: str, *, count: int = 3, keep_unsold: bool = True
) -> DataFrame:
    """Return each distributor's best-selling products."""
    distributors, trade_lines, skus = read_tables(
        spark, data_dir, "distributors", "trade_lines", "skus"
    )
    return get_best_sellers(
        distributors,
        filter_by_kind(trade_lines, "sale"),
        skus,
        count=count,
        keep_unsold=keep_unsold,
    )


def retailer_rankings(
    spark: SparkSession, data_dir: str, *, bands: int = 11, distributor_bands: int = 3
) -> DataFrame:
    """Rank all retailers by pieces bought, and assign ntile bands overall and per distributor."""
    retailer_totals = (
        filter_by_kind(read_table(spark, data_dir, "trade_lines"), "sale")
        .dropna(subset="retailer_code")
        .groupBy(*RETAILER_KEY)
        .agg(F.sum(null_to_zero("qty")).alias("pieces"))
    )
    retailers = OrderedRows.of(retailer_totals, [desc("pieces"), *RETAILER_KEY])
    tie_groups = retailers.rows.groupBy("pieces").agg(F.min("row_no").alias("rank_no"))
    ranks = OrderedRows.of(tie_groups, ["rank_no"], position="dense_rank_no").rows
    numbered = retailers.with_windows(
        place=RunningSum(lit(1), ["distributor_id"]),
        out_of=GroupAggregate(F.sum, lit(1), ["distributor_id"]),
    ).select("row_no", *RETAILER_KEY, "pieces", "place", "out_of")
    return lookup_join(numbered, ranks, "pieces", hot_in=retailers.rows).select(
        *RETAILER_KEY,
        "pieces",
        "row_no",
        "rank_no",
        "dense_rank_no",
        ntile_bucket("row_no", retailers.count, bands).alias("band"),
        ntile_bucket("place", col("out_of"), distributor_bands).alias(
            "distributor_band"
        ),
    )


def lines_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines whose quantity exceeds both the overall mean and their distributor's mean for the product."""
    sales = filter_by_kind(read_table(spark, data_dir, "trade_lines"), "sale").filter(
        col("qty").isNotNull()
    )
    sums = checkpoint(
        sales.groupBy(*STOCK_KEY).agg(
            F.sum("qty").alias("total"), F.count("qty").alias("lines")
        )
    )

    def mean(total: Column, count: Column) -> Column:
        # An integer exceeds a mean if and only if it exceeds its floor, which avoids a floating-point comparison.
        return struct(
            (total / count).alias("value"), floor_div(total, count).alias("floor")
        )

    overall = sums.select(mean(F.sum("total"), F.sum("lines"))).scalar()
    pair_means = sums.select(*STOCK_KEY, mean(col("total"), col("lines")).alias("pair"))
    return (
        lookup_join(
            sales.filter(col("qty") > overall["floor"]),
            pair_means,
            STOCK_KEY,
            "inner",
            hot_in=sales,
        )
        .filter(col("qty") > col("pair.floor"))
        .select(
            "line_id",
            *STOCK_KEY,
            "qty",
            col("pair.value").alias("pair_avg"),
            overall["value"].alias("overall_avg"),
        )
    )


def running_sales_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running gross sales for every sales line, both overall and per distributor.

    ``rows_total`` ends at the current line (ROWS frame), while ``range_total`` includes its whole day (RANGE frame).
    """
    sales = filter_by_kind(read_table(spark, data_dir, "trade_lines"), "sale")
    lines = OrderedRows.of(
        sales.select("line_id", "doc_date", "distributor_id", "gross"),
        ["doc_date", "line_id"],
    )
    totals = lines.with_windows(
        running_count=RunningSum(col("gross").isNotNull().cast("int")),
        rows_total=RunningSum("gross"),
        day_so_far=RunningSum("gross", ["doc_date"]),
        whole_day=GroupAggregate(F.sum, "gross", ["doc_date"]),
        distributor_total=RunningSum("gross", ["distributor_id"]),
    )
    prior_days_total = null_to_zero("rows_total") - null_to_zero("day_so_far")
    return totals.select(
        "line_id",
        "doc_date",
        "running_count",
        col("rows_total").cast(MONEY_TOTAL),
        try_divide(col("rows_total").cast("double"), "running_count").alias(
            "running_avg"
        ),
        coalesce(prior_days_total + col("whole_day"), "rows_total")
        .cast(MONEY_TOTAL)
        .alias("range_total"),
        col("distributor_total").cast(MONEY_TOTAL),
    )
