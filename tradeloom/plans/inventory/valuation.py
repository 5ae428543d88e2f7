"""Month-end inventory valuation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, when

from tradeloom.functions.columns import null_to_zero
from tradeloom.plans.trade import STOCK_KEY, filter_by_kind
from tradeloom.sources.schemas import MONEY_TOTAL
from tradeloom.sources.tables import read_table

LAST_ARCHIVED_YEAR = 2016


def closing_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value non-zero month-end stock at list, retailer and net prices.

    List and retailer values treat a null price as 0, and are rounded to whole amounts after ``LAST_ARCHIVED_YEAR``.
    """
    year = F.year("reported_at")

    def compute_stock_value(price_col: str) -> Column:
        value = null_to_zero(price_col) * col("qty")
        return when(year <= LAST_ARCHIVED_YEAR, value).otherwise(
            F.round(value).cast(MONEY_TOTAL)
        )

    return (
        filter_by_kind(read_table(spark, data_dir, "stock_reports"), "month_end")
        .filter(col("qty") != 0)
        .select(
            "report_id",
            year.alias("stock_year"),
            month("reported_at").alias("stock_month"),
            *STOCK_KEY,
            "qty",
            compute_stock_value("list_price").alias("list_value"),
            compute_stock_value("retailer_price").alias("retailer_value"),
            (col("net_rate") * col("qty")).alias("net_value"),
        )
    )
