"""Checks for zero-value and duplicate document lines that would distort sales figures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from tradeloom.functions.columns import null_to_zero
from tradeloom.plans.trade import INVOICE_KEY, RETAILER_KEY, filter_by_kind
from tradeloom.sources.schemas import MONEY_TOTAL
from tradeloom.sources.tables import read_table

# A resent line gets a new ID, so duplicates can only be identified by these columns.
LINE_DEDUP_KEY = ["kind", *INVOICE_KEY, "sku_id", "qty", "rate"]


def zero_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale, return and undelivered lines whose net rate is null or 0."""
    return (
        filter_by_kind(
            read_table(spark, data_dir, "trade_lines"), "sale", "return", "undelivered"
        )
        .filter(col("net_rate").isNull() | (col("net_rate") == 0))
        .select(
            "line_id",
            "kind",
            *RETAILER_KEY,
            "doc_no",
            "doc_date",
            "sku_id",
            "qty",
            "net_rate"
        )
    )


def find_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document lines loaded more than once, with the excess gross value contributed by the duplicates."""
    gross = null_to_zero("gross")
    return (
        read_table(spark, data_dir, "trade_lines")
        .groupBy(*LINE_DEDUP_KEY)
        .agg(
            F.min("line_id").alias("first_line_id"),
            count("*").alias("copies"),
            F.max("created_at").alias("last_created_at"),
            (F.sum(gross) - min_by(gross, "line_id"))
            .cast(MONEY_TOTAL)
            .alias("excess_gross"),
        )
        .filter(col("copies") > 1)
        .select(
            "first_line_id",
            *LINE_DEDUP_KEY,
            "copies",
            "last_created_at",
            "excess_gross"
        )
    )
