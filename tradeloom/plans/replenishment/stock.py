"""Distributor on-hand and in-transit stock, in pieces per planning product.

Quantities come either from stock snapshots and the manufacturer's unreceived invoices, or from the
distributor's own uploads.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rtrim

from tradeloom.functions.columns import null_to_zero
from tradeloom.functions.dates import between_dates
from tradeloom.operators.selection import first_per_key
from tradeloom.plans.periods import DEFAULT_AS_OF
from tradeloom.plans.products import PIECE, with_piece_ratio
from tradeloom.plans.replenishment.scope import with_planning_product
from tradeloom.plans.trade import STANDARD_INVOICE, STOCK_KEY, filter_by_kind
from tradeloom.sources.tables import read_tables

DEFAULT_TRANSIT_DAYS = 10
_PLANNING_KEY = ["distributor_id", "planning_sku_id"]


def compute_snapshot_totals(stock_reports: DataFrame) -> DataFrame:
    """Sum the batch-level snapshot rows into one ``qty`` per distributor, product and snapshot time."""
    snapshots = filter_by_kind(stock_reports, "snapshot")
    return snapshots.groupBy(*STOCK_KEY, "reported_at").agg(
        F.sum(null_to_zero("qty")).alias("qty")
    )


def compute_on_hand(
    stock_reports: DataFrame, skus: DataFrame, as_of: date
) -> DataFrame:
    """Sum each product's latest snapshot up to ``as_of`` by planning product, with the latest snapshot time."""
    totals = compute_snapshot_totals(
        stock_reports.filter(between_dates("reported_at", last=as_of))
    )
    latest = first_per_key(totals, STOCK_KEY, [desc("reported_at")])
    return (
        with_planning_product(latest, skus, hot_in=stock_reports)
        .groupBy(*_PLANNING_KEY)
        .agg(F.sum("qty").alias("on_hand"), F.max("reported_at").alias("stock_at"))
    )


def compute_in_transit(
    billing_lines: DataFrame, skus: DataFrame, as_of: date, lookback_days: int
) -> DataFrame:
    """Sum the pieces invoiced since the lookback start that have no goods receipt yet, truncated to an integer."""
    unreceived = billing_lines.filter(
        (col("bill_type") == STANDARD_INVOICE)
        & between_dates("doc_date", as_of - timedelta(days=lookback_days))
        & (col("receipt_no").isNull() | rtrim("receipt_no").isin("", "0"))
    )
    pieces = null_to_zero(col("qty") * col("ratio"))
    return (
        with_planning_product(
            with_piece_ratio(unreceived, skus), skus, hot_in=unreceived
        )
        .groupBy(*_PLANNING_KEY)
        .agg(
            F.sum(pieces).cast("bigint").alias("in_transit"),
            count("*").alias("line_count"),
        )
    )


def is_pending_upload() -> Column:
    return (col("kind") == "upload") & (col("processed") == "N")


def convert_uploads_to_pieces(uploads: DataFrame, skus: DataFrame) -> DataFrame:
    """Add ``closing_pieces`` and ``transit_pieces``, truncated to whole pieces; null if the unit has no ratio."""
    return with_piece_ratio(uploads, skus).withColumns(
        {
            "closing_pieces": (col("qty") * col("ratio")).cast("bigint"),
            "transit_pieces": (col("transit_qty") * col("ratio")).cast("bigint"),
        }
    )


def get_uploaded_stock(pending_uploads: DataFrame, skus: DataFrame) -> DataFrame:
    """Return uploaded ``on_hand`` and ``in_transit``. Per product, prefer uploads in pieces, then the latest."""
    preferred = first_per_key(
        pending_uploads,
        STOCK_KEY,
        [col("unit").eqNullSafe(PIECE).desc(), desc("report_id")],
    )
    return (
        with_planning_product(
            convert_uploads_to_pieces(preferred, skus), skus, hot_in=pending_uploads
        )
        .groupBy(*_PLANNING_KEY)
        .agg(
            F.sum("closing_pieces").alias("on_hand"),
            F.sum("transit_pieces").alias("in_transit"),
        )
    )


def stock_on_hand(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate each distributor's latest stock snapshots by planning product."""
    return compute_on_hand(
        *read_tables(spark, data_dir, "stock_reports", "skus"), as_of
    )


def stock_in_transit(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    transit_days: int = DEFAULT_TRANSIT_DAYS
) -> DataFrame:
    """Return the pieces recently invoiced to each distributor and not yet received, per planning product."""
    return compute_in_transit(
        *read_tables(spark, data_dir, "billing_lines", "skus"), as_of, transit_days
    )
