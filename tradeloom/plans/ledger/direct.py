"""Invoices and credits issued by the manufacturer to directly billed key accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tradeloom.functions.columns import all_flags_set
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.mutations import update_where
from tradeloom.plans.ledger.indirect import normalize_confirm_flag
from tradeloom.plans.products import DOZEN, with_piece_ratio
from tradeloom.sources.tables import read_tables

# Bill types grouped by ledger category. S1 cancels an invoice and S2 cancels a credit.
SALE_TYPES = ("ZF2D", "ZL2D", "ZL22", "S1")
CREDIT_TYPES = ("ZG2D", "ZC2D", "ZG22", "ZC22", "S2")
CANCELLATION_TYPES = ("S1", "S2")

PIECES_TYPE = "decimal(38,6)"


def build_direct_lines(
    billing_lines: DataFrame, distributors: DataFrame, skus: DataFrame
) -> DataFrame:
    """Build signed ledger lines for sales (``sale_flag`` DS) and for credits on known products (G2).

    Sales are rounded to whole pieces and use the corrected date, if any. Credits keep fractional pieces, default
    a missing unit ratio to 1, and have no discount. ``net_rate`` is per piece, computed before the sign is applied.
    """
    accounts = distributors.filter(all_flags_set("direct_account")).select(
        "distributor_id", normalize_confirm_flag().alias("confirmed")
    )
    postings = billing_lines.filter(col("bill_type").isin(*SALE_TYPES, *CREDIT_TYPES))
    postings = with_piece_ratio(
        lookup_join(postings, accounts, "distributor_id", "inner"),
        skus,
        hot_in=postings,
    )

    is_sale = col("bill_type").isin(*SALE_TYPES)
    qty, ratio = col("qty"), col("ratio")
    rounded_pieces = F.round(qty * when(col("unit") == DOZEN, 12).otherwise(ratio))
    exact_pieces = qty * coalesce(ratio, lit(1))
    rate_per_piece = try_divide(
        col("subtotal").cast("double"), exact_pieces.cast("double")
    )
    unsigned_lines = postings.filter(is_sale | col("known_product")).withColumns(
        {
            "sale_flag": when(is_sale, "DS").otherwise("G2"),
            "line_date": coalesce(when(is_sale, col("alt_date")), "doc_date"),
            "pieces": when(is_sale, rounded_pieces)
            .otherwise(exact_pieces)
            .cast(PIECES_TYPE),
            "discount": when(is_sale, col("discount")).otherwise(0),
            "net_rate": when(qty == 0, 0.0).otherwise(rate_per_piece),
        }
    )
    should_negate = is_sale == col("bill_type").isin(*CANCELLATION_TYPES)
    return update_where(
        unsigned_lines,
        should_negate,
        {name: -col(name) for name in ("pieces", "tax", "subtotal")},
    )


def ledger_direct_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices and credits of directly billed key accounts as signed ledger lines with a net rate per piece."""
    return build_direct_lines(
        *read_tables(spark, data_dir, "billing_lines", "distributors", "skus")
    ).select(
        "doc_no",
        "line_no",
        "sale_flag",
        "distributor_id",
        "line_date",
        "sku_id",
        "pieces",
        "tax",
        "discount",
        "subtotal",
        "net_rate",
    )
