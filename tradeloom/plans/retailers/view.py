"""Modify retailers and distributors through an updatable join view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tradeloom.functions.text import fold
from tradeloom.operators.views import JoinView
from tradeloom.sources.store import TableStore
from tradeloom.sources.tables import copy_missing_tables

OPEN, CLOSED = 1, 0


def build_retailer_view(store: TableStore) -> JoinView:
    """Build a view joining stored retailers to their distributors. Retailers with no match are excluded."""
    return JoinView(
        store,
        "retailers_with_distributor",
        "retailers",
        "retailer_id",
        "distributors",
        "distributor_id",
    )


def align_with_distributors(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Close retailers of inactive distributors, then move distributors of open supermarkets to the modern channel."""
    store = TableStore(spark, store_dir)
    view = build_retailer_view(store)
    copy_missing_tables(store, data_dir, view.child, view.parent)
    view.update(col("active") == "N", {"status": lit(CLOSED)})
    view.update(
        (col("status") == OPEN) & (fold("category") == "supermarket"),
        {"channel": lit("modern")},
    )
    return view.read()


def delete_through_view(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Delete closed retailers and retailers of inactive distributors, and return the remaining retailers.

    Retailers with no matching distributor are not in the view, so they are retained. No distributor is deleted.
    """
    store = TableStore(spark, store_dir)
    view = build_retailer_view(store)
    copy_missing_tables(store, data_dir, view.child, view.parent)
    view.delete((col("status") == CLOSED) | (col("active") == "N"), table=view.child)
    remaining = store.read(view.child).select("retailer_id", "distributor_id", "status")
    view_rows = view.read().select(
        "retailer_id", lit(True).alias("in_view"), "distributor_name"
    )
    return remaining.join(view_rows, "retailer_id", "left").fillna({"in_view": False})
