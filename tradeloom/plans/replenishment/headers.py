"""The order header table, partitioned by order date."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tradeloom.operators.mutations import update_where
from tradeloom.operators.ordering import OrderedRows
from tradeloom.plans.periods import DEFAULT_AS_OF
from tradeloom.plans.replenishment.scope import get_scheduled_distributors
from tradeloom.plans.replenishment.stock import is_pending_upload
from tradeloom.plans.trade import filter_by_kind
from tradeloom.sources.store import Transaction, TableStore
from tradeloom.sources.tables import read_tables

ORDER_HEADERS = "order_headers"
HIGHEST_ORDER_ID = "highest_order_id"

StockSource = Literal["snapshot", "upload"]


def assign_order_ids(draft: Transaction, distributors: DataFrame) -> DataFrame:
    """Assign each distributor a new ``order_id``, continuing the sequence from the highest stored ID without gaps."""
    max_order_id = draft.counters.get(HIGHEST_ORDER_ID, 0)
    orders = OrderedRows.of(distributors, ["distributor_id"], position="order_id")
    draft.counters[HIGHEST_ORDER_ID] = max_order_id + orders.count
    return orders.rows.withColumn("order_id", col("order_id") + max_order_id)


def add_headers(
    draft: Transaction,
    orders: DataFrame,
    stock_reports: DataFrame,
    day: date,
    source: StockSource,
    requested_by: int | None = None,
) -> None:
    """Write a header for each ``order_id``, cancelling the distributor's existing open order for the same day."""
    stock_dates = filter_by_kind(stock_reports, "snapshot").groupBy("distributor_id")
    stock_dates = stock_dates.agg(F.max("reported_at").alias("stock_at"))
    headers = orders.join(stock_dates, "distributor_id", "left").select(
        "order_id",
        "distributor_id",
        lit(day).alias("order_date"),
        lit(source).alias("stock_source"),
        lit("N").alias("cancelled"),
        lit(None).cast("bigint").alias("superseded_by"),
        "stock_at",
        "outstanding",
        lit(requested_by).cast("bigint").alias("requested_by"),
    )
    partition = day.isoformat()
    if partition in draft.parts(ORDER_HEADERS):
        successors = orders.select("distributor_id", col("order_id").alias("successor"))
        existing_headers = update_where(
            draft.read(ORDER_HEADERS, [partition]).join(
                successors, "distributor_id", "left"
            ),
            (col("cancelled") == "N") & col("successor").isNotNull(),
            {"cancelled": lit("Y"), "superseded_by": col("successor")},
        )
        headers = headers.unionByName(existing_headers.drop("successor"))
    draft.replace_parts(
        ORDER_HEADERS,
        headers,
        part=partition,
        replaces=lambda existing: existing == partition,
    )


def filter_with_pending_uploads(
    distributors: DataFrame, stock_reports: DataFrame
) -> DataFrame:
    """Return the distributors with stock uploads that no order has processed yet."""
    uploader_ids = (
        stock_reports.filter(is_pending_upload()).select("distributor_id").distinct()
    )
    return distributors.join(uploader_ids, "distributor_id", "semi")


def supersede_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    store_dir: str | None = None
) -> DataFrame:
    """Create headers for the day's scheduled orders, then for the upload-triggered orders that supersede them."""
    distributors, stock_reports = read_tables(
        spark, data_dir, "distributors", "stock_reports", verify=True
    )
    distributors_by_source: dict[StockSource, DataFrame] = {
        "snapshot": get_scheduled_distributors(distributors, as_of),
        "upload": filter_with_pending_uploads(distributors, stock_reports),
    }
    store = TableStore(spark, store_dir)
    for source, eligible_distributors in distributors_by_source.items():
        with store.commit("supersede_orders") as txn:
            orders = assign_order_ids(
                txn, eligible_distributors.select("distributor_id", "outstanding")
            )
            add_headers(txn, orders, stock_reports, as_of, source)
    return store.read(ORDER_HEADERS, [as_of.isoformat()]).drop(
        "order_date", "requested_by"
    )
