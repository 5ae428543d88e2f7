"""Allocation of available stock to sales, without overselling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

from tradeloom.operators.depletion import allocate_stock
from tradeloom.operators.ordering import OrderedRows
from tradeloom.operators.selection import first_per_key
from tradeloom.plans.replenishment.stock import compute_snapshot_totals
from tradeloom.plans.trade import STOCK_KEY, filter_by_kind
from tradeloom.session import run_concurrently
from tradeloom.sources.scratch import checkpoint
from tradeloom.sources.store import TableStore
from tradeloom.sources.tables import read_tables

ACCEPTED_SALES = "accepted_sales"
REJECTED_SALES = "refused_sales"
CLOSING_STOCK = "closing_stock"

_ARRIVAL_ORDER = ["created_at", "line_id"]


def apply_sales_to_stock(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Apply sales in arrival order to the earliest snapshot per stock key, rejecting any that exceed remaining stock.

    Accepted sales get a gapless ``sale_no``. Accepted sales, rejected sales and closing stock are committed atomically.
    """
    store = TableStore(spark, store_dir)
    with store.commit("apply_sales_to_stock") as txn:
        trade_lines, stock_reports = read_tables(
            spark, data_dir, "trade_lines", "stock_reports", verify=True
        )
        sales_df = filter_by_kind(trade_lines, "sale").filter(col("qty") > 0)
        first_snapshot_df = first_per_key(
            compute_snapshot_totals(stock_reports), STOCK_KEY, ["reported_at"]
        )
        opening_df = first_snapshot_df.select(*STOCK_KEY, col("qty").alias("opening"))
        allocations_df = checkpoint(
            allocate_stock(
                sales_df.select("line_id", *STOCK_KEY, "qty", "created_at"),
                opening_df,
                STOCK_KEY,
                _ARRIVAL_ORDER,
            )
        )
        accepted_df = allocations_df.filter("accepted")
        reason = concat(
            lit("Not enough stock: "), col("stock_after").cast("string"), lit(" left")
        )
        balance_df = accepted_df.groupBy(*STOCK_KEY).agg(
            F.min("stock_after").alias("closing")
        )
        closing_df = opening_df.join(balance_df, STOCK_KEY, "left").withColumn(
            "closing", coalesce("closing", "opening")
        )
        run_concurrently(
            spark,
            [
                lambda: txn.replace(
                    ACCEPTED_SALES,
                    OrderedRows.of(
                        accepted_df, _ARRIVAL_ORDER, position="sale_no"
                    ).rows,
                ),
                partial(
                    txn.replace,
                    REJECTED_SALES,
                    allocations_df.filter(~col("accepted")).withColumn(
                        "reason", reason
                    ),
                ),
                partial(txn.replace, CLOSING_STOCK, closing_df),
            ],
        )
    results_df = txn.read(ACCEPTED_SALES).unionByName(
        txn.read(REJECTED_SALES), allowMissingColumns=True
    )
    return results_df.select(
        "line_id", *STOCK_KEY, "qty", "accepted", "stock_after", "sale_no"
    )
