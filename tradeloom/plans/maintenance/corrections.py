"""Bulk corrections to the stored trade lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom.operators.joins import lookup_join, as_of_join
from tradeloom.operators.mutations import (
    delete_matched,
    delete_unmatched,
    delete_where,
    update_where,
)
from tradeloom.plans.products import get_price_history
from tradeloom.sources.schemas import MONEY_TOTAL
from tradeloom.sources.store import TableStore
from tradeloom.sources.tables import copy_missing_tables, read_table, read_tables

TRADE_LINES = "trade_lines"
LAST_REPRICING = "trade_lines_last_repricing"


def reprice_lines(
    trade_lines: DataFrame, distributors: DataFrame, skus: DataFrame
) -> DataFrame:
    """Add ``old_rate`` and update each sale's rate and gross from its state's price as of ``doc_date``, if any."""
    prices = get_price_history(skus).select(
        "sku_id", "state_code", "valid_from", col("rate").alias("price")
    )
    lines_with_state = lookup_join(
        trade_lines,
        distributors.select("distributor_id", "state_code"),
        "distributor_id",
    )
    lines_with_price = as_of_join(
        lines_with_state,
        prices,
        ["sku_id", "state_code"],
        at="doc_date",
        valid_from="valid_from",
    )
    return update_where(
        lines_with_price.withColumn("old_rate", col("rate")),
        (col("kind") == "sale") & col("price").isNotNull(),
        {"rate": col("price"), "gross": col("qty") * col("price")},
    ).select(*trade_lines.columns, "old_rate")


def reprice_sales(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Update the rates of the stored sales from the price list, and return each line's old and new rate.

    If the store has no trade lines table yet, it is initialized with the repriced input. The old rates remain
    available in ``trade_lines_last_repricing``, which shares its data files with the updated table.
    """
    store = TableStore(spark, store_dir)
    with store.commit("reprice_sales") as txn:
        table_exists = TRADE_LINES in txn
        current_lines = (
            txn.read(TRADE_LINES)
            if table_exists
            else read_table(spark, data_dir, TRADE_LINES, verify=True)
        )
        master_dfs = read_tables(spark, data_dir, "distributors", "skus", verify=True)
        txn.replace(LAST_REPRICING, reprice_lines(current_lines, *master_dfs))
        txn.keep_copy(LAST_REPRICING, TRADE_LINES, without=["old_rate"])
    rate_changed = ~col("rate").eqNullSafe(col("old_rate"))
    return store.read(LAST_REPRICING).select(
        "line_id",
        "kind",
        "old_rate",
        "rate",
        col("gross").cast(MONEY_TOTAL),
        rate_changed.alias("changed"),
    )


def purge_lines(
    trade_lines: DataFrame, distributors: DataFrame, skus: DataFrame
) -> DataFrame:
    """Remove lines that belong to closed undelivered bills, inactive distributors or unknown products."""
    retained_lines = delete_where(
        trade_lines, (col("kind") == "undelivered") & (col("bill_status") >= 3)
    )
    retained_lines = delete_matched(
        retained_lines, distributors.filter(col("active") == "N"), ["distributor_id"]
    )
    return delete_unmatched(retained_lines, skus, ["sku_id"])


def purge_trade_lines(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Purge the stored trade lines, first saving a snapshot as ``trade_lines_before_purge_<number>``."""
    store = TableStore(spark, store_dir)
    copy_missing_tables(store, data_dir, TRADE_LINES)
    with store.commit("purge_trade_lines") as txn:
        master_dfs = read_tables(spark, data_dir, "distributors", "skus", verify=True)
        txn.keep_copy(
            TRADE_LINES, f"{TRADE_LINES}_before_purge_{txn.next_number('purges')}"
        )
        txn.replace(TRADE_LINES, purge_lines(txn.read(TRADE_LINES), *master_dfs))
    return store.read(TRADE_LINES).select(
        "line_id", "kind", "distributor_id", "sku_id", "bill_status"
    )
