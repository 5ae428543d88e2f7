"""Incremental aggregation of daily net sales per distributor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tradeloom.functions.columns import null_to_zero
from tradeloom.functions.dates import calendar_month_label
from tradeloom.plans.trade import money_total, compute_net_value_lines
from tradeloom.sources.store import Transaction, TableStore, get_partition_values
from tradeloom.streaming.runner import process_available_batches, read_landing_stream

DAILY_NET_SALES = "daily_net_sales"

_DAILY_KEY = ["doc_date", "distributor_id"]
_KIND_BY_VALUE_COLUMN = {
    "sales_value": "sale",
    "undelivered_value": "undelivered",
    "returns_value": "return",
}


def _aggregate_daily_totals(df: DataFrame) -> DataFrame:
    agg_exprs = (
        money_total(name).alias(name) for name in (*_KIND_BY_VALUE_COLUMN, "net_value")
    )
    return df.groupBy(*_DAILY_KEY).agg(
        *agg_exprs, F.sum("line_count").alias("line_count")
    )


def _merge_batch(draft: Transaction, batch: DataFrame) -> None:
    month = calendar_month_label("doc_date")
    affected_months = get_partition_values(batch, month)
    totals_df = _aggregate_daily_totals(
        draft.read(DAILY_NET_SALES, affected_months).unionByName(batch)
    )
    draft.replace_parts(
        DAILY_NET_SALES,
        totals_df,
        part=month,
        replaces=lambda partition: partition in affected_months,
    )


def follow_daily_net_sales(
    spark: SparkSession,
    landing_dir: str,
    *,
    store_dir: str,
    files_per_batch: int | None = None
) -> DataFrame:
    """Merge incoming trade lines into the stored daily totals and return the totals.

    The stored table is the only state, so late data is never dropped. Each batch overwrites only the
    affected month partitions.
    """
    store = TableStore(spark, store_dir)
    net_value = col("net_value")
    lines_df = compute_net_value_lines(
        read_landing_stream(spark, landing_dir, "trade_lines", files_per_batch)
    ).select(
        *_DAILY_KEY,
        *(
            null_to_zero(when(col("kind") == kind, net_value)).alias(name)
            for name, kind in _KIND_BY_VALUE_COLUMN.items()
        ),
        null_to_zero(net_value).alias("net_value"),
        lit(1).alias("line_count"),
    )
    with store.commit(DAILY_NET_SALES) as draft:
        draft.create_if_missing(
            DAILY_NET_SALES, _aggregate_daily_totals(lines_df).schema
        )
    process_available_batches(lines_df, store, DAILY_NET_SALES, _merge_batch)
    return store.read(DAILY_NET_SALES)
