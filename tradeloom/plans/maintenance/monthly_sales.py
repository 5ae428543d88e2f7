"""Sales lines partitioned by business month, so that late-arriving data rewrites only the affected partitions."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tradeloom.functions.dates import timestamp_ntz_literal
from tradeloom.plans.periods import month_label, with_calendar
from tradeloom.plans.trade import money_total, filter_by_kind
from tradeloom.sources.store import TableStore, get_partition_values
from tradeloom.sources.tables import read_tables

MONTHLY_SALES = "sales_by_business_month"


def find_affected_months(
    trade_lines: DataFrame, calendar: DataFrame, since: datetime
) -> set[str]:
    """Return the business months, formatted as 'YYYY-MM', that have a sale loaded at or after ``since``."""
    new_sales = filter_by_kind(trade_lines, "sale").filter(
        col("created_at") >= timestamp_ntz_literal(since)
    )
    return get_partition_values(with_calendar(new_sales, calendar), month_label())


def load_months(
    store: TableStore,
    trade_lines: DataFrame,
    calendar: DataFrame,
    months: Collection[str] | None = None,
) -> None:
    """Overwrite the given month partitions (all by default) under a new run id. Months without sales are cleared."""
    sales = filter_by_kind(trade_lines, "sale")
    if months is not None:
        calendar = calendar.filter(month_label().isin(list(months)))
        # The join alone would select the same lines, but only a date range filter can be pushed down to the scan.
        sales = sales.filter(
            col("doc_date").between(
                *calendar.agg(F.min("cal_date"), F.max("cal_date")).first()
            )
        )
    with store.commit("load_months") as txn:
        output_df = with_calendar(sales, calendar).withColumn(
            "run_id", lit(txn.next_number(MONTHLY_SALES))
        )
        txn.replace_parts(
            MONTHLY_SALES,
            output_df,
            part=month_label(),
            replaces=lambda month: months is None or month in months,
        )


def reload_sales_months(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime | None = None,
    store_dir: str | None = None
) -> DataFrame:
    """Reload the months with sales loaded at or after ``since`` (all by default), and summarize every stored month."""
    store = TableStore(spark, store_dir)
    trade_lines, calendar = read_tables(
        spark, data_dir, "trade_lines", "business_calendar", verify=True
    )
    load_months(
        store,
        trade_lines,
        calendar,
        find_affected_months(trade_lines, calendar, since) if since else None,
    )
    return (
        store.read(MONTHLY_SALES)
        .groupBy("biz_year", "biz_month", "run_id")
        .agg(count("*").alias("line_count"), money_total("gross").alias("gross"))
    )
