"""Weekly load of the ledger and its reports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tradeloom.operators.sets import union_all
from tradeloom.plans.ledger.entries import build_direct_entries, build_indirect_entries
from tradeloom.plans.ledger.reports import (
    compute_control_totals,
    build_rep_details,
    build_rep_headers,
)
from tradeloom.plans.periods import DEFAULT_AS_OF, WeekRange
from tradeloom.plans.trade import INVOICE_KEY
from tradeloom.session import run_concurrently
from tradeloom.sources.literals import create_literal_df
from tradeloom.sources.scratch import checkpoint
from tradeloom.sources.store import TableStore
from tradeloom.sources.tables import read_tables

LEDGER = "ledger"
LEDGER_RUNS = "ledger_runs"
CONTROL_TOTALS = "ledger_control_totals"
REP_DETAILS = "rep_sales_details"
REP_HEADERS = "rep_sales_headers"

_RUN_SCHEMA = "run_id bigint, as_of date, first_day date, last_day date"


def weekly_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    backfill: bool = True,
    store_dir: str | None = None,
) -> DataFrame:
    """Load the key-account ledger and its reports for the last week ended by ``as_of``, or backfill all weeks.

    The ledger and reports are partitioned by week and committed atomically. A run overwrites exactly the weeks
    it loads, including those that are now empty, so it is idempotent. Returns the ledger lines of those weeks.
    """
    weeks = WeekRange.ended_by(as_of, last_only=not backfill)
    store = TableStore(spark, store_dir)
    with store.commit("weekly_ledger") as txn:
        trade_lines, billing_lines, retailers, distributors, skus, staff = read_tables(
            spark,
            data_dir,
            "trade_lines",
            "billing_lines",
            "retailers",
            "distributors",
            "skus",
            "staff",
            verify=True,
        )
        run_id = txn.next_number(LEDGER_RUNS)

        def overwrite_weeks(table: str, df: DataFrame) -> None:
            output_df = df.withColumn("run_id", lit(run_id).cast("bigint"))
            txn.replace_parts(
                table, output_df, part=col("week_start"), replaces=weeks.include
            )

        indirect_entries = build_indirect_entries(trade_lines, retailers, skus, weeks)
        overwrite_weeks(
            LEDGER,
            union_all(
                [
                    indirect_entries,
                    build_direct_entries(billing_lines, distributors, skus, weeks),
                ],
                fill_missing=True,
            ),
        )
        ledger = txn.read(LEDGER, filter(weeks.include, txn.parts(LEDGER)))
        rep_details = checkpoint(build_rep_details(ledger, retailers))
        run_concurrently(
            spark,
            [
                partial(
                    overwrite_weeks, CONTROL_TOTALS, compute_control_totals(ledger)
                ),
                partial(overwrite_weeks, REP_DETAILS, rep_details),
                partial(
                    overwrite_weeks, REP_HEADERS, build_rep_headers(rep_details, staff)
                ),
                partial(
                    txn.append,
                    LEDGER_RUNS,
                    create_literal_df(spark, [(run_id, as_of, *weeks)], _RUN_SCHEMA),
                ),
            ],
        )
    return ledger.select(
        "week_start",
        "sale_flag",
        *INVOICE_KEY,
        "line_date",
        "sku_id",
        "pieces",
        "amount",
    )
