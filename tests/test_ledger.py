"""Test incremental loads, reruns and failure recovery for the weekly ledger."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from tests.builders import make_retailer, sale, make_sku
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    stopped_before_publishing,
    collect_sorted_values,
    write_tables,
)
from tradeloom.expected import load_expected_sql
from tradeloom.plans.ledger.weekly import (
    CONTROL_TOTALS,
    LEDGER,
    LEDGER_RUNS,
    REP_DETAILS,
    REP_HEADERS,
    weekly_ledger,
)
from tradeloom.plans.periods import BusinessMonth, WeekRange

FIRST_WEEK = date(2019, 11, 3)
SECOND_WEEK = date(2019, 11, 10)
WEEKLY_TABLES = (LEDGER, CONTROL_TOTALS, REP_DETAILS, REP_HEADERS)


@pytest.fixture
def with_sales(spark, tmp_path):
    def write_sales(*lines):
        return write_tables(
            tmp_path,
            skus=[make_sku()],
            retailers=[make_retailer(transferred="Y", rep_id=7)],
            trade_lines=lines,
        )

    return write_sales


@pytest.mark.parametrize(
    "as_of", [date(2019, 10, 26), date(2019, 10, 27), date(2019, 11, 1)]
)
def test_last_week_ends_on_most_recent_saturday(as_of):
    assert WeekRange.ended_by(as_of, last_only=True) == (
        date(2019, 10, 20),
        date(2019, 10, 26),
    )


def test_previous_month_crosses_year_boundary():
    assert BusinessMonth.parse("2019-01").previous() == BusinessMonth(2018, 12)


def test_stored_reports_match_reference_sql(spark, awkward_dir, store, store_dir):
    weekly_ledger(spark, awkward_dir, store_dir=store_dir)
    query_names = {
        CONTROL_TOTALS: "ledger_control_totals",
        REP_DETAILS: "rep_sales_details",
        REP_HEADERS: "rep_sales_summary",
    }
    for table, query_name in query_names.items():
        assert_matches_sql(
            store.read(table).drop("run_id"),
            awkward_dir,
            load_expected_sql()[query_name],
        )


def test_rerun_overwrites_only_its_week_even_with_empty_input(
    spark, with_sales, store, store_dir
):
    load = partial(weekly_ledger, spark, store_dir=store_dir)
    load(with_sales(sale(FIRST_WEEK), sale(SECOND_WEEK)))
    corrected_dir = with_sales(sale(FIRST_WEEK, qty=5), sale(SECOND_WEEK, qty=3))
    with stopped_before_publishing():
        load(corrected_dir, backfill=False)
    assert collect_sorted_values(store.read(LEDGER), "pieces") == [1, 1]

    assert collect_sorted_values(load(corrected_dir, backfill=False), "pieces") == [3]
    assert collect_sorted_values(store.read(CONTROL_TOTALS), "total") == [10, 30]
    for table in WEEKLY_TABLES:
        assert collect_sorted_rows(store.read(table), "week_start", "run_id") == [
            (FIRST_WEEK, 1),
            (SECOND_WEEK, 2),
        ]

    load(with_sales(), backfill=False)
    for table in WEEKLY_TABLES:
        assert collect_sorted_rows(store.read(table), "week_start", "run_id") == [
            (FIRST_WEEK, 1)
        ]
    assert collect_sorted_rows(store.read(LEDGER_RUNS), "run_id", "first_day") == [
        (1, None),
        (2, SECOND_WEEK),
        (3, SECOND_WEEK),
    ]


@pytest.mark.parametrize("days", [(9, 16), (16, 9)])
def test_invoice_spanning_two_loads_has_amount_on_first_line_only(
    spark, with_sales, store, store_dir, stored_frames, days
):
    make_line = partial(sale, doc_no="A", invoice_amount=Decimal(4))
    data_dir = with_sales(
        make_line(SECOND_WEEK, sku_id=404),
        make_line(FIRST_WEEK),
        make_line(FIRST_WEEK),
        make_line(SECOND_WEEK),
    )
    load = partial(weekly_ledger, spark, data_dir, backfill=False, store_dir=store_dir)
    load(as_of=date(2019, 11, days[0]))
    first_load_files = set(store.read(LEDGER).inputFiles())
    stored_frames.clear()
    load(as_of=date(2019, 11, days[1]))
    assert [
        amount
        for _, amount in collect_sorted_rows(
            store.read(LEDGER), "line_id", "invoice_amount"
        )
    ] == [4, 0, 0]
    assert not any(first_load_files & set(df.inputFiles()) for df in stored_frames)
