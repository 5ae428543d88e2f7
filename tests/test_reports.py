"""Tests for report options, persisted extracts, and query plans (predicate pushdown, column pruning, shuffle size)."""

import csv
import re
from datetime import date, datetime
from decimal import Decimal, localcontext
from itertools import combinations_with_replacement
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.builders import distributor, sale, make_sku
from tests.support import (
    NO_BROADCAST,
    NO_COALESCING,
    NON_DEFAULT_SESSION_CONF,
    assert_matches_sql,
    plan_of,
    collect_sorted_rows,
    settings,
    sum_shuffle_metric,
    write_tables,
)
from tradeloom.expected import load_expected_sql
from tradeloom.jobs import JOBS
from tradeloom.plans.periods import BusinessMonth, with_calendar
from tradeloom.plans.sales import documents, invoicing, promotions, revenue, salvage
from tradeloom.plans.trade import DISCOUNT_COLUMNS, money_total, filter_by_kind
from tradeloom.sources.tables import read_tables


@pytest.mark.parametrize(
    ("job", "options", "condition"),
    [
        (
            "net_sales",
            {
                "first_day": date(2019, 11, 16),
                "last_day": date(2019, 11, 19),
                "distributor_ids": [1, 3],
            },
            "doc_date BETWEEN '2019-11-16' AND '2019-11-19' AND distributor_id IN (1, 3)",
        ),
        (
            "gross_vs_list",
            {"month": BusinessMonth(2019, 10)},
            "biz_year = 2019 AND biz_month = 10",
        ),
        ("monthly_returns", {"last_month_only": True}, "period_end = '2019-10-26'"),
        ("monthly_returns", {"as_of": date(2019, 1, 27)}, "period_end < '2019-01-27'"),
        ("top_skus_per_distributor", {"count": 1, "keep_unsold": False}, "place = 1"),
        (
            "users_by_role",
            {"role": "REP ", "territory": "T1"},
            "role_name = 'rep' AND territory_code = 'T1'",
        ),
        ("users_by_role", {"zone": "R1"}, "zone_code = 'R1'"),
        ("nth_highest_salary", {"places": [3]}, "nth = 3"),
    ],
)
def test_options_filter_full_report(spark, awkward_dir, job, options, condition):
    result_df = JOBS[job](spark, awkward_dir, **options)
    assert not result_df.isEmpty()
    assert_matches_sql(
        result_df, awkward_dir, f"FROM ({load_expected_sql()[job]}) WHERE {condition}"
    )


@pytest.mark.parametrize(
    ("job", "options"),
    [
        ("net_sales", {"first_day": date(2019, 9, 29)}),
        ("gross_vs_list", {"month": BusinessMonth(2019, 10)}),
        ("monthly_returns", {"last_month_only": True}),
    ],
)
def test_date_filter_is_pushed_down_to_scan(spark, awkward_dir, job, options):
    plan = plan_of(JOBS[job](spark, awkward_dir, **options), "formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(doc_date,2019-09-29\)", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        "sales_under_schemes",
        "check_foreign_keys",
        "ledger_control_totals",
        "sales_cube",
    ],
)
def test_salting_reads_no_extra_columns_except_row_id(spark, awkward_dir, job):
    def get_scanned_columns():
        read_schemas = re.findall(
            r"ReadSchema: (.*)", plan_of(JOBS[job](spark, awkward_dir), "formatted")
        )
        return set(re.findall(r"(\w+):", " ".join(read_schemas)))

    broadcast_plan_columns = get_scanned_columns()
    row_id_columns = {"line_id", "doc_no", "line_no"}
    with settings(spark, NO_BROADCAST):
        assert get_scanned_columns() <= broadcast_plan_columns | row_id_columns
    assert "payouts" not in broadcast_plan_columns


def test_invoice_history_does_not_shuffle_aggregates_for_groups_within_one_block(
    spark, tmp_path
):
    lines = [
        sale(date(2019, 11, day), distributor_id=distributor_id)
        for distributor_id in range(1000)
        for day in (1, 2, 3)
    ]
    history_df = invoicing.invoice_history_windows(
        spark, write_tables(tmp_path, trade_lines=lines)
    )
    assert (
        len(lines)
        <= sum_shuffle_metric(history_df, "shuffleRecordsWritten")
        < 1.5 * len(lines)
    )


def test_gross_vs_list_shuffles_less_than_naive_decimal_sums(spark, sample_dir):
    lines_df, calendar_df = read_tables(
        spark, sample_dir, "trade_lines", "business_calendar"
    )
    amount_exprs = map(
        expr,
        ["list_price * qty", "gross", "gross - list_price * qty", *DISCOUNT_COLUMNS],
    )
    baseline_df = (
        with_calendar(filter_by_kind(lines_df, "sale"), calendar_df)
        .groupBy("biz_year", "biz_month", "distributor_id", "sku_id")
        .agg(F.sum("qty"), *map(money_total, amount_exprs))
    )
    assert (
        0
        < sum_shuffle_metric(revenue.gross_vs_list(spark, sample_dir))
        < 0.8 * sum_shuffle_metric(baseline_df)
    )


def test_gross_vs_list_does_not_shuffle_sku_names_with_aggregates(spark, awkward_dir):
    with settings(spark, NO_BROADCAST):
        plan = plan_of(revenue.gross_vs_list(spark, awkward_dir), "formatted")
    exchange_inputs = [
        columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
        if "biz_month" in columns
    ]
    assert exchange_inputs
    assert not any("sku_name" in columns for columns in exchange_inputs)


@pytest.mark.parametrize("session", [{}, NON_DEFAULT_SESSION_CONF])
def test_gross_vs_list_is_exact_for_amounts_of_any_magnitude(spark, tmp_path, session):
    magnitudes = [
        Decimal(value)
        for value in (
            "0.01",
            "999999.99",
            "1000000.00",
            "1234567.89",
            "9999999999999999.99",
        )
    ]
    amount_pairs = combinations_with_replacement(
        [None, Decimal(0), *magnitudes, *(-value for value in magnitudes)], 2
    )
    cases = [(pair, qty) for pair in amount_pairs for qty in (None, 1, 2, -(10**18))]
    lines, expected = [], []
    for sku_id, (pair, qty) in enumerate(cases):
        for amount in pair:
            lines.append(
                sale(
                    sku_id=sku_id,
                    qty=qty,
                    **dict.fromkeys(["list_price", "gross", *DISCOUNT_COLUMNS], amount),
                )
            )
        total = None if pair == (None, None) else sum(amount or 0 for amount in pair)
        with localcontext(prec=38):
            list_metrics = (
                (None, None)
                if None in (total, qty)
                else (total * qty, total - total * qty)
            )
        expected.append((sku_id, *list_metrics, *[total] * 5))
    with settings(spark, session):
        result_df = revenue.gross_vs_list(
            spark, write_tables(tmp_path, trade_lines=lines)
        )
        assert (
            collect_sorted_rows(
                result_df,
                "sku_id",
                "list_value",
                "gross_minus_list",
                "gross",
                *DISCOUNT_COLUMNS,
            )
            == expected
        )


def test_gross_vs_list_preserves_null_keys_and_duplicate_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        trade_lines=[
            *[sale()] * 2,
            sale(distributor_id=None),
            sale(sku_id=None, gross=None),
            sale(None),
        ],
        distributors=[
            *[distributor(distributor_name="North")] * 2,
            distributor(None, distributor_name="No id"),
        ],
        skus=[make_sku(sku_name="Soap"), make_sku(None, sku_name="No id")],
    )
    assert collect_sorted_rows(
        revenue.gross_vs_list(spark, data_dir), "distributor_name", "sku_name", "gross"
    ) == [
        (None, "Soap", 10),
        *[("North", None, None)] * 2,
        *[("North", "Soap", 20)] * 2,
    ]


def test_single_month_payout_extract_preserves_other_months(
    spark, tmp_path, store, store_dir
):
    def write_payouts(amount):
        start_times = (datetime(2019, 10, 26, 23, 59), datetime(2019, 10, 27))
        line = sale(
            payouts=[
                {"amount": Decimal(amount), "run_started_at": start_time}
                for start_time in start_times
            ]
        )
        return write_tables(tmp_path, trade_lines=[line])

    promotions.scheme_payout(spark, write_payouts(1), store_dir=store_dir)
    october_df = promotions.scheme_payout(
        spark, write_payouts(2), month=BusinessMonth(2019, 10), store_dir=store_dir
    )
    assert collect_sorted_rows(october_df, "biz_month", "amount") == [(10, 2)]
    assert collect_sorted_rows(
        store.read(promotions.SCHEME_PAYOUTS), "biz_month", "amount"
    ) == [(10, 2), (11, 1)]


def test_salvage_extract_is_partitioned_by_region(spark, sample_dir, store, store_dir):
    extract_df = salvage.salvage_by_region(spark, sample_dir, store_dir=store_dir)
    snapshot = store.current()
    regions = snapshot.parts(salvage.SALVAGE_BY_REGION)
    assert [None, *regions] == [
        region
        for (region,) in collect_sorted_rows(
            extract_df.select("region_code").distinct()
        )
    ]
    for region in regions:
        partition_df = snapshot.read(salvage.SALVAGE_BY_REGION, [region])
        assert collect_sorted_rows(partition_df) == collect_sorted_rows(
            extract_df.filter(col("region_code") == region)
        )
    assert salvage.CURRENT_MAPPINGS in snapshot and salvage.SKU_NAMES in snapshot

    single_month_df = salvage.salvage_by_region(
        spark, sample_dir, month=BusinessMonth(2019, 3), store_dir=store_dir
    )
    assert 0 < single_month_df.count() < extract_df.count()
    assert collect_sorted_rows(store.read(salvage.SALVAGE)) == collect_sorted_rows(
        extract_df
    )


def test_invoice_listing_is_stored_sorted_and_paginated(
    spark, awkward_dir, store, store_dir
):
    with settings(spark, NO_COALESCING):
        page_df = invoicing.invoice_listing_page(
            spark, awkward_dir, pages=[3], page_size=7, store_dir=store_dir
        )
    assert collect_sorted_rows(page_df, "row_no", "page_no") == [
        (row_no, 3) for row_no in range(15, 22)
    ]
    (listing_dir,) = store.current().folders(invoicing.INVOICE_LISTING)
    files = sorted(Path(urlparse(listing_dir).path).glob("*.parquet"))
    stored_row_numbers = [
        row_no for file in files for row_no in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1 and stored_row_numbers == list(
        range(1, len(stored_row_numbers) + 1)
    )
    assert (
        invoicing.read_listing_pages(store, [2, 3], len(stored_row_numbers) - 1).count()
        == 1
    )


def test_claims_missing_tax_exports_csv_with_header(spark, sample_dir, tmp_path):
    claims_df = JOBS["claims_missing_tax"](
        spark, sample_dir, export_dir=str(tmp_path / "list")
    )
    readers = [
        csv.DictReader(file.read_text().splitlines())
        for file in (tmp_path / "list").glob("*.csv")
    ]
    assert sorted(
        (int(row["activity_id"]),) for reader in readers for row in reader
    ) == collect_sorted_rows(claims_df, "activity_id")


def test_localized_dates_have_one_row_per_document_and_locale(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, trade_lines=[sale(date(1994, 12, 10), doc_no="A") for _ in range(2)]
    )
    assert collect_sorted_rows(
        documents.localized_document_dates(spark, data_dir),
        "doc_no",
        "culture",
        "long_date",
    ) == [
        ("A", "en-US", "Saturday, December 10, 1994"),
        ("A", "nb-NO", "lørdag 10. desember 1994"),
        ("A", "zu-ZA", "UMgqibelo, Disemba 10, 1994"),
    ]


def test_monthly_sell_in_and_sell_out_remain_queryable(spark, awkward_dir):
    comparison_df = JOBS["sell_in_vs_sell_out"](spark, awkward_dir)
    for measure in ("sell_in", "sell_out"):
        assert collect_sorted_rows(
            spark.sql(f"SELECT sum({measure}) FROM monthly_{measure}")
        ) == collect_sorted_rows(comparison_df.agg(F.sum(measure)))


def test_english_long_dates_match_strftime(spark, awkward_dir):
    localized_df = documents.localized_document_dates(
        spark, awkward_dir, cultures=["en-GB"]
    )
    expected_sql = """
        SELECT DISTINCT distributor_id, doc_no, doc_date, 'en-GB' AS culture,
               strftime(doc_date, '%A, %-d %B %Y') AS long_date
        FROM trade_lines"""
    assert_matches_sql(localized_df, awkward_dir, expected_sql)


@pytest.mark.parametrize(
    ("job", "scans"),
    [("check_foreign_keys", 1), ("lines_above_average", 2), ("reprice_sales", 1)],
)
def test_trade_lines_has_no_redundant_scans(
    spark, sample_dir, stored_frames, job, scans
):
    result_df = JOBS[job](spark, sample_dir)
    assert (
        sum(
            plan_of(df, "formatted").count("trade_lines.parquet")
            for df in [*stored_frames, result_df]
        )
        == scans
    )
