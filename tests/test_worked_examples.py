"""Test each report on a small dataset against hand-calculated results. All names and contact details are fictional."""

import math
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from tests.builders import (
    NOON,
    TODAY,
    make_billing_line,
    make_retailer_change,
    distributor,
    make_inbox_record,
    make_plan_input,
    make_retailer,
    sale,
    make_sku,
    stock_report,
)
from tests.support import collect_sorted_rows, write_tables
from tradeloom.jobs import JOBS

BOX_UNIT_RATIOS = [
    {"from_unit": "BX", "to_unit": "PC", "ratio": Decimal(ratio)} for ratio in (6, 9)
]
TRANSFERRED_KEY_ACCOUNT = make_retailer(
    key_account="Y", account_active="Y", transferred="Y", confirm_flag="C"
)


@pytest.fixture
def result(spark, tmp_path):
    """Run a job on the given tables and return sorted rows of the selected columns (all columns if none are named)."""
    return lambda job, columns, **tables: collect_sorted_rows(
        JOBS[job](spark, write_tables(tmp_path, **tables)), *columns.split()
    )


def test_unsold_brands(result):
    assert result(
        "unsold_brands",
        "distributor_id brand active_skus selling_distributors",
        distributors=[distributor(1), distributor(2), distributor(3, active="N")],
        skus=[
            make_sku(1, brand="A"),
            make_sku(2, brand="A", active="N"),
            make_sku(3, brand="B"),
            make_sku(4, brand="C", active="N"),
        ],
        trade_lines=[
            sale(sku_id=2),
            sale(distributor_id=404),
            sale(kind="return", sku_id=3),
        ],
    ) == [(1, "B", 1, 0), (2, "A", 1, 2), (2, "B", 1, 0)]


def test_idle_retailers(result):
    lines = [sale(date(2019, 10, 22)), sale(date(2019, 10, 21), retailer_code="R2")]
    lines += [
        sale(date(2019, 11, 21), retailer_code="R2"),
        sale(distributor_id=2, retailer_code=None),
    ]
    assert result(
        "idle_retailers",
        "retailer_id certain last_sale_date",
        retailers=[
            make_retailer(1),
            make_retailer(2),
            make_retailer(3, distributor_id=2),
        ],
        trade_lines=lines,
    ) == [(2, True, date(2019, 10, 21)), (3, False, None)]


def test_assortment_retention(result):
    lines = [
        sale(date(2019, 3, 31), retailer_code=code) for code in (None, "lost", "lost")
    ]
    lines += [
        sale(date(2019, 4, 1), retailer_code=code) for code in (None, "new", "newer")
    ] + [sale(date(2018, 3, 31))]
    assert result(
        "assortment_retention",
        "kept lost gained either_count line_count",
        trade_lines=lines,
    ) == [(1, 1, 2, 4, 6)]


def test_product_sales_totals(result):
    lines = [sale(qty=2), sale(date(2019, 1, 1), qty=3), sale(kind="return", sku_id=2)]
    actual = result(
        "product_sales_totals",
        "sku_id qty_sold last_sale_date",
        skus=[make_sku(1), make_sku(2)],
        trade_lines=lines,
    )
    assert actual == [(1, 5, TODAY), (2, None, None)]


def test_document_date_fields(result):
    assert result(
        "document_date_fields",
        "weekday_no weekday_name week_of_year fiscal_year due_date delay_days delay_months created_minute",
        trade_lines=[
            sale(date(2018, 12, 31), created_at=datetime(2019, 1, 1, 0, 0, 30))
        ],
    ) == [
        (
            2,
            "Monday",
            53,
            "2018-2019",
            date(2019, 2, 28),
            1,
            1,
            datetime(2019, 1, 1, 0, 1),
        )
    ]


def test_load_time_fields(result):
    assert result(
        "load_time_fields",
        "load_month days_in_month seconds_into_day to_second",
        trade_lines=[sale(created_at=datetime(2020, 2, 29, 23, 59, 59, 500_000))],
    ) == [(date(2020, 2, 1), 29, Decimal("86399.5"), datetime(2020, 3, 1))]


def test_billing_arithmetic(result):
    line = make_billing_line(
        qty=Decimal("-25.5"),
        subtotal=Decimal(101),
        tax=Decimal("0.5"),
        discount=Decimal(-2),
    )
    assert result(
        "billing_arithmetic",
        "qty_up qty_down dozens loose discount_size rounded_total unit_price simple_interest",
        billing_lines=[line, line],
    ) == [(-25, -26, -2, -2, 2, 102, Decimal("-3.96"), 40)]


def test_geo_hierarchy(result):
    assert result(
        "geo_hierarchy",
        "customer_id zone_name region_name",
        customer=[
            {"c_custkey": customer_id, "c_nationkey": zone_id}
            for customer_id, zone_id in enumerate([7, 8, None])
        ],
        nation=[{"n_nationkey": 7, "n_name": "Coast", "n_regionkey": 2}],
        region=[{"r_regionkey": 2, "r_name": "West"}],
    ) == [(0, "Coast", "West")]


def test_invoice_history_windows(result):
    lines = [
        sale(doc_no=doc_no, gross=gross)
        for doc_no, gross in [("B", 1), ("a", None), ("c", 2)]
    ]
    assert result(
        "invoice_history_windows",
        "doc_no gross previous_gross second_next_gross first_gross last_gross day_last_gross avg_gross",
        trade_lines=[*lines, sale(date(2019, 1, 1), doc_no="c", gross=3)],
    ) == [
        ("B", 1, 5, -1, 5, 0, 0, 2),
        ("a", 0, 1, -1, 5, 0, 0, 2),
        ("c", 5, -1, 0, 5, 0, 5, 2),
    ]


def test_invoice_history_with_null_keys_and_duplicate_lines_across_blocks(result):
    lines = [
        sale(None, distributor_id=None, doc_no=f"{i:02d}", gross=i)
        for i in range(1, 41)
    ]
    assert result(
        "invoice_history_windows",
        "gross first_gross last_gross day_last_gross invoice_count",
        trade_lines=[
            *lines,
            *lines,
            sale(None, distributor_id=None, doc_no=None, gross=None),
        ],
    ) == [(2 * i, 0, 80, 80, 41) for i in range(41)]


def test_running_sales_total_with_null_keys_and_duplicate_lines_across_blocks(result):
    null_date_lines = [
        sale(None, line_id=8, gross=None),
        sale(None, line_id=9, distributor_id=None, gross=5),
    ]
    duplicate_lines = [sale(line_id=1, distributor_id=None, gross=2)] * 40
    assert result(
        "running_sales_total",
        "running_count line_id rows_total range_total distributor_total",
        trade_lines=[sale(line_id=2, gross=1), *duplicate_lines, *null_date_lines],
    ) == [
        (0, 8, None, 5, None),
        (1, 9, 5, 5, 5),
        *((1 + i, 1, 5 + 2 * i, 86, 5 + 2 * i) for i in range(1, 41)),
        (42, 2, 86, 86, 1),
    ]


def test_unpivot_discounts(result):
    lines = [sale(db_disc=0, cash_disc=-1), sale(), sale(kind="return", db_disc=5)]
    assert result("unpivot_discounts", "discount_name amount", trade_lines=lines) == [
        ("cash_disc", -1),
        ("db_disc", 0),
    ]


def test_retailer_rankings(result):
    qty_by_retailer = {"a": 5, "B": 5, "c": 2, "d": None, None: 9}
    assert result(
        "retailer_rankings",
        "row_no retailer_code rank_no dense_rank_no band distributor_band",
        trade_lines=[
            sale(retailer_code=code, qty=qty) for code, qty in qty_by_retailer.items()
        ],
    ) == [
        (1, "B", 1, 1, 1, 1),
        (2, "a", 1, 1, 2, 1),
        (3, "c", 3, 2, 3, 2),
        (4, "d", 4, 3, 4, 3),
    ]


def test_business_month_sales(result):
    lines = [sale(date(2018, 12, 29), gross=1), sale(date(2018, 12, 30), gross=2)]
    months = result(
        "business_month_sales",
        "biz_year biz_month gross previous_gross",
        trade_lines=lines,
    )
    assert months[35:38] == [(2018, 12, 1, None), (2019, 1, 2, 1), (2019, 2, None, 2)]


def test_sales_rollup(result):
    assert result(
        "sales_rollup",
        "depth region_code zone_code territory_code line_count gross retailer_count",
        distributors=[distributor(region_code="R")],
        trade_lines=[sale(), sale(), sale(distributor_id=404, gross=None)],
    ) == [
        (0, "ALL", "ALL", "ALL", 3, 20, 2),
        (1, "R", "ALL", "ALL", 2, 20, 1),
        (1, "UNKNOWN", "ALL", "ALL", 1, None, 1),
        (2, "R", "Z", "ALL", 2, 20, 1),
        (2, "UNKNOWN", "UNKNOWN", "ALL", 1, None, 1),
        (3, "R", "Z", "UNKNOWN", 2, 20, 1),
        (3, "UNKNOWN", "UNKNOWN", "UNKNOWN", 1, None, 1),
    ]


def test_sales_pivot_by_channel(result):
    assert result(
        "sales_pivot_by_channel",
        "sku_id general modern pharmacy",
        distributors=[
            distributor(1, channel="Modern "),
            distributor(2, channel="online"),
        ],
        trade_lines=[sale(), sale(), sale(distributor_id=2, sku_id=2)],
    ) == [(1, None, 20, None), (2, None, None, None)]


def test_sales_mix_angles(result):
    run_job = partial(
        result,
        "sales_mix_angles",
        "distributor_id sold_pieces returned_pieces mix_angle return_angle",
    )
    make_return = partial(sale, kind="return", qty=-1, unsaleable_qty=3)
    lines = [
        sale(qty=3),
        sale(sku_id=2, qty=0),
        make_return(),
        sale(distributor_id=2, sku_id=2, qty=4),
    ]
    assert run_job(trade_lines=[*lines, make_return(distributor_id=3)]) == [
        pytest.approx((1, 3, 3, math.acos(3 / 5), math.pi / 4)),
        pytest.approx((2, 4, 0, math.acos(4 / 5), 0)),
    ]
    assert run_job(trade_lines=[sale(sku_id=sku_id) for sku_id in (1, 2)]) == [
        (1, 2, 0, 0, 0)
    ]


def test_ledger_indirect_sales(result):
    make_line = partial(
        sale, date(2019, 10, 26), doc_no="A", invoice_amount=4, net_rate=None
    )
    assert result(
        "ledger_indirect_sales",
        "line_id account_list week_no net_rate invoice_amount confirmed",
        skus=[make_sku()],
        retailers=[TRANSFERRED_KEY_ACCOUNT, make_retailer(2, transferred="Y")],
        trade_lines=[
            make_line(line_id=1, retailer_code="R2"),
            make_line(line_id=2, sku_id=404),
            make_line(line_id=3),
        ],
    ) == [
        (1, "transfer", 4, 0, 0, None),
        (3, "key", 4, 0, 4, "Y"),
        (3, "transfer", 4, 0, 0, "C"),
    ]


def test_ledger_indirect_returns(result):
    assert result(
        "ledger_indirect_returns",
        "account_list week_start pieces tax",
        skus=[make_sku()],
        retailers=[make_retailer(transferred="Y")],
        trade_lines=[sale(kind="return", qty=None, unsaleable_qty=2, tax=3), sale()],
    ) == [("transfer", date(2019, 11, 17), -2, -3)]


def test_accounts_on_both_lists(result):
    assert result(
        "accounts_on_both_lists",
        "retailer_id line_count amount",
        skus=[make_sku()],
        retailers=[
            TRANSFERRED_KEY_ACCOUNT,
            make_retailer(2, transferred="Y"),
            TRANSFERRED_KEY_ACCOUNT | make_retailer(3),
        ],
        trade_lines=[sale(qty=2, tax=1), sale(sku_id=404), sale(retailer_code="R2")],
    ) == [(1, 1, 21), (3, 0, 0)]


def test_allocation_balance(result):
    inputs = [
        make_plan_input("allocation", sku_id=sku_id, allocated_qty=qty)
        for sku_id, qty in [(1, 99), (1, 10), (3, 5)]
    ]
    inputs += [
        make_plan_input("invoiced", sku_id=sku_id, invoiced_qty=8, returned_qty=1)
        for sku_id in (1, 2, 3)
    ]
    assert result(
        "allocation_balance",
        "sku_id allocated_qty invoiced_qty returned_qty remaining",
        skus=[
            make_sku(1, planning_sku_id=1),
            make_sku(2, planning_sku_id=1, active="N"),
            make_sku(3),
        ],
        plan_inputs=inputs,
    ) == [(1, 10, 16, 1, -5), (3, 5, 0, 0, 5)]


def test_supersede_orders(result):
    assert result(
        "supersede_orders",
        "order_id distributor_id stock_source cancelled superseded_by",
        distributors=[distributor(1), distributor(2, active="N")],
        stock_reports=[
            stock_report("upload", distributor_id=distributor_id, processed="N")
            for distributor_id in (1, 2, 404)
        ],
    ) == [
        (1, 1, "snapshot", "Y", 2),
        (2, 1, "upload", "N", None),
        (3, 2, "upload", "N", None),
    ]


def test_planning_sku_map(result):
    skus = [
        make_sku(1, parent_id=0),
        make_sku(2, parent_id=1),
        make_sku(3, parent_id=1, planning_sku_id=2),
    ]
    skus += [
        make_sku(4, parent_id=1, deleted=None),
        make_sku(5, parent_id=404),
        make_sku(6, parent_id=1, planning_enabled="N"),
    ]
    assert result("planning_sku_map", "", skus=skus) == [
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 2),
        (6, 1),
    ]


def test_due_distributors(result):
    inputs = [
        make_plan_input("demand", distributor_id=distributor_id, run_id=run_id)
        for distributor_id, run_id in [(1, 2), (2, 1), (4, 2)]
    ]
    inputs += [
        make_plan_input("override", distributor_id=distributor_id, safety_days=days)
        for distributor_id, days in [(2, 0), (3, 1)]
    ]
    distributors = [*map(distributor, (1, 2, 3)), distributor(4, order_dates=None)]
    actual = result(
        "due_distributors", "", distributors=distributors, plan_inputs=inputs
    )
    assert actual == [(1, True, False), (3, False, True)]


def test_stock_on_hand(result):
    snapshots = [
        (1, 19, 100),
        (1, 20, 5),
        (1, 20, -1),
        (1, 21, 100),
        (2, 1, 3),
        (404, 20, 100),
    ]
    reports = [
        stock_report(
            "snapshot", sku_id=sku_id, reported_at=NOON.replace(day=day), qty=qty
        )
        for sku_id, day, qty in snapshots
    ]
    assert result(
        "stock_on_hand",
        "",
        skus=[make_sku(1), make_sku(2, parent_id=1)],
        stock_reports=reports,
    ) == [(1, 1, 7, NOON)]


def test_stock_in_transit(result):
    lines = [
        make_billing_line(qty=Decimal("0.6"), unit="BX", receipt_no="0 "),
        make_billing_line(qty=Decimal("0.5")),
    ]
    lines += [
        make_billing_line(qty=9, unit="CS"),
        make_billing_line(qty=9, receipt_no="7"),
    ]
    lines += [
        make_billing_line(qty=9, doc_date=date(2019, 11, 9)),
        make_billing_line("S1", qty=9),
    ]
    assert result(
        "stock_in_transit",
        "",
        skus=[make_sku(unit_ratios=BOX_UNIT_RATIOS)],
        billing_lines=lines,
    ) == [(1, 1, 4, 3)]


def test_effective_overrides(result):
    overrides = [(1, 9, 1), (1, 11, 2), (1, 12, 3), (1, None, 4), (2, 9, 5), (2, 10, 0)]
    inputs = [
        make_plan_input("override", sku_id=sku_id, biz_month=month, safety_days=days)
        for sku_id, month, days in overrides
    ]
    inputs.append(make_plan_input("override", sku_id=3, target_pieces=7))
    assert result("effective_overrides", "sku_id safety_days", plan_inputs=inputs) == [
        (1, 2),
        (3, None),
    ]


def test_target_stock(result):
    inputs = [make_plan_input("demand", avg_daily_qty=qty) for qty in (99, 11)] + [
        make_plan_input("override", safety_days=7)
    ]
    assert result(
        "target_stock",
        "sku_id avg_daily_qty plain_qty uplift_pct target_qty",
        distributors=[distributor()],
        skus=[
            make_sku(1, uplifts=[{"zone_code": "Z", "w4_pct": 10}]),
            make_sku(2),
            make_sku(3, promo_end=date(2019, 11, 19)),
        ],
        plan_inputs=[
            *inputs,
            make_plan_input("override", sku_id=2, target_pieces=5, safety_days=7),
        ],
    ) == [(1, 11, 77, 10, 84), (2, 0, 5, 0, 5)]


def test_order_units(result):
    assert result(
        "order_units",
        "sku_id unit ratio exception_flag",
        distributors=[distributor()],
        skus=[
            make_sku(1, planning_unit="", sale_unit="BX", unit_ratios=BOX_UNIT_RATIOS),
            make_sku(2, sale_unit="CS"),
            make_sku(3),
        ],
        plan_inputs=[
            make_plan_input("demand"),
            make_plan_input("override", sku_id=2),
            make_plan_input("unit", sku_id=2, unit="PC"),
        ],
    ) == [(1, "BX", 6, "N"), (2, "PC", 1, "U"), (3, None, None, "P")]


def test_closing_stock_value(result):
    make_report = partial(stock_report, "month_end", list_price=Decimal("1.25"))
    assert result(
        "closing_stock_value",
        "stock_year list_value retailer_value net_value",
        stock_reports=[
            make_report(qty=2, reported_at=datetime(2016, 12, 31)),
            make_report(qty=-2, net_rate=1),
            make_report(qty=0),
        ],
    ) == [(2016, Decimal("2.5"), 0, None), (2019, -3, 0, -2)]


def test_claim_journal_trace(result):
    base_claim = {"distributor_id": 1, "amount": 5, "created_at": NOON}
    claim_states = [(None, "N"), (1, "N"), (1, "Y"), (1, "Y"), (1, "N")]
    journal_entries = [
        make_billing_line("JE", claim_id=claim_id, batch_id=1, subtotal=amount)
        for claim_id, amount in [(3, 5), (4, 4)]
    ]
    assert result(
        "claim_journal_trace",
        "claim_id posted trace_status",
        claim_lines=[
            base_claim
            | {
                "activity_id": claim_id,
                "claim_id": claim_id,
                "batch_id": batch_id,
                "journal_generated": flag,
            }
            for claim_id, (batch_id, flag) in enumerate(claim_states)
        ],
        billing_lines=journal_entries * 2,
    ) == [
        (0, 0, "unbatched"),
        (1, 0, "pending"),
        (2, 0, "missing"),
        (3, 5, "matched"),
        (4, 4, "differs"),
    ]


def test_retailer_text_fields(result):
    assert result(
        "retailer_text_fields",
        "clean_name name_length name_bytes first_code mart_at quoted_name contact masked_mobile mobile_tail",
        retailers=[make_retailer(retailer_name="é]Mart ", mobile="12345")],
    ) == [("É]MART", 6, 14, 233, 3, "[é]]Mart ]", "12345", "123****", "543")]


def test_retailer_label_fields(result):
    assert result(
        "retailer_label_fields", "", retailers=[make_retailer(retailer_name=" a/B 7 ")]
    ) == [(1, "A", 5, "a-b-7", "=====", '"a/B 7"')]


def test_convert_typed_text(result):
    raw_values = [(" -5 ", "2/3/1899"), ("", "20790606"), ("12.50", "2019-02-29")]
    assert result(
        "convert_typed_text",
        "retailer_id credit_int opened_at is_date fits_small",
        retailers=[
            make_retailer(retailer_id, credit_limit=limit, opened_on=opened_on)
            for retailer_id, (limit, opened_on) in enumerate(raw_values)
        ],
    ) == [
        (0, -5, datetime(1899, 2, 3), True, False),
        (1, 0, datetime(2079, 6, 6), True, True),
        (2, None, None, False, False),
    ]


def test_deduplicate_contacts(result):
    retailers = [
        make_retailer(retailer_id, retailer_name=name)
        for retailer_id, name in enumerate(["Élan ", "élan", " élan", None, ""])
    ]
    assert result(
        "deduplicate_contacts", "retailer_id copies", retailers=retailers
    ) == [(0, 2), (2, 1), (3, 1), (4, 1)]


def test_programme_members(result):
    changes = [(1, 1, "yes"), (1, 2, None), (2, 1, "no"), (2, 2, "YES "), (2, 2, "yes")]
    feed = [
        make_retailer_change(
            change_id,
            "U",
            retailer_id,
            created_at=NOON.replace(day=day),
            attributes=[("Club ", value)],
        )
        for change_id, (retailer_id, day, value) in enumerate(changes)
    ]
    tables = {"distributors": [distributor(region_code="R")], "retailer_feed": feed * 2}
    assert result("programme_members", "change_id programme", **tables) == [
        (3, "club"),
        (4, "club"),
    ]


def test_retailer_status_counts(result):
    retailer_rows = [(1, 1), (1, 1), (2, None), (3, 0), (404, 0)]
    assert result(
        "retailer_status_counts",
        "distributor_status status retailer_count distributor_count",
        distributors=[
            distributor(1),
            distributor(2, active="N"),
            distributor(3, active="y"),
        ],
        retailers=[
            make_retailer(retailer_id, distributor_id=distributor_id, status=status)
            for retailer_id, (distributor_id, status) in enumerate(retailer_rows)
        ],
    ) == [("active", 1, 2, 1), ("inactive", None, 1, 1), ("unknown", 0, 2, 2)]


def test_contact_overlap(result):
    assert result(
        "contact_overlap",
        "retailer_name in_master in_feed",
        retailers=[
            make_retailer(1, retailer_name="Both "),
            make_retailer(2, retailer_name="old"),
        ],
        retailer_feed=[
            make_retailer_change(1, "U", 9, retailer_name="both"),
            make_retailer_change(2, "I", 9),
        ],
    ) == [(None, False, True), ("both", True, True), ("old", True, False)]


def test_sound_alike_retailers(result):
    retailers = [
        make_retailer(retailer_id, retailer_name=name)
        for retailer_id, name in enumerate(["Rubin", "Robert", "ru-pert"], 1)
    ]
    incoming_names = {1: "Rupert", 8: "Ashcraft", 9: "42"}
    assert result(
        "sound_alike_retailers",
        "change_id sound_code match_count first_match_id own_score",
        retailers=[
            *retailers,
            make_retailer(4, distributor_id=2, retailer_name="Robert"),
        ],
        retailer_feed=[
            make_retailer_change(n, "U", n, retailer_name=name)
            for n, name in incoming_names.items()
        ],
    ) == [(1, "R163", 2, 2, 2), (8, "A261", 0, None, None)]


def test_search_retailers(result):
    retailers = [
        make_retailer(
            1, retailer_name="Ring", category="Kiosk ", email="ring@example.org"
        )
    ]
    retailers += [
        make_retailer(
            2,
            retailer_name="No 7-B",
            created_at=datetime(2018, 6, 30, 23),
            email=" ",
            category="bar",
        )
    ]
    actual = result("search_retailers", "search_no retailer_id", retailers=retailers)
    assert actual == [(1, 1), (2, 1), (3, 2), (4, 1), (6, 1), (6, 2)]


def test_tenure_raise(result):
    hire_dates = [
        date(2015, 12, 1),
        date(2015, 11, 30),
        date(2013, 1, 1),
        date(2009, 11, 30),
        None,
    ]
    assert result(
        "tenure_raise",
        "staff_id service_years raise_pct new_salary",
        staff=[
            {"staff_id": staff_id, "salary": 110, "hired_on": hired_on}
            for staff_id, hired_on in enumerate(hire_dates)
        ],
    ) == [
        (0, 3, 12, 123),
        (1, 4, 15, 126),
        (2, 6, 20, 132),
        (3, 10, 5, 115),
        (4, None, None, None),
    ]


def test_salary_comparison(result):
    assert result(
        "salary_comparison",
        "staff_id paid_count avg_salary salary_rank running_payroll",
        staff=[
            {"staff_id": staff_id, "department": "it", "salary": salary}
            for staff_id, salary in enumerate([1, 5, 5, None])
        ],
    ) == [(0, 3, 3, 3, 11), (1, 3, 3, 1, 5), (2, 3, 3, 1, 10)]


def test_staff_ages(result):
    birth_dates = [date(2000, 11, 20), date(2000, 11, 21), date(2019, 11, 21)]
    assert result(
        "staff_ages",
        "staff_id age_years age_months age_days",
        staff=[
            {"staff_id": staff_id, "born_on": born_on}
            for staff_id, born_on in enumerate(birth_dates)
        ],
    ) == [(0, 19, 0, 0), (1, 18, 11, 30), (2, None, None, None)]


def test_recent_hires(result):
    hire_dates = [date(2018, 10, 31), date(2018, 11, 1), date(2019, 11, 21)]
    staff = [
        {
            "staff_id": staff_id,
            "last_name": f"N{staff_id}",
            "manager_id": 0,
            "hired_on": hired_on,
        }
        for staff_id, hired_on in enumerate(hire_dates)
    ]
    assert result(
        "recent_hires", "staff_id months_since days_since manager_name", staff=staff
    ) == [(1, 12, 384, "N0")]


def test_job_history_report(result):
    log_lines = [
        "Backup |1|1|20190101|905|ok",
        "backup|1|2|20190101|905|failed",
        "backup|1|1|20190102|0|failed",
    ]
    log_lines += ["backup|0|1|20190102|5|ok", "backup|1|1|20190102|60|ok", None]
    last_ok_at = datetime(2019, 1, 1, 0, 9, 5)
    assert result(
        "job_history_report",
        "run_date run_count failed_count last_outcome last_ok_at",
        inbox_records=[
            make_inbox_record(record_id, "job", line)
            for record_id, line in enumerate(log_lines)
        ],
    ) == [
        (date(2019, 1, 1), 2, 1, "failed", last_ok_at),
        (date(2019, 1, 2), 1, 1, "failed", last_ok_at),
    ]


def test_check_unique_keys(result):
    assert result(
        "check_unique_keys",
        "constraint_name key_value row_count",
        billing_lines=[make_billing_line(doc_no=doc_no) for doc_no in ("A", "A", "a")],
        retailers=[
            make_retailer(1, email="A@example.org "),
            make_retailer(2, email="a@example.org", row_guid="g"),
        ],
    ) == [
        ("pk_billing", "A|1", 2),
        ("pk_guid", None, 1),
        ("uq_email", "a@example.org", 2),
    ]


def test_check_foreign_keys(result):
    lines = [
        sale(line_id=1),
        sale(line_id=2, retailer_code=None),
        sale(line_id=3, distributor_id=404, sku_id=404),
    ]
    tables = {
        "distributors": [distributor()],
        "skus": [make_sku()],
        "retailers": [make_retailer()],
        "trade_lines": lines,
    }
    actual = result("check_foreign_keys", "", **tables)
    assert actual == [("line_distributor", 3), ("line_retailer", 3), ("line_sku", 3)]


def test_zero_value_audit(result):
    rates = [("sale", None), ("return", 0), ("undelivered", -1), ("salvage", 0)]
    lines = [sale(kind=kind, net_rate=rate) for kind, rate in rates]
    assert result("zero_value_audit", "kind net_rate", trade_lines=lines) == [
        ("return", 0),
        ("sale", None),
    ]


def test_find_resent_lines(result):
    lines = [
        sale(line_id=line_id, doc_no="A", qty=None, gross=gross)
        for line_id, gross in enumerate([1, 2, None, 4])
    ]
    actual = result(
        "find_resent_lines",
        "first_line_id copies excess_gross",
        trade_lines=[*lines, sale(line_id=9)],
    )
    assert actual == [(0, 4, 6)]


def test_consolidate_with_guids(result):
    guid = "abcdef01-2345-6789-abcd-ef0123456789"
    guids = [guid.upper(), guid, "00000000-0000-0000-0000-000000000000"]
    assert result(
        "consolidate_with_guids",
        "source_table source_id kept_guid",
        retailers=[
            make_retailer(retailer_id, row_guid=row_guid)
            for retailer_id, row_guid in enumerate(guids)
        ],
        distributors=[distributor(0)],
    ) == [
        ("distributors", 0, None),
        ("retailers", 0, guid),
        ("retailers", 1, None),
        ("retailers", 2, None),
    ]
