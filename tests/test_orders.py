"""Tests for the order jobs: an end-to-end calculation, job options, and persisted output."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    NOON,
    TODAY,
    distributor,
    make_plan_input,
    sale,
    make_sku,
    stock_report,
)
from tests.support import (
    plan_of,
    collect_sorted_rows,
    settings,
    stopped_before_publishing,
    collect_sorted_values,
    write_tables,
)
from tradeloom.plans.replenishment.forecast import FIRST_TRADING_DAY, distributor_demand
from tradeloom.plans.replenishment.headers import ORDER_HEADERS
from tradeloom.plans.replenishment.orders import (
    ORDER_LINES,
    SETTLED,
    STOCK_UPLOADS,
    allocation_adjusted_orders,
    suggested_orders,
    suggested_orders_from_uploads,
)
from tradeloom.plans.replenishment.pricing import build_price_list
from tradeloom.sources.store import JOB_LOG

DOZEN_UNIT_COLUMNS = {
    "base_unit": "DZ",
    "unit_ratios": [{"from_unit": "DZ", "to_unit": "PC", "ratio": Decimal(12)}],
}


def make_target_override(pieces, **key_columns):
    return make_plan_input(
        "override", target_pieces=pieces, safety_days=1, **key_columns
    )


def test_suggested_order_end_to_end(spark, tmp_path, store, store_dir):
    """Check each step of the order quantity calculation.

    Demand of 11 per day for 7 days is 77, or 84 with a 10% uplift. Subtracting 20 on hand and
    10 in transit leaves 54 pieces (4.5 dozen), which rounds up to 5 dozen.
    """
    invoice = {
        "bill_type": "ZF2D",
        "distributor_id": 1,
        "sku_id": 1,
        "unit": "PC",
        "qty": Decimal(10),
    }
    data_dir = write_tables(
        tmp_path,
        distributors=[distributor(outstanding=Decimal(99))],
        skus=[
            make_sku(uplifts=[{"zone_code": "Z", "w4_pct": 10}], **DOZEN_UNIT_COLUMNS)
        ],
        plan_inputs=[
            make_plan_input("demand", avg_daily_qty=11),
            make_plan_input("override", safety_days=7),
        ],
        stock_reports=[
            stock_report("snapshot", qty=20),
            stock_report("snapshot", reported_at=NOON.replace(day=21)),
        ],
        billing_lines=[invoice | {"doc_date": date(2019, 11, day)} for day in (16, 17)],
    )
    suggested_orders(
        spark, data_dir, transit_days=3, requested_by=42, store_dir=store_dir
    )
    line_columns = (
        "order_id",
        "plain_qty",
        "target_qty",
        "net_qty",
        "order_qty",
        "exception_flag",
    )
    assert collect_sorted_rows(store.read(ORDER_LINES), *line_columns) == [
        (1, 77, 84, 54, 60, "N")
    ]
    assert collect_sorted_rows(store.read(ORDER_HEADERS)) == [
        (1, 1, TODAY, "snapshot", "N", None, NOON, 99, 42)
    ]


def test_order_qty_rounds_up_to_multiple_and_is_capped_by_allocation(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        distributors=[distributor()],
        skus=[
            make_sku(1, multiplier=2, **DOZEN_UNIT_COLUMNS),
            *(
                make_sku(sku_id, planning_sku_id=sku_id, **DOZEN_UNIT_COLUMNS)
                for sku_id in (2, 3, 4, 5)
            ),
        ],
        plan_inputs=[
            *(make_target_override(54, sku_id=sku_id) for sku_id in range(1, 6)),
            *(
                make_plan_input("allocation", sku_id=sku_id, allocated_qty=100)
                for sku_id in range(1, 5)
            ),
            make_plan_input("invoiced", sku_id=3, invoiced_qty=75, returned_qty=5),
            make_plan_input("invoiced", sku_id=4, invoiced_qty=120),
        ],
    )
    adjusted_df = allocation_adjusted_orders(spark, data_dir)
    assert collect_sorted_rows(adjusted_df, "sku_id", "order_qty") == [
        (1, 72),
        (2, 60),
        (3, 24),
        (4, 0),
    ]
    unrounded_df = allocation_adjusted_orders(
        spark, data_dir, adjustment=lambda: col("net_qty")
    )
    assert collect_sorted_values(unrounded_df, "order_qty") == [54] * 4


def test_new_order_supersedes_earlier_order_on_same_day(
    spark, tmp_path, store, store_dir
):
    data_dir = write_tables(
        tmp_path,
        distributors=[
            distributor(1),
            distributor(2, order_dates=[TODAY, date(2019, 11, 21)]),
        ],
        skus=[make_sku()],
        plan_inputs=[
            make_target_override(5),
            make_target_override(5, distributor_id=2),
        ],
    )
    suggested_orders(spark, data_dir, store_dir=store_dir)
    with stopped_before_publishing():
        suggested_orders(spark, data_dir, store_dir=store_dir)
    rerun_df = suggested_orders(
        spark, data_dir, distributor_ids=[2], store_dir=store_dir
    )
    suggested_orders(spark, data_dir, as_of=date(2019, 11, 21), store_dir=store_dir)

    assert collect_sorted_values(rerun_df, "distributor_id") == [2]
    headers = collect_sorted_rows(
        store.read(ORDER_HEADERS),
        "order_id",
        "distributor_id",
        "cancelled",
        "superseded_by",
    )
    assert headers == [
        (1, 1, "N", None),
        (2, 2, "Y", 3),
        (3, 2, "N", None),
        (4, 2, "N", None),
    ]
    assert collect_sorted_values(store.read(ORDER_LINES), "order_id") == [1, 2, 3, 4]


def test_each_upload_is_consumed_by_only_one_order(spark, tmp_path, store, store_dir):
    def run_orders(*uploads):
        tables = {
            "distributors": [distributor()],
            "skus": [make_sku()],
            "plan_inputs": [make_target_override(50)],
        }
        data_dir = write_tables(tmp_path, stock_reports=uploads, **tables)
        return collect_sorted_values(
            suggested_orders_from_uploads(spark, data_dir, store_dir=store_dir),
            "net_qty",
        )

    first_upload = stock_report("upload", processed="N", qty=10)
    not_due_upload = stock_report("upload", processed="N", qty=20, distributor_id=2)
    assert run_orders(first_upload, not_due_upload) == [40]
    settled_paths = store.current().folders(STOCK_UPLOADS, [SETTLED])
    assert run_orders(first_upload, not_due_upload) == []
    assert (
        settled_paths
        and store.current().folders(STOCK_UPLOADS, [SETTLED]) == settled_paths
    )
    assert run_orders(
        first_upload, not_due_upload, stock_report("upload", processed="N", qty=30)
    ) == [20]
    upload_statuses = collect_sorted_rows(
        store.read(STOCK_UPLOADS), "qty", "processed", "order_id", "order_date"
    )
    assert upload_statuses == [
        (10, "Y", 1, TODAY),
        (20, "N", None, None),
        (30, "Y", 2, TODAY),
    ]


def test_orders_use_stored_price_list_until_refreshed(spark, tmp_path, store_dir):
    def write_tables_with_rate(rate):
        sku = make_sku(
            prices=[{"state_code": "S", "valid_from": TODAY, "rate": Decimal(rate)}]
        )
        return write_tables(
            tmp_path,
            distributors=[distributor()],
            skus=[sku],
            plan_inputs=[make_target_override(5)],
        )

    build_price_list(spark, write_tables_with_rate(3), store_dir=store_dir)
    data_dir = write_tables_with_rate(4)
    assert collect_sorted_values(
        suggested_orders(spark, data_dir, store_dir=store_dir), "rate"
    ) == [3]
    assert collect_sorted_values(
        suggested_orders(spark, data_dir, refresh_prices=True, store_dir=store_dir),
        "rate",
    ) == [4]


def test_price_list_is_refreshed_when_as_of_date_differs(spark, tmp_path, store_dir):
    prices = [
        {"state_code": "S", "valid_from": date(2019, 11, day), "rate": Decimal(day)}
        for day in (1, 10)
    ]
    data_dir = write_tables(
        tmp_path,
        distributors=[distributor()],
        skus=[make_sku(prices=prices)],
        plan_inputs=[make_target_override(5)],
    )
    build_price_list(spark, data_dir, as_of=date(2019, 11, 1), store_dir=store_dir)
    assert collect_sorted_values(
        suggested_orders(spark, data_dir, store_dir=store_dir), "rate"
    ) == [10]


def test_distributor_filter_is_pushed_down_to_stock_and_billing_scans(
    spark, sample_dir, stored_frames
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        suggested_orders(spark, sample_dir, distributor_ids=[7])
        plan_lines = "".join(map(plan_of, stored_frames)).splitlines()
    for table in ("stock_reports", "billing_lines"):
        scans = [line for line in plan_lines if f"{table}.parquet" in line]
        assert scans and all("EqualTo(distributor_id,7)" in scan for scan in scans)


def test_orders_can_use_forecast_demand(spark, tmp_path, store_dir):
    """Weekly sales of 70 pieces (a SKU plus its variant) and 14 pieces give two distributors daily demand of 10 and 2."""
    weekly_sales = [
        {"qty": 49},
        {"qty": 21, "sku_id": 2},
        {"qty": 14, "distributor_id": 2},
    ]
    safety_overrides = [
        make_plan_input("override", distributor_id=distributor_id, safety_days=3)
        for distributor_id in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path,
        distributors=[distributor(1), distributor(2)],
        skus=[make_sku(1), make_sku(2, parent_id=1)],
        plan_inputs=[make_plan_input("demand", avg_daily_qty=99), *safety_overrides],
        trade_lines=[
            sale(FIRST_TRADING_DAY + timedelta(weeks=week), **line)
            for week in range(59)
            for line in weekly_sales
        ],
    )
    assert collect_sorted_rows(
        distributor_demand(spark, data_dir, store_dir=store_dir)
    ) == [(1, 1, 10), (2, 1, 2)]
    orders_df = suggested_orders(
        spark, data_dir, own_forecast=True, store_dir=store_dir
    )
    assert collect_sorted_rows(orders_df, "distributor_id", "order_qty") == [
        (1, 30),
        (2, 6),
    ]


def test_failed_run_is_logged(spark, tmp_path, store, store_dir):
    with pytest.raises(ValueError, match="not in the business calendar"):
        suggested_orders(
            spark, write_tables(tmp_path), as_of=date(2030, 1, 1), store_dir=store_dir
        )
    assert collect_sorted_rows(store.read(JOB_LOG), "job", "error") == [
        ("suggested_orders", "ValueError")
    ]
    assert ORDER_HEADERS not in store.current()
