"""Test that approximate aggregates, forecasts and synthetic data stay within their documented bounds."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from statistics import correlation, fmean

import pytest

from tests.builders import sale, make_sku
from tests.support import (
    NON_DEFAULT_SESSION_CONF,
    make_calendar_rows,
    collect_sorted_rows,
    run_sql,
    settings,
    collect_sorted_values,
    write_tables,
)
from tradeloom.expected import load_expected_sql
from tradeloom.plans.maintenance.load_testing import generate_test_sales
from tradeloom.plans.replenishment.forecast import (
    FORECAST_ERRORS,
    FORECASTS,
    PRODUCT_MODEL,
    demand_forecast,
)
from tradeloom.plans.sales.coverage import approx_retailer_reach
from tradeloom.plans.sales.invoicing import approx_invoice_bands


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, sample_root, awkward_dir):
    return (
        awkward_dir if request.param == "awkward" else str(sample_root / request.param)
    )


def test_invoice_bands_are_observed_values_within_rank_tolerance(spark, data_dir):
    by_region_sql = f"""
        SELECT region_code, list(coalesce(gross, 0) ORDER BY coalesce(gross, 0))
        FROM ({load_expected_sql()["sales_invoices"]}) LEFT JOIN distributors USING (distributor_id) GROUP BY ALL"""
    values = dict(collect_sorted_rows(run_sql(data_dir, by_region_sql)))
    bands = collect_sorted_rows(approx_invoice_bands(spark, data_dir))
    assert {band[:2] for band in bands} == {
        (region, band) for region in values for band in range(1, 10)
    }
    for region, band, count, upper in bands:
        min_rank = bisect_left(values[region], upper) + 1
        max_rank = bisect_right(values[region], upper)
        tolerance = 0.01 * count + 1
        assert count == len(values[region])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= band * count / 10 <= max_rank + tolerance
        )
    assert all(
        low[3] <= high[3]
        for low, high in zip(bands, bands[1:], strict=False)
        if low[0] == high[0]
    )


def test_approx_reach_is_close_to_exact_distinct_count(spark, data_dir):
    exact_sql = """
        SELECT sku_id, period, count(*) AS line_count, count(DISTINCT (distributor_id, retailer_code)) AS reach
        FROM (SELECT *, unnest([strftime(doc_date, '%Y-%m'), 'ALL']) AS period FROM trade_lines)
        WHERE kind = 'sale' AND retailer_code IS NOT NULL GROUP BY ALL"""
    pairs = zip(
        collect_sorted_rows(approx_retailer_reach(spark, data_dir)),
        collect_sorted_rows(run_sql(data_dir, exact_sql)),
        strict=True,
    )
    for actual, expected in pairs:
        assert actual[:3] == expected[:3]
        assert abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_mean_baseline_on_held_out_weeks(
    spark, sample_root, store, store_dir, scale
):
    data_dir = str(sample_root / scale)
    demand_sql = """
        SELECT sku_id, week_start,
               coalesce(sum(qty) FILTER (doc_date BETWEEN week_start AND week_start + 6), 0)::BIGINT AS actual_qty,
               coalesce(sum(qty) FILTER (doc_date BETWEEN DATE '2019-07-21' AND DATE '2019-10-19'), 0) / 13 AS baseline
        FROM (SELECT sku_id, DATE '2019-10-20' + unnest([0, 7, 14, 21]) AS week_start FROM skus)
        LEFT JOIN (FROM trade_lines WHERE kind = 'sale' AND qty > 0) USING (sku_id) GROUP BY ALL"""
    rows = collect_sorted_rows(demand_forecast(spark, data_dir, store_dir=store_dir))
    assert [row[:4] for row in rows] == collect_sorted_rows(
        run_sql(data_dir, demand_sql)
    )
    assert all(math.isfinite(row[4]) and row[4] >= 0 for row in rows)
    errors = [
        sum(abs(row[prediction_index] - row[2]) for row in rows)
        for prediction_index in (4, 3)
    ]
    assert errors[0] < errors[1]
    assert collect_sorted_rows(store.read(FORECAST_ERRORS)) == [pytest.approx(errors)]


def test_forecast_learns_month_end_peak_and_ignores_outliers_and_future_sales(
    spark, tmp_path
):
    week_by_sunday = {
        day["cal_date"]: day["biz_week"] for day in make_calendar_rows()[::7]
    }
    history = [
        sale(day, qty=100 * week)
        for day, week in week_by_sunday.items()
        if day < date(2019, 10, 20)
    ]
    future_sales = [
        sale(date(2019, 10, 20) + timedelta(days=offset), qty=9999)
        for offset in range(30)
    ]
    outliers = [sale(date(2019, 3, 20), qty=qty) for qty in (10**6, None, -50)] + [
        sale(date(2001, 1, 1), qty=9999)
    ]
    data_dir = write_tables(
        tmp_path,
        skus=[make_sku(1), make_sku(2)],
        trade_lines=history + outliers + future_sales,
    )
    forecasts = [
        row[2]
        for row in collect_sorted_rows(
            demand_forecast(spark, data_dir), "sku_id", "week_start", "forecast_qty"
        )
    ]
    assert forecasts == pytest.approx([400, 100, 200, 300, 0, 0, 0, 0])


def test_stored_daily_averages_sum_to_actual_demand(
    spark, sample_root, store, store_dir
):
    demand_forecast(spark, str(sample_root / "sf0.1"), store_dir=store_dir)
    actuals, daily_averages = zip(
        *collect_sorted_rows(store.read(FORECASTS), "actual_qty", "avg_daily_qty"),
        strict=True,
    )
    assert 7 * sum(daily_averages) == pytest.approx(sum(actuals), rel=0.05)


def test_forecast_is_independent_of_session_conf(spark, data_dir):
    default_rows = collect_sorted_rows(demand_forecast(spark, data_dir))
    assert all(math.isfinite(row[4]) and row[4] >= 0 for row in default_rows)
    with settings(spark, NON_DEFAULT_SESSION_CONF):
        assert collect_sorted_rows(demand_forecast(spark, data_dir)) == default_rows


def test_generated_sales_are_uniform_independent_and_reproducible(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        skus=[make_sku(sku_id) for sku_id in (-4, 10, 10**15)],
        trade_lines=[sale()] * 3,
    )
    rows = collect_sorted_rows(
        generate_test_sales(spark, data_dir, row_count=20_000, seed=5)
    )
    ids, products, prices, quantities = zip(*rows, strict=True)
    assert ids == tuple(range(1, 20_001))
    assert (set(products), set(prices), set(quantities)) == (
        {-4, 10, 10**15},
        set(range(1, 101)),
        set(range(1, 11)),
    )
    assert (fmean(prices), fmean(quantities)) == pytest.approx((50.5, 5.5), rel=0.02)
    assert quantities.count(1) == pytest.approx(quantities.count(2) / 2, rel=0.15)
    assert abs(correlation(prices, quantities)) < 0.03
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(
                generate_test_sales(spark, data_dir, row_count=20_000, seed=5)
            )
            == rows
        )
    assert (
        collect_sorted_rows(
            generate_test_sales(spark, data_dir, row_count=20_000, seed=6)
        )
        != rows
    )
    assert collect_sorted_values(generate_test_sales(spark, data_dir), "sale_id") == [
        1,
        2,
        3,
    ]


def test_forecast_with_later_as_of_date_trains_on_earliest_weeks(
    spark, tmp_path, store, store_dir
):
    data_dir = write_tables(
        tmp_path, skus=[make_sku()], trade_lines=[sale(date(2018, 9, 30))]
    )
    demand_forecast(spark, data_dir, as_of=date(2019, 12, 25), store_dir=store_dir)
    assert collect_sorted_values(store.read(PRODUCT_MODEL), "sku_id") == [1]
