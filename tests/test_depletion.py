"""Test stock allocation against a sequential reference implementation."""

import random

import pytest

from tests.builders import sale, stock_report
from tests.support import collect_sorted_rows, settings, write_tables
from tradeloom.operators import depletion
from tradeloom.operators.ordering import OrderedRows
from tradeloom.plans.inventory import fulfilment
from tradeloom.sources.literals import create_literal_df


def run_depletion(spark, requests, stock):
    requests_df = create_literal_df(
        spark,
        [(i, *request) for i, request in enumerate(requests)],
        "id long, key string, qty long",
    )
    opening_df = create_literal_df(spark, stock.items(), "key string, opening long")
    return collect_sorted_rows(
        depletion.allocate_stock(requests_df, opening_df, ["key"], ["id"]),
        "id",
        "accepted",
        "stock_after",
    )


def reference_depletion(requests, stock):
    remaining, results = dict(stock), []
    for i, (key, qty) in enumerate(requests):
        available = remaining.get(key, 0)
        remaining[key] = available - qty if qty <= available else available
        results.append((i, qty <= available, remaining[key]))
    return results


def test_rejected_request_consumes_no_stock(spark):
    assert run_depletion(spark, [("a", 6), ("a", 7), ("a", 4)], {"a": 10}) == [
        (0, True, 4),
        (1, False, 4),
        (2, True, 0),
    ]


def test_hot_keys_split_across_ranges_match_reference(spark, monkeypatch):
    monkeypatch.setattr(depletion, "MAX_UNSPLIT_REQUESTS", 100)
    rng = random.Random(1)
    stock = {"runs out": 30_011, "ample": 10**12, "negative": -4, "quiet": 90}
    keys = (
        ["runs out"] * 40
        + ["ample"] * 20
        + ["negative"] * 10
        + ["no stock"] * 10
        + ["quiet"]
    )
    requests = [
        (rng.choice(keys), rng.choice([1] + [7, 40, 100] * 50)) for _ in range(3000)
    ]
    assert run_depletion(spark, requests, stock) == reference_depletion(requests, stock)


@pytest.mark.parametrize("partitions", ["4", "64"])
def test_requests_just_above_available_stock_take_one_pass(
    spark, monkeypatch, partitions
):
    """Worst case for range splitting: each range would accept a large request given one more unit of opening stock."""
    calls, with_windows = [], OrderedRows.with_windows
    monkeypatch.setattr(depletion, "MAX_UNSPLIT_REQUESTS", 10)
    monkeypatch.setattr(
        OrderedRows,
        "with_windows",
        lambda self, **kwargs: calls.append(1) or with_windows(self, **kwargs),
    )
    requests = [("a", qty) for i in range(100) for qty in (1, 1000 - i)]
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert run_depletion(spark, requests, {"a": 1000}) == reference_depletion(
            requests, {"a": 1000}
        )
    assert len(calls) == 1


def test_stock_carries_over_across_arrow_batches(spark):
    rng = random.Random(2)
    stock = {str(key): rng.randrange(-5, 400) for key in range(20)}
    requests = [(str(rng.randrange(22)), rng.randrange(1, 60)) for _ in range(800)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert run_depletion(spark, requests, stock) == reference_depletion(
            requests, stock
        )


def test_writes_accepted_sales_rejected_sales_and_closing_stock(
    spark, tmp_path, store, store_dir
):
    data_dir = write_tables(
        tmp_path,
        trade_lines=[sale(qty=qty) for qty in (6, 7, 3)],
        stock_reports=[
            stock_report("snapshot", sku_id=sku_id, qty=5) for sku_id in (1, 1, 2)
        ],
    )
    fulfilment.apply_sales_to_stock(spark, data_dir, store_dir=store_dir)
    assert collect_sorted_rows(
        store.read(fulfilment.ACCEPTED_SALES), "sale_no", "qty"
    ) == [(1, 6), (2, 3)]
    assert collect_sorted_rows(
        store.read(fulfilment.REJECTED_SALES), "qty", "reason"
    ) == [(7, "Not enough stock: 4 left")]
    assert collect_sorted_rows(
        store.read(fulfilment.CLOSING_STOCK), "sku_id", "opening", "closing"
    ) == [(1, 10, 1), (2, 5, 5)]
