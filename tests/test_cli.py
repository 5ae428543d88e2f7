"""Test the command-line interface."""

import json
from datetime import date

import pytest

from tests.builders import sale
from tests.support import collect_sorted_rows, write_tables
from tradeloom.cli import build_parser, main
from tradeloom.plans.periods import BusinessMonth


def test_parses_options_by_type():
    parse = build_parser().parse_args
    args = parse(
        "suggested_orders data --as-of 2019-11-02 --distributor-ids 1 2 --refresh-prices".split()
    )
    assert (args.as_of, args.distributor_ids, args.refresh_prices) == (
        date(2019, 11, 2),
        [1, 2],
        True,
    )
    assert parse("gross_vs_list data --month 2019-03".split()).month == BusinessMonth(
        2019, 3
    )
    assert parse("weekly_ledger data --no-backfill".split()).backfill is False
    with pytest.raises(SystemExit):
        parse("suggested_orders data --stock-source guess".split())


def test_job_writes_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, trade_lines=[sale(date(2019, 11, day), qty=day) for day in (1, 2)]
    )
    main(
        [
            "net_sales",
            data_dir,
            "--first-day",
            "2019-11-02",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "qty", "net_value"
    ) == [(2, 20)]


def test_validation_failure_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="refused: there are no products"):
        main(["generate_test_sales", write_tables(tmp_path), "--row-count", "5"])


def test_run_statement_binds_table_and_values_as_parameters(spark, tmp_path):
    # Synthetic SQL injection payload for this test.
    injection_payload = "A' OR '1'='1"
    data_dir = write_tables(
        tmp_path,
        trade_lines=[sale(doc_no="A", qty=1), sale(doc_no=injection_payload, qty=2)],
    )
    statement = "SELECT sum(qty) AS qty FROM IDENTIFIER(:table) WHERE doc_no = :doc_no"
    params_json = json.dumps({"table": "trade_lines", "doc_no": injection_payload})
    main(
        [
            "run_statement",
            data_dir,
            statement,
            "--values",
            params_json,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [(2,)]
