"""Test the output, validation and rerun behavior of the maintenance, settlement and data quality jobs."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from tests.builders import NOON, distributor, sale
from tests.support import (
    collect_sorted_rows,
    stopped_before_publishing,
    collect_sorted_values,
    write_tables,
)
from tradeloom.errors import ConstraintViolationError, SequenceExhaustedError
from tradeloom.operators.sequences import NumberSequence
from tradeloom.plans.claims import settlement
from tradeloom.plans.maintenance import (
    archive,
    corrections,
    exports,
    monthly_sales,
    numbering,
)
from tradeloom.plans.quality import counts, staff_rules
from tradeloom.sources.store import JOB_LOG
from tradeloom.sources.tables import read_table, read_tables


def test_incremental_export_writes_each_row_exactly_once(
    spark, tmp_path, store, store_dir
):
    def export(*lines):
        data_dir = write_tables(tmp_path, trade_lines=lines)
        summary_df = exports.export_new_rows(
            spark, data_dir, tables=["trade_lines"], store_dir=store_dir
        )
        return collect_sorted_rows(summary_df, "run_no", "row_count")

    before_watermark = sale(created_at=datetime(2019, 1, 1))
    at_watermark = sale(created_at=NOON)
    after_watermark = sale(created_at=NOON.replace(microsecond=1))
    exports.set_export_mark(spark, store_dir, mark=NOON)
    with stopped_before_publishing():
        export(before_watermark, at_watermark)
    assert export(before_watermark, at_watermark) == [(1, 1)]
    assert export(before_watermark, at_watermark) == [(2, 0)]
    assert export(before_watermark, at_watermark, after_watermark) == [(3, 1)]
    exported_df = store.read(exports.export_table_name("trade_lines"))
    assert collect_sorted_values(exported_df, "line_id") == [
        at_watermark["line_id"],
        after_watermark["line_id"],
    ]
    exports.set_export_mark(
        spark, store_dir, mark=datetime(2019, 1, 1), tables=["trade_lines"]
    )
    assert export(before_watermark, at_watermark, after_watermark) == [(4, 3)]


def test_only_months_with_late_arriving_sales_are_reloaded(
    spark, tmp_path, store, store_dir
):
    reload = partial(monthly_sales.reload_sales_months, spark, store_dir=store_dir)
    on_time_sales = [
        sale(date(2019, month, 10), created_at=datetime(2019, month, 11))
        for month in (8, 9)
    ]
    reload(write_tables(tmp_path, trade_lines=on_time_sales))
    august_dirs = store.current().folders(monthly_sales.MONTHLY_SALES, ["2019-08"])

    data_dir = write_tables(
        tmp_path, trade_lines=[*on_time_sales, sale(date(2019, 9, 28))]
    )
    assert collect_sorted_rows(
        reload(data_dir, since=NOON), "biz_month", "run_id", "line_count"
    ) == [(8, 1, 1), (9, 2, 2)]
    assert collect_sorted_values(
        reload(data_dir, since=datetime(2020, 1, 1)), "run_id"
    ) == [1, 2]
    inputs_without_sales = read_tables(
        spark, write_tables(tmp_path), "trade_lines", "business_calendar"
    )
    monthly_sales.load_months(store, *inputs_without_sales, months=["2019-09"])
    assert store.current().folders(monthly_sales.MONTHLY_SALES) == august_dirs


def test_corrections_are_idempotent_and_preserve_other_data(
    spark, awkward_dir, store, store_dir
):
    original_df = read_table(spark, awkward_dir, "trade_lines")
    for _ in range(2):
        repriced_df = corrections.reprice_sales(spark, awkward_dir, store_dir=store_dir)
    assert repriced_df.filter("changed").isEmpty()
    before_purge_df = store.read(corrections.TRADE_LINES)
    assert collect_sorted_rows(
        before_purge_df.drop("rate", "gross")
    ) == collect_sorted_rows(original_df.drop("rate", "gross"))

    first_run_df, second_run_df = (
        corrections.purge_trade_lines(spark, awkward_dir, store_dir=store_dir)
        for _ in range(2)
    )
    assert collect_sorted_rows(first_run_df) == collect_sorted_rows(second_run_df)
    assert collect_sorted_rows(
        store.read("trade_lines_before_purge_1")
    ) == collect_sorted_rows(before_purge_df)
    assert store.read(corrections.TRADE_LINES).dtypes == original_df.dtypes


def test_document_sequence_resumes_raises_when_exhausted_and_restarts(
    spark, tmp_path, store, store_dir
):
    def assign_numbers(doc_nos, **options):
        data_dir = write_tables(
            tmp_path, trade_lines=[sale(doc_no=doc_no) for doc_no in doc_nos]
        )
        options["sequences"] = {"no": NumberSequence(start=10, step=10, maximum=30)}
        numbered_df = numbering.shared_document_sequence(
            spark, data_dir, store_dir=store_dir, **options
        )
        return dict(collect_sorted_rows(numbered_df, "doc_no", "no"))

    assert assign_numbers("CB") == {"B": 10, "C": 20}
    assert assign_numbers("CBA") == {"B": 10, "C": 20, "A": 30}
    with pytest.raises(SequenceExhaustedError):
        assign_numbers("CBAD")
    assert store.read(numbering.DOCUMENT_NUMBERS).count() == 3
    assert assign_numbers("CBAD", restart=True)["D"] == 10


def test_replaced_catalog_tables_are_backed_up(spark, tmp_path):
    for sale_count in (1, 2):
        data_dir = write_tables(
            tmp_path,
            trade_lines=[sale() for _ in range(sale_count)] + [sale(kind="return")],
        )
        target = {
            "database_name": "kept_tables",
            "location": str(tmp_path / "database"),
        }
        archive.archive_sales_by_year(spark, data_dir, **target)
        row_counts_df = archive.refresh_live_tables(
            spark, data_dir, tables=["trade_lines"], **target
        )
    assert dict(collect_sorted_rows(row_counts_df)) == {
        **{"archive_2019": 2, "archive_returns": 1, "live_trade_lines": 3},
        **{"archive_2019_old": 1, "archive_returns_old": 1, "live_trade_lines_old": 2},
    }


@pytest.mark.parametrize("batch_id", [1, None])
def test_claims_and_balances_are_updated_atomically(
    spark, tmp_path, store, store_dir, batch_id
):
    claim = {
        "claim_id": 1,
        "distributor_id": 1,
        "amount": Decimal(30),
        "created_at": NOON,
    }
    data_dir = write_tables(
        tmp_path,
        distributors=[distributor(outstanding=Decimal(100))],
        claim_lines=[
            claim | {"activity_id": 1, "batch_id": 1},
            claim | {"activity_id": 2, "batch_id": batch_id},
        ],
    )
    positions = collect_sorted_rows(
        settlement.publish_together(spark, data_dir, store_dir=store_dir)
    )
    if batch_id:
        assert positions == [(1, 1, True, 40, 0), (2, 1, True, 40, 0)]
        assert JOB_LOG not in store.current()
    else:
        assert positions == [(1, 1, False, 100, 2), (2, 1, True, 70, 1)]
        assert (
            '{"activity_id":2}'
            in collect_sorted_values(store.read(JOB_LOG), "reason")[0]
        )


def test_staff_load_quarantines_with_all_failed_rules_and_rejects_deletes(
    spark, tmp_path, store, store_dir
):
    def load(*staff):
        staff_rules.check_staff_rules(
            spark, write_tables(tmp_path, staff=staff), store_dir=store_dir
        )

    valid_record = {"staff_id": 1, "first_name": ""}
    load(valid_record, {"staff_id": 2, "salary": 0})
    failed_rules = collect_sorted_values(
        store.read(staff_rules.QUARANTINED_STAFF), "failed_rules"
    )
    assert failed_rules == [["first_name_not_null", "salary_positive"]]
    load(valid_record, valid_record | {"staff_id": 2})
    with pytest.raises(ConstraintViolationError, match="would delete"):
        load(valid_record)
    assert collect_sorted_values(store.read(staff_rules.VALID_STAFF), "staff_id") == [
        1,
        2,
    ]


def test_reconciliation_includes_weeks_from_both_source_and_copy(spark, tmp_path):
    lines = [sale(created_at=datetime(2019, 11, day, 23, 59)) for day in (2, 9, 10)]
    source_dir = write_tables(tmp_path / "source", trade_lines=lines[1:])
    copy_dir = write_tables(tmp_path / "copy", trade_lines=lines[:2])
    assert collect_sorted_rows(
        counts.reconcile_copies(spark, source_dir, copy_dir=copy_dir),
        "week_start",
        "missing_count",
        "in_step",
    ) == [
        (date(2019, 10, 27), -1, False),
        (date(2019, 11, 3), 0, True),
        (date(2019, 11, 10), 1, False),
    ]
