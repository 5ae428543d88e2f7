"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import os
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_retailer_change,
    make_retailer,
    sale,
    make_sku,
    stock_report,
)
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    write_rows,
    write_tables,
)
from tradeloom.expected import load_expected_sql
from tradeloom.sources.files import Folder
from tradeloom.streaming.retailers import (
    PENDING_CHANGES,
    RETAILER_STATES,
    follow_retailer_master,
    record_retailer_history,
)
from tradeloom.streaming.sales import DAILY_NET_SALES, follow_daily_net_sales
from tradeloom.streaming.stock import consume_stock_uploads

YEAR_IN_SECONDS = 365 * 24 * 3600


def run_with_restarts(job, table, data_dir, landing_dir: Path):
    """Stream a table as four files, injecting one failure before a commit and one after.

    The last file's modification time is backdated by a year.
    """
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    files = [landing_dir / f"{index}.parquet" for index in range(4)]
    original_publish = Folder.publish_text

    def inject_failure(*args, published):
        if published:
            original_publish(*args)
        raise OSError("the storage went away")

    for index, file in enumerate(files):
        write_rows(file, table, rows[index :: len(files)])
        if index == 0:
            job()
        elif index < 3:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                patch.setattr(
                    Folder,
                    "publish_text",
                    lambda *args, file_index=index: inject_failure(
                        *args, published=file_index == 2
                    ),
                )
                job()
    backdated_mtime = files[-1].stat().st_mtime - YEAR_IN_SECONDS
    os.utime(files[-1], (backdated_mtime, backdated_mtime))
    return job()


@pytest.fixture
def follow(spark, awkward_dir, tmp_path, store_dir):
    def run_stream(job, table, **options):
        landing_dir = tmp_path / "landing"
        configured_job = partial(
            job,
            spark,
            str(landing_dir),
            store_dir=store_dir,
            files_per_batch=1,
            **options,
        )
        return run_with_restarts(configured_job, table, awkward_dir, landing_dir)

    return run_stream


def test_history_records_inserts_and_deletes_exactly_once(follow, awkward_dir):
    expected_sql = """
        SELECT DISTINCT change_id, op, retailer_id, retailer_name, email, mobile, created_at
        FROM retailer_feed WHERE op IN ('I', 'D')"""
    assert_matches_sql(
        follow(record_retailer_history, "retailer_feed"), awkward_dir, expected_sql
    )


@pytest.mark.parametrize("share", [0.25, 100])
def test_retailer_master_handles_out_of_order_changes(
    follow, awkward_dir, monkeypatch, share
):
    monkeypatch.setattr("tradeloom.streaming.retailers.FOLD_AT_SHARE", share)
    monkeypatch.setattr("tradeloom.streaming.retailers.MAX_PENDING_FOLDERS", 2)
    master_df = follow(follow_retailer_master, "retailer_feed", data_dir=awkward_dir)
    assert_matches_sql(
        master_df, awkward_dir, load_expected_sql()["retailers_after_feed"]
    )


def test_daily_totals_match_net_sales_report(follow, awkward_dir):
    expected_sql = f"""
        SELECT doc_date, distributor_id,
               coalesce(sum(n.net_value) FILTER (tag = 'd'), 0) AS sales_value,
               coalesce(sum(n.net_value) FILTER (tag = 'u'), 0) AS undelivered_value,
               coalesce(sum(n.net_value) FILTER (tag = 's'), 0) AS returns_value,
               coalesce(sum(n.net_value), 0) AS net_value
        FROM ({load_expected_sql()["net_sales"]}) n GROUP BY ALL"""
    assert_matches_sql(
        follow(follow_daily_net_sales, "trade_lines").drop("line_count"),
        awkward_dir,
        expected_sql,
    )


def test_each_upload_is_tagged_with_consuming_run_id(spark, tmp_path, store_dir):
    boxed_sku = make_sku(unit_ratios=[{"from_unit": "BX", "to_unit": "PC", "ratio": 6}])
    data_dir = write_tables(tmp_path, skus=[boxed_sku])
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    run_stream = partial(
        consume_stock_uploads,
        spark,
        str(landing_dir),
        data_dir=data_dir,
        store_dir=store_dir,
    )
    make_pending_upload = partial(stock_report, "upload", processed="N", qty=2)

    assert run_stream().isEmpty()
    write_rows(
        landing_dir / "a.parquet",
        "stock_reports",
        [make_pending_upload(unit="BX"), make_pending_upload(processed=None)],
    )
    run_stream()
    write_rows(
        landing_dir / "b.parquet",
        "stock_reports",
        [make_pending_upload(unit="CS"), make_pending_upload(sku_id=404)],
    )
    run_stream()
    assert collect_sorted_rows(run_stream(), "run_id", "closing_pieces") == [
        (2, 12),
        (3, None),
        (3, 2),
    ]


def test_stream_fails_when_checkpoint_is_behind_target_table(
    spark, tmp_path, store, store_dir
):
    with store.commit("test") as txn:
        txn.counters[f"{DAILY_NET_SALES}.last_batch"] = 5
    write_rows(tmp_path / "landing" / "a.parquet", "trade_lines", [sale()])
    with pytest.raises(StreamingQueryException, match="progress was lost"):
        follow_daily_net_sales(spark, str(tmp_path / "landing"), store_dir=store_dir)


def test_checkpoint_loss_after_first_batch_fails_every_restart(
    spark, tmp_path, store_dir
):
    run_stream = partial(
        follow_daily_net_sales, spark, str(tmp_path / "landing"), store_dir=store_dir
    )
    write_rows(tmp_path / "landing" / "a.parquet", "trade_lines", [sale()])
    run_stream()
    shutil.rmtree(Path(store_dir, "progress"))
    write_rows(tmp_path / "landing" / "b.parquet", "trade_lines", [sale()])
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="progress was lost"):
            run_stream()


def test_small_batch_writes_only_changed_rows(spark, tmp_path, store, store_dir):
    data_dir = write_tables(
        tmp_path, retailers=[make_retailer(retailer_id) for retailer_id in range(1000)]
    )
    landing_dir = tmp_path / "landing"
    write_rows(
        landing_dir / "a.parquet",
        "retailer_feed",
        [
            make_retailer_change(retailer_id, "D", retailer_id)
            for retailer_id in range(40)
        ],
    )
    assert (
        follow_retailer_master(
            spark, str(landing_dir), data_dir=data_dir, store_dir=store_dir
        ).count()
        == 960
    )
    assert store.read(PENDING_CHANGES).count() == 40
    assert len(list(Path(store_dir, "tables", RETAILER_STATES).iterdir())) == 1
