"""Tests for the retailer jobs: persisted output, validation, and idempotency. All contact details are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from tests.builders import make_retailer_change, distributor, make_retailer, sale
from tests.support import collect_sorted_rows, collect_sorted_values, write_tables
from tradeloom.errors import ConstraintViolationError, Refused, SchemaMismatchError
from tradeloom.plans.retailers import credit, history, master, search, view
from tradeloom.sources.literals import create_literal_df
from tradeloom.sources.tables import read_table

RETAILERS = [
    make_retailer(1, retailer_name="One", address="1 Lane"),
    make_retailer(5, retailer_name="Five"),
]
CHANGE_FEED = [
    make_retailer_change(1, "U", 1, retailer_name="Uno"),
    make_retailer_change(2, "I", 9, retailer_name="Nine"),
    make_retailer_change(3, "D", 5),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_tables(
        tmp_path, retailers=RETAILERS, retailer_feed=CHANGE_FEED + CHANGE_FEED[:2]
    )


def test_merge_is_idempotent_and_rejects_duplicate_source_keys(
    spark, data_dir, store, store_dir
):
    master.merge_retailer_master(spark, data_dir, store_dir=store_dir)
    merged_df = store.read(master.RETAILERS)
    assert collect_sorted_rows(
        merged_df, "retailer_id", "retailer_name", "address"
    ) == [(1, "Uno", "1 Lane"), (9, "Nine", None)]
    master.merge_retailer_master(spark, data_dir, store_dir=store_dir)
    with pytest.raises(ConstraintViolationError):
        master.merge_retailers(
            store,
            create_literal_df(spark, [(1, 0), (1, 1)], "retailer_id long, status int"),
        )
    assert collect_sorted_rows(store.read(master.RETAILERS)) == collect_sorted_rows(
        merged_df
    )


def test_new_retailers_are_assigned_sequential_keys_once(
    spark, data_dir, store, store_dir
):
    assert collect_sorted_values(
        master.append_with_identity(spark, data_dir, store_dir=store_dir),
        "new_retailer_id",
    ) == [6]
    assert master.append_with_identity(spark, data_dir, store_dir=store_dir).isEmpty()
    batch_df = create_literal_df(
        spark, [(7, 2, "R1", None, None, None, 1, None)], master.NEW_RETAILERS_SCHEMA
    )
    with pytest.raises(SchemaMismatchError, match="status should be int"):
        master.append_retailers(store, batch_df.withColumn("status", lit("1")))
    assert master.append_retailers(store, batch_df)[1] == 7
    assert collect_sorted_values(store.read(master.RETAILERS), "retailer_id") == [
        1,
        5,
        6,
        7,
    ]


def test_history_appends_only_new_changes(spark, tmp_path, data_dir, store, store_dir):
    for job in (history.retailer_change_feed, history.retailer_column_audit):
        job(spark, data_dir, store_dir=store_dir)
    updated_data_dir = write_tables(
        tmp_path,
        retailers=RETAILERS,
        retailer_feed=[
            *CHANGE_FEED,
            make_retailer_change(4, "U", 9, retailer_name=None),
        ],
    )
    row_images_df = history.retailer_change_feed(
        spark, updated_data_dir, store_dir=store_dir
    )
    assert collect_sorted_rows(
        row_images_df, "retailer_id", "image", "retailer_name"
    ) == [(9, "deleted", "Nine"), (9, "inserted", None)]
    assert store.read(history.ROW_IMAGES).count() == 6
    audit_df = history.retailer_column_audit(
        spark, updated_data_dir, store_dir=store_dir
    )
    assert collect_sorted_rows(audit_df, "change_id", "old_value", "new_value") == [
        (1, "One", "Uno"),
        (4, "Nine", None),
    ]


def test_view_update_writes_exactly_one_base_table(spark, tmp_path, store, store_dir):
    retailers = [
        make_retailer(1, category="Supermarket "),
        make_retailer(2),
        make_retailer(3, distributor_id=2, category="supermarket"),
    ]
    data_dir = write_tables(
        tmp_path,
        distributors=[distributor(1), distributor(2, active="N")],
        retailers=[*retailers, make_retailer(4, distributor_id=99)],
    )
    aligned_df = view.align_with_distributors(spark, data_dir, store_dir=store_dir)
    assert collect_sorted_rows(aligned_df, "retailer_id", "status", "channel") == [
        (1, 1, "modern"),
        (2, 1, "modern"),
        (3, 0, None),
    ]

    retailer_view = view.build_retailer_view(store)
    version_before = store.current()
    with pytest.raises(Refused, match="exactly one base table"):
        retailer_view.update(lit(True), {"status": lit(7), "channel": lit("online")})
    retailer_view.update(lit(True), {"channel": col("retailer_code")})
    assert store.current().folders("retailers") == version_before.folders("retailers")
    assert collect_sorted_rows(
        retailer_view.read(), "retailer_id", "status", "channel"
    ) == [(1, 1, "R1"), (2, 1, "R1"), (3, 0, "R3")]
    assert store.read("retailers").count() == 4


def test_credit_limit_migration_is_idempotent(spark, tmp_path, store, store_dir):
    legacy_rows = [(1, "One", " 12.5 "), (2, "Two", "1,000")]
    with store.commit("test") as txn:
        schema = "retailer_id long, retailer_name string, credit_limit string"
        txn.append(credit.CREDIT_LIMITS, create_literal_df(spark, legacy_rows, schema))
    credit.migrate_credit_limits(store)
    migrated_version = store.current().number
    credit.migrate_credit_limits(store)
    assert store.current().number == migrated_version

    retailers = [
        make_retailer(retailer_id, email="new@shop.example", credit_limit="-3")
        for retailer_id in (1, 3)
    ]
    assert collect_sorted_rows(
        credit.load_credit_limits(
            spark, write_tables(tmp_path, retailers=retailers), store_dir=store_dir
        )
    ) == [
        (1, "One", Decimal("12.5"), None),
        (2, "Two", None, None),
        (3, None, -3, "new@shop.example"),
    ]


def test_search_prevents_sql_injection_in_criteria_and_table_names(spark, data_dir):
    read_table(spark, data_dir, "retailers").createOrReplaceTempView("shops")
    # These SQL injection payloads are synthetic test data.
    criteria = [
        search.SearchCriteria(name="x' or '1'='1"),
        search.SearchCriteria(name_like=".*"),
        search.SearchCriteria(name="ONE "),
    ]
    criteria += [
        search.SearchCriteria(category_in=[]),
        search.SearchCriteria(has_email=False),
        search.SearchCriteria(),
    ]
    assert search.search_table(spark, "shops", criteria).match_counts == [
        0,
        0,
        1,
        0,
        2,
        2,
    ]
    for table_name in ("shops WHERE 1 = 1", "shops` UNION SELECT * FROM `shops"):
        with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
            search.search_table(spark, table_name, criteria)


def test_search_criteria_are_parsed_from_json():
    parsed = search.SearchCriteria.parse('{"status": 1, "created_to": "2018-06-30"}')
    assert parsed == search.SearchCriteria(status=1, created_to=date(2018, 6, 30))


def test_late_arriving_change_corrects_audit_of_next_update(spark, tmp_path, store_dir):
    def run_audit(*changes):
        retailers = [
            make_retailer(retailer_id, retailer_name="A") for retailer_id in (1, 2, 3)
        ]
        feed = [
            make_retailer_change(change_id, "U", retailer_id, retailer_name=name)
            for change_id, retailer_id, name in changes
        ]
        data_dir = write_tables(tmp_path, retailers=retailers, retailer_feed=feed)
        audit_df = history.retailer_column_audit(spark, data_dir, store_dir=store_dir)
        return collect_sorted_rows(audit_df, "change_id", "old_value", "new_value")

    on_time_changes = [(2, 1, "C"), (4, 2, "C"), (5, 3, "C")]
    assert run_audit(*on_time_changes) == [(2, "A", "C"), (4, "A", "C"), (5, "A", "C")]
    assert run_audit(*on_time_changes, (1, 1, "B"), (3, 2, "C")) == [
        (1, "A", "B"),
        (2, "B", "C"),
        (3, "A", "C"),
        (5, "A", "C"),
    ]


def test_rebuild_reseeds_identity_and_invalid_explicit_keys_are_rejected(
    spark, tmp_path, store, store_dir
):
    lines = [sale(retailer_code=code) for code in ("Z", "R9", None, "Y", "Z")]
    data_dir = write_tables(
        tmp_path,
        retailers=RETAILERS,
        retailer_feed=CHANGE_FEED + CHANGE_FEED,
        trade_lines=lines,
    )
    expected = [
        (1, "R1", "master"),
        (5, "R5", "master"),
        (9, "R9", "feed"),
        (10, "Z", "trade"),
        (11, "Y", "trade"),
    ]
    for _ in range(2):
        rebuilt_df = master.rebuild_retailer_master(
            spark, data_dir, store_dir=store_dir
        )
        assert (
            collect_sorted_rows(rebuilt_df, "retailer_id", "retailer_code", "origin")
            == expected
        )
    for invalid_keys in ([20, None], [20, 20], [20, 5]):
        batch_df = create_literal_df(spark, zip(invalid_keys), "retailer_id bigint")
        with pytest.raises(ConstraintViolationError), store.commit("test") as txn:
            master.RETAILER_MASTER.append_with_keys(txn, batch_df)
    with pytest.raises(Refused, match="explicit keys"), store.commit("test") as txn:
        master.RETAILER_MASTER.append(txn, batch_df, ["retailer_id"])
    assert master.RETAILER_MASTER.last_key(store.current()) == 11


def test_view_delete_requires_target_table_and_leaves_other_table_unchanged(
    spark, tmp_path, store, store_dir
):
    cases = [(1, 1), (1, 0), (1, None), (2, None), (404, 0)]
    retailers = [
        make_retailer(retailer_id, distributor_id=distributor_id, status=status)
        for retailer_id, (distributor_id, status) in enumerate(cases)
    ]
    distributors = [distributor(1, distributor_name="One"), distributor(2, active="N")]
    data_dir = write_tables(tmp_path, retailers=retailers, distributors=distributors)
    remaining_df = view.delete_through_view(spark, data_dir, store_dir=store_dir)
    assert collect_sorted_rows(remaining_df) == [
        (0, 1, 1, True, "One"),
        (2, 1, None, True, "One"),
        (4, 404, 0, False, None),
    ]
    with pytest.raises(Refused, match="must be directed"):
        view.build_retailer_view(store).delete(lit(True))
    assert (store.read("retailers").count(), store.read("distributors").count()) == (
        3,
        2,
    )
