"""Tests for the table store, the catalog, delimited file I/O and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, upper, uuid

from tests.support import collect_sorted_rows, settings, stopped_before_publishing
from tradeloom.errors import ConcurrentCommitError, Refused, SchemaMismatchError
from tradeloom.sources import scratch
from tradeloom.sources.catalog import Database
from tradeloom.sources.delimited import read_delimited, write_delimited
from tradeloom.sources.literals import create_literal_df
from tradeloom.sources.store import JOB_LOG
from tradeloom.sources.tables import read_table


def put(store, **row_counts):
    with store.commit("test") as txn:
        for table, row_count in row_counts.items():
            txn.replace(table, store.spark.range(row_count))


def get_version_row_counts(version):
    return version.read("a").count(), version.read("b").count()


def test_multi_table_commit_is_atomic_and_old_versions_stay_readable(spark, store):
    put(store, a=1, b=1)
    first_version = store.current()
    with store.commit("test") as txn:
        txn.replace("a", spark.range(2))
        txn.append("b", spark.range(1))
        assert get_version_row_counts(txn) == (2, 2)
        assert get_version_row_counts(store.current()) == (1, 1)
    assert get_version_row_counts(store.current()) == (2, 2)
    assert get_version_row_counts(first_version) == (1, 1)


def test_interrupted_job_commits_nothing_and_can_be_retried(store):
    put(store, a=1, b=1)
    with stopped_before_publishing():
        put(store, a=5, b=5)
    assert get_version_row_counts(store.current()) == (1, 1)
    put(store, a=5, b=5)
    assert get_version_row_counts(store.current()) == (5, 5)


def test_failed_job_rolls_back_and_logs_reason(spark, store):
    put(store, a=1, b=1)
    with pytest.raises(SchemaMismatchError), store.commit("bad load") as txn:
        txn.replace("a", spark.range(9))
        txn.next_number("runs")
        txn.append("b", spark.range(9).select(col("id").cast("string")))
    assert get_version_row_counts(store.current()) == (1, 1)
    assert store.current().counters == {}
    assert collect_sorted_rows(store.read(JOB_LOG), "job", "reason") == [
        ("bad load", "b: id should be bigint but is string")
    ]


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentCommitError), store.commit("slow") as txn:
        txn.replace("a", spark.range(9))
        put(store, a=1, b=1)
    assert get_version_row_counts(store.current()) == (1, 1)


def test_current_returns_latest_version_after_many_commits(store):
    for expected in range(1, 20):
        with store.commit("test") as txn:
            assert txn.next_number("runs") == expected
    with store.commit("changes nothing"):
        pass
    assert store.current().number == 19


def test_partition_overwrite_leaves_other_partitions_untouched(spark, store):
    def overwrite_partitions(rows, replaced_partitions):
        with store.commit("test") as txn:
            df = create_literal_df(spark, rows, "part string, n int")
            txn.replace_parts(
                "t",
                df,
                part=upper("part"),
                replaces=lambda partition: partition in replaced_partitions,
            )

    overwrite_partitions([("a/b=%", 1), ("b", 1), ("c", 1), (None, 1)], [])
    untouched_paths = store.current().folders("t", ["A/B=%"])
    overwrite_partitions([("b", 2)], ["B", "C"])
    assert collect_sorted_rows(store.read("t")) == [(None, 1), ("a/b=%", 1), ("b", 2)]
    assert collect_sorted_rows(store.read("t", ["A/B=%", "C"])) == [("a/b=%", 1)]
    assert store.current().folders("t", ["A/B=%"]) == untouched_paths


def test_schema_validation_rejects_files_with_missing_column(spark, tmp_path):
    create_literal_df(spark, [(1,)], "r_regionkey int").write.parquet(
        str(tmp_path / "region.parquet")
    )
    with pytest.raises(
        SchemaMismatchError, match="r_name should be string but is missing"
    ):
        read_table(spark, str(tmp_path), "region", verify=True)


@pytest.fixture
def database(spark, tmp_path):
    db = Database(spark, location=str(tmp_path / "a database"))
    for row_count, table in enumerate(["stg_a", "stg_b", "a", "a_old"], 1):
        db.create_from(table, spark.range(row_count))
    return db


def get_table_row_counts(database):
    return {table: database.read(table).count() for table in database.tables()}


@pytest.mark.parametrize("renames_before_the_stop", [0, 1, 2])
def test_interrupted_promotion_completes_on_retry(
    database, monkeypatch, renames_before_the_stop
):
    original_rename = Database._rename
    allowed_renames = iter(range(renames_before_the_stop))

    def rename_or_interrupt(*args):
        if next(allowed_renames, None) is None:
            raise KeyboardInterrupt
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Database, "_rename", rename_or_interrupt)
        database.promote({"stg_a": "a", "stg_b": "b"})
    for _ in range(2):
        database.promote({"stg_a": "a", "stg_b": "b"})
    assert get_table_row_counts(database) == {"a": 1, "b": 2, "a_old_2": 3, "a_old": 4}


def test_invalid_promotion_renames_no_tables(database):
    counts_before = get_table_row_counts(database)
    for invalid_mapping in (
        {"stg_b": "A"},
        {"stg_b": "stg_a"},
        {"stg_b": "a_old"},
        {"missing": "c"},
        {"stg_b": "no good"},
    ):
        with pytest.raises(Refused):
            database.promote({"stg_a": "a"} | invalid_mapping)
    assert get_table_row_counts(database) == counts_before


def test_insert_uses_defaults_for_omitted_columns(spark, database):
    database.declare("t", "id bigint, origin string DEFAULT 'new', note string")
    assert database.read("t").isEmpty()
    database.insert("t", spark.range(1))
    assert collect_sorted_rows(database.read("t")) == [(0, "new", None)]


def test_delimited_text_round_trip(spark, tmp_path):
    texts = [
        "a\nb",
        "a\r\nb",
        "a\r",
        "\r\n",
        '"quoted", too',
        '"',
        '""',
        "back\\",
        " spaced ",
        " ",
        "#hash",
    ]
    texts += ["a\x00", "🛒" * 5000, None]
    df = create_literal_df(spark, enumerate(texts), "id int, text string")
    write_delimited(df, str(tmp_path / "text"))
    assert collect_sorted_rows(
        read_delimited(spark, str(tmp_path / "text"), "id int, text string")
    ) == collect_sorted_rows(df)


def test_temp_table_is_materialized_snapshot(spark):
    staged_df = scratch.stage_temp_table(
        spark.range(3).select(uuid()), "staged", all_sessions=True
    )
    assert collect_sorted_rows(
        spark.newSession().table("global_temp.staged")
    ) == collect_sorted_rows(staged_df)


def test_scratch_paths_are_under_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            assert Path(scratch.new_scratch_path(spark, "work")).is_relative_to(
                tmp_path
            )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
