"""Test updates, deletes, merges, before/after row images and constraint checks."""

import pytest
from pyspark.sql.functions import col

from tests.support import collect_sorted_rows
from tradeloom.errors import ConstraintViolationError
from tradeloom.operators import mutations
from tradeloom.operators.changes import compute_row_images
from tradeloom.operators.constraints import (
    failed_rules,
    find_key_violations,
    find_foreign_key_violations,
)
from tradeloom.sources.literals import create_literal_df


@pytest.fixture
def table(spark):
    return create_literal_df(
        spark,
        [(1, "a", "x"), (2, None, "y"), (3, "c", "z")],
        "id int, name string, note string",
    )


@pytest.fixture
def source(spark):
    return create_literal_df(
        spark, [(1, None), (2, None), (4, "d")], "id int, name string"
    )


def test_update_where_uses_original_values_and_skips_null_conditions(table):
    swapped_df = mutations.update_where(
        table, col("name") < "c", {"name": col("note"), "note": col("name")}
    )
    assert collect_sorted_rows(swapped_df) == [
        (1, "x", "a"),
        (2, None, "y"),
        (3, "c", "z"),
    ]


def test_update_from_can_set_null(table, source):
    updated_df = mutations.update_from(
        table, source.toDF("id", "new"), ["id"], {"name": col("new")}
    )
    assert collect_sorted_rows(updated_df) == [
        (1, None, "x"),
        (2, None, "y"),
        (3, "c", "z"),
    ]


def test_deletes_by_condition_and_by_key(table, source):
    assert collect_sorted_rows(
        mutations.delete_where(table, col("name") != "a"), "id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        mutations.delete_matched(table, source, ["id"]), "id"
    ) == [(3,)]
    assert collect_sorted_rows(
        mutations.delete_unmatched(table, source, ["id"]), "id"
    ) == [(1,), (2,)]


def test_merge_preserves_columns_missing_from_source(table, source):
    merged_df = mutations.merge(table, source, ["id"])
    expected = [
        (1, None, "x", "update"),
        (2, None, "y", "update"),
        (3, "c", "z", "delete"),
        (4, "d", None, "insert"),
    ]
    assert collect_sorted_rows(merged_df) == expected
    assert collect_sorted_rows(
        mutations.apply_merge_actions(merged_df), "id", "name"
    ) == collect_sorted_rows(source)
    assert (
        mutations.apply_merge_actions(
            mutations.merge(table, source, ["id"], delete_missing=False)
        ).count()
        == 4
    )


def test_merge_rejects_duplicate_source_keys(table, source):
    with pytest.raises(ConstraintViolationError, match='"id":4'):
        mutations.merge(table, source.union(source.filter("id = 4")), ["id"])


def test_applying_row_images_reproduces_new_version(table, source):
    old_df = table.select("id", "name")
    images_df = compute_row_images(old_df, source, ["id"], ["name"])
    deleted_df, inserted_df = (
        images_df.filter(col("image") == image_type).select("id", "name")
        for image_type in ("deleted", "inserted")
    )
    assert collect_sorted_rows(
        old_df.exceptAll(deleted_df).union(inserted_df)
    ) == collect_sorted_rows(source)
    assert collect_sorted_rows(images_df, "id", "change_type") == [
        (1, "update"),
        (1, "update"),
        (3, "delete"),
        (4, "insert"),
    ]


def test_constraint_null_handling(table, source):
    assert collect_sorted_rows(find_key_violations(table, ["name"])) == []
    assert collect_sorted_rows(find_key_violations(table, ["name"], primary=True)) == [
        (None, 1)
    ]
    assert collect_sorted_rows(find_key_violations(source, ["name"])) == [(None, 2)]
    assert collect_sorted_rows(
        find_foreign_key_violations(source, {"by_name": (table, {"name": "name"})})
    ) == [(4, "d", "by_name")]
    rules = {"is_a": col("name") == "a", "small": col("id") < 3}
    assert collect_sorted_rows(table.select("id", failed_rules(rules))) == [
        (1, []),
        (2, []),
        (3, ["is_a", "small"]),
    ]
