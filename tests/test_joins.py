"""Test that the join operators match plain joins and spread skewed keys across partitions."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, when

from tests.support import (
    NO_BROADCAST,
    NO_COALESCING,
    largest_partition_share,
    plan_of,
    collect_sorted_rows,
    settings,
)
from tradeloom.operators import joins
from tradeloom.operators.joins import (
    can_broadcast,
    cross_join_dimension,
    lookup_join,
    as_of_join,
)
from tradeloom.operators.selection import get_latest_rows, top_n_per_key
from tradeloom.operators.sets import compare_sets, union_all
from tradeloom.sources.literals import create_literal_df


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which half of the rows have key 7 and a tenth have a null key."""
    key = (
        when(col("id") % 2 == 0, 7)
        .when(col("id") % 10 != 1, col("id") % 500)
        .cast("int")
    )
    return spark.range(20_000).select("id", key.alias("key"))


@pytest.fixture
def master(spark):
    return spark.range(400).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, facts, master, how):
    lookup_with_duplicates = master.union(master.filter("key IN (7, 9)"))
    with settings(spark, NO_BROADCAST):
        salted_df = lookup_join(facts, lookup_with_duplicates, "key", how)
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            facts.join(lookup_with_duplicates, "key", how), *salted_df.columns
        )


def test_hot_key_is_salted_when_lookup_cannot_be_broadcast(spark, facts, master):
    with settings(spark, NO_BROADCAST | NO_COALESCING):
        assert largest_partition_share(facts.join(master, "key", "left")) > 0.5
        assert largest_partition_share(lookup_join(facts, master, "key")) < 0.2


def test_lookup_is_broadcast_only_within_threshold(spark, facts, master):
    assert "Exchange hashpartitioning" not in plan_of(lookup_join(facts, master, "key"))
    assert not can_broadcast(spark.range(10**9))
    with settings(spark, NO_BROADCAST):
        assert "Broadcast" not in plan_of(lookup_join(facts, master, "key"))


def test_lookup_with_overestimated_size_is_broadcast_without_materializing(
    spark, facts, stored_frames
):
    totals_df = spark.range(10**6).groupBy((col("id") % 10).alias("key")).count()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert not can_broadcast(totals_df) and not can_broadcast(facts)
        joined_df = lookup_join(facts, totals_df, "key")
        joined_df.toArrow()
        assert "BroadcastHashJoin" in plan_of(joined_df) and not stored_frames


def test_hot_key_detection_runs_once_per_table(spark, facts, master, monkeypatch):
    calls, original_hot_shares = [], joins._hot_shares
    monkeypatch.setattr(joins, "_hot_keys", {})
    monkeypatch.setattr(
        joins,
        "_hot_shares",
        lambda *args: calls.append(args) or original_hot_shares(*args),
    )
    with settings(spark, NO_BROADCAST):
        lookup_join(
            lookup_join(facts, master, "key", "semi"), master, "key", hot_in=facts
        )
    assert len(calls) == 1


def test_all_keys_larger_than_half_a_partition_are_detected_as_hot(spark):
    hashes_df = spark.range(10**6).select((col("id") % 150).alias("key_hash"))
    assert len(joins._hot_shares(hashes_df, 400)) == 150


def test_as_of_join_selects_effective_row(spark):
    events_df = create_literal_df(
        spark,
        [(at, "a") for at in (None, 9, 10, 19, 20, 99)] + [(50, "b")],
        "at int, key string",
    )
    history_df = create_literal_df(
        spark,
        [("a", 10, "x"), ("a", 20, "y"), ("a", None, "z")],
        "key string, since int, v string",
    )
    joined_df = as_of_join(events_df, history_df, ["key"], at="at", valid_from="since")
    assert dict(collect_sorted_rows(joined_df, "at", "v")) == {
        None: None,
        9: None,
        10: "x",
        19: "x",
        20: "y",
        50: None,
        99: "y",
    }
    assert joined_df.count() == events_df.count()


@pytest.mark.parametrize("session", [{}, NO_BROADCAST])
@pytest.mark.parametrize("listed", [0, 11])
def test_cross_join_dimension_returns_cartesian_product(
    spark, monkeypatch, session, listed
):
    monkeypatch.setattr(joins, "ENTRIES_PER_CHUNK", 4)
    with settings(spark, session):
        joined_df = cross_join_dimension(
            spark.range(5).toDF("row"), spark.range(listed).toDF("entry")
        )
        assert collect_sorted_rows(joined_df) == [
            (row, entry) for row in range(5) for entry in range(listed)
        ]


def test_cross_join_replication_depends_on_dimension_size_not_shuffle_partitions(spark):
    with settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "8000"}):
        dimension_df = spark.range(3 * joins.ENTRIES_PER_CHUNK).toDF("entry")
        assert "sequence(0, 2," in plan_of(
            cross_join_dimension(spark.range(5), dimension_df), "extended"
        )


def test_union_all_requires_fill_missing_for_mismatched_columns(spark):
    dfs = [spark.range(1).toDF("a"), spark.range(1).toDF("b")]
    with pytest.raises(AnalysisException):
        union_all(dfs)
    assert collect_sorted_rows(union_all(dfs, fill_missing=True)) == [
        (None, 0),
        (0, None),
    ]


def test_top_n_per_key_applies_limit_before_shuffle(facts):
    plan = plan_of(top_n_per_key(facts, ["key"], ["id"], 3))
    assert plan.index("Exchange") < plan.index("Partial")


def test_get_latest_rows_keeps_ties_and_drops_nulls(spark):
    rows = [(1, "a", 1), (2, "a", 2), (3, "a", 2), (4, "a", None), (5, None, 1)]
    latest_df = get_latest_rows(
        create_literal_df(spark, rows, "id int, key string, at int"), ["key"], "at"
    )
    assert collect_sorted_rows(latest_df, "id") == [(2,), (3,)]


def test_compare_sets_matches_builtin_set_operators(spark):
    left_df = create_literal_df(spark, [(1,), (1,), (2,), (None,)], "x int")
    right_df = create_literal_df(spark, [(2,), (3,), (None,), (None,)], "x int")
    comparison_df = compare_sets(left=left_df, right=right_df)
    assert collect_sorted_rows(comparison_df, "x") == collect_sorted_rows(
        left_df.union(right_df).distinct()
    )
    assert collect_sorted_rows(
        comparison_df.filter("left AND right"), "x"
    ) == collect_sorted_rows(left_df.intersect(right_df))
    assert collect_sorted_rows(
        comparison_df.filter("NOT right"), "x"
    ) == collect_sorted_rows(left_df.subtract(right_df))
