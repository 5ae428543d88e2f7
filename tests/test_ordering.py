"""Test distributed row numbering and windows against native Spark windows, and sequences against a Python generator."""

import random
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    spark_partition_id,
)

from tests.support import (
    NO_COALESCING,
    largest_partition_share,
    collect_sorted_rows,
    settings,
    sum_shuffle_metric,
    collect_sorted_values,
)
from tradeloom.errors import SequenceExhaustedError
from tradeloom.operators.ordering import (
    GroupAggregate,
    OffsetValue,
    OrderedRows,
    RunningSum,
    ntile_bucket,
)
from tradeloom.operators.sequences import NumberSequence
from tradeloom.sources.literals import create_literal_df


def make_skewed_df(spark, row_count):
    """Build a DataFrame with one dominant group, a null group and decimal values that exceed double precision."""
    rng = random.Random(row_count)
    values = [None, None, Decimal("0.01"), Decimal(-5), Decimal("1" + "0" * 30 + ".01")]
    rows = [
        (n, rng.choice(["hot"] * 9 + [None, f"g{n % 40}"]), rng.choice(values))
        for n in range(row_count)
    ]
    return create_literal_df(spark, rows, "id int, group string, value decimal(38,2)")


@pytest.mark.parametrize("count", [0, 1, 17, 1500])
def test_distributed_windows_match_native_windows(spark, count):
    df = make_skewed_df(spark, count)
    order_by = ["group", desc("id")]
    global_window = Window.orderBy(*order_by)
    group_window = Window.partitionBy("group").orderBy(*order_by)
    expected_df = df.select(
        "*",
        row_number().over(global_window),
        F.sum("value").over(global_window),
        F.sum("value").over(group_window),
        F.count("id").over(Window.partitionBy("value").orderBy(*order_by)),
        F.min("value").over(Window.partitionBy("group")),
        lag("id").over(group_window),
        lead("id", 50).over(global_window),
    )
    with settings(spark, NO_COALESCING):
        ordered = OrderedRows.of(df, order_by)
        actual_df = ordered.with_windows(
            total=RunningSum("value"),
            group_total=RunningSum("value", ["group"]),
            scattered_count=RunningSum(lit(1), ["value"]),
            group_min=GroupAggregate(F.min, "value", ["group"]),
            before=OffsetValue("id", -1, ["group"]),
            blocks_later=OffsetValue("id", 50),
        )
        assert ordered.count == count
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_skewed_group_is_spread_across_partitions(spark):
    with settings(spark, NO_COALESCING):
        ordered = OrderedRows.of(make_skewed_df(spark, 5000), ["group", "id"])
        totals_df = ordered.with_windows(total=RunningSum("id", ["group"]))
        assert largest_partition_share(totals_df.filter("total > 0")) < 0.3


def test_partition_size_stays_bounded_for_large_input(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        totals_df = OrderedRows.of(spark.range(600_000), ["id"]).with_windows(
            total=RunningSum("id")
        )
        correct_totals_df = totals_df.filter("2 * total = id * (id + 1)")
        partition_sizes = collect_sorted_values(
            correct_totals_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) <= 250_000


@pytest.mark.parametrize("task_rows", [20, 100])
def test_windows_are_correct_at_task_row_limit(spark, monkeypatch, task_rows):
    monkeypatch.setattr("tradeloom.operators.ordering.MAX_TASK_ROWS", task_rows)
    df = make_skewed_df(spark, 500)
    order_by = ["group", desc("id")]
    global_window = Window.orderBy(*order_by)
    expected_df = df.select(
        "*",
        row_number().over(global_window),
        F.sum("value").over(global_window),
        F.count("id").over(Window.partitionBy("value").orderBy(*order_by)),
        F.sum("value").over(Window.partitionBy("group")),
        lag("id").over(Window.partitionBy("group").orderBy(*order_by)),
        lead("id", 50).over(global_window),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        actual_df = OrderedRows.of(df, order_by).with_windows(
            total=RunningSum("value"),
            scattered_count=RunningSum(lit(1), ["value"]),
            group_total=GroupAggregate(F.sum, "value", ["group"]),
            before=OffsetValue("id", -1, ["group"]),
            blocks_later=OffsetValue("id", 50),
        )
        arrow_table = actual_df.withColumn("task", spark_partition_id()).toArrow()
    assert collect_sorted_rows(arrow_table, *actual_df.columns) == collect_sorted_rows(
        expected_df
    )
    assert max(Counter(collect_sorted_rows(arrow_table, "task")).values()) <= task_rows


def test_column_shared_by_multiple_running_sums_is_shuffled_once(spark):
    value = (F.hash("id") / 100).cast("decimal(18,2)").alias("value")
    ordered = OrderedRows.of(spark.range(20_000).select("id", value), ["id"])
    one_sum_df = ordered.with_windows(total=RunningSum("value"))
    four_sums_df = ordered.with_windows(
        **{
            f"times_{factor}": RunningSum(col("value") * factor)
            for factor in (1, 3, 5, 7)
        }
    )
    assert 0 < sum_shuffle_metric(four_sums_df) < 1.3 * sum_shuffle_metric(one_sum_df)


@pytest.mark.parametrize(
    ("count", "max_edges"), [(0, 100), (1, 100), (17, 100), (1500, 100), (1500, 5)]
)
def test_windows_are_correct_when_only_boundary_groups_are_aggregated(
    spark, monkeypatch, count, max_edges
):
    monkeypatch.setattr("tradeloom.operators.ordering.MAX_EDGE_GROUPS", max_edges)
    df = make_skewed_df(spark, count).withColumn(
        "batch", nullif(col("id") % 200, lit(0))
    )
    order_by = ["group", desc("batch"), "id"]
    expected_df = df.select(
        "*",
        row_number().over(Window.orderBy(*order_by)),
        F.sum("value").over(Window.orderBy(*order_by)),
        F.sum("value").over(Window.partitionBy("group").orderBy(*order_by)),
        F.sum("id").over(Window.partitionBy("group", "batch")),
    )
    actual_df = OrderedRows.of(df, order_by).with_windows(
        groups_lead_order=True,
        total=RunningSum("value"),
        group_total=RunningSum("value", ["group"]),
        batch_total=GroupAggregate(F.sum, "id", ["group", "batch"]),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("bands", [1, 3, 11])
def test_ntile_bucket_matches_native_ntile(spark, bands):
    positions_df = spark.range(1, 40).select(
        col("id").alias("count"), explode(F.sequence(lit(1), "id")).alias("at")
    )
    ntile = F.ntile(bands).over(Window.partitionBy("count").orderBy("at"))
    assert (
        positions_df.select(
            (ntile_bucket("at", col("count"), bands) == ntile).alias("same")
        )
        .filter("NOT same")
        .isEmpty()
    )


def generate_sequence_values(sequence, count):
    value = sequence.start
    for _ in range(count):
        if not sequence.minimum <= value <= sequence.maximum:
            value = sequence.minimum if sequence.step > 0 else sequence.maximum
        yield value
        value += sequence.step


@trials(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    start=st.integers(-5, 9),
    step=st.integers(-20, 6).filter(bool),
    counts=st.lists(st.integers(0, 12), min_size=1, max_size=3),
)
def test_cycling_sequence_resumes_after_last_value(spark, start, step, counts):
    sequence = NumberSequence(start, step, minimum=-5, maximum=9, cycle=True)
    actual, last_value = [], None
    for count in counts:
        value_expr, last_value = sequence.draw("at", count, after=last_value)
        positions_df = create_literal_df(
            spark, [(index + 1,) for index in range(count)], "at bigint"
        )
        actual += [value for (value,) in positions_df.select(value_expr).collect()]
    assert actual == list(generate_sequence_values(sequence, sum(counts)))


def test_sequence_raises_on_exhaustion_or_zero_step(spark):
    sequence = NumberSequence(start=100, step=10, minimum=100, maximum=150)
    assert sequence.draw("at", 6)[1] == 150
    with pytest.raises(SequenceExhaustedError):
        sequence.draw("at", 1, after=150)
    with pytest.raises(ValueError, match="non-zero step"):
        NumberSequence(step=0)
