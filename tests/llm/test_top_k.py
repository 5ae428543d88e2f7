"""Test threshold-based top-k search against brute-force scoring of every pair."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from tests.support import collect_sorted_rows, settings
from tradeloom.llm.top_k import quantize, search_top_k
from tradeloom.sources.literals import create_literal_df


def vectors(spark, rows):
    df = create_literal_df(spark, rows, "vec_id long, vector array<long>").coalesce(2)
    return df.withColumns(
        {name: lit("extra") for name in ("score", "rank", "query_id", "place")}
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in sorted(queries):
        scored = [
            (-sum(map(int.__mul__, query, vector)), key)
            for key, vector in candidates
            if key != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize(("lists", "per_pass", "size"), [(2, 100, 3), (3, 12, 2**28)])
def test_handles_ties_duplicates_and_negative_scores(spark, lists, per_pass, size):
    rng = random.Random(lists)
    rows = [(vec_id, [rng.randint(0, size) for _ in range(7)]) for vec_id in range(600)]
    rows += [(vec_id, [size] * 7) for vec_id in range(600, 900)]
    queries = [
        *rows[::50],
        (601, [size] * 7),
        (1000, [0] * 7),
        (1001, [-size] * 7),
        (1002, [1, -1]),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "290"}):
        result_df = search_top_k(
            vectors(spark, queries),
            vectors(spark, rows),
            5,
            lists=lists,
            queries_per_pass=per_pass,
        )
    assert collect_sorted_rows(result_df) == list(brute_force_top_k(queries, rows, 5))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (2, [-3, -1, 5]), (3, []), (4, [2])]
    edge_case_rows = [
        (None, [9, 9]),
        (5, None),
        (6, [9, None]),
        (7, [2**40]),
        (1, [1, 2]),
        (4, [7]),
    ]
    df = vectors(spark, valid_rows + edge_case_rows)
    assert collect_sorted_rows(search_top_k(df, df, 5)) == list(
        brute_force_top_k(valid_rows, valid_rows, 5)
    )


def test_empty_tables(spark):
    non_empty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        search_top_k(non_empty_df, empty_df, 5).collect()
        == search_top_k(empty_df, non_empty_df, 5).collect()
        == []
    )


def test_quantize_floors_components_and_nulls_invalid_values(spark):
    df = create_literal_df(
        spark,
        [([0.5, -0.001, 0.0039, math.nan, -math.inf, 1e30, None],)],
        "embedding array<float>",
    )
    assert df.select(quantize("embedding", 256)).first()[0] == [
        128,
        -1,
        0,
        None,
        None,
        None,
        None,
    ]
