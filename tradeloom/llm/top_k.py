"""Exact top-k search by integer inner product, using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into ``m`` slices, so a score is the sum of ``m`` partial scores. Each slice of each
partition has a local list of partial scores per query.

1. Gather the top entries of each list and compute their full scores. The k-th best is a safe cutoff.
2. Broadcast the cutoff. A candidate can only reach it by scoring at least ``cutoff / m`` in some slice, so the lists
   emit only those entries. They give an upper bound on each score and tighten the cutoff.
3. Compute exact scores for the candidates whose upper bound still reaches the cutoff.

See Cao and Wang, "Efficient top-k query calculation in distributed networks" (2004).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    floor,
    lit,
    transform,
    when,
)

from tradeloom.functions.columns import ColumnOrName
from tradeloom.llm.arrays import RaggedArray, concat_ranges, slice_by_weight
from tradeloom.llm.tasks import iter_blocks, broadcast_object, stage, stage_sequentially
from tradeloom.operators.selection import first_per_key, top_n_per_key

QUERIES_PER_PASS = 16_384
# Phase 1 takes the top HEAD_FACTOR * k entries per list. Larger values raise the cutoff, so phase 2 emits fewer rows.
HEAD_FACTOR = 8

_ENTRY_SCHEMA = "query_id long, vec_id long, score long"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_QUERY_BATCH_SIZE = 128
_PAIR_BATCH_SIZE = 2**14
# Exclusive upper bound on the absolute score of any two valid vectors.
_SCORE_LIMIT = 2**62


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null, non-finite and out-of-range components become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < float(_SCORE_LIMIT), floor(scaled))

    return transform(vector, quantize_component)


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    lists: int = 2,
    queries_per_pass: int = QUERIES_PER_PASS,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its own id,
    and ties go to the smaller id. Rows are dropped if the id, the vector or any component is null, or if the squared
    norm is at least 2**61. Shorter vectors are zero-padded, and rows with the same id are deduplicated by keeping the
    vector that sorts first. Empty input returns no rows. Queries are broadcast ``queries_per_pass`` at a time; neither
    that nor the number of ``lists`` affects the result.
    """
    spark = candidates.sparkSession
    # Identical vectors tie on every query, so keep only their first k ids, plus one in case the query's own is included.
    pruned_candidates = stage(
        top_n_per_key(_clean_vectors(candidates), ["vector"], ["vec_id"], k + 1).drop(
            "place"
        )
    )
    blocks = iter_blocks(_clean_vectors(queries), ["vec_id"], queries_per_pass)
    return stage_sequentially(
        spark,
        (
            _search_block(_QueryBlock(block, lists), pruned_candidates, k)
            for block in blocks
        ),
        _RESULT_SCHEMA,
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = typed.filter(
        col("vec_id").isNotNull() & (squared_norm < float(_SCORE_LIMIT // 2))
    )
    return first_per_key(valid, ["vec_id"], ["vector"])


def _to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack the vectors into a zero-padded matrix, truncated to ``width`` columns if given."""
    rows = RaggedArray.of_lists(vectors)
    matrix = np.zeros((len(rows), max(rows.lengths.max(), width or 0)), np.int64)
    matrix[rows.owners(), concat_ranges(0, rows.lengths)] = rows.values
    return matrix[:, :width]


class _QueryBlock:
    """A block of queries sorted by id."""

    def __init__(self, block: pa.Table, lists: int):
        block = block.sort_by("vec_id")
        self.ids = block["vec_id"].to_numpy()
        self.vectors = _to_matrix(block["vector"].combine_chunks())
        self.lists, self.width = lists, self.vectors.shape[1]

    def local_lists(
        self, candidates: pa.RecordBatch
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the partial scores against ``candidates`` for each dimension slice and batch of queries."""
        matrix = _to_matrix(candidates["vector"], self.width)
        for dimensions in np.array_split(np.arange(self.width), self.lists):
            left, right = self.vectors[:, dimensions], matrix[:, dimensions].T
            # Floating-point matmul is much faster, and is exact as long as every sum stays below 2**53.
            if (
                len(dimensions)
                * int(np.abs(left).max(initial=0))
                * int(np.abs(right).max(initial=0))
                < 2**53
            ):
                left, right = left.astype(np.float64), right.astype(np.float64)
            for query_slice in (
                slice(start, start + _QUERY_BATCH_SIZE)
                for start in range(0, len(left), _QUERY_BATCH_SIZE)
            ):
                yield query_slice, (left[query_slice] @ right).astype(np.int64)


def _search_block(block: _QueryBlock, candidates: DataFrame, k: int) -> DataFrame:
    spark = candidates.sparkSession
    queries = broadcast_object(spark, block)

    def select_top_n(scored: DataFrame, n: int) -> DataFrame:
        return top_n_per_key(
            scored, ["query_id"], [desc("score"), "vec_id"], n, place="rank"
        )

    def rerank(pairs: DataFrame) -> DataFrame:
        queries_by_candidate = pairs.groupBy("vec_id").agg(
            collect_set("query_id").alias("query_ids")
        )
        scored = candidates.join(queries_by_candidate, "vec_id").mapInArrow(
            partial(_exact_scores, queries), _ENTRY_SCHEMA
        )
        return select_top_n(scored, k)

    not_self_match = col("query_id") != col("vec_id")
    heads = candidates.mapInArrow(
        partial(_list_heads, queries, HEAD_FACTOR * k), _ENTRY_SCHEMA
    ).filter(not_self_match)
    kth_best = (
        rerank(select_top_n(heads, HEAD_FACTOR * k * block.lists))
        .filter(col("rank") == k)
        .toArrow()
    )
    cutoff_scores = np.full(len(block.ids), -_SCORE_LIMIT)
    cutoff_ids = np.zeros(len(block.ids), np.int64)
    query_idx = np.searchsorted(block.ids, kth_best["query_id"].to_numpy())
    cutoff_scores[query_idx], cutoff_ids[query_idx] = (
        kth_best["score"].to_numpy(),
        kth_best["vec_id"].to_numpy(),
    )

    filter_entries = partial(
        _entries_over_threshold,
        queries,
        broadcast_object(spark, (cutoff_scores, cutoff_ids)),
    )
    entries = candidates.mapInArrow(
        filter_entries, f"{_ENTRY_SCHEMA}, threshold long"
    ).filter(not_self_match)
    n_missing = block.lists - count("*")
    upper_bound = F.sum("score") + n_missing * (F.max("threshold") - 1)
    bounds = stage(
        entries.groupBy("query_id", "vec_id").agg(
            upper_bound.alias("score"), (n_missing == 0).alias("exact")
        )
    )
    refined_cutoffs = (
        select_top_n(bounds.filter("exact"), k)
        .filter(col("rank") == k)
        .select("query_id", col("score").alias("kth"))
    )
    meets_cutoff = col("kth").isNull() | (col("score") >= col("kth"))
    return rerank(
        bounds.join(broadcast(refined_cutoffs), "query_id", "left").filter(meets_cutoff)
    )


def _list_heads(
    queries: Broadcast[_QueryBlock], length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def select_head(scores: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
        top_idx = np.argpartition(scores, -min(length, scores.shape[1]), axis=1)[
            :, -length:
        ]
        return [np.take_along_axis(values, top_idx, axis=1) for values in (scores, ids)]

    heads, query_ids_by_list = {}, {}
    for batch in batches:
        for list_idx, (query_slice, scores) in enumerate(
            queries.value.local_lists(batch)
        ):
            head = select_head(scores, batch["vec_id"].to_numpy()[None, :])
            heads[list_idx] = (
                select_head(*np.concatenate([heads[list_idx], head], axis=2))
                if list_idx in heads
                else head
            )
            query_ids_by_list[list_idx] = queries.value.ids[query_slice]
    for list_idx, (scores, ids) in heads.items():
        query_ids = query_ids_by_list[list_idx].repeat(ids.shape[1])
        yield pa.record_batch(
            {"query_id": query_ids, "vec_id": ids.ravel(), "score": scores.ravel()}
        )


def _entries_over_threshold(
    queries: Broadcast[_QueryBlock],
    cutoffs: Broadcast[tuple],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    (cutoff_scores, cutoff_ids), lists = cutoffs.value, queries.value.lists
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        for query_slice, scores in queries.value.local_lists(batch):
            query_idx, row = np.nonzero(
                scores >= cutoff_scores[query_slice, None] // lists
            )
            # Ids larger than the k-th candidate's must strictly exceed the cutoff, which prunes large groups of ties.
            threshold = -(
                -(
                    cutoff_scores[query_slice][query_idx]
                    + (ids[row] > cutoff_ids[query_slice][query_idx])
                )
                // lists
            )
            entries = {
                "query_id": queries.value.ids[query_slice][query_idx],
                "vec_id": ids[row],
                "score": scores[query_idx, row],
            }
            yield pa.record_batch(entries | {"threshold": threshold}).filter(
                entries["score"] >= threshold
            )


def _exact_scores(
    queries: Broadcast[_QueryBlock], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = queries.value
    for batch in batches:
        matrix = _to_matrix(batch["vector"], block.width)
        query_id_lists = RaggedArray.of_lists(batch["query_ids"])
        for rows in slice_by_weight(query_id_lists.lengths, _PAIR_BATCH_SIZE):
            query_ids = query_id_lists.part(rows).values
            row = query_id_lists.part(rows).owners() + rows.start
            scores = np.einsum(
                "ij,ij->i",
                block.vectors[np.searchsorted(block.ids, query_ids)],
                matrix[row],
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "vec_id": batch["vec_id"].take(row),
                    "score": scores,
                }
            )
