"""Allocate stock to requests in order, rejecting any request that exceeds the remaining stock.

A plain running sum is not enough, because a rejected request consumes no stock: with 10 units, requests for
6, 7 and 4 are accepted, rejected and accepted. Instead, each iteration speculatively accepts only the requests for
at most half of the stock, and verifies that prediction with a running sum. Results are valid up to the first
misprediction, after which less than half of the stock remains, so the iteration count is logarithmic in the stock.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when
from pyspark.sql.types import StructType

from tradeloom.operators.joins import lookup_join
from tradeloom.operators.ordering import OrderedRows, RunningSum
from tradeloom.operators.sets import union_all
from tradeloom.sources.scratch import materialize_to_parquet

MAX_UNSPLIT_REQUESTS = 50_000


def allocate_stock(
    requests: DataFrame, stock: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``accepted`` and ``stock_after`` columns to requests, whose ``qty`` must be positive.

    ``stock`` has one ``opening`` balance per key; missing keys start at 0. Key and ordering columns must be
    non-null, and ``order_by`` must break all ties. Hot keys are processed across multiple tasks.
    """
    keys = list(keys)
    hot_keys = materialize_to_parquet(
        requests.groupBy(*keys)
        .count()
        .filter(col("count") > MAX_UNSPLIT_REQUESTS)
        .drop("count")
    )
    if hot_keys.isEmpty():
        return _allocate_per_key(requests, stock, keys, order_by)
    hot_key_stock = materialize_to_parquet(
        hot_keys.join(stock, keys, "left").fillna(0, "opening")
    )
    cold_key_allocations = _allocate_per_key(
        lookup_join(requests, hot_keys, keys, "anti"), stock, keys, order_by
    )
    return union_all(
        [
            cold_key_allocations,
            *_allocate_distributed(
                lookup_join(requests, hot_key_stock, keys, "inner"), keys, order_by
            ),
        ]
    )


def _allocate_distributed(
    requests: DataFrame, keys: list[str], order_by: Sequence[str]
) -> Iterator[DataFrame]:
    """Run each iteration as a distributed running sum and yield the requests it resolves."""
    qty = col("qty")
    stock_before = col("_before")
    position = col("_turn")
    predicted_qty = when(qty <= col("opening") - qty, qty).otherwise(0)
    result_cols = {
        "accepted": qty <= stock_before,
        "stock_after": when(qty <= stock_before, stock_before - qty).otherwise(
            stock_before
        ),
    }
    pending = OrderedRows.of(requests, [*keys, *order_by], position="_turn")
    while True:
        running_totals = pending.with_windows(_drawn=RunningSum(predicted_qty, keys))
        evaluated = running_totals.withColumn(
            "_before", col("opening") - col("_drawn") + predicted_qty
        ).withColumns(result_cols)
        evaluated = materialize_to_parquet(evaluated.drop("_drawn", "_before"))
        mispredicted = evaluated.filter(col("accepted") != (predicted_qty > 0)).groupBy(
            *keys
        )
        restart_points = materialize_to_parquet(
            mispredicted.agg(
                F.min(position).alias("_last"),
                min_by("stock_after", position).alias("opening"),
            )
        )
        joined = lookup_join(evaluated.drop("opening"), restart_points, keys)
        yield joined.filter(col("_last").isNull() | (position <= col("_last"))).drop(
            "_turn", "_last", "opening"
        )
        if restart_points.isEmpty():
            return
        pending = replace(
            pending,
            rows=joined.filter(position > col("_last")).drop("_last", *result_cols),
        )


def _allocate_per_key(
    requests: DataFrame, stock: DataFrame, keys: list[str], order_by: Sequence[str]
) -> DataFrame:
    """Run all iterations for a key in one task. Its stock is unioned in as a row that sorts first, avoiding a join."""

    def compute_stock_before(
        qty: np.ndarray, key_ids: np.ndarray, opening: np.ndarray
    ) -> np.ndarray:
        stock_before = np.empty_like(qty)
        pending = np.arange(len(qty))
        while len(pending):
            pending_keys = key_ids[pending]
            pending_qty = qty[pending]
            predicted_accept = pending_qty <= opening[pending_keys] - pending_qty
            consumed = (
                np.cumsum(pending_qty * predicted_accept)
                - pending_qty * predicted_accept
            )
            stock_before[pending] = remaining = opening[pending_keys] - (
                consumed - consumed[np.searchsorted(pending_keys, pending_keys)]
            )
            mispredicted = np.flatnonzero(
                (pending_qty <= remaining) != predicted_accept
            )
            first_miss = mispredicted[
                np.unique(pending_keys[mispredicted], return_index=True)[1]
            ]
            opening[pending_keys[first_miss]] = (
                remaining[first_miss]
                - pending_qty[first_miss] * ~predicted_accept[first_miss]
            )
            last_resolved = np.full(len(opening), len(qty))
            last_resolved[pending_keys[first_miss]] = pending[first_miss]
            pending = pending[pending > last_resolved[pending_keys]]
        return stock_before

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_key, carryover_stock = None, 0
        for batch in batches:
            qty, key_arrays = batch["qty"].to_numpy(), [
                batch[name].to_numpy(zero_copy_only=False) for name in keys
            ]
            is_key_start = np.append(
                True,
                np.logical_or.reduce(
                    [values[1:] != values[:-1] for values in key_arrays]
                ),
            )
            opening = batch["opening"].to_numpy()[is_key_start]
            if [values[0] for values in key_arrays] == last_key:
                opening[0] = carryover_stock
            stock_before = compute_stock_before(
                qty, np.cumsum(is_key_start) - 1, opening
            )
            stock_after = np.where(
                qty <= stock_before, stock_before - qty, stock_before
            )
            last_key = [values[-1] for values in key_arrays]
            carryover_stock = stock_after[-1]
            yield batch.append_column(
                "accepted", pa.array(qty <= stock_before)
            ).append_column("stock_after", pa.array(stock_after))

    combined = requests.unionByName(stock, allowMissingColumns=True).fillna(
        0, ["qty", "opening"]
    )
    schema = (
        StructType(list(combined.schema))
        .add("accepted", "boolean")
        .add("stock_after", "long")
    )
    sorted_df = combined.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return (
        sorted_df.mapInArrow(allocate_partition, schema)
        .drop("opening")
        .filter(col("qty") > 0)
    )
