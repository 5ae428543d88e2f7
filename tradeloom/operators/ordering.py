"""Scalable row numbers, running totals and lag/lead over a whole table or arbitrarily large groups.

A window function sorts each window partition in a single task, which fails for a global window or a skewed
key. This module sorts the table once across the cluster and splits it into equal-sized blocks. Each block
receives a few extra rows (summaries of the other blocks and copies of adjacent rows), so ordinary window
functions within each block give exact results with one additional shuffle.

Each window column type defines its per-block partial aggregate (``of_block``), how a group's partial aggregates
are merged (``across_blocks``), and how a row's value is computed from its block's rows and summary (``inside_block``).
"""

import decimal
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tradeloom.functions.columns import ColumnOrName, as_column, null_to_zero
from tradeloom.functions.numbers import int_div
from tradeloom.session import get_shuffle_partitions
from tradeloom.sources.scratch import checkpoint

# Blocks of a small table are hash-partitioned, so using several per task balances the load.
BLOCKS_PER_TASK = 8
MIN_BLOCK_ROWS = 16
# A task buffers its rows once per grouping it sorts by, so scale the number of tasks rather than their size.
MAX_TASK_ROWS = 250_000
# Boundary groups are collected as one hash per block, so this is only done for tables of up to this many blocks.
MAX_EDGE_GROUPS = 100_000

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_INDEX_MASK = 2**33 - 1
_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum within a group, including the current row. Null until the first non-null value."""

    value: ColumnOrName
    within: Sequence[str] = ()

    def of_block(self) -> Column:
        return F.sum(self.value)

    def across_blocks(self, name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def inside_block(self, name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )


@dataclass(frozen=True)
class GroupAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a value over the row's entire group."""

    aggregate: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    within: Sequence[str]

    def __post_init__(self) -> None:
        if not self.within:
            raise ValueError(
                "a group aggregate needs group columns; use a scalar subquery for the whole table"
            )

    def of_block(self) -> Column:
        return self.aggregate(self.value)

    def across_blocks(self, name: str, window: WindowSpec) -> Column:
        return self.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    def inside_block(self, name: str, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        # A group contained in a single block has no summary row, so fall back to aggregating its own rows.
        return coalesce(
            self.aggregate(name).over(frame), self.aggregate(self.value).over(frame)
        )


@dataclass(frozen=True)
class OffsetValue:
    """Lag/lead within a group: the value at ``offset`` (-1 is the previous row), or null if there is no such row.

    The sort order must start with the group columns.
    """

    value: ColumnOrName
    offset: int
    within: Sequence[str] = ()

    def inside_block(self, name: str, window: WindowSpec) -> Column:
        return lead(self.value, self.offset).over(window)


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame of ``count`` rows whose ``position`` column holds consecutive row numbers starting at 1."""

    rows: DataFrame
    count: int
    position: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        *,
        position: str = "row_no",
    ) -> Self:
        """Assign global row numbers by ``order_by``, which should break all ties."""
        # A sort resamples its range boundaries on every run, so checkpoint it before counting rows per partition.
        ids = {
            "_range": spark_partition_id(),
            "_index": monotonically_increasing_id().bitwiseAND(_INDEX_MASK),
        }
        sorted_df = checkpoint(df.orderBy(*order_by).withColumns(ids))
        offsets, totals = _compute_prefix_sums(
            sorted_df.groupBy("_range").count(), "_range"
        )
        numbered_df = sorted_df.withColumn(
            position, null_to_zero(offsets["count"]) + col("_index") + 1
        )
        return cls(numbered_df.drop(*ids), totals["count"] or 0, position)

    def with_windows(
        self,
        *,
        groups_lead_order: bool = False,
        **columns: RunningSum | GroupAggregate | OffsetValue,
    ) -> DataFrame:
        """Return the rows with a window column added for each entry in ``columns``.

        Set ``groups_lead_order`` only if every grouping is a prefix of the sort order and no group column has a
        collation. Only groups at block boundaries are then summarised, which is faster with many small groups.
        """
        # Replicate rows near a block boundary to the blocks that need them for lag/lead.
        offsets = [
            0,
            *(
                column.offset
                for column in columns.values()
                if isinstance(column, OffsetValue)
            ),
        ]
        target_blocks = sequence(
            greatest(self._block(-max(offsets)), lit(0)), self._block(-min(offsets))
        )
        is_original = col(_BLOCK_COLUMN) == self._block()
        blocks_df = self.rows.withColumn(_BLOCK_COLUMN, explode(target_blocks))

        aggs_by_group: dict[tuple[str, ...], dict[str, RunningSum | GroupAggregate]] = (
            {}
        )
        for name, column in columns.items():
            if not isinstance(column, OffsetValue):
                aggs_by_group.setdefault(tuple(column.within), {})[name] = column
        for group_cols, aggs in aggs_by_group.items():
            df = (
                self._rows_of_edge_groups(group_cols)
                if groups_lead_order and group_cols
                else self.rows
            )
            blocks_df = blocks_df.unionByName(
                self._summaries(df, group_cols, aggs), allowMissingColumns=True
            )

        # Compute the running sum inputs after the shuffle, so a value used by several sums is shuffled only once.
        is_summary = col(self.position).isNull()
        sum_inputs = {
            name: when(is_summary, col(name)).when(is_original, as_column(column.value))
            for name, column in columns.items()
            if isinstance(column, RunningSum)
        }
        # Summary rows have a null position, so they sort before the other rows of their group.
        window_exprs = {
            name: column.inside_block(
                name,
                Window.partitionBy(_BLOCK_COLUMN, *column.within).orderBy(
                    self.position
                ),
            )
            for name, column in columns.items()
        }
        windowed_df = (
            self._deal(blocks_df)
            .withColumns(sum_inputs)
            .withColumns(window_exprs)
            .filter(is_original)
        )
        return windowed_df.select(*dict.fromkeys([*self.rows.columns, *columns]))

    def _deal(self, df: DataFrame) -> DataFrame:
        """Repartition by block, with at most ``MAX_TASK_ROWS`` rows per task excluding replicated and summary rows."""
        if self.count <= MAX_TASK_ROWS:
            return df.repartition(_BLOCK_COLUMN)
        # Hash partitioning would produce uneven partitions, and AQE would coalesce them by their compressed size.
        blocks_per_task = min(BLOCKS_PER_TASK, MAX_TASK_ROWS // self._block_rows())
        num_tasks = math.ceil(self._block_count() / blocks_per_task)
        return df.withColumn(
            _BLOCK_COLUMN, col(_BLOCK_COLUMN).cast("int")
        ).repartitionById(num_tasks, _BLOCK_COLUMN)

    def _block(self, offset: int = 0) -> Column:
        """Return the block index of the row at ``offset`` from the current row."""
        return int_div(col(self.position) + (offset - 1), self._block_rows())

    def _block_rows(self) -> int:
        num_blocks = BLOCKS_PER_TASK * get_shuffle_partitions(self.rows.sparkSession)
        return min(
            MAX_TASK_ROWS, max(MIN_BLOCK_ROWS, math.ceil(self.count / num_blocks))
        )

    def _block_count(self) -> int:
        return math.ceil(self.count / self._block_rows())

    def _rows_of_edge_groups(self, group_cols: Sequence[str]) -> DataFrame:
        """Filter to the groups that contain a block's first row. If groups are contiguous, no others span blocks."""
        if self._block_count() > MAX_EDGE_GROUPS:
            return self.rows
        # Null keys are hashed too. A collision is harmless: it only adds a single-block group that is dropped later.
        hashed_df = self.rows.withColumn("_group", xxhash64(*group_cols))
        boundary_hashes = (
            hashed_df.filter(self._block() != self._block(-1))
            .select("_group")
            .collect()
        )
        in_list = (
            ", ".join(f"{group_hash}L" for (group_hash,) in boundary_hashes) or "NULL"
        )
        return hashed_df.filter(f"_group IN ({in_list})").drop("_group")

    def _summaries(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        aggs: dict[str, RunningSum | GroupAggregate],
    ) -> DataFrame:
        """Build one summary row per block with the cross-block aggregates of each group that spans blocks."""
        partials_df = df.groupBy(self._block().alias(_BLOCK_COLUMN), *group_cols).agg(
            *(agg.of_block().alias(name) for name, agg in aggs.items())
        )
        if group_cols:
            window = Window.partitionBy(*group_cols)
            merged_aggs = {
                name: agg.across_blocks(name, window.orderBy(_BLOCK_COLUMN))
                for name, agg in aggs.items()
            }
            spans_blocks = F.count("*").over(window) > 1
            return (
                partials_df.withColumns(merged_aggs | {"_spans": spans_blocks})
                .filter("_spans")
                .drop("_spans")
            )
        prefix_sums, _ = _compute_prefix_sums(partials_df, _BLOCK_COLUMN)
        block_ids_df = self.rows.sparkSession.range(
            self._block_count(), numPartitions=1
        )
        return block_ids_df.toDF(_BLOCK_COLUMN).withColumns(prefix_sums)


def _compute_prefix_sums(
    summary_df: DataFrame, index_col: str
) -> tuple[dict[str, Column], dict]:
    """Return the exclusive prefix sum by ``index_col`` and the grand total of every other column.

    The input is collected to the driver. It has one row per shuffle partition or block, so its size is bounded by
    the session's settings or by one row per ``MAX_TASK_ROWS`` table rows.
    """
    rows_by_index = {row[index_col]: row for row in summary_df.collect()}
    prefix_sums, totals = {}, {}
    for name, dtype in summary_df.drop(index_col).dtypes:
        literals, total = [], None
        for index in range(max(rows_by_index, default=0) + 1):
            literals.append("NULL" if total is None else f"'{total}'")
            if index in rows_by_index and rows_by_index[index][name] is not None:
                with decimal.localcontext(prec=38):
                    total = (total or 0) + rows_by_index[index][name]
        prefix_sums[name] = expr(f"array({', '.join(literals)})").cast(
            f"array<{dtype}>"
        )[col(index_col)]
        totals[name] = total
    return prefix_sums, totals


def ntile_bucket(
    position: ColumnOrName, row_count: Column | int, num_buckets: int
) -> Column:
    """Return the 1-based NTILE bucket of a row number among ``row_count`` rows, with larger buckets first."""
    index = as_column(position) - 1
    row_count = lit(row_count)
    small_size = int_div(row_count, num_buckets)
    num_large_buckets = row_count % num_buckets
    large_bucket = int_div(index, small_size + 1)
    small_bucket = int_div(index - num_large_buckets, greatest(small_size, lit(1)))
    return (
        when(large_bucket < num_large_buckets, large_bucket).otherwise(small_bucket) + 1
    ).cast("int")
