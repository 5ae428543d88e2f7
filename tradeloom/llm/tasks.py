"""Helpers for running NumPy kernels on bounded batches in Spark tasks and materializing intermediate results."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tradeloom.llm.arrays import run_start_mask, slice_by_weight
from tradeloom.operators.ordering import OrderedRows
from tradeloom.session import get_shuffle_partitions
from tradeloom.sources.scratch import materialize_to_parquet

T = TypeVar("T")

# Bytes of text processed at a time. Intermediate arrays are tens of times larger and still fit in the CPU cache.
SLICE_BYTES = 2**19
_ROW_BYTES = 256

_STAGE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stage(rows: DataFrame) -> DataFrame:
    """Materialize rows to shared storage so they survive executor loss, and clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    original_settings = {key: conf.get(key) for key in _STAGE_SETTINGS}
    try:
        for key, value in _STAGE_SETTINGS.items():
            conf.set(key, value)
        return materialize_to_parquet(rows)
    finally:
        for key, value in original_settings.items():
            conf.set(key, value)


def stage_sequentially(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Stage the DataFrames one at a time, so only the current one's broadcasts are needed, and return their union."""
    return spark.read.schema(schema).parquet(
        *(path for df in dfs for path in stage(df).inputFiles())
    )


class _PickleByValue:
    """Serialize with cloudpickle. Broadcasts use plain pickle, which needs the class to be importable on executors."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object of bounded size. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def iter_blocks(
    rows: DataFrame, order_by: Sequence[str], block_size: int
) -> Iterator[pa.Table]:
    """Lazily collect the rows to the driver in blocks of at most ``block_size`` rows, for broadcasting."""
    ordered = OrderedRows.of(rows, order_by, position="_row")
    for start in range(1, ordered.count + 1, block_size):
        yield ordered.rows.filter(
            col("_row").between(start, start + block_size - 1)
        ).drop("_row").toArrow()


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split the rows into slices of about ``limit`` bytes, or ``limit`` ids for list arrays.

    Texts are never split, so memory use scales with the larger of ``limit`` and the longest text.
    """
    lengths = (
        pc.list_value_length(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    return slice_by_weight(lengths.fill_null(0).to_numpy() + _ROW_BYTES, limit)


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to bounded slices of a text column and any additional columns."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in text_slices(columns[0], limit):
                yield kernel(*(column[rows] for column in columns))

    return arrow_udf(apply_in_slices, return_type)


def map_groups(
    rows: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``kernel`` to blocks of about ``block_rows`` rows of complete groups, sorted by the numeric ``key``.

    Unlike a grouped map, this processes thousands of small groups per call. The caller must bound the group sizes.
    """

    def apply_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            bounds = np.append(
                np.flatnonzero(run_start_mask(batch[key].to_numpy())), len(batch)
            )
            blocks = [
                batch[bounds[groups.start] : bounds[groups.stop]]
                for groups in slice_by_weight(np.diff(bounds), block_rows)
            ]
            yield from map(kernel, blocks[:-1])
            pending = blocks[-1:]
        yield from map(kernel, pending)

    partitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), key)
    return partitioned.sortWithinPartitions(key).mapInArrow(apply_in_blocks, schema)
