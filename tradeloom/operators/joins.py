"""Skew-aware joins between large fact tables and master (dimension) tables."""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tradeloom.functions.columns import all_of, first_matching_case
from tradeloom.session import get_shuffle_partitions

# Hot keys are detected by sampling. The sample affects only the salting, never the join result.
HOT_KEY_SAMPLE_FRACTION = 0.01
SALTS_PER_TASK = 16
ENTRIES_PER_CHUNK = 100_000

_SALT_COLUMN = "_salt"
_SCAN_CACHE_SIZE = 256

# Cache of hot keys for recently scanned tables, keyed by application ID, plan hash and shuffle partition count.
_hot_keys: dict[tuple[str, int, int], dict[int, float]] = {}


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def can_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _get_broadcast_threshold(rows.sparkSession)
    return (
        threshold > 0
        and rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold
    )


def lookup_join(
    facts: DataFrame,
    master: DataFrame,
    on: str | Sequence[str],
    how: Literal["left", "inner", "semi", "anti"] = "left",
    *,
    where: Column | None = None,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a master table that has few rows per key.

    Spark broadcasts a master within the broadcast threshold, so the facts are not shuffled. If both sides are
    estimated to exceed it, hot keys are salted to spread their rows across the shuffle partitions; adaptive
    query execution can still broadcast a master that turns out to be small. The salt is a hash of the first two
    non-key columns, so put identifying columns first. Rows that also match on those columns share a salt and
    fall back to Spark's adaptive skew join, which this plan always allows.

    ``where`` is an extra join condition that may reference both sides. If the facts are expensive to compute,
    pass their base table as ``hot_in`` for hot key detection. Its key columns are scanned once for all lookups.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot_in = facts if hot_in is None else hot_in
    if not can_broadcast(master) and not can_broadcast(hot_in):
        facts, master = _salt_hot_keys(facts, master, keys, hot_in)
        keys.append(_SALT_COLUMN)
    master_keys = {key: f"_master_{key}" for key in keys}
    condition = all_of(
        col(key) == col(master_key) for key, master_key in master_keys.items()
    )
    joined = facts.join(
        master.withColumnsRenamed(master_keys),
        condition if where is None else condition & where,
        how,
    )
    return joined.drop(_SALT_COLUMN, *master_keys.values())


def _salt_hot_keys(
    facts: DataFrame, master: DataFrame, keys: list[str], hot_in: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each fact row one salt and replicate each master row for all of its key's salts. Most keys use only salt 0."""
    # Equal values of different types hash differently, so cast the keys on both sides to the fact table's types.
    key_hash = xxhash64(
        *(col(key).try_cast(dtype) for key, dtype in facts.dtypes if key in keys)
    )
    salt_count = _proportional_salt_count(hot_in, key_hash)
    salt_source_cols = [name for name in facts.columns if name not in keys][:2] or keys
    return (
        facts.withColumn(_SALT_COLUMN, pmod(F.hash(*salt_source_cols), salt_count)),
        master.withColumn(_SALT_COLUMN, explode(sequence(lit(0), salt_count - 1))),
    )


def _proportional_salt_count(rows: DataFrame, key_hash: Column) -> Column:
    """Return each key's salt count, proportional to its share of the rows to keep total replication low."""
    spark = rows.sparkSession
    hashes = rows.select(key_hash.alias("key_hash"))
    num_partitions = get_shuffle_partitions(spark)
    cache_key = (
        spark.sparkContext.applicationId,
        hashes.semanticHash(),
        num_partitions,
    )
    if (shares := _hot_keys.get(cache_key)) is None:
        if len(_hot_keys) >= _SCAN_CACHE_SIZE:
            _hot_keys.clear()
        shares = _hot_keys[cache_key] = _hot_shares(hashes, num_partitions)
    # Round salt counts up to powers of two so that each row needs only a few set membership tests.
    keys_by_salt_count = defaultdict(list)
    for key, share in shares.items():
        keys_by_salt_count[
            2 ** math.ceil(math.log2(share * num_partitions * SALTS_PER_TASK))
        ].append(key)
    return first_matching_case(
        {
            salt_count: key_hash.isin(keys)
            for salt_count, keys in keys_by_salt_count.items()
        },
        1,
    )


def _hot_shares(hashes: DataFrame, width: int) -> dict[int, float]:
    """Estimate the row share of each key that would fill over half a partition. At most ``2 * width`` keys qualify."""
    counts = hashes.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy("key_hash").count()
    shares = counts.select(
        "key_hash",
        (col("count") / counts.select(F.sum("count")).scalar()).alias("share"),
    )
    return dict(shares.filter(col("share") > 0.5 / width).collect())


def as_of_join(
    facts: DataFrame, history: DataFrame, on: Sequence[str], *, at: str, valid_from: str
) -> DataFrame:
    """Join each fact to the history row in effect at its ``at`` time, or to nulls. Facts are never dropped or duplicated.

    ``history`` must be unique by key and ``valid_from``, and have few rows per key.
    """
    valid_to = lead(valid_from).over(Window.partitionBy(*on).orderBy(valid_from))
    periods = history.filter(col(valid_from).isNotNull()).withColumn("_until", valid_to)
    is_effective = (col(at) >= col(valid_from)) & (
        col("_until").isNull() | (col(at) < col("_until"))
    )
    return lookup_join(facts, periods, on, where=is_effective).drop("_until")


def cross_join_dimension(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Cross join ``rows`` with a dimension table, for results that require the full Cartesian product.

    A dimension within the broadcast threshold is collected into one array. A larger one is hashed into chunks of
    bounded size. Each row is replicated once per chunk, and each chunk enough times to keep every task busy.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if can_broadcast(dimension):
        dimension_array = dimension.select(collect_list(struct("*"))).scalar()
        # Repartition first: the input is small before it is exploded, so Spark would otherwise run it in one task.
        return rows.repartition(num_partitions, rows.columns[0]).select(
            "*", inline(dimension_array)
        )
    num_chunks = max(math.ceil(dimension.count() / ENTRIES_PER_CHUNK), 1)
    bucket_counts = {
        "_chunk": num_chunks,
        "_lane": math.ceil(num_partitions / num_chunks),
    }

    def bucket_and_replicate(
        df: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        bucketed = df.withColumn(
            bucket_col, pmod(F.hash(df.columns[0]), lit(bucket_counts[bucket_col]))
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(bucket_counts[replica_col] - 1)))
        )
        return replicated.repartition(num_partitions, *bucket_counts)

    return (
        bucket_and_replicate(rows, "_lane", "_chunk")
        .join(bucket_and_replicate(dimension, "_chunk", "_lane"), list(bucket_counts))
        .drop(*bucket_counts)
    )
