"""Top-N, latest-row and deduplication operators, applied per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, row_number, struct

from tradeloom.functions.columns import ColumnOrName
from tradeloom.operators.joins import lookup_join


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    *,
    place: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based rank in ``place``. ``order_by`` should break all ties.

    Spark applies the limit before the shuffle, so each task emits at most ``n`` rows for a hot key.
    """
    ranked_df = df.withColumn(
        place, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(place) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, place="_place").drop("_place")


def top_n_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int, *, place: str
) -> DataFrame:
    """Return the ``n`` highest distinct non-null values per key, with their 1-based rank in ``place``."""
    distinct_df = (
        df.filter(col(value_col).isNotNull()).select(*keys, value_col).distinct()
    )
    return top_n_per_key(distinct_df, keys, [desc(value_col)], n, place=place)


def get_latest_rows(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the rows with the latest timestamp per key, including ties. Null keys and timestamps are excluded."""
    return lookup_join(
        df,
        df.groupBy(*keys).agg(F.max(time_col).alias(time_col)),
        [*keys, time_col],
        "semi",
    )


def drop_duplicates(
    df: DataFrame, keys: Sequence[ColumnOrName], *, keep_lowest: str
) -> DataFrame:
    """Deduplicate on ``keys`` (null-safe), keeping the row with the lowest ``keep_lowest`` value.

    Adds a ``copies`` column with the number of rows in each group.
    """
    grouped_df = df.groupBy(*keys).agg(
        min_by(struct(*df.columns), keep_lowest).alias("kept"),
        count("*").alias("copies"),
    )
    return grouped_df.select("kept.*", "copies")
