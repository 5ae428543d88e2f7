"""Set operations over any number of DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. Columns must match, unless ``fill_missing`` fills missing ones with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def compare_sets(**dfs: DataFrame) -> DataFrame:
    """Return the distinct rows of all inputs, with a boolean membership column named after each keyword argument.

    Comparison is null-safe. The union, intersection and any difference are filters on this single-shuffle result.
    """
    tagged_df = union_all(
        df.withColumn("_table", lit(name)) for name, df in dfs.items()
    )
    membership_flags = (bool_or(col("_table") == name).alias(name) for name in dfs)
    return tagged_df.groupBy(*tagged_df.drop("_table").columns).agg(*membership_flags)
