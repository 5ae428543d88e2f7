"""Change detection between two versions of a table or row. All comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tradeloom.functions.columns import first_matching_case


def compute_row_images(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the 'deleted' and 'inserted' row images that turn ``old_df`` into ``new_df``. An update produces both."""
    joined = old_df.select(*key_cols, struct(*compare_cols).alias("deleted")).join(
        new_df.select(*key_cols, struct(*compare_cols).alias("inserted")),
        list(key_cols),
        "full",
    )
    deleted = col("deleted")
    inserted = col("inserted")
    change_type = first_matching_case(
        {"insert": deleted.isNull(), "delete": inserted.isNull()}, "update"
    )
    return (
        joined.filter(~deleted.eqNullSafe(inserted))
        .withColumn("change_type", change_type)
        .unpivot([*key_cols, "change_type"], ["deleted", "inserted"], "image", "values")
        .filter(col("values").isNotNull())
        .select(*key_cols, "image", "change_type", "values.*")
    )


def unpivot_changed_columns(
    df: DataFrame, old_values: Column, compare_cols: Sequence[str]
) -> DataFrame:
    """Return one row per column that differs from the ``old_values`` struct, with the old and new values as strings."""
    change_structs = [
        struct(
            lit(name).alias("column_name"),
            old_values[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in compare_cols
    ]
    return df.select("*", inline(array(*change_structs))).filter(
        ~col("old_value").eqNullSafe(col("new_value"))
    )
