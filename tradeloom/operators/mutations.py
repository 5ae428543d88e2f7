"""Update, delete and merge operations. Each returns the table's new state for a store to commit."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tradeloom.functions.columns import first_matching_case, holds
from tradeloom.operators.constraints import require_primary_key
from tradeloom.operators.joins import lookup_join

MERGE_ACTION = "merge_action"


def update_where(
    target: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows where the condition is true. Values are computed from the original row and cast to the column type."""
    return target.withColumns(
        {
            name: when(condition, value.cast(target.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Update rows that match ``source``, which must be unique by key and share no other column names with ``target``."""
    joined = lookup_join(target, source.withColumn("_matched", lit(True)), on)
    return update_where(joined, col("_matched"), assignments).select(*target.columns)


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where the condition is true. Rows where it is null are kept."""
    return target.filter(~holds(condition))


def delete_matched(
    target: DataFrame, source: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Delete the rows whose key is in the source."""
    return lookup_join(target, source.select(*on), on, "anti")


def delete_unmatched(
    target: DataFrame, source: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Delete the rows whose key is not in the source."""
    return lookup_join(target, source.select(*on), on, "semi")


def align_to_schema(df: DataFrame, target: DataFrame) -> DataFrame:
    """Select the columns of ``target`` from ``df`` by name, filling missing columns with null."""
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in target.schema
        if field.name not in df.columns
    }
    return df.withColumns(missing_cols).select(*target.columns)


def merge(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    *,
    delete_missing: bool = True
) -> DataFrame:
    """Upsert ``source`` into ``target``, tagging each row with a ``merge_action``: 'update', 'insert', 'delete' or 'keep'.

    Updates and inserts take the source's values. Columns missing from the source are unchanged on update and
    null on insert. Duplicate source keys are rejected, because they would make an update ambiguous.
    """
    require_primary_key(source, key_cols, "the merge source")
    value_cols = [name for name in source.columns if name not in key_cols]
    joined = target.withColumn("_stored", lit(True)).join(
        source.select(*key_cols, struct(*value_cols).alias("_new")),
        list(key_cols),
        "full",
    )
    in_source = col("_new").isNotNull()
    action = first_matching_case(
        {"insert": col("_stored").isNull(), "update": in_source},
        "delete" if delete_missing else "keep",
    )
    updated = update_where(
        joined, in_source, {name: col("_new")[name] for name in value_cols}
    )
    return updated.select(*target.columns, action.alias(MERGE_ACTION))


def apply_merge_actions(merge_result: DataFrame) -> DataFrame:
    """Return the final table from a :func:`merge` result, dropping deleted rows and the action column."""
    return merge_result.filter(col(MERGE_ACTION) != "delete").drop(MERGE_ACTION)
