"""Key and check constraints implemented as queries that return violations, since Parquet does not enforce them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    first,
    lit,
    struct,
    to_json,
    when,
)

from tradeloom.errors import ConstraintViolationError
from tradeloom.functions.columns import all_of, any_of
from tradeloom.operators.joins import lookup_join


def find_key_violations(
    df: DataFrame, key_cols: Sequence[str], *, primary: bool = False
) -> DataFrame:
    """Return duplicate keys with their ``row_count``. If ``primary`` is set, also return keys containing a null."""
    null_checks = [col(col_name).isNull() for col_name in key_cols] if primary else []
    counts = df.groupBy(*key_cols).agg(count("*").alias("row_count"))
    return counts.filter(any_of([col("row_count") > 1, *null_checks]))


def find_foreign_key_violations(
    child_df: DataFrame, foreign_keys: Mapping[str, tuple[DataFrame, Mapping[str, str]]]
) -> DataFrame:
    """Return each child row once per violated foreign key, named in ``constraint_name``, in a single pass.

    Each foreign key is a parent DataFrame and a child-to-parent column mapping. Keys containing a null pass the check.
    """
    joined, rules = child_df, {}
    for name, (parent_df, column_map) in foreign_keys.items():
        parent_keys = parent_df.select(
            *(
                col(parent_col).alias(child_col)
                for child_col, parent_col in column_map.items()
            )
        ).distinct()
        joined = lookup_join(
            joined,
            parent_keys.withColumn(f"_{name}", lit(True)),
            list(column_map),
            hot_in=child_df,
        )
        rules[name] = any_of(
            [
                col(f"_{name}").isNotNull(),
                *(col(child_col).isNull() for child_col in column_map),
            ]
        )
    violations = joined.filter(~all_of(rules.values()))
    return violations.select(
        *child_df.columns, explode(failed_rules(rules)).alias("constraint_name")
    )


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array of the names of the rules that are false for a row. A rule that evaluates to null passes."""
    return array_compact(array(*(when(~rule, name) for name, rule in rules.items())))


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ConstraintViolationError`` with a count and an example row if ``violations`` is not empty."""
    summary = violations.agg(
        count("*").alias("rows"), first(to_json(struct("*"))).alias("example")
    ).first()
    if summary.rows:
        raise ConstraintViolationError(
            f"{message}: {summary.rows} found, such as {summary.example}"
        )


def require_primary_key(
    df: DataFrame, key_cols: Sequence[str], dataset_name: str
) -> None:
    """Raise ``ConstraintViolationError`` if any key is duplicated or contains a null."""
    require_no_violations(
        find_key_violations(df, key_cols, primary=True),
        f"{dataset_name} has repeated or null keys",
    )
