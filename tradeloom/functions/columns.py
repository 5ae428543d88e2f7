"""Column helpers for predicates, conditional expressions and arrays."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    lit,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_flags_set(*flag_cols: str) -> Column:
    """Check whether every flag column is exactly 'Y'."""
    return all_of(col(flag_col) == "Y" for flag_col in flag_cols)


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def null_to_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def first_matching_case(cases: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the first key in ``cases`` whose condition is true, or ``default`` if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in cases.items()), lit(default)
    )


def choose(position: ColumnOrName, options: Iterable[Any]) -> Column:
    """Return the option at a 1-based position, or null if the position is out of range."""
    return get(array(*map(lit, options)), as_column(position) - 1)


def deduplicate_entries(
    entries: ColumnOrName, key_fn: Callable[[Column], Column]
) -> Column:
    """Deduplicate an array, keeping the first entry for each key. Entries with a null key are dropped."""
    keys = transform(entries, lambda entry: key_fn(entry))
    return F.filter(
        entries, lambda entry, index: array_position(keys, key_fn(entry)) == index + 1
    )
