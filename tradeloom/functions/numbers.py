"""Exact arithmetic for monetary amounts and quantities, and deterministic random numbers."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    floor,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tradeloom.functions.columns import ColumnOrName, as_column


def int_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide and truncate toward zero, without converting to floating point."""
    return call_function("div", as_column(dividend), lit(divisor))


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Floor-divide an integer by a positive integer."""
    return int_div(as_column(dividend) - pmod(dividend, lit(divisor)), divisor)


def truncated_percent_of(amount: ColumnOrName, percent: Column | int) -> Column:
    """Calculate a percentage of an amount, truncated toward zero."""
    return int_div(as_column(amount) * percent, 100)


def truncate(value: ColumnOrName, scale: int = 0) -> Column:
    """Truncate a decimal toward zero to ``scale`` places, e.g. 12.345 becomes 12.34 at scale 2."""
    value = as_column(value)
    return when(value < 0, ceil(value, scale)).otherwise(floor(value, scale))


def simple_interest(principal: ColumnOrName, years: int, rate_pct: int) -> Column:
    """Calculate simple interest over ``years``, truncated to an integer."""
    return truncated_percent_of(principal, years * rate_pct)


def compound_amount(principal: ColumnOrName, years: int, rate_pct: int) -> Column:
    """Calculate the principal plus interest compounded annually over ``years``."""
    return as_column(principal).cast("double") * F.pow(
        lit(1 + Decimal(rate_pct) / 100), years
    )


def random_fraction(row_key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a uniform random number in [0, 1) for each row key, independent across seeds and salts.

    Unlike ``F.rand``, it does not depend on partitioning, so it is reproducible across retries and clusters.
    """
    return shiftrightunsigned(xxhash64(lit(seed), lit(salt), row_key), 11) / float(
        2**53
    )


def random_int(
    row_key: ColumnOrName, seed: int, salt: str, low: int, high: int
) -> Column:
    """Draw a deterministic uniform value between ``low`` and ``high`` and round it to the nearest integer."""
    return floor(random_fraction(row_key, seed, salt) * (high - low) + low + 0.5).cast(
        "int"
    )
