"""Employee-level reports: ages, recent hires and the reporting hierarchy."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit, when

from tradeloom.functions.dates import age, count_date_boundaries
from tradeloom.operators.hierarchy import resolve_hierarchy
from tradeloom.operators.joins import lookup_join
from tradeloom.plans.periods import DEFAULT_AS_OF
from tradeloom.sources.tables import read_table


def display_name() -> Column:
    """Return the first non-null value among the first, middle and last names."""
    return coalesce("first_name", "middle_name", "last_name")


def staff_ages(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each employee's age in completed years, months and days."""
    years, months, days = age("born_on", lit(as_of))
    ages = read_table(spark, data_dir, "staff").select(
        "staff_id",
        display_name().alias("display_name"),
        years.alias("age_years"),
        months.alias("age_months"),
        days.alias("age_days"),
    )
    age_text = format_string(
        "%d years, %d months and %d days", "age_years", "age_months", "age_days"
    )
    return ages.withColumn("age_text", when(col("age_years").isNotNull(), age_text))


def recent_hires(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF, months: int = 12
) -> DataFrame:
    """Return employees hired in the ``as_of`` month to date or the ``months`` before it, with their managers."""
    staff = read_table(spark, data_dir, "staff")
    tenure_cols = {
        f"{unit}s_since": count_date_boundaries(unit, "hired_on", lit(as_of))
        for unit in ("month", "day")
    }
    hires = (
        staff.select(
            "staff_id", display_name().alias("display_name"), "hired_on", "manager_id"
        )
        .withColumns(tenure_cols)
        .filter((col("hired_on") <= as_of) & (col("months_since") <= months))
    )
    managers = staff.select(
        col("staff_id").alias("manager_id"), display_name().alias("manager_name")
    )
    return lookup_join(hires, managers, "manager_id")


def reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's top-level manager, hierarchy depth and number of direct and indirect reports."""
    hierarchy = resolve_hierarchy(
        read_table(spark, data_dir, "staff"), "staff_id", "manager_id"
    )
    return hierarchy.withColumnRenamed("descendants", "reports")
