"""Salary and raise reports. Department and gender are entered manually, so case and trailing spaces are ignored."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    grouping_id,
    lit,
    nullifzero,
    struct,
    when,
)

from tradeloom.functions.columns import choose, first_matching_case
from tradeloom.functions.dates import count_date_boundaries
from tradeloom.functions.numbers import int_div, truncated_percent_of
from tradeloom.functions.text import fold
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.ordering import GroupAggregate, OrderedRows, RunningSum
from tradeloom.operators.selection import top_n_distinct_values
from tradeloom.plans.periods import DEFAULT_AS_OF
from tradeloom.sources.tables import read_table


def _read_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff").withColumns(
        {name: fold(name) for name in ("department", "gender")}
    )


def tenure_raise(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each employee's raise by years of service, derived from calendar months and ignoring the day."""
    years = col("service_years")
    raise_pct = first_matching_case(
        {12: years <= 3, 15: years <= 5, 20: years <= 9, 5: years >= 10}
    )
    tenure_years = int_div(
        count_date_boundaries("month", "hired_on", lit(as_of)), 12
    ).cast("int")
    return (
        read_table(spark, data_dir, "staff")
        .select("staff_id", "salary", tenure_years.alias("service_years"))
        .withColumn("raise_pct", raise_pct)
        .withColumn(
            "new_salary",
            col("salary") + truncated_percent_of("salary", col("raise_pct")),
        )
    )


def payroll_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate salaries by department and gender, each alone, and overall. The average is truncated to an integer."""
    groupings = {
        "both": ["department", "gender"],
        "department": ["department"],
        "gender": ["gender"],
        "total": [],
    }
    metrics = {
        "head_count": count("*"),
        "paid_count": count("salary"),
        "total_salary": F.sum("salary"),
        "min_salary": F.min("salary"),
        "max_salary": F.max("salary"),
        "avg_salary": int_div(F.sum("salary"), nullifzero(count("salary"))),
    }
    return (
        _read_payroll(spark, data_dir)
        .groupingSets(list(groupings.values()), "department", "gender")
        .agg(
            grouping_id().cast("int").alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select(
            choose(col("level") + 1, groupings).alias("grouping_name"),
            "department",
            "gender",
            *metrics,
        )
    )


def nth_highest_salary(
    spark: SparkSession, data_dir: str, *, places: Sequence[int] = (2, 3, 4)
) -> DataFrame:
    """Return employees whose descending dense rank by salary is in ``places``, overall and per department."""
    scoped_staff = (
        _read_payroll(spark, data_dir)
        .withColumn("scope", explode(lit(["all", "department"])))
        .withColumn(
            "peers",
            struct("scope", when(col("scope") == "department", col("department"))),
        )
    )
    top_salaries = top_n_distinct_values(
        scoped_staff, ["peers"], "salary", max(places), place="nth"
    )
    earners = lookup_join(
        scoped_staff,
        top_salaries.filter(col("nth").isin(*places)),
        ["peers", "salary"],
        "inner",
    )
    return earners.select("scope", "staff_id", "nth", "department", "salary")


def salary_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each salary with its department's statistics, and its rank and running total there, highest first."""
    salaries = (
        _read_payroll(spark, data_dir)
        .select("staff_id", "department", "salary")
        .dropna(subset="salary")
    )
    partition_cols = ["department"]
    windowed = OrderedRows.of(
        salaries, ["department", desc("salary"), "staff_id"]
    ).with_windows(
        paid_count=GroupAggregate(F.sum, lit(1), partition_cols),
        total_salary=GroupAggregate(F.sum, "salary", partition_cols),
        min_salary=GroupAggregate(F.min, "salary", partition_cols),
        max_salary=GroupAggregate(F.max, "salary", partition_cols),
        running_payroll=RunningSum("salary", partition_cols),
        department_starts=GroupAggregate(F.min, "row_no", partition_cols),
        salary_starts=GroupAggregate(F.min, "row_no", [*partition_cols, "salary"]),
    )
    return windowed.select(
        *salaries.columns,
        "paid_count",
        int_div("total_salary", col("paid_count")).alias("avg_salary"),
        "min_salary",
        "max_salary",
        (col("salary_starts") - col("department_starts") + 1).alias("salary_rank"),
        "running_payroll",
    )
