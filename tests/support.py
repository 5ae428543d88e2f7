"""Test helpers for building small input datasets and comparing results."""

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from tradeloom.sources.files import Folder
from tradeloom.sources.schemas import TABLE_SCHEMAS, to_struct_type

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Deliberately far from the defaults: joins shuffle instead of broadcasting, sorts span multiple
# partitions, the time zone has DST transitions, and invalid operations return null (ANSI mode off).
NON_DEFAULT_SESSION_CONF = {
    **NO_BROADCAST,
    **NO_COALESCING,
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_publishing() -> Iterator[None]:
    """Interrupt the enclosed job after it writes its files but before it commits them, and expect it to fail."""

    def raise_interrupt(*_: object) -> None:
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "publish_text", raise_interrupt)
        yield


def plan_of(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain(mode)
    return stdout.getvalue()


def sum_shuffle_metric(rows: DataFrame, metric: str = "shuffleBytesWritten") -> int:
    """Execute the query and sum a Spark metric across its shuffle exchanges."""

    def sum_subtree(node) -> int:
        node_name = node.nodeName()
        children = node.children()
        if node_name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node_name == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(children.apply(index)) for index in range(children.size())
        )

    rows.collect()
    return sum_subtree(rows._jdf.queryExecution().executedPlan())


def largest_partition_share(rows: DataFrame) -> float:
    sizes = collect_sorted_values(rows.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def make_calendar_rows() -> list[dict]:
    """Build four years of a 4-4-5 business calendar."""
    rows, day = [], date(2016, 1, 3)
    for year in range(2016, 2020):
        for month in range(1, 13):
            for index in range(35 if month % 3 == 0 else 28):
                rows.append(
                    {
                        "cal_date": day,
                        "biz_year": year,
                        "biz_month": month,
                        "biz_week": index // 7 + 1,
                    }
                )
                day += timedelta(days=1)
    return rows


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(to_struct_type(TABLE_SCHEMAS[table]))


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file with the table's schema. Omitted columns are null."""
    schema = _arrow_schema(table)
    assert {name for row in rows for name in row} <= set(schema.names)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all tables to a data directory. The calendar is populated by default; other omitted tables are empty."""
    tables.setdefault("business_calendar", make_calendar_rows())
    for table in TABLE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in a data directory."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Compare floats last so that rounding differences cannot reorder rows that differ in other columns."""
    exact_values = [value for value in row if not isinstance(value, float)]
    float_values = [value for value in row if isinstance(value, float)]
    return [(value is not None, value) for value in exact_values], float_values


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*values, strict=True), key=_sort_key)


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12)
    return found == expected


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that the DataFrame matches the SQL query's columns, types and rows, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    return actual.num_rows
