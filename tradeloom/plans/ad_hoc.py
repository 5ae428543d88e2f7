"""Ad hoc Spark SQL queries."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tradeloom.sources.files import Folder
from tradeloom.sources.schemas import TABLE_SCHEMAS
from tradeloom.sources.tables import read_table


def run_statement(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    *,
    values: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register each input table as a temp view of the same name and run a parameterised SQL statement.

    ``:name`` binds a literal from ``values``, and ``IDENTIFIER(:name)`` binds a table or column name. Parameters
    are bound after the statement is parsed, which prevents SQL injection.
    """
    folder = Folder(spark, data_dir)
    for table in TABLE_SCHEMAS:
        if folder.holds(f"{table}.parquet"):
            read_table(spark, data_dir, table).createOrReplaceTempView(table)
    return spark.sql(statement, dict(values or {}))
