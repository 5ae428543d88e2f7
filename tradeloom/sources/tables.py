"""Read input tables, each stored as a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradeloom.session import run_concurrently
from tradeloom.sources.schemas import TABLE_SCHEMAS, require_schema
from tradeloom.sources.store import TableStore


def read_table(
    spark: SparkSession, data_dir: str, table: str, *, verify: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Columns missing from the Parquet files are read as null. Jobs that persist their results pass ``verify``,
    which first validates a file footer against the declared schema and raises on a mismatch.
    """
    path = f"{data_dir}/{table}.parquet"
    if verify:
        return require_schema(
            spark.read.parquet(path), TABLE_SCHEMAS[table], table, allow_extra=True
        )
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: str, verify: bool = False
) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    read_fns = [
        partial(read_table, spark, data_dir, table, verify=verify) for table in tables
    ]
    return (
        run_concurrently(spark, read_fns)
        if verify
        else [read_fn() for read_fn in read_fns]
    )


def copy_missing_tables(store: TableStore, data_dir: str, *tables: str) -> None:
    """Copy input tables into the store unless they already exist there. Jobs modify the copy, never the input."""
    with store.commit("copy_missing_tables") as txn:

        def copy_table(table: str) -> None:
            txn.replace(table, read_table(store.spark, data_dir, table, verify=True))

        run_concurrently(
            store.spark,
            [partial(copy_table, table) for table in tables if table not in txn],
        )
