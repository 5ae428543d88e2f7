"""Row count profiling and reconciliation, used to monitor load completeness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, to_date

from tradeloom.functions.dates import week_start
from tradeloom.operators.sets import union_all
from tradeloom.sources.tables import read_table

LOAD_TIME_COLUMNS = {
    "trade_lines": "created_at",
    "billing_lines": "created_at",
    "retailers": "created_at",
    "retailer_feed": "created_at",
    "claim_lines": "created_at",
    "stock_reports": "reported_at",
    "inbox_records": "received_at",
}


def _read_load_times(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    df = read_table(spark, data_dir, table)
    return df.select(
        lit(table).alias("table_name"), col(LOAD_TIME_COLUMNS[table]).alias("loaded_at")
    )


def profile_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = tuple(LOAD_TIME_COLUMNS)
) -> DataFrame:
    """Return the row count, first and last load timestamps, and number of distinct load dates for each table."""
    profiles = (
        _read_load_times(spark, data_dir, table).select(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            F.min("loaded_at").alias("first_at"),
            F.max("loaded_at").alias("last_at"),
            count_distinct(to_date("loaded_at")).alias("load_days"),
        )
        for table in tables
    )
    return union_all(profiles)


def reconcile_copies(
    spark: SparkSession,
    data_dir: str,
    *,
    copy_dir: str,
    tables: Sequence[str] = ("trade_lines", "billing_lines")
) -> DataFrame:
    """Compare weekly row counts between source tables and their copies in ``copy_dir`` to find weeks to reload."""
    load_time_dfs = (
        _read_load_times(spark, directory, table).withColumn(
            "in_source", lit(in_source)
        )
        for table in tables
        for directory, in_source in ((data_dir, True), (copy_dir, False))
    )
    return (
        union_all(load_time_dfs)
        .groupBy("table_name", week_start("loaded_at").alias("week_start"))
        .agg(
            count_if("in_source").alias("source_count"),
            count_if(~col("in_source")).alias("copy_count"),
        )
        .withColumn("missing_count", col("source_count") - col("copy_count"))
        .withColumn("in_step", col("missing_count") == 0)
    )
