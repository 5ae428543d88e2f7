"""Catalog tables built from the inputs: yearly archives, and live copies refreshed by a full table swap."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, year

from tradeloom.operators.joins import lookup_join
from tradeloom.operators.sets import union_all
from tradeloom.plans.trade import money_total, filter_by_kind
from tradeloom.session import run_concurrently
from tradeloom.sources.catalog import Database
from tradeloom.sources.files import Folder
from tradeloom.sources.schemas import MONEY
from tradeloom.sources.tables import read_table, read_tables

ARCHIVE_COLUMNS = f"""
    line_id bigint, doc_date date, sku_id bigint, sku_name string, qty bigint, gross {MONEY},
    origin string DEFAULT 'appended'"""
RETURNS_ARCHIVE = "archive_returns"
LIVE_TABLES = ("distributors", "retailers", "trade_lines")


def staging_table_name(table: str) -> str:
    """Return the name under which a table is staged before it is promoted."""
    return f"stg_{table}"


def _stage_yearly_sales(
    database: Database, trade_lines: DataFrame, skus: DataFrame
) -> list[str]:
    """Write sales partitioned by year in one pass, then register a staging table over each partition directory."""
    sales = lookup_join(
        filter_by_kind(trade_lines, "sale"), skus.select("sku_id", "sku_name"), "sku_id"
    ).select(
        "line_id",
        "doc_date",
        "sku_id",
        "sku_name",
        "qty",
        "gross",
        lit("sale").alias("origin"),
    )
    archive_dir = Folder(database.spark, database.new_location("archive"))
    sales.withColumn("year", year("doc_date")).write.partitionBy("year").parquet(
        archive_dir / "sales"
    )
    locations = {
        partition.replace("year=", "archive_"): archive_dir / f"sales/{partition}"
        for partition in archive_dir.subfolders("sales")
    }
    for table, location in locations.items():
        database.set_aside(staging_table_name(table))
        database.declare(staging_table_name(table), ARCHIVE_COLUMNS, location)
    return list(locations)


def _stage_returns(database: Database, trade_lines: DataFrame) -> list[str]:
    table = staging_table_name(RETURNS_ARCHIVE)
    database.set_aside(table)
    database.declare(table, ARCHIVE_COLUMNS)
    database.insert(
        table,
        filter_by_kind(trade_lines, "return").select(
            "line_id", "doc_date", "sku_id", "qty"
        ),
    )
    return [RETURNS_ARCHIVE]


def archive_sales_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    database_name: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Create one archive table per calendar year of sales and one for returns, and summarize each stored table.

    Archives from a previous run are retained with an ``_old`` suffix.
    """
    database = Database(spark, database_name, location)
    trade_lines, skus = read_tables(spark, data_dir, "trade_lines", "skus", verify=True)
    sales_tables, returns_tables = run_concurrently(
        spark,
        [
            partial(_stage_yearly_sales, database, trade_lines, skus),
            partial(_stage_returns, database, trade_lines),
        ],
    )
    database.promote(
        {staging_table_name(table): table for table in sales_tables + returns_tables}
    )
    summaries = (
        database.read(table).select(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            count("sku_name").alias("named_count"),
            F.sum("qty").alias("qty"),
            money_total("gross").alias("gross"),
            F.max("origin").alias("origin"),
        )
        for table in sales_tables + returns_tables
    )
    return union_all(summaries)


def stage_tables(database: Database, data_dir: str, tables: Sequence[str]) -> None:
    """Load a full copy of each input table under its staging name."""

    def stage_table(table: str) -> None:
        database.set_aside(staging_table_name(table))
        database.create_from(
            staging_table_name(table),
            read_table(database.spark, data_dir, table, verify=True),
        )

    run_concurrently(database.spark, [partial(stage_table, table) for table in tables])


def get_table_row_counts(database: Database) -> DataFrame:
    """Return the row count of every table currently in the database."""
    row_counts = (
        database.read(table).select(
            lit(table).alias("table_name"), count("*").alias("row_count")
        )
        for table in database.tables()
    )
    return union_all(row_counts)


def refresh_live_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = LIVE_TABLES,
    database_name: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Stage fresh copies of the tables and promote each to ``live_<table>``, retaining the previous version."""
    database = Database(spark, database_name, location)
    stage_tables(database, data_dir, tables)
    database.promote({staging_table_name(table): f"live_{table}" for table in tables})
    return get_table_row_counts(database)
