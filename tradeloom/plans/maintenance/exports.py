"""Incremental exports. Each table has a watermark: the load timestamp from which its next export starts."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tradeloom.functions.dates import timestamp_ntz_literal
from tradeloom.operators.sets import union_all
from tradeloom.session import run_concurrently
from tradeloom.sources.literals import create_literal_df
from tradeloom.sources.store import Transaction, TableStore
from tradeloom.sources.tables import read_table

EXPORTED_TABLES = ("trade_lines", "billing_lines", "retailer_feed", "claim_lines")
EXPORT_WATERMARKS = "export_marks"
_WATERMARKS_SCHEMA = "table_name string, mark timestamp_ntz"


def export_table_name(table: str) -> str:
    """Return the name of the table that stores a source table's exports, with one partition per run."""
    return f"{table}_export"


def _read_watermarks(txn: Transaction) -> dict[str, datetime]:
    return (
        dict(txn.read(EXPORT_WATERMARKS).collect()) if EXPORT_WATERMARKS in txn else {}
    )


def set_export_mark(
    spark: SparkSession,
    store_dir: str,
    *,
    mark: datetime,
    tables: Sequence[str] = EXPORTED_TABLES,
) -> DataFrame:
    """Set the export watermark of the given tables. Rewinding a watermark replays the rows loaded since then."""
    store = TableStore(spark, store_dir)
    with store.commit("set_export_mark") as txn:
        watermarks = _read_watermarks(txn) | dict.fromkeys(tables, mark)
        txn.replace(
            EXPORT_WATERMARKS,
            create_literal_df(spark, watermarks.items(), _WATERMARKS_SCHEMA),
        )
    return store.read(EXPORT_WATERMARKS)


def export_new_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = EXPORTED_TABLES,
    store_dir: str | None = None,
) -> DataFrame:
    """Export each table's rows at or after its watermark (all rows if unset) to a new partition, and summarize them.

    Each watermark advances to just past the latest exported row. Exports and watermarks are committed
    atomically, so an interrupted run neither loses nor duplicates rows.
    """
    store = TableStore(spark, store_dir)
    with store.commit("export_new_rows") as txn:
        watermarks = _read_watermarks(txn)
        run_no = txn.next_number("export_runs")

        def export_table(table: str) -> datetime | None:
            df = read_table(spark, data_dir, table, verify=True)
            if table in watermarks:
                df = df.filter(
                    col("created_at") >= timestamp_ntz_literal(watermarks[table])
                )
            observation = Observation()
            txn.append(
                export_table_name(table),
                df.observe(observation, F.max("created_at").alias("newest")),
                part=str(run_no),
            )
            return observation.get["newest"]

        max_timestamps = run_concurrently(
            spark, [partial(export_table, table) for table in tables]
        )
        new_watermarks = {
            table: ts + timedelta(microseconds=1)
            for table, ts in zip(tables, max_timestamps, strict=True)
            if ts
        }
        if new_watermarks:
            txn.replace(
                EXPORT_WATERMARKS,
                create_literal_df(
                    spark, (watermarks | new_watermarks).items(), _WATERMARKS_SCHEMA
                ),
            )
    summaries = (
        txn.read(export_table_name(table), [str(run_no)]).select(
            lit(run_no).alias("run_no"),
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        for table in tables
    )
    return union_all(summaries)
