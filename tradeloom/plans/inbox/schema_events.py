"""Ingestion of XML DDL events for created, altered and dropped tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring

from tradeloom.functions.conversion import try_timestamp
from tradeloom.functions.xml import extract_xml_fields
from tradeloom.session import run_concurrently
from tradeloom.sources.scratch import checkpoint
from tradeloom.sources.store import TableStore
from tradeloom.sources.tables import read_table

DDL_AUDIT = "ddl_audit"
DDL_QUARANTINE = "ddl_quarantine"

TABLE_EVENTS = ("CREATE_TABLE", "ALTER_TABLE", "DROP_TABLE")

# Maps each string column of the audit table to its source XML element path and declared maximum length.
AUDIT_COLUMNS = {
    "event_type": ("EventType", 250),
    "database_name": ("DatabaseName", 250),
    "table_name": ("ObjectName", 250),
    "login_name": ("LoginName", 250),
    "sql_command": ("TSQLCommand/CommandText", 2500),
}


def parse_events(df: DataFrame) -> DataFrame:
    """Parse each record's full ``payload`` as XML, adding the audit columns and a ``parsed`` success flag."""
    paths = {name: path for name, (path, _) in AUDIT_COLUMNS.items()} | {
        "posted_at": "PostTime"
    }
    event = col("event")
    return df.withColumn(
        "event", extract_xml_fields("payload", "EVENT_INSTANCE", paths)
    ).select(
        *df.columns,
        event.isNotNull().alias("parsed"),
        *(
            substring(event[name], 1, max_length).alias(name)
            for name, (_, max_length) in AUDIT_COLUMNS.items()
        ),
        try_timestamp(event["posted_at"], separator="T", fraction=True).alias(
            "posted_at"
        ),
    )


def ddl_audit_log(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Append new table events to the audit table, quarantine malformed payloads, and return the union of both."""
    store = TableStore(spark, store_dir)
    with store.commit("ddl_audit_log") as txn:
        raw_df = read_table(spark, data_dir, "inbox_records", verify=True).filter(
            col("feed") == "ddl"
        )
        # Checkpoint so each document is parsed once, rather than once per filter and output table.
        events_df = checkpoint(
            parse_events(
                txn.not_yet_in(raw_df, ["record_id"], DDL_AUDIT, DDL_QUARANTINE)
            )
        )
        table_events_df = events_df.filter(col("event_type").isin(*TABLE_EVENTS))
        outputs = {
            DDL_AUDIT: table_events_df.select("record_id", *AUDIT_COLUMNS, "posted_at"),
            DDL_QUARANTINE: events_df.filter(~col("parsed")).select(
                "record_id", "file_name", "received_at", "payload"
            ),
        }
        run_concurrently(
            spark, [partial(txn.append, table, df) for table, df in outputs.items()]
        )
    malformed_df = txn.read(DDL_QUARANTINE).select(
        "record_id", lit(False).alias("parsed")
    )
    return malformed_df.unionByName(
        txn.read(DDL_AUDIT).withColumn("parsed", lit(True)), allowMissingColumns=True
    )
