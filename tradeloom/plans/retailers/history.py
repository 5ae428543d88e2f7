"""Audit trails for the retailer master. Reruns do not write duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, struct

from tradeloom.functions.dates import calendar_month_label
from tradeloom.operators.changes import unpivot_changed_columns, compute_row_images
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.ordering import OffsetValue, OrderedRows
from tradeloom.plans.retailers.feed import (
    AUDITED_COLUMNS,
    CHANGE_ORDER,
    DELETE,
    UPDATE,
    get_latest_changes,
    prepend_master_as_inserts,
)
from tradeloom.sources.scratch import materialize_to_parquet
from tradeloom.sources.store import Transaction, TableStore, get_partition_values
from tradeloom.sources.tables import read_tables

COMPARISON_SNAPSHOT = "retailers_last_compared"
ROW_IMAGES = "retailer_row_images"
COLUMN_AUDIT = "retailer_column_audit"
AUDITED_CHANGES = "retailer_changes_audited"


def retailer_change_feed(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Apply the feed to the master, diff the result against the previous snapshot and record the changed row images.

    The previous snapshot is the one saved by the last run, or the master itself on the first run.
    """
    store = TableStore(spark, store_dir)
    with store.commit("retailer_change_feed") as txn:
        master, feed = read_tables(
            spark, data_dir, "retailers", "retailer_feed", verify=True
        )
        previous_snapshot = (
            txn.read(COMPARISON_SNAPSHOT) if COMPARISON_SNAPSHOT in txn else master
        )
        latest = get_latest_changes(
            prepend_master_as_inserts(feed, master, AUDITED_COLUMNS)
        )
        txn.replace(
            COMPARISON_SNAPSHOT,
            latest.filter(col("op") != DELETE).select("retailer_id", *AUDITED_COLUMNS),
        )
        images = compute_row_images(
            previous_snapshot,
            txn.read(COMPARISON_SNAPSHOT),
            ["retailer_id"],
            AUDITED_COLUMNS,
        )
        message = format_string(
            "Retailer %d: row %s by %s", "retailer_id", "image", "change_type"
        )
        run_id = str(txn.next_number(ROW_IMAGES))
        txn.append(ROW_IMAGES, images.withColumn("message", message), part=run_id)
    return store.read(ROW_IMAGES, [run_id])


def build_column_audit(feed: DataFrame, master: DataFrame) -> DataFrame:
    """Return the old and new value of each changed column, ignoring updates to unknown or deleted retailers."""
    changes = prepend_master_as_inserts(feed, master, AUDITED_COLUMNS).distinct()
    with_previous = OrderedRows.of(
        changes, ["retailer_id", *CHANGE_ORDER]
    ).with_windows(
        before=OffsetValue(struct("op", *AUDITED_COLUMNS), -1, ["retailer_id"])
    )
    updates = with_previous.filter((col("op") == UPDATE) & (col("before.op") != DELETE))
    return unpivot_changed_columns(updates, col("before"), AUDITED_COLUMNS).select(
        "change_id",
        "column_name",
        "retailer_id",
        "old_value",
        "new_value",
        col("created_at").alias("changed_at"),
    )


def retailer_column_audit(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Append the column changes of every retailer with new feed rows to the audit table, and return the table.

    A late-arriving change alters the before image of the next update. That update's stored rows are then
    replaced in the same commit by rewriting the affected month partitions.
    """
    store = TableStore(spark, store_dir)
    with store.commit("retailer_column_audit") as txn:
        feed, master = read_tables(
            spark, data_dir, "retailer_feed", "retailers", verify=True
        )
        new_changes = txn.not_yet_in(
            feed.select("change_id", "retailer_id").distinct(),
            ["change_id"],
            AUDITED_CHANGES,
        )
        if COLUMN_AUDIT in txn:
            affected_ids = materialize_to_parquet(
                new_changes.select("retailer_id").distinct()
            )
            audit = build_column_audit(
                *(
                    lookup_join(df, affected_ids, "retailer_id", "semi")
                    for df in (feed, master)
                )
            )
            _replace_audit_rows(txn, materialize_to_parquet(audit), affected_ids)
        else:
            txn.append(
                COLUMN_AUDIT,
                build_column_audit(feed, master),
                part=calendar_month_label("changed_at"),
            )
        txn.append(AUDITED_CHANGES, new_changes)
    return store.read(COLUMN_AUDIT)


def _replace_audit_rows(
    txn: Transaction, audit: DataFrame, retailer_ids: DataFrame
) -> None:
    """Replace these retailers' stored rows with ``audit``. Rewrite partitions with stale rows; append to the rest."""
    month = calendar_month_label("changed_at")
    stored = lookup_join(txn.read(COLUMN_AUDIT), retailer_ids, "retailer_id", "semi")
    stale_rows = materialize_to_parquet(stored.subtract(audit))
    stale_months = get_partition_values(stale_rows, month)
    retained = txn.read(COLUMN_AUDIT, stale_months).join(
        stale_rows, ["change_id", "column_name"], "anti"
    )
    txn.replace_parts(
        COLUMN_AUDIT,
        retained.union(audit.subtract(stored)),
        part=month,
        replaces=stale_months.__contains__,
    )
