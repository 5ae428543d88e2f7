"""Batch changes to the stored retailer master."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tradeloom.functions.text import fold
from tradeloom.operators.identity import IdentityTable
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.mutations import MERGE_ACTION, apply_merge_actions, merge
from tradeloom.operators.selection import drop_duplicates, first_per_key
from tradeloom.operators.sets import union_all
from tradeloom.plans.retailers.feed import (
    CHANGE_ORDER,
    CONTACT_COLUMNS,
    IMAGE_COLUMNS,
    INSERT,
    get_latest_undeleted_images,
)
from tradeloom.plans.trade import RETAILER_KEY
from tradeloom.sources.schemas import TABLE_SCHEMAS, require_schema
from tradeloom.sources.scratch import checkpoint
from tradeloom.sources.store import TableStore
from tradeloom.sources.tables import copy_missing_tables, read_table, read_tables

log = logging.getLogger(__name__)

RETAILERS = "retailers"
DISTINCT_RETAILERS = "distinct_retailers"
RETAILER_MASTER = IdentityTable(RETAILERS, "retailer_id", "last_retailer_id")

NEW_RETAILERS_SCHEMA = """
    change_id bigint, distributor_id bigint, retailer_code string, retailer_name string,
    email string, mobile string, status int, created_at timestamp_ntz"""


def merge_retailers(store: TableStore, source: DataFrame) -> DataFrame:
    """Upsert the source into the master, delete retailers not in the source, and return each row's merge action."""
    with store.commit("merge_retailers") as txn:
        merge_result = checkpoint(merge(txn.read(RETAILERS), source, ["retailer_id"]))
        txn.replace(RETAILERS, apply_merge_actions(merge_result))
    return merge_result


def merge_retailer_master(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Sync the master to the feed's final state: update matches, insert new rows, delete the rest."""
    store = TableStore(spark, store_dir)
    copy_missing_tables(store, data_dir, RETAILERS)
    source = get_latest_undeleted_images(
        read_table(spark, data_dir, "retailer_feed", verify=True)
    )
    return merge_retailers(store, source).select(
        "retailer_id", MERGE_ACTION, *IMAGE_COLUMNS
    )


def append_retailers(store: TableStore, batch: DataFrame) -> tuple[DataFrame, int]:
    """Append new retailers to the master with the next surrogate keys. Return the appended rows and the last key.

    The batch must match ``NEW_RETAILERS_SCHEMA``. It is deduplicated to the earliest row per retailer.
    """
    with store.commit("append_retailers") as txn:
        batch = require_schema(batch, NEW_RETAILERS_SCHEMA, "new retailers")
        new_rows = lookup_join(
            batch, txn.read(RETAILERS).select(*RETAILER_KEY), RETAILER_KEY, "anti"
        )
        appended = RETAILER_MASTER.append(
            txn, first_per_key(new_rows, RETAILER_KEY, CHANGE_ORDER), CHANGE_ORDER
        )
    return appended, RETAILER_MASTER.last_key(txn)


def append_with_identity(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Append the feed's inserts to the master with consecutive surrogate keys. A rerun appends nothing."""
    store = TableStore(spark, store_dir)
    copy_missing_tables(store, data_dir, RETAILERS)
    inserts = read_table(spark, data_dir, "retailer_feed", verify=True).filter(
        col("op") == INSERT
    )
    appended, last_key = append_retailers(
        store, inserts.select(*IMAGE_COLUMNS, *CHANGE_ORDER)
    )
    log.info("the last retailer key is now %d", last_key)
    return appended.select(
        col("retailer_id").alias("new_retailer_id"),
        "change_id",
        *RETAILER_KEY,
        "retailer_name"
    )


def rebuild_retailer_master(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Drop and rebuild the stored master in one commit, and return it with each retailer's ``origin``.

    Retailers from the 'master', and those inserted only by the 'feed', keep their keys. Retailers found only in
    'trade' documents get the next surrogate keys, ordered by their first ``line_id``. The rebuild is idempotent.
    """
    store = TableStore(spark, store_dir)
    with store.commit("rebuild_retailer_master") as txn:
        master, feed, lines = read_tables(
            spark, data_dir, RETAILERS, "retailer_feed", "trade_lines", verify=True
        )
        RETAILER_MASTER.recreate(txn, TABLE_SCHEMAS[RETAILERS])
        RETAILER_MASTER.append_with_keys(txn, master, part="master")
        feed_inserts = first_per_key(
            feed.filter(col("op") == INSERT), ["retailer_id"], CHANGE_ORDER
        )
        RETAILER_MASTER.append_with_keys(
            txn, feed_inserts.join(master, "retailer_id", "anti"), part="feed"
        )
        trade_keys = (
            lines.dropna(subset="retailer_code")
            .groupBy(*RETAILER_KEY)
            .agg(F.min("line_id").alias("line_id"))
        )
        existing_keys = txn.read(RETAILERS).select(*RETAILER_KEY).distinct()
        RETAILER_MASTER.append(
            txn,
            trade_keys.join(existing_keys, RETAILER_KEY, "anti"),
            ["line_id"],
            part="trade",
        )
    log.info("the last retailer key is now %d", txn.counters[RETAILER_MASTER.counter])
    return union_all(
        txn.read(RETAILERS, [origin]).select(
            "retailer_id", *RETAILER_KEY, "retailer_name", lit(origin).alias("origin")
        )
        for origin in ("master", "feed", "trade")
    )


def deduplicate_contacts(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate retailers by normalized name, email and mobile, keeping the lowest id, and store the result."""
    store = TableStore(spark, store_dir)
    with store.commit("deduplicate_contacts") as txn:
        retailers = read_table(spark, data_dir, RETAILERS, verify=True)
        dedup_keys = [fold(name) for name in CONTACT_COLUMNS]
        txn.replace(
            DISTINCT_RETAILERS,
            drop_duplicates(retailers, dedup_keys, keep_lowest="retailer_id"),
        )
    return store.read(DISTINCT_RETAILERS).select(
        "retailer_id", "distributor_id", *CONTACT_COLUMNS, "copies"
    )
