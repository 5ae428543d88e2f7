"""Streaming jobs for the retailer change feed: an insert/delete history and an up-to-date master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tradeloom.functions.dates import calendar_month_label
from tradeloom.operators.mutations import update_where
from tradeloom.plans.retailers.feed import (
    CHANGE_ORDER,
    DELETE,
    IMAGE_COLUMNS,
    INSERT,
    get_latest_changes,
)
from tradeloom.sources.store import (
    Transaction,
    TableStore,
    Version,
    get_partition_values,
)
from tradeloom.sources.tables import read_table
from tradeloom.streaming.runner import process_available_batches, read_landing_stream

RETAILER_HISTORY = "retailer_history"
RETAILER_STATES = "retailer_states"
PENDING_CHANGES = "retailer_states_pending"

# To limit write amplification, compact pending changes only once they exceed this fraction of the state table's rows.
FOLD_AT_SHARE = 0.25
MAX_PENDING_FOLDERS = 64

_CHANGE_COLUMNS = ("retailer_id", "op", *IMAGE_COLUMNS, *CHANGE_ORDER)


def record_retailer_history(
    spark: SparkSession,
    landing_dir: str,
    *,
    store_dir: str,
    files_per_batch: int | None = None
) -> DataFrame:
    """Append deduplicated inserts and deletes to the history table and return the table.

    A redelivered change is identical to the original, so deduplication only reads the partition for its
    ``created_at`` month. This avoids both a watermark and unbounded streaming state.
    """
    store = TableStore(spark, store_dir)
    changes_df = (
        read_landing_stream(spark, landing_dir, "retailer_feed", files_per_batch)
        .filter(col("op").isin(INSERT, DELETE))
        .select(
            "change_id",
            "op",
            "retailer_id",
            "retailer_name",
            "email",
            "mobile",
            "created_at",
        )
    )
    month = calendar_month_label("created_at")

    def append_new_changes(draft: Transaction, batch: DataFrame) -> None:
        existing_df = draft.read(RETAILER_HISTORY, get_partition_values(batch, month))
        draft.append(
            RETAILER_HISTORY,
            batch.distinct().join(existing_df, "change_id", "anti"),
            part=month,
        )

    with store.commit(RETAILER_HISTORY) as draft:
        draft.create_if_missing(RETAILER_HISTORY, changes_df.schema)
    process_available_batches(changes_df, store, RETAILER_HISTORY, append_new_changes)
    return store.read(RETAILER_HISTORY)


def read_retailer_states(version: Version) -> DataFrame:
    """Read the state table and merge in pending changes, applying only those newer than the stored state."""
    states_df = version.read(RETAILER_STATES)
    if PENDING_CHANGES not in version:
        return states_df
    new_state = struct(
        *IMAGE_COLUMNS,
        struct(*CHANGE_ORDER).alias("decided_by"),
        (col("op") == DELETE).alias("gone")
    )
    changes_df = get_latest_changes(version.read(PENDING_CHANGES)).select(
        "retailer_id", new_state.alias("new")
    )
    is_newer = col("decided_by").isNull() | (col("new.decided_by") > col("decided_by"))
    return update_where(
        states_df.join(changes_df, "retailer_id", "full"),
        col("new").isNotNull() & is_newer,
        {name: col("new")[name] for name in (*IMAGE_COLUMNS, "decided_by", "gone")},
    ).drop("new")


def _merge_changes(draft: Transaction, batch: DataFrame) -> None:
    draft.append(PENDING_CHANGES, get_latest_changes(batch))
    if (
        draft.read(PENDING_CHANGES).count()
        > FOLD_AT_SHARE * draft.read(RETAILER_STATES).count()
    ):
        draft.replace(RETAILER_STATES, read_retailer_states(draft))
        draft.drop(PENDING_CHANGES)
    elif len(draft.folders(PENDING_CHANGES)) > MAX_PENDING_FOLDERS:
        draft.replace(PENDING_CHANGES, get_latest_changes(draft.read(PENDING_CHANGES)))


def follow_retailer_master(
    spark: SparkSession,
    landing_dir: str,
    *,
    data_dir: str,
    store_dir: str,
    files_per_batch: int | None = None
) -> DataFrame:
    """Apply incoming changes to a stored copy of the master table and return the non-deleted retailers.

    Each batch appends its latest change per retailer to a pending table, so read the master through
    :func:`read_retailer_states`. Deleted retailers are kept as tombstones, flagged ``gone``, so that an
    older change cannot restore them.
    """
    store = TableStore(spark, store_dir)
    changes_df = read_landing_stream(
        spark, landing_dir, "retailer_feed", files_per_batch
    ).select(*_CHANGE_COLUMNS)
    with store.commit(RETAILER_STATES) as draft:
        if RETAILER_STATES not in draft:
            master_df = read_table(spark, data_dir, "retailers", verify=True)
            initial_state = {
                "decided_by": lit(None).cast(changes_df.select(*CHANGE_ORDER).schema),
                "gone": lit(False),
            }
            draft.replace(RETAILER_STATES, master_df.withColumns(initial_state))
    process_available_batches(changes_df, store, RETAILER_STATES, _merge_changes)
    current_df = read_retailer_states(store.current()).filter(~col("gone"))
    return current_df.select(
        "retailer_id",
        *IMAGE_COLUMNS,
        col("decided_by.change_id").alias("last_change_id")
    )
