"""Surrogate keys that are unique across tables: shared sequence numbers for documents, GUIDs for parties."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tradeloom.functions.guids import deterministic_guid, normalize_guid
from tradeloom.operators.constraints import require_primary_key
from tradeloom.operators.ordering import OrderedRows
from tradeloom.operators.sequences import NumberSequence
from tradeloom.operators.sets import union_all
from tradeloom.plans.trade import INVOICE_KEY
from tradeloom.sources.store import TableStore
from tradeloom.sources.tables import read_table

DOCUMENT_NUMBERS = "document_numbers"
PARTIES = "parties"

DOCUMENT_SEQUENCES = {
    "seq_no": NumberSequence(start=1),
    "down_no": NumberSequence(start=100, step=-1),
    "cycle_no": NumberSequence(
        start=100, step=10, minimum=100, maximum=150, cycle=True, kind="int"
    ),
}

# Maps each master table to its (primary key column, party name column).
PARTY_MASTERS = {
    "retailers": ("retailer_id", "retailer_name"),
    "distributors": ("distributor_id", "distributor_name"),
    "staff": ("staff_id", "last_name"),
}


def shared_document_sequence(
    spark: SparkSession,
    data_dir: str,
    *,
    sequences: Mapping[str, NumberSequence] = DOCUMENT_SEQUENCES,
    restart: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """Assign sequence numbers to unnumbered trade and billing documents, oldest first, and return all assignments.

    Sequences resume from their last stored values unless ``restart`` is set. If any sequence is
    exhausted, no document is numbered.
    """
    key_cols = ["source_table", *INVOICE_KEY]
    store = TableStore(spark, store_dir)
    with store.commit("shared_document_sequence") as txn:
        line_dfs = (
            read_table(spark, data_dir, table, verify=True)
            .withColumn(key_cols[0], lit(table))
            .select(*key_cols, "created_at")
            for table in ("trade_lines", "billing_lines")
        )
        documents = (
            union_all(line_dfs)
            .groupBy(*key_cols)
            .agg(F.min("created_at").alias("created_at"))
        )
        new_documents = OrderedRows.of(
            txn.not_yet_in(documents, key_cols, DOCUMENT_NUMBERS),
            ["created_at", *key_cols],
        )
        sequence_cols = []
        for name, sequence in sequences.items():
            last_value = None if restart else txn.counters.get(name)
            values, txn.counters[name] = sequence.draw(
                new_documents.position, new_documents.count, after=last_value
            )
            sequence_cols.append(values.alias(name))
        txn.append(
            DOCUMENT_NUMBERS, new_documents.rows.select(*key_cols, *sequence_cols)
        )
    return store.read(DOCUMENT_NUMBERS)


def consolidate_with_guids(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Combine retailers, distributors and staff, whose integer keys collide, into one table keyed by GUID.

    A retailer keeps its existing GUID if it is valid and not shared with a retailer that has a lower id. Every
    other party gets a deterministic GUID derived from its source table and key.
    """
    store = TableStore(spark, store_dir)
    with store.commit("consolidate_with_guids") as txn:
        party_dfs = (
            _build_parties(read_table(spark, data_dir, table, verify=True), table)
            for table in PARTY_MASTERS
        )
        guid = coalesce("kept_guid", deterministic_guid("source_table", "source_id"))
        txn.replace(PARTIES, union_all(party_dfs).withColumn("party_guid", guid))
        require_primary_key(txn.read(PARTIES), ["party_guid"], PARTIES)
    return store.read(PARTIES)


def _build_parties(master_df: DataFrame, table: str) -> DataFrame:
    key_col, name_col = PARTY_MASTERS[table]
    parties = master_df.select(lit(table), key_col, name_col).toDF(
        "source_table", "source_id", "party_name"
    )
    if "row_guid" not in master_df.columns:
        return parties.withColumn("kept_guid", lit(None).cast("string"))
    min_id_per_guid = master_df.groupBy(
        normalize_guid("row_guid").alias("kept_guid")
    ).agg(F.min(key_col).alias("source_id"))
    return parties.join(min_id_per_guid, "source_id", "left").select(
        *parties.columns, "kept_guid"
    )
