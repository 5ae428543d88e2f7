"""Inserts, upserts and deletes on the invoice header table, driven by request files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, lit, regexp_extract

from tradeloom.operators.ordering import OrderedRows
from tradeloom.operators.selection import first_per_key
from tradeloom.operators.sequences import NumberSequence
from tradeloom.plans.inbox.invoice_requests import (
    DELETE,
    QUERY,
    REQUEST_FIELDS,
    REQUEST_KEY,
    ingest_new_requests,
)
from tradeloom.sources.lines import TextFolder
from tradeloom.sources.store import Transaction, TableStore

INVOICE_HEADERS = "invoice_headers"
GENERATED_PREFIX = "G"

_LAST_GENERATED_COUNTER = f"{INVOICE_HEADERS}.last_generated"


def apply_invoice_requests(
    spark: SparkSession, request_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Apply valid requests from new files to the invoice headers, in file name and line order, and return the table.

    A request without an invoice number inserts an invoice with a generated number. An update with a number upserts
    that invoice, and a delete removes it. The headers, request log and quarantine are committed atomically.
    """
    store = TableStore(spark, store_dir)
    with store.commit("apply_invoice_requests") as txn:
        requests_df = ingest_new_requests(txn, TextFolder(spark, request_dir))
        changes_df = requests_df.filter(
            (col("error_code") == 0) & (col("action") != QUERY)
        ).select(
            *REQUEST_KEY,
            "action",
            "invoice_no",
            col("invoice_no").alias("requested_no"),
            *REQUEST_FIELDS[2:],
        )
        txn.create_if_missing(INVOICE_HEADERS, changes_df.drop("action").schema)
        if not changes_df.isEmpty():
            # An upsert overwrites all fields, so only the latest request per invoice number matters.
            keyed_df = changes_df.dropna(subset="invoice_no")
            latest_df = first_per_key(
                keyed_df, ["invoice_no"], [desc(name) for name in REQUEST_KEY]
            )
            inserts_df = _assign_invoice_numbers(
                txn, changes_df.filter(col("invoice_no").isNull()), requests_df
            )
            upserts_df = (
                latest_df.filter(col("action") != DELETE)
                .unionByName(inserts_df)
                .drop("action")
            )
            unchanged_df = txn.read(INVOICE_HEADERS).join(
                latest_df, "invoice_no", "anti"
            )
            txn.replace(INVOICE_HEADERS, upserts_df.unionByName(unchanged_df))
    return store.read(INVOICE_HEADERS)


def _assign_invoice_numbers(
    txn: Transaction, inserts_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Assign invoice numbers, continuing after the highest one in the generated format issued or requested so far."""
    requested_no = regexp_extract(
        "invoice_no", rf"\A{GENERATED_PREFIX}(\d{{1,18}})\z", 1
    ).try_cast("bigint")
    max_no = max(
        requests_df.agg(F.max(requested_no)).first()[0] or 0,
        txn.counters.get(_LAST_GENERATED_COUNTER, 0),
    )
    ordered = OrderedRows.of(inserts_df, REQUEST_KEY)
    seq_no, txn.counters[_LAST_GENERATED_COUNTER] = NumberSequence().draw(
        ordered.position, ordered.count, after=max_no
    )
    invoice_no = concat(lit(GENERATED_PREFIX), seq_no.cast("string"))
    return ordered.rows.withColumn("invoice_no", invoice_no).drop(ordered.position)
