"""Validation and ingestion of requests to query, insert, update or delete an invoice."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tradeloom.functions.columns import first_matching_case, holds
from tradeloom.functions.conversion import DateFormat, try_date
from tradeloom.functions.text import blank_to_null
from tradeloom.plans.inbox.fields import with_payload_fields
from tradeloom.session import run_concurrently
from tradeloom.sources.lines import TextFolder
from tradeloom.sources.scratch import checkpoint
from tradeloom.sources.store import Transaction, TableStore

VALID_REQUESTS = "invoice_requests"
QUARANTINED_REQUESTS = "invoice_requests_quarantine"
REQUEST_FILES = "invoice_request_files"

REQUEST_KEY = ["file_name", "line_no"]
REQUEST_FIELDS = (
    "action",
    "invoice_no",
    "invoice_date",
    "customer_id",
    "customer_name",
    "addr1",
    "addr2",
    "zip",
)
QUERY, INSERT, UPDATE, DELETE = "0", "1", "2", "3"


def _build_validation_rules() -> dict[int, tuple[str, Column]]:
    """Map each error code to its message and failure condition, in evaluation order."""
    action = col("action")

    def is_missing(field: str, *actions: str) -> Column:
        return action.isin(*actions) & col(field).isNull()

    return {
        -1: ("The record does not have eight fields", ~col("complete")),
        1: (
            "The action is not 0, 1, 2 or 3",
            ~holds(action.isin(QUERY, INSERT, UPDATE, DELETE)),
        ),
        2: (
            "A query or delete needs an invoice number",
            is_missing("invoice_no", QUERY, DELETE),
        ),
        3: (
            "An insert must not bring an invoice number",
            (action == INSERT) & col("invoice_no").isNotNull(),
        ),
        4: ("An insert needs a customer id", is_missing("customer_id", INSERT)),
        5: ("An update needs a valid invoice date", is_missing("invoice_date", UPDATE)),
        6: ("An update needs a customer id", is_missing("customer_id", UPDATE)),
        7: ("An update needs a customer name", is_missing("customer_name", UPDATE)),
        8: ("An update needs a first address line", is_missing("addr1", UPDATE)),
        9: ("An update needs a zip code", is_missing("zip", UPDATE)),
    }


def validate_requests(df: DataFrame) -> DataFrame:
    """Parse ``payload`` into cleaned, typed fields and add the first error's code and message (code 0 if valid)."""
    rules = _build_validation_rules()
    message_cases = {
        message: col("error_code") == code for code, (message, _) in rules.items()
    }
    return (
        with_payload_fields(df, REQUEST_FIELDS)
        .withColumns({field: blank_to_null(field) for field in REQUEST_FIELDS})
        .withColumn(
            "invoice_date",
            try_date("invoice_date", DateFormat.ISO, DateFormat.MONTH_FIRST),
        )
        .withColumn(
            "error_code",
            first_matching_case(
                {code: condition for code, (_, condition) in rules.items()}, 0
            ),
        )
        .withColumn(
            "error_text", first_matching_case(message_cases, "The request is valid")
        )
        .drop("complete")
    )


def ingest_new_requests(txn: Transaction, folder: TextFolder) -> DataFrame:
    """Validate the lines of unprocessed files, log or quarantine each, and return all with their validation results."""
    new_files = [
        row.file_name
        for row in txn.not_yet_in(
            folder.files(), ["file_name"], REQUEST_FILES
        ).collect()
    ]
    validated_df = checkpoint(validate_requests(folder.lines(new_files)))
    is_valid = col("error_code") == 0
    outputs = {
        VALID_REQUESTS: validated_df.filter(is_valid).drop("payload"),
        QUARANTINED_REQUESTS: validated_df.filter(~is_valid),
        REQUEST_FILES: validated_df.groupBy("file_name").agg(
            count("*").alias("line_count")
        ),
    }
    for table, df in outputs.items():
        txn.create_if_missing(table, df.schema)
    if new_files:
        run_concurrently(
            validated_df.sparkSession,
            [partial(txn.append, table, df) for table, df in outputs.items()],
        )
    return validated_df


def load_invoice_requests(
    spark: SparkSession,
    request_dir: str,
    *,
    line_end: str | None = None,
    store_dir: str | None = None
) -> DataFrame:
    """Load raw request files into a typed table and a quarantine table, and return all validation results to date.

    Each line is one pipe-delimited request, with no header or quoting. The load is idempotent: each line is written
    to exactly one of the two tables, even on reruns. Files are tracked by name and must be complete on arrival.
    """
    store = TableStore(spark, store_dir)
    with store.commit("load_invoice_requests") as txn:
        ingest_new_requests(txn, TextFolder(spark, request_dir, line_end))
    results_df = txn.read(VALID_REQUESTS).unionByName(
        txn.read(QUARANTINED_REQUESTS).drop("payload")
    )
    return results_df.select(
        *REQUEST_KEY, *REQUEST_FIELDS[:5], "error_code", "error_text"
    )
