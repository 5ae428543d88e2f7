"""Streaming ingestion of distributor stock uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradeloom.plans.replenishment.stock import (
    is_pending_upload,
    convert_uploads_to_pieces,
)
from tradeloom.plans.trade import STOCK_KEY
from tradeloom.sources.store import Transaction, TableStore
from tradeloom.sources.tables import read_table
from tradeloom.streaming.runner import process_available_batches, read_landing_stream

CONSUMED_UPLOADS = "consumed_uploads"
CONSUMED_UPLOADS_SCHEMA = """
    report_id bigint, distributor_id bigint, sku_id bigint,
    closing_pieces bigint, transit_pieces bigint, run_id bigint"""


def consume_stock_uploads(
    spark: SparkSession,
    landing_dir: str,
    *,
    data_dir: str,
    store_dir: str,
    files_per_batch: int | None = None
) -> DataFrame:
    """Ingest pending uploads exactly once, converted to pieces and tagged with the run ID, and return the full table."""
    store = TableStore(spark, store_dir)
    with store.commit(CONSUMED_UPLOADS) as txn:
        skus_df = read_table(spark, data_dir, "skus", verify=True)
        txn.create_if_missing(CONSUMED_UPLOADS, CONSUMED_UPLOADS_SCHEMA)
        run_id = lit(txn.next_number(CONSUMED_UPLOADS)).cast("bigint").alias("run_id")

    def append_converted_uploads(txn: Transaction, batch_df: DataFrame) -> None:
        converted_df = convert_uploads_to_pieces(batch_df, skus_df)
        txn.append(
            CONSUMED_UPLOADS,
            converted_df.select(
                "report_id", *STOCK_KEY, "closing_pieces", "transit_pieces", run_id
            ),
        )

    uploads_df = read_landing_stream(
        spark, landing_dir, "stock_reports", files_per_batch
    ).filter(is_pending_upload())
    process_available_batches(
        uploads_df, store, CONSUMED_UPLOADS, append_converted_uploads
    )
    return store.read(CONSUMED_UPLOADS)
