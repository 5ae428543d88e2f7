"""Helpers for streaming files from a landing directory into a table store."""

import json
from collections.abc import Callable
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession

from tradeloom.errors import Refused
from tradeloom.sources.schemas import TABLE_SCHEMAS
from tradeloom.sources.store import Transaction, TableStore


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files from the landing directory as a stream with the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files more than a week older than the newest one, which would drop late uploads.
    return reader.option("maxFileAge", "36500d").parquet(landing_dir)


def process_available_batches(
    stream_df: DataFrame,
    store: TableStore,
    job_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> None:
    """Process all data that has arrived since the job last ran, one commit per micro-batch, then stop.

    Spark replays a batch if it stopped before checkpointing it as complete. The batch ID is committed with
    the data, so replays are skipped. The query ID is committed too: a query that has lost its checkpoint
    restarts from batch 0 with a new ID, and is aborted instead of being mistaken for a replay.
    """
    last_batch_key = f"{job_name}.last_batch"
    checkpoint_dir = f"progress/{job_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = UUID(
            json.loads(store.folder.read_text(f"{checkpoint_dir}/metadata"))["id"]
        ).int
        with store.commit(job_name) as txn:
            last_batch_id = txn.counters.get(last_batch_key, -1)
            if (
                batch_id < last_batch_id
                or txn.counters.setdefault(f"{job_name}.stream", query_id) != query_id
            ):
                raise Refused(
                    f"{job_name} is at batch {batch_id}, but its table is past {last_batch_id}: its progress was lost"
                )
            if batch_id > last_batch_id:
                process_batch(txn, batch_df)
                txn.counters[last_batch_key] = batch_id

    writer = stream_df.writeStream.option(
        "checkpointLocation", store.folder / checkpoint_dir
    )
    writer.foreachBatch(commit_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
