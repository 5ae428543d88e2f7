"""Checkpoint each stage of a corpus pipeline so that an interrupted run resumes after its last completed stage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from xxhash import xxh64_intdigest

from tradeloom.llm.documents import read_corpus_table
from tradeloom.sources.literals import create_literal_df
from tradeloom.sources.store import TableStore

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_REPORT_SCHEMA = "step int, stage string, rows_in long, rows_out long, reused boolean"


def run_checkpointed_stages(
    store: TableStore,
    stages: Sequence[Stage],
    data_dir: str,
    also_read: Sequence[str] = (),
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``, commit each output under its stage name, and report row counts.

    A checkpoint is reused if the stage names leading up to it are unchanged, as are the files of ``documents`` and of
    the extra input tables in ``also_read``. Code and config changes are not detected, so they require a new store.
    """
    spark = store.spark
    fingerprint = [
        _hash_file_metadata(read_corpus_table(spark, data_dir, table))
        for table in ("documents", *also_read)
    ]
    docs = read_corpus_table(spark, data_dir, "documents")
    report = []
    for step, (name, transform) in enumerate(stages, 1):
        fingerprint = xxh64_intdigest(f"{fingerprint} {name}".encode())
        with store.commit(name) as txn:
            reused = name in txn and txn.counters.get(name) == fingerprint
            if not reused:
                txn.replace(name, transform(spark, docs, data_dir))
                txn.counters[name] = fingerprint
        input_docs, docs = docs, txn.read(name)
        report.append((step, name, input_docs.count(), docs.count(), reused))
    return create_literal_df(spark, report, _REPORT_SCHEMA)


def _hash_file_metadata(df: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of the table's non-empty files without reading any data column."""
    metadata = df.metadataColumn("_metadata")
    file_hashes = df.select(
        xxhash64(
            metadata["file_path"],
            metadata["file_size"],
            metadata["file_modification_time"],
        ).alias("file")
    )
    return file_hashes.distinct().agg(bit_xor("file")).first()[0]
