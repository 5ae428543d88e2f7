"""Size-limited samples of labelled documents for training classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tradeloom.llm.documents import sanitize_text
from tradeloom.llm.tasks import stage

# Maximum fraction of the sample's byte limit that a single document may use.
_MAX_DOC_SAMPLE_FRACTION = 1 / 8


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text size, in bytes, of a training sample."""

    rows: int
    text_bytes: int


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC-32 of its ``doc_id`` as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: SampleLimit
) -> tuple[pa.Array, np.ndarray]:
    """Collect untruncated texts and their labels, sampled by ``doc_id`` hash up to ``limit``.

    The sample and its order are deterministic and independent of partitioning. Null ids, null labels and labels with
    no matching document are excluded. The sampled labels (at most ``limit.rows``) are broadcast to avoid shuffling text.
    """
    sample_hash = xxhash64(col("doc_id").cast("long")).alias("draw")
    valid_labels = (
        labels.select("doc_id", col(label_col).alias("label"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    candidates = valid_labels.filter(
        pmod(sample_hash, lit(max(valid_labels.count(), 1))) < 2 * limit.rows
    )
    sampled_labels = (
        candidates.distinct()
        .select("*", sample_hash)
        .orderBy("draw", "label")
        .limit(limit.rows)
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts_with_size = texts.withColumn("size", octet_length("text"))
    sample = stage(
        texts_with_size.filter(
            col("size") <= limit.text_bytes * _MAX_DOC_SAMPLE_FRACTION
        )
    )

    sizes = (
        sample.select("draw", "size").orderBy("draw").limit(limit.rows + 1).toArrow()
    )
    max_rows = min(
        limit.rows,
        int(
            np.searchsorted(
                np.cumsum(sizes["size"].to_numpy()), limit.text_bytes, "right"
            )
        ),
    )
    if max_rows < len(sizes):
        sample = sample.filter(col("draw") < sizes["draw"][max_rows].as_py())
    sort_cols = ("draw", "label", "text")
    sample_table = (
        sample.select(*sort_cols)
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_cols])
    )
    return sample_table["text"].combine_chunks(), sample_table["label"].to_numpy()
