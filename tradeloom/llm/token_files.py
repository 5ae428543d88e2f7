"""Write and read a corpus as a single stream of token ids, encoded in patched frame-of-reference blocks.

The stream is range-partitioned by ``doc_id`` into shards, each split into pages of whole documents. A page holds its
packed blocks (see :mod:`tradeloom.llm.patched_blocks`), their start offsets, and its documents' ids and lengths.
Pages are stored as uncompressed Parquet rows, so Spark can commit them on any file system and task retries do not
create duplicates::

    <folder>/pages/    shard, offset (within the shard), count, doc_ids, lengths, block_starts, blocks
    <folder>/shards/   shard, shard_start (within the stream); written last, so it acts as the completion marker
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, substring, when
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tradeloom.llm.arrays import RaggedArray, lengths_to_offsets, slice_by_weight
from tradeloom.llm.chunk_cache import ChunkCache, crosses_chunk_boundary
from tradeloom.llm.documents import sanitize_text
from tradeloom.llm.patched_blocks import pack, unpack
from tradeloom.llm.tasks import broadcast_object, text_slices
from tradeloom.session import get_shuffle_partitions
from tradeloom.sources.literals import create_literal_df

IDS_PER_PAGE = 2**17

_PAGES_SCHEMA = (
    "shard int, offset long, count long, doc_ids array<long>, lengths array<long>, "
    "block_starts array<int>, blocks binary"
)
_SHARDS_SCHEMA = "shard int, shard_start long"
# Readers load a whole row group into memory, and the writer only checks its size after a minimum number of rows.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(2**25),
    "parquet.page.size.row.check.min": "4",
}
_BYTES_PER_LIBRARY_CALL = 2**10
# Length of the text prefix added to the partition key, which avoids skew from sending all null ids to one task.
_SHARD_KEY_CHARS = 16


class ByteLevelEncoder:
    """Encodes text chunks with the tokenizers library, without adding special tokens.

    Only byte-level tokenizers that split on word boundaries and leave the text unmodified are accepted.
    The tokenizer file is only needed on the driver.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = tokenizer = Tokenizer.from_file(tokenizer_file)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        splits_on_words = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        can_span_chunks = any(
            token.lstrip or token.rstrip or crosses_chunk_boundary([token.content])
            for token in added_tokens.values()
        )
        if (
            not splits_on_words
            or can_span_chunks
            or tokenizer.normalizer
            or tokenizer.truncation
            or tokenizer.padding
        ):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )

    def __call__(self, chunks: pa.Array) -> RaggedArray:
        texts = RaggedArray.of_texts(chunks)
        words = chunks.to_numpy(zero_copy_only=False)
        token_ids = []
        for rows in slice_by_weight(texts.lengths, _BYTES_PER_LIBRARY_CALL):
            batch = [words[rows].tolist()]
            token_ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(token_ids, np.int32)
        # Tokenization is lossless, so chunk boundaries can be recovered from the tokens' byte lengths.
        return RaggedArray(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), texts.offsets),
        )


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, *, end_id: int
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to a new folder in ascending ``doc_id`` order.

    Null text produces only ``end_id``. Null document ids sort first, rows with duplicate ids are all written, ordered
    by text, and other columns are ignored. Empty input produces a folder that reads back as empty.
    """
    spark = docs.sparkSession
    encoder = broadcast_object(spark, ChunkCache(ByteLevelEncoder(tokenizer_file)))
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    text_prefix = substring("text", 1, _SHARD_KEY_CHARS)
    shards = texts.repartitionByRange(
        get_shuffle_partitions(spark), "doc_id", text_prefix
    ).sortWithinPartitions("doc_id", "text")
    pages = shards.withColumn("shard", spark_partition_id()).mapInArrow(
        partial(_pack_shard, encoder, end_id), _PAGES_SCHEMA
    )
    pages.write.options(**_FILE_OPTIONS).parquet(f"{folder}/pages")

    # Safe to collect: there is at most one row per shuffle partition, regardless of corpus size.
    written_pages = spark.read.schema(_PAGES_SCHEMA).parquet(f"{folder}/pages")
    shard_sizes = dict(sorted(written_pages.groupBy("shard").sum("count").collect()))
    shard_starts = zip(
        shard_sizes, accumulate(shard_sizes.values(), initial=0), strict=False
    )
    create_literal_df(spark, shard_starts, _SHARDS_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32 binary)."""
    return _read_pages(spark, folder).mapInArrow(
        _unpack_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read stream positions ``[start, stop)`` as rows of ``start`` and ``ids``, decoding only the overlapping blocks."""
    shard_exprs = (
        F.max(when(col("shard_start") <= position, col("shard")))
        for position in (start, stop - 1)
    )
    first_shard, last_shard = _read_shards(spark, folder).agg(*shard_exprs).first()
    # The shard predicate is pushed down to the scan, so other shards' pages are skipped.
    pages = _read_pages(spark, folder).filter(
        col("shard").between(first_shard or 0, last_shard or 0)
    )
    pages = pages.filter((col("start") < stop) & (col("start") + col("count") > start))
    return pages.mapInArrow(
        partial(_unpack_range, start, stop), "start long, ids array<long>"
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")


def _read_pages(spark: SparkSession, folder: str) -> DataFrame:
    pages = (
        spark.read.schema(_PAGES_SCHEMA)
        .parquet(f"{folder}/pages")
        .join(broadcast(_read_shards(spark, folder)), "shard")
    )
    return pages.withColumn("start", col("shard_start") + col("offset"))


def _pack_shard(
    encoder: Broadcast[ChunkCache], end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cache, offset = encoder.value, 0
    for docs in (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], cache.bytes_per_call)
    ):
        ids = cache.encode(RaggedArray.of_texts(docs["text"]))
        for rows in slice_by_weight(ids.lengths + 1, IDS_PER_PAGE):
            page = ids.part(rows)
            stream = np.insert(page.values, page.offsets[1:], end_id)
            blocks, block_starts = pack(stream)
            yield pa.record_batch(
                {
                    "shard": docs["shard"][:1],
                    "offset": [offset],
                    "count": [len(stream)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(page)], docs["doc_id"][rows]
                    ),
                    "lengths": [page.lengths + 1],
                    "block_starts": [block_starts.astype(np.int32)],
                    "blocks": [blocks.tobytes()],
                }
            )
            offset += len(stream)


def _iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (page for batch in batches for page in batch.to_struct_array())


def _unpack_page_ids(page: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    blocks = np.frombuffer(page["blocks"].as_buffer(), np.uint8)
    return unpack(blocks, page["block_starts"].values.to_numpy(), start, stop)


def _unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for page in _iter_pages(batches):
        offsets = lengths_to_offsets(page["lengths"].values.to_numpy())
        ids = _unpack_page_ids(page, 0, offsets[-1]).astype("<u4", copy=False)
        yield pa.record_batch(
            {
                "doc_id": page["doc_ids"].values,
                "start": page["start"].as_py() + offsets[:-1],
                "n_tokens": page["lengths"].values,
                "ids": RaggedArray(ids.view(np.uint8), 4 * offsets).to_binary(),
            }
        )


def _unpack_range(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for page in _iter_pages(batches):
        page_start = page["start"].as_py()
        ids = _unpack_page_ids(
            page,
            max(start - page_start, 0),
            min(stop - page_start, page["count"].as_py()),
        )
        yield pa.record_batch(
            {"start": [max(start, page_start)], "ids": [ids.astype(np.int64)]}
        )
