"""Remove byte or word spans from documents."""

from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct

from tradeloom.llm.arrays import RaggedArray, concat_ranges, word_bounds
from tradeloom.llm.documents import DOC_KEY_COLUMNS, join_doc_results
from tradeloom.llm.tasks import stage, make_text_udf


def remove_spans(
    docs: DataFrame, spans: DataFrame, unit: Literal["byte", "word"]
) -> DataFrame:
    """Return the documents with ``n_<unit>s``, ``n_removed``, the merged ``removed`` spans and the ``kept`` text.

    Each row of ``spans`` identifies a document and a range of units ``[start, end)``. Spans may overlap. For bytes,
    ``kept`` is binary because a span may split a character. For words, it is a string with the original whitespace.
    """
    spans_by_doc = stage(
        spans.groupBy(*DOC_KEY_COLUMNS).agg(
            collect_set(struct("start", "end")).alias("spans")
        )
    )
    # Use a sort-merge join: the spans grow with the corpus, so they must not be broadcast.
    joined, result_col = join_doc_results(docs, spans_by_doc.hint("merge"), "left")
    kept_type = "binary" if unit == "byte" else "string"
    schema = f"n_units long, n_removed long, removed array<struct<start: long, end: long>>, kept {kept_type}"
    removal = make_text_udf(partial(_remove_spans_kernel, unit), schema)(
        "text", col(result_col)["spans"]
    )
    columns = {f"n_{unit}s": removal["n_units"]} | {
        name: removal[name] for name in ("n_removed", "removed", "kept")
    }
    return joined.withColumns(columns).drop(result_col)


def _merge_spans(
    spans: pa.Array, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent spans and return their row indices, starts and ends in sorted order."""
    stride = max_length + 1
    flat_spans = spans.flatten()
    row = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (
        np.sort(row * stride + flat_spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    is_gap = np.ones(len(row) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return row[is_gap[:-1]], starts[is_gap[:-1]] % stride, ends[is_gap[1:]] % stride


def _remove_spans_kernel(unit: str, column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = RaggedArray.of_texts(column)
    row, start, end = _merge_spans(spans, int(texts.lengths.max()))
    if unit == "byte":
        n_units = texts.lengths
        byte_start = texts.offsets[row] + start
        byte_end = texts.offsets[row] + end
    else:
        # Also remove the span's trailing whitespace, or its leading whitespace if no word follows.
        words, word_ends = word_bounds(texts)
        n_units = words.lengths
        first_word = words.offsets[row] + start
        next_word = words.offsets[row] + end
        is_trailing = end == n_units[row]
        byte_start = np.where(
            is_trailing & (start > 0),
            word_ends[first_word - 1],
            words.values[first_word],
        )
        byte_end = np.where(
            is_trailing,
            texts.offsets[row + 1],
            words.values.take(next_word, mode="clip"),
        )
    removed_idx = concat_ranges(byte_start, byte_end - byte_start)
    kept = RaggedArray(
        np.delete(texts.values, removed_idx),
        texts.offsets - np.searchsorted(removed_idx, texts.offsets),
    )
    merged = pa.StructArray.from_arrays([start, end], ["start", "end"])
    columns = {
        "n_units": n_units,
        "n_removed": np.bincount(row, end - start, len(texts)).astype(np.int64),
        "removed": pa.ListArray.from_arrays(
            np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32), merged
        ),
        "kept": kept.to_binary() if unit == "byte" else kept.to_strings(),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
