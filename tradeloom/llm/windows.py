"""Find duplicate windows in a corpus by grouping them on minimizers, without shuffling every window.

A window is a fixed number of consecutive units (bytes or words) of one text. Its minimizer is the suffix, among those
starting in the window, whose prefix has the lowest hash. Identical windows share a minimizer, as do most adjacent
ones, so a run of windows is shuffled as one *segment* of text, keyed by the minimizer's prefix.

1. Shuffle only the prefix hashes. A prefix that occurs once cannot be part of a duplicate.
2. Extract the remaining segments from their texts and deduplicate them, keeping a count.
3. Split oversized groups by progressively longer prefixes, up to the full window.
4. Compare the actual text within each group, using the calling operator's index to identify identical windows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    split,
    substring,
    unhex,
    when,
    xxhash64,
)

from tradeloom.llm.arrays import (
    RaggedArray,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    row_hashes,
    slice_by_weight,
    split_words,
)
from tradeloom.llm.documents import DOC_KEY_COLUMNS, doc_key_exprs
from tradeloom.llm.tasks import SLICE_BYTES, map_groups, stage, text_slices
from tradeloom.operators.joins import lookup_join

# Maps segments (``text``, ``lead``, ``windows``) to one label per window, in order. Only identical windows share a label.
WindowClassifier = Callable[[pa.RecordBatch], np.ndarray]

GROUP_LIMIT = 1024
_FAN_OUT = 12
_BLOCK_SEGMENTS = 2048
# Minimizer selection takes about 30 passes over the data, so it runs on chunks that fit in the CPU cache.
_CACHED_UNITS = 2**14


@dataclass(frozen=True)
class WindowConfig:
    """Settings for comparing windows of ``size`` units in groups of at most ``group_limit`` distinct segments."""

    unit: Literal["byte", "word"]
    size: int
    group_limit: int = GROUP_LIMIT

    def __post_init__(self) -> None:
        if self.size < 1 or self.group_limit < 1:
            raise ValueError("the window size and the group limit must be positive")

    @property
    def choices(self) -> int:
        """Number of minimizer candidates per window, chosen so that the shortest prefix is a third of the window."""
        return self.size - math.ceil(self.size / 3) + 1


def find_repeated_spans(
    docs: DataFrame, windows: WindowConfig, classify: WindowClassifier
) -> DataFrame:
    """Return the spans (``start`` to ``end``, in units) covered by duplicate windows, and the ``first_doc`` they occur in."""
    texts = docs.select(*doc_key_exprs(), "text")
    candidate_lists = stage(_find_shared_prefix_segments(texts, windows))
    # Force a sort-merge join: the lists grow with the corpus, and compressed size is a poor estimate of in-memory size.
    segments = texts.join(
        candidate_lists.hint("merge"), list(DOC_KEY_COLUMNS)
    ).mapInArrow(
        partial(_extract_candidate_segments, windows),
        "doc_id long, text_tag long, prefix long, start long, stretch long, lead long, windows long, text binary",
    )
    locations, groups = zip(
        *_iter_bounded_prefix_groups(segments, windows), strict=True
    )
    runs = map_groups(
        reduce(DataFrame.unionByName, groups),
        "prefix",
        partial(_find_duplicate_runs, classify),
        "digest binary, skipped long, repeated long, first_doc long",
        _BLOCK_SEGMENTS,
    )
    located_runs = lookup_join(
        reduce(DataFrame.unionByName, locations), stage(runs), "digest", "inner"
    )
    start = col("start") + col("skipped")
    # Consecutive copies of a periodic segment are at most one window apart, so the span they cover is contiguous.
    end = start + col("stretch") + col("repeated") + (windows.size - 1)
    return located_runs.select(
        *DOC_KEY_COLUMNS, start.alias("start"), end.alias("end"), "first_doc"
    )


def _find_shared_prefix_segments(texts: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return, for each document, the indices of the segments whose prefix occurs more than once in the corpus."""
    prefixes = texts.mapInArrow(
        partial(_extract_prefixes, windows),
        "doc_id long, text_tag long, prefix long, number int, salt int, seen boolean",
    )
    is_shared = col("seen") | (
        count("*").over(Window.partitionBy("prefix", "salt")) > 1
    )
    segment_indices = collect_set("number").alias("numbers")
    return (
        prefixes.withColumn("shared", is_shared)
        .filter("shared")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(segment_indices)
    )


def _iter_bounded_prefix_groups(
    segments: DataFrame, windows: WindowConfig
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield, for each prefix length, the segment locations and the distinct segments of groups within the size limit."""
    num_candidates = windows.choices
    while True:
        segments = stage(
            segments.withColumn("digest", unhex(substring(sha2("text", 256), 1, 32)))
        )
        distinct_segments = stage(
            segments.groupBy("prefix", "digest", "lead", "windows", "text").agg(
                F.sum(when(col("stretch") > 0, 2).otherwise(1)).alias("copies"),
                F.min("doc_id").alias("first_doc"),
            )
        )
        oversized_groups = stage(
            distinct_segments.groupBy("prefix")
            .count()
            .filter(col("count") > windows.group_limit)
            .drop("count")
        )
        locations = segments.select("doc_id", "start", "stretch", "text_tag", "digest")
        yield locations, lookup_join(
            distinct_segments, oversized_groups, "prefix", "anti"
        )
        if oversized_groups.isEmpty():
            return
        num_candidates = math.ceil(num_candidates / _FAN_OUT)
        segments = _extend_prefixes(
            lookup_join(segments, oversized_groups, "prefix", "semi"),
            windows,
            num_candidates,
        )


def _extend_prefixes(
    segments: DataFrame, windows: WindowConfig, max_run_length: int
) -> DataFrame:
    """Split segments into runs of up to ``max_run_length`` windows, each keyed by the text such a run must share.

    ``lead`` is the offset, in units, from a segment's start to its prefix. Split points are at fixed offsets from
    the prefix, so identical windows stay in the same group.
    """

    def slice_text(start: Column, length: Column) -> Column:
        if windows.unit == "byte":
            return substring("text", (start + 1).cast("int"), length.cast("int"))
        words = F.slice(
            split(col("text").cast("string"), " "),
            (start + 1).cast("int"),
            length.cast("int"),
        )
        return array_join(words, " ").cast("binary")

    lead = col("lead")
    last_lead = col("lead") - col("windows") + 1
    prefix_shift = col("run") * max_run_length
    max_lead = least(prefix_shift + max_run_length - 1, lead)
    min_lead = greatest(prefix_shift, last_lead)
    runs = segments.withColumn(
        "run",
        explode(
            sequence(floor(last_lead / max_run_length), floor(lead / max_run_length))
        ),
    )
    return runs.select(
        *DOC_KEY_COLUMNS,
        xxhash64(
            "prefix",
            "run",
            slice_text(lead - prefix_shift, lit(windows.size - max_run_length + 1)),
        ).alias("prefix"),
        (col("start") + lead - max_lead).alias("start"),
        "stretch",
        (max_lead - prefix_shift).alias("lead"),
        (max_lead - min_lead + 1).alias("windows"),
        slice_text(lead - max_lead, max_lead - min_lead + windows.size).alias("text"),
    )


class _Segments:
    """Segments of a batch of texts, with each segment's source ``row`` and output ``columns``.

    Periodic text, such as a single repeated word, produces consecutive identical segments. Only the first is kept,
    and its ``stretch`` is the offset, in units, to the start of the last one.
    """

    def __init__(self, texts: pa.Array, windows: WindowConfig):
        self._bytes = units = RaggedArray.of_texts(texts)
        if windows.unit == "word":
            self._bytes, offsets = split_words(units)
            units = RaggedArray(row_hashes(self._bytes), offsets)
        prefix_hashes, minimizers = _select_minimizers(units.values, windows)
        stops = np.maximum(units.offsets[1:] - windows.size + 1, units.offsets[:-1])
        boundaries = np.sort(
            np.concatenate(
                [np.flatnonzero(run_start_mask(minimizers)), units.offsets, stops]
            )
        )
        boundaries = boundaries[run_start_mask(boundaries)]
        row = np.searchsorted(units.offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < stops[row]
        row = row[in_bounds]
        first_window = boundaries[:-1][in_bounds]
        window_counts = np.diff(boundaries)[in_bounds]
        prefix = prefix_hashes[minimizers[first_window]].view(np.int64)
        starts = first_window
        ends = first_window + window_counts + windows.size - 1
        if windows.unit == "word":
            starts = self._bytes.offsets[starts]
            ends = self._bytes.offsets[ends] - 1

        maybe_duplicate = ~run_start_mask(row, prefix, window_counts, ends - starts)
        first_idx = np.flatnonzero(
            ~_equals_previous_span(self._bytes.values, starts, ends, maybe_duplicate)
        )
        last_idx = first_idx + np.diff(first_idx, append=len(row)) - 1
        self.row = row[first_idx]
        self._starts = starts[first_idx]
        self._lengths = (ends - starts)[first_idx]
        self.first_of_row = np.searchsorted(self.row, np.arange(len(units)))
        self.columns = {
            "prefix": prefix[first_idx],
            "start": first_window[first_idx] - units.offsets[self.row],
            "stretch": first_window[last_idx] - first_window[first_idx],
            "lead": minimizers[first_window[first_idx]] - first_window[first_idx],
            "windows": window_counts[first_idx],
        }

    def texts(self, indices: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield the given segment indices and their text in size-limited chunks."""
        for chunk in slice_by_weight(self._lengths[indices], 2 * SLICE_BYTES):
            yield indices[chunk], self._bytes.cut(
                self._starts[indices[chunk]], self._lengths[indices[chunk]]
            ).to_binary()


def _equals_previous_span(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, candidate_mask: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidate spans that are byte-identical to the previous span. Overlaps are compared only once."""
    indices = np.flatnonzero(candidate_mask)
    lengths = ends[indices] - starts[indices]
    shifts = starts[indices] - starts[indices - 1]
    compare_lengths = np.where(
        run_start_mask(indices - np.arange(len(indices)), shifts),
        lengths,
        np.minimum(shifts, lengths),
    )
    positions = concat_ranges(ends[indices] - compare_lengths, compare_lengths)
    compare_ends = np.cumsum(compare_lengths)
    cumulative_mismatches = lengths_to_offsets(
        data[positions] != data[positions - np.repeat(shifts, compare_lengths)]
    )
    is_equal = np.zeros(len(candidate_mask), bool)
    is_equal[indices] = (
        cumulative_mismatches[compare_ends]
        == cumulative_mismatches[compare_ends - lengths]
    )
    return is_equal


def _select_minimizers(
    units: np.ndarray, windows: WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix hash of each suffix and the minimizer position of each window."""
    prefix_hashes = np.empty(len(units), np.uint64)
    minimizers = np.empty(max(len(units) - windows.size + 1, 0), np.uint32)
    for offset in range(0, len(minimizers), _CACHED_UNITS):
        hashes = rolling_hashes(
            units[offset : offset + _CACHED_UNITS + windows.size - 1],
            windows.size - windows.choices + 1,
        )
        prefix_hashes[offset : offset + len(hashes)] = hashes
        minimizers[offset : offset + _CACHED_UNITS] = (
            _sliding_argmin(hashes, windows.choices) + offset
        )
    return prefix_hashes, minimizers


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes, comparing the upper 32 bits. Ties go to the leftmost."""
    minima = hashes & np.uint64(0xFFFFFFFF00000000)
    minima |= np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.uint32)


def _extract_prefixes(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = []
        for row_slice in text_slices(batch["text"]):
            segments = _Segments(batch["text"][row_slice], windows)
            segment_idx = (
                np.arange(len(segments.row)) - segments.first_of_row[segments.row]
            )
            prefix = segments.columns["prefix"]
            stretch = segments.columns["stretch"]
            chunks.append(
                (
                    segments.row + row_slice.start,
                    prefix,
                    segment_idx.astype(np.int32),
                    stretch > 0,
                )
            )
        row, prefix, segment_idx, is_periodic = map(
            np.concatenate, zip(*chunks, strict=True)
        )
        # A prefix that repeats within the batch is already known to be shared. One occurrence keeps salt 0 so it can
        # match other batches; the rest are salted so that a frequent prefix does not cause partition skew.
        _, first_idx, inverse, counts = np.unique(
            prefix, return_index=True, return_inverse=True, return_counts=True
        )
        salt = np.arange(1, len(row) + 1, dtype=np.int32)
        salt[first_idx] = 0
        columns = {
            "prefix": prefix,
            "number": segment_idx,
            "salt": salt,
            "seen": is_periodic | (counts[inverse] > 1),
        }
        yield pa.record_batch(
            {name: batch[name].take(row) for name in DOC_KEY_COLUMNS} | columns
        )


def _extract_candidate_segments(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        segments, candidate_lists = _Segments(
            docs["text"], windows
        ), RaggedArray.of_lists(docs["numbers"])
        for indices, text in segments.texts(
            np.sort(
                segments.first_of_row[candidate_lists.owners()] + candidate_lists.values
            )
        ):
            columns = {
                name: docs[name].take(segments.row[indices]) for name in DOC_KEY_COLUMNS
            }
            columns |= {
                name: values[indices] for name, values in segments.columns.items()
            }
            yield pa.record_batch(columns | {"text": text})


def _find_duplicate_runs(
    classify: WindowClassifier, segments: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each segment's runs of consecutive duplicate windows that share the same ``first_doc``."""
    window_counts = segments["windows"].to_numpy()
    is_group_start = run_start_mask(segments["prefix"].to_numpy())
    segment_idx = np.repeat(np.arange(len(segments)), window_counts)
    # Windows within a segment are distinct, as each has the prefix at a different offset, so singleton groups need no index.
    labels = np.arange(len(segment_idx))
    needs_comparison = ~(is_group_start & np.append(is_group_start[1:], True))
    if needs_comparison.any():
        labels[needs_comparison[segment_idx]] = len(segment_idx) + classify(
            segments.filter(needs_comparison)
        )
    is_duplicate = (
        np.bincount(labels, segments["copies"].to_numpy()[segment_idx]) > 1
    )[labels]
    first_doc_by_label = np.full(labels.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(
        first_doc_by_label, labels, segments["first_doc"].to_numpy()[segment_idx]
    )
    first_doc = first_doc_by_label[labels]
    starts = np.flatnonzero(run_start_mask(segment_idx, is_duplicate, first_doc))
    lengths = np.diff(starts, append=len(labels))[is_duplicate[starts]]
    starts = starts[is_duplicate[starts]]
    runs = {
        "skipped": concat_ranges(0, window_counts)[starts],
        "repeated": lengths,
        "first_doc": first_doc[starts],
    }
    return pa.record_batch(
        {"digest": segments["digest"].take(segment_idx[starts])} | runs
    )
