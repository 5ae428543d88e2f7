"""Remove all occurrences of long duplicate byte strings, using suffix arrays built by prefix-free parsing.

Spark groups candidate duplicate segments together (see :mod:`tradeloom.llm.windows`), so each task's text is highly
repetitive. Within a task, rolling-hash triggers split the text into phrases, and only the dictionary of distinct
phrases and the short parse are suffix-sorted. Combining the two orders gives the text's suffix order, in which equal
strings are adjacent. See Boucher et al., "Prefix-free parsing for building big BWTs" (2019).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tradeloom.llm.arrays import (
    RaggedArray,
    run_start_mask,
    concat_ranges,
    rolling_hashes,
)
from tradeloom.llm.spans import remove_spans
from tradeloom.llm.windows import GROUP_LIMIT, WindowConfig, find_repeated_spans

# A trigger is a TRIGGER_BYTES-long window whose hash is divisible by TRIGGER_MODULUS, the mean trigger spacing.
TRIGGER_BYTES = 4
TRIGGER_MODULUS = 24
_COMPARISON_BATCH_SIZE = 8192


def remove_repeated_bytes(
    docs: DataFrame, *, min_bytes: int = 200, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and repeats within a document; matches never span documents.
    Every row is returned with ``n_bytes``, ``n_removed``, the merged ``removed`` spans and the ``kept`` bytes,
    overwriting any columns with those names. Null text is treated as empty, and long texts are never truncated. Each
    row is a separate document regardless of ``doc_id``, so duplicate rows match each other. Empty input returns no
    rows. ``group_limit`` bounds per-task memory and does not affect the result.
    """
    repeats = find_repeated_spans(
        docs,
        WindowConfig("byte", min_bytes, group_limit),
        partial(_label_equal_windows, min_bytes),
    )
    return remove_spans(docs, repeats, "byte")


def suffix_ranks(strings: RaggedArray) -> np.ndarray:
    """Rank the suffixes of all strings together using prefix doubling. Equal suffixes share a rank."""
    n = len(strings.values)
    suffix_len = np.repeat(strings.offsets[1:], strings.lengths) - np.arange(n)
    # The first pass compares as many symbols as can be packed into one int64; zero marks the end of a string.
    bits = (int(strings.values.max(initial=0)) + 1).bit_length()
    depth = 63 // bits
    symbols = np.append(strings.values.astype(np.int64) + 1, np.zeros(depth, np.int64))
    keys = np.zeros(n, np.int64)
    for offset in range(depth):
        keys <<= bits
        keys |= symbols[offset : offset + n]
    keys &= -1 << (bits * np.maximum(depth - suffix_len, 0))

    ranks = np.empty(n, np.int64)
    tied = np.arange(n)
    sorted_positions = np.arange(n)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(sorted_positions * is_run_start)
        unresolved = ~(is_run_start & np.append(is_run_start[1:], True)) & (
            suffix_len[tied] >= depth
        )
        tied = tied[unresolved]
        sorted_positions = sorted_positions[unresolved]
        keys = ranks[tied] * (n + 1) + np.where(
            suffix_len[tied] > depth, ranks.take(tied + depth, mode="clip") + 1, 0
        )
        depth *= 2
    return ranks


def sort_suffixes(
    text: np.ndarray,
    positions: np.ndarray,
    trigger_bytes: int = TRIGGER_BYTES,
    modulus: int = TRIGGER_MODULUS,
) -> np.ndarray:
    """Return the sort order of the suffixes starting at ``positions``. Passing all positions gives the suffix array.

    A phrase extends from one trigger to the end of the next. Phrase suffixes longer than a trigger are prefix-free, so
    they determine the order whenever they differ. Ties are broken by the rank of the remaining parse.
    """
    triggers = np.flatnonzero(
        (rolling_hashes(text, trigger_bytes) >> 32).astype(np.uint32) % modulus == 0
    )
    starts = np.append(0, triggers)
    ends = np.append(triggers + trigger_bytes, len(text))
    phrases = (
        RaggedArray(text, np.array([0, len(text)]))
        .cut(starts, ends - starts)
        .to_binary()
        .dictionary_encode()
    )
    dictionary = RaggedArray.of_texts(phrases.dictionary)
    entry_offsets = dictionary.offsets[phrases.indices.to_numpy()]

    dictionary_ranks = suffix_ranks(dictionary)
    parse = RaggedArray(
        dictionary_ranks[entry_offsets], np.array([0, len(entry_offsets)])
    )
    next_parse_ranks = np.append(suffix_ranks(parse)[1:] + 1, 0)

    phrase_idx = np.searchsorted(starts, positions, "right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        entry_offsets[phrase_idx] + positions - starts[phrase_idx]
    ]
    return np.argsort(
        phrase_suffix_ranks * (len(entry_offsets) + 1) + next_parse_ranks[phrase_idx]
    )


def _label_equal_windows(size: int, segments: pa.RecordBatch) -> np.ndarray:
    """Label windows in suffix order, starting a new label where adjacent suffixes differ within ``size`` bytes."""
    texts = RaggedArray.of_texts(segments["text"])
    positions = concat_ranges(texts.offsets[:-1], segments["windows"].to_numpy())
    order = sort_suffixes(texts.values, positions)
    windows = sliding_window_view(texts.values, size)
    is_new_label = np.zeros(len(order), bool)
    for start in range(0, len(order), _COMPARISON_BATCH_SIZE):
        batch = windows[positions[order[start : start + _COMPARISON_BATCH_SIZE + 1]]]
        is_new_label[start + 1 : start + len(batch)] = (batch[1:] != batch[:-1]).any(
            axis=1
        )
    labels = np.empty(len(order), np.int64)
    labels[order] = np.cumsum(is_new_label)
    return labels
