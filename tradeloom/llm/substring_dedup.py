"""Deduplicate long passages, keeping the first occurrence, using prefix-partitioned word-level suffix trees.

Variable-length prefixes partition the sampled suffixes into groups that fit in memory (see
:mod:`tradeloom.llm.windows`), and each group is one subtree of the corpus's sparse suffix tree. An internal node is
a right-maximal repeat; the words preceding its leaves determine how far it extends to the left.
See Mansour et al., "ERA: efficient serial and parallel suffix tree construction for very long strings" (2011).
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradeloom.llm.arrays import run_start_mask, lengths_to_offsets
from tradeloom.llm.spans import remove_spans
from tradeloom.llm.windows import GROUP_LIMIT, WindowConfig, find_repeated_spans


def remove_repeated_passages(
    docs: DataFrame, *, min_words: int = 50, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Every row is returned with ``n_words``,
    ``n_removed``, the merged ``removed`` word spans and the ``kept`` text, overwriting any columns with those names.
    Whitespace is preserved, so a document with no removals is unchanged. Null text is treated as empty, and long
    texts are never truncated. Rows with the same id are not deduplicated against each other, and null ids sort last.
    Empty input returns no rows. ``group_limit`` caps the number of leaves per subtree and does not affect the result.
    """
    repeats = find_repeated_spans(
        docs,
        WindowConfig("word", min_words, group_limit),
        partial(_label_equal_windows, min_words),
    )
    return remove_spans(docs, repeats.filter(col("first_doc") < col("doc_id")), "word")


def build_suffix_tree(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a compacted trie from zero-padded rows of positive symbols and return each node's parent and depth.

    Node ``i`` is the leaf for row ``i``. Internal nodes follow the leaves, and the root is its own parent. The tree is
    built bottom-up from the sorted leaves: adjacent subtrees merge at the depth of their longest common prefix (LCP).
    """
    n_leaves, width = suffixes.shape
    order = np.argsort(suffixes.astype(">u4").view(f"V{4 * width}").ravel())
    sorted_rows = suffixes[order]
    lcp = np.logical_and.accumulate(
        (sorted_rows[1:] == sorted_rows[:-1]) & (sorted_rows[1:] > 0), axis=1
    ).sum(axis=1)
    parent = np.arange(2 * n_leaves)
    depth = np.zeros(2 * n_leaves, np.int64)
    depth[:n_leaves] = np.count_nonzero(suffixes, axis=1)
    subtree_root, n_nodes = order.copy(), n_leaves
    for level in np.unique(lcp)[::-1]:
        interval_id = np.cumsum(np.append(False, lcp < level))
        is_branching = np.zeros(interval_id[-1] + 1, bool)
        is_branching[interval_id[1:][lcp == level]] = True
        leaves = np.flatnonzero(is_branching[interval_id])
        branch_node = n_nodes + np.cumsum(run_start_mask(interval_id[leaves])) - 1
        parent[subtree_root[leaves]], depth[branch_node], subtree_root[leaves] = (
            branch_node,
            level,
            branch_node,
        )
        n_nodes = branch_node[-1] + 1
    return parent[:n_nodes], depth[:n_nodes]


def _label_equal_windows(size: int, segments: pa.RecordBatch) -> np.ndarray:
    """Assign the same label to windows that share a sufficiently deep ancestor node and the same left context."""
    tokens = pc.split_pattern(segments["text"], " ")
    word_ids = tokens.flatten().dictionary_encode().indices.to_numpy() + 1
    offsets = tokens.offsets.to_numpy()
    lead = segments["lead"].to_numpy()
    window_counts = segments["windows"].to_numpy()
    suffix_starts = offsets[:-1] + lead
    positions = suffix_starts[:, None] + np.arange(size)
    parent, depth = build_suffix_tree(
        np.where(
            positions < offsets[1:, None], word_ids.take(positions, mode="clip"), 0
        )
    )

    window_offsets = lengths_to_offsets(window_counts)
    labels = np.empty(window_offsets[-1], np.int64)
    next_label = 0
    node = np.arange(len(segments))
    context = np.zeros(len(segments), np.int64)
    for shift in range(lead.max() + 1):
        # Shifting the window left by one word uses one fewer word of the suffix, so we move up at most one node.
        node = np.where(depth[parent[node]] >= size - shift, parent[node], node)
        leaves = np.flatnonzero((shift <= lead) & (lead - shift < window_counts))
        unique_keys, group_ids = np.unique(
            node[leaves] * len(segments) + context[leaves], return_inverse=True
        )
        labels[window_offsets[leaves] + lead[leaves] - shift] = next_label + group_ids
        next_label += len(unique_keys)
        extended_context = context * (len(word_ids) + 1) + word_ids.take(
            suffix_starts - shift - 1, mode="clip"
        )
        context = np.unique(extended_context, return_inverse=True)[1]
    return labels
