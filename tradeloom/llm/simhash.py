"""Near-duplicate detection with SimHash fingerprints and bit-sliced Hamming distance comparison.

Two fingerprints within Hamming distance ``d`` differ in at most ``d`` blocks, so they share a bucket keyed by some
combination of the remaining blocks (Manku et al., 2007). The fingerprints in a bucket are transposed into bit planes,
where one machine word holds the same bit of 64 fingerprints. Carry-save adders then accumulate 64 distances in
parallel, plane by plane, and a word is pruned once all 64 of its lanes exceed the threshold.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tradeloom.functions.columns import ColumnOrName
from tradeloom.llm.arrays import (
    RaggedArray,
    concat_ranges,
    slice_by_weight,
    split_words,
)
from tradeloom.llm.components import connected_components, union_components
from tradeloom.llm.tasks import map_groups, stage, make_text_udf
from tradeloom.operators.joins import lookup_join

SEED = 42
TILE_SIZE = 4096

_LANES = 64
_MAX_TABLES = 64
_PLANES_BETWEEN_CHECKS = 8
_WORD_BATCH_SIZE = 2**14
_SHINGLE_BATCH_SIZE = 2**17
_BLOCK_ROWS = 2**15
_ALL_LANES_MASK = np.uint64(2**64 - 1)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Return the SimHash of the full text as a long. A bit is set if more than half the shingles' XXH64 hashes set it.

    Text is ASCII-lowercased and split on ASCII whitespace, and the words in a shingle are joined by a single space.
    A text shorter than ``shingle_words`` forms one shingle. Null texts and texts with no words have fingerprint zero.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "long")(text)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile: int = TILE_SIZE
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. The zero fingerprint of null
    or empty text is treated like any other. Rows that share an id count as one document, and all are returned. Rows
    with a null id create no edges and get a null component. Other columns are ignored, and empty input returns no
    rows. Buckets with more than ``tile`` fingerprints are split into tiles that are compared pairwise, which bounds
    task size without affecting the result.
    """
    hashed_df = stage(
        docs.select(
            col("doc_id").cast("long"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = stage(
        hashed_df.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges_df = map_groups(
        _assign_cells(distinct_df, max_distance, tile),
        "cell",
        partial(_spanning_forest_edges, max_distance),
        "node long, other long",
        _BLOCK_ROWS,
    )
    # Represent each fingerprint by its smallest doc id, so exact duplicates stay out of the connected components step.
    members_df = stage(lookup_join(hashed_df, distinct_df, "fingerprint"))
    roots_df = connected_components(
        edges_df.union(_shared_id_edges(members_df))
    ).withColumnRenamed("node", "first_id")
    component = when(col("doc_id").isNotNull(), coalesce("other", "first_id"))
    return lookup_join(members_df, roots_df, "first_id").select(
        "doc_id", "fingerprint", component.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`near_duplicate_groups` group, preserving all columns.

    If several rows share that id, one with the lowest-sorting text is kept. Rows with a null id belong to no group
    and are all kept.
    """
    groups_df = near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    is_root = col("doc_id") == col("component_id")
    duplicates_df = stage(
        groups_df.groupBy("doc_id", "component_id")
        .count()
        .filter(~is_root | (col("count") > 1))
    )
    tied_df = docs.join(duplicates_df.filter(is_root), "doc_id", "semi")
    deduped_df = (
        tied_df.groupBy("doc_id")
        .agg(min_by(struct("*"), struct("text")).alias("row"))
        .select("row.*")
    )
    passthrough_df = docs.join(
        duplicates_df, docs["doc_id"] == duplicates_df["doc_id"], "anti"
    )
    return passthrough_df.unionByName(deduped_df)


def _shared_id_edges(members_df: DataFrame) -> DataFrame:
    """Return edges connecting the distinct fingerprints of rows that share a ``doc_id``."""
    id_ranges_df = members_df.groupBy("doc_id").agg(
        F.min("first_id").alias("other"), F.max("first_id").alias("last")
    )
    multi_fingerprint_df = id_ranges_df.filter(col("other") != col("last"))
    return members_df.join(multi_fingerprint_df, "doc_id").select(
        col("first_id").alias("node"), "other"
    )


def _compute_fingerprints(shingle_words: int, column: pa.Array) -> pa.Array:
    words, doc_offsets = split_words(RaggedArray.of_texts(pc.ascii_lower(column)))
    n_words = np.diff(doc_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(doc_offsets[:-1], n_shingles)
    row_idx = np.repeat(np.arange(len(n_shingles)), n_shingles)
    buffer = words.values.tobytes()
    bit_counts = np.zeros((len(n_shingles), 64))
    for batch in (
        slice(i, i + _SHINGLE_BATCH_SIZE)
        for i in range(0, len(starts), _SHINGLE_BATCH_SIZE)
    ):
        stops = np.minimum(
            starts[batch] + shingle_words, doc_offsets[1:][row_idx[batch]]
        )
        slices = map(
            slice,
            words.offsets[starts[batch]].tolist(),
            (words.offsets[stops] - 1).tolist(),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(buffer.__getitem__, slices), repeat(SEED)),
            "<u8",
            len(stops),
        )
        bit_counts += _count_set_bits(hashes, row_idx[batch], len(n_shingles))
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view("<i8")
    )


def _count_set_bits(hashes: np.ndarray, row_idx: np.ndarray, n_rows: int) -> np.ndarray:
    """For each row and bit position, count the row's hashes that have that bit set."""
    octets = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(256 * row_idx + octet, minlength=256 * n_rows).reshape(-1, 256)
        for octet in octets
    )
    return np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])


def block_masks(n_fingerprints: int, max_distance: int, bucket_size: int) -> list[int]:
    """Return a signed key bitmask per hash table, using the fewest tables that keep buckets near ``bucket_size``."""
    key_bits, key_blocks = math.log2(max(n_fingerprints / bucket_size, 1)), 1
    while 64 * key_blocks / (max_distance + key_blocks) < key_bits:
        if math.comb(max_distance + key_blocks + 1, max_distance) > _MAX_TABLES:
            break
        key_blocks += 1
    blocks = [
        sum(1 << int(bit) for bit in bits)
        for bits in np.array_split(np.arange(64), max_distance + key_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _assign_cells(distinct_df: DataFrame, max_distance: int, tile: int) -> DataFrame:
    """Replicate fingerprints into bounded-size cells so that every pair within ``max_distance`` shares a cell."""
    masks = lit(block_masks(distinct_df.count(), max_distance, max(tile // 4, 1))).cast(
        "array<long>"
    )
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    bucketed_df = (
        distinct_df.withColumn("mask", explode(masks))
        .withColumn("bucket", bucket)
        .drop("mask")
    )
    tile_counts_df = bucketed_df.groupBy("bucket").agg(
        ceil(count("*") / tile).alias("tiles")
    )
    tiled_df = lookup_join(
        bucketed_df, stage(tile_counts_df.filter(col("tiles") > 1)), "bucket"
    ).fillna({"tiles": 1})
    tile_id = pmod(xxhash64("fingerprint"), col("tiles"))
    partner_id = col("partner")
    pairs_df = tiled_df.withColumn(
        "partner", explode(sequence(lit(0), col("tiles") - 1))
    )
    cell = xxhash64("bucket", least(tile_id, partner_id), greatest(tile_id, partner_id))
    return pairs_df.filter((partner_id != tile_id) | (col("tiles") == 1)).select(
        cell.alias("cell"), "fingerprint", "first_id"
    )


def _spanning_forest_edges(max_distance: int, cells: pa.RecordBatch) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate graph in these cells, with at most one edge per fingerprint."""
    cell_ids = cells["cell"].to_numpy()
    ids = cells["first_id"].to_numpy()
    fingerprints = cells["fingerprint"].to_numpy().view(np.uint64)
    roots = np.arange(len(cells))
    for left, right in find_close_pairs(
        fingerprints, np.searchsorted(cell_ids, cell_ids, "right"), max_distance
    ):
        roots = union_components(roots, left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return pa.record_batch({"node": ids, "other": min_ids[roots]}).filter(
        ids != min_ids[roots]
    )


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded-size batches of index pairs ``i < j < stops[i]`` whose fingerprints are within ``max_distance``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES)).astype("<u8")
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    planes = np.packbits(bits.T.ravel(), bitorder="little").view("<u8").reshape(64, -1)
    starts = np.arange(1, len(fingerprints) + 1)
    n_words = np.where(starts < stops, (stops - 1) // _LANES - starts // _LANES + 1, 0)
    for batch in slice_by_weight(n_words, _WORD_BATCH_SIZE):
        row = np.repeat(starts[batch] - 1, n_words[batch])
        word = concat_ranges(starts[batch] // _LANES, n_words[batch])
        candidate_lanes = _lane_mask_from(row + 1 - word * _LANES) & ~_lane_mask_from(
            stops[row] - word * _LANES
        )
        probe_idx, match_lanes = _find_lanes_within_distance(
            planes, fingerprints[row], word, candidate_lanes, max_distance
        )
        match_idx, lane = np.divmod(
            np.flatnonzero(
                np.unpackbits(match_lanes.view(np.uint8), bitorder="little")
            ),
            _LANES,
        )
        yield row[probe_idx][match_idx], word[probe_idx][match_idx] * _LANES + lane


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return _ALL_LANES_MASK << lane.clip(0, _LANES).astype(np.uint64)


def _find_lanes_within_distance(
    planes: np.ndarray,
    probes: np.ndarray,
    words: np.ndarray,
    active: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the ``active`` lanes of its word. Return the matching probe indices and lane masks."""
    # Bias the counters so that they overflow as soon as the distance exceeds max_distance.
    counter_bits = max(max_distance.bit_length(), 1)
    bias = 2**counter_bits - 1 - max_distance
    counters = [
        np.full(len(probes), _ALL_LANES_MASK * np.uint64(bias >> bit & 1))
        for bit in range(counter_bits)
    ]
    indices = np.arange(len(probes))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[i].take(words) ^ (probes >> i & 1) * _ALL_LANES_MASK
            for i in (plane, plane + 1)
        )
        half_sum = diff_a ^ diff_b
        carry, counters[0] = (
            diff_a & diff_b | half_sum & counters[0],
            half_sum ^ counters[0],
        )
        for bit in range(1, counter_bits):
            carry, counters[bit] = carry & counters[bit], carry ^ counters[bit]
        active = active & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            keep = np.flatnonzero(active)
            indices, probes, words, active, *counters = (
                x[keep] for x in (indices, probes, words, active, *counters)
            )
    return indices, active
