"""Test SimHash fingerprints, bit-sliced Hamming distances and connected components against naive references."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows
from tradeloom.llm.components import connected_components
from tradeloom.llm.simhash import (
    block_masks,
    find_close_pairs,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tradeloom.sources.literals import create_literal_df


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    component = {doc_id: doc_id for doc_id, _ in rows_with_id}
    for (left_id, left_hash), (right_id, right_hash) in combinations(rows_with_id, 2):
        if (left_hash ^ right_hash).bit_count() <= 3:
            low, high = sorted((component[left_id], component[right_id]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return Counter(
        (doc_id, simhash, component.get(doc_id)) for doc_id, simhash in fingerprints
    )


@pytest.mark.parametrize("tile", [4096, 8])
def test_near_duplicate_groups_match_brute_force(spark, tile):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id % 3, 300)} {generate_text(100 + doc_id, doc_id % 9)}",
        )
        for doc_id in range(150)
    ]
    rows += [
        (200, "One TWO"),
        (201, "one\ntwo"),
        (202, "É"),
        (203, "é"),
        (204, "a b c d"),
        *make_edge_case_rows(),
    ]
    actual = near_duplicate_groups(make_documents_df(spark, rows), tile=tile).collect()
    expected = brute_force_groups(rows)
    assert (
        Counter(
            (doc_id, simhash % 2**64, component)
            for doc_id, simhash, component in actual
        )
        == expected
    )
    assert len({simhash for _, simhash, component in expected if component == 0}) > 8


def test_dedup_keeps_one_row_per_group_and_all_columns(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, generate_text(1, 50)),
            (2, generate_text(1, 50).upper().replace("É", "é").replace("Ñ", "ñ")),
        ],
    )
    docs_df = docs_df.union(make_documents_df(spark, make_edge_case_rows()))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [None, None, -7, 1, 900, 903, 905, 906]
    )


def test_fingerprint_of_long_text_hashed_in_chunks(spark):
    text = generate_text(1, 150_000)
    assert make_documents_df(spark, [(1, text)]).select(fingerprint("text")).first()[
        0
    ] % 2**64 == reference_simhash(text)


def test_dedup_on_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_hamming_distance_matches_popcount(distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(300)
    )
    fingerprints = [rng.choice(centres) ^ mask for mask in flip_masks]
    stops = np.repeat([1, 64, 70, 300], [1, 63, 6, 230])
    pair_batches = find_close_pairs(np.array(fingerprints, np.uint64), stops, distance)
    assert sorted(
        pair for left, right in pair_batches for pair in zip(left, right, strict=True)
    ) == [
        (i, j)
        for i in range(300)
        for j in range(i + 1, stops[i])
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance
    ]


@pytest.mark.parametrize(
    ("count", "tables"), [(0, 4), (10**6, 4), (3 * 10**10, 10), (10**12, 20)]
)
def test_any_three_bit_flips_leave_a_block_mask_unaffected(count, tables):
    masks = block_masks(count, 3, 1024)
    assert len(masks) == tables
    for bits in combinations(range(64), 3):
        flipped = sum(1 << bit for bit in bits)
        assert any(not mask & flipped for mask in masks)


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*pairwise(chain), *((200, leaf) for leaf in range(100, 200)), (300, 300)]
    components_df = connected_components(
        create_literal_df(spark, edges, "node long, other long")
    )
    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in range(1, 40)
    ] + [(node, 100) for node in range(101, 201)]
