"""Test byte-level and word-level deduplication against brute-force window comparison."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import NO_BROADCAST, collect_sorted_rows
from tests.support import settings as session_settings
from tradeloom.llm.substring_dedup import remove_repeated_passages, build_suffix_tree
from tradeloom.llm.suffix_array_dedup import remove_repeated_bytes, sort_suffixes
from tradeloom.llm.windows import WindowConfig, find_repeated_spans


def brute_force_byte_dedup(rows, size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(text[i : i + size])
        for _, text in texts
        for i in range(len(text) - size + 1)
    )
    for doc_id, text in texts:
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if window_counts[hash(text[i : i + size])] > 1:
                removed[i : i + size] = True
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(text), int(removed.sum()), tuple(boundaries), np.frombuffer(
            text, np.uint8
        )[~removed].tobytes()


def brute_force_word_dedup(rows, size):
    texts = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(
        texts, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        removed = set()
        for i in range(len(words) - size + 1):
            if (
                first_doc_by_window.setdefault(hash(words[i : i + size]), doc_id)
                != doc_id
            ):
                removed.update(range(i, i + size))
        yield doc_id, len(words), len(removed), tuple(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_bytes_right(spark, rows, size, **options):
    actual = remove_repeated_bytes(
        make_documents_df(spark, rows), min_bytes=size, **options
    ).collect()
    assert all(
        row["odd.name"] == row.finding == row.text_tag == "extra" for row in actual
    )
    assert Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            sum(map(tuple, row.removed), ()),
            bytes(row.kept),
        )
        for row in actual
    ) == Counter(brute_force_byte_dedup(rows, size))


def assert_words_right(spark, rows, size, **options):
    actual = remove_repeated_passages(
        make_documents_df(spark, rows), min_words=size, **options
    ).collect()
    assert all(row.kept == (row.text or "") for row in actual if not row.n_removed)
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(row.kept.encode().split()))
        for row in actual
    ) == Counter(brute_force_word_dedup(rows, size))


def make_rows_with_duplicates():
    """Build exact duplicates, a shared passage, periodic texts, and repeats at and just below the minimum length."""
    passage = generate_text(1, 80)
    letters = generate_text(2, 200).replace(" ", "").encode("ascii", "ignore").decode()
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, doc_id)}\n{passage}  {generate_text(-doc_id - 99, 9)}",
        )
        for doc_id in range(10, 30)
    ]
    rows += [(doc_id, generate_text(3, 300)) for doc_id in range(30, 34)]
    rows += [
        (40, "ab " * 400),
        (41, "x" * 201),
        (42, "y" * 200),
        (43, "ab " * 50),
        (44, passage.replace(" ", "\t")),
    ]
    rows += [
        (50, f"1{letters[:200]}2"),
        (51, f"3{letters[:200]}4"),
        (52, f"5{letters[1:200]}6"),
    ]
    rows += [
        (60, f"a {generate_text(4, 50)} b"),
        (61, f"c {generate_text(4, 50)} d"),
        (62, f"e {generate_text(4, 49)} f"),
    ]
    rows += [
        (70, f"{generate_text(5, 60)} and {generate_text(5, 60)}"),
        (71, letters[300:400]),
        (72, letters[400:500]),
    ]
    return rows + [
        (73, letters[300:500]),
        (74, generate_text(903, 120_000)[5000:9000]),
        *make_edge_case_rows(),
    ]


def test_byte_dedup_on_duplicates_and_edge_cases(spark):
    assert_bytes_right(spark, make_rows_with_duplicates(), 200)


def test_word_dedup_on_duplicates_and_edge_cases(spark):
    assert_words_right(spark, make_rows_with_duplicates(), 50)


@pytest.mark.parametrize(
    ("check", "separator"), [(assert_bytes_right, ""), (assert_words_right, " ")]
)
def test_splits_skewed_groups_without_missing_duplicates(spark, check, separator):
    rng = random.Random(0)
    rows = [
        (doc_id, separator.join(rng.choices("ab", [5, 1], k=rng.randrange(150))))
        for doc_id in range(60)
    ]
    with session_settings(spark, NO_BROADCAST):
        check(spark, rows, 24, group_limit=2)


def test_group_limit_holds_when_all_documents_share_a_passage(spark):
    def check_group_sizes(segments):
        assert (
            np.unique(segments["prefix"].to_numpy(), return_counts=True)[1].max() <= 10
        )
        return np.arange(segments["windows"].to_numpy().sum())

    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 12)} {generate_text(1000, 12)} {generate_text(2000 + doc_id, 12)}",
        )
        for doc_id in range(300)
    ]
    assert (
        find_repeated_spans(
            make_documents_df(spark, rows),
            WindowConfig("word", 10, group_limit=10),
            check_group_sizes,
        ).count()
        > 0
    )


def test_long_periodic_text_produces_few_segments(spark):
    def assign_unique_labels(segments):
        return np.arange(segments["windows"].to_numpy().sum())

    rows = [(1, "x" * 2_000_000), (2, "once " + "again and " * 200_000)]
    assert (
        find_repeated_spans(
            make_documents_df(spark, rows),
            WindowConfig("byte", 200),
            assign_unique_labels,
        ).count()
        < 10
    )


def test_passage_removal_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ty\na b  c z\n"),
        (3, "a b c\nq"),
        (4, "r\ns a b c\n"),
        (5, "a b c"),
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, rows), min_words=3),
        "doc_id",
        "kept",
    ) == [
        (1, "a b c"),
        (2, " x\ty\nz\n"),
        (3, "q"),
        (4, "r\ns"),
        (5, ""),
    ]


@pytest.mark.parametrize("check", [assert_bytes_right, assert_words_right])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_tables_without_text(spark, check, rows):
    check(spark, rows, 50)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"abracadabra" * 2]), min_size=1),
    st.integers(1, 4),
    st.data(),
)
def test_suffix_array_matches_naive_sort(parts, trigger_bytes, data):
    text = b"".join(parts)
    modulus = data.draw(st.integers(1, 9))
    suffix_array = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(text)), trigger_bytes, modulus
    )
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffix_tree_internal_nodes_are_right_maximal_repeats():
    text = b"banana$"
    parent, depth = build_suffix_tree(
        np.array([list(text[i:].ljust(len(text), b"\0")) for i in range(len(text))])
    )
    longest_repeats = [text[i : i + depth[parent[i]]] for i in range(len(text))]
    assert longest_repeats == [b"", b"ana", b"na", b"ana", b"na", b"a", b""]
    assert len(parent) == len(text) + 4
