"""Test that the q-gram filter finds every match found by brute-force alignment of all items against all texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tradeloom.llm import decontamination
from tradeloom.llm.decontamination import QGramIndex, MatchConfig, flag_contaminated
from tradeloom.sources.literals import create_literal_df


def make_benchmark_df(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string").coalesce(1)


def min_substring_edit_distance(probe, text):
    """Return the minimum edit distance between ``probe`` and any substring of ``text``."""
    text_chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for prefix_len, char in enumerate(probe, 1):
        candidate_costs = np.append(
            prefix_len, np.minimum(costs[:-1] + (text_chars != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(candidate_costs - positions) + positions
    return costs.min()


def best_match_distance(item, text, window_size=160):
    """Return the lowest edit distance of the item or any of its sliding windows within a 10% error rate, or None."""
    item_chars, text_chars = (
        np.array([*map(ord, string)]) for string in (item, " ".join(text.split()) + " ")
    )
    positions = np.arange(len(text_chars) + 1, dtype=np.int16)
    match_distances = []
    for size in {len(item), min(window_size, len(item))}:
        windows = np.lib.stride_tricks.sliding_window_view(item_chars, size)
        costs = np.zeros((len(windows), len(positions)), np.int16)
        for column in windows.T:
            candidate_costs = costs + 1
            candidate_costs[:, 1:] = np.minimum(
                candidate_costs[:, 1:], costs[:, :-1] + (text_chars != column[:, None])
            )
            costs = (
                np.minimum.accumulate(candidate_costs - positions, axis=1) + positions
            )
        if costs.min() <= size // 10:
            match_distances.append(costs.min())
    return min(match_distances, default=None)


def find_leaks(spark, texts, items, **options):
    flagged_df = flag_contaminated(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
        **options,
    )
    rows = flagged_df.collect()
    leaks = {
        (row.doc_id, leak.item_id): leak.edits for row in rows for leak in row.leaks
    }
    return leaks, {row.doc_id for row in rows if row.contaminated}


def apply_random_edits(text, n_edits, rng):
    # Synthetic edits: insertions, deletions, substitutions or a mix of all three.
    edit_ops = rng.choice(
        [[(0, "z")], [(1, "")], [(1, "z")], [(0, "z"), (1, ""), (1, "z")]]
    )
    for _ in range(n_edits):
        pos, (n_deleted, inserted) = rng.randrange(len(text)), rng.choice(edit_ops)
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


@pytest.mark.parametrize("hits_at_once", [2**20, 100])
def test_index_matches_brute_force_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    probes = [
        generate_text(size, 99).replace(" ", "")[:size] for size in (32, 40, 81, 160)
    ] + ["ab" * 30]
    texts = [
        "q" * rng.randrange(2) * rng.randrange(40)
        + apply_random_edits(probe, edits, rng)
        + "q" * rng.randrange(3)
        for probe in probes * 4
        for edits in range(len(probe) // 10 + 4)
    ]
    index = QGramIndex(
        pa.table({"item_id": range(len(probes)), "probe": probes}), MatchConfig()
    )
    actual = {}
    for doc_ids, probe_ids, edits in index.matches(pa.array(texts)):
        for doc_id, probe, distance in zip(doc_ids, probe_ids, edits, strict=True):
            actual[doc_id, probe] = min(distance, actual.get((doc_id, probe), distance))
    assert actual == {
        (doc_id, probe_id): edits
        for doc_id, text in enumerate(texts)
        for probe_id, probe in enumerate(probes)
        if (edits := min_substring_edit_distance(probe, text)) <= len(probe) // 10
    }


def test_detects_full_items_and_excerpts_at_any_offset(spark):
    items = [generate_text(size, 99)[: size - 1] + "a" for size in (180, 246, 335)]
    # Synthetic edits: insertions in the middle, and excerpts with every tenth character substituted.
    texts = [
        item[: len(item) // 2] + "z" * n_inserted + item[len(item) // 2 :]
        for item in items
        for n_inserted in (17, len(item) // 10, len(item) // 10 + 1)
    ]
    excerpts = [items[1][40:200], items[2][41:201], items[2][123:283]]
    texts += excerpts + [
        "".join("z" if pos % 10 == 5 else char for pos, char in enumerate(text))
        for text in excerpts
    ]
    expected = {
        (doc_id, item_id): edits
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := best_match_distance(item, text)) is not None
    }
    assert expected[1, 0] == 18 and (2, 0) not in expected and expected[12, 1] == 16
    assert find_leaks(spark, texts, items) == (
        expected,
        {doc_id for doc_id, _ in expected},
    )


@pytest.mark.parametrize("at_once", [2**18, 100])
def test_variable_length_items_match_brute_force_alignment(monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", at_once)
    monkeypatch.setattr(decontamination, "_STRETCHES_AT_ONCE", at_once)
    rng = random.Random(1)
    config = MatchConfig(gram=5, probe_chars=40)
    items = [
        generate_text(size, 199).replace(" ", "")[:size]
        for size in (41, 59, 79, 119, 161, 300)
    ] + ["ab" * 35]
    texts = [
        apply_random_edits(item, len(item) // 10 + extra_edits, rng)
        for item in items
        for extra_edits in (-2, 0, 1, 6)
    ]
    texts += [
        apply_random_edits(item[rng.randrange(len(item) - 39) :][:40], edits, rng)
        for item in items
        for edits in (0, 4, 5)
    ]
    probes = decontamination._build_probes(config, pa.array(items))
    index = QGramIndex(
        pa.table({"item_id": probes.value_parent_indices(), "probe": probes.flatten()}),
        config,
    )
    actual = {}
    for doc_ids, probe_ids, edits in index.matches(pa.array(texts)):
        for doc_id, item_id, distance in zip(
            doc_ids, index.item_ids.take(probe_ids).to_pylist(), edits, strict=True
        ):
            actual[doc_id, item_id] = min(
                distance, actual.get((doc_id, item_id), distance)
            )
    assert actual == {
        (doc_id, item_id): edits
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := best_match_distance(item, text, 40)) is not None
    }


def test_detects_excerpts_across_chunk_boundaries_of_long_item(spark):
    item = generate_text(3, 1500).replace(" ", "")
    texts = [
        item[start : start + 160]
        for start in (0, *range(2398, 2404), *range(4799, 4805), len(item) - 160)
    ]
    leaks, _ = find_leaks(spark, texts, [item], probes_per_pass=16)
    assert leaks == {(doc_id, 0): 0 for doc_id in range(len(texts))}


@pytest.mark.parametrize("per_pass", [100, 7])
def test_flags_injected_leaks_and_handles_edge_case_rows(spark, per_pass):
    short_item = generate_text(1, 20)
    long_item = generate_text(2, 150)
    items = [
        (1, short_item),
        (1, short_item),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, "ka"),
        (None, generate_text(905, 20)),
    ]
    rows = [
        (1, f"{generate_text(10, 40)} {short_item}. {generate_text(11, 40)}"),
        (2, short_item.upper().replace(" ", ",\n")),
        (3, f"{short_item[:30]}zz{short_item[30:]} {long_item}"),
        (4, long_item[200:500]),
        (5, short_item[:60]),
        (6, short_item[60:]),
        (7, f"{generate_text(12, 120_000)} {short_item}"),
        (None, short_item),
        *make_edge_case_rows(),
    ]
    actual = flag_contaminated(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        probes_per_pass=per_pass,
    ).collect()
    assert len(actual) == len(rows)
    assert all(
        row.contaminated == any(leak.item_id != 5 for leak in row.leaks)
        for row in actual
    )
    assert all(row.finding == "extra" for row in actual)
    single_word_matches = [
        (doc_id, 5, 0)
        for doc_id, text in rows
        if re.search(r"\bka\b", text or "", re.IGNORECASE)
    ]
    assert Counter(
        (row.doc_id, leak.item_id, leak.edits) for row in actual for leak in row.leaks
    ) == Counter(
        [
            (1, 1, 0),
            (2, 1, 0),
            (3, 1, 2),
            (3, 2, 0),
            (4, 2, 0),
            (7, 1, 0),
            (None, 1, 0),
            (905, None, 0),
            (905, None, 0),
        ]
        + single_word_matches
    )


@pytest.mark.parametrize(
    ("evidence_chars", "contaminated"), [(None, set()), (1, {0, 1, 2})]
)
def test_short_items_require_exact_match_on_word_boundaries(
    spark, evidence_chars, contaminated
):
    # The questions and their misspellings are synthetic.
    items = ["Who built it?", "谁建造了这座桥", "built it", "BUILT IT", "?!"]
    texts = [
        "WHO, built it",
        "ask “who built it” now",
        "请问谁建造了这座桥呢。",
        "who built items",
        "rebuilt it",
        "who bilt it",
    ]
    assert find_leaks(
        spark, texts, items, matching=MatchConfig(evidence_chars=evidence_chars)
    ) == (
        dict.fromkeys([(0, 0), (0, 2), (0, 3), (1, 0), (1, 2), (1, 3), (2, 1)], 0),
        contaminated,
    )


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )


def test_rejects_error_rate_too_high_for_qgram_size():
    with pytest.raises(ValueError, match="shorter gram"):
        MatchConfig(error_rate=0.2, gram=8)
