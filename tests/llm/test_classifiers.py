"""Test the classifiers on held-out texts and edge-case rows. The toxic terms and languages are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tradeloom.llm.arrays import RaggedArray
from tradeloom.llm.language_id import (
    NetworkConfig,
    fit_language_id,
    identify_language,
    train_language_id,
)
from tradeloom.llm.quality import SgdConfig, score_quality, train_quality
from tradeloom.llm.toxicity import fit_toxicity, score_toxicity, train_toxicity
from tradeloom.llm.training import SampleLimit, collect_labelled_sample
from tradeloom.sources.literals import create_literal_df

SYLLABLES = {
    "aa": ("ka", "lo", "mi"),
    "bb": ("ak", "ol", "im"),
    "cc": ("жу", "да", "ли"),
}
FAST_NETWORK_CONFIG = NetworkConfig(steps=150)


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, marked int").coalesce(1)


def insulting(number):
    return f"{generate_text(number, 150)} {('GRONK!', 'blarf,')[number % 8 // 4]} {generate_text(-number - 1, 150)}"


def shouting(number):
    return generate_text(number, 60).upper().replace(" ", "!! ")


parametrize_classifiers = pytest.mark.parametrize(
    ("train", "options", "score", "marked", "untrained"),
    [
        (train_toxicity, {}, score_toxicity, insulting, 0),
        (train_quality, {"fit": SgdConfig(steps=2000)}, score_quality, shouting, 0.5),
    ],
    ids=["toxicity", "quality"],
)


@parametrize_classifiers
def test_scores_held_out_and_edge_case_rows(
    spark, train, options, score, marked, untrained
):
    rows = [
        (doc_id, generate_text(doc_id, 300) if doc_id % 4 else marked(doc_id))
        for doc_id in range(200)
    ] + make_edge_case_rows()
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)] + [
        (None, 1),
        (121, None),
        (0, 1),
        (900, 0),
    ]
    docs = make_documents_df(spark, rows)
    scored_df = score(
        docs, train(docs, make_labels_df(spark, label_rows), label="marked", **options)
    )
    scored_rows = scored_df.collect()
    assert scored_df.columns == docs.columns and len(scored_rows) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    score_by_id = {row.doc_id: row.score for row in scored_rows}
    assert [score_by_id[doc_id] >= 0.3 for doc_id in range(120, 200)] == [
        doc_id % 4 == 0 for doc_id in range(120, 200)
    ]
    assert score_by_id[900] == score_by_id[901] and score_by_id[903] < 0.3


@parametrize_classifiers
def test_empty_tables(spark, train, options, score, marked, untrained):
    model = train(
        make_documents_df(spark, []), make_labels_df(spark, []), label="marked"
    )
    assert score(make_documents_df(spark, []), model).collect() == []
    assert (
        score(make_documents_df(spark, [(1, marked(1))]), model).first().score
        == untrained
    )


def test_sparse_toxicity_model_detects_skip_gram_at_any_position():
    phrases = ("gronk {} blarf", "blarf {} gronk", "gronk {} so blarf")
    texts = [
        f"{generate_text(n, 50)} {phrases[n % 3].format(f'x{n}')} {generate_text(n + 999, 50)}"
        for n in range(300)
    ]
    model = fit_toxicity(pa.array(texts), np.arange(300) % 3 == 0)
    held_out_texts = [
        f"{generate_text(1, 50_000)} {phrase.format('new')}" for phrase in phrases
    ] + ["gronk new", "blarf"]
    assert (model.scores(pa.array(held_out_texts)) >= 0.3).tolist() == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert len(model.features) < 20


def test_toxicity_flags_unseen_inflections_but_not_a_single_prefix_match():
    texts = [
        f"{generate_text(n, 50)} {f'gronkle{n}a so gronkle{n}o' * (n % 3 == 0)} {generate_text(n + 999, 50)}"
        for n in range(300)
    ]
    model = fit_toxicity(pa.array(texts), np.arange(300) % 3 == 0)
    held_out_texts = [
        f"Gronkled {generate_text(1, 500)} gronkling",
        "gronklet",
        "gronklet, gronklet",
        "gron gronklet",
        "",
        None,
    ]
    assert (model.scores(pa.array(held_out_texts)) >= 0.3).tolist() == [True] + [
        False
    ] * 5


def test_sample_respects_limits_regardless_of_partitioning(spark):
    docs = make_documents_df(spark, [(n, f"{n:010}") for n in range(500)])
    labels_df = make_labels_df(spark, [(n, 1) for n in range(900)])
    row_limited, _ = collect_labelled_sample(
        docs, labels_df, "marked", SampleLimit(rows=30, text_bytes=10**6)
    )
    byte_limited, _ = collect_labelled_sample(
        docs.repartition(3), labels_df, "marked", SampleLimit(rows=30, text_bytes=205)
    )
    assert len(row_limited) == 30 and byte_limited == row_limited[:20]


def test_language_id_on_held_out_and_edge_case_rows(spark):
    languages = list(SYLLABLES)
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id, SYLLABLES[languages[doc_id % 3]]))
        for doc_id in range(90)
    ]
    mixed_language_text = f"{generate_text(1, 300, SYLLABLES['aa'])} {generate_text(2, 3000, SYLLABLES['bb'])}"
    docs = make_documents_df(
        spark,
        [*rows, (100, "12 - 34 €"), (101, mixed_language_text), *make_edge_case_rows()],
    )
    lang = when(
        col("doc_id").between(0, 59), lit(languages)[(col("doc_id") % 3).cast("int")]
    )
    predictions = identify_language(
        docs,
        train_language_id(docs.withColumn("lang", lang), network=FAST_NETWORK_CONFIG),
    ).collect()
    assert len(predictions) == docs.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    lang_by_id = {row.doc_id: row.lang_pred for row in predictions}
    assert [lang_by_id[doc_id] for doc_id in range(60, 90)] == languages * 10
    assert [lang_by_id[doc_id] for doc_id in (100, 900, 901, 902, 101)] == [
        "und"
    ] * 4 + ["bb"]


def test_language_id_without_labels(spark):
    model = train_language_id(
        make_documents_df(spark, []).withColumn("lang", lit("aa"))
    )
    assert identify_language(make_documents_df(spark, []), model).collect() == []
    assert identify_language(make_documents_df(spark, [(1, "word")]), model).select(
        "lang_pred", "score"
    ).first() == ("und", 0)


def test_network_gradients_match_finite_differences():
    text_array = pa.array(
        [generate_text(1, 12, syllables) for syllables in SYLLABLES.values()]
    )
    model = fit_language_id(
        text_array, np.array(list(SYLLABLES)), NetworkConfig(steps=2)
    )
    texts = RaggedArray.of_texts(text_array)
    gradients = model.gradients(
        model.windows(texts, texts.offsets[:-1], texts.lengths), np.arange(3)
    )
    for weights, gradient in zip(model.weights, gradients, strict=True):
        max_idx, losses = np.abs(gradient).argmax(), []
        for step in (1e-3, -2e-3, 1e-3):
            weights.flat[max_idx] += step
            losses.append(-np.log(model.probabilities(text_array).diagonal()).mean())
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient.flat[max_idx], rel=0.05
        )
