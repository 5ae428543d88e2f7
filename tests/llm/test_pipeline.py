"""Test that each pipeline stage changes only the rows it targets. The toxic term is synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import plan_of
from tests.test_expected_results import UNSCALABLE_PLAN_PATTERN
from tradeloom.llm.queries import PIECE_MODEL, resolve_tokenizer_path

ITEM = generate_text(500, 25)
PASSAGE = generate_text(501, 60)


@pytest.fixture
def stage_results(spark, tmp_path, monkeypatch):
    """Return a function that runs the pipeline on the given rows and collects the input and each stage's output."""

    def run_pipeline(rows):
        docs = make_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        )
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        pq.write_table(
            pa.table({"doc_id": range(80), "toxic": [1, 0, 0, 0] * 20}),
            tmp_path / "labels.parquet",
        )
        pq.write_table(
            pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
        )
        results = [docs]
        original_stage = corpus_pipeline.stage
        monkeypatch.setattr(
            corpus_pipeline,
            "stage",
            lambda df: results.append(original_stage(df)) or results[-1],
        )
        assert corpus_pipeline.run(spark, str(tmp_path)) is results[-1]
        assert all(result.dtypes == docs.dtypes for result in results[:-1])
        return [result.collect() for result in results]

    return run_pipeline


def count_dropped_ids(before, after):
    return Counter(row.doc_id for row in (Counter(before) - Counter(after)).elements())


def test_stages_handle_targeted_and_edge_case_rows(stage_results, stored_frames):
    rows = [
        (doc_id, generate_text(doc_id, 80) + ("" if doc_id % 4 else " gronk"))
        for doc_id in range(90)
    ]
    rows += [
        (100, generate_text(1, 80)),
        (101, f"{generate_text(101, 70)} {PASSAGE}"),
        (102, f"first\nline {PASSAGE} end"),
    ]
    rows += [(103, PASSAGE), (104, f"{generate_text(104, 70)} {ITEM}")]
    raw, non_toxic, near_deduped, substring_deduped, decontaminated, encoded = (
        stage_results([*rows, *make_edge_case_rows()])
    )

    assert count_dropped_ids(raw, non_toxic) == Counter(range(0, 90, 4))
    assert count_dropped_ids(non_toxic, near_deduped) == Counter(
        [100, 901, 902, 905, 906]
    )
    assert set(count_dropped_ids(near_deduped, substring_deduped)) - {None} == {
        102,
        103,
    }
    (modified_row,) = set(substring_deduped) - set(near_deduped)
    assert (modified_row.doc_id, modified_row.text, modified_row.n_chars) == (
        102,
        "first\nline end",
        14,
    )
    assert count_dropped_ids(substring_deduped, decontaminated) == Counter([104])
    reference_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )
    expected = Counter(
        (row.doc_id, *reference_tokenizer.encode(row.text or ""))
        for row in decontaminated
    )
    assert Counter((row.doc_id, *row.ids) for row in encoded) == expected
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in encoded)

    # No step may cross join or run a Python UDF twice. Executed plans print both their final and initial
    # AQE plans, so check only the initial one.
    for plan in (
        plan_of(df).rpartition("== Initial Plan ==")[2] for df in stored_frames
    ):
        assert (
            not UNSCALABLE_PLAN_PATTERN.search(plan) and plan.count("in_slices(") <= 1
        )


def test_empty_corpus(stage_results):
    assert stage_results([]) == [[]] * 6
