"""Test operators with production settings on the sample corpus against SQL, reference libraries or held-out labels."""

import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.test_repeats import brute_force_byte_dedup
from tests.llm.test_simhash import brute_force_groups
from tests.support import collect_sorted_rows
from tradeloom.cli import main
from tradeloom.expected import load_expected_sql
from tradeloom.llm import queries
from tradeloom.llm.__main__ import CORPUS_JOBS
from tradeloom.llm.token_files import read_token_files


@pytest.fixture(scope="module")
def small_dir(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(small_dir):
    return run_sql(small_dir, "SELECT doc_id, text FROM documents")


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "labels", "benchmark", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return collect_sorted_rows(conn.sql(sql).to_arrow_table())


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.nearest_embeddings]
)
def test_query_matches_sql(spark, small_dir, query):
    assert collect_sorted_rows(query(spark, small_dir)) == run_sql(
        small_dir, load_expected_sql()[query.__name__]
    )


def test_repeated_bytes(spark, small_dir, texts):
    assert collect_sorted_rows(queries.repeated_bytes(spark, small_dir)) == [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(boundaries) // 2,
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_removed, boundaries, kept_bytes in brute_force_byte_dedup(
            texts, 200
        )
    ]


def test_simhash_groups(spark, small_dir, texts):
    expected = [
        (doc_id, f"{simhash:016x}", component)
        for doc_id, simhash, component in brute_force_groups(texts)
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, small_dir)) == expected


def test_piece_round_trip(spark, small_dir, texts):
    processor = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = [(doc_id, processor.encode(text)) for doc_id, text in texts]
    assert collect_sorted_rows(queries.piece_round_trip(spark, small_dir)) == [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(processor.decode(ids)),
        )
        for doc_id, ids in encoded
    ]


def test_token_file_round_trip(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)
    )
    encoded = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for _, text in texts
    ]
    docs_with_offsets = zip(
        texts, accumulate(map(len, encoded), initial=0), encoded, strict=False
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in docs_with_offsets
    ]
    assert (
        collect_sorted_rows(queries.token_file_round_trip(spark, small_dir)) == expected
    )


def test_cli_writes_token_files(spark, small_dir, texts, tmp_path):
    main(["token_file_round_trip", small_dir, "--folder", str(tmp_path)], CORPUS_JOBS)
    assert read_token_files(spark, str(tmp_path)).count() == len(texts)


def test_flags_all_verbatim_leaks_with_few_false_positives(spark, sample_dir):
    leaks_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    verbatim = set(run_sql(sample_dir, leaks_sql))
    flagged = set(
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_dir).filter("contaminated"), "doc_id"
        )
    )
    assert verbatim and verbatim <= flagged and len(flagged) <= 1.2 * len(verbatim)


@pytest.mark.parametrize(
    ("query", "column", "truth", "fold", "accuracy"),
    [
        (queries.toxicity_scores, "predicted", "toxic FROM labels", (2, 4), 0.92),
        (queries.quality_scores, "predicted", "quality FROM labels", (0, 5), 0.95),
        (queries.predicted_languages, "lang_pred", "lang FROM documents", (0, 5), 0.97),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, column, truth, fold, accuracy):
    predictions = collect_sorted_rows(
        query(spark, sample_dir), "doc_id", "held_out", column
    )
    ids = [doc_id for (doc_id,) in run_sql(sample_dir, "SELECT doc_id FROM documents")]
    assert [row[:2] for row in predictions] == [
        (key, zlib.crc32(str(key).encode()) % fold[1] == fold[0]) for key in ids
    ]
    labels = dict(run_sql(sample_dir, f"SELECT doc_id, {truth}"))
    assert (
        np.mean(
            [
                pred == labels[key]
                for key, held_out, pred in predictions
                if held_out and key in labels
            ]
        )
        >= accuracy
    )
