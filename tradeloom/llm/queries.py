"""Queries that run each corpus operator with production settings on the full tables in a data directory.

Texts and token ids are reported as counts and hashes, so results are compact enough to audit and compare across runs.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    get,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tradeloom.llm.decontamination import flag_contaminated
from tradeloom.llm.documents import read_corpus_table, ensure_min_partitions
from tradeloom.llm.language_id import identify_language, train_language_id
from tradeloom.llm.piece_codec import PieceCodec, encode_and_decode
from tradeloom.llm.quality import score_quality, train_quality
from tradeloom.llm.simhash import near_duplicate_groups
from tradeloom.llm.substring_dedup import remove_repeated_passages
from tradeloom.llm.suffix_array_dedup import remove_repeated_bytes
from tradeloom.llm.token_files import read_token_files, write_token_files
from tradeloom.llm.top_k import quantize, search_top_k
from tradeloom.llm.toxicity import score_toxicity, train_toxicity
from tradeloom.llm.training import in_fold
from tradeloom.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
# Scores at or above this threshold are classified as label 1.
THRESHOLD = 0.3
# (held-out fold, number of folds) for each model. Labels in the held-out fold are excluded from training.
TOXICITY_FOLD = (2, 4)
QUALITY_FOLD = (0, 5)
LANGUAGE_FOLD = (0, 5)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env variable."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))


def _select_predictions(scored_df: DataFrame, fold: tuple[int, int]) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        in_fold(*fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and return per-document removal counts and a hash of the rest."""
    deduped_df = remove_repeated_bytes(_read_documents(spark, data_dir), min_bytes=200)
    n_spans = size("removed").cast("long")
    digest = sha2("kept", 256)
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return per-document word counts and a hash of the rest."""
    deduped_df = remove_repeated_passages(
        _read_documents(spark, data_dir), min_words=50
    )
    normalized_text = trim(regexp_replace("kept", r"\s(?:\s+|(?<! ))", " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = train_toxicity(docs, labels.filter(~in_fold(*TOXICITY_FOLD)))
    return _select_predictions(score_toxicity(docs, model), TOXICITY_FOLD)


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and the hashes of its token ids and decoded text."""
    codec = PieceCodec(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_and_decode(_read_documents(spark, data_dir), codec).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count, and closest item with its edit distance."""
    flagged_df = flag_contaminated(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    closest_match = get("leaks", 0)
    match_cols = closest_match["item_id"].alias("closest_item"), closest_match[
        "edits"
    ].alias("edits")
    return flagged_df.select(
        "doc_id", "contaminated", size("leaks").alias("n_items"), *match_cols
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to token files, then read back each document's offset, token count and checksum."""
    folder = folder or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        folder,
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir),
        end_id=END_ID,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th vector, quantizing to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return search_top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, 5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a fifth of the labels from training."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = train_quality(docs, labels.filter(~in_fold(*QUALITY_FOLD)))
    return _select_predictions(score_quality(docs, model), QUALITY_FOLD)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_FOLD)
    predictions_df = identify_language(
        docs, train_language_id(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group at Hamming distance <= 3."""
    groups_df = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
