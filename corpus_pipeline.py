"""Filter toxic text, near duplicates, repeated passages and benchmark contamination from a corpus, then tokenize it.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with ``labels`` and ``benchmark``,
and processes the full output of the previous stage. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    size,
    struct,
    when,
)

from tradeloom.cli import main
from tradeloom.llm.decontamination import flag_contaminated
from tradeloom.llm.documents import read_corpus_table, ensure_min_partitions
from tradeloom.llm.piece_codec import PieceCodec, encode_and_decode
from tradeloom.llm.queries import (
    PIECE_MODEL,
    THRESHOLD,
    TOXICITY_FOLD,
    resolve_tokenizer_path,
)
from tradeloom.llm.simhash import drop_near_duplicates
from tradeloom.llm.stored_stages import run_checkpointed_stages
from tradeloom.llm.substring_dedup import remove_repeated_passages
from tradeloom.llm.tasks import stage
from tradeloom.llm.toxicity import score_toxicity, train_toxicity
from tradeloom.llm.training import in_fold
from tradeloom.sources.store import TableStore


def _wrap_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs plus a ``row`` struct, so operator outputs cannot overwrite the original columns."""
    return ensure_min_partitions(docs).select(
        "doc_id", "text", struct("*").alias("row")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop documents it flags. Without labels, nothing is dropped."""
    labels_df = read_corpus_table(spark, sf_dir, "labels").filter(
        ~in_fold(*TOXICITY_FOLD)
    )
    scored_df = score_toxicity(_wrap_row(docs), train_toxicity(docs, labels_df))
    return scored_df.filter(col("score") < THRESHOLD).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(
        ensure_min_partitions(docs), shingle_words=3, max_distance=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and recompute ``n_chars``.

    Documents with every word removed are dropped. Those with none removed, such as null texts, are unchanged.
    """
    deduped_df = remove_repeated_passages(_wrap_row(docs), min_words=50)
    n_removed, row = col("n_removed"), col("row")
    n_chars = length("kept").cast(docs.schema["n_chars"].dataType)
    updated_row = row.withField("text", col("kept")).withField("n_chars", n_chars)
    # Filtering on the dedup output would make Spark compute it twice, so drop rows by inlining a null array.
    output_rows = when(n_removed == 0, array(row)).when(
        n_removed < col("n_words"), array(updated_row)
    )
    return deduped_df.select(inline(output_rows))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item. Null and empty texts are kept."""
    flagged_df = flag_contaminated(
        _wrap_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece and return ``doc_id``, ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Null and empty texts have no token ids and count as ``lossless``.
    """
    encoded_df = encode_and_decode(
        ensure_min_partitions(docs), PieceCodec(resolve_tokenizer_path(PIECE_MODEL))
    )
    lossless = col("decoded") == coalesce("text", lit(""))
    return encoded_df.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        lossless.alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def prepare_corpus(spark: SparkSession, data_dir: str, *, store_dir: str) -> DataFrame:
    """Run all stages, save each output as a table named after its stage, and report input and output row counts.

    An interrupted run resumes after its last completed stage, unless an input table has changed since.
    """
    return run_checkpointed_stages(
        TableStore(spark, store_dir),
        STAGES,
        data_dir,
        also_read=("labels", "benchmark"),
    )


if __name__ == "__main__":
    main(jobs_by_area={"corpus": [prepare_corpus]})
