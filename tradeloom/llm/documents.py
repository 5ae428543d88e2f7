"""Read a corpus and join results back to its documents, regardless of extra columns or null and duplicate ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from tradeloom.functions.columns import ColumnOrName

# Join key for per-document results. The text hash distinguishes rows that share an id but have different text.
DOC_KEY_COLUMNS = ("doc_id", "text_tag")
_NULL_ID_SENTINEL = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the DataFrame has fewer partitions; otherwise return it unchanged."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs
        if docs.rdd.getNumPartitions() >= parallelism
        else docs.repartition(parallelism)
    )


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def doc_key_exprs() -> list[Column]:
    """Return the expressions for ``DOC_KEY_COLUMNS``. Null ids map to a sentinel that sorts last."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("doc_id"), xxhash64("text").alias("text_tag")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join results to documents on ``DOC_KEY_COLUMNS`` as a struct column. Return the DataFrame and the column name."""
    name = unique_column_name(docs, "finding")
    doc_id, text_tag = doc_key_exprs()
    result_struct = col(name)
    condition = (doc_id == result_struct["doc_id"]) & (
        text_tag == result_struct["text_tag"]
    )
    return docs.join(results.select(struct("*").alias(name)), condition, how), name
