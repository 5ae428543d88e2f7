"""Read and write delimited text with a header row and spreadsheet-compatible quoting."""

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, path: str, *, separator: str = ",") -> None:
    """Write one file per task to a new directory, preserving surrounding whitespace, quotes and line breaks."""
    df.write.options(sep=separator, **_CSV_OPTIONS).csv(path)
    log.info("wrote delimited text to %s", path)


def read_delimited(
    spark: SparkSession, path: str, schema: str, *, separator: str = ","
) -> DataFrame:
    """Read delimited files, failing if the header or values do not match ``schema``. Empty fields are null."""
    reader = spark.read.schema(schema).options(sep=separator, **_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
