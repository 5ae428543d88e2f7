"""Read raw text files with line numbers. Large files are split across tasks."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from tradeloom.sources.files import Folder
from tradeloom.sources.literals import create_literal_df
from tradeloom.sources.scratch import checkpoint

_SCHEME_AND_HOST_PATTERN = r"^[^/]*:(//[^/]*)?"


class TextFolder:
    """A recursive reader for the text files in a directory, each identified by its relative path.

    As usual in Spark, names that start with a dot or an underscore are treated as hidden.
    """

    def __init__(self, spark: SparkSession, location: str, line_sep: str | None = None):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._line_end = line_sep

    def files(self) -> DataFrame:
        """List the ``file_name`` of each non-empty file without opening it."""
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(_escape_glob(self._folder.location)).select(
            self._file_name()
        )

    def lines(self, file_names: Sequence[str]) -> DataFrame:
        """Return ``file_name``, 1-based ``line_no`` and ``payload`` for every line of the given files.

        Lines are split on ``line_sep``, or on LF, CR or CRLF by default. Invalid UTF-8 is replaced with U+FFFD.
        """
        if not file_names:
            return create_literal_df(
                self._spark, [], "file_name string, line_no bigint, payload string"
            )
        paths = [_escape_glob(self._folder / name) for name in file_names]
        raw_df = self._spark.read.text(
            paths, lineSep=self._line_end, recursiveFileLookup=True
        )
        # IDs are consecutive within a task, so each split's minimum ID and row count determine its line numbers.
        indexed_df = checkpoint(
            raw_df.select(
                self._file_name(),
                col("_metadata.file_block_start").alias("split"),
                monotonically_increasing_id().alias("number"),
                make_valid_utf8("value").alias("payload"),
            )
        )
        lines_before = F.sum(count("*")).over(
            Window.partitionBy("file_name").orderBy("split")
        ) - count("*")
        offsets_df = indexed_df.groupBy("file_name", "split").agg(
            (lines_before + 1 - F.min("number")).alias("shift")
        )
        joined_df = indexed_df.join(offsets_df, ["file_name", "split"])
        return joined_df.select(
            "file_name", (col("number") + col("shift")).alias("line_no"), "payload"
        )

    def _file_name(self) -> Column:
        path = regexp_replace(col("_metadata.file_path"), _SCHEME_AND_HOST_PATTERN, "")
        decoded_path = url_decode(replace(path, lit("+"), lit("%2B")))
        base_path = re.sub(_SCHEME_AND_HOST_PATTERN, "", self._folder.location).rstrip(
            "/"
        )
        return substr(decoded_path, lit(len(base_path) + 2)).alias("file_name")


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)
