"""Parsing of unquoted, pipe-delimited records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, get, split, when

from tradeloom.functions.columns import holds


def with_payload_fields(df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Split ``payload`` into named columns. If the field count is wrong, all are null and ``complete`` is false."""
    is_complete = holds(array_size("_fields") == len(field_names))
    fields = {
        name: when(is_complete, get("_fields", index))
        for index, name in enumerate(field_names)
    }
    split_df = df.withColumn("_fields", split("payload", r"\|"))
    return split_df.withColumns({"complete": is_complete, **fields}).drop("_fields")
