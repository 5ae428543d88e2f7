"""Normalize and generate GUIDs in the 8-4-4-4-12 hexadecimal format."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lower, regexp_replace, sha2, when

from tradeloom.functions.columns import ColumnOrName, as_column

EMPTY_GUID = "00000000-0000-0000-0000-000000000000"
_GUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def normalize_guid(text: ColumnOrName) -> Column:
    """Return the GUID in lowercase, or null if it is missing, malformed or all zeros."""
    text = as_column(text)
    return when(text.rlike(_GUID_PATTERN) & (text != EMPTY_GUID), lower(text))


def deterministic_guid(*key_cols: ColumnOrName) -> Column:
    """Generate a version 8 GUID by hashing the row's key columns, so it is stable across reruns and retries."""
    digest = sha2(
        concat_ws("\x1f", *(as_column(key_col).cast("string") for key_col in key_cols)),
        256,
    )
    return regexp_replace(
        digest, r"(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
