"""String functions for manually entered master data. Positions are 1-based; positions and lengths count code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    decode,
    encode,
    lit,
    lower,
    lpad,
    octet_length,
    overlay,
    regexp_replace,
    replace,
    rtrim,
    soundex,
    substring,
    trim,
    unhex,
    when,
)

from tradeloom.functions.columns import ColumnOrName, as_column

# Supported delimiter pairs and maximum length for quoted names.
NAME_DELIMITERS = ("[]", "()", "{}", "<>", '""', "''", "``")
MAX_NAME_LENGTH = 128


def fold(text: ColumnOrName) -> Column:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(text))


def is_not_blank(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-space character, or null for null input."""
    return rtrim(text) != ""


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return when(is_not_blank(text), trim(text))


def text_length(text: ColumnOrName) -> Column:
    """Return the length of the text, excluding trailing spaces."""
    return F.length(rtrim(text))


def utf16_byte_length(text: ColumnOrName) -> Column:
    """Return the size of the text in bytes when encoded as UTF-16."""
    return octet_length(encode(text, "UTF-16LE"))


def first_code_point(text: ColumnOrName) -> Column:
    """Return the code point of the first character, or null for an empty string."""
    return when(as_column(text) != "", F.ascii(text))


def from_code_point(code_point: ColumnOrName) -> Column:
    """Return the character for a code point. Unlike ``F.char``, this does not wrap around above 255."""
    return decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")


def cut(text: ColumnOrName, start: int, length: int) -> Column:
    """Return the substring at ``start``. Positions below 1 count toward ``length`` but yield no characters."""
    return substring(text, max(start, 1), length + min(start - 1, 0))


def splice(text: ColumnOrName, start: int, length: int, replacement: str) -> Column:
    """Replace up to ``length`` characters from ``start``. Return null if ``start`` is out of bounds."""
    in_bounds = lit(start).between(1, F.length(text))
    return when(in_bounds, overlay(text, lit(replacement), start, length))


def right_align(value: ColumnOrName, width: int) -> Column:
    """Left-pad with spaces to ``width``. Longer values are rendered as asterisks instead of being truncated."""
    text = as_column(value).cast("string")
    return when(F.length(text) > width, "*" * width).otherwise(lpad(text, width, " "))


def _delimiter_pair(delimiter: str) -> str:
    for pair in NAME_DELIMITERS:
        if delimiter in (pair, *pair):
            return pair
    raise ValueError(
        f"{delimiter!r} cannot quote a name; use one of {' '.join(NAME_DELIMITERS)}"
    )


def quote_name(name: ColumnOrName, delimiter: str = "[]") -> Column:
    """Quote a name, escaping closing delimiters by doubling them. Return null if it exceeds ``MAX_NAME_LENGTH``."""
    opening, closing = _delimiter_pair(delimiter)
    escaped = replace(name, lit(closing), lit(closing * 2))
    return when(
        F.length(name) <= MAX_NAME_LENGTH, concat(lit(opening), escaped, lit(closing))
    )


def unquote_name(quoted: ColumnOrName, delimiter: str = "[]") -> Column:
    """Reverse :func:`quote_name`. Unquoted text is returned unchanged."""
    opening, closing = _delimiter_pair(delimiter)
    quoted = as_column(quoted)
    is_quoted = (
        quoted.startswith(opening) & quoted.endswith(closing) & (F.length(quoted) >= 2)
    )
    inner = substring(quoted, 2, F.length(quoted) - 2)
    return when(is_quoted, replace(inner, lit(closing * 2), lit(closing))).otherwise(
        quoted
    )


def soundex_code(name: ColumnOrName) -> Column:
    """Return the American Soundex code of a name's ASCII letters, or null if it has none."""
    return when(
        as_column(name).rlike("[A-Za-z]"),
        soundex(regexp_replace(name, "[^A-Za-z]+", "")),
    )


def soundex_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Count the positions (0 to 4) at which two Soundex codes match."""
    return sum(
        (substring(left, pos, 1) == substring(right, pos, 1)).cast("int")
        for pos in range(1, 5)
    )
