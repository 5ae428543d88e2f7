"""Case-insensitive, LIKE-style wildcard matching.

``%`` matches zero or more characters and ``_`` matches exactly one. Brackets define a character class,
such as ``[0-9]``, which a leading ``^`` negates; ``[%]`` matches a literal percent sign.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import length, regexp_extract, when

from tradeloom.functions.columns import ColumnOrName, as_column
from tradeloom.functions.text import fold

_TOKEN_PATTERN = re.compile(
    r"\[(?P<negated>\^?)(?P<members>[^\]]+)\]|(?P<run>%+)|(?P<one>_)|.", re.DOTALL
)
_CHAR_CLASS_MEMBER_PATTERN = re.compile(r"(.)(?:-(.))?", re.DOTALL)


def _escape_char(char: str) -> str:
    return char if char.isalnum() else f"\\x{{{ord(char):x}}}"


def _token_to_regex(piece: re.Match) -> str:
    if piece["run"]:
        return ".*"
    if piece["one"]:
        return "."
    if not piece["members"]:
        return _escape_char(piece[0])
    ranges = [
        (low, high or low)
        for low, high in _CHAR_CLASS_MEMBER_PATTERN.findall(piece["members"])
    ]
    char_class = "".join(
        f"{_escape_char(low)}-{_escape_char(high)}"
        for low, high in ranges
        if low <= high
    )
    if not char_class:
        return "." if piece["negated"] else "(?!)"
    return f"[{piece['negated']}{char_class}]"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the pattern, ignoring case and trailing spaces."""
    regex = _TOKEN_PATTERN.sub(_token_to_regex, pattern.rstrip(" ").lower())
    return fold(text).rlike(rf"(?s)\A{regex}\z")


def pattern_index(pattern: str, text: ColumnOrName) -> Column:
    """Return the 1-based position of the first match in code points, or 0 if there is no match."""
    prefix_regex = (
        rf"(?isu)\A(.*?){_TOKEN_PATTERN.sub(_token_to_regex, pattern.strip('%'))}"
    )
    text = as_column(text)
    position = length(regexp_extract(text, prefix_regex, 1)) + 1
    return when(text.rlike(prefix_regex), position).when(text.isNotNull(), 0)
