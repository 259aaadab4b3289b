"""White space, stripping, lower-casing and line splitting.

White space follows Python's ``str.split()`` / ``str.strip()``: the Unicode
space separators (Zs) plus the C0 controls U+0009-U+000D and U+001C-U+001F,
U+0085, U+2028 and U+2029.  U+FEFF (byte-order mark) is not white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex character class of the white-space characters listed above.
WHITESPACE = (
    r"[\u0009-\u000D\u001C-\u001F\u0020\u0085\u00A0\u1680\u2000-\u200A"
    r"\u2028\u2029\u202F\u205F\u3000]"
)
WHITESPACE_RUN = WHITESPACE + "+"

# Line breaks of a text file read with universal newlines.
LINE_BREAK = r"\r\n|\r|\n"


def strip(text: Column) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.regexp_replace(text, r"\A" + WHITESPACE_RUN + "|" + WHITESPACE_RUN + r"\z", "")


def lower_tokens(text: Column) -> Column:
    """Lower-case (full Unicode mapping) and split at white-space runs.

    Empty tokens are dropped, so leading or trailing blanks add none and
    all-blank text gives an empty array.  Punctuation stays attached.
    """
    return F.array_remove(F.split(F.lower(text), WHITESPACE_RUN), "")


def split_lines(content: Column) -> Column:
    """Split file content into lines at \\n, \\r\\n or a lone \\r.

    A break at the very end adds no empty last line and empty content gives
    no lines, as when iterating over a text file.
    """
    body = F.regexp_replace(content, r"(\r\n|\r|\n)\z", "")
    return F.when(content == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK))
