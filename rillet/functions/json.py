"""JSON payload handling.

Payload bytes are decoded as UTF-8 with every invalid sequence replaced by
U+FFFD.  A text counts as JSON only when the whole of it, surrounded by JSON
white space at most, is one JSON value; Spark's JSON readers stop after the
first value, so validity is checked by wrapping the text in an array twice
and counting elements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(value: Column) -> Column:
    """Binary payload to text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _elements(array: Column) -> Column:
    """Number of elements of a strict JSON array: no single quotes, bare control characters or NaN."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.size(F.from_json(array, "array<string>", strict))


def is_json(text: Column) -> Column:
    """True when ``text`` as a whole is exactly one JSON value.

    ``[t,0]`` must hold two elements: trailing text or a second value breaks
    the count.  Only a ``]`` inside ``t`` can close the array early and fake
    it, so texts holding one are also checked as ``[t]``, which must hold one.
    """
    two = _elements(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    one = _elements(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(two & F.when(text.contains("]"), one).otherwise(F.lit(True)), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON value and that value is an object."""
    return is_json(text) & F.coalesce(text.rlike(r"^[ \t\n\r]*\{"), F.lit(False))


def variant_type(v: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, VOID (JSON null), ..."""
    return F.schema_of_variant(v)


def string_member(v: Column) -> Column:
    """The member as text when it is a JSON string, else null."""
    return F.when(variant_type(v) == "STRING", F.variant_get(v, "$", "string"))


def _escape_non_ascii(token: Column) -> Column:
    """Write every non-ASCII character of a JSON string token as \\uXXXX
    (a surrogate pair above U+FFFF), lower-case hex."""

    def u(n: Column) -> Column:
        return F.concat(F.lit("\\u"), F.lower(F.lpad(F.hex(n), 4, "0")))

    def esc(c: Column) -> Column:
        cp = F.ascii(c).cast("bigint")
        hi = F.lit(0xD800) + F.shiftright(cp - 0x10000, 10)
        lo = F.lit(0xDC00) + (cp - 0x10000).bitwiseAND(F.lit(0x3FF))
        return F.when(cp < 128, c).when(cp < 0x10000, u(cp)).otherwise(F.concat(u(hi), u(lo)))

    return F.when(
        token.rlike("[^\\x00-\\x7F]"),
        F.array_join(F.transform(F.regexp_extract_all(token, F.lit("(?s)."), 0), esc), ""),
    ).otherwise(token)


def default_style(compact: Column) -> Column:
    """Compact JSON text re-rendered in the common default style: ', ' and
    ': ' separators and ASCII-only output.  Only the layout changes, never
    the value."""
    tokens = F.regexp_extract_all(compact, F.lit(r'"(?:[^"\\]|\\.)*+"|[^"]++'), 0)
    styled = F.transform(
        tokens,
        lambda t: F.when(t.startswith('"'), _escape_non_ascii(t)).otherwise(
            F.regexp_replace(F.regexp_replace(t, ",", ", "), ":", ": ")
        ),
    )
    return F.array_join(styled, "")
