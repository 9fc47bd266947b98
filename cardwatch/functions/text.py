"""Message bytes to text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's insignificant white space: space, tab, line feed, carriage return.
_JSON_SPACE_EDGES = r"^[ \t\n\r]+|[ \t\n\r]+$"


def decode_utf8(value: Column) -> Column:
    """The bytes as text, or null when they are null or not well-formed UTF-8.

    Overlong forms, surrogate code points and truncated sequences are
    ill-formed; no replacement characters are ever inserted.
    """
    as_text = value.cast("string")
    return F.when(F.call_function("is_valid_utf8", as_text), as_text)


def encode_utf8(text: Column) -> Column:
    return text.cast("binary")


def trim_json_space(text: Column) -> Column:
    """Strip the white space JSON allows around a value."""
    return F.regexp_replace(text, _JSON_SPACE_EDGES, "")
