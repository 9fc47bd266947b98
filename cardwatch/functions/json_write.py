"""Writing rows as JSON text with every key present.

Spark's ``to_json`` omits null fields by default and quotes ``NaN``, which
readers then take for text. These expressions spell numbers the way the
producer and the archive expect: bare ``NaN``, ``Infinity`` and ``-Infinity``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def number_text(x: Column, null_text: str = "null") -> Column:
    """A double as a JSON number; null as ``null_text``."""
    d = x.cast("double")
    return (
        F.when(d.isNull(), F.lit(null_text))
        .when(F.isnan(d), F.lit("NaN"))
        .when(d == F.lit(_INF), F.lit("Infinity"))
        .when(d == F.lit(-_INF), F.lit("-Infinity"))
        .otherwise(d.cast("string"))
    )


def integer_text(x: Column) -> Column:
    return F.coalesce(x.cast("bigint").cast("string"), F.lit("null"))


def string_text(x: Column) -> Column:
    """A string as a JSON string literal, escaped; null as ``null``."""
    quoted = F.to_json(F.array(x.cast("string")))
    # to_json of a one-element array gives [<literal>]; keep the literal.
    return F.regexp_extract(quoted, r"^\[(.*)\]$", 1)


def object_text(pairs: Sequence[tuple[str, Column]], separator: str = ", ") -> Column:
    """``{"k1": v1, "k2": v2, ...}`` from keys and already-encoded value texts."""
    pieces: list[Column] = [F.lit("{")]
    for i, (key, value_text) in enumerate(pairs):
        prefix = ("" if i == 0 else separator) + '"' + key + '": '
        pieces += [F.lit(prefix), value_text]
    pieces.append(F.lit("}"))
    return F.concat(*pieces)
