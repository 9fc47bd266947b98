"""Strict reading of JSON message bodies with built-in expressions.

A body is accepted when, apart from surrounding white space, it is exactly one
JSON object with double-quoted keys and strings. Bare ``NaN``, ``Infinity``
and ``-Infinity`` count as numbers, as the producer writes them for empty and
infinite cells.

Spark's JSON reader stops after the first value and ignores what follows it,
so the body is read inside an array that ends with a marker element: trailing
text, a second value or a cut body all break that array or change its length.
Per-field JSON types come from views of the same object read by name: the raw
value texts (null when absent or null) and the values typed as numbers or
booleans, read with partial results so that a field of the wrong JSON type is
null while its neighbours survive. A bare non-finite number reads back as its
name in double quotes, which no quoted string of the same name produces.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Marker appended after the body. It is written as a JSON escape, so a body
# could only reproduce it by spelling out the same escape sequence.
_MARK_JSON = "\\u0000end-of-body"
_MARK = "\u0000end-of-body"

_CORRUPT = "_unreadable"

# Column names added by ``with_body``.
OK = "_body_ok"
RAW = "_body_raw"
TYPED = "_body_typed"
TEXT = "_body_text"
ISNUM = "_body_isnum"

_INF = float("inf")


def is_object(text: Column) -> Column:
    """True when the text is exactly one JSON object.

    The body is read as the first element of an array that ends with a
    marker object; only the marker's one field is converted, so the body's own
    fields are checked for syntax and skipped.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(',{"' + _MARK_JSON + '":0}]'))
    parts = F.from_json(wrapped, T.ArrayType(T.StructType([T.StructField(_MARK, T.IntegerType())])), READ_OPTIONS)
    whole = (
        (F.size(parts) == 2)
        & (F.element_at(parts, 2).getField(_MARK) == 0)
        & F.element_at(parts, 1).isNotNull()
    )
    return F.coalesce(whole, F.lit(False))


def is_one_json_value(text: Column) -> Column:
    """True when the text is exactly one JSON value of any kind."""
    wrapped = F.concat(F.lit("["), text, F.lit(',"' + _MARK_JSON + '"]'))
    parts = F.from_json(wrapped, "array<string>", READ_OPTIONS)
    return F.coalesce((F.size(parts) == 2) & (F.element_at(parts, 2) == F.lit(_MARK)), F.lit(False))


def object_map(text: Column) -> Column:
    """``map<string,string>`` of a body's top-level keys and raw value texts (a repeated key appears repeatedly)."""
    return F.from_json(text, "map<string,string>", READ_OPTIONS)


def typed_entries(text: Column) -> Column:
    """``array<struct<key, json_type>>`` of an object's top-level keys, each once, with the type of its last value.

    A value read as text no longer shows whether it was quoted. So every
    string gets a mark as its first character before the read: quotes inside
    strings are spelled as escapes first, and then each pair of quotes is a string.
    """
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    marked = F.regexp_replace(plain, '"([^"]*+)"', '"~$1"')
    entries = F.reverse(F.map_entries(object_map(marked)))

    def named(entry: Column) -> Column:
        first = F.substring(entry["value"], 1, 1)
        kind = (
            F.when(entry["value"].isNull(), "null")
            .when(first == "~", "string")
            .when(first == "{", "object")
            .when(first == "[", "array")
            .when(first.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return F.struct(F.substr(entry["key"], F.lit(2)).alias("key"), kind.alias("json_type"))

    # The array is bound once, as the only element of another, so that the body isn't read for each use.
    return F.transform(
        F.array(entries),
        lambda all_: F.transform(
            F.filter(all_, lambda e, i: F.array_position(F.transform(all_, lambda x: x["key"]), e["key"]) == i + 1), named
        ),
    )[0]


def typed_struct(text: Column, numbers: Iterable[str], booleans: Iterable[str] = ()) -> Column:
    """The named fields read as doubles and booleans, each null unless it has that JSON type."""
    fields = [T.StructField(n, T.DoubleType()) for n in numbers]
    fields += [T.StructField(n, T.BooleanType()) for n in booleans]
    fields.append(T.StructField(_CORRUPT, T.StringType()))
    opts = dict(READ_OPTIONS, columnNameOfCorruptRecord=_CORRUPT)
    return F.from_json(text, T.StructType(fields), opts)


def raw_struct(text: Column, names: Iterable[str]) -> Column:
    """The named fields' raw value texts: null when absent or null."""
    fields = [T.StructField(n, T.StringType()) for n in names]
    return F.from_json(text, T.StructType(fields), READ_OPTIONS)


def with_body(df: DataFrame, text: str, numbers: Iterable[str], booleans: Iterable[str] = ()) -> DataFrame:
    """Add the views of the body that the field tests below read.

    Every row gets the object check and the typed values. The raw value texts
    are read only for rows that need them: a field of the wrong type (the typed
    read reports it) or a non-finite value, whose spelling tells a bare ``NaN``
    from a quoted one.

    The readers run inside generators that emit exactly one row per input row.
    Field tests refer to the views many times; as plain projections, the
    optimizer would push later filters below them and inline a JSON read into
    every reference. A generator is a boundary such filters stay above, so
    each body is read once.
    """
    numbers, booleans = list(numbers), list(booleans)
    views = [F.col(text).alias(TEXT), is_object(F.col(text)).alias(OK)]
    if not (numbers or booleans):
        return df.select("*", F.inline(F.array(F.struct(*views))))
    views.append(typed_struct(F.col(text), numbers, booleans).alias(TYPED))
    out = df.select("*", F.inline(F.array(F.struct(*views))))
    odd = F.col(TYPED).getField(_CORRUPT).isNotNull()
    for n in numbers:
        odd = odd | ~(F.abs(F.col(TYPED).getField(n)) < F.lit(_INF))
    raw = F.when(F.col(OK) & odd, raw_struct(F.col(text), numbers + booleans))
    out = out.select("*", F.inline(F.array(F.struct(raw.alias(RAW)))))
    if not numbers:
        return out
    # Whether each field holds a number, decided once per row for all later tests.
    flags = F.struct(*[F.coalesce(F.expr(_number_test(n)), F.lit(False)).alias(n) for n in numbers])
    return out.select("*", F.inline(F.array(F.struct(flags.alias(ISNUM)))))


# Field tests are written as SQL text and turned into columns with one
# ``expr`` call each: conditions over 31 fields would otherwise take thousands
# of separate column-building calls from Python.

def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_NUMBER_TEXT = r"^-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _number_test(name: str) -> str:
    """The key's (last) value is a JSON number.

    In ordinary rows the typed value decides. Where raw texts were read, the
    raw text of the key's last occurrence must agree: a bare non-finite number
    reads back as its quoted name, and a finite one as a number spelling of the
    same double. This also settles repeated keys, where the typed read may keep
    an earlier occurrence when the last one has another type.
    """
    v, r = f"{TYPED}.{_q(name)}", f"{RAW}.{_q(name)}"
    finite = f"abs({v}) < double('inf')"
    agrees = (
        f"({r} IN ('\"NaN\"', '\"Infinity\"', '\"-Infinity\"') AND NOT {finite})"
        f" OR ({finite} AND {r} RLIKE '{_NUMBER_TEXT}' AND try_cast({r} AS DOUBLE) = {v})"
    )
    return f"({OK} AND {v} IS NOT NULL AND (({RAW} IS NULL AND {finite}) OR {agrees}))"


def is_number_sql(name: str) -> str:
    return f"{ISNUM}.{_q(name)}"


def is_finite_number_sql(name: str) -> str:
    return f"({ISNUM}.{_q(name)} AND abs({TYPED}.{_q(name)}) < double('inf'))"


def is_other_sql(name: str) -> str:
    # Raw texts exist only for rows where some field is mistyped or non-finite;
    # in every other row no requested field can be of another type.
    return f"({OK} AND {RAW}.{_q(name)} IS NOT NULL AND NOT {ISNUM}.{_q(name)})"


def number_sql(name: str) -> str:
    return f"(CASE WHEN {is_number_sql(name)} THEN {TYPED}.{_q(name)} END)"


def any_sql(parts: Iterable[str]) -> str:
    return "(" + " OR ".join(parts) + ")"


def all_sql(parts: Iterable[str]) -> str:
    return "(" + " AND ".join(parts) + ")"


def parsed() -> Column:
    return F.col(OK)


def key_count() -> Column:
    """Distinct top-level keys of a parsed object (reads the key map, so only where asked for).

    The JSON map reader keeps every occurrence of a repeated key, so keys are
    made distinct before counting.
    """
    return F.when(parsed(), F.size(F.array_distinct(F.map_keys(object_map(F.col(TEXT))))))


def is_empty_object() -> Column:
    return parsed() & F.regexp_like(F.col(TEXT), F.lit(r"^[ \t\n\r]*\{[ \t\n\r]*\}[ \t\n\r]*$"))


def present(name: str) -> Column:
    """The key occurs in a parsed object (with any value, null included).

    A typed or raw value proves presence; only rows with neither read the key map.
    """
    seen = F.col(TYPED).getField(name).isNotNull() | F.coalesce(F.col(RAW).getField(name).isNotNull(), F.lit(False))
    return parsed() & F.when(seen, F.lit(True)).otherwise(
        F.coalesce(F.map_contains_key(object_map(F.col(TEXT)), name), F.lit(False))
    )


def is_number(name: str) -> Column:
    """The key holds a JSON number; bare NaN and infinities included, quoted ones not."""
    return F.coalesce(F.expr(is_number_sql(name)), F.lit(False))


def is_finite_number(name: str) -> Column:
    """The key holds a finite JSON number (a typed value is finite only when it was a number)."""
    return F.coalesce(F.expr(is_finite_number_sql(name)), F.lit(False))


def is_other(name: str) -> Column:
    """A non-null value that is not a number: text, boolean, array or object."""
    return F.coalesce(F.expr(is_other_sql(name)), F.lit(False))


def any_other(names: Iterable[str]) -> Column:
    return F.coalesce(F.expr(any_sql(is_other_sql(n) for n in names)), F.lit(False))


def all_finite(names: Iterable[str]) -> Column:
    return F.coalesce(F.expr(all_sql(is_finite_number_sql(n) for n in names)), F.lit(False))


def number(name: str) -> Column:
    """The key's value when it is a number, else null."""
    return F.expr(number_sql(name))


def typed_value(name: str) -> Column:
    """The typed value, which for a finite result is the number itself."""
    return F.col(TYPED).getField(name)


def boolean(name: str) -> Column:
    """The key's value when it is true or false, else null."""
    return F.when(parsed(), F.col(TYPED).getField(name))


def project(df: DataFrame, keep: Iterable[str], columns: dict[str, Column]) -> DataFrame:
    """``keep`` columns plus named value columns, emitted through a one-row generator.

    Projecting many fields of the typed view as aliases lets the optimizer
    rewrite every constraint once per alias, which grows exponentially with
    the number of fields; generated columns are plain new columns.
    """
    fields = [c.alias(n) for n, c in columns.items()]
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))
