"""Rule-based quality filter: a table of thresholds compiled into one projection.

All measures are built-in column expressions over the text, so a scan, the
measures and the verdict are one stage without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import WORD

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Frequent function words of English, French, Spanish and German.
STOP_WORDS = (
    "the of and to in a is that for it was on are as with by be this an from at or not "
    "le la les de des du et en un une que qui est pas pour dans sur au "
    "el los las y del se con por para una es al lo como "
    "der die das und den von zu mit sich dem nicht ist ein eine im auf"
).split()


class Rule(NamedTuple):
    """A document passes if ``low <= measure <= high``; a missing bound doesn't limit."""

    measure: str
    low: float | None = None
    high: float | None = None


THRESHOLDS = (
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.25),
    Rule("stop_word_share", 0.05, None),
    Rule("repeated_line_share", None, 0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """Words covered by windows of ``width`` words that occur twice or more in the list.

    Windows are compared by 64-bit hash. Sorting them finds the repeats, so a
    very long text costs n log n.
    """

    def covered(starts: Column) -> Column:
        zero = F.struct(F.lit(-width).alias("last"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(
            starts,
            zero,
            lambda acc, at: F.struct(
                at.alias("last"), (acc["total"] + F.least(F.lit(width), at - acc["last"])).alias("total")
            ),
            lambda acc: acc["total"],
        )

    def repeated_starts(ranked: Column) -> Column:
        twice = F.filter(
            ranked,
            lambda x, i: F.coalesce(F.get(ranked, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(ranked, i + 1)["h"] == x["h"], F.lit(False)),
        )
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            _let(ranked, lambda r: covered(repeated_starts(r)))
        )

    hashes = F.transform(
        F.sequence(F.lit(1), F.size(words) - (width - 1)), lambda i: F.xxhash64(F.slice(words, i, width))
    )
    return F.when(F.size(words) < width, F.lit(0).cast("long")).otherwise(_let(hashes, count))


def _measures(text: Column) -> Column:
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        )

    return F.struct(
        _let(words, of_words).alias("w"),
        _let(lines, of_lines).alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )


def verdict(rules: tuple[Rule, ...]) -> Column:
    """All rules of the table as one condition; a measure without a value passes."""
    passed = F.lit(True)
    for rule in rules:
        value = F.col(rule.measure)
        for bound in ([value >= rule.low] if rule.low is not None else []) + (
            [value <= rule.high] if rule.high is not None else []
        ):
            passed = passed & F.coalesce(bound, F.lit(True))
    return passed


def quality_rules(
    docs: DataFrame, rules: tuple[Rule, ...] = THRESHOLDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document with its measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under ``MIN_WORDS`` words or with more than
    ``MAX_REPEATED_PERCENT`` percent of their words in repeated windows; other
    texts are kept if they pass every rule. A null text counts as empty and
    fails; repeated rows each get a result; other input columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    m = docs.select(F.col(id_col), _measures(text).alias("m")).select(
        id_col, "m.w.n_words", "m.w.word_chars", "m.n_symbols", "m.l.n_dup_lines", "m.w.n_repeat_words",
        "m.w.n_stop_words", "m.l.n_lines",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    ratios = m.withColumns(
        {
            "base_failed": failed,
            "mean_word_chars": F.try_divide("word_chars", "n_words"),
            "symbols_per_word": F.try_divide("n_symbols", "n_words"),
            "stop_word_share": F.try_divide("n_stop_words", "n_words"),
            "repeated_line_share": F.try_divide("n_dup_lines", "n_lines"),
        }
    )
    return ratios.withColumn("kept", ~F.col("base_failed") & verdict(rules)).select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines",
    )
